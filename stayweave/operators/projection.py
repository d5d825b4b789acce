"""Adding columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expression only once per row.

    Predicate pushdown inlines a projected expression everywhere the filter references it, so a
    date could be parsed ten times per row. Spark cannot push a filter below the generator that
    produces the column, while filters on other columns are still pushed down to the scan.
    """
    temp_names = {name: f"_once_{index}" for index, name in enumerate(columns)}
    values = F.struct(
        *(column.alias(temp_names[name]) for name, column in columns.items())
    )
    return (
        df.select("*", F.inline(F.array(values)))
        .withColumns({name: F.col(alias) for name, alias in temp_names.items()})
        .drop(*temp_names.values())
    )
