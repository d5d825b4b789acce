"""The lookup join shared by all operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `lookup_df` to `df`, keeping the columns of `df` first and the join keys only once.

    `on` lists the shared join keys, or maps the keys of `df` to those of `lookup_df`. Null keys
    never match unless `match_nulls` is set.

    Spark broadcasts a side that is small enough, and otherwise splits skewed partitions across
    tasks. However, this skew join optimization applies only if neither shuffle is shared with
    another operator, which is not the case when an adjacent step groups or joins by the same key.
    Two things prevent shuffle reuse here: null-safe equality is planned on derived keys, and the
    output keys are copies whose partitioning is unknown to Spark.
    """
    left_keys = [on] if isinstance(on, str) else list(on)
    right_keys = (
        [on[name] for name in left_keys] if isinstance(on, Mapping) else left_keys
    )
    key_aliases = [f"_key_{index}" for index in range(len(left_keys))]
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(right_keys, key_aliases)))
    if not match_nulls:
        lookup_df = lookup_df.where(
            " AND ".join(f"{alias} IS NOT NULL" for alias in key_aliases)
        )
        if how in ("inner", "semi"):
            df = df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in left_keys))
    join_condition = F.expr(
        " AND ".join(
            f"`{name}` <=> {alias}" for name, alias in zip(left_keys, key_aliases)
        )
    )
    key_copies = {
        name: F.expr(f"CASE WHEN `{name}` IS NOT NULL THEN `{name}` END")
        for name in left_keys
    }
    return (
        df.join(lookup_df, join_condition, how)
        .drop(*key_aliases)
        .withColumns(key_copies)
    )
