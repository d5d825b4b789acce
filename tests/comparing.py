"""Helpers for comparing Spark results with DuckDB or expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.tables import SCHEMAS


def run_sql(input_dir: Path | str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB, with a view for each table in `input_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, input_dir: Path | str, sql: str) -> None:
    """Assert that the rows and the column names, order and types match the DuckDB result."""
    actual = result_df.toArrow()
    expected = run_sql(input_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    _assert_same_rows(_table_to_rows(actual), _table_to_rows(expected))


def assert_rows_equal(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match `expected`, within floating-point tolerance."""
    _assert_same_rows(_table_to_rows(result_df.toArrow()), list(map(tuple, expected)))


def _assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    types = (
        str(dtype).removeprefix("large_").split("[")[0] for dtype in table.schema.types
    )
    return list(zip(table.schema.names, types))


def _table_to_rows(table: pa.Table) -> list[tuple]:
    columns = [column.to_pylist() for column in table.columns]
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns)
    ]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors do not change which rows are compared."""
    exact = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact, [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
