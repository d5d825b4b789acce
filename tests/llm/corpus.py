"""Small test corpora. All texts, names and addresses are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key key shard block size start words lines hashes score label set_id place toxic "
    "lot count digest payload width group pieces _key_0"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate random synthetic words. Texts from different seeds overlap only by chance."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def tokenize(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", data.lower() if lower else data)


def get_shingles(words: list[bytes], width: int = 5) -> set[tuple[bytes, ...]]:
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and long texts, unusual characters, duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "ÉCOLE naïve 東京 \x00 a b   😀"),
        (9005, generate_text(9005, 30_000)),
        (9006, "x" * 50_000),
        (9007, generate_text(9007, 40)),
        (9007, generate_text(9007, 40)),
        (9008, generate_text(9008, 40)),
        (9008, generate_text(9009, 40)),
        (None, generate_text(9007, 40)),
        (None, None),
        (-(2**62), generate_text(9010, 20)),
    ]


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(rows, schema).repartition(3)
    extra_columns = [
        f"'extra' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def assert_equals_sql(
    result_df: DataFrame, input_dir: Path, table: str, sql: str
) -> None:
    """Assert that `result_df` matches DuckDB's result for `sql` over one table in `input_dir`."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{input_dir}/{table}.parquet')"
        )
        expected = pa.table(connection.sql(sql))
    assert result_df.columns == expected.column_names
    assert_rows_equal(
        result_df, zip(*(column.to_pylist() for column in expected.columns))
    )
