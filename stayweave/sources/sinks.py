"""Output writers. Each writer overwrites its target directory, so reruns are idempotent."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayweave.sources import folders

PREVIEW_ROWS = 20

_MARKER = "_SUCCESS"
_SPARK_WRITES_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Spark includes the same random UUID in the name of every file from a single write.
_WRITE_ID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")

# Compact a year partition if it exceeds this file count and its average file is below this size.
_FEW_FILES = 16
_TINY_FILE_BYTES = 1 << 20

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes more year partitions than this falls back to sorting its remaining rows.
_OPEN_YEARS = 32

# Spark's CSV writer trims whitespace by default, which would merge distinct names.
_CSV_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def preview(report: DataFrame, rows: int = PREVIEW_ROWS) -> None:
    """Print the first rows of a report to the job's log."""
    report.show(rows)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `rows` as Parquet and read the result back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def years_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so tasks need not sort their rows by year.

    A writer limit already configured on the session is left unchanged.
    """
    if spark.conf.get(_OPEN_FILES, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES, _OPEN_YEARS)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES)


def write_by_year(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with Parquet partitioned by `year` and read the result back.

    Partitions absent from `rows` are deleted regardless of the session's overwrite mode. Rows are
    shuffled only to compact sparse years that would otherwise end up in many small files. The
    `_SUCCESS` marker is written last, so an interrupted run leaves no marker.
    """
    _write_year_partitions(rows, path, "static")
    _commit_year_partitions(rows.sparkSession, path, rows.schema)
    return read_by_year(rows.sparkSession, path, rows.schema)


def write_partitioned(rows: DataFrame, path: str, *keys: str) -> DataFrame:
    """Overwrite `path` with Parquet partitioned by `keys` and read the result back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*keys).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_years(
    rows: DataFrame, path: str, emptied_years: Iterable[str] = ()
) -> None:
    """Overwrite only the year partitions present in `rows`, and truncate `emptied_years`.

    `rows` may be derived from `path` itself, as Spark swaps partitions only after writing them all.
    From the first swap until the commit, the old manifest is stale and `is_complete` is False.

    The new manifest never masks existing corruption. If an untouched partition is missing a file
    or comes from an interrupted run, this raises `OSError` and the dataset stays incomplete.
    """
    spark = rows.sparkSession
    mismatched = _find_mismatched_years(spark, path)
    _write_year_partitions(rows, path, "dynamic")
    for year in emptied_years:
        _empty_year(spark, path, rows.schema, year)
        mismatched.pop(year, None)
    manifest = _build_manifest(spark, path)
    if invalid := sorted(
        year for year, entry in mismatched.items() if manifest.get(year) == entry
    ):
        raise OSError(
            f"{path} is incomplete until these years are written: {', '.join(invalid)}"
        )
    _commit_year_partitions(spark, path, rows.schema)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the success marker exists and its manifest matches the year partitions."""
    marker_path = f"{path}/{_MARKER}"
    if not folders.exists(spark, marker_path):
        return False
    return folders.read_text(spark, marker_path) == json.dumps(
        _build_manifest(spark, path)
    )


def read_validated_years(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Like `read_by_year`, but raise `OSError` if the dataset is incomplete."""
    if not is_complete(spark, path):
        raise OSError(f"{path} is incomplete; run the job that writes it again")
    return read_by_year(spark, path, schema)


def read_by_year(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a year-partitioned dataset with `year` as a string, even if it is inferred as numeric."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).withColumn("year", F.col("year").cast("string"))


def write_csv(report: DataFrame, path: str) -> None:
    """Overwrite `path` with the report as headerless CSV, preserving column order."""
    report.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by `write_csv`, distinguishing empty strings from nulls."""
    return (
        spark.read.schema(schema).options(multiLine=True, nullValue="\u0000").csv(path)
    )


def _year_writer(rows: DataFrame, overwrite_mode: str) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    return writer.option(_SPARK_WRITES_MARKER, False).partitionBy("year")


def _write_year_partitions(rows: DataFrame, path: str, overwrite_mode: str) -> None:
    with years_side_by_side(rows.sparkSession):
        _year_writer(rows, overwrite_mode).parquet(path)


def _commit_year_partitions(spark: SparkSession, path: str, schema: StructType) -> None:
    _gather_scattered_years(spark, path, schema)
    folders.write_text(
        spark, f"{path}/{_MARKER}", json.dumps(_build_manifest(spark, path))
    )


def _list_year_partitions(spark: SparkSession, path: str) -> dict[str, str]:
    return {
        unquote(name.removeprefix("year=")): f"{path}/{name}"
        for name in folders.list_names(spark, path)
        if name.startswith("year=")
    }


def _build_manifest(spark: SparkSession, path: str) -> dict[str, dict]:
    """Return each year partition's file count, total size and write ID for the success marker.

    Sizes alone would not detect an overwrite that only changes values.
    """
    manifest = {}
    for year, partition_path in _list_year_partitions(spark, path).items():
        num_files, size = folders.get_file_count_and_size(spark, partition_path)
        id_match = _WRITE_ID.search(folders.find_data_file(spark, partition_path) or "")
        manifest[year] = {
            "files": num_files,
            "bytes": size,
            "write": id_match and id_match.group(),
        }
    return manifest


def _find_mismatched_years(spark: SparkSession, path: str) -> dict[str, dict | None]:
    """Map each year that differs from the stored manifest to its current entry, or None if missing.

    An empty marker, as written by Spark itself, is treated as matching all existing partitions.
    """
    actual = _build_manifest(spark, path)
    marker_path = f"{path}/{_MARKER}"
    text = (
        folders.read_text(spark, marker_path)
        if folders.exists(spark, marker_path)
        else "{}"
    )
    try:
        expected = json.loads(text) if text else actual
    except json.JSONDecodeError:
        expected = {}
    return {
        year: actual.get(year)
        for year in actual | expected
        if actual.get(year) != expected.get(year)
    }


def _gather_scattered_years(spark: SparkSession, path: str, schema: StructType) -> None:
    """Compact year partitions that have many small files, without reading other partitions."""
    years_to_compact = []
    for year, partition_path in _list_year_partitions(spark, path).items():
        num_files, size = folders.get_file_count_and_size(spark, partition_path)
        if num_files > _FEW_FILES and size < num_files * _TINY_FILE_BYTES:
            years_to_compact.append(year)
    if years_to_compact:
        rows = read_by_year(spark, path, schema).where(
            F.col("year").isin(years_to_compact)
        )
        _write_year_partitions(rows.hint("rebalance", "year"), path, "dynamic")


def _empty_year(spark: SparkSession, path: str, schema: StructType, year: str) -> None:
    """Truncate one year partition using Spark SQL, as the DataFrame API cannot express this."""
    view_name = f"years_{uuid.uuid4().hex}"
    df = (
        spark.read.schema(schema)
        .option("partitionOverwriteMode", "static")
        .parquet(path)
    )
    df.createTempView(view_name)
    try:
        spark.sql(
            f"INSERT OVERWRITE {view_name} PARTITION (year = :year) "
            "SELECT * EXCEPT (year) FROM {nothing}",
            args={"year": year},
            nothing=spark.createDataFrame([], schema),
        )
    finally:
        spark.catalog.dropTempView(view_name)
