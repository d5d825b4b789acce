"""Reading booking and weather files, as tables or as streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.config import Files
from stayweave.sources import folders

# Spark ships this class even when the package that registers the short name "avro" is missing.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

WEATHER_COLUMNS = {
    "lng": "double",
    "lat": "double",
    "avg_tmpr_f": "double",
    "avg_tmpr_c": "double",
    "wthr_date": "string",
    "year": "string",
    "month": "string",
    "day": "string",
    "precip_mm": "double",
}
_DATE_PARTITION_WIDTHS = {"year": 4, "month": 2, "day": 2}

# By default, a file stream ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

# Split a large backlog into micro-batches so that a failure reprocesses only one batch.
_MAX_BYTES_PER_BATCH = 100 * 2**30


def read_files(spark: SparkSession, files: Files) -> DataFrame:
    """Read Avro, Parquet or other files using their embedded schema."""
    return (
        spark.read.format(_resolve_format(files))
        .options(**files.options)
        .load(files.path)
    )


def stream_files(
    spark: SparkSession, files: Files, schema: str | None = None
) -> DataFrame:
    """Read files as a stream, inferring the schema from existing files if none is given."""
    path = files.path
    if folders.is_file(spark, path):
        # A file stream requires a directory or glob, so convert a single file path to a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    options = {"maxFileAge": _MAX_FILE_AGE, **files.options}
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(_MAX_BYTES_PER_BATCH))
    resolved_schema = schema or read_files(spark, files).schema
    return (
        spark.readStream.format(_resolve_format(files))
        .schema(resolved_schema)
        .options(**options)
        .load(path)
    )


def read_weather(spark: SparkSession, *paths: str) -> DataFrame:
    """Read weather Parquet files into one DataFrame, merging their schemas by column name.

    `WEATHER_COLUMNS` come first and are null if absent from every file; any extra columns follow.
    """
    merged_df = spark.read.option("mergeSchema", True).parquet(*paths)
    actual_types = dict(merged_df.dtypes)
    known_columns = [
        _normalize_weather_column(name, actual_types.get(name))
        for name in WEATHER_COLUMNS
    ]
    return merged_df.select(
        *known_columns, *(name for name in actual_types if name not in WEATHER_COLUMNS)
    )


def read_weather_by_location(spark: SparkSession, *paths: str) -> DataFrame:
    """Like `read_weather`, but add `location`, the index in `paths` of each row's source path."""
    root_uris = (folders.qualified_uri(spark, path) for path in paths)
    file_path = F.concat(F.col("_metadata.file_path"), F.lit("/"))
    location_exprs = (
        F.when(file_path.startswith(f"{root_uri}/"), index)
        for index, root_uri in enumerate(root_uris)
    )
    return read_weather(spark, *paths).withColumn(
        "location", F.coalesce(*location_exprs, F.lit(0))
    )


def list_weather_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the URI of each data file under `path` in a `file` column.

    An explicit schema skips schema inference, so no files are opened.
    """
    file_uris = spark.read.schema("lat double").parquet(path).inputFiles()
    return spark.createDataFrame([(uri,) for uri in file_uris], "file string")


def _normalize_weather_column(name: str, actual_type: str | None) -> Column | str:
    expected_type = WEATHER_COLUMNS[name]
    if actual_type == expected_type:
        return name
    column = (F.col(name) if actual_type else F.lit(None)).try_cast(expected_type)
    if name in _DATE_PARTITION_WIDTHS:
        # Partition type inference reads month=01 as the integer 1, so restore the zero padding.
        column = F.lpad(column, _DATE_PARTITION_WIDTHS[name], "0")
    return column.alias(name)


def _resolve_format(files: Files) -> str:
    return AVRO_FORMAT if files.format == "avro" else files.format
