"""Batch and streaming readers for Kafka topics and their archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.config import Files, Topic
from stayweave.operators.joins import lookup_join
from stayweave.sources import folders
from stayweave.sources.files import read_files, stream_files
from stayweave.workspace import materialize

ARCHIVE_MONTH_COLUMN = "msg_month"
_ARCHIVE_SCHEMA = (
    "msg_offset long, msg_partition long, topic string, msg_time timestamp, msg_key binary, "
    f"value binary, {ARCHIVE_MONTH_COLUMN} string"
)
_TOPIC_PARTITION_KEYS = ["topic", "msg_partition"]
_WITHIN_BOUNDS_CONDITION = (
    "msg_offset BETWEEN lowest AND highest AND (msg_time > latest) IS NOT TRUE"
)

# Maps the columns of Spark's Kafka source to the names used in this project.
_KAFKA_COLUMN_MAPPING = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "topic": "topic",
    "timestamp": "msg_time",
    "key": "msg_key",
    "value": "value",
}

# By default, the connector reads each topic partition in a single task regardless of size,
# and a stream processes its entire backlog in one micro-batch.
_RECORDS_PER_TASK = 1_000_000
_MAX_RECORDS_PER_BATCH = 500_000_000


def read_topic(spark: SparkSession, topic: Topic | Files) -> DataFrame:
    """Read all retained records as a batch, from the earliest offset to the latest.

    Each action fetches the latest offsets from the broker again; `snapshot_topic` does so once.
    """
    if isinstance(topic, Files):
        return normalize_record_columns(read_files(spark, topic))
    return normalize_record_columns(
        spark.read.format(topic.format).options(**kafka_options(topic)).load()
    )


def snapshot_topic(spark: SparkSession, topic: Topic | Files) -> DataFrame:
    """Return a snapshot of all records on the broker or in the archive, without duplicates.

    Records published or deleted later do not affect the result, so all job steps and task retries
    see the same data. Only records missing from the archive are materialized.
    """
    live = read_topic(spark, topic)
    if isinstance(topic, Files):
        return live
    if not topic.archive or not folders.exists(spark, topic.archive):
        return materialize(live)
    archived = normalize_record_columns(read_archive(spark, topic.archive))
    return archived.unionByName(
        materialize(
            filter_outside_bounds(live, materialize(get_archive_bounds(archived)))
        )
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the records from the archive's committed batches, including `msg_month`."""
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(path)


def stream_archive(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_archive`, but stream the records in bounded micro-batches."""
    return stream_files(spark, Files(path), _ARCHIVE_SCHEMA)


def stream_topic(spark: SparkSession, topic: Topic | Files) -> DataFrame:
    """Stream the retained records, then newly published ones, in bounded micro-batches."""
    if isinstance(topic, Files):
        return normalize_record_columns(stream_files(spark, topic))
    options = {
        "maxOffsetsPerTrigger": str(_MAX_RECORDS_PER_BATCH),
        **kafka_options(topic),
    }
    return normalize_record_columns(
        spark.readStream.format(topic.format).options(**options).load()
    )


def kafka_options(topic: Topic) -> dict[str, str]:
    """Return the Kafka source options for `topic`, with `topic.options` overriding the defaults."""
    return {
        "kafka.bootstrap.servers": topic.servers,
        "subscribe": topic.name,
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
        **topic.options,
    }


def normalize_record_columns(df: DataFrame) -> DataFrame:
    """Convert Kafka source columns to the project's schema. Normalized input is also accepted."""
    return (
        df.withColumnsRenamed(_KAFKA_COLUMN_MAPPING)
        .select(*_KAFKA_COLUMN_MAPPING.values())
        .withColumn("msg_partition", F.col("msg_partition").cast("long"))
    )


def get_archive_bounds(archived: DataFrame) -> DataFrame:
    """Return the `lowest` and `highest` offsets and `latest` timestamp per topic partition.

    Records are archived in offset order, so these bounds identify the archive's contents. The
    timestamp detects a recreated topic whose offsets have been reset.
    """
    return archived.groupBy(*_TOPIC_PARTITION_KEYS).agg(
        F.min("msg_offset").alias("lowest"),
        F.max("msg_offset").alias("highest"),
        F.max("msg_time").alias("latest"),
    )


def filter_within_bounds(records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the batch or streaming `records` that fall within the stored archive `bounds`."""
    return (
        lookup_join(records, bounds, _TOPIC_PARTITION_KEYS)
        .where(_WITHIN_BOUNDS_CONDITION)
        .select(*records.columns)
    )


def filter_outside_bounds(records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the `records` that `filter_within_bounds` excludes."""
    joined = lookup_join(records, bounds, _TOPIC_PARTITION_KEYS, "left")
    return joined.where(f"({_WITHIN_BOUNDS_CONDITION}) IS NOT TRUE").select(
        *records.columns
    )
