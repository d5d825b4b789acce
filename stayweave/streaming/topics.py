"""Streaming tables derived from the hotel and weather topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayweave.config import Files, Topic
from stayweave.functions.dates import parse_date, utc_date
from stayweave.operators.hotels import parse_hotel_listings, latest_listing
from stayweave.operators.messages import HOTEL_FIELDS, decode_weather
from stayweave.operators.projection import with_columns_once
from stayweave.operators.weather import mean_temperatures
from stayweave.sources import folders, topics
from stayweave.sources.stored import Journal
from stayweave.sources.topics import ARCHIVE_MONTH_COLUMN
from stayweave.streaming.runner import has_stream_started


def stream_topic_with_backfill(
    spark: SparkSession, topic: Topic | Files, output_dir: str
) -> DataFrame:
    """Stream a topic's archived history and live records without duplicates.

    A new stream persists the archive's bounds in `output_dir`. Records within those bounds come
    from the archive and all others from the broker, regardless of later changes to either, so no
    deduplication state is needed. A stream started without an archive reads only from the broker.
    """
    live = topics.stream_topic(spark, topic)
    if isinstance(topic, Files):
        return live
    bounds_table = Journal(spark, f"{output_dir}/_handovers/{topic.name}")
    if (
        topic.archive
        and folders.exists(spark, topic.archive)
        and not has_stream_started(spark, output_dir)
    ):
        archived = topics.read_archive(spark, topic.archive)
        bounds_table.append(
            topics.get_archive_bounds(archived), len(bounds_table.versions())
        )
    if not bounds_table.versions():
        return live
    if not topic.archive:
        raise ValueError(
            f"the stream of {output_dir} began with an archive, which its topic now lacks"
        )
    bounds = bounds_table.read(bounds_table.versions()[-1:])
    # Filter by month so that Spark prunes partitions archived after the cutover month.
    last_month = bounds.select(_format_utc_month(F.max("latest"))).first()[0]
    is_after_cutover = (
        F.col(ARCHIVE_MONTH_COLUMN) > F.lit(last_month or "")
    ).eqNullSafe(True)
    backfill = topics.normalize_record_columns(
        topics.stream_archive(spark, topic.archive).where(~is_after_cutover)
    )
    return topics.filter_within_bounds(backfill, bounds).unionByName(
        topics.filter_outside_bounds(live, bounds)
    )


def archive_records(records: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append raw records to `output_dir` exactly once, partitioned by UTC month without a shuffle.

    Spark logs the files of each committed batch, so readers ignore output from interrupted ones.
    """
    with_month = records.withColumn(
        ARCHIVE_MONTH_COLUMN, _format_utc_month(F.col("msg_time"))
    )
    return (
        with_month.writeStream.format("parquet")
        .partitionBy(ARCHIVE_MONTH_COLUMN)
        .option("path", output_dir)
    )


def hotel_directory(records: DataFrame) -> DataFrame:
    """Return each hotel's latest details, regardless of arrival order, and its message count."""
    return (
        parse_hotel_listings(records)
        .groupBy("hotel_id")
        .agg(
            latest_listing(HOTEL_FIELDS).alias("latest"),
            F.max("msg_time").alias("updated_at"),
            F.count("*").alias("messages"),
        )
        .select("hotel_id", "latest.*", "updated_at", "messages")
    )


def aggregate_daily_topic_weather(records: DataFrame) -> DataFrame:
    """Return the reading count and mean temperatures per source-provided geohash and valid date."""
    day = parse_date(F.col("wthr_date"))
    return (
        with_columns_once(decode_weather(records), {"wthr_date": day})
        .dropna(subset=["geohash", "wthr_date"])
        .groupBy("geohash", "wthr_date")
        .agg(F.count("*").alias("readings"), *mean_temperatures())
    )


def _format_utc_month(timestamp: Column) -> Column:
    return F.date_format(utc_date(timestamp), "yyyy-MM")
