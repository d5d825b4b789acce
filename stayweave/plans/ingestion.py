"""Ingestion jobs that load the raw inputs as tables."""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.operators.messages import HOTEL_PAYLOAD, WEATHER_PAYLOAD, decode_hotels
from stayweave.operators.weather import consolidate_readings, add_geohash
from stayweave.plans.inputs import Inputs, Source
from stayweave.sources.files import read_weather_by_location
from stayweave.sources.sinks import write_partitioned

_POSITION = ("msg_partition", "msg_offset")


def raw_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Read the booking files unmodified, using their embedded schema."""
    return Inputs(spark, source).raw_bookings()


def hotel_topic_records(spark: SparkSession, source: Source) -> DataFrame:
    """Read all retained records from the hotel topic without decoding them."""
    return Inputs(spark, source).hotel_records()


def weather_topic_records(spark: SparkSession, source: Source) -> DataFrame:
    """Read all retained records from the weather topic without decoding them."""
    return Inputs(spark, source).weather_records()


def decode_hotel_topic(spark: SparkSession, source: Source) -> DataFrame:
    """Decode each hotel record into its string fields and the `hotel_id` join key.

    Strings are preserved exactly. A malformed payload yields null fields and never fails the job.
    """
    decoded_df = decode_hotels(Inputs(spark, source).hotel_records())
    return decoded_df.select(*_POSITION, *HOTEL_PAYLOAD, "hotel_id")


def decode_weather_topic(spark: SparkSession, source: Source) -> DataFrame:
    """Decode each weather record into typed fields, which are null for a malformed payload."""
    return Inputs(spark, source).weather_messages().select(*_POSITION, *WEATHER_PAYLOAD)


def merge_weather_files(spark: SparkSession, source: Source) -> DataFrame:
    """Old and new weather files as one table, each reading tagged with its cell.

    Values are unchanged. A column that a file lacks is null, as is the cell of an unusable point.
    """
    return add_geohash(Inputs(spark, source).weather())


def consolidate_weather_archive(spark: SparkSession, source: Source) -> DataFrame:
    """Overwrite `weather_archive` with one temperature per site and day.

    The temperature is the median from the highest-priority `source` with data for that day: the
    weather locations in reverse order, then the topic. `readings` counts the readings from all
    sources. The output is partitioned by year and month.
    """
    inputs = Inputs(spark, source)
    output_path = inputs.output("weather_archive")
    locations = inputs.config.required("weather")
    source_names = F.lit([PurePosixPath(location).stem for location in locations])
    reading_columns = ["lat", "lng", "wthr_date", "avg_tmpr_c", "avg_tmpr_f"]
    files_df = read_weather_by_location(spark, *locations).select(
        *reading_columns,
        F.get(source_names, "location").alias("source"),
        (-F.col("location")).alias("priority"),
    )
    topic_df = inputs.weather_messages().select(
        *reading_columns, F.lit("weather_messages"), F.lit(1)
    )
    daily_df = consolidate_readings(files_df.union(topic_df))
    return write_partitioned(
        daily_df.hint("rebalance", "year", "month"), output_path, "year", "month"
    )


def weather_site_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reading count and geohash for each weather site."""
    return add_geohash(Inputs(spark, source).weather().groupBy("lat", "lng").count())
