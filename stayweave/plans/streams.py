"""Streaming jobs. Each processes all available input and returns its output table's contents.

Results are independent of arrival order, micro-batch size and restarts. Hotel data and weather
files used only for static lookups are read once, at stream startup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayweave.config import Topic
from stayweave.operators.joins import lookup_join
from stayweave.operators.messages import decode_weather
from stayweave.operators.temperatures import filter_warm
from stayweave.plans.inputs import Inputs, Source
from stayweave.sources.sinks import read_by_year, years_side_by_side
from stayweave.sources.stored import DayPartitionedTable, Journal, KeyedTable
from stayweave.sources.topics import read_archive, stream_topic
from stayweave.streaming import bookings, runner, sessions, topics
from stayweave.workspace import materialize


def stream_hotel_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the latest record for each hotel into `hotel_directory`.

    The latest record is selected by message timestamp, regardless of arrival order. `messages` is
    the total number of messages for the hotel.
    """
    inputs = Inputs(spark, source)
    table = KeyedTable(spark, inputs.output("hotel_directory"), ["hotel_id"])
    directory = topics.hotel_directory(inputs.hotel_stream(table.path))
    return _run_stream_to_table(table, runner.upsert_changes(directory, table), inputs)


def stream_daily_cell_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert daily mean temperatures per cell into `topic_daily_weather`, including late data.

    Cells are keyed by the geohash in each message. `readings` also counts readings with no value.
    """
    inputs = Inputs(spark, source)
    table = KeyedTable(
        spark, inputs.output("topic_daily_weather"), ["geohash", "wthr_date"]
    )
    daily_weather = topics.aggregate_daily_topic_weather(
        inputs.weather_stream(table.path)
    )
    return _run_stream_to_table(
        table, runner.upsert_changes(daily_weather, table), inputs
    )


def stream_enriched_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Append repaired bookings with hotel details to `enriched_bookings`, partitioned by year.

    Each booking is written once. Bookings with no matching hotel are kept with null details, and
    hotels are not filtered for booking gaps.
    """
    inputs = Inputs(spark, source)
    output_path = inputs.output("enriched_bookings")
    hotel_columns = ("Name", "Country", "City", "Geohash")
    enriched_df = bookings.enriched_bookings(
        inputs.booking_stream(), materialize(inputs.hotels(*hotel_columns))
    )
    writer = (
        enriched_df.writeStream.format("parquet")
        .partitionBy("year")
        .option("path", output_path)
    )
    with years_side_by_side(spark):
        runner.run(writer, output_path, inputs.config.trigger_interval)
    output_df = read_by_year(spark, output_path, enriched_df.schema)
    return output_df.select(
        "id", "hotel_id", "srch_ci", "srch_co", "swap_ci_co", *hotel_columns, "year"
    )


def stream_distinct_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate redelivered bookings and append the distinct rows to `distinct_bookings`.

    Rows are duplicates only if they match on every column, not just the id.
    """
    inputs = Inputs(spark, source)
    table = Journal(spark, inputs.output("distinct_bookings"))
    return _run_stream_to_table(
        table, bookings.append_deduplicated(inputs.booking_stream(), table), inputs
    )


def stream_invalid_hotels(spark: SparkSession, source: Source) -> DataFrame:
    """Maintain `invalid_hotels`, deleting hotels whose gaps are filled by later bookings."""
    inputs = Inputs(spark, source)
    table = KeyedTable(spark, inputs.output("invalid_hotels"), ["hotel_id"])
    gaps = bookings.detect_suspicious_gaps(inputs.booking_stream(), inputs.band)
    return _run_stream_to_table(
        table, runner.upsert_changes(gaps, table, keep="gaps > 0"), inputs
    )


def stream_stay_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Maintain `live_stay_statistics`, counting each booking under its hotel's latest name.

    Unlike in the batch job, rows that share an id are classified independently, and a hotel with
    multiple listings is counted once.
    """
    inputs = Inputs(spark, source)
    table = KeyedTable(spark, inputs.output("live_stay_statistics"), ["name"])
    cell_means = inputs.climate().withColumn(
        "avg_tmpr_c", F.try_divide("sum_c", "count_c")
    )
    hotels = lookup_join(
        inputs.hotels("Name", "Geohash"),
        filter_warm(cell_means),
        {"Geohash": "geohash"},
    )
    warm_hotels = materialize(hotels.select("hotel_id", "Name"))
    return _run_stream_to_table(
        table, bookings.count_stays(inputs.booking_stream(), warm_hotels, table), inputs
    )


def stream_booking_feed_health(spark: SparkSession, source: Source) -> DataFrame:
    """Maintain hourly booking counts and data quality metrics in `feed_health`.

    The metrics count reversed dates, unparseable dates, and missing or unknown hotels. Rows without
    a booking timestamp are grouped under a null hour.
    """
    inputs = Inputs(spark, source)
    table = KeyedTable(spark, inputs.output("feed_health"), ["hour_start"])
    hotels = materialize(inputs.listings().select("hotel_id").distinct())
    return _run_stream_to_table(
        table,
        bookings.count_feed_health(inputs.booking_stream(), hotels, table),
        inputs,
    )


def stream_guest_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each guest's bookings and maintain the result in `guest_sessions`.

    A session ends after more than 30 minutes of inactivity. A late-arriving booking can merge two
    sessions.
    """
    inputs = Inputs(spark, source)
    table = KeyedTable(
        spark, inputs.output("guest_sessions"), ["user_id", "session_start"]
    )
    activity_table = DayPartitionedTable(spark, f"{table.path}/_activity")
    return _run_stream_to_table(
        table,
        sessions.track_sessions(inputs.booking_stream(), activity_table, table),
        inputs,
    )


def stream_check_in_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Join bookings to weather readings on cell and check-in date, appending to `check_in_weather`.

    The stream-stream join emits a match as soon as both rows have arrived, in either order.
    """
    inputs = Inputs(spark, source)
    table = Journal(spark, inputs.output("check_in_weather"))
    hotels = materialize(inputs.hotels("Geohash"))
    joined_df = bookings.join_check_in_weather(
        inputs.booking_stream(),
        decode_weather(inputs.weather_stream(table.path)),
        hotels,
        busy=bookings.get_skewed_cells(inputs.raw_bookings(), hotels, table.path),
    )
    return _run_stream_to_table(table, runner.append_rows(joined_df, table), inputs)


def archive_hotel_topic(spark: SparkSession, source: Source) -> DataFrame:
    """Archive new hotel topic records before the broker's retention policy deletes them.

    Otherwise, both core jobs would drop all bookings for a hotel whose only message has expired.
    Writes to the topic's `archive` path if set, or to the `hotel_topic_archive` output.
    """
    return _archive(Inputs(spark, source), "hotel_topic")


def archive_weather_topic(spark: SparkSession, source: Source) -> DataFrame:
    """Archive new weather topic records before the broker's retention policy deletes them.

    Otherwise, a cell's mean temperature would cover only the topic's retention period. Writes to
    the topic's `archive` path if set, or to the `weather_topic_archive` output.
    """
    return _archive(Inputs(spark, source), "weather_topic")


def _archive(inputs: Inputs, name: str) -> DataFrame:
    topic = inputs.config.required(name)
    configured_path = topic.archive if isinstance(topic, Topic) else None
    archive_path = configured_path or inputs.output(f"{name}_archive")
    writer = topics.archive_records(stream_topic(inputs.spark, topic), archive_path)
    runner.run(writer, archive_path, inputs.config.trigger_interval)
    return read_archive(inputs.spark, archive_path)


def _run_stream_to_table(
    table: KeyedTable | Journal, writer: DataStreamWriter, inputs: Inputs
) -> DataFrame:
    runner.run(writer, table.path, inputs.config.trigger_interval)
    return table.read()
