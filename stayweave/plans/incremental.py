"""Idempotent jobs that incrementally update a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayweave.incremental import deliveries
from stayweave.incremental.change_feed import build_change_feed
from stayweave.incremental.daily_weather import DailyWeatherTable
from stayweave.incremental.hotel_history import HotelHistory
from stayweave.plans.inputs import Inputs, Source
from stayweave.sources.sinks import write_partitioned
from stayweave.sources.stored import KeyedTable
from stayweave.workspace import materialize


def hotel_history(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the hotel topic into `hotel_history`, an SCD Type 2 table of hotel versions.

    A message with no changes creates no new version, and the current version has a null
    `valid_to`. Late and duplicate messages are supported.
    """
    inputs = Inputs(spark, source)
    history = HotelHistory(spark, inputs.output("hotel_history"))
    history.merge(inputs.listings())
    return history.read()


def upsert_late_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert late deliveries into `stored_bookings` by booking id.

    For each id, keep only the rows from its highest-numbered delivery. Rows with a null id are
    always kept. The original bookings are delivery 0. Deliveries may arrive out of order or in
    several parts.
    """
    inputs = Inputs(spark, source)
    table = _open_bookings_table(inputs)
    deliveries.upsert_deliveries(table, inputs.late_bookings())
    return table.read()


def refresh_cleaned_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Refresh `cleaned_bookings` with late deliveries, which can close or open a booking gap.

    The output matches a full recompute over the merged bookings. A hotel whose gap is filled has
    all its rows restored, and one with a new gap is removed from every year partition. Hotels
    published or changed since the last run are also reprocessed.
    """
    inputs = Inputs(spark, source)
    cleaned_table = deliveries.CleanedBookingsTable(
        spark, inputs.output("cleaned_bookings"), inputs.band
    )
    bookings_table = _open_bookings_table(inputs)
    listings = materialize(inputs.listings())
    cleaned_table.refresh(bookings_table, listings)
    deliveries.upsert_deliveries(bookings_table, inputs.late_bookings())
    refreshed_df = cleaned_table.refresh(bookings_table, listings)
    return refreshed_df.select("id", "hotel_id", "srch_ci", "srch_co", "Name", "year")


def booking_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Write the rows that each late delivery adds or removes to `booking_changes`.

    The change feed is partitioned by delivery. Applying the partitions in order to the original
    bookings reproduces the stored bookings, so consumers can sync without rereading that table.
    """
    inputs = Inputs(spark, source)
    output_path = inputs.output("booking_changes")
    changes = build_change_feed(inputs.raw_bookings(), inputs.late_bookings())
    return write_partitioned(changes, output_path, deliveries.DELIVERY)


def upsert_daily_cell_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Merge new files from each weather location, in order, into `daily_temperatures`.

    Late readings are added to the daily aggregate and never replace earlier ones. `change` records
    how the latest merge affected each row. Files are tracked by path and merged only once.
    """
    inputs = Inputs(spark, source)
    table = DailyWeatherTable(spark, inputs.output("daily_temperatures"))
    for path in inputs.config.required("weather"):
        table.merge(path)
    return table.read()


def _open_bookings_table(inputs: Inputs) -> KeyedTable:
    table = deliveries.booking_table(inputs.spark, inputs.output("stored_bookings"))
    deliveries.store_first_delivery(table, inputs.raw_bookings())
    return table
