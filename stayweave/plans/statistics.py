"""Plans for the stay statistics job, its variants and its intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.functions.stays import has_nights, stay_nights
from stayweave.operators import bookings as prepare
from stayweave.operators import statistics, temperatures
from stayweave.operators.hotels import join_listings
from stayweave.operators.sites import fill_missing_cells
from stayweave.operators.weather import (
    UNITS,
    aggregate_cell_climate,
    aggregate_supplied_cell_climate,
)
from stayweave.plans.cleaning import clean_bookings
from stayweave.plans.inputs import Inputs, Source
from stayweave.sources.sinks import read_csv, write_csv
from stayweave.workspace import materialize


def stay_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Count stays by hotel name and stay type where the mean temperature is above freezing.

    Overwrites the `stay_statistics` output with the report as CSV. A booking's temperature is the
    mean of its cell's daily means over the entire weather history, not just the nights of the stay.
    """
    inputs = Inputs(spark, source)
    output_path = inputs.output("stay_statistics")
    return _export_report_csv(_build_stay_report(inputs, inputs.climate()), output_path)


def stay_statistics_from_topic(spark: SparkSession, source: Source) -> DataFrame:
    """Compute stay statistics from the weather topic, using the geohash in each message.

    The supplied geohash is not validated. Overwrites the `stay_statistics_from_topic` output.
    """
    inputs = Inputs(spark, source)
    output_path = inputs.output("stay_statistics_from_topic")
    return _export_report_csv(
        _build_stay_report(
            inputs, aggregate_supplied_cell_climate(inputs.weather_messages())
        ),
        output_path,
    )


def cleaned_stay_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Run the cleaning job, then compute stay statistics from its output.

    Unlike `stay_statistics`, this excludes hotels with suspicious booking gaps. Overwrites the
    `cleaned_bookings` and `cleaned_stay_statistics` outputs.
    """
    inputs = Inputs(spark, source)
    output_path = inputs.output("cleaned_stay_statistics")
    counts = statistics.count_warm_stays_from_pairs(
        clean_bookings(spark, source), inputs.climate()
    )
    return _export_report_csv(statistics.build_stay_report(counts), output_path)


def stay_statistics_by_night_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Compute stay statistics using the mean temperature over each booking's nights.

    This can exclude a winter stay in a mild climate and include a summer stay in a cold one.
    Nights without weather data are ignored.
    """
    inputs = Inputs(spark, source)
    cell_series = temperatures.build_cell_series(inputs.daily_temperatures())
    counts = statistics.count_warm_stays_by_night_weather(
        inputs.bookings(), _listings(inputs), cell_series
    )
    return statistics.build_stay_report(counts)


def stay_statistics_with_nearest_site(spark: SparkSession, source: Source) -> DataFrame:
    """Compute stay statistics, using the nearest site for hotels whose cell has no weather data."""
    inputs = Inputs(spark, source)
    climate = materialize(inputs.climate())
    source_listings = inputs.listings().select(
        "hotel_id", "Name", "Latitude", "Longitude", "Geohash"
    )
    listings = materialize(
        fill_missing_cells(source_listings, inputs.weather(), climate)
    )
    return statistics.build_stay_report(
        statistics.count_warm_stays(inputs.bookings(), listings, climate)
    )


def export_stay_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Write the stay statistics as CSV and return the data read back from those files."""
    inputs = Inputs(spark, source)
    output_path = inputs.output("stay_statistics")
    report = _build_stay_report(inputs, inputs.climate())
    write_csv(report, output_path)
    return read_csv(spark, output_path, report.schema)


def stay_type_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count warm stays by hotel name and type, adding each name's max count and children flag."""
    return statistics.compute_stay_type_shares(warm_stays(spark, source))


def stay_counts_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Count warm stays per hotel name, including the null name, with one column per stay type."""
    inputs = Inputs(spark, source)
    return statistics.count_warm_stays(
        inputs.bookings(), _listings(inputs), inputs.climate()
    )


def most_popular_stay_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most frequent warm stay type and its count per hotel name, keeping ties."""
    return stay_counts_by_name(spark, source).select(
        "Name",
        F.greatest(*statistics.COUNT_COLUMNS).alias("count"),
        F.explode(statistics.most_common_stay_types()).alias("stayType"),
    )


def warm_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the detail rows for the stay statistics, one per warm booking and hotel listing.

    `days`, `avg_tmpr_c` and `stayType` are computed per booking id, while the dates and the
    children flag come from the individual row.
    """
    inputs = Inputs(spark, source)
    listings = _listings(inputs)
    bookings = prepare.flag_children(inputs.bookings()).select(
        "id", "hotel_id", "srch_ci", "srch_co", "with_children"
    )
    stays = temperatures.join_stays_with_climate(bookings, listings, inputs.climate())
    warm_df = temperatures.filter_warm(temperatures.attach_id_temperature(stays))
    return join_listings(
        prepare.classify_stays(warm_df, "days"), listings, ["Name"]
    ).select(
        "id",
        "hotel_id",
        "Name",
        "srch_ci",
        "srch_co",
        "days",
        "avg_tmpr_c",
        "stayType",
        "with_children",
    )


def booking_temperatures(spark: SparkSession, source: Source) -> DataFrame:
    """Return each booking id's stay length and the all-time mean temperature of its hotel's cell.

    No temperature filter is applied. `days` is the shortest stay for the id, and temperatures are
    null if the cell has no weather data. Bookings with a null id are grouped into one row.
    """
    inputs = Inputs(spark, source)
    stays = inputs.bookings().where(has_nights())
    climate = aggregate_cell_climate(inputs.weather(), UNITS)
    return temperatures.temperature_per_id(
        temperatures.join_stays_with_climate(stays, inputs.listings(), climate)
    )


def warm_booking_temperatures(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows of `booking_temperatures` that are above freezing."""
    return temperatures.filter_warm(booking_temperatures(spark, source))


def booking_cell_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stay and listing with its cell's weather day count and mean temperature."""
    inputs = Inputs(spark, source)
    listings = temperatures.attach_cell_climate(inputs.listings(), inputs.climate())
    stays = inputs.bookings().where(has_nights())
    return join_listings(stays, listings, ["Geohash", "sum_c", "count_c"]).select(
        "id",
        "hotel_id",
        "Geohash",
        stay_nights().alias("days"),
        F.coalesce("count_c", F.lit(0)).alias("weather_days"),
        F.try_divide("sum_c", "count_c").alias("avg_tmpr_c"),
    )


def expand_stay_nights(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each booking into one row per night stayed.

    The check-out date is excluded, and bookings with a missing date produce no rows.
    """
    nights = prepare.explode_nights(Inputs(spark, source).bookings())
    return nights.select("id", "hotel_id", "days", "night_offset", "stayedDay")


def booking_night_offsets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each booking with its night offsets from check-in as a comma-separated string."""
    offsets = prepare.add_night_offsets(Inputs(spark, source).bookings())
    return offsets.select(
        "id", "days", F.array_join("night_offsets", ",").alias("night_offsets")
    )


def booking_stay_types(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each booking row by stay type, based on its check-in and check-out dates."""
    classified_df = prepare.classify_stays(Inputs(spark, source).bookings())
    return classified_df.select(
        "id", "hotel_id", stay_nights().alias("days"), "stayType"
    )


def booking_children_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each booking with a flag indicating whether it includes children."""
    flagged_df = prepare.flag_children(Inputs(spark, source).raw_bookings())
    return flagged_df.select("id", "srch_children_cnt", "with_children")


def _listings(inputs: Inputs) -> DataFrame:
    """Materialize the hotel topic so that every step of a job reads the same snapshot."""
    return materialize(inputs.listings().select("hotel_id", "Name", "Geohash"))


def _build_stay_report(inputs: Inputs, climate: DataFrame) -> DataFrame:
    counts = statistics.count_warm_stays(inputs.bookings(), _listings(inputs), climate)
    return statistics.build_stay_report(counts)


def _export_report_csv(report: DataFrame, path: str) -> DataFrame:
    materialized_df = materialize(report)
    write_csv(materialized_df, path)
    return materialized_df
