"""The cleaning job, its reports, and its intermediate steps as standalone plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.operators import gaps
from stayweave.operators.bookings import add_year, parse_dates
from stayweave.operators.cleaning import (
    build_cleaned_bookings,
    count_cleaned_by,
    describe_invalid_hotels,
)
from stayweave.operators.hotels import join_listings
from stayweave.plans.inputs import Inputs, Source
from stayweave.sources.sinks import PREVIEW_ROWS, preview, write_by_year
from stayweave.workspace import materialize

_STAY = ("id", "hotel_id", "srch_ci", "srch_co")


def clean_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Repair dates, drop hotels with suspicious gaps, add hotel details and partition by year.

    Prints the invalid hotels and the counts per name and city, overwrites the `cleaned_bookings`
    output, and returns the written data.
    """
    inputs = Inputs(spark, source)
    bookings = inputs.bookings()
    output_path = inputs.output("cleaned_bookings")
    listings = materialize(inputs.listings())
    gap_summary = materialize(gaps.summarise_gaps(bookings, inputs.band))
    preview(describe_invalid_hotels(gaps.filter_invalid_hotels(gap_summary), listings))
    cleaned = write_by_year(
        build_cleaned_bookings(bookings, listings, gap_summary), output_path
    )
    for group_col in ("Name", "City"):
        preview(cleaned.groupBy(group_col).count())
    return cleaned


def invalid_hotel_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the hotels removed by cleaning, with their details and largest suspicious gap.

    Returns one row per hotel message, so unpublished hotels do not appear. Longer gaps are treated
    as seasonal closures and excluded from `max_idle_days`. Prints a preview.
    """
    return _preview_report(_get_invalid_listings(Inputs(spark, source)))


def worst_invalid_hotels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top rows of the invalid hotel report by largest gap, in deterministic order."""
    report = _get_invalid_listings(Inputs(spark, source))
    return _preview_report(
        report.orderBy(F.desc("max_idle_days"), *report.columns).limit(PREVIEW_ROWS)
    )


def cleaned_bookings_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Count cleaned bookings per hotel name.

    Hotels that share a name are counted together, and null names form their own group. Prints a
    preview.
    """
    return _preview_report(_count_cleaned_bookings(Inputs(spark, source), "Name"))


def cleaned_bookings_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Count cleaned bookings per city name.

    Cities with the same name in different countries are counted together. Prints a preview.
    """
    return _preview_report(_count_cleaned_bookings(Inputs(spark, source), "City"))


def parse_booking_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Parse check-in and check-out dates without swapping reversed pairs."""
    return parse_dates(Inputs(spark, source).raw_bookings()).select(*_STAY)


def repair_booking_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return all booking columns with dates parsed and reversed pairs swapped and flagged.

    Each date is parsed from the start of its string and is null if invalid. `swap_ci_co` is true
    or null. No rows are dropped.
    """
    return Inputs(spark, source).bookings()


def label_booking_years(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the year from each raw check-in string, or `Unknown` unless it is exactly a date.

    Dates are not cleaned or swapped first, so this shows how the raw data would be partitioned.
    """
    return add_year(Inputs(spark, source).raw_bookings().select("id", "srch_ci"))


def store_bookings_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Overwrite the `bookings_by_year` output with all repaired bookings, partitioned by year."""
    inputs = Inputs(spark, source)
    return write_by_year(add_year(inputs.bookings()), inputs.output("bookings_by_year"))


def booking_idle_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each booking with its hotel's previous check-in date and the gap in days.

    When a hotel has several check-ins on one day, one row gets the gap and the others get 0.
    Bookings with a null `hotel_id` are grouped as a single hotel.
    """
    return gaps.add_idle_days(
        Inputs(spark, source).bookings().select("id", "hotel_id", "srch_ci")
    )


def suspicious_check_in_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each gap that makes a hotel invalid, identified by the check-in that ends it."""
    inputs = Inputs(spark, source)
    check_in_days = gaps.aggregate_check_in_days(
        inputs.bookings().where(F.col("hotel_id").isNotNull())
    )
    return gaps.filter_suspicious_gaps(check_in_days, inputs.band).select(
        "hotel_id", "srch_ci", "idle_days"
    )


def invalid_hotel_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return hotels with a suspicious gap, published or not, and their largest such gap."""
    inputs = Inputs(spark, source)
    return gaps.invalid_hotels(inputs.bookings(), inputs.band)


def bookings_of_valid_hotels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bookings, excluding those of hotels with a suspicious gap."""
    inputs = Inputs(spark, source)
    bookings = inputs.bookings().select(*_STAY)
    return gaps.exclude_hotels(bookings, gaps.invalid_hotels(bookings, inputs.band))


def bookings_with_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Join each booking to every published listing of its hotel."""
    inputs = Inputs(spark, source)
    return join_listings(inputs.bookings().select(*_STAY), inputs.listings())


def _get_invalid_listings(inputs: Inputs) -> DataFrame:
    invalid_hotels = gaps.invalid_hotels(inputs.bookings(), inputs.band)
    return describe_invalid_hotels(invalid_hotels, inputs.listings())


def _count_cleaned_bookings(inputs: Inputs, group_col: str) -> DataFrame:
    return count_cleaned_by(
        inputs.bookings(), inputs.listings(), group_col, inputs.band
    )


def _preview_report(report: DataFrame) -> DataFrame:
    """Print a preview and return the full report, materialized so it is computed only once."""
    materialized = materialize(report)
    preview(materialized)
    return materialized


# Plans that print their own output.
PRINTING = (
    clean_bookings,
    invalid_hotel_report,
    worst_invalid_hotels,
    cleaned_bookings_by_name,
    cleaned_bookings_by_city,
)
