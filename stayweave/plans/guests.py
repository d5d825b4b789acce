"""Reports on guest booking behaviour, travel patterns and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayweave.operators import estimates, features, guests, reports
from stayweave.operators.bookings import classify_stays
from stayweave.operators.graphs import page_rank
from stayweave.plans.inputs import Inputs, Source
from stayweave.sources.sinks import write_parquet

SAMPLE_PER_TYPE = 1000


def booking_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute booking lead time percentiles per channel and stay type.

    The median and 90th percentile are exact, in days from the UTC booking date to check-in.
    """
    return reports.compute_lead_time_percentiles(Inputs(spark, source).bookings())


def booking_pace(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cumulative bookings and nights per check-in month by weeks before arrival."""
    return reports.booking_pace(Inputs(spark, source).bookings())


def overlapping_guest_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Find stays that overlap the same guest's stay at another hotel.

    Returns one row per distinct stay. `clashes` counts the stays that share a night with it.
    Checking out of one hotel and into another on the same day is not an overlap.
    """
    return guests.find_overlapping_stays(Inputs(spark, source).bookings())


def guest_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each guest's back-to-back or overlapping stays into trips across hotels.

    Returns one row per trip, including single-stay trips, with booking and distinct hotel counts.
    """
    return guests.build_trips(Inputs(spark, source).bookings())


def guest_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly guest retention, with cohorts defined by the month of first check-in.

    `share` is the fraction of the cohort that checks in `months_since` months later.
    """
    return guests.build_cohorts(Inputs(spark, source).bookings())


def approx_distinct_guests(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct guests per country and month, and per country.

    Country subtotal rows have a null month. `bookings` is exact, and `guests` is typically
    accurate to within 1%.
    """
    inputs = Inputs(spark, source)
    return estimates.estimate_distinct_guests(
        inputs.bookings(), inputs.hotels("Country")
    )


def rank_hotels_by_guest_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Rank hotels by PageRank on the graph of guest transitions.

    An edge represents guests moving from one hotel to their next. `score` is the hotel's PageRank,
    and the scores sum to 1.
    """
    ranks = page_rank(guests.count_hotel_transitions(Inputs(spark, source).bookings()))
    return ranks.withColumnRenamed("node", "hotel_id")


def sample_bookings(
    spark: SparkSession, source: Source, size: int = SAMPLE_PER_TYPE, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of bookings, stratified by stay type, with sampling weights.

    Every stay type gets up to `size` rows, 1,000 by default. `weight` is the number of bookings
    that a sampled row represents.
    """
    classified = classify_stays(Inputs(spark, source).bookings())
    candidates = classified.select("id", "hotel_id", "srch_ci", "srch_co", "stayType")
    return estimates.stratified_sample(candidates, "stayType", size, seed)


def build_booking_features(spark: SparkSession, source: Source) -> DataFrame:
    """Overwrite `booking_features` with point-in-time guest and hotel features for each booking.

    Only rows booked strictly earlier are used, which prevents data leakage in model training.
    A feature is null if the booking is missing a value that it depends on.
    """
    inputs = Inputs(spark, source)
    output_path = inputs.output("booking_features")
    return write_parquet(
        features.build_point_in_time_features(inputs.bookings()), output_path
    )
