"""Build the cleaned bookings dataset and its related reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayweave.operators.bookings import add_year
from stayweave.operators.gaps import (
    DEFAULT_IDLE_BAND,
    IdleBand,
    add_idle_days,
    summarise_gaps,
)
from stayweave.operators.hotels import join_listings
from stayweave.operators.joins import lookup_join
from stayweave.operators.messages import HOTEL_FIELDS
from stayweave.operators.partitioning import is_hot_key, apply_with_skew_handling
from stayweave.workspace import materialize

_REPORTED_FIELDS = ("Name", "Country", "City", "Geohash")


def build_cleaned_bookings(
    bookings: DataFrame, listings: DataFrame, gap_summary: DataFrame
) -> DataFrame:
    """Return the bookings of valid hotels, enriched with idle days, hotel details and `year`.

    `gap_summary` is the output of `summarise_gaps` for these bookings. Nothing is deduplicated: a
    hotel with two listings yields each of its bookings twice.

    Invalid and unknown hotels are filtered out before any sort. For non-skewed hotels, that
    filter, the window and the listings join share one shuffle.
    """
    listing_counts = listings.groupBy("hotel_id").agg(F.count("*").alias("listings"))
    # Bookings of dropped hotels are shuffled too, so those hotels also need a size estimate.
    hotel_sizes = materialize(
        gap_summary.join(listing_counts, "hotel_id", "left")
        .withColumn("valid", F.expr("gaps = 0 AND listings IS NOT NULL"))
        .selectExpr("hotel_id", "valid", "bookings * IF(valid, listings, 1) AS rows")
    )
    valid_hotels = hotel_sizes.where("valid")
    hotel_details = listings.select("hotel_id", *HOTEL_FIELDS)

    def clean_regular_hotels(df: DataFrame) -> DataFrame:
        valid_bookings = df.join(
            valid_hotels.select("hotel_id"), "hotel_id", "semi"
        ).select(*df.columns)
        with_idle_days = add_idle_days(valid_bookings, whole_hotels=True)
        return with_idle_days.join(hotel_details, "hotel_id").select(
            *with_idle_days.columns, *HOTEL_FIELDS
        )

    def clean_hot_hotels(df: DataFrame) -> DataFrame:
        # Materialize these hotels' listings separately so Spark sees how small they are and
        # broadcasts them, instead of shuffling each hotel's bookings into a single task.
        hot_hotels = valid_hotels.where(is_hot_key())
        hot_listings = materialize(
            lookup_join(
                hotel_details, hot_hotels.select("hotel_id"), "hotel_id", "semi"
            )
        )
        valid_bookings = lookup_join(
            df, materialize(hot_hotels.select("hotel_id")), "hotel_id", "semi"
        )
        with_idle_days = add_idle_days(
            valid_bookings, expected_rows=hot_hotels.agg(F.sum("rows")).first()[0] or 0
        )
        return join_listings(with_idle_days, hot_listings)

    with_hotel_id = bookings.where(F.col("hotel_id").isNotNull())
    return add_year(
        apply_with_skew_handling(
            with_hotel_id,
            "hotel_id",
            clean_regular_hotels,
            clean_hot_hotels,
            hotel_sizes,
        )
    )


def get_cleaned_schema(bookings: DataFrame, listings: DataFrame) -> StructType:
    """Return the output schema of `build_cleaned_bookings` without running a Spark job."""
    return add_year(join_listings(add_idle_days(bookings), listings)).schema


def describe_invalid_hotels(
    invalid_hotels: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return one row per listing of an invalid hotel, with its largest suspicious gap."""
    with_details = join_listings(invalid_hotels, listings, _REPORTED_FIELDS)
    return with_details.select("hotel_id", *_REPORTED_FIELDS, "max_idle_days")


def count_cleaned_by(
    bookings: DataFrame,
    listings: DataFrame,
    field: str,
    band: IdleBand = DEFAULT_IDLE_BAND,
) -> DataFrame:
    """Count cleaned rows grouped by a hotel field, without building the cleaned dataset."""
    valid_hotels = summarise_gaps(bookings, band).where(F.col("gaps") == 0)
    booking_counts = lookup_join(
        listings.select("hotel_id", field), valid_hotels, "hotel_id"
    )
    return booking_counts.groupBy(field).agg(F.sum("bookings").alias("count"))
