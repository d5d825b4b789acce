"""Reports on hotel occupancy, booking volume, duplicates and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.operators import gaps, matching, occupancy, reports
from stayweave.operators.hotels import add_coordinates, attach_listing_as_of
from stayweave.operators.spatial import cluster_within_radius
from stayweave.plans.inputs import Inputs, Source
from stayweave.workspace import materialize

WALKING_DISTANCE_KM = 0.5


def hotel_nightly_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Count stays, arrivals and rooms per hotel and occupied night.

    Unpublished hotels are included. A null room count is treated as zero.
    """
    return occupancy.compute_nightly_occupancy(Inputs(spark, source).bookings())


def hotel_vacant_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Find each hotel's vacant periods, which check-in gaps alone cannot identify.

    Returns one row per run of consecutive vacant nights between the hotel's first and last stay.
    """
    return occupancy.find_vacant_periods(Inputs(spark, source).bookings())


def hotel_seasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return each hotel's operating seasons, with the bookings and suspicious gaps in each."""
    inputs = Inputs(spark, source)
    return gaps.split_into_seasons(inputs.bookings(), inputs.band)


def hotel_stay_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count stay types per hotel and party type, without filtering on weather or dates.

    Stays with no nights or missing dates count as erroneous. `most_popular_stay_types` lists all
    types tied for the highest count.
    """
    inputs = Inputs(spark, source)
    return reports.compute_stay_mix(inputs.bookings(), inputs.hotels("Name"))


def bookings_with_hotel_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per booking with its hotel's details as of the booking time.

    The details are null if the hotel had not been published by then. Later messages never change a
    row.
    """
    inputs = Inputs(spark, source)
    bookings = inputs.raw_bookings().select("id", "hotel_id", "booked_at")
    return attach_listing_as_of(
        bookings, inputs.listings(), "booked_at", ("Name", "City", "Geohash")
    )


def booking_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up bookings, nights and guests of valid hotels by country, city and month.

    `level` ranges from 3 (city and month) to 0 (grand total). Guests are an exact distinct count
    per row, so they are not additive across levels.
    """
    inputs = Inputs(spark, source)
    bookings = inputs.bookings()
    invalid_hotels = gaps.invalid_hotels(bookings, inputs.band)
    valid_hotels = gaps.exclude_hotels(inputs.hotels("Country", "City"), invalid_hotels)
    return reports.roll_up_bookings(bookings, valid_hotels)


def top_hotels_per_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top three hotels by nights booked per city and year, including ties.

    All nights of a stay are attributed to its check-in year.
    """
    inputs = Inputs(spark, source)
    return reports.rank_busiest_hotels(
        inputs.bookings(), inputs.hotels("Name", "Country", "City")
    )


def approx_busiest_hotel_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find hotel names, including chains, that account for at least 0.2% of all bookings."""
    inputs = Inputs(spark, source)
    return reports.find_busiest_hotel_names(
        inputs.raw_bookings(), inputs.hotels("Name")
    )


def resolve_duplicate_hotels(spark: SparkSession, source: Source) -> DataFrame:
    """Group ids that refer to the same hotel by transitively matching names and addresses.

    Two hotels match if they share a geohash and either a name or an address, ignoring leading and
    trailing spaces and ASCII case. `group_id` is the smallest hotel id in the group.
    """
    hotels = Inputs(spark, source).hotels("Name", "Address", "Geohash")
    return matching.group_duplicate_listings(hotels).toDF(
        "hotel_id", "group_id", "group_size"
    )


def hotel_districts(
    spark: SparkSession, source: Source, radius_km: float = WALKING_DISTANCE_KM
) -> DataFrame:
    """Cluster hotels into districts by distance, regardless of city name or geohash cell.

    Hotels within `radius_km` (500 m by default) are linked transitively. Returns one row per hotel
    with valid coordinates. `district_id` is the smallest hotel id in the district.
    """
    with_coordinates = add_coordinates(
        Inputs(spark, source).hotels("Latitude", "Longitude")
    )
    hotels = materialize(
        with_coordinates.where(F.col("lat").isNotNull()).select(
            "hotel_id", "lat", "lng"
        )
    )
    districts = cluster_within_radius(hotels, "hotel_id", radius_km)
    return districts.toDF("hotel_id", "district_id", "district_size")


def similar_hotels_by_guests(spark: SparkSession, source: Source) -> DataFrame:
    """Find hotel pairs that share at least 10% of their guests: likely competitors or duplicates.

    `jaccard` is the Jaccard similarity (intersection over union) of the two guest sets. Hotels
    with fewer than five guests are excluded.
    """
    return matching.find_similar_hotels(Inputs(spark, source).raw_bookings())
