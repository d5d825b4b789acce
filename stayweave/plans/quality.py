"""Data quality jobs that quarantine invalid rows and report which rows are dropped, and why."""

from __future__ import annotations

from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.operators import audits, gaps, screening, validation
from stayweave.operators.bookings import repair_dates
from stayweave.operators.messages import HOTEL_PAYLOAD, MESSAGE_ORDER, decode_hotels
from stayweave.operators.profiling import profile_columns
from stayweave.plans.inputs import Inputs, Source
from stayweave.sources.files import read_weather
from stayweave.sources.sinks import write_parquet
from stayweave.workspace import materialize


def profile_raw_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each input column: missing, blank and distinct counts, and top value frequency.

    Values are compared without parsing. All fields of a malformed hotel payload count as missing.
    """
    inputs = Inputs(spark, source)
    tables = {
        "bookings": inputs.raw_bookings(),
        "hotels": decode_hotels(inputs.hotel_records()).select(*HOTEL_PAYLOAD),
        "weather": inputs.weather(),
    }
    profiles = (
        profile_columns(df).select(F.lit(name).alias("source"), "*")
        for name, df in tables.items()
    )
    return reduce(lambda acc, df: acc.union(df), profiles)


def quarantine_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Write repaired `accepted_bookings` and raw `rejected_bookings`; return the rejected rows.

    A booking is rejected for a missing id, a missing or unknown hotel, an unparseable date, or a
    stay of zero or more than 30 nights. Other jobs would silently drop these rows or classify them
    as erroneous.
    """
    inputs = Inputs(spark, source)
    accepted_path, rejected_path = map(
        inputs.output, ("accepted_bookings", "rejected_bookings")
    )
    published_hotel_ids = materialize(inputs.listings().select("hotel_id").distinct())
    validated_df = validation.validate_bookings(
        inputs.raw_bookings(), published_hotel_ids
    )
    write_parquet(repair_dates(validation.accepted(validated_df)), accepted_path)
    rejected_df = write_parquet(validation.rejected(validated_df), rejected_path)
    return rejected_df.select("id", "hotel_id", "srch_ci", "srch_co", "reason")


def quarantine_hotel_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Write decoded `accepted_hotels` and undecoded `rejected_hotels`; return the rejected rows.

    A message is rejected if it is malformed or lacks an integer id (the join key for bookings),
    a name (required for reporting) or a valid geohash (the join key for weather).
    """
    inputs = Inputs(spark, source)
    accepted_path, rejected_path = map(
        inputs.output, ("accepted_hotels", "rejected_hotels")
    )
    records = inputs.hotel_records()
    # Materialize so that both outputs come from the same read of the topic.
    validated_df = materialize(validation.validate_hotel_records(records))
    accepted_df = validation.accepted(validated_df).select(
        "hotel_id", *HOTEL_PAYLOAD, *MESSAGE_ORDER
    )
    write_parquet(accepted_df, accepted_path)
    rejected_df = validation.rejected(validated_df).select(
        *records.columns, F.col("Id").alias("raw_id"), "reason"
    )
    written_df = write_parquet(rejected_df, rejected_path)
    return written_df.select("msg_partition", "msg_offset", "raw_id", "reason")


def quarantine_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Write `accepted_weather` and `rejected_weather`; return the rejected rows with their source.

    A reading is rejected for invalid coordinates, an invalid date or temperature, inconsistent
    Celsius and Fahrenheit values, or a year/month/day partition that does not match its date.
    """
    inputs = Inputs(spark, source)
    accepted_path, rejected_path = map(
        inputs.output, ("accepted_weather", "rejected_weather")
    )
    tables = [
        read_weather(spark, path).withColumn("source", F.lit(PurePosixPath(path).stem))
        for path in inputs.config.required("weather")
    ]
    readings = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    validated_df = validation.validate_weather(readings)
    write_parquet(validation.accepted(validated_df), accepted_path)
    rejected_df = write_parquet(validation.rejected(validated_df), rejected_path)
    return rejected_df.select(
        "source", "lat", "lng", "wthr_date", "avg_tmpr_c", "avg_tmpr_f", "reason"
    )


def screen_weather_by_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Write spatial outliers to `outlying_weather` and the other readings to `screened_weather`.

    A reading is an outlier if at least 3 other sites within 50 km report on the same day and it
    differs from their median by more than 10 degrees Celsius. Returns the union of both outputs.
    """
    inputs = Inputs(spark, source)
    inliers_path, outliers_path = map(
        inputs.output, ("screened_weather", "outlying_weather")
    )
    screened_df = materialize(screening.screen_by_neighbours(inputs.weather()))
    is_outlier = F.col("status") == screening.OUTLIER
    inliers_df = write_parquet(screened_df.where(~is_outlier), inliers_path)
    return inliers_df.union(write_parquet(screened_df.where(is_outlier), outliers_path))


def reconcile_cleaning(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the cleaning job's row counts with the raw bookings, per year and outcome.

    `input_rows` sums to the raw booking count and `output_rows` to the cleaned count. The latter
    can exceed the number of bookings kept because repeated hotel messages fan out the join.
    """
    inputs = Inputs(spark, source)
    return audits.count_cleaning_outcomes(
        inputs.bookings(), inputs.listings(), inputs.band
    )


def reconcile_stay_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the statistics job's row counts with the raw bookings, per outcome.

    A row is dropped for an unknown hotel, a missing id, no nights, missing weather, a mean
    temperature at or below 0 degrees Celsius, or a missing hotel name, checked in that order.
    All other rows are counted. `counted_pairs` is how many times they appear in the report.
    """
    inputs = Inputs(spark, source)
    return audits.count_statistics_outcomes(
        inputs.bookings(), inputs.listings(), inputs.climate()
    )


def unknown_hotel_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find booked hotel ids that were never published to the hotel topic.

    Both the cleaning job and the statistics job drop these bookings.
    """
    inputs = Inputs(spark, source)
    return audits.find_unpublished_hotels(inputs.bookings(), inputs.listings())


def audit_hotel_geohashes(spark: SparkSession, source: Source) -> DataFrame:
    """Check each hotel's supplied geohash, its weather join key, against its coordinates.

    Returns one row per hotel, from its latest message. `status` is `no_point`, `missing`, `match`
    or `differs`. The comparison is case-sensitive, since an uppercase geohash joins to no weather.
    """
    hotels = Inputs(spark, source).hotels("Latitude", "Longitude", "Geohash")
    return audits.compare_geohashes(hotels)


def reconcile_weather_feeds(spark: SparkSession, source: Source) -> DataFrame:
    """The cells and days on which the weather files and the weather topic disagree.

    Both feeds are placed by their coordinates, and only dates that the topic has are compared.
    `status` is `files_only`, `topic_only` or `differs`.
    """
    inputs = Inputs(spark, source)
    return audits.compare_weather_feeds(inputs.weather(), inputs.weather_messages())


def double_submitted_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find stays that the same guest booked under multiple ids, which inflate all counts.

    Returns one row per guest, hotel, check-in and check-out date. Duplicate rows of a single id
    are not reported.
    """
    return audits.find_double_submissions(Inputs(spark, source).bookings())


def reused_booking_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find booking ids shared by multiple distinct stays.

    The statistics job assigns the same stay type and temperature to all stays with the same id.
    """
    return audits.find_reused_ids(Inputs(spark, source).bookings())


def topic_partition_health(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing offsets, backdated records and malformed payloads per topic partition."""
    inputs = Inputs(spark, source)
    hotels = decode_hotels(inputs.hotel_records())
    weather = inputs.weather_messages()
    return audits.summarise_partition_health(
        hotels.unionByName(weather, allowMissingColumns=True)
    )


def weather_site_health(spark: SparkSession, source: Source) -> DataFrame:
    """Report each site's missing days, out-of-range values and longest run of a constant value."""
    return audits.summarise_site_health(Inputs(spark, source).weather())


def idle_band_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Count the hotels and bookings that cleaning would remove at each minimum gap threshold.

    Returns one row per `min_gap`, from 2 days to the idle band's upper bound. Unpublished hotels
    are included.
    """
    inputs = Inputs(spark, source)
    return gaps.compute_band_sensitivity(inputs.bookings(), inputs.band.longest)
