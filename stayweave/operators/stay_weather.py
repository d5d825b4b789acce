"""Metrics relating stays to the weather on their dates. `hotels` has one row per hotel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from stayweave.functions.stays import has_children, has_nights, stay_nights
from stayweave.operators.bookings import classify_stays
from stayweave.operators.joins import lookup_join
from stayweave.operators.temperatures import attach_night_weather


def compute_temperature_trends(
    bookings: DataFrame, hotels: DataFrame, series: DataFrame
) -> DataFrame:
    """Compute each stay's mean temperature and first-to-last change over nights with weather data."""
    valid_bookings = bookings.where(has_nights()).select(
        "id", "hotel_id", "srch_ci", "srch_co"
    )
    stays = lookup_join(
        valid_bookings, hotels.select("hotel_id", "Geohash"), "hotel_id"
    )
    return attach_night_weather(stays, series).select(
        "id",
        "hotel_id",
        "srch_ci",
        stay_nights().alias("nights"),
        F.col("count_c").alias("covered_nights"),
        snap_to_zero(F.try_divide("sum_c", "count_c")).alias("mean_c"),
        snap_to_zero(F.col("last_c") - F.col("first_c")).alias("trend_c"),
    )


def compute_weather_coverage(
    bookings: DataFrame, hotels: DataFrame, series: DataFrame
) -> DataFrame:
    """Compute days with weather data and the share of nights covered per hotel, booked or not."""
    hotel_cells = hotels.select("hotel_id", "Geohash")
    valid_bookings = bookings.where(has_nights()).select(
        "hotel_id", "srch_ci", "srch_co"
    )
    stays = attach_night_weather(
        lookup_join(valid_bookings, hotel_cells, "hotel_id"), series
    )
    booked_nights = stays.groupBy("hotel_id").agg(
        F.sum(stay_nights()).alias("nights"), F.sum("count_c").alias("covered_nights")
    )
    cell_weather_days = series.groupBy("geohash").agg(
        F.sum(F.size("readings")).alias("weather_days")
    )
    hotel_weather_days = lookup_join(
        hotel_cells, cell_weather_days, {"Geohash": "geohash"}, "left"
    )
    return (
        hotel_weather_days.join(booked_nights, "hotel_id", "left")
        .select("hotel_id", "weather_days", "nights", "covered_nights")
        .fillna(0)
        .withColumn("coverage", F.try_divide("covered_nights", "nights"))
    )


def compute_stay_mix_by_band(
    bookings: DataFrame, hotels: DataFrame, daily: DataFrame, band_width_c: int = 5
) -> DataFrame:
    """Count bookings, family bookings and nights per stay type and check-in temperature band."""
    stays = lookup_join(
        bookings.where(has_nights()), hotels.select("hotel_id", "Geohash"), "hotel_id"
    )
    check_ins = (
        classify_stays(stays)
        .groupBy("Geohash", "srch_ci", "stayType")
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(has_children()).alias("family_bookings"),
            F.sum(stay_nights()).alias("nights"),
        )
    )
    band_index = F.floor(F.col("avg_tmpr_c") / band_width_c).try_cast("int")
    band_lower_bound = F.try_multiply(band_index, F.lit(band_width_c))
    daily_bands = daily.select("geohash", "wthr_date", band_lower_bound.alias("band_c"))
    return (
        lookup_join(
            check_ins,
            daily_bands,
            {"Geohash": "geohash", "srch_ci": "wthr_date"},
            "left",
        )
        .groupBy("band_c", "stayType")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("bookings", "family_bookings", "nights")
            )
        )
    )


def compute_check_in_correlation(
    bookings: DataFrame, hotels: DataFrame, daily: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of daily check-ins and temperature per cell with hotels."""
    hotel_cells = hotels.select("hotel_id", F.col("Geohash").alias("geohash"))
    check_ins = (
        lookup_join(bookings, hotel_cells, "hotel_id")
        .groupBy("geohash", F.col("srch_ci").alias("wthr_date"))
        .agg(F.count("*").alias("check_ins"))
    )
    daily_metrics = daily.join(check_ins, ["geohash", "wthr_date"], "left").fillna(
        0, "check_ins"
    )
    columns = ("check_ins", "avg_tmpr_c")
    has_variance = [F.max(name) - F.min(name) > ZERO_TOLERANCE for name in columns]
    # `corr` fails on a constant series when ANSI mode is on.
    pearson = F.try_divide(
        F.covar_pop(*columns), F.stddev_pop(columns[0]) * F.stddev_pop(columns[1])
    )
    cell_stats = daily_metrics.groupBy("geohash").agg(
        F.count("*").alias("days"),
        F.sum("check_ins").alias("check_ins"),
        F.when(has_variance[0] & has_variance[1], snap_to_zero(pearson)).alias(
            "correlation"
        ),
    )
    return cell_stats.join(hotel_cells.select("geohash").distinct(), "geohash", "semi")
