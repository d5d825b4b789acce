"""Aggregate weather readings by cell and day. NaN and infinite temperatures are treated as null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.functions.dates import parse_date
from stayweave.functions.geo import WEATHER_GRID, GeohashGrid, is_valid_coordinate
from stayweave.functions.numbers import finite, is_finite, snap_to_zero
from stayweave.operators.joins import lookup_join
from stayweave.operators.partitioning import apply_with_skew_handling
from stayweave.operators.projection import with_columns_once
from stayweave.operators.selection import compute_union_medians
from stayweave.workspace import materialize

UNITS = ("c", "f")
CELSIUS = ("c",)

_SITE_DAY = ["lat", "lng", "wthr_date"]
_SOURCE_DAY = ["key", *_SITE_DAY, "priority", "source"]


def add_geohash(
    points: DataFrame,
    lat: str = "lat",
    lng: str = "lng",
    grid: GeohashGrid = WEATHER_GRID,
) -> DataFrame:
    """Add `geohash`, which is null for invalid points. Coordinates may be numbers or strings."""
    cell = grid.cell(F.col(lat).try_cast("double"), F.col(lng).try_cast("double"))
    return add_geohash_from_cell(with_columns_once(points, {"cell": cell}), grid).drop(
        "cell"
    )


def add_geohash_from_cell(df: DataFrame, grid: GeohashGrid = WEATHER_GRID) -> DataFrame:
    """Add the `geohash` of each row's `cell`."""
    return with_columns_once(df, {"geohash": grid.name(F.col("cell"))})


def mean_temperatures() -> list[Column]:
    """Return aggregate expressions that average Celsius and Fahrenheit independently."""
    return [
        F.avg(finite(F.col(f"avg_tmpr_{unit}"))).alias(f"avg_tmpr_{unit}")
        for unit in UNITS
    ]


def aggregate_daily_weather(readings: DataFrame) -> DataFrame:
    """Return mean temperatures per cell and date string, with the earliest partition date.

    No readings are dropped: invalid coordinates and missing dates form their own groups.
    """
    partition_date = F.min(F.struct("year", "month", "day")).alias("filed")
    daily_means = (
        _add_cell(readings)
        .groupBy("cell", "wthr_date")
        .agg(*mean_temperatures(), partition_date)
    )
    return add_geohash_from_cell(daily_means).select(
        "geohash", "wthr_date", "avg_tmpr_f", "avg_tmpr_c", "filed.*"
    )


def aggregate_cell_climate(
    readings: DataFrame, units: Sequence[str] = CELSIUS
) -> DataFrame:
    """Return the all-time sum and count of daily means per `geohash`, for each of `units`.

    The mean of daily means is `sum_c / count_c`. Keeping both lets callers merge cells exactly.
    Days are grouped by the raw date string, so readings with no date count as one additional day.
    """
    readings_with_cell = _add_cell(readings).where(F.col("cell").isNotNull())
    return add_geohash_from_cell(
        _sum_daily_means(readings_with_cell, "cell", units)
    ).drop("cell")


def aggregate_supplied_cell_climate(
    messages: DataFrame, units: Sequence[str] = CELSIUS
) -> DataFrame:
    """Aggregate like `aggregate_cell_climate`, using the `geohash` supplied in each message."""
    return _sum_daily_means(
        messages.where(F.col("geohash").isNotNull()), "geohash", units
    )


def select_usable_readings(
    readings: DataFrame, grid: GeohashGrid = WEATHER_GRID
) -> DataFrame:
    """Select `cell`, parsed `wthr_date` and `avg_tmpr_c` from readings where all are valid."""
    finite_readings = readings.where(is_finite(F.col("avg_tmpr_c")))
    derived_columns = {
        "cell": grid.cell(F.col("lat"), F.col("lng")),
        "wthr_date": parse_date(F.col("wthr_date")),
    }
    return (
        with_columns_once(finite_readings, derived_columns)
        .select("cell", "wthr_date", "avg_tmpr_c")
        .where("cell IS NOT NULL AND wthr_date IS NOT NULL")
    )


def get_measuring_sites(readings: DataFrame) -> DataFrame:
    """Return `lat` and `lng` of readings with a finite temperature and in-range coordinates."""
    lat, lng = F.col("lat"), F.col("lng")
    in_bounds = is_valid_coordinate(lat, lng) & lng.between(-180, 180)
    return readings.where(in_bounds & is_finite(F.col("avg_tmpr_c"))).select(lat, lng)


def daily_temperatures(readings: DataFrame) -> DataFrame:
    """Return the mean `avg_tmpr_c` per `cell` and calendar date, with the cell's `geohash`."""
    by_cell_and_date = select_usable_readings(readings).groupBy("cell", "wthr_date")
    return add_geohash_from_cell(
        by_cell_and_date.agg(F.avg("avg_tmpr_c").alias("avg_tmpr_c"))
    )


def consolidate_readings(readings: DataFrame) -> DataFrame:
    """Return one row per site and date, preferring the `source` with the lowest `priority` value.

    `avg_tmpr_c` is the median of the preferred source only, while `readings` is the count across
    all sources. A missing Celsius value falls back to converted Fahrenheit. The median is exact,
    even when a site and date has more readings than fit in one task.
    """
    celsius = F.coalesce(
        finite(F.col("avg_tmpr_c")), (finite(F.col("avg_tmpr_f")) - 32) / 1.8
    )
    valid_readings = readings.where(
        is_valid_coordinate(F.col("lat"), F.col("lng")) & celsius.isNotNull()
    )
    parsed = with_columns_once(
        valid_readings, {"wthr_date": parse_date(F.col("wthr_date"))}
    )
    projected = parsed.where(F.col("wthr_date").isNotNull()).select(
        *_SITE_DAY, "priority", "source", celsius.alias("value")
    )
    keyed = materialize(projected).withColumn("key", F.xxhash64(*_SITE_DAY))
    consolidated = apply_with_skew_handling(
        keyed, "key", _consolidate_small_days, _consolidate_large_days
    )
    partition_columns = {"year": F.year("wthr_date"), "month": F.month("wthr_date")}
    geohashed = add_geohash(consolidated).select(
        *_SITE_DAY, "geohash", "avg_tmpr_c", "source", "readings"
    )
    return geohashed.withColumns(partition_columns)


def _consolidate_small_days(readings: DataFrame) -> DataFrame:
    by_source = readings.groupBy(*_SOURCE_DAY)
    return _select_best_source(
        by_source.agg(F.median("value").alias("median"), F.count("*").alias("count"))
    )


def _consolidate_large_days(readings: DataFrame) -> DataFrame:
    value_counts = materialize(readings.groupBy(*_SOURCE_DAY, "value").count())
    source_counts = materialize(
        value_counts.groupBy(*_SOURCE_DAY).agg(F.sum("count").alias("count"))
    )
    singleton_unions = source_counts.select(*_SOURCE_DAY, F.lit(1).alias("sign"))
    medians = compute_union_medians(
        singleton_unions, value_counts, _SOURCE_DAY, _SOURCE_DAY
    )
    return _select_best_source(lookup_join(source_counts, medians, _SOURCE_DAY))


def _select_best_source(medians: DataFrame) -> DataFrame:
    return medians.groupBy("key", *_SITE_DAY).agg(
        snap_to_zero(F.min_by("median", "priority")).alias("avg_tmpr_c"),
        F.min_by("source", "priority").alias("source"),
        F.sum("count").alias("readings"),
    )


def _add_cell(readings: DataFrame) -> DataFrame:
    return readings.withColumn("cell", WEATHER_GRID.cell(F.col("lat"), F.col("lng")))


def _sum_daily_means(readings: DataFrame, key: str, units: Sequence[str]) -> DataFrame:
    totals = [
        agg_func(f"avg_tmpr_{unit}").alias(f"{prefix}_{unit}")
        for unit in units
        for prefix, agg_func in (("sum", F.sum), ("count", F.count))
    ]
    return (
        readings.groupBy(key, "wthr_date")
        .agg(*mean_temperatures())
        .groupBy(key)
        .agg(*totals)
    )
