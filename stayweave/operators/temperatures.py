"""Compute booking temperatures from all-time cell climate or from the weather during the stay.

The temperature of a booking id is the mean over all its nights, listings and matching daily means.
To avoid shuffling one row per night, each row carries partial aggregates (`sum_c` and `count_c`)
that can be merged exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.functions.stays import has_nights, stay_nights
from stayweave.operators.joins import lookup_join
from stayweave.operators.partitioning import apply_with_skew_handling
from stayweave.operators.weather import UNITS
from stayweave.workspace import materialize

FREEZING_C = 0.0

_PERIOD_DAYS = 16


def attach_cell_climate(df: DataFrame, climate: DataFrame) -> DataFrame:
    """Left join the cell climate on an exact `Geohash` match. Unmatched rows get nulls."""
    return lookup_join(df, climate, {"Geohash": "geohash"}, "left")


def aggregate_hotel_climate(
    listings: DataFrame, climate: DataFrame, *extra: Column
) -> DataFrame:
    """Sum the climate over each hotel's listings and compute any `extra` aggregates.

    The result is materialized so Spark knows its size and, if small, avoids shuffling the bookings.
    """
    totals = [F.sum(name).alias(name) for name in _climate_columns(climate)]
    hotels = (
        attach_cell_climate(listings, climate).groupBy("hotel_id").agg(*totals, *extra)
    )
    return materialize(hotels)


def weight_by_nights(bookings: DataFrame) -> DataFrame:
    """Multiply the climate sums and counts by each booking's number of nights."""
    nights = stay_nights()
    return bookings.withColumns(
        {name: F.col(name) * nights for name in _climate_columns(bookings)}
    )


def join_stays_with_climate(
    bookings: DataFrame, listings: DataFrame, climate: DataFrame
) -> DataFrame:
    """Return bookings of known hotels with the climate summed over all nights and listings."""
    return weight_by_nights(
        lookup_join(bookings, aggregate_hotel_climate(listings, climate), "hotel_id")
    )


def temperature_per_id(stays: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Return one row per id with its shortest stay (`days`) and mean temperatures.

    These columns are null for an id with no nights. `extra` lists additional aggregates to compute.
    """
    return stays.groupBy("id").agg(
        *_id_summary_columns(stays, lambda agg_expr: agg_expr), *extra
    )


def attach_id_temperature(stays: DataFrame) -> DataFrame:
    """Add the `temperature_per_id` aggregates to each row, dropping rows with a null id.

    `stays` should have few columns. It is materialized so that detecting and separately processing
    skewed ids does not read, parse and join the bookings again.
    """

    def attach_with_window(df: DataFrame) -> DataFrame:
        id_window = Window.partitionBy("id")
        return df.select(
            "*", *_id_summary_columns(df, lambda agg_expr: agg_expr.over(id_window))
        )

    def attach_with_join(df: DataFrame) -> DataFrame:
        return lookup_join(df, materialize(temperature_per_id(df)), "id")

    stays_with_id = materialize(stays.where(F.col("id").isNotNull()))
    return apply_with_skew_handling(
        stays_with_id, "id", attach_with_window, attach_with_join
    )


def filter_warm(temperatures: DataFrame, above_c: float = FREEZING_C) -> DataFrame:
    """Keep rows whose mean temperature is strictly above `above_c`, dropping nulls."""
    return temperatures.where(F.col("avg_tmpr_c") > above_c)


def build_cell_series(daily_weather: DataFrame) -> DataFrame:
    """Collect date-sorted `readings` per `geohash` and 16-day `period`.

    Periods without weather data have no row, so an outlier date adds only one small row. The
    result is materialized because callers read it more than once.
    """
    readings = F.sort_array(F.collect_list(F.struct("wthr_date", "avg_tmpr_c")))
    by_period = daily_weather.groupBy(
        "geohash", _period_index("wthr_date").alias("period")
    )
    return materialize(by_period.agg(readings.alias("readings")))


def attach_night_weather(stays: DataFrame, series: DataFrame) -> DataFrame:
    """Add weather aggregates for each stay's nights and `Geohash`, skipping nights with no data.

    `count_c` is the number of nights with data and `sum_c` is the sum of their temperatures.
    `first_c` and `last_c` are the temperatures of the first and last such night. Each distinct
    cell and date range is computed once, using only the periods it overlaps.
    """
    join_keys = ["Geohash", "srch_ci", "srch_co"]
    stays = materialize(stays)
    series = series.withColumnRenamed("geohash", "Geohash")
    min_period, max_period = map(
        F.lit, series.agg(F.min("period"), F.max("period")).na.fill(0).first()
    )
    start_period = F.greatest(_period_index("srch_ci"), min_period)
    end_period = F.least(_period_index(F.date_sub("srch_co", 1)), max_period)
    date_ranges = (
        stays.where(has_nights() & (start_period <= end_period))
        .select(*join_keys)
        .distinct()
    )
    period = F.explode(F.sequence(start_period, end_period))
    stay_weather = (
        lookup_join(
            date_ranges.select(*join_keys, period.alias("period")),
            series,
            ["Geohash", "period"],
        )
        .select(*join_keys, F.inline("readings"))
        .where("wthr_date >= srch_ci AND wthr_date < srch_co")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("count_c"),
            F.sum("avg_tmpr_c").alias("sum_c"),
            F.min_by("avg_tmpr_c", "wthr_date").alias("first_c"),
            F.max_by("avg_tmpr_c", "wthr_date").alias("last_c"),
        )
    )
    return lookup_join(stays, stay_weather, join_keys, "left").withColumn(
        "count_c", F.coalesce("count_c", F.lit(0)).cast("int")
    )


def _period_index(date_col: Column | str) -> Column:
    return F.floor(F.unix_date(date_col) / _PERIOD_DAYS)


def _id_summary_columns(
    stays: DataFrame, scope_to_id: Callable[[Column], Column]
) -> list[Column]:
    days = scope_to_id(F.min(F.when(has_nights(), stay_nights())))
    means = {
        f"avg_tmpr_{unit}": F.try_divide(
            scope_to_id(F.sum(f"sum_{unit}")), scope_to_id(F.sum(f"count_{unit}"))
        )
        for unit in UNITS
        if f"sum_{unit}" in stays.columns
    }
    return [days.alias("days"), *(mean.alias(name) for name, mean in means.items())]


def _climate_columns(df: DataFrame) -> list[str]:
    names = (f"{prefix}_{unit}" for unit in UNITS for prefix in ("sum", "count"))
    return [name for name in names if name in df.columns]
