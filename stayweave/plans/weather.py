"""Plans that aggregate weather by geohash cell and join it to hotels and stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayweave.operators import estimates, series, stay_weather
from stayweave.operators.joins import lookup_join
from stayweave.operators.sites import SITE_RADIUS_KM, attach_nearest_site
from stayweave.operators.temperatures import build_cell_series
from stayweave.operators.weather import aggregate_daily_weather
from stayweave.plans.inputs import Inputs, Source
from stayweave.workspace import materialize


def daily_cell_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean temperatures per cell and raw date string.

    No rows are filtered or corrected: dates are compared as strings, and outliers are kept.
    """
    return aggregate_daily_weather(Inputs(spark, source).weather())


def fill_weather_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return a complete daily time series per cell, linearly interpolating missing days.

    Each series spans the cell's first to last observed day. `observed` is true for measured values
    and false for interpolated ones.
    """
    return series.interpolate_gaps(Inputs(spark, source).daily_temperatures())


def cell_temperature_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each cell's daily temperature to a rolling mean to find cold snaps and sensor spikes.

    The baseline is the mean over the preceding 30 calendar days, ignoring days with no temperature.
    """
    return series.add_anomalies(Inputs(spark, source).daily_temperatures())


def cell_frost_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of consecutive freezing days per cell, which the all-time mean does not show.

    A freezing day is at or below 0 degrees Celsius. A warmer day or a missing day ends the run.
    """
    return series.find_frost_spells(Inputs(spark, source).daily_temperatures())


def approx_temperature_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate temperature percentiles per area and month.

    An area is a two-character geohash. The 5th, 50th and 95th percentiles are estimated with a
    quantile sketch over all readings; the reading count is exact.
    """
    return estimates.estimate_temperature_quantiles(Inputs(spark, source).weather())


def spread_cell_temperatures(spark: SparkSession, source: Source) -> DataFrame:
    """Return each hotel's mean temperature, imputed from nearby cells if its cell has no data.

    Values propagate to adjacent cells for up to eight iterations. `round_no` is 0 for a cell with
    observed data and null for a cell that could not be imputed.
    """
    inputs = Inputs(spark, source)
    cell_temperatures = series.impute_from_neighbours(inputs.daily_temperatures())
    hotel_temperatures = lookup_join(
        inputs.hotels("Geohash"), cell_temperatures, {"Geohash": "geohash"}, "left"
    )
    return hotel_temperatures.select("hotel_id", "round_no", "avg_tmpr_c")


def nearest_weather_site(
    spark: SparkSession, source: Source, radius_km: float = SITE_RADIUS_KM
) -> DataFrame:
    """Find each hotel's nearest weather site within `radius_km`, regardless of cell boundaries.

    Matching uses only coordinates, so it also works for hotels with an incorrect geohash. The site
    columns are null if the hotel has no valid coordinates or no site is in range.
    """
    inputs = Inputs(spark, source)
    hotels = inputs.hotels("Latitude", "Longitude")
    return attach_nearest_site(hotels, inputs.weather(), radius_km).drop(
        "Latitude", "Longitude"
    )


def stay_temperature_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each stay's mean temperature and the change from its first to last covered night.

    Returns one row per booking with at least one night and a known hotel. `covered_nights` counts
    the nights with weather data; both temperature columns are null if it is zero.
    """
    inputs = Inputs(spark, source)
    return stay_weather.compute_temperature_trends(
        inputs.bookings(),
        inputs.hotels("Geohash"),
        build_cell_series(inputs.daily_temperatures()),
    )


def hotel_weather_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of each hotel's booked nights with weather data, to gauge reliability.

    Returns one row per listed hotel, including those with no bookings. `weather_days` is the total
    number of days with weather data in the hotel's cell.
    """
    inputs = Inputs(spark, source)
    hotels = materialize(inputs.hotels("Geohash"))
    cell_series = build_cell_series(inputs.daily_temperatures())
    return stay_weather.compute_weather_coverage(inputs.bookings(), hotels, cell_series)


def stay_mix_by_temperature(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate bookings, family bookings and nights by stay type and check-in temperature band.

    Bands are 5 degrees Celsius wide and labelled by their lower bound. The band is null if the
    check-in date has no weather data.
    """
    inputs = Inputs(spark, source)
    return stay_weather.compute_stay_mix_by_band(
        inputs.bookings(), inputs.hotels("Geohash"), inputs.daily_temperatures()
    )


def check_in_temperature_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation between daily check-ins and temperature for each cell.

    Uses all days with weather data, including those with no check-ins. The correlation is null if
    either series is constant.
    """
    inputs = Inputs(spark, source)
    hotels = materialize(inputs.hotels("Geohash"))
    return stay_weather.compute_check_in_correlation(
        inputs.bookings(), hotels, inputs.daily_temperatures()
    )
