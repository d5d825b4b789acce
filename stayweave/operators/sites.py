"""Match hotels to the nearest weather site when a join on the geohash cell is not sufficient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.functions.geo import WEATHER_GRID
from stayweave.operators.hotels import add_coordinates
from stayweave.operators.joins import lookup_join
from stayweave.operators.spatial import find_nearest_within_radius
from stayweave.operators.temperatures import attach_cell_climate
from stayweave.operators.weather import get_measuring_sites
from stayweave.workspace import materialize

SITE_RADIUS_KM = 50.0


def attach_nearest_site(
    hotels: DataFrame, readings: DataFrame, radius_km: float = SITE_RADIUS_KM
) -> DataFrame:
    """Add `site_lat`, `site_lng` and `distance_km`, or nulls if no site is within the radius."""
    with_coordinates = materialize(add_coordinates(hotels))
    points = with_coordinates.where(F.col("lat").isNotNull())
    nearest_sites = find_nearest_within_radius(
        points, get_measuring_sites(readings), radius_km
    )
    return lookup_join(with_coordinates, nearest_sites, ["lat", "lng"], "left").drop(
        "lat", "lng"
    )


def fill_missing_cells(
    listings: DataFrame,
    readings: DataFrame,
    climate: DataFrame,
    radius_km: float = SITE_RADIUS_KM,
) -> DataFrame:
    """Replace a listing's `Geohash` with its nearest site's if the cell has no temperature data."""
    with_climate = materialize(attach_cell_climate(listings, climate))
    has_weather = F.coalesce(F.col("count_c") > 0, F.lit(False))
    reassigned = attach_nearest_site(
        with_climate.where(~has_weather), readings, radius_km
    ).withColumn("Geohash", WEATHER_GRID.geohash(F.col("site_lat"), F.col("site_lng")))
    return (
        with_climate.where(has_weather)
        .select(*listings.columns)
        .union(reassigned.select(*listings.columns))
    )
