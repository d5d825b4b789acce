"""Exact distance searches on the globe that avoid all-pairs comparisons in dense areas.

Points are converted to 3D Cartesian coordinates, so the poles and the date line need no special
handling, and bucketed into cubes. The bounding boxes of two cubes often determine whether their
points can be within range. When they do not, sparse cubes are compared by brute force and dense
ones are subdivided and checked again.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.functions.geo import EARTH_RADIUS_KM, haversine_km
from stayweave.operators.graphs import connected_components
from stayweave.operators.joins import lookup_join
from stayweave.workspace import materialize

_AXES = ("x", "y", "z")

# Compare a point and a cube, or two cubes, by brute force if it takes at most this many distances.
_MAX_BRUTE_FORCE_DISTANCES = 128

# One millimetre: larger than any rounding error here, and the cube size at which subdivision stops.
_TOLERANCE_KM = 1e-6


def find_nearest_within_radius(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    few_distances: int = _MAX_BRUTE_FORCE_DISTANCES,
) -> DataFrame:
    """Find the nearest of `sites` within `radius_km` for each distinct `lat` and `lng` of `points`.

    Adds `site_lat`, `site_lng` and `distance_km`; points with no site in range are dropped.
    Ties are broken by the smaller latitude, then the smaller longitude.
    """
    max_chord = _chord_km(radius_km) + _TOLERANCE_KM
    sites_xyz = materialize(
        _add_cartesian_coordinates(sites.select("lat", "lng").distinct())
    )
    cube_size = 2 * max_chord
    frontier = _explode_nearby_cubes(
        _add_cartesian_coordinates(points.select("lat", "lng").distinct()),
        max_chord,
        cube_size,
    )
    candidates = []
    while True:
        cube_size /= 4
        candidate_cubes = _find_candidate_cubes(
            frontier, sites_xyz, cube_size, max_chord, few_distances
        )
        sites_by_cube = sites_xyz.select(_cube_key(cube_size), "lat", "lng").toDF(
            "cube", "site_lat", "site_lng"
        )
        candidates.append(
            lookup_join(candidate_cubes.where("NOT crowded"), sites_by_cube, "cube")
        )
        frontier = candidate_cubes.where("crowded").select(
            "lat", "lng", *_AXES, F.col("cube").alias("parent")
        )
        if frontier.isEmpty():
            break

    distance = haversine_km(*map(F.col, ("lat", "lng", "site_lat", "site_lng")))
    # Round the distance so that equidistant sites tie despite floating-point error.
    sort_key = F.struct(
        F.rint(F.col("distance_km") * 1e9), "site_lat", "site_lng", "distance_km"
    )
    return (
        _union(candidates)
        .withColumn("distance_km", distance)
        .where(F.col("distance_km") <= radius_km)
        .groupBy("lat", "lng")
        .agg(F.min(sort_key).alias("best"))
        .select("lat", "lng", "best.site_lat", "best.site_lng", "best.distance_km")
    )


def build_neighbourhood_groups(
    sites: DataFrame,
    radius_km: float,
    few_distances: int = _MAX_BRUTE_FORCE_DISTANCES,
    min_members: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Split the sites within `radius_km` of each site, itself included, into shared groups.

    `sites` has one row per `site`, with `lat` and `lng`. Returns two DataFrames of `site` and
    `group`: each site's neighbour groups, then each group's members. A cube entirely within the
    radius forms one group regardless of its density. Sites near the boundary form singleton
    groups, as do those in a cube with fewer than `min_members` sites.
    """
    max_chord = _chord_km(radius_km)
    sites_xyz = materialize(_add_cartesian_coordinates(sites))
    cube_size = 2 * (max_chord + _TOLERANCE_KM)
    site_columns = sites_xyz.columns
    frontier = _explode_nearby_cubes(sites_xyz, max_chord + _TOLERANCE_KM, cube_size)
    neighbour_groups = []
    members = []
    point = _bound_column_names("{}", "{}")
    box = _bound_column_names("low_{}", "high_{}")
    distance = haversine_km(*map(F.col, ("lat", "lng", "lat_b", "lng_b")))
    singleton = singleton_group(F.col("other"))
    for level in itertools.count(1):
        cube_size /= 4
        cubes = _summarise_cubes(
            sites_xyz, cube_size, _group_id(level, F.min("site")), cuts=2
        )
        is_inside = (
            _box_distance(point, box, farthest=True) <= max_chord - _TOLERANCE_KM
        )
        is_shared = (is_inside & (F.col("points") >= min_members)).alias("shared")
        is_dense = (
            (F.col("points") > few_distances) & F.lit(cube_size > _TOLERANCE_KM)
        ).alias("crowded")
        candidate_cubes = materialize(
            lookup_join(frontier, cubes, "parent")
            .where(_box_distance(point, box) <= max_chord + _TOLERANCE_KM)
            .select(
                *site_columns,
                "cube",
                "group",
                is_inside.alias("inside"),
                is_shared,
                is_dense,
            )
        )
        sites_by_cube = sites_xyz.select(_cube_key(cube_size), "site", "lat", "lng")
        sites_by_cube = sites_by_cube.toDF("cube", "other", "lat_b", "lng_b")
        shared_cubes = candidate_cubes.where("shared")
        boundary_cubes = candidate_cubes.where("NOT inside")
        sparse_cubes = candidate_cubes.where("IF(inside, NOT shared, NOT crowded)")
        site_pairs = lookup_join(sparse_cubes, sites_by_cube, "cube").where(
            F.col("inside") | (distance <= radius_km)
        )
        neighbour_groups += [
            shared_cubes.select("site", "group"),
            site_pairs.select("site", singleton),
        ]
        used_groups = shared_cubes.select("cube", "group").distinct()
        members.append(
            lookup_join(sites_by_cube, used_groups, "cube").select("other", "group")
        )
        frontier = boundary_cubes.where("crowded").select(
            *site_columns, F.col("cube").alias("parent")
        )
        if frontier.isEmpty():
            break
    return _union(neighbour_groups), _union(
        [sites_xyz.select("site", singleton_group(F.col("site"))), *members]
    )


def singleton_group(site: Column) -> Column:
    """Return the `group` containing only `site`. `build_neighbourhood_groups` creates one per site."""
    return _group_id(0, site)


def cluster_within_radius(
    points: DataFrame,
    key: str,
    radius_km: float,
    few_distances: int = _MAX_BRUTE_FORCE_DISTANCES,
) -> DataFrame:
    """Cluster points into connected components, linking any two at most `radius_km` apart.

    `points` has one row per `key`, with `lat` and `lng`. For each key, the result has its
    `component`, identified by the smallest key in it, and the component's `size`.
    """
    max_chord = _chord_km(radius_km)
    # All points in a cube this small are linked, so each such cube (`patch`) is one graph node.
    cube_size = (max_chord - _TOLERANCE_KM) / math.sqrt(3)
    points_xyz = _add_cartesian_coordinates(
        points.select(key, "lat", "lng")
    ).withColumn("patch", _cube_key(cube_size))
    nodes = points_xyz.groupBy("patch").agg(F.min(key).alias("node"))
    members = materialize(lookup_join(points_xyz, nodes, "patch").drop("patch"))
    locations = members.drop(key).distinct()

    # A cube of twice that size is wider than the radius, so edges only reach adjacent cubes.
    frontier = _pair_neighbouring_cubes(locations, 2 * cube_size)
    edges = []
    while True:
        pairs = _refine_cube_pairs(
            frontier, locations, cube_size, max_chord, few_distances
        )
        sparse_pairs = pairs.where("NOT linked AND NOT crowded")
        point_edges = _find_edges_by_point_distance(
            sparse_pairs, locations, cube_size, radius_km
        )
        new_edges = (
            pairs.where("linked")
            .select("node_a", "node_b")
            .union(point_edges)
            .distinct()
        )
        unresolved_pairs = pairs.where("crowded AND NOT linked")
        if unresolved_pairs.isEmpty():
            edges.append(new_edges)
            break
        edges.append(materialize(new_edges))
        frontier = lookup_join(
            unresolved_pairs, edges[-1], ["node_a", "node_b"], "anti"
        ).select(F.col("cube_a").alias("parent_a"), F.col("cube_b").alias("parent_b"))
        cube_size /= 2
    return connected_components(members, _union(edges).toDF("source", "target"), key)


def _group_id(level: int, min_site: Column) -> Column:
    """Identify a cube by its level and smallest site id. Level 0 holds the singleton groups."""
    return F.struct(F.lit(level).alias("level"), min_site.alias("first")).alias("group")


def _explode_nearby_cubes(
    points: DataFrame, max_chord: float, cube_size: float
) -> DataFrame:
    """Explode each point into one row per `parent` cube that may hold points within `max_chord`."""
    columns = points.columns
    for axis in _AXES:
        index_bounds = (
            F.floor((F.col(axis) + offset) / cube_size)
            for offset in (-max_chord, max_chord)
        )
        points = points.withColumn(f"cube_{axis}", F.explode(F.sequence(*index_bounds)))
    return points.select(*columns, _axis_struct("cube_{}").alias("parent"))


def _find_candidate_cubes(
    points: DataFrame,
    sites: DataFrame,
    cube_size: float,
    max_chord: float,
    few_distances: int,
) -> DataFrame:
    """Find the children of each point's parent cubes that may contain its nearest site."""
    point = _bound_column_names("{}", "{}")
    box = _bound_column_names("low_{}", "high_{}")
    # The nearest site is no farther away than the closest of the bounding boxes' far corners.
    upper_bound = F.min(_box_distance(point, box, farthest=True)).over(
        Window.partitionBy("lat", "lng")
    )
    is_dense = (F.col("points") > few_distances) & F.lit(cube_size > _TOLERANCE_KM)
    return materialize(
        lookup_join(points, _summarise_cubes(sites, cube_size, cuts=2), "parent")
        .withColumn("at_most", F.least(upper_bound + _TOLERANCE_KM, F.lit(max_chord)))
        .where(_box_distance(point, box) <= F.col("at_most"))
        .select("lat", "lng", *_AXES, "cube", is_dense.alias("crowded"))
    )


def _pair_neighbouring_cubes(points: DataFrame, cube_size: float) -> DataFrame:
    """Pair each occupied cube with itself and half of its neighbours, to avoid mirrored pairs."""
    move = F.col("move")
    # Moves 0 to 26 index the 3x3x3 neighbourhood of a cube; 13 is the cube itself.
    offsets = (F.floor(move / 9) - 1, F.floor(move / 3) % 3 - 1, move % 3 - 1)
    neighbour_fields = (
        (F.col(f"parent_a.{axis}") + offset).alias(axis)
        for axis, offset in zip(_AXES, offsets)
    )
    return (
        points.select(_cube_key(cube_size).alias("parent_a"))
        .distinct()
        .withColumn("move", F.explode(F.sequence(F.lit(13), F.lit(26))))
        .select("parent_a", F.struct(*neighbour_fields).alias("parent_b"))
    )


def _refine_cube_pairs(
    parent_pairs: DataFrame,
    points: DataFrame,
    cube_size: float,
    max_chord: float,
    few_distances: int,
) -> DataFrame:
    """Expand parent pairs into child cube pairs, pruning those with bounding boxes out of range."""
    cubes = materialize(
        _summarise_cubes(points, cube_size, F.min("node").alias("node"), cuts=1)
    )
    pairs = parent_pairs
    for suffix in ("a", "b"):
        pairs = lookup_join(pairs, _with_suffix(cubes, suffix), f"parent_{suffix}")
    box_a = _bound_column_names("low_{}_a", "high_{}_a")
    box_b = _bound_column_names("low_{}_b", "high_{}_b")
    is_unique_pair = (F.col("parent_a") != F.col("parent_b")) | (
        F.col("node_a") < F.col("node_b")
    )
    is_dense = F.col("points_a") * F.col("points_b") > few_distances
    return materialize(
        pairs.where(
            is_unique_pair & (_box_distance(box_a, box_b) <= max_chord + _TOLERANCE_KM)
        ).select(
            "cube_a",
            "cube_b",
            "node_a",
            "node_b",
            (
                _box_distance(box_a, box_b, farthest=True) <= max_chord - _TOLERANCE_KM
            ).alias("linked"),
            (is_dense & F.lit(cube_size > _TOLERANCE_KM)).alias("crowded"),
        )
    )


def _find_edges_by_point_distance(
    pairs: DataFrame, points: DataFrame, cube_size: float, radius_km: float
) -> DataFrame:
    points_by_cube = points.select(_cube_key(cube_size).alias("cube"), "lat", "lng")
    for suffix in ("a", "b"):
        pairs = lookup_join(
            pairs, _with_suffix(points_by_cube, suffix), f"cube_{suffix}"
        )
    distance = haversine_km(*map(F.col, ("lat_a", "lng_a", "lat_b", "lng_b")))
    return pairs.where(distance <= radius_km).select("node_a", "node_b")


def _add_cartesian_coordinates(points: DataFrame) -> DataFrame:
    """Add `x`, `y` and `z`, in kilometres from the centre of the globe."""
    return points.selectExpr(
        "*",
        f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * cos(radians(lng)) AS x",
        f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * sin(radians(lng)) AS y",
        f"{EARTH_RADIUS_KM}D * sin(radians(lat)) AS z",
    )


def _summarise_cubes(
    points: DataFrame, cube_size: float, *extra_aggs: Column, cuts: int
) -> DataFrame:
    """Compute the point count (`points`), bounding box and `parent` of each occupied `cube`.

    The parent is the enclosing cube whose side is 2^`cuts` times as long.
    """
    lower_bounds = [F.min(axis).alias(f"low_{axis}") for axis in _AXES]
    upper_bounds = [F.max(axis).alias(f"high_{axis}") for axis in _AXES]
    parent = F.struct(
        *(F.shiftright(f"cube.{axis}", cuts).alias(axis) for axis in _AXES)
    )
    return (
        points.groupBy(_cube_key(cube_size).alias("cube"))
        .agg(F.count("*").alias("points"), *lower_bounds, *upper_bounds, *extra_aggs)
        .withColumn("parent", parent)
    )


def _cube_key(cube_size: float) -> Column:
    return _axis_struct(f"floor({{}} / {cube_size!r}D)")


def _axis_struct(template: str) -> Column:
    """Build a struct with one field per axis by formatting the SQL `template` with the axis name."""
    return F.struct(*(F.expr(template.format(axis)).alias(axis) for axis in _AXES))


def _bound_column_names(low_template: str, high_template: str) -> list[tuple[str, str]]:
    """Return the column names of a bounding box's lower and upper bound on each axis."""
    return [(low_template.format(axis), high_template.format(axis)) for axis in _AXES]


def _box_distance(
    box_a: list[tuple[str, str]], box_b: list[tuple[str, str]], farthest: bool = False
) -> Column:
    """Return the minimum Euclidean distance between two boxes, or the maximum if `farthest`."""
    offsets = [
        (
            f"greatest({high_a} - {low_b}, {high_b} - {low_a})"
            if farthest
            else f"greatest({low_a} - {high_b}, {low_b} - {high_a}, 0D)"
        )
        for (low_a, high_a), (low_b, high_b) in zip(box_a, box_b)
    ]
    return F.expr(f"sqrt({' + '.join(f'pow({offset}, 2)' for offset in offsets)})")


def _chord_km(arc_km: float) -> float:
    """Convert the great-circle distance `arc_km` to the chord length through the globe."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def _with_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)
