"""Check spatial searches against brute-force pairwise distance calculations."""

import itertools
import random
import statistics
from datetime import date, timedelta

import pytest

from stayweave.operators import screening
from stayweave.operators.screening import screen_by_neighbours
from stayweave.operators.selection import compute_union_medians
from stayweave.operators.spatial import (
    cluster_within_radius,
    build_neighbourhood_groups,
    find_nearest_within_radius,
)
from tests import brute_force
from tests.comparing import assert_rows_equal

# Cover the antimeridian, both poles, the equator and a typical mid-latitude location.
CENTRES = [(10.0, 180.0), (89.999, 0.0), (-89.999, 40.0), (0.0, 0.0), (48.0, 2.0)]


def generate_points(rng, count, stddev_degrees):
    points = []
    for lat, lng in rng.choices(CENTRES, k=count):
        lat = min(max(lat + rng.gauss(0, stddev_degrees), -90.0), 89.99999)
        points.append((lat, (lng + rng.gauss(0, stddev_degrees) + 180) % 360 - 180))
    return points


def make_points_df(spark, points):
    rows = [(key, *point) for key, point in enumerate(points)]
    return spark.createDataFrame(rows, "key long, lat double, lng double")


@pytest.mark.parametrize("few_distances", [8, 1000])
def test_nearest_site_matches_brute_force(spark, few_distances):
    rng = random.Random(0)
    sites = generate_points(rng, 150, 0.3) + generate_points(rng, 150, 0.02)
    points = generate_points(rng, 200, 0.6) + sites[:3]
    expected = []
    for point in set(points):
        candidates = ((brute_force.distance_km(point, site), site) for site in sites)
        distance, site = min(candidates, key=lambda pair: (round(pair[0], 9), pair[1]))
        if distance <= 50:
            expected.append((*point, *site, distance))
    result = find_nearest_within_radius(
        make_points_df(spark, points), make_points_df(spark, sites), 50, few_distances
    )
    assert 0 < len(expected) < len(set(points))
    assert_rows_equal(result, expected)


def test_nearest_site_breaks_ties_by_latitude_then_longitude(spark):
    sites = [(0.1, 0.0), (-0.1, 0.0), (0.0, -0.1), (20.0, 180.0), (20.0, -180.0)]
    points = [(0.0, 0.0), (20.0, 179.9)]
    result = find_nearest_within_radius(
        make_points_df(spark, points), make_points_df(spark, sites), 50
    )
    assert_rows_equal(
        result.select("site_lat", "site_lng"), [(-0.1, 0.0), (20.0, -180.0)]
    )


@pytest.mark.parametrize("few_distances", [4, 100_000])
def test_clusters_match_brute_force(spark, few_distances):
    rng = random.Random(1)
    points = generate_points(rng, 300, 0.015)
    # Add two dense clusters with a 0.501 km gap, two with a 0.499 km gap, and exact duplicates.
    for lng, gap_km in ((60.0, 0.501), (70.0, 0.499)):
        for step in range(20):
            lat_offset = step * 1e-4
            points += [(-lat_offset, lng), (gap_km / 111.19492664 + lat_offset, lng)]
    points += points[:5] * 3
    pairs = itertools.combinations(range(len(points)), 2)
    edges = [
        (a, b) for a, b in pairs if brute_force.distance_km(points[a], points[b]) <= 0.5
    ]
    result = cluster_within_radius(
        make_points_df(spark, points), "key", 0.5, few_distances
    )
    assert_rows_equal(result, brute_force.components(range(len(points)), edges))


def test_neighbourhood_groups_contain_each_neighbour_exactly_once(spark):
    rng = random.Random(2)
    points = generate_points(rng, 200, 0.4) + generate_points(rng, 100, 0.01)
    sites = make_points_df(spark, points).withColumnRenamed("key", "site")
    site_groups, members = build_neighbourhood_groups(sites, 50, few_distances=4)
    pairs = itertools.product(range(len(points)), repeat=2)
    expected = [
        (a, b) for a, b in pairs if brute_force.distance_km(points[a], points[b]) <= 50
    ]
    assert_rows_equal(
        site_groups.join(members.toDF("member", "group"), "group").drop("group"),
        expected,
    )


def test_grid_cells_below_min_members_split_into_singleton_groups(spark):
    rng = random.Random(5)
    points = generate_points(rng, 150, 0.4) + generate_points(rng, 150, 0.01)
    sites = make_points_df(spark, points).withColumnRenamed("key", "site")
    site_groups, members = build_neighbourhood_groups(
        sites, 50, few_distances=4, min_members=8
    )
    pairs = itertools.product(range(len(points)), repeat=2)
    expected = [
        (a, b) for a, b in pairs if brute_force.distance_km(points[a], points[b]) <= 50
    ]
    assert_rows_equal(
        site_groups.join(members.toDF("member", "group"), "group").drop("group"),
        expected,
    )
    group_sizes = {row["count"] for row in members.groupBy("group").count().collect()}
    assert min(group_sizes - {1}) >= 8


def test_screening_aggregates_by_group_only_for_dense_sites(spark, monkeypatch):
    rng = random.Random(6)
    dense_sites = [(48 + step * 1e-4, 2.0) for step in range(9)]
    # Use more sites than fit in one site bucket, with dates spanning several periods.
    sparse_sites = [
        (48.1 + row * 0.2, 2.1 + column * 0.3)
        for row in range(12)
        for column in range(12)
    ]
    days = [date(1969, 12, 30) + timedelta(offset) for offset in (0, 1, 2, 40, 9000)]
    site_days = itertools.product(dense_sites + sparse_sites, days)
    readings = [
        (*point, day, float(rng.randint(-9, 9)))
        for point, day in site_days
        if rng.random() < 0.8
    ]
    readings += readings[::7] + [(*reading[:3], 30.0) for reading in readings[::11]]
    rows = [(lat, lng, str(day), temp_c) for lat, lng, day, temp_c in readings]
    rows += [(*rows[0][:column], None, *rows[0][column + 1 :]) for column in range(4)]
    input_row_counts = []
    original_aggregate = screening._tally

    def aggregate_spy(counts, keys, *extra):
        if "group" in keys:
            input_row_counts.append(counts.count())
        return original_aggregate(counts, keys, *extra)

    monkeypatch.setattr(screening, "_tally", aggregate_spy)
    schema = "lat double, lng double, wthr_date string, avg_tmpr_c double"
    result = screen_by_neighbours(spark.createDataFrame(rows, schema))
    expected = []
    for reading in readings:
        site, day = reading[:2], reading[2]
        candidates = (
            other for other in readings if other[2] == day and other[:2] != site
        )
        neighbours = [
            other
            for other in candidates
            if brute_force.distance_km(site, other[:2]) <= 50
        ]
        median = (
            statistics.median(other[3] for other in neighbours) if neighbours else None
        )
        expected.append((*reading, len({other[:2] for other in neighbours}), median))
    assert_rows_equal(result.drop("status"), expected)
    assert input_row_counts == [
        len({reading for reading in readings if reading[:2] in dense_sites})
    ]


def test_dense_neighbourhoods_avoid_all_pairs_expansion(spark):
    sites = make_points_df(
        spark, generate_points(random.Random(3), 5000, 0.02)
    ).withColumnRenamed("key", "site")
    assert build_neighbourhood_groups(sites, 50)[0].count() <= 8 * 5000


def test_screening_uses_neighbour_median_across_antimeridian(spark):
    temps_by_lng = {
        179.9: [20.0, 20.5],
        -179.9: [9.0, 9.0, 11.0],
        180.05: [11.0],
        179.8: [8.0, 30.0],
    }
    readings = [
        (0.0, lng, "2024-1-1", temp_c)
        for lng, temps in temps_by_lng.items()
        for temp_c in temps
    ]
    sparse_readings = [(0.0, 179.9, "2024-1-2", 50.0), (0.0, 179.8, "2024-1-2", 1.0)]
    sparse_readings += [(9.0, 9.0, "2024-1-2", 1.0)]
    invalid_readings = [(0.0, 179.7, "soon", 1.0), (90.0, 0.0, "2024-1-1", 1.0)]
    invalid_readings += [(0.0, 179.7, "2024-1-1", None)]
    schema = "lat double, lng double, wthr_date string, avg_tmpr_c double"
    result = screen_by_neighbours(
        spark.createDataFrame(readings + sparse_readings + invalid_readings, schema)
    )
    expected = []
    for _, lng, _, temp_c in readings:
        median = statistics.median(other[3] for other in readings if other[1] != lng)
        status = "outlier" if temp_c in (20.5, 30.0, 9.0) else "plausible"
        expected.append((0.0, lng, date(2024, 1, 1), temp_c, 3, median, status))
    for (*site, _, temp_c), neighbour_stats in zip(
        sparse_readings, [(1, 1.0), (1, 50.0), (0, None)]
    ):
        expected.append(
            (*site, date(2024, 1, 2), temp_c, *neighbour_stats, "unchecked")
        )
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("distinct", [1, 16, 17, 300])
def test_union_medians_match_brute_force(spark, distinct):
    rng = random.Random(distinct)
    values = [rng.gauss(0, 9) for _ in range(distinct)]
    groups = [values] + [rng.choices(values, k=rng.randint(1, 40)) for _ in range(9)]
    selections = [rng.sample(range(10), rng.randint(1, 4)) for _ in range(40)]
    unions = [
        (key, group_id, 1)
        for key, group_ids in enumerate(selections)
        for group_id in group_ids
    ]
    unions += [(key, group_ids[0], -1) for key, group_ids in enumerate(selections)]
    value_counts = [
        (n, value, group.count(value))
        for n, group in enumerate(groups)
        for value in set(group)
    ]
    result = compute_union_medians(
        spark.createDataFrame(unions, "key int, group int, sign int"),
        spark.createDataFrame(
            [*value_counts, (0, None, 5)], "group int, value double, count long"
        ),
        ["key"],
        ["group"],
    )
    samples = [
        [value for group_id in group_ids[1:] for value in groups[group_id]]
        for group_ids in selections
    ]
    assert_rows_equal(
        result,
        [
            (key, statistics.median(sample))
            for key, sample in enumerate(samples)
            if sample
        ],
    )


def test_screening_avoids_collecting_high_cardinality_readings_into_arrays(
    spark, monkeypatch
):
    rng = random.Random(4)
    dense_sites = [
        (48 + rng.gauss(0, 0.001), 2 + rng.gauss(0, 0.001)) for _ in range(600)
    ]
    hot_site_points = [(0.0, 0.0)] * 400
    isolated_hot_site_points = [(-30.0, 60.0)] * 200
    points = (
        dense_sites
        + hot_site_points
        + isolated_hot_site_points
        + generate_points(rng, 100, 0.4)
    )
    readings = [(point, rng.gauss(5, 8)) for point in points]
    collected_row_counts = []
    original_median = screening._by_listing

    def median_spy(site_groups, group_counts, site_counts):
        collected_row_counts.append(
            site_groups.join(group_counts, ["group", "wthr_date"]).count()
            + site_counts.count()
        )
        return original_median(site_groups, group_counts, site_counts)

    monkeypatch.setattr(screening, "_by_listing", median_spy)
    schema = "lat double, lng double, wthr_date string, avg_tmpr_c double"
    rows = [(*point, "2024-1-1", temp_c) for point, temp_c in readings]
    result = screen_by_neighbours(spark.createDataFrame(rows, schema))
    stats_by_site = {}
    for site in set(points):
        neighbours = {
            point
            for point in set(points) - {site}
            if brute_force.distance_km(site, point) <= 50
        }
        temps = [temp_c for point, temp_c in readings if point in neighbours]
        stats_by_site[site] = (
            len(neighbours),
            statistics.median(temps) if temps else None,
        )
    expected = [(*site, temp_c, *stats_by_site[site]) for site, temp_c in readings]
    assert_rows_equal(result.drop("wthr_date", "status"), expected)
    assert 0 < sum(collected_row_counts) < 3 * len(readings)
