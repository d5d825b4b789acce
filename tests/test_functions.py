import math
import random
import re
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayweave.functions.dates import parse_date, utc_date, utc_hour
from stayweave.functions.geo import WEATHER_GRID, GeohashGrid, haversine_km
from stayweave.functions.numbers import finite, parse_decimal, parse_integer
from stayweave.functions.stays import night_offsets, stay_type
from tests import brute_force


def apply(spark, column_fn, data_type, values):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("n", column_fn(F.col("value"))).collect())
    ]


def assert_maps_to_expected(spark, column_fn, data_type, cases):
    assert dict(zip(cases, apply(spark, column_fn, data_type, cases))) == cases


def compute_geohashes(spark, points, grid=WEATHER_GRID):
    point_type = "struct<lat: double, lng: double>"
    return apply(spark, lambda p: grid.geohash(p.lat, p.lng), point_type, points)


def test_parse_date_matches_string_prefix(spark):
    valid = [
        "2017-01-05",
        "2017-1-5",
        " \t2017-01-05",
        "2017-01-05 10:00:00",
        "2017-01-5x",
    ]
    invalid = [
        None,
        "",
        "2017-02-30",
        "2017-01-055",
        "2017-01   ",
        "0000-01-05",
        "+2017-1-05",
    ]
    invalid += ["12017-1-05", "02017-1-05", "2017", "٢٠١٧-01-05"]
    cases = dict.fromkeys(valid, date(2017, 1, 5)) | dict.fromkeys(invalid)
    assert_maps_to_expected(
        spark, parse_date, "string", cases | {"0001-01-01": date(1, 1, 1)}
    )


_DATE_LIKE_STRINGS = st.from_regex(
    r"[ +]?[0-9]{3,5}-[01T ]?[0-9]-[0-3 ]?[0-9 T][0 x]?", fullmatch=True
)


@hypothesis_settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow, HealthCheck.large_base_example],
)
@given(texts=st.lists(_DATE_LIKE_STRINGS, min_size=60, max_size=100))
def test_parse_date_fast_path_matches_regex_parsing(spark, texts):
    def reference_parse_date(text):
        date_match = re.match(r"\s*(\d{4})-(\d{1,2})-(\d{1,2})(?!\d)", text)
        try:
            return date(*map(int, date_match.groups())) if date_match else None
        except ValueError:
            return None

    assert apply(spark, parse_date, "string", texts) == [
        reference_parse_date(text) for text in texts
    ]


def test_utc_date_and_hour_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    timestamps = [
        datetime(2024, 3, 1, 23, 45),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    assert apply(spark, utc_date, "timestamp", timestamps) == [
        date(2024, 3, 1),
        date(1969, 12, 31),
    ]
    expected_hours = [datetime(2024, 3, 1, 23), datetime(1969, 12, 31, 23)]
    assert apply(spark, utc_hour, "timestamp", timestamps) == expected_hours


def test_parse_integer_rejects_malformed_and_overflowing_values(spark):
    cases = {"12": 12, " -7\t": -7, "+007": 7, str(2**63 - 1): 2**63 - 1}
    invalid = [None, "", "12.0", "1e3", "12L", "1 2", "\x0012", str(2**63)]
    assert_maps_to_expected(
        spark, parse_integer, "string", cases | dict.fromkeys(invalid)
    )


def test_parse_decimal_rejects_java_specific_formats(spark):
    cases = {"1.5": 1.5, " -.5 ": -0.5, "2.": 2.0, "1e2": 100.0}
    invalid = [None, "NA", "NaN", "Infinity", "12d", "0x1p3"]
    assert_maps_to_expected(
        spark, parse_decimal, "string", cases | dict.fromkeys(invalid)
    )


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply(spark, finite, "double", values) == [1.5, None, None, None, None]


def test_stay_type_boundaries(spark):
    boundaries = {
        "short_stay": [1],
        "standard_stay": [2, 6],
        "standard_extended_stay": [7, 13],
        "long_stay": [14, 30],
        "erroneous_data": [0, -1, 31, None],
    }
    cases = {
        nights: label for label, lengths in boundaries.items() for nights in lengths
    }
    assert_maps_to_expected(spark, stay_type, "int", cases)


def test_night_offsets_are_zero_based(spark):
    assert_maps_to_expected(
        spark, night_offsets, "int", {3: [0, 1, 2], 1: [0], 0: [], -2: [], None: []}
    )
    assert_maps_to_expected(spark, night_offsets, "string", {"3": [0, 1, 2], "x": []})


def test_known_geohashes(spark):
    cases = {
        (57.64911, 10.40744): "u4pr",
        (42.6, -5.6): "ezs4",
        (-33.8688, 151.2093): "r3gx",
        (0.0, 0.0): "s000",
        (-1e-20, -1e-20): "7zzz",
        (-90.0, -180.0): "0000",
        (0.0, 180.0): "8000",
        (42.6, 354.4): "ezs4",
    }
    invalid = [(lat, 0.0) for lat in (90.0, -90.1, math.nan, None)]
    invalid += [(0.0, lng) for lng in (math.inf, math.nan, None)]
    assert compute_geohashes(spark, [*cases, *invalid]) == [
        *cases.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize("precision", [1, 2, 4, 7, 12])
def test_geohashes_match_bisection_reference(spark, precision):
    rng = random.Random(precision)
    points = [(rng.uniform(-90, 90), rng.uniform(-720, 720)) for _ in range(300)]
    corners = [
        (row * 180 / 1024 - 90, row * 7 * 360 / 1024 - 180) for row in range(1, 1024, 5)
    ]
    points += corners + [
        tuple(math.nextafter(x, -math.inf) for x in point) for point in corners
    ]
    points.append((10.0, 1e300))
    expected = [brute_force.geohash(*point, precision) for point in points]
    assert compute_geohashes(spark, points, GeohashGrid(precision)) == expected


def test_neighbours_wrap_at_antimeridian_but_not_at_poles(spark):
    corner_cell = WEATHER_GRID.cell(F.lit(89.99), F.lit(179.99))
    neighbours = [
        WEATHER_GRID.moved(corner_cell, F.lit(1), F.lit(row_offset))
        for row_offset in (0, 1)
    ]
    assert tuple(
        spark.range(1).select(*map(WEATHER_GRID.name, neighbours)).first()
    ) == ("bpbp", None)


def test_haversine_distance_across_antimeridian(spark):
    distance = haversine_km(*map(F.lit, (0.0, 179.5, 0.0, -179.5)))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        6371 * math.pi / 180
    )
