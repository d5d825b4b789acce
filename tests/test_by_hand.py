"""Edge-case tests for each rule, with hand-computed results. All hotels and guests are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from stayweave.plans.catalog import PLANS
from tests.brute_force import geohash
from tests.comparing import assert_rows_equal
from tests.tables import make_reading, records, write_tables

LAT = 48.85
LNG = 2.35
CELL = "u09t"
CELL_WIDTH = 360 / 1024


def day(day_number):
    """Convert a day number to a date. Day 1 is 2024-01-01, and numbering continues across months."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def make_booking(check_in, check_out, hotel=1, guest=1, **overrides):
    dates = {
        "srch_ci": check_in and str(day(check_in)),
        "srch_co": check_out and str(day(check_out)),
    }
    return {"id": 1, "hotel_id": hotel, "user_id": guest, **dates, **overrides}


def hotel(hotel_id, **fields):
    return {"Id": str(hotel_id), "Name": f"H{hotel_id}", "Geohash": CELL, **fields}


def weather(celsius_by_day, lng=LNG):
    return [
        make_reading(LAT, lng, str(day(day_number)), celsius)
        for day_number, celsius in celsius_by_day.items()
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan_name, hotels=(hotel(1),), **tables):
        tables.setdefault("hotel_messages", records(hotels))
        return PLANS[plan_name](spark, write_tables(tmp_path, **tables))

    return run_plan


class TestWeather:
    def test_gaps_are_linearly_interpolated_without_extrapolation(self, run):
        filled_df = run(
            "fill_weather_gaps", weather=weather({2: 0, 5: 4}) + weather({5: 8})
        )
        expected = [(2, 0.0, True), (3, 2.0, False), (4, 4.0, False), (5, 6.0, True)]
        assert_rows_equal(
            filled_df,
            [(CELL, day(day_number), *rest) for day_number, *rest in expected],
        )

    def test_anomaly_baseline_uses_preceding_30_days(self, run):
        result_df = run(
            "cell_temperature_anomalies", weather=weather({1: 2, 31: 6, 32: 5})
        )
        expected = [(2.0, 0, None, None), (6.0, 1, 2.0, 4.0), (5.0, 1, 6.0, -1.0)]
        assert_rows_equal(result_df.drop("geohash", "wthr_date"), expected)

    def test_frost_spell_includes_zero_celsius_and_ends_at_missing_day(self, run):
        spells_df = run(
            "cell_frost_spells", weather=weather({1: 0, 2: -3, 4: -1, 5: 0.1, 6: 0})
        )
        expected = [(1, 2, 2, -3.0), (4, 4, 1, -1.0), (6, 6, 1, 0.0)]
        assert_rows_equal(
            spells_df,
            [(CELL, day(start), day(end), *rest) for start, end, *rest in expected],
        )

    def test_temperatures_propagate_for_eight_iterations(self, run):
        cell_offsets = [0, 1, 10, 11]
        hotels = [
            hotel(n, Geohash=geohash(LAT, LNG + n * CELL_WIDTH)) for n in cell_offsets
        ]
        readings = weather({1: 2, 2: 4}) + weather({1: 9}, LNG + 2 * CELL_WIDTH)
        result_df = run("spread_cell_temperatures", hotels, weather=readings)
        assert_rows_equal(
            result_df, [(0, 0, 3.0), (1, 1, 6.0), (10, 8, 9.0), (11, None, None)]
        )

    def test_trend_excludes_missing_nights_and_check_out_day(self, run):
        stays = [
            make_booking(1, 40),
            make_booking(2, 3),
            make_booking(3, 5),
            make_booking(5, 5),
        ]
        readings = weather({2: 1, 39: 7, 40: 50})
        result_df = run("stay_temperature_trend", bookings=stays, weather=readings)
        expected = [(39, 2, 4.0, 6.0), (1, 1, 1.0, 0.0), (2, 0, None, None)]
        assert_rows_equal(result_df.drop("id", "hotel_id", "srch_ci"), expected)

    def test_coverage_counts_duplicates_and_includes_unbooked_hotels(self, run):
        hotels = [hotel(1), hotel(2), hotel(3, Geohash="U09T")]
        stays = [
            make_booking(1, 5),
            make_booking(1, 5),
            make_booking(1, None),
            make_booking(1, 2, hotel=3),
        ]
        result_df = run(
            "hotel_weather_coverage",
            hotels,
            bookings=stays,
            weather=weather({4: 0, 5: 0}),
        )
        assert_rows_equal(
            result_df, [(1, 2, 8, 2, 0.25), (2, 2, 0, 0, None), (3, 0, 1, 0, 0.0)]
        )

    def test_temperature_bands_round_down(self, run):
        stays = [
            make_booking(1, 2, srch_children_cnt=1),
            make_booking(2, 9),
            make_booking(3, 34),
        ]
        result_df = run(
            "stay_mix_by_temperature", bookings=stays, weather=weather({1: -0.5, 2: 5})
        )
        assert_rows_equal(
            result_df,
            [
                (-5, "short_stay", 1, 1, 1),
                (5, "standard_extended_stay", 1, 0, 7),
                (None, "erroneous_data", 1, 0, 31),
            ],
        )

    def test_correlation_counts_days_without_check_ins_as_zero(self, run):
        stays = [
            make_booking(1, 2),
            make_booking(1, 2),
            make_booking(2, 3),
            make_booking(9, 10),
        ]
        readings = weather({1: 0, 2: 5, 3: 10})
        result_df = run(
            "check_in_temperature_correlation", bookings=stays, weather=readings
        )
        assert_rows_equal(result_df, [(CELL, 3, 3, -1.0)])

    def test_stay_with_zero_mean_temperature_is_not_warm(self, run):
        stays = [
            make_booking(1, 3, id=1),
            make_booking(2, 3, id=2),
            make_booking(1, 2, id=3),
            make_booking(7, 8, id=4),
        ]
        readings = weather({1: -0.1, 2: 0.1, 3: 30})
        result_df = run(
            "stay_statistics_by_night_weather", bookings=stays, weather=readings
        )
        assert_rows_equal(result_df, [("H1", False, 0, 1, 0, 0, 0, "short_stay")])

    def test_archive_uses_median_of_highest_priority_source(self, run):
        fahrenheit_reading = make_reading(LAT, LNG, "2024-1-2", 10) | {
            "avg_tmpr_c": None
        }
        messages = records(weather({1: 50, 2: 50, 33: 7}))
        result_df = run(
            "consolidate_weather_archive",
            weather=[*weather({1: 40}), fahrenheit_reading],
            weather_v2=[
                row for celsius in (1, 2, 4, 99) for row in weather({1: celsius})
            ],
            weather_messages=messages,
        )
        assert_rows_equal(
            result_df.select("avg_tmpr_c", "source", "readings", "month"),
            [
                (3.0, "weather_v2", 6, 1),
                (10.0, "weather", 2, 1),
                (7.0, "weather_messages", 1, 2),
            ],
        )


class TestHotels:
    def test_occupancy_excludes_check_out_day(self, run):
        stays = [
            make_booking(1, 3, srch_rm_cnt=2),
            make_booking(2, 3),
            make_booking(4, 5, srch_rm_cnt=-1),
            make_booking(6, 6),
        ]
        expected = [(1, day(1), 1, 1, 2), (1, day(2), 2, 1, 2), (1, day(4), 1, 1, -1)]
        assert_rows_equal(run("hotel_nightly_occupancy", bookings=stays), expected)

    def test_nested_and_adjacent_stays_leave_no_vacancy(self, run):
        stays = [
            make_booking(1, 9),
            make_booking(2, 3),
            make_booking(9, 10),
            make_booking(11, 12),
        ]
        assert_rows_equal(
            run("hotel_vacant_periods", bookings=stays), [(1, day(10), day(11), 1)]
        )

    def test_tied_stay_types_are_listed_alphabetically(self, run):
        stays = [
            make_booking(1, 2),
            make_booking(1, 15),
            make_booking(1, 1),
            make_booking(1, 7, srch_children_cnt=2),
        ]
        assert_rows_equal(
            run("hotel_stay_mix", bookings=stays),
            [
                (1, False, "H1", 1, 1, 0, 0, 1, "erroneous_data,long_stay,short_stay"),
                (1, True, "H1", 0, 0, 1, 0, 0, "standard_stay"),
            ],
        )

    def test_rollup_counts_distinct_guests_per_level(self, run):
        stays = [
            make_booking(1, 3),
            make_booking(32, 33),
            make_booking(1, 2, hotel=2),
            make_booking(4, 5, hotel=2),
        ]
        result_df = run(
            "booking_rollup", [hotel(1, Country="FR"), hotel(2)], bookings=stays
        )
        monthly_rows = [
            (3, "FR", None, day(1), 1, 2, 1),
            (3, "FR", None, day(32), 1, 1, 1),
        ]
        totals = [
            (level, "FR" if level else None, None, None, 2, 3, 1) for level in range(3)
        ]
        assert_rows_equal(result_df, monthly_rows + totals)

    def test_top_three_hotels_include_ties(self, run):
        stays = [
            make_booking(1, 1 + nights, hotel=n)
            for n, nights in enumerate([9, 5, 5, 5, 4])
        ]
        result_df = run(
            "top_hotels_per_city", [hotel(n) for n in range(5)], bookings=stays
        )
        assert_rows_equal(
            result_df.select("hotel_id", "rank"), [(0, 1), (1, 2), (2, 2), (3, 2)]
        )

    def test_as_of_join_is_inclusive_and_does_not_forward_fill(self, run):
        messages = records([hotel(1, City="Old"), hotel(1, Name="New")])
        first_ts, second_ts = (message["msg_time"] for message in messages)
        booking_times = [
            first_ts - timedelta(microseconds=1),
            first_ts,
            second_ts,
            None,
        ]
        stays = [
            make_booking(1, 2, id=booking_id, booked_at=ts)
            for booking_id, ts in enumerate(booking_times)
        ]
        result_df = run(
            "bookings_with_hotel_as_of", hotel_messages=messages, bookings=stays
        )
        expected = [
            (0, None, None),
            (1, "H1", "Old"),
            (2, "New", None),
            (3, None, None),
        ]
        assert_rows_equal(result_df.select("id", "Name", "City"), expected)

    def test_busiest_names_aggregate_across_hotels(self, run):
        hotels = [hotel(1), hotel(2, Name="Chain"), hotel(3, Name="Chain"), hotel(4)]
        stays = [make_booking(1, 2, hotel=n) for n in [1] * 1995 + [2, 2, 3, 3, 4]]
        result_df = run("approx_busiest_hotel_names", hotels, bookings=stays)
        assert_rows_equal(result_df, [("H1", 1995), ("Chain", 4)])

    def test_new_season_starts_after_30_day_gap_but_not_29(self, run):
        result_df = run(
            "hotel_seasons", bookings=[make_booking(n, 99) for n in (1, 3, 32, 62)]
        )
        assert_rows_equal(
            result_df, [(1, 1, day(1), day(32), 3, 1), (1, 2, day(62), day(62), 1, 0)]
        )


class TestGuests:
    def test_trip_ends_at_latest_check_out(self, run):
        stays = [
            make_booking(1, 9),
            make_booking(2, 3, hotel=None),
            make_booking(9, 10, hotel=2),
            make_booking(11, 12),
        ]
        expected = [(1, day(1), day(10), 3, 2), (1, day(11), day(12), 1, 1)]
        assert_rows_equal(run("guest_trips", bookings=stays), expected)

    def test_cohorts_count_calendar_months(self, run):
        stays = [
            make_booking(31, 40),
            make_booking(32, 40),
            make_booking(33, 40),
            make_booking(1, 2, guest=2),
        ]
        expected = [(day(1), 0, 2, 1.0), (day(1), 1, 1, 0.5)]
        assert_rows_equal(run("guest_cohorts", bookings=stays), expected)

    def test_overlap_requires_different_hotels_and_shared_night(self, run):
        stays = [
            make_booking(1, 5),
            make_booking(1, 5),
            make_booking(2, 3),
            make_booking(4, 6, hotel=2),
            make_booking(6, 7, hotel=3),
        ]
        expected = [(1, 1, day(1), day(5), 1), (1, 2, day(4), day(6), 1)]
        assert_rows_equal(run("overlapping_guest_stays", bookings=stays), expected)

    def test_lead_time_percentiles_are_not_interpolated(self, run):
        booked_at = datetime(2024, 1, 5, 23, 59)
        stays = [make_booking(n, n + 1, booked_at=booked_at) for n in (4, 6, 8, 25)]
        assert_rows_equal(
            run("booking_lead_times", bookings=stays), [(None, "short_stay", 4, 1, 20)]
        )

    def test_seven_day_lead_time_counts_as_one_week_ahead(self, run):
        stays = [make_booking(n, 11, booked_at=datetime(2024, 1, 1)) for n in (7, 8)]
        expected = [(day(1), 0, 2, 7, 1.0), (day(1), 1, 1, 3, 3 / 7)]
        assert_rows_equal(run("booking_pace", bookings=stays), expected)


class TestAudits:
    def test_each_booking_gets_first_matching_outcome(self, run):
        cold_cell = geohash(LAT, LNG + 5)
        hotels = [
            hotel(1),
            hotel(1),
            hotel(2, Geohash="zzzz"),
            hotel(3, Geohash=cold_cell),
        ]
        stays = [make_booking(1, 2, hotel=n, id=n) for n in (1, 2, 3, 4)]
        stays += [
            make_booking(1, 2, hotel=9, id=None),
            make_booking(1, 2, id=None),
            make_booking(1, 1, id=7),
        ]
        readings = weather({9: 1}) + weather({9: 0}, LNG + 5)
        hotels.append(hotel(4, Name=None))
        result_df = run(
            "reconcile_stay_statistics", hotels, bookings=stays, weather=readings
        )
        drop_reasons = [
            "no_weather",
            "cold",
            "no_name",
            "unknown_hotel",
            "no_id",
            "no_nights",
        ]
        assert_rows_equal(
            result_df, [("counted", 1, 2), *((reason, 1, 0) for reason in drop_reasons)]
        )

    def test_feed_reconciliation_is_limited_to_topic_dates(self, run):
        messages = records(weather({1: 1.0000005, 2: 2.5}) + weather({3: 4}, LNG + 5))
        file_readings = weather({1: 1, 2: 2, 3: 3, 4: 4})
        result_df = run(
            "reconcile_weather_feeds", weather=file_readings, weather_messages=messages
        )
        expected = [
            (2.0, 2.5, "differs"),
            (3.0, None, "files_only"),
            (None, 4.0, "topic_only"),
        ]
        assert_rows_equal(result_df.drop("geohash", "wthr_date"), expected)

    def test_supplied_geohashes_must_match_exactly(self, run):
        point = {"Latitude": "48.85", "Longitude": "362.35"}
        hotels = [
            hotel(n, Geohash=cell, **point)
            for n, cell in enumerate([CELL, "U09T", None])
        ]
        result_df = run(
            "audit_hotel_geohashes", [*hotels, hotel(3, Latitude="90", Longitude="0")]
        )
        expected = [(0, "match"), (1, "differs"), (2, "missing"), (3, "no_point")]
        assert_rows_equal(result_df.select("hotel_id", "status"), expected)

    def test_double_submission_requires_distinct_ids(self, run):
        stays = [
            make_booking(1, 2, id=8),
            make_booking(2, 1, id=7),
            make_booking(1, 2, id=8),
            *[make_booking(5, 6, id=9)] * 2,
        ]
        expected = [(1, 1, day(1), day(2), 7, 2, 3)]
        assert_rows_equal(run("double_submitted_bookings", bookings=stays), expected)

    def test_sensitivity_counts_hotel_up_to_max_gap_within_idle_band(self, run):
        stays = [
            make_booking(1, 99),
            make_booking(5, 99),
            make_booking(35, 99),
            make_booking(None, 99),
        ]
        expected = [(gap, 1, 4) if gap <= 4 else (gap, 0, 0) for gap in range(2, 30)]
        assert_rows_equal(run("idle_band_sensitivity", bookings=stays), expected)

    def test_exact_duplicates_are_not_reported_as_reused_ids(self, run):
        stays = [
            make_booking(1, 3),
            make_booking(1, 3),
            make_booking(1, 1, hotel=2),
            *[make_booking(1, 2, id=2)] * 2,
        ]
        assert_rows_equal(
            run("reused_booking_ids", bookings=stays), [(1, 3, 2, True, 2, 2)]
        )

    def test_counts_offset_gaps_out_of_order_timestamps_and_malformed_payloads(
        self, run
    ):
        first, _, _, malformed, last = records([hotel(1)] * 3 + [b"{", hotel(1)])
        messages = [first, malformed, last | {"msg_time": first["msg_time"]}]
        result_df = run("topic_partition_health", hotel_messages=messages)
        assert_rows_equal(result_df, [("hotels", 0, 3, 2, 1, 1)])

    def test_missing_day_ends_constant_temperature_run(self, run):
        result_df = run(
            "weather_site_health", weather=weather({1: 55, 2: 55, 4: 55, 5: 55.1})
        )
        assert_rows_equal(result_df, [(LAT, LNG, day(1), day(5), 1, 1, 2)])

    def test_hotel_matches_nearest_site_within_50_km(self, run):
        hotels = [
            hotel(n, Geohash=None, Latitude=str(LAT + lat_offset), Longitude=str(LNG))
            for n, lat_offset in ((1, 0.449), (2, 0.451))
        ]
        stays = [make_booking(1, 2, hotel=n, id=n) for n in (1, 2)]
        readings = weather({1: 5})
        result_df = run(
            "stay_statistics_with_nearest_site",
            hotels,
            bookings=stays,
            weather=readings,
        )
        assert_rows_equal(result_df.select("name"), [("H1",)])

    def test_profile_treats_blanks_as_present_and_signed_zeros_as_equal(self, run):
        stays = [{"note": note} for note in ("", "  ", "  ", "\t", None)]
        readings = [{"lat": value} for value in (0.0, -0.0, float("nan"), float("inf"))]
        result_df = run("profile_raw_inputs", [], bookings=stays, weather=readings)
        assert result_df.count() == 28
        assert_rows_equal(
            result_df.where("column_name IN ('note', 'lat', 'Id')").drop("column_name"),
            [
                ("bookings", 5, 1, 3, 3, 2),
                ("weather", 4, 2, 0, 1, 2),
                ("hotels", 0, 0, 0, 0, 0),
            ],
        )


def test_change_feed_uses_multiset_difference(run):
    original_rows = [
        {"id": 1, "note": "a"},
        {"id": 1, "note": "a"},
        {"id": 2, "note": "b"},
        {},
    ]
    updates = [
        (1, 1, "a"),
        (1, 2, "b"),
        (1, None, None),
        (3, 1, "c"),
        *[(3, 4, "d")] * 10_001,
    ]
    late_rows = [
        {"delivery_no": delivery_no, "id": key, "note": note}
        for delivery_no, key, note in updates
    ]
    result_df = run(
        "booking_change_feed", bookings=original_rows, late_bookings=late_rows
    )
    assert_rows_equal(
        result_df.groupBy("delivery_no", "change", "id", "note").count(),
        [
            (1, "removed", 1, "a", 1),
            (1, "added", None, None, 1),
            (3, "removed", 1, "a", 1),
            (3, "added", 1, "c", 1),
            (3, "added", 4, "d", 10_001),
        ],
    )
