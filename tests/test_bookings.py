from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from stayweave.operators.bookings import (
    explode_nights,
    flag_children,
    add_year,
    repair_dates,
)
from stayweave.operators.cleaning import describe_invalid_hotels
from stayweave.operators.gaps import (
    IdleBand,
    add_idle_days,
    exclude_hotels,
    invalid_hotels,
)
from stayweave.operators.temperatures import filter_warm
from tests.comparing import assert_rows_equal

RAW_BOOKING_SCHEMA = "id long, srch_ci string, srch_co string, hotel_id long"


def make_check_ins_with_gaps(spark, gaps_by_hotel):
    rows = [
        (hotel_id, date(2024, 1, 1) + timedelta(days=sum(gaps[:position])))
        for hotel_id, gaps in gaps_by_hotel.items()
        for position in range(len(gaps) + 1)
    ]
    return spark.createDataFrame([*rows, (1, None)], "hotel_id long, srch_ci date")


def test_repair_dates_and_add_idle_days_append_columns_in_order(spark):
    raw_df = spark.createDataFrame(
        [(1, "2009-10-01", "2009-10-05", 10), (2, "2009-10-08", "2009-10-02", 10)],
        RAW_BOOKING_SCHEMA,
    )
    result_df = add_idle_days(repair_dates(raw_df))
    assert result_df.columns[4:] == ["swap_ci_co", "pred_ci", "idle_days"]
    assert_rows_equal(
        result_df,
        [
            (1, date(2009, 10, 1), date(2009, 10, 5), 10, None, None, None),
            (2, date(2009, 10, 2), date(2009, 10, 8), 10, True, date(2009, 10, 1), 1),
        ],
    )


def test_repair_dates_leaves_missing_dates_null(spark):
    day = date(2024, 1, 5)
    rows = [
        (1, None, "2024-01-05", 1),
        (2, "2024-01-05", "x", 1),
        (3, "2024-01-05", "2024-1-5", 1),
    ]
    assert_rows_equal(
        repair_dates(spark.createDataFrame(rows, RAW_BOOKING_SCHEMA)).drop("hotel_id"),
        [(1, None, day, None), (2, day, None, None), (3, day, day, None)],
    )


def test_idle_days_is_null_for_exactly_one_duplicate(spark):
    duplicates_df = spark.range(0, 600, numPartitions=6).select(
        F.lit(7).alias("id"),
        F.lit(None).cast("long").alias("hotel_id"),
        F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") % 2 * 9).cast("int")).alias(
            "srch_ci"
        ),
        F.create_map(F.lit("unsortable"), "id").alias("extras"),
    )
    assert_rows_equal(
        add_idle_days(duplicates_df).groupBy("idle_days").count(),
        [(None, 1), (9, 1), (0, 598)],
    )


def test_only_gaps_within_idle_band_invalidate_hotel(spark):
    bookings_df = make_check_ins_with_gaps(
        spark, {1: [2], 2: [30], 3: [3], 4: [29], 5: [5, 40, 0], None: [5]}
    )
    assert_rows_equal(invalid_hotels(bookings_df), [(3, 3), (4, 29), (5, 5)])
    assert_rows_equal(invalid_hotels(bookings_df, IdleBand(30, 60)), [(2, 30), (5, 40)])


def test_exclude_hotels_removes_all_matching_rows(spark):
    rows = [
        (1, "a"),
        (4, "b"),
        (9, "c"),
        (16, "d"),
        (15, "e"),
        (19, "f"),
        (1, "g"),
        (None, "h"),
    ]
    bookings_df = spark.createDataFrame(rows, "hotel_id long, info string")
    hotels_df = spark.createDataFrame([(1,), (16,), (19,), (None,)], "hotel_id long")
    assert_rows_equal(
        exclude_hotels(bookings_df, hotels_df),
        [(4, "b"), (9, "c"), (15, "e"), (None, "h")],
    )


def test_invalid_hotel_report_has_expected_columns(spark):
    listings_df = spark.createDataFrame(
        [(3, "Inn", "North", "Port", "1 High St", "u09t")],
        "hotel_id long, Name string, Country string, City string, Address string, Geohash string",
    )
    report_df = describe_invalid_hotels(
        invalid_hotels(make_check_ins_with_gaps(spark, {3: [4]})), listings_df
    )
    assert report_df.columns == [
        "hotel_id",
        "Name",
        "Country",
        "City",
        "Geohash",
        "max_idle_days",
    ]
    assert_rows_equal(report_df, [(3, "Inn", "North", "Port", "u09t", 4)])


@pytest.mark.parametrize(
    ("data_type", "years"),
    [
        ("string", {"2009-12-01": "2009", "2019-3-21": "2019"}),
        (
            "date",
            {date(2009, 12, 1): "2009", date(2019, 3, 21): "2019", None: "Unknown"},
        ),
        (
            "string",
            dict.fromkeys(
                ["2009-55-01", None, " 2009-12-01", "2009-12-01\n"], "Unknown"
            ),
        ),
    ],
)
def test_year_labels(spark, data_type, years):
    dates_df = spark.createDataFrame([(day,) for day in years], f"day {data_type}")
    assert_rows_equal(add_year(dates_df, "day"), years.items())


def test_explode_nights_excludes_check_out_day(spark):
    rows = [
        (1, "2016-02-28", "2016-03-01", 1),
        (2, "2016-2-28", "2016-2-28", 1),
        (3, None, "", 1),
    ]
    nights_df = explode_nights(
        repair_dates(spark.createDataFrame(rows, RAW_BOOKING_SCHEMA))
    )
    assert_rows_equal(
        nights_df.select("id", "days", "night_offset", "stayedDay"),
        [(1, 2, 0, date(2016, 2, 28)), (1, 2, 1, date(2016, 2, 29))],
    )


def test_flag_children_requires_positive_count(spark):
    counts_df = spark.createDataFrame(
        [(1,), (0,), (-1,), (None,)], "srch_children_cnt int"
    )
    assert_rows_equal(
        flag_children(counts_df), [(1, True), (0, False), (-1, False), (None, False)]
    )


def test_filter_warm_excludes_zero_celsius(spark):
    temperatures_df = spark.createDataFrame(
        [(0.1,), (0.0,), (-0.1,), (None,)], "avg_tmpr_c double"
    )
    assert_rows_equal(filter_warm(temperatures_df), [(0.1,)])
