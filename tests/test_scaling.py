"""Test plans with broadcast joins disabled and data skewed so one key holds a third of the rows."""

import re
import subprocess
import sys
from datetime import date
from statistics import median
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stayweave.operators import matching, partitioning, weather
from stayweave.operators.cleaning import build_cleaned_bookings
from stayweave.operators.gaps import add_idle_days, summarise_gaps
from stayweave.operators.guests import count_hotel_transitions
from stayweave.operators.joins import lookup_join
from stayweave.operators.ordering import CHUNK, ChunkedOrder
from stayweave.operators.temperatures import attach_night_weather, build_cell_series
from stayweave.plans.catalog import PLANS, get_plan_sql
from stayweave.plans.cleaning import invalid_hotel_ids
from stayweave.plans.inputs import Inputs
from stayweave.workspace import materialize
from tests.comparing import assert_matches_sql, assert_rows_equal

REPO_ROOT = Path(__file__).parent.parent
NUM_ROWS = 60_000


@pytest.fixture
def as_if_large(settings):
    """Lower Spark's thresholds so that small tables are planned like very large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
    )


def get_final_plan(df, capsys):
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_lookups_use_skew_join_between_aggregations_on_join_key(
    spark, as_if_large, capsys
):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("key")
    df = spark.range(0, NUM_ROWS, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )
    df = df.withColumn("key", F.nullif("key", F.lit(1)))
    counts = df.groupBy("key").agg(F.count("*").alias("size"))
    joined = lookup_join(
        lookup_join(df, counts, "key"), counts.where("key = 7"), "key", "anti"
    )
    aggregated = joined.groupBy("key").agg(F.max("size"), F.max("value"))
    final_plan = get_final_plan(aggregated, capsys).split("Initial Plan")[0]
    assert (
        final_plan.count("SortMergeJoin(skew=true)")
        == final_plan.count("SortMergeJoin")
        == 2
    )


def test_duplicate_bookings_are_spread_across_partitions(spark, as_if_large):
    duplicates = spark.range(0, NUM_ROWS, numPartitions=32).select(
        F.lit(1).alias("id"),
        F.lit(1).alias("hotel_id"),
        F.lit(date(2024, 1, 1)).alias("srch_ci"),
    )
    assert (
        get_max_partition_size(add_idle_days(duplicates).where("idle_days = 0"))
        < NUM_ROWS / 3
    )


def test_chunked_order_matches_window_functions(spark, as_if_large):
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("group"),
        F.xxhash64("id").alias("place"),
        F.when(F.col("id") % 400 == 0, F.col("id")).alias("rare"),
    )
    order = ChunkedOrder(["group"], ["place"])
    sparse_col = F.col("rare")
    chunked = order.cut(df)
    assert chunked.where(F.isnull("group")).select(CHUNK).distinct().count() > 2
    result = order.add_next(
        order.add_previous(chunked, sparse_col, "previous"), sparse_col, "next"
    )
    window = Window.partitionBy("group").orderBy("place")
    expected = df.select(
        "*",
        F.last(sparse_col, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.first(sparse_col, True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
        F.row_number().over(window),
        F.zeroifnull(
            F.sum(sparse_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
    )
    result = order.add_totals(order.add_position(result, "position"), so_far=sparse_col)
    assert_rows_equal(result.drop(CHUNK), expected.collect())


@pytest.mark.parametrize(
    "name",
    ["clean_bookings", "stay_statistics", "hotel_history", "bookings_with_hotel_as_of"],
)
def test_large_table_plans_match_sql(spark, untidy_folder, as_if_large, name):
    assert_matches_sql(
        PLANS[name](spark, untidy_folder), untidy_folder, get_plan_sql(PLANS[name])
    )


@pytest.mark.parametrize(
    ("name", "hot_key_rows"),
    [
        ("clean_bookings", 50),
        ("warm_stays", 12),
        ("guest_trips", 12),
        ("overlapping_guest_stays", 12),
        ("stream_guest_sessions", 12),
        ("build_booking_features", 50),
    ],
)
def test_skew_handling_matches_sql(
    spark, untidy_folder, monkeypatch, name, hot_key_rows
):
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", hot_key_rows)
    assert_matches_sql(
        PLANS[name](spark, untidy_folder), untidy_folder, get_plan_sql(PLANS[name])
    )


def test_skew_handling_preserves_hotel_transitions(
    spark, untidy_folder, as_if_large, monkeypatch
):
    bookings = Inputs(spark, untidy_folder).bookings()
    expected = count_hotel_transitions(bookings).collect()
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", 12)
    assert_rows_equal(count_hotel_transitions(bookings), expected)


def test_sampling_detects_hot_key(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    result = partitioning.apply_with_skew_handling(
        df,
        "key",
        ordinary=lambda regular_df: regular_df.select(F.lit("ordinary").alias("way")),
        hot=lambda hot_df: hot_df.select(F.lit("hot").alias("way")),
    )
    assert_rows_equal(
        result.groupBy("way").count(), [("ordinary", 200_000), ("hot", 100_000)]
    )


@pytest.mark.parametrize("hot_key_rows", [10**6, 50])
def test_cleaning_shuffles_non_skewed_hotels_once_and_filters_before_sorting(
    spark, untidy_folder, as_if_large, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", hot_key_rows)
    inputs = Inputs(spark, untidy_folder)
    summary = materialize(summarise_gaps(inputs.bookings()))
    cleaned = build_cleaned_bookings(
        inputs.bookings(), materialize(inputs.listings()), summary
    )
    plan_lines = cleaned._jdf.queryExecution().executedPlan().toString().splitlines()
    # The first bookings scan belongs to the branch for non-skewed hotels.
    above_scan = takewhile(lambda line: "FileScan" not in line, plan_lines)
    nodes = re.findall(
        r"Window|SortMergeJoin(?=.*LeftSemi)|Exchange hash", "\n".join(above_scan)
    )
    assert nodes == ["Window", "SortMergeJoin", "Exchange hash"]


def test_large_account_self_join_is_spread_across_partitions(spark, as_if_large):
    visits = spark.range(4500).selectExpr("id % 3 AS user_id", "id DIV 3 AS hotel_id")
    left, right = matching.tile_by_guest(visits, visits)
    join_keys = [
        name for name in left.columns if name == "user_id" or name.startswith("block")
    ]
    pairs = left.join(right.hint("shuffle_hash"), join_keys)
    assert pairs.count() == 3 * 1500**2
    assert get_max_partition_size(pairs) < 3 * 1500**2 / 4


def test_tiling_large_accounts_preserves_similar_hotels(
    spark, untidy_folder, monkeypatch
):
    bookings = Inputs(spark, untidy_folder).bookings()
    expected = matching.find_similar_hotels(bookings, heavy_hotels=1000).collect()
    monkeypatch.setattr(matching, "_BLOCK_HOTELS", 2)
    assert expected
    assert_rows_equal(matching.find_similar_hotels(bookings, heavy_hotels=1), expected)


def test_far_future_reading_adds_one_single_element_row(spark):
    rows = [("u09t", date(2024, 1, 1), 1.0), ("u09t", date(9024, 1, 1), 5.0)]
    daily = spark.createDataFrame(
        rows, "geohash string, wthr_date date, avg_tmpr_c double"
    )
    series = build_cell_series(daily)
    assert_rows_equal(series.select(F.size("readings")), [(1,), (1,)])
    stay_rows = [("u09t", date(2023, 12, 31), date(9999, 1, 1))]
    stays = spark.createDataFrame(
        stay_rows, "Geohash string, srch_ci date, srch_co date"
    )
    assert_rows_equal(
        attach_night_weather(stays, series), [(*stay_rows[0], 2, 6.0, 1.0, 5.0)]
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, untidy_folder, capsys):
    plan = get_final_plan(invalid_hotel_ids(spark, untidy_folder), capsys)
    assert "ReadSchema: struct<hotel_id:bigint,srch_ci:string,srch_co:string>" in plan
    assert "PushedFilters: [IsNotNull(hotel_id)]" in plan


def test_skewed_site_gets_exact_median_without_single_task_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", 100)
    temps = [(i * 37 % 701) ** 0.5 - 9 for i in range(1000)]
    rows = [
        (0.0, lng, "2024-1-1", temp, None, "new", 0)
        for temp in temps
        for lng in (0.0, -0.0)
    ]
    rows += [(lat, 0.0, "2024-1-1", None, 50.0, "old", 1) for lat in (0.0, 1.0)]
    schema = (
        "lat double, lng double, wthr_date string, avg_tmpr_c double, avg_tmpr_f double, "
        "source string, priority int"
    )
    non_skewed_counts = []
    original_consolidate = weather._consolidate_small_days

    def consolidate_spy(readings):
        non_skewed_counts.append(readings.count())
        return original_consolidate(readings)

    monkeypatch.setattr(weather, "_consolidate_small_days", consolidate_spy)
    daily = weather.consolidate_readings(spark.createDataFrame(rows, schema))
    expected = [(0.0, median(temps), "new", 2001), (1.0, 10.0, "old", 1)]
    assert_rows_equal(daily.select("lat", "avg_tmpr_c", "source", "readings"), expected)
    assert non_skewed_counts == [1]
