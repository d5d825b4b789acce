"""Check that larger inputs add tasks instead of increasing task, broadcast or shuffle sizes."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stayweave.incremental import deliveries
from stayweave.models import recommendations
from stayweave.operators import (
    audits,
    features,
    graphs,
    guests,
    ordering,
    partitioning,
    reports,
    screening,
    statistics,
)
from stayweave.operators.cleaning import build_cleaned_bookings
from stayweave.operators.gaps import summarise_gaps
from stayweave.operators.messages import HOTEL_FIELDS
from stayweave.operators.profiling import profile_columns
from stayweave.operators.weather import daily_temperatures
from stayweave.sources import sinks, stored
from stayweave.sources.stored import DayPartitionedTable
from stayweave.streaming import bookings as booking_streams, sessions
from stayweave.workspace import materialize
from tests.comparing import assert_rows_equal

NUM_ROWS = 24_000
TASK_ROWS = 1000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", TASK_ROWS, raising=False)


@pytest.fixture
def bookings(spark):
    """Return two overlapping stays per guest, at different hotels but with the same booking ID."""
    return spark.range(NUM_ROWS).selectExpr(
        "id DIV 2 AS id",
        "id DIV 2 AS user_id",
        "id % 100 AS hotel_id",
        "date_add(DATE '2024-01-01', CAST(id % 2 AS int)) AS srch_ci",
        "DATE '2024-01-05' AS srch_co",
        "TIMESTAMP '2023-12-01 12:00:00' AS booked_at",
        "0 AS srch_children_cnt",
    )


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def get_scanned_files(rows):
    """Return the input files of each scan in the optimized plan. All leaves must be file scans."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [set(leaves.apply(n).relation().inputFiles()) for n in range(leaves.size())]


def largest_partition(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_enrichment_distributes_skewed_hotel_without_sorting(
    spark, bookings, monkeypatch, settings
):
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    monkeypatch.setattr(booking_streams, "_BROADCAST_HOTELS", 0, raising=False)
    hotels = spark.createDataFrame([(1, "Large")], "hotel_id long, Name string")
    skewed_df = bookings.withColumn(
        "hotel_id", F.when(F.col("id") >= 50, 1).cast("long")
    )
    enriched_df = booking_streams.enriched_bookings(skewed_df, hotels)
    assert_rows_equal(
        enriched_df.groupBy("Name").count(), [("Large", NUM_ROWS - 100), (None, 100)]
    )
    assert "Sort" not in get_executed_plan(enriched_df)
    assert largest_partition(enriched_df) < 0.6 * NUM_ROWS


def test_overlap_detection_bounds_partition_size(bookings, small_tasks):
    overlaps = guests.find_overlapping_stays(bookings)
    assert_rows_equal(overlaps.groupBy("clashes").count(), [(1, NUM_ROWS)])
    assert largest_partition(overlaps) < 2 * TASK_ROWS


def test_temperature_aggregation_bounds_partition_size(
    spark, bookings, small_tasks, monkeypatch
):
    max_partition_sizes = []
    original_aggregate = statistics.temperature_per_id

    def aggregate_spy(rows, extra):
        max_partition_sizes.append(largest_partition(rows))
        return original_aggregate(rows, extra)

    monkeypatch.setattr(statistics, "temperature_per_id", aggregate_spy)
    pairs = bookings.coalesce(1).withColumns(
        {"Name": F.lit("Inn"), "Geohash": F.lit("u09t")}
    )
    schema = "geohash string, sum_c double, count_c long"
    counts = statistics.count_warm_stays_from_pairs(
        pairs, spark.createDataFrame([("u09t", 5.0, 1)], schema)
    )
    assert_rows_equal(counts.select("standard_stay_cnt"), [(NUM_ROWS,)])
    assert max(max_partition_sizes) < 2 * TASK_ROWS


def test_cleaning_bounds_partition_size_for_skewed_hotel(
    spark, bookings, small_tasks, monkeypatch
):
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", TASK_ROWS)
    check_in_date = F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") % 400).cast("int"))
    skewed_df = bookings.withColumns(
        {"hotel_id": F.lit(1).cast("long"), "srch_ci": check_in_date}
    )
    hotel_columns = (F.lit("text").alias(name) for name in HOTEL_FIELDS)
    listings = spark.range(3).select(F.col("id").alias("hotel_id"), *hotel_columns)
    cleaned_df = build_cleaned_bookings(
        skewed_df.coalesce(1), listings, summarise_gaps(skewed_df)
    )
    assert_rows_equal(
        cleaned_df.groupBy("idle_days").count(),
        [(None, 1), (1, 399), (0, NUM_ROWS - 400)],
    )
    assert largest_partition(cleaned_df) < 3 * TASK_ROWS


def test_skewed_invalid_hotel_is_filtered_before_repartitioning(
    spark, bookings, monkeypatch
):
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", TASK_ROWS)
    input_row_counts = []
    original_bound_tasks = partitioning.bound_tasks

    def bound_tasks_spy(rows, *args):
        input_row_counts.append(rows.count())
        return original_bound_tasks(rows, *args)

    monkeypatch.setattr(partitioning, "bound_tasks", bound_tasks_spy)
    check_in_date = F.expr(
        "date_add(DATE '2024-01-01', CAST(IF(id < 50, 0, id % 2 * 10) AS int))"
    )
    skewed_df = bookings.withColumns(
        {"hotel_id": (F.col("id") >= 50).cast("long"), "srch_ci": check_in_date}
    )
    hotel_columns = (F.lit("text").alias(name) for name in HOTEL_FIELDS)
    listings = spark.range(2).select(F.col("id").alias("hotel_id"), *hotel_columns)
    cleaned_df = build_cleaned_bookings(skewed_df, listings, summarise_gaps(skewed_df))
    assert_rows_equal(cleaned_df.groupBy("hotel_id").count(), [(0, 100)])
    assert input_row_counts == [100]


def test_refresh_bounds_scan_and_shuffle_partition_sizes(
    spark, bookings, monkeypatch, settings, tmp_path
):
    monkeypatch.setattr(partitioning, "TASK_ROWS", NUM_ROWS // 16)
    settings(
        {
            "spark.sql.files.openCostInBytes": 1,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
        }
    )
    max_partition_sizes = []

    def summarise_gaps_spy(rows, band):
        max_partition_sizes.extend(
            map(largest_partition, (rows, rows.select("id").distinct()))
        )
        return summarise_gaps(rows, band)

    monkeypatch.setattr(deliveries, "summarise_gaps", summarise_gaps_spy)
    table = deliveries.booking_table(spark, str(tmp_path / "stored"))
    deliveries.store_first_delivery(table, bookings.coalesce(1))
    hotel_columns = (F.lit("text").alias(name) for name in HOTEL_FIELDS)
    listings = spark.range(100).select(F.col("id").alias("hotel_id"), *hotel_columns)
    cleaned_df = deliveries.CleanedBookingsTable(
        spark, str(tmp_path / "cleaned")
    ).refresh(table, listings)
    assert cleaned_df.count() == NUM_ROWS
    assert (
        max_partition_sizes[0] <= NUM_ROWS / 8
        and max_partition_sizes[1] < NUM_ROWS / 16
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_large_upsert_is_merged_without_sorting(
    spark, bookings, monkeypatch, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(stored, "_FEW_CHANGED_BYTES", 0, raising=False)
    table = deliveries.booking_table(spark, str(tmp_path))
    initial_df = bookings.withColumn("id", F.nullif("id", F.lit(0)))
    table.upsert(initial_df.withColumn("delivery", F.lit(0)), 0)
    updates_df = initial_df.where("user_id < 50 AND hotel_id % 2 = 0")
    table.upsert(updates_df.withColumn("delivery", F.lit(1)), 1)
    assert_rows_equal(
        table.read().groupBy("delivery").count(), [(0, NUM_ROWS - 98), (1, 50)]
    )
    assert "Sort" not in get_executed_plan(table.read())


@pytest.mark.parametrize("write", [sinks.write_by_year, sinks.replace_years])
def test_year_partitions_are_written_without_sorting(
    spark, tmp_path, monkeypatch, write
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_writer = sinks._year_writer

    def writer_spy(rows, mode):
        writer_limits.append(int(spark.conf.get(conf_key)))
        return original_writer(rows, mode)

    monkeypatch.setattr(sinks, "_year_writer", writer_spy)
    # Use more year partitions than the per-task limit on concurrent file writers.
    df = spark.range(200, numPartitions=1).selectExpr(
        "id", "string(2000 + id % 50) AS year"
    )
    write(df, str(tmp_path))
    assert_rows_equal(sinks.read_by_year(spark, str(tmp_path), df.schema), df.collect())
    assert min(writer_limits) > 1 and spark.conf.get(conf_key) == "0"


def test_features_for_unskewed_bookings_use_one_shuffle_and_no_join(bookings):
    plan = get_executed_plan(features.build_point_in_time_features(bookings))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_features_for_skewed_hotel_require_one_extra_pass(spark, bookings, monkeypatch):
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", TASK_ROWS)
    hotel_id = F.when(F.col("id") % 10 > 0, F.col("hotel_id")).otherwise(-1)
    skewed_df = materialize(bookings.withColumn("hotel_id", hotel_id))
    query_dfs, materialized_dfs = [], [skewed_df]

    def materialize_spy(rows):
        query_dfs.append(rows)
        materialized_dfs.append(materialize(rows))
        return materialized_dfs[-1]

    for module in (features, ordering, partitioning):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    query_dfs.append(features.build_point_in_time_features(skewed_df))
    scans = [files for df in query_dfs for files in get_scanned_files(df)]
    full_table_files = [
        set(df.inputFiles()) for df in materialized_dfs if "id" in df.columns
    ][:2]
    # The input is scanned once for sampling and once to repartition by guest. That output is
    # then scanned once for skewed hotels and once for the rest.
    assert [scans.count(files) for files in full_table_files] == [2, 2]


@pytest.mark.parametrize("hot_key_rows", [1, 100])
def test_features_count_duplicates_and_skip_null_keys(spark, monkeypatch, hot_key_rows):
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", hot_key_rows)
    first_day = datetime(2024, 1, 1)
    second_day = datetime(2024, 1, 2)
    stay_dates = date(2024, 3, 1), date(2024, 3, 3)
    cases = [
        *[((1, 7, 5, first_day, *stay_dates), (0, 0, None, 0, 0))] * 2,
        ((1, 7, 5, second_day, None, None), (2, 1, 2.0, 2, None)),
        ((2, 7, None, second_day, *stay_dates), (None, None, None, 2, 2)),
        ((3, None, None, first_day, *stay_dates), (None,) * 5),
        ((4, None, 5, second_day, *stay_dates), (2, 1, 2.0, None, None)),
        ((None, 7, 5, None, *stay_dates), (None,) * 5),
    ]
    schema = "id long, hotel_id long, user_id long, booked_at timestamp, srch_ci date, srch_co date"
    result = features.build_point_in_time_features(
        spark.createDataFrame([row for row, _ in cases], schema)
    )
    assert_rows_equal(
        result, [(*row[:5], *expected_features) for row, expected_features in cases]
    )
    assert features.build_point_in_time_features(
        spark.createDataFrame([], schema)
    ).isEmpty()


def test_build_trips_bounds_partition_size(bookings, small_tasks):
    trips = guests.build_trips(bookings)
    assert_rows_equal(
        trips.groupBy("bookings", "hotels").count(), [(2, 2, NUM_ROWS // 2)]
    )
    assert largest_partition(trips) < TASK_ROWS


def test_page_rank_uses_one_edge_partition_per_core(spark, monkeypatch, settings):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []

    def converge_stub(nodes, edges, *_):
        partition_counts.append(edges.rdd.getNumPartitions())
        return nodes.withColumn("score", F.lit(1.0))

    settings({"spark.sql.shuffle.partitions": 4 * num_cores})
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", 1)
    monkeypatch.setattr(graphs, "_EDGES_PER_LANE", 1)
    monkeypatch.setattr(graphs, "_converge", converge_stub)
    graphs.page_rank(
        spark.range(900).selectExpr("id AS source", "id % 7 AS target", "1 AS weight")
    )
    assert partition_counts == [num_cores]


def test_array_and_offset_strategies_produce_same_hotel_pairs(spark):
    visits = spark.range(1, 12).selectExpr(
        "id + 100 AS user_id", "id AS hotels", "explode(sequence(1, id)) AS hotel_id"
    )
    visits = visits.withColumn("first_booked", F.col("hotel_id") * 7 % 5)
    pairs = recommendations._pair_hotels_with_arrays(visits)
    assert get_executed_plan(pairs).count("Exchange") == 1
    assert_rows_equal(pairs, recommendations._pair_hotels_by_offset(visits).collect())


def test_sessionization_bounds_partition_size_for_large_batch(
    spark, bookings, small_tasks, monkeypatch, tmp_path
):
    max_partition_sizes = []

    def materialize_spy(rows):
        max_partition_sizes.append(largest_partition(rows))
        return materialize(rows)

    monkeypatch.setattr(sessions, "materialize", materialize_spy)
    result, _ = sessions._rebuild_sessions(
        bookings, DayPartitionedTable(spark, str(tmp_path)), 0, guests.SESSION_GAP
    )
    assert_rows_equal(result.groupBy("bookings").count(), [(2, NUM_ROWS // 2)])
    assert max(*max_partition_sizes, largest_partition(result)) < TASK_ROWS


def test_temperatures_are_exploded_to_neighbours_after_last_shuffle(spark):
    site_counts = spark.range(5).selectExpr(
        "id AS site",
        "DATE '2024-01-01' AS wthr_date",
        "double(id) AS avg_tmpr_c",
        "1L AS count",
        "1L AS sites",
    )
    site_groups = site_counts.selectExpr("site", "wthr_date", "0 AS group")
    group_counts = site_counts.selectExpr("0 AS group", *site_counts.columns[1:])
    result = screening._by_listing(
        site_groups, group_counts, site_counts.where("site < 4")
    )
    downstream_plan, generate_node, _ = get_executed_plan(result).partition("Generate")
    assert generate_node and "Exchange" not in downstream_plan
    assert_rows_equal(
        result.drop("wthr_date"), [(0, 4, 2.5), (1, 4, 2.5), (2, 4, 2.0), (3, 4, 1.5)]
    )


@pytest.mark.parametrize(("groups", "days"), [(0, 1), (5, 32), (50, 5), (5000, 1)])
def test_higher_volume_site_buckets_are_partitioned_into_shorter_date_ranges(
    spark, groups, days
):
    group_recipients = spark.range(groups).selectExpr(
        "id AS group", "0 AS period", "0 AS bundle", "sequence(1, 100) AS listeners"
    )
    assert screening._estimate_shuffle_volume(group_recipients) == (
        32 * groups,
        3200 * groups,
        days,
    )


def test_profiling_repartitions_large_input(bookings, small_tasks):
    profile = profile_columns(bookings.select("id", "hotel_id").coalesce(1))
    assert (
        int(re.search(r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(profile))[1])
        >= NUM_ROWS / TASK_ROWS
    )
    assert_rows_equal(
        profile,
        [
            ("id", NUM_ROWS, 0, 0, NUM_ROWS // 2, 2),
            ("hotel_id", NUM_ROWS, 0, 0, 100, 240),
        ],
    )


def test_find_reused_ids_bounds_partition_size(bookings, small_tasks):
    reused_ids = audits.find_reused_ids(bookings)
    assert_rows_equal(
        reused_ids.groupBy("stays", "spans_hotels").count(), [(2, True, NUM_ROWS // 2)]
    )
    assert largest_partition(reused_ids) < TASK_ROWS


def test_booking_rollup_repartitions_by_guest(spark, bookings, small_tasks):
    hotels = spark.range(100).selectExpr(
        "id AS hotel_id", "'North' AS Country", "id % 2 AS City"
    )
    totals = reports.roll_up_bookings(bookings, hotels)
    assert re.search(
        r"hashpartitioning\(user_id#\w+, \d+\), REPARTITION_BY_NUM",
        get_executed_plan(totals),
    )
    num_guests = NUM_ROWS // 2
    expected = [
        (0, NUM_ROWS, num_guests),
        (1, NUM_ROWS, num_guests),
        *[(2, num_guests, num_guests), (3, num_guests, num_guests)] * 2,
    ]
    assert_rows_equal(totals.select("level", "bookings", "guests"), expected)
