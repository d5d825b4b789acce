import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stayweave.operators.estimates import PERCENTILES, stratified_sample
from stayweave.plans import common_sql
from stayweave.plans.cleaning import repair_booking_dates
from stayweave.plans.guests import approx_distinct_guests, sample_bookings
from stayweave.plans.statistics import booking_stay_types
from stayweave.plans.weather import approx_temperature_quantiles
from tests.comparing import assert_rows_equal, run_sql


@pytest.fixture(params=["untidy", "sample"])
def folder(request, untidy_folder, data_dir):
    return untidy_folder if request.param == "untidy" else str(data_dir / "sf0.01")


def test_distinct_guests_are_within_tolerance_and_booking_counts_are_exact(
    spark, folder
):
    exact_counts = run_sql(
        folder,
        f"""WITH {common_sql.REPAIRED_CTE}, {common_sql.LISTINGS_CTE}
        SELECT Country, month, count(*) AS bookings, count(DISTINCT user_id) AS guests
        FROM (SELECT Country, date_trunc('month', srch_ci)::DATE AS month, user_id
              FROM repaired JOIN hotels USING (hotel_id)
              WHERE user_id IS NOT NULL AND srch_ci IS NOT NULL)
        GROUP BY GROUPING SETS ((Country, month), (Country))""",
    ).to_pylist()
    estimates = {
        row[:2]: row for row in approx_distinct_guests(spark, folder).collect()
    }
    assert len(estimates) == len(exact_counts)
    for group in exact_counts:
        estimate = estimates[group["Country"], group["month"]]
        assert estimate.bookings == group["bookings"]
        assert estimate.guests == pytest.approx(group["guests"], rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    groups = run_sql(
        folder,
        f"""WITH {common_sql.WEATHER_CTE}
        SELECT geohash[:2] AS area, date_trunc('month', date)::DATE AS month,
               list(celsius ORDER BY celsius) AS sorted
        FROM readings WHERE geohash IS NOT NULL AND date IS NOT NULL AND celsius IS NOT NULL
        GROUP BY ALL""",
    ).to_pylist()
    estimates = {
        row[:2]: row for row in approx_temperature_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(groups)
    for group in groups:
        values = group["sorted"]
        estimate = estimates[group["area"], group["month"]]
        assert estimate.readings == len(values)
        for column, quantile in PERCENTILES.items():
            min_rank = bisect.bisect_left(values, estimate[column]) + 1
            max_rank = bisect.bisect_right(values, estimate[column])
            tolerance = 0.01 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_sample_fills_each_stratum_and_is_representative(spark, folder):
    totals = dict(
        booking_stay_types(spark, folder).groupBy("stayType").count().collect()
    )
    sample = sample_bookings(spark, folder).collect()
    sample_counts = Counter(row.stayType for row in sample)
    assert sample_counts == {
        stay_type: min(total, 1000) for stay_type, total in totals.items()
    }
    assert all(
        row.weight == totals[row.stayType] / sample_counts[row.stayType]
        for row in sample
    )
    bookings = repair_booking_dates(spark, folder).collect()
    assert Counter(row[:4] for row in sample) <= Counter(row[:4] for row in bookings)

    exact_counts = Counter(row.hotel_id for row in bookings)
    estimated_counts = defaultdict(float)
    for row in sample:
        estimated_counts[row.hotel_id] += row.weight
    for hotel_id, row_count in exact_counts.items():
        assert estimated_counts[hotel_id] == pytest.approx(
            row_count, abs=0.04 * len(bookings)
        )


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(5000).selectExpr("id % 4000 AS value", "CAST(NULL AS INT) AS kind")
    sample = stratified_sample(df, "kind", 50).collect()
    assert_rows_equal(
        stratified_sample(df.orderBy(F.desc("value")).repartition(7), "kind", 50),
        sample,
    )
    assert set(stratified_sample(df, "kind", 50, seed=1).collect()) != set(sample)


def test_duplicate_rows_are_sampled_independently(spark):
    value_col = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(90_000).select(
        value_col.alias("value"), F.lit("all").alias("kind")
    )
    sample = [row.value for row in stratified_sample(df, "kind", 1000).collect()]
    assert len(sample) == 1000
    assert sample.count(-1) == pytest.approx(333, abs=60)
