"""Approximate aggregations and sampling, for queries that do not need to shuffle every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.functions.dates import month_start
from stayweave.functions.geo import GeohashGrid
from stayweave.operators.joins import lookup_join
from stayweave.operators.weather import add_geohash_from_cell, select_usable_readings
from stayweave.workspace import materialize

# Map areas are two-character geohashes, about 1,250 by 625 km at the equator.
AREA_GRID = GeohashGrid(precision=2)
PERCENTILES = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}


def estimate_distinct_guests(
    bookings: DataFrame, hotels: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct guests per country and month, plus country totals with a null month.

    Each group uses a HyperLogLog sketch, and the totals merge the monthly sketches. The default
    sketch size has a standard error of 0.8%.
    """
    stays = bookings.dropna(subset=["user_id", "srch_ci"])
    monthly_sketches = (
        lookup_join(stays, hotels.select("hotel_id", "Country"), "hotel_id")
        .groupBy("Country", month_start(F.col("srch_ci")).alias("month"))
        .agg(
            F.count("*").alias("bookings"),
            F.hll_sketch_agg("user_id", sketch_bits).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn("month", F.explode(F.array("month", F.lit(None))))
        .groupBy("Country", "month")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("guests"),
        )
    )


def estimate_temperature_quantiles(
    readings: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles per area and month, with relative rank error at most `1 / accuracy`."""
    approx_percentiles = F.percentile_approx(
        "avg_tmpr_c", list(PERCENTILES.values()), accuracy
    )
    monthly_stats = (
        select_usable_readings(readings, AREA_GRID)
        .groupBy("cell", month_start(F.col("wthr_date")).alias("month"))
        .agg(F.count("*").alias("readings"), approx_percentiles.alias("estimates"))
    )
    return add_geohash_from_cell(monthly_stats, AREA_GRID).select(
        F.col("geohash").alias("area"),
        "month",
        "readings",
        *(
            F.get("estimates", index).alias(name)
            for index, name in enumerate(PERCENTILES)
        ),
    )


def stratified_sample(
    df: DataFrame, stratum: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` rows per stratum, adding an inverse-probability `weight`.

    Each row gets an exponentially distributed sort key, `time`, from a hash of its values, and the
    rows with the smallest keys are selected. The sample is therefore independent of row order and
    partitioning. Duplicate rows are separate candidates: their smallest `sample_size` keys are
    generated directly as order statistics, each being the previous key plus an exponential variate
    divided by the number of remaining duplicates.
    """
    columns = df.columns
    distinct_rows = df.groupBy(*columns).agg(F.count("*").alias("copies"))
    stratum_counts = materialize(df.groupBy(stratum).agg(F.count("*").alias("total")))
    copy_index = F.col("copy")

    def draw_increment(index: Column) -> Column:
        return _exponential_variate(seed, columns, index) / (
            F.col("copies") - index + 1
        )

    # The largest selected key is about sample_size / total. Pruning at twice that value makes the
    # risk of keeping too few rows negligible.
    cutoff = F.when(
        F.col("total") > 4 * sample_size + 200, (2 * sample_size + 100) / F.col("total")
    )
    within_cutoff = F.coalesce(F.col("time") <= cutoff, F.lit(True))
    copy_indices = F.sequence(
        F.lit(1), F.least("copies", F.lit(sample_size)).cast("int")
    )
    duplicate_window = Window.partitionBy(*columns).orderBy(copy_index)
    stratum_window = Window.partitionBy(stratum).orderBy("time", *columns)
    return (
        lookup_join(distinct_rows, stratum_counts, stratum, match_nulls=True)
        .withColumn("time", draw_increment(F.lit(1)))
        .where(within_cutoff)
        .withColumn("copy", F.explode(copy_indices))
        .withColumn("time", F.sum(draw_increment(copy_index)).over(duplicate_window))
        .where(within_cutoff)
        .withColumn("place", F.row_number().over(stratum_window))
        .where(F.col("place") <= sample_size)
        .select(
            *columns,
            (F.col("total") / F.least("total", F.lit(sample_size))).alias("weight"),
        )
    )


def _exponential_variate(seed: int, columns: Sequence[str], index: Column) -> Column:
    """Return a standard exponential variate determined by `seed`, the row's values and `index`."""
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    null_flags = (F.isnull(name) for name in columns)
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *columns, *null_flags, index), 11
    )
    return -F.log((hash_bits + 0.5) / 2**53)
