"""Partition sizing and skew handling for cases that Spark cannot detect on its own."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.operators.joins import lookup_join
from stayweave.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]

# A key with more rows than this is a hot key, too large for a single task.
HOT_KEY_ROWS = 50_000
# Target number of rows per task for sorts and aggregations.
TASK_ROWS = 250_000

_BROADCAST_HOT_KEYS = 1_000_000
_ROWS_PER_TASK = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 500

_SHUFFLE_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_FEWEST_MERGED_TASKS = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
_FEWEST_READING_TASKS = "spark.sql.files.minPartitionNum"


def apply_with_skew_handling(
    rows: DataFrame,
    key: str,
    ordinary: Transform,
    hot: Transform,
    key_sizes: DataFrame | None = None,
    growth: int = 1,
) -> DataFrame:
    """Apply `hot` to the rows of hot keys, and `ordinary` to all other rows.

    The two transforms must be equivalent. The input of `ordinary` is partitioned by `key`, so its
    aggregations and windows on that key need no further shuffle. Partition sizes stay bounded
    even if it expands each row into `growth` rows. `hot` may shuffle as often as needed to keep a
    key distributed across tasks.

    `key_sizes` holds the row count per key in a `rows` column, if the caller knows it. Otherwise
    hot keys are detected by sampling. Both paths are exact, so this affects only performance.
    """
    key_sizes = estimate_key_sizes(rows, key) if key_sizes is None else key_sizes
    # Keep one row per hot key, and collapse all other keys into a single row.
    key_groups = key_sizes.groupBy(
        is_hot_key().alias("_hot"), F.when(is_hot_key(), F.col(key)).alias(key)
    )
    group_sizes = materialize(key_groups.agg(F.sum("rows").alias("rows")))
    num_hot_keys, num_ordinary_rows = group_sizes.selectExpr(
        "count_if(_hot)", "sum(IF(_hot, 0, rows))"
    ).first()
    expected_rows = (num_ordinary_rows or 0) * growth
    if not num_hot_keys:
        return ordinary(bound_tasks(rows, expected_rows, key))
    hot_keys = group_sizes.where("_hot").select(key)
    if num_hot_keys <= _BROADCAST_HOT_KEYS:
        hot_keys = F.broadcast(hot_keys)
    ordinary_df, hot_df = (
        lookup_join(rows, hot_keys, key, how, True) for how in ("anti", "semi")
    )
    return ordinary(bound_tasks(ordinary_df, expected_rows, key)).unionByName(
        hot(hot_df)
    )


def estimate_key_sizes(rows: DataFrame, key: str) -> DataFrame:
    """Estimate row counts per key from a sample large enough for hot keys and the overall total."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    return (
        rows.sample(fraction, seed=0)
        .groupBy(key)
        .agg((F.count("*") / fraction).alias("rows"))
    )


def is_hot_key() -> Column:
    """Return whether a key's `rows` count exceeds the hot key threshold."""
    return F.col("rows") > HOT_KEY_ROWS


def bound_tasks(
    rows: DataFrame, expected_rows: float, *keys: str | Column
) -> DataFrame:
    """Repartition `rows` by `keys`, scaling the task count with `expected_rows` to bound task size.

    Spark coalesces partitions by compressed size, which is far below the memory that sorts and
    aggregations need. The partition count is therefore left to Spark only for small inputs.
    """
    spark = rows.sparkSession
    num_tasks = 1 + int(expected_rows // TASK_ROWS)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return rows.repartition(*keys)
    return rows.repartition(num_tasks, *keys)


@contextmanager
def tasks_for(spark: SparkSession, expected_rows: float) -> Iterator[None]:
    """Bound task size like `bound_tasks`, for every scan and shuffle run in the `with` block.

    Spark still plans these itself, so it continues to coalesce small partitions and split skewed
    joins. Partition settings already configured on the session are not overridden.
    """
    num_tasks, overrides = 1 + int(expected_rows // TASK_ROWS), {}
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_tasks > shuffle_partitions:
        overrides[_SHUFFLE_TASKS] = num_tasks
    if num_tasks > spark.sparkContext.defaultParallelism:
        overrides |= {_FEWEST_MERGED_TASKS: num_tasks, _FEWEST_READING_TASKS: num_tasks}
    keys_to_set = [
        conf_key for conf_key in overrides if spark.conf.get(conf_key, None) is None
    ]
    for conf_key in keys_to_set:
        spark.conf.set(conf_key, overrides[conf_key])
    try:
        yield
    finally:
        for conf_key in keys_to_set:
            spark.conf.unset(conf_key)


def spread(rows: DataFrame, expected_rows: int, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys` into enough partitions to process `expected_rows` rows.

    By default, Spark coalesces the partitions of a small table even if the next step expands each
    row into many. The partition count is capped at `spark.sql.shuffle.partitions`.
    """
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        min(max_partitions, 1 + expected_rows // _ROWS_PER_TASK), *keys
    )
