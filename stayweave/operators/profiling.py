"""Column profiling for inspecting raw tables before a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.functions.numbers import finite
from stayweave.operators import partitioning

_COUNT_COLUMNS = ("row_count", "missing", "blank", "distinct_values", "top_count")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact counts per `column_name`, from a single scan of the values.

    `missing` counts null, NaN and infinite values. These are excluded from `distinct_values` and
    from `top_count`, the frequency of the most common value. `blank` counts strings that are
    empty or contain only spaces.
    """
    values = F.array(*(_to_canonical_string(name, dtype) for name, dtype in df.dtypes))
    value_counts = _split_into_small_partitions(df).select(
        F.posexplode(values).alias("position", "value")
    )
    value_counts = value_counts.groupBy("position", "value").count()
    # Zero-count placeholders ensure that every column appears, even if the table is empty.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "CAST(id AS int)", "CAST(NULL AS string)", "0L"
    )
    value, frequency = F.col("value"), F.col("count")
    metrics = (
        F.sum(frequency),
        F.sum(F.when(value.isNull(), frequency)),
        F.sum(F.when(F.trim(value) == "", frequency)),
        F.count(value),
        F.max(F.when(value.isNotNull(), frequency)),
    )
    return (
        value_counts.union(placeholders)
        .groupBy(F.get(F.lit(df.columns), "position").alias("column_name"))
        .agg(
            *(
                F.coalesce(metric, F.lit(0)).alias(name)
                for metric, name in zip(metrics, _COUNT_COLUMNS)
            )
        )
    )


def _split_into_small_partitions(df: DataFrame) -> DataFrame:
    """Repartition large inputs to bound memory use per task.

    A task holds every distinct value in its partition, and one file can contain millions of them.
    """
    row_count = df.count()
    if row_count <= partitioning.TASK_ROWS:
        return df
    hashable_columns = (
        F.col(f"`{name}`") for name, dtype in df.dtypes if "map<" not in dtype
    )
    # Salt the hash with the partition ID so that exact duplicates are distributed too.
    hashed_df = df.withColumn(
        "_deal", F.xxhash64(F.spark_partition_id(), *hashable_columns)
    )
    return partitioning.bound_tasks(hashed_df, row_count, "_deal").drop("_deal")


def _to_canonical_string(name: str, dtype: str) -> Column:
    """Cast a column to string so that equal values stay equal and missing values become null."""
    value = F.col(f"`{name}`")
    if dtype in ("double", "float"):
        # Adding zero turns -0 into 0.
        value = finite(value) + 0.0
    elif dtype == "timestamp":
        value = F.unix_micros(value)
    return value.cast("string")
