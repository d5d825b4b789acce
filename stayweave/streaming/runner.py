"""Helpers for starting streaming queries and writing their output to versioned tables.

Late rows must never be dropped, so no stream uses a watermark. State is looked up by key in Spark's
state store or in day-partitioned Parquet, so a micro-batch's cost depends on its own size and not
on history. Some state grows with the bookings, so it is kept in RocksDB rather than on the heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stayweave.operators.partitioning import Transform
from stayweave.sources import folders
from stayweave.sources.stored import Journal, KeyedTable
from stayweave.workspace import short_lived_tables

_CHECKPOINT_DIR = "_checkpoint"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint only the state that each micro-batch changes.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition instead of four for stream-stream joins.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def run(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None = None
) -> None:
    """Run a streaming query until it catches up, or indefinitely if `trigger_interval` is set."""
    query = start(writer, output_dir, trigger_interval)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that writes to `output_dir`, resuming from its checkpoint.

    The checkpoint is stored inside the output directory so that the two stay in sync.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/{_CHECKPOINT_DIR}")
        .trigger(**trigger)
        .start()
    )


def has_stream_started(spark: SparkSession, output_dir: str) -> bool:
    """Return whether the stream has checkpointed offsets, after which its sources cannot change."""
    return any(
        map(
            str.isdigit,
            folders.list_names(spark, f"{output_dir}/{_CHECKPOINT_DIR}/offsets"),
        )
    )


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Use RocksDB as the session's state store, unless a provider is already configured.

    A resumed query keeps the provider recorded in its checkpoint.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        for key, value in _ROCKSDB_STATE_CONFIG.items():
            spark.conf.set(key, spark.conf.get(key, value))


def for_each_batch(
    stream: DataFrame, write_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call `write_fn` with each micro-batch and its ID, then delete the batch's scratch tables."""
    enable_rocksdb_state_store(stream.sparkSession)

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(batch_df.sparkSession):
            write_fn(batch_df, batch_id)

    return stream.writeStream.foreachBatch(write_and_clean_up)


def append_rows(stream: DataFrame, table: Journal) -> DataStreamWriter:
    """Append each micro-batch to `table` exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            _materialize_replayed_batch(batch_df)
        else:
            table.append(batch_df, batch_id)

    return for_each_batch(stream, write_batch)


def upsert_changes(
    aggregated_df: DataFrame, table: KeyedTable, keep: str | None = None
) -> DataStreamWriter:
    """Upsert the updated groups of a streaming aggregation into `table`.

    Groups that fail the SQL predicate `keep` are deleted from the table instead.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            _materialize_replayed_batch(batch_df)
        else:
            table.upsert(batch_df, batch_id, keep=keep)

    return for_each_batch(aggregated_df, write_batch).outputMode("update")


def merge_batch_aggregates(
    stream: DataFrame, table: KeyedTable, aggregate_fn: Transform, merge_fn: Transform
) -> DataStreamWriter:
    """Merge each micro-batch's aggregates into `table`, rewriting only the affected keys.

    `aggregate_fn` runs as a batch query, so its joins adapt to size and skew, unlike joins that
    feed a streaming aggregation. `merge_fn` merges the existing and new rows for each key.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add_to(aggregate_fn(batch_df), batch_id, merge_fn)

    return for_each_batch(stream, write_batch)


def _materialize_replayed_batch(batch_df: DataFrame) -> None:
    """Force evaluation of a replayed batch, as Spark commits state only for evaluated batches."""
    batch_df.write.format("noop").mode("overwrite").save()
