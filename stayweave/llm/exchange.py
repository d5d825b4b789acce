"""Utilities for shuffling per-word entries without the overhead of one Spark row per word.

Entries are hash-partitioned into shards and shuffled as one row of arrays per shard. The number
of shards scales with the corpus so that each shard fits in task memory.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.llm.words import BLOCK_BYTES, find_run_starts
from stayweave.workspace import materialize

ENTRIES_PER_SHARD = 700_000

_BYTES_PER_WORD = 6
_SHARDS_PER_PARTITION = 4
_BROADCAST_ROWS = 300_000
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_lock = threading.Lock()
_active_write_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the size of Arrow batches sent to Python, unless the session already configures it.

    Each batch is copied several times off-heap. With whole documents as rows, Spark's default
    costs each running task hundreds of megabytes. The setting must persist after the call because
    results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 2 * BLOCK_BYTES)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to a scratch table and clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of narrow, fixed-width rows if it is small."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= _BROADCAST_ROWS
        else materialized_df
    )


def choose_shard_count(df: DataFrame, n_entries: int) -> int:
    """Return enough shards to hold `n_entries` and balance the session's shuffle partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(_SHARDS_PER_PARTITION * n_partitions, n_entries // ENTRIES_PER_SHARD)


def estimate_word_count(texts: DataFrame) -> int:
    """Estimate the number of words in the `text` column from its size in bytes."""
    return (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BYTES_PER_WORD


def choose_shard_count_for_text(texts: DataFrame) -> int:
    """Return enough shards to hold one entry per word of the `text` column."""
    return choose_shard_count(texts, estimate_word_count(texts))


def partition_by_shard(
    n_shards: int, key: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per `shard`, with `key` and `columns` as arrays that preserve input order."""
    shard_ids = (key.view(np.uint64) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order]
    starts = find_run_starts(shard_ids)
    sizes = np.diff(starts, append=len(shard_ids))
    arrays = {
        name: to_list_array(values[order], sizes)
        for name, values in {"key": key, **columns}.items()
    }
    return pa.record_batch({"shard": shard_ids[starts].astype(np.int32), **arrays})


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def flatten_list_columns(table: pa.Table, *column_names: str) -> list[np.ndarray]:
    """Flatten each named list column of `table` into a single NumPy array."""
    return [table[name].combine_chunks().flatten().to_numpy() for name in column_names]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. It is session-wide, so the last concurrent writer restores it."""
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP))
        _active_write_counts[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            _active_write_counts[spark] -= 1
            if not _active_write_counts[spark]:
                del _active_write_counts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP, _previous_cleanup_settings.pop(spark))
