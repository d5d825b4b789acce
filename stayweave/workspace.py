"""Scratch tables on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from stayweave.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_run_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_table_paths: ContextVar[list[str]] = ContextVar("tables_of_block")


def get_run_folder(spark: SparkSession) -> str:
    """Return the scratch directory for this Spark application."""
    sc = spark.sparkContext
    if sc not in _run_folders:
        _run_folders.setdefault(
            sc, f"{_get_scratch_root(spark)}/stayweave-{uuid.uuid4().hex}"
        )
    return _run_folders[sc]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access."""
    return f"{get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss and truncates the lineage. It also gives Spark
    accurate size statistics, so later joins broadcast it only if it really is small.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    _scoped_table_paths.get([]).append(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def delete_materialized(df: DataFrame) -> None:
    """Delete a scratch table returned by `materialize`. Call only after its last read."""
    _delete_scratch_path(df.sparkSession, _table_paths.pop(df))


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit, so repeated work does not accumulate them."""
    created_paths: list[str] = []
    token = _scoped_table_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_table_paths.reset(token)
        for path in created_paths:
            _delete_scratch_path(spark, path)


def delete_run_folder(spark: SparkSession) -> None:
    """Delete this application's scratch directory. Call only once nothing depends on its data."""
    run_folder = _run_folders.pop(spark.sparkContext, None)
    if run_folder:
        _delete_scratch_path(spark, run_folder)


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    """Recursively delete `path`, which must have been generated by this module in this run."""
    file_system, hadoop_path = folders.locate(spark, path)
    file_system.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()
