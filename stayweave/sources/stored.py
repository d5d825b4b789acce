"""Versioned Parquet tables for jobs that must resume after an interruption.

Each version is a subdirectory that is committed once Spark writes its success marker, and is
immutable from then on. Writes are idempotent: replaying a committed version is a no-op, and a
partially written version is overwritten on retry. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayweave.operators import partitioning
from stayweave.operators.joins import lookup_join
from stayweave.sources import folders
from stayweave.workspace import materialize

VERSION = "_version"
_REMOVED = "_removed"
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Readers can split a Parquet file only at row group boundaries.
_GROUP_ROWS = "parquet.block.row.count.limit"

# Spark usually broadcasts the changed keys when the change files total at most this size.
_FEW_CHANGED_BYTES = 16 << 20


class Journal:
    """An append-only table: every version adds rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._complete: set[int] = set()

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = folders.list_names(self.spark, self.path)
        listed_versions = {int(name) for name in names if name.isdigit()}
        self._complete.update(
            v for v in listed_versions - self._complete if self._is_complete(v)
        )
        return sorted(self._complete)

    def append(self, df: DataFrame, version: int) -> None:
        """Write `df` as `version`, unless that version is already committed."""
        if version < 0:
            raise ValueError(f"versions start at 0, not {version}")
        if not self._is_complete(version):
            writer = df.withColumn(VERSION, F.lit(version).cast("long")).write.mode(
                "overwrite"
            )
            writer = writer.option(_GROUP_ROWS, partitioning.TASK_ROWS)
            writer.option(_MARK_SUCCESS, True).parquet(self.folder(version))

    def read(
        self, versions: Sequence[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read `versions` (all by default), including the version column if `numbered` is set."""
        selected_versions = self.versions() if versions is None else versions
        if not selected_versions:
            raise FileNotFoundError(f"nothing has been stored in {self.path} yet")
        df = self.spark.read.parquet(*map(self.folder, selected_versions))
        return df if numbered else df.drop(VERSION)

    def stored_bytes(self, versions: Sequence[int]) -> int:
        """Return the total file size of `versions` in bytes."""
        return sum(
            folders.get_file_count_and_size(self.spark, self.folder(v))[1]
            for v in versions
        )

    def folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"

    def _is_complete(self, version: int) -> bool:
        marker_path = f"{self.folder(version)}/_SUCCESS"
        return version in self._complete or folders.exists(self.spark, marker_path)


class DayPartitionedTable:
    """An append-only table partitioned by `day`, so reads scan only the requested days."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` under `batch_id`, overwriting output from earlier attempts at that batch."""
        batch_df = df.withColumn("batch", F.lit(batch_id)).hint("rebalance", "day")
        writer = batch_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("day", "batch").parquet(self.path)

    def read(
        self, days: DataFrame, schema: StructType, before: int
    ) -> DataFrame | None:
        """Return rows for `days` with a batch ID below `before`, or None if no day is stored."""
        day_rows = days.select(F.col("day").cast("string")).distinct().collect()
        candidate_paths = (f"{self.path}/day={row.day}" for row in day_rows)
        existing_paths = [
            path for path in candidate_paths if folders.exists(self.spark, path)
        ]
        if not existing_paths:
            return None
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )
        return df.where(F.col("batch") < before).select(*schema.names)


class KeyedTable:
    """A merge-on-read table in which each version replaces all rows for the keys it contains.

    Upserts write only the changed keys, and reads return the latest version of each key. A full
    snapshot is written every `snapshot_every` versions to bound how much a read must merge.
    Key matching is null-safe unless `null_keys_replace` is False.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        null_keys_replace: bool = True,
        snapshot_every: int = 32,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.null_keys_replace = null_keys_replace
        self.snapshot_every = snapshot_every
        self._changes = Journal(spark, f"{self.path}/changes")
        self._snapshots = Journal(spark, f"{self.path}/snapshots")

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return self._changes.versions()

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max(self.versions(), default=-1) + 1

    def upsert(
        self,
        df: DataFrame,
        version: int,
        keep: str | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Replace the stored rows for every key in `df`, unless `version` is already committed.

        Rows that fail the SQL predicate `keep`, and keys in `removed`, are written as tombstones.
        """
        versions = self.versions()
        if version in versions:
            return
        if versions and version < versions[-1]:
            raise ValueError(
                f"{self.path} is at version {versions[-1]}, so {version} comes too late"
            )
        changes = df.withColumn(_REMOVED, ~F.expr(keep or "true").eqNullSafe(True))
        if removed is not None:
            tombstones = removed.select(*self.keys, F.lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.append(changes, version)
        snapshots = self._snapshots.versions()
        if (
            sum(not snapshots or v > snapshots[-1] for v in self.versions())
            >= self.snapshot_every
        ):
            self._snapshots.append(
                self.read().withColumn(_REMOVED, F.lit(False)), version
            )

    def add_to(
        self, df: DataFrame, version: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union `df` with the stored rows for its keys, apply `merge_fn` and upsert the result.

        Stored rows are first projected to the columns of `df` and deduplicated.
        """
        versions = self.versions()
        if version in versions:
            return
        if versions:
            df = materialize(df)
            keys_df = df.select(*self.keys).distinct()
            existing = lookup_join(
                self.read(), keys_df, self.keys, "semi", self.null_keys_replace
            )
            df = df.unionByName(existing.select(*df.columns).distinct())
        self.upsert(merge_fn(df), version)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state as of version `as_of`."""
        df, delta_versions = self._parts(as_of)
        if delta_versions:
            changes = self._changes.read(delta_versions, numbered=True)
            latest_per_key = changes.groupBy(*self.keys).agg(
                F.max(VERSION).alias("_newest")
            )
            if self._changes.stored_bytes(delta_versions) > _FEW_CHANGED_BYTES:
                # A shuffle hash join holds only changed keys in memory and avoids a table sort.
                latest_per_key = latest_per_key.hint("shuffle_hash")
            df = lookup_join(
                df.unionByName(changes),
                latest_per_key,
                self.keys,
                "left",
                self.null_keys_replace,
            )
            df = df.where(F.col(VERSION) == F.coalesce("_newest", VERSION))
        return df.where(~F.col(_REMOVED)).drop(VERSION, _REMOVED, "_newest")

    def rows_to_merge(self) -> int:
        """Count the rows that `read` would scan, including superseded ones, without merging."""
        base_df, delta_versions = self._parts(None)
        return base_df.count() + (
            self._changes.read(delta_versions).count() if delta_versions else 0
        )

    def changes_after(self, version: int) -> DataFrame:
        """Return all rows upserted after `version`, including those since superseded."""
        later_versions = [v for v in self.versions() if v > version]
        return self._changes.read(later_versions).where(~F.col(_REMOVED)).drop(_REMOVED)

    def _parts(self, as_of: int | None) -> tuple[DataFrame, list[int]]:
        """Return the latest snapshot (or first version) and the versions after it, up to `as_of`."""
        versions = [v for v in self.versions() if as_of is None or v <= as_of]
        snapshots = [
            v for v in self._snapshots.versions() if as_of is None or v <= as_of
        ]
        if snapshots:
            table, base = self._snapshots, snapshots[-1:]
        else:
            table, base = self._changes, versions[:1]
        return table.read(base, numbered=True), [v for v in versions if v > base[0]]


class ProcessedInputLog:
    """A write-ahead log of the inputs, such as files, processed by each version of a keyed table.

    An entry takes effect only once its table version is committed, so an interrupted run neither
    skips an input nor ingests it twice. Entries are stored as rows and matched with a join.
    """

    def __init__(self, table: KeyedTable) -> None:
        self._table = table
        self._entries = Journal(table.spark, f"{table.path}/inputs")

    def taken(self) -> DataFrame | None:
        """Return the log entries of all committed versions, or None if there are none."""
        versions = sorted(set(self._entries.versions()) & set(self._table.versions()))
        return self._entries.read(versions) if versions else None

    def pending(self, inputs: DataFrame) -> DataFrame:
        """Return the rows of `inputs` that no committed version has processed."""
        processed = self.taken()
        return (
            inputs
            if processed is None
            else inputs.join(processed, inputs.columns, "anti")
        )

    def announce(self, inputs: DataFrame, version: int) -> None:
        """Log the `inputs` of `version` before that version is written."""
        inputs.write.mode("overwrite").option(_MARK_SUCCESS, True).parquet(
            self._entries.folder(version)
        )
