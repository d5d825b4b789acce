"""Upsert late deliveries into the bookings table and incrementally refresh the cleaned output."""

from __future__ import annotations

import json
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.operators.bookings import repair_dates
from stayweave.operators.cleaning import build_cleaned_bookings, get_cleaned_schema
from stayweave.operators.gaps import (
    DEFAULT_IDLE_BAND,
    IdleBand,
    exclude_hotels,
    summarise_gaps,
)
from stayweave.operators.joins import lookup_join
from stayweave.operators.messages import HOTEL_FIELDS
from stayweave.operators.partitioning import tasks_for
from stayweave.sources import folders
from stayweave.sources.sinks import (
    is_complete,
    read_by_year,
    replace_years,
    write_by_year,
)
from stayweave.sources.stored import ProcessedInputLog, KeyedTable
from stayweave.workspace import materialize

DELIVERY = "delivery_no"


def booking_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the raw bookings table. Each merge creates a version; null-id rows are append-only."""
    return KeyedTable(spark, path, ["id"], null_keys_replace=False)


def store_first_delivery(table: KeyedTable, raw_bookings: DataFrame) -> None:
    """Store the original bookings as delivery 0, unless they are already stored."""
    table.upsert(raw_bookings.withColumn(DELIVERY, F.lit(0)), 0)


def upsert_deliveries(table: KeyedTable, late_bookings: DataFrame) -> None:
    """Upsert the unprocessed source files of `late_bookings` in ascending delivery order.

    Each id keeps all rows from its highest-numbered delivery, regardless of arrival order or how
    deliveries are split across files. Files are identified by path. Each delivery's new files are
    committed as a separate version, so the cost scales with their size and an interrupted run
    resumes at the next delivery.
    """
    input_log = ProcessedInputLog(table)
    log_keys = ["file", DELIVERY]
    source_df = late_bookings.withColumn("file", F.col("_metadata.file_path"))
    pending_df = materialize(input_log.pending(source_df.select(*log_keys).distinct()))
    delivery_numbers = [
        row[DELIVERY] for row in pending_df.select(DELIVERY).distinct().collect()
    ]
    if any(delivery_no is None or delivery_no < 1 for delivery_no in delivery_numbers):
        raise ValueError(
            "later deliveries are numbered from 1; 0 stands for the original bookings"
        )
    if not delivery_numbers:
        return
    processed_df = input_log.taken()
    high_water_mark = (
        0 if processed_df is None else processed_df.agg(F.max(DELIVERY)).first()[0]
    )
    # Sort by delivery so that each per-delivery filter can skip the other deliveries' rows.
    new_df = lookup_join(source_df, pending_df, log_keys, "semi").select(
        *late_bookings.columns
    )
    new_df = materialize(new_df.sortWithinPartitions(DELIVERY))
    for delivery_no in sorted(delivery_numbers):
        version = table.next_version()
        in_delivery = F.col(DELIVERY) == delivery_no
        batch_df = new_df.where(in_delivery)
        if delivery_no <= high_water_mark:
            batch_df = _resolve_out_of_order_delivery(table, batch_df, delivery_no)
        input_log.announce(pending_df.where(in_delivery), version)
        table.upsert(batch_df, version)


def _resolve_out_of_order_delivery(
    table: KeyedTable, batch_df: DataFrame, delivery_no: int
) -> DataFrame:
    """Return the rows to upsert when the table already contains this delivery or a later one."""
    ids = batch_df.select("id").distinct()
    stored_df = materialize(
        lookup_join(
            table.read().where(F.col(DELIVERY) >= delivery_no), ids, "id", "semi"
        )
    )
    superseded_ids = (
        stored_df.where(F.col(DELIVERY) > delivery_no).select("id").distinct()
    )
    updates_df = lookup_join(batch_df, superseded_ids, "id", "anti")
    return updates_df.unionByName(stored_df.where(F.col(DELIVERY) == delivery_no))


class CleanedBookingsTable:
    """Cleaned bookings partitioned by year, kept in sync with the bookings table and hotel topic.

    Each refresh writes start and completion markers, along with the table version, the idle band
    and a digest of each hotel's listings. A refresh falls back to a full rewrite if the markers
    show that the previous one was interrupted, the band has changed, files are missing or
    unexpected, or the fraction of stale rows exceeds `patch_up_to`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        band: IdleBand = DEFAULT_IDLE_BAND,
        patch_up_to: float = 0.5,
    ) -> None:
        self.spark = spark
        self.band = band
        self.patch_up_to = patch_up_to
        self.path = path.rstrip("/")
        self._markers = f"{self.path}/_refreshes"

    def refresh(self, table: KeyedTable, listings: DataFrame) -> DataFrame:
        """Update the output to match a full recompute from `table`, and return its rows."""
        with tasks_for(self.spark, table.rows_to_merge()):
            return self._refresh(table, listings)

    def _refresh(self, table: KeyedTable, listings: DataFrame) -> DataFrame:
        latest_version, (last_refresh_id, synced_version) = (
            table.versions()[-1],
            self._state(),
        )
        bookings = repair_dates(table.read().drop(DELIVERY))
        schema = get_cleaned_schema(bookings, listings)
        digests = materialize(_digests(listings))
        changed_hotels = None
        if synced_version is not None and synced_version <= latest_version:
            old_digests = self.spark.read.parquet(
                self._marker(last_refresh_id, "digests")
            )
            changed_hotels = (
                digests.subtract(old_digests)
                .union(old_digests.subtract(digests))
                .select("hotel_id")
            )
            if synced_version < latest_version:
                changed_hotels = changed_hotels.union(
                    _hotels_changed_after(table, synced_version)
                )
            changed_hotels = materialize(changed_hotels.distinct())
            if changed_hotels.isEmpty():
                return read_by_year(self.spark, self.path, schema)

        refresh_id = last_refresh_id + 1
        folders.write_text(self.spark, self._marker(refresh_id, "began"))
        if changed_hotels is None or not self._patch(
            read_by_year(self.spark, self.path, schema),
            changed_hotels,
            bookings,
            listings,
        ):
            write_by_year(self._clean(bookings, listings), self.path)
        digests.write.parquet(self._marker(refresh_id, "digests"))
        metadata = {"version": latest_version, "band": astuple(self.band)}
        folders.write_text(
            self.spark, self._marker(refresh_id, "done"), json.dumps(metadata)
        )
        folders.write_text(self.spark, self._marker(refresh_id, "finished"))
        return read_by_year(self.spark, self.path, schema)

    def _patch(
        self,
        current_df: DataFrame,
        hotels: DataFrame,
        bookings: DataFrame,
        listings: DataFrame,
    ) -> bool:
        """Recompute `hotels` and overwrite only the year partitions where they have or had rows.

        Return False without changing anything if so many rows are stale that a full rewrite is
        cheaper.
        """
        counts_df = current_df.groupBy("hotel_id", "year").count()
        stale_count = F.when(F.col("stale"), F.col("count")).otherwise(0)
        year_stats = (
            lookup_join(
                counts_df, hotels.withColumn("stale", F.lit(True)), "hotel_id", "left"
            )
            .groupBy("year")
            .agg(F.sum("count").alias("rows"), F.sum(stale_count).alias("stale"))
            .collect()
        )
        if sum(row.stale for row in year_stats) > self.patch_up_to * sum(
            row.rows for row in year_stats
        ):
            return False
        recomputed_df = materialize(
            self._clean(lookup_join(bookings, hotels, "hotel_id", "semi"), listings)
        )
        recomputed_years = {
            row.year for row in recomputed_df.select("year").distinct().collect()
        }
        affected_years = recomputed_years | {
            row.year for row in year_stats if row.stale
        }
        empty_years = {
            row.year for row in year_stats if row.stale == row.rows
        } - recomputed_years
        unchanged_df = exclude_hotels(
            current_df.where(F.col("year").isin(*affected_years)), hotels
        )
        replace_years(
            unchanged_df.unionByName(recomputed_df), self.path, sorted(empty_years)
        )
        return True

    def _clean(self, bookings: DataFrame, listings: DataFrame) -> DataFrame:
        return build_cleaned_bookings(
            bookings, listings, materialize(summarise_gaps(bookings, self.band))
        )

    def _marker(self, refresh_id: int, name: str) -> str:
        """Return a marker's path. A refresh writes its markers in alphabetical order."""
        return f"{self._markers}/{refresh_id:010d}.{name}"

    def _state(self) -> tuple[int, int | None]:
        """Return the last refresh ID and its table version, or None as the version if invalid."""
        markers = folders.list_names(self.spark, self._markers)
        refresh_id, _, name = markers[-1].partition(".") if markers else ("0", "", "")
        if name != "finished" or not is_complete(self.spark, self.path):
            return int(refresh_id), None
        metadata = json.loads(
            folders.read_text(self.spark, self._marker(int(refresh_id), "done"))
        )
        is_same_band = IdleBand(*metadata["band"]) == self.band
        return int(refresh_id), metadata["version"] if is_same_band else None


def _digests(listings: DataFrame) -> DataFrame:
    """Compute a checksum per hotel that changes when a listing is added, updated or expires."""
    # Hash the JSON form so that nulls in different fields produce different digests.
    digest = F.xxhash64(F.to_json(F.struct(*HOTEL_FIELDS))).cast("decimal(28, 0)")
    return listings.groupBy("hotel_id").agg(F.sum(digest).alias("digest"))


def _hotels_changed_after(table: KeyedTable, version: int) -> DataFrame:
    """Return the old and new hotel IDs of all bookings changed after `version`."""
    changes_df = table.changes_after(version)
    preimage_df = lookup_join(
        table.read(as_of=version), changes_df.select("id").distinct(), "id", "semi"
    )
    return changes_df.select("hotel_id").union(preimage_df.select("hotel_id")).dropna()
