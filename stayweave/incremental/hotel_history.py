"""Incrementally maintained version history of each hotel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayweave.operators.hotels import build_hotel_versions
from stayweave.operators.joins import lookup_join
from stayweave.sources.stored import Journal, KeyedTable


class HotelHistory:
    """The version history of all hotels, stored alongside its source messages.

    Messages are retained because a late-arriving one can turn a no-op update into a new version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._messages = Journal(spark, f"{path}/messages")
        self._versions = KeyedTable(spark, f"{path}/versions", ["hotel_id"])

    def merge(self, listings: DataFrame) -> None:
        """Append new messages and rebuild the history of the affected hotels only."""
        stored_versions = self._messages.versions()
        if not stored_versions:
            self._messages.append(listings, 0)
        else:
            dedup_keys = ["msg_partition", "msg_offset"]
            new_df = lookup_join(
                listings, self._messages.read().select(*dedup_keys), dedup_keys, "anti"
            )
            if not new_df.isEmpty():
                self._messages.append(new_df, stored_versions[-1] + 1)
        self._catch_up()

    def read(self) -> DataFrame:
        """Return one row per hotel and version."""
        return self._versions.read()

    def _catch_up(self) -> None:
        """Apply all pending messages to the history, including those from an interrupted run."""
        applied_version = max(self._versions.versions(), default=-1)
        pending_versions = [
            version
            for version in self._messages.versions()
            if version > applied_version
        ]
        if not pending_versions:
            return
        messages = self._messages.read()
        if applied_version >= 0:
            changed_hotels = (
                self._messages.read(pending_versions).select("hotel_id").distinct()
            )
            messages = lookup_join(messages, changed_hotels, "hotel_id", "semi")
        self._versions.upsert(build_hotel_versions(messages), pending_versions[-1])
