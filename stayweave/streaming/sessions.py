"""Streaming guest sessionization that handles arbitrarily late bookings."""

from __future__ import annotations

import itertools
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayweave.functions.dates import utc_date
from stayweave.operators import guests
from stayweave.operators.joins import lookup_join
from stayweave.operators.partitioning import bound_tasks
from stayweave.sources.stored import DayPartitionedTable, KeyedTable
from stayweave.streaming.runner import for_each_batch
from stayweave.workspace import materialize

_GUEST_DAY = ["user_id", "day"]


def track_sessions(
    stream: DataFrame,
    activity: DayPartitionedTable,
    sessions: KeyedTable,
    gap: timedelta = guests.SESSION_GAP,
) -> DataStreamWriter:
    """Incrementally update each guest's sessions, merging those that a late event connects.

    Spark's session windows require a watermark, which would drop late events. Instead, `activity`
    stores booking events partitioned by day. A micro-batch reads only the partitions its sessions
    span, so a very late event does not trigger a scan of all the days since.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in sessions.versions():
            return
        new_events = materialize(batch_df)
        updated, superseded = _rebuild_sessions(new_events, activity, batch_id, gap)
        activity.append(new_events, batch_id)
        sessions.upsert(updated, batch_id, removed=superseded)

    events = stream.select("user_id", "hotel_id", "booked_at").dropna(
        subset=["user_id", "booked_at"]
    )
    return for_each_batch(
        events.withColumn("day", utc_date(F.col("booked_at"))), write_batch
    )


def _rebuild_sessions(
    new_events: DataFrame, activity: DayPartitionedTable, batch_id: int, gap: timedelta
) -> tuple[DataFrame, DataFrame | None]:
    """Return the sessions that contain `new_events` and the existing sessions they supersede.

    While any updated session is within `gap` of an unread day, the date range to read is expanded
    exponentially.
    """
    nearby_days = _explode_user_days(new_events, "booked_at", "booked_at", gap)
    user_days = materialize(
        bound_tasks(nearby_days, new_events.count(), *_GUEST_DAY).distinct()
    )
    for iteration in itertools.count():
        stored_events = activity.read(user_days, new_events.schema, before=batch_id)
        if stored_events is None:
            return guests.sessionize_bookings(new_events, gap), None
        old_events = materialize(
            lookup_join(stored_events, user_days, _GUEST_DAY, "semi")
        )
        old_sessions = materialize(guests.sessionize_bookings(old_events, gap))
        new_sessions = materialize(
            guests.sessionize_bookings(old_events.union(new_events), gap)
        )
        updated = new_sessions.subtract(old_sessions)
        required_days = _explode_user_days(updated, "session_start", "session_end", gap)
        if required_days.subtract(user_days).isEmpty():
            return updated, old_sessions.subtract(new_sessions)
        margin = gap + timedelta(days=2**iteration - 1)
        expanded_days = _explode_user_days(
            updated, "session_start", "session_end", margin
        )
        user_days = materialize(user_days.union(expanded_days).distinct())


def _explode_user_days(
    df: DataFrame, start: str, end: str, margin: timedelta
) -> DataFrame:
    days = F.sequence(utc_date(F.col(start) - margin), utc_date(F.col(end) + margin))
    return df.select("user_id", F.explode(days).alias("day"))
