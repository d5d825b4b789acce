"""Guest activity over time: trips, sessions, overlapping stays, cohorts and hotel transitions.

Non-skewed guests are shuffled once and processed with window functions. A single agency account
can hold a large share of all bookings, so hot keys are pre-aggregated into time buckets, or split
into chunks, before any window is applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.functions.dates import month_start, time_bucket
from stayweave.functions.stays import has_nights
from stayweave.operators.joins import lookup_join
from stayweave.operators.ordering import ChunkedOrder
from stayweave.operators.partitioning import apply_with_skew_handling

SESSION_GAP = timedelta(minutes=30)

_GUEST_STAY_KEY = ["user_id", "srch_ci", "srch_co"]


def build_trips(bookings: DataFrame) -> DataFrame:
    """Merge each guest's overlapping or back-to-back stays into trips."""
    stays = bookings.where(F.col("user_id").isNotNull() & has_nights()).select(
        "user_id",
        "hotel_id",
        F.col("srch_ci").alias("start"),
        F.col("srch_co").alias("end"),
    )
    trips = _merge_intervals(stays, gap=F.lit(0), slot=F.col("start"))
    return trips.withColumnsRenamed({"start": "trip_start", "end": "trip_end"})


def sessionize_bookings(bookings: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each guest's bookings into sessions separated by more than `gap` of inactivity."""
    booking_events = bookings.dropna(subset=["user_id", "booked_at"]).select(
        "user_id",
        "hotel_id",
        F.col("booked_at").alias("start"),
        F.col("booked_at").alias("end"),
    )
    slot = time_bucket(F.col("start"), gap // timedelta(microseconds=1))
    sessions = _merge_intervals(booking_events, gap=F.lit(gap), slot=slot)
    return sessions.withColumnsRenamed({"start": "session_start", "end": "session_end"})


def find_overlapping_stays(bookings: DataFrame) -> DataFrame:
    """Return the distinct stays that share a night with the same guest's stays in other hotels.

    `clashes` is the total number of overlapping stays minus those in the same hotel. Both come from
    running counts of check-ins and check-outs, which avoids a self-join.
    """

    def find_for_regular_guests(df: DataFrame) -> DataFrame:
        stays = df.distinct().withColumn("stays", F.lit(1))
        return _subtract_same_hotel_overlaps(
            _count_overlaps(stays, ["user_id"], "anywhere", ["hotel_id"])
        )

    def find_for_hot_guests(df: DataFrame) -> DataFrame:
        stays = df.distinct()
        periods = stays.groupBy(*_GUEST_STAY_KEY).agg(F.count("*").alias("stays"))
        overlap_counts = _count_overlaps(periods, ["user_id"], "anywhere")
        return _subtract_same_hotel_overlaps(
            lookup_join(stays, overlap_counts, _GUEST_STAY_KEY)
        )

    stays = bookings.where(has_nights()).select("hotel_id", *_GUEST_STAY_KEY).dropna()
    return apply_with_skew_handling(
        stays, "user_id", find_for_regular_guests, find_for_hot_guests
    )


def build_cohorts(bookings: DataFrame) -> DataFrame:
    """Compute monthly guest retention, with cohorts defined by the month of first check-in."""
    active_months = (
        bookings.dropna(subset=["user_id", "srch_ci"])
        .select("user_id", month_start(F.col("srch_ci")).alias("month"))
        .distinct()
    )
    cohort_size = F.max("guests").over(Window.partitionBy("cohort"))
    return (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("guests"))
        .select(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
            "guests",
            (F.col("guests") / cohort_size).alias("share"),
        )
    )


def count_hotel_transitions(bookings: DataFrame) -> DataFrame:
    """Count how often a guest's next visit after hotel `source` is to a different hotel `target`.

    A guest's distinct visits are ordered by check-in, then by hotel.
    """
    visit_order = ChunkedOrder(["user_id"], ["srch_ci", "target"])

    def lag_regular_guests(df: DataFrame) -> DataFrame:
        # No need to deduplicate: a duplicate visit yields a self-transition, filtered out below.
        previous_hotel = F.lag("target").over(
            Window.partitionBy(*visit_order.keys).orderBy(*visit_order.order)
        )
        return df.select(previous_hotel.alias("source"), "target")

    def lag_hot_guests(df: DataFrame) -> DataFrame:
        chunked = visit_order.cut(df.distinct())
        return visit_order.add_previous(chunked, F.col("target"), "source").select(
            "source", "target"
        )

    visits = bookings.select(
        "user_id", "srch_ci", F.col("hotel_id").alias("target")
    ).dropna()
    return (
        apply_with_skew_handling(visits, "user_id", lag_regular_guests, lag_hot_guests)
        .where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def _merge_intervals(intervals: DataFrame, gap: Column, slot: Column) -> DataFrame:
    """Merge a guest's intervals that are at most `gap` apart, counting rows and distinct hotels.

    All intervals that start in the same time bucket, `slot`, must belong to the same merged group.
    """

    def merge_regular_guests(df: DataFrame) -> DataFrame:
        return _aggregate_interval_groups(_label_interval_groups(df, gap))

    def merge_hot_guests(df: DataFrame) -> DataFrame:
        with_slot = df.withColumn("slot", slot)
        slot_intervals = with_slot.groupBy("user_id", "slot").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        slot_labels = _label_interval_groups(slot_intervals, gap).select(
            "user_id", "slot", "chain"
        )
        return _aggregate_interval_groups(
            lookup_join(with_slot, slot_labels, ["user_id", "slot"])
        )

    return apply_with_skew_handling(
        intervals, "user_id", merge_regular_guests, merge_hot_guests
    )


def _label_interval_groups(intervals: DataFrame, gap: Column) -> DataFrame:
    """Add `chain`, the start of the merged group that each interval belongs to."""
    guest_window = Window.partitionBy("user_id").orderBy("start")
    max_previous_end = F.max("end").over(
        guest_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_group = (F.col("start") <= max_previous_end + gap).eqNullSafe(True)
    with_group_starts = intervals.withColumn(
        "chain", F.when(~continues_group, F.col("start"))
    )
    return with_group_starts.withColumn("chain", F.max("chain").over(guest_window))


def _aggregate_interval_groups(labelled_intervals: DataFrame) -> DataFrame:
    return labelled_intervals.groupBy("user_id", F.col("chain").alias("start")).agg(
        F.max("end").alias("end"),
        F.count("*").alias("bookings"),
        F.count_distinct("hotel_id").alias("hotels"),
    )


def _subtract_same_hotel_overlaps(stays: DataFrame) -> DataFrame:
    """Compute `clashes` as `anywhere` minus same-hotel overlaps, keeping stays that have any."""
    overlapping_stays = stays.where(F.col("anywhere") > 1).withColumn("stays", F.lit(1))
    return (
        _count_overlaps(
            overlapping_stays, ["user_id", "hotel_id"], "in_hotel", ["anywhere"]
        )
        .withColumn("clashes", F.col("anywhere") - F.col("in_hotel"))
        .where(F.col("clashes") > 0)
        .select("user_id", "hotel_id", "srch_ci", "srch_co", "clashes")
    )


def _count_overlaps(
    periods: DataFrame,
    keys: list[str],
    output_column: str,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """For each distinct row, count the overlapping `stays` with the same keys, including its own.

    Uses a sweep line: stays that start before the row ends, minus those that end by its start.
    """
    is_start = F.col("is_start")
    events = periods.withColumn(
        "is_start", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    event_date = F.when(is_start, F.col("srch_ci")).otherwise(F.col("srch_co"))
    # On the same date, check-outs sort before check-ins.
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(event_date, is_start)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    started_count = F.sum(F.when(is_start, F.col("stays")).otherwise(0)).over(
        running_window
    )
    ended_count = F.sum(F.when(is_start, 0).otherwise(F.col("stays"))).over(
        running_window
    )
    return (
        events.withColumn(
            "signed", F.when(is_start, -ended_count).otherwise(started_count)
        )
        .groupBy(*keys, "srch_ci", "srch_co", *passthrough_columns)
        .agg(F.sum("signed").alias(output_column))
    )
