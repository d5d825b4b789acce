"""Point-in-time guest and hotel features, computed as of each booking's creation time.

Bookings are never self-joined with their history. Each feature is a running total over
time-ordered events, and a booking gets the value from just before its own timestamp.

Bookings are shuffled once by guest and once by hotel, and events are generated and aggregated
within those partitions. The events themselves are shuffled only for hot guest and hotel keys.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stayweave.functions.stays import has_nights, stay_nights
from stayweave.operators.joins import lookup_join
from stayweave.operators.ordering import CHUNK, ChunkedOrder
from stayweave.operators.partitioning import (
    estimate_key_sizes,
    tasks_for,
    apply_with_skew_handling,
)
from stayweave.workspace import materialize

RECENT = timedelta(hours=720)

# Stays are split into the longest periods they fully cover, so a mistyped year adds few events.
_PERIOD_DAYS = (1, 32, 1024)
# Sentinel period length that distinguishes a hotel's recent-bookings counter from period counters.
_NO_PERIOD = 0
# Approximate number of events generated by a typical booking.
_ENTRIES_PER_BOOKING = 4
# Extra events per booking for hot hotels: query, increment and decrement of the recent count.
_RECENT_ENTRIES = 3


def build_point_in_time_features(bookings: DataFrame) -> DataFrame:
    """Return one row per booking, with five features computed from strictly earlier bookings.

    `guest_bookings` and `guest_hotels` count the guest's bookings and distinct hotels, and
    `guest_mean_nights` is the mean length of their stays of at least one night.
    `hotel_bookings_30d` counts the hotel's bookings in the last 720 hours, and
    `hotel_stays_on_books` counts its stays that include this booking's check-in night. Duplicate
    rows are counted separately.
    """
    projected = bookings.select(
        "id", "hotel_id", "user_id", "booked_at", "srch_ci", "srch_co"
    )
    booked_at_micros = F.unix_micros("booked_at")
    guest_sizes, hotel_sizes = _estimate_sizes_by_keys(projected, "user_id", "hotel_id")
    with_guest_features = apply_with_skew_handling(
        projected.withColumn("moment", booked_at_micros),
        "user_id",
        _add_guest_features,
        _add_hot_guest_features,
        guest_sizes,
    )
    rows = materialize(with_guest_features.drop("moment")).withColumn(
        "moment", booked_at_micros
    )
    return apply_with_skew_handling(
        rows,
        "hotel_id",
        _add_hotel_features,
        _add_hot_hotel_features,
        hotel_sizes,
        growth=_ENTRIES_PER_BOOKING,
    ).drop("moment", "srch_co")


def _estimate_sizes_by_keys(rows: DataFrame, *keys: str) -> list[DataFrame]:
    """Compute `estimate_key_sizes` for each of `keys` in a single pass over `rows`."""
    sizes = estimate_key_sizes(rows.select(F.struct(*keys).alias("keys")), "keys")
    sizes = materialize(sizes.select("keys.*", "rows"))
    return [sizes.groupBy(key).agg(F.sum("rows").alias("rows")) for key in keys]


def _add_guest_features(rows: DataFrame) -> DataFrame:
    has_timestamp = F.isnotnull("moment")
    history_window = _time_ordered_window("user_id").rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_first = (
        F.row_number().over(_time_ordered_window("user_id", "hotel_id", has_timestamp))
        == 1
    )
    nights = F.when(has_timestamp & has_nights(), stay_nights())
    features = {
        "guest_bookings": F.count("moment").over(history_window),
        "guest_hotels": F.count_if("is_new_hotel").over(history_window),
        "guest_mean_nights": F.try_divide(
            F.sum(nights).over(history_window), F.count(nights).over(history_window)
        ),
    }
    has_keys = has_timestamp & F.isnotnull("user_id")
    return (
        rows.withColumn(
            "is_new_hotel", has_timestamp & F.isnotnull("hotel_id") & is_first
        )
        .withColumns(
            {name: F.when(has_keys, feature) for name, feature in features.items()}
        )
        .drop("is_new_hotel")
    )


def _add_hot_guest_features(rows: DataFrame) -> DataFrame:
    rows = materialize(rows)
    join_keys = ["user_id", "moment"]
    return lookup_join(
        rows, _compute_guest_history(rows.dropna(subset=join_keys)), join_keys, "left"
    )


def _add_hotel_features(rows: DataFrame) -> DataFrame:
    """Add hotel features, carrying each booking as the payload of its check-in night's query."""

    def count_bookings_until(offset_micros: int) -> Column:
        frame = _time_ordered_window("hotel_id").rangeBetween(
            Window.unboundedPreceding, offset_micros
        )
        return F.count("moment").over(frame)

    def make_event(period: Column, amount: int) -> Column:
        return period.withField("amount", F.lit(amount))

    has_keys = F.isnotnull("hotel_id") & F.isnotnull("moment")
    recent_count = count_bookings_until(-1) - count_bookings_until(
        -1 - RECENT // timedelta(microseconds=1)
    )
    max_nights = F.max(stay_nights()).over(Window.partitionBy("hotel_id"))
    rows = rows.withColumns(
        {"hotel_bookings_30d": F.when(has_keys, recent_count), "longest": max_nights}
    )
    columns = [name for name in rows.columns if name != "longest"]

    query_events = F.filter(
        F.array(*(make_event(_check_in_period(days), 0) for days in _PERIOD_DAYS)),
        lambda event: (event["days"] == _PERIOD_DAYS[0])
        | (event["days"] <= F.col("longest")),
    )
    stay_events = F.transform(_covering_periods(), lambda period: make_event(period, 1))
    events = F.when(
        has_keys & has_nights(), F.concat(query_events, stay_events)
    ).otherwise(query_events)
    has_payload = (F.col("amount") == 0) & (F.col("days") == _PERIOD_DAYS[0])
    query_keys = ["hotel_id", "moment", "srch_ci"]
    payload = F.struct(*(name for name in columns if name not in query_keys))
    period_window = _time_ordered_window("hotel_id", "days", "number").rangeBetween(
        Window.unboundedPreceding, -1
    )
    query_window = Window.partitionBy(*query_keys)
    stays_on_books = sum(
        F.zeroifnull(
            F.max(F.when(F.col("days") == days, F.col("total"))).over(query_window)
        )
        for days in _PERIOD_DAYS
    )
    return (
        rows.select("*", F.inline(events))
        .select(
            *query_keys,
            "days",
            "number",
            "amount",
            F.when(has_payload, payload).alias("booking"),
        )
        .withColumn("total", F.sum("amount").over(period_window))
        .where("amount = 0")
        .withColumn(
            "hotel_stays_on_books",
            F.when(has_keys & F.isnotnull("srch_ci"), stays_on_books),
        )
        .where(F.isnotnull("booking"))
        .select(*query_keys, "booking.*", "hotel_stays_on_books")
        .select(*columns, "hotel_stays_on_books")
    )


def _add_hot_hotel_features(rows: DataFrame) -> DataFrame:
    """Add hotel features for hot keys, materializing `rows` because several steps reuse them."""
    rows = materialize(rows)
    with tasks_for(
        rows.sparkSession, rows.count() * (_ENTRIES_PER_BOOKING + _RECENT_ENTRIES)
    ):
        history = _compute_hotel_history(rows.dropna(subset=["hotel_id", "moment"]))
    join_keys = ["hotel_id", "moment", "srch_ci"]
    return lookup_join(rows, history.hint("merge"), join_keys, "left", match_nulls=True)


def _time_ordered_window(*keys: str | Column) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("moment")


def _compute_guest_history(rows: DataFrame) -> DataFrame:
    nights = F.when(has_nights(), stay_nights()).alias("nights")
    booking_events = rows.select(
        "user_id", "moment", nights, F.lit(False).alias("is_new_hotel")
    )
    first_bookings = (
        rows.dropna(subset="hotel_id")
        .groupBy("user_id", "hotel_id")
        .agg(F.min("moment"))
    )
    increments = (
        booking_events.union(
            first_bookings.drop("hotel_id").select("*", F.lit(None), F.lit(True))
        )
        .groupBy("user_id", "moment")
        .agg(
            F.count_if(~F.col("is_new_hotel")).alias("bookings"),
            F.count_if("is_new_hotel").alias("hotels"),
            F.count("nights").alias("stays"),
            F.sum("nights").alias("nights"),
        )
    )
    amounts = {f"guest_{name}": F.col(name) for name in increments.columns[2:]}
    totals = _compute_prior_totals(
        increments, ChunkedOrder(["user_id"], ["moment"]), **amounts
    )
    mean_nights = F.try_divide("guest_nights", "guest_stays").alias("guest_mean_nights")
    return totals.select(
        "user_id", "moment", "guest_bookings", "guest_hotels", mean_nights
    )


def _compute_hotel_history(rows: DataFrame) -> DataFrame:
    """Compute hotel features from counters keyed by hotel, period length `days` and `number`.

    Each booking emits update events, which add an `amount` to a counter, and query events, which
    have a null `amount` and read a counter's running total.
    """
    counter_keys = ["hotel_id", "days", "number"]
    recent_key_sql = f"{_NO_PERIOD}, 0L"
    expiry_sql = f"moment + {RECENT // timedelta(microseconds=1)}L"
    recent_events = rows.selectExpr(
        "hotel_id",
        f"stack(3, {recent_key_sql}, moment, NULL, srch_ci, {recent_key_sql}, moment, 1, NULL, {recent_key_sql}, {expiry_sql}, "
        "-1, NULL) AS (days, number, moment, amount, srch_ci)",
    )
    stays = rows.where(has_nights())
    stay_events = stays.select(
        "hotel_id", F.inline(_covering_periods()), "moment", F.lit(1), F.lit(None)
    )

    def build_query_events(*period_lengths: int) -> DataFrame:
        periods = map(_check_in_period, period_lengths)
        event_columns = (
            F.inline(F.array(*periods)),
            "moment",
            F.lit(None).alias("amount"),
            "srch_ci",
        )
        return rows.dropna(subset="srch_ci").select("hotel_id", *event_columns)

    long_periods = stay_events.where("days > 1").select(*counter_keys).distinct()
    events = (
        recent_events.union(stay_events)
        .union(build_query_events(_PERIOD_DAYS[0]))
        .union(
            lookup_join(
                build_query_events(*_PERIOD_DAYS[1:]),
                materialize(long_periods),
                counter_keys,
                "semi",
            )
        )
        .groupBy(
            *counter_keys, "moment", F.isnotnull("amount").alias("counts"), "srch_ci"
        )
        .agg(F.sum("amount").alias("amount"))
    )
    event_order = ChunkedOrder(counter_keys, ["moment", "counts", "srch_ci"])
    totals = _compute_prior_totals(events, event_order, total=F.col("amount")).where(
        "NOT counts"
    )
    is_recent = F.col("days") == _NO_PERIOD
    return totals.groupBy("hotel_id", "moment", "srch_ci").agg(
        F.sum(F.when(is_recent, F.col("total"))).alias("hotel_bookings_30d"),
        F.sum(F.when(~is_recent, F.col("total"))).alias("hotel_stays_on_books"),
    )


def _period_key(days: int, period_index: Column) -> Column:
    return F.struct(F.lit(days).alias("days"), period_index.alias("number"))


def _check_in_period(days: int) -> Column:
    return _period_key(days, F.floor(F.unix_date("srch_ci") / days))


def _covering_periods() -> Column:
    """Return the smallest set of periods that exactly covers a stay's nights."""
    check_in = F.unix_date("srch_ci")
    check_out = F.unix_date("srch_co")

    def period_range(days: int, start: Column, end: Column) -> Column:
        indices = F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())
        return F.transform(indices, lambda index: _period_key(days, index))

    ranges = []
    for days, parent_days in zip(_PERIOD_DAYS, (*_PERIOD_DAYS[1:], None)):
        start, end = F.ceil(check_in / days), F.floor(check_out / days)
        if parent_days is None:
            ranges.append(period_range(days, start, end))
        else:
            covered_start = F.least(
                F.ceil(check_in / parent_days) * (parent_days // days), end
            )
            covered_end = F.greatest(
                F.floor(check_out / parent_days) * (parent_days // days), covered_start
            )
            ranges += [
                period_range(days, start, covered_start),
                period_range(days, covered_end, end),
            ]
    return F.concat(*ranges)


def _compute_prior_totals(
    events: DataFrame, order: ChunkedOrder, **amounts: Column
) -> DataFrame:
    return order.add_totals(order.cut(events), **amounts).drop(CHUNK)
