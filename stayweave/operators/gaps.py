"""Detect gaps between a hotel's check-ins.

A gap of a few days probably indicates missing data, whereas a month or more indicates a seasonal
closure. All functions expect dates that have been through `repair_dates`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.operators.joins import lookup_join
from stayweave.operators.partitioning import bound_tasks

# Maximum number of tasks that the bookings for one hotel and day are spread across.
_NUM_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class IdleBand:
    """Inclusive range of days between check-ins that marks a hotel as invalid."""

    shortest: int = 3
    longest: int = 29

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.longest:
            raise ValueError(
                f"no gap lasts from {self.shortest} to {self.longest} days"
            )

    def contains(self, idle_days: Column) -> Column:
        return idle_days.between(self.shortest, self.longest)


DEFAULT_IDLE_BAND = IdleBand()


def add_idle_days(
    bookings: DataFrame, whole_hotels: bool = False, expected_rows: int = 0
) -> DataFrame:
    """Add `pred_ci`, the hotel's previous check-in, and `idle_days`, the days since then.

    Both are null for undated bookings and for a hotel's first booking. Ties on check-in are broken
    by ascending id, so all but the first tied row get 0 idle days.

    By default this uses two salted shuffles to avoid skew from large hotels, with task size bounded
    if `expected_rows` is given. Set `whole_hotels` to use a single shuffle when every hotel fits in
    one task.
    """
    with_previous = (
        _add_previous_check_in(bookings)
        if whole_hotels
        else _add_previous_check_in_salted(bookings, expected_rows)
    )
    return with_previous.withColumn("idle_days", F.datediff("srch_ci", "pred_ci"))


def aggregate_check_in_days(bookings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per hotel and check-in date, with `bookings` and the preceding `idle_days`.

    Bookings with a null date or hotel form groups too, so the counts are complete.
    `extra_aggs` are additional aggregate expressions to compute.
    """
    previous_check_in = F.lag("srch_ci").over(
        Window.partitionBy("hotel_id").orderBy("srch_ci")
    )
    daily_counts = bookings.groupBy("hotel_id", "srch_ci").agg(
        F.count("*").alias("bookings"), *extra_aggs
    )
    return daily_counts.withColumn(
        "idle_days", F.datediff("srch_ci", previous_check_in)
    )


def filter_suspicious_gaps(
    df: DataFrame, band: IdleBand = DEFAULT_IDLE_BAND
) -> DataFrame:
    """Keep the rows whose `idle_days` fall within the band."""
    return df.where(band.contains(F.col("idle_days")))


def summarise_gaps(
    bookings: DataFrame, band: IdleBand = DEFAULT_IDLE_BAND
) -> DataFrame:
    """Count each hotel's `bookings` and in-band `gaps`, with the largest as `max_idle_days`."""
    suspicious_gap = F.when(band.contains(F.col("idle_days")), F.col("idle_days"))
    return (
        aggregate_check_in_days(bookings.where(F.col("hotel_id").isNotNull()))
        .groupBy("hotel_id")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.count(suspicious_gap).cast("int").alias("gaps"),
            F.max(suspicious_gap).alias("max_idle_days"),
        )
    )


def filter_invalid_hotels(gap_summary: DataFrame) -> DataFrame:
    """Filter a gap summary to hotels with an in-band gap, each with its largest such gap."""
    return gap_summary.where(F.col("max_idle_days").isNotNull()).select(
        "hotel_id", "max_idle_days"
    )


def invalid_hotels(
    bookings: DataFrame, band: IdleBand = DEFAULT_IDLE_BAND
) -> DataFrame:
    """Return the hotels with an in-band gap, each with its largest such gap."""
    return filter_invalid_hotels(summarise_gaps(bookings, band))


def exclude_hotels(df: DataFrame, hotels: DataFrame) -> DataFrame:
    """Remove the rows whose `hotel_id` appears in `hotels`."""
    return lookup_join(df, hotels.select("hotel_id"), "hotel_id", "anti")


def split_into_seasons(
    bookings: DataFrame, band: IdleBand = DEFAULT_IDLE_BAND
) -> DataFrame:
    """Split each hotel's check-ins into seasons at gaps longer than the band's upper bound.

    `gaps` counts the suspicious gaps within a season, which shows how much of an invalid hotel's
    history is actually affected.
    """
    idle_days = F.col("idle_days")
    hotel_window = Window.partitionBy("hotel_id").orderBy("srch_ci")
    return (
        aggregate_check_in_days(bookings.dropna(subset=["hotel_id", "srch_ci"]))
        .withColumn(
            "season",
            F.count_if(idle_days > band.longest).over(hotel_window).cast("int") + 1,
        )
        .groupBy("hotel_id", "season")
        .agg(
            F.min("srch_ci").alias("first_ci"),
            F.max("srch_ci").alias("last_ci"),
            F.sum("bookings").alias("bookings"),
            F.count_if(band.contains(idle_days)).alias("gaps"),
        )
    )


def compute_band_sensitivity(
    bookings: DataFrame, max_gap: int = DEFAULT_IDLE_BAND.longest
) -> DataFrame:
    """For each `min_gap`, count the hotels and bookings removed by a band from it to `max_gap`."""
    # Start at 2, since check-ins on consecutive days have no idle day between them.
    widest_band = IdleBand(shortest=2, longest=max_gap)
    counts_by_max_gap = (
        summarise_gaps(bookings, widest_band)
        .where(F.col("max_idle_days").isNotNull())
        .groupBy("max_idle_days")
        .agg(F.count("*").alias("hotels"), F.sum("bookings").alias("bookings"))
    )
    # A zero-count row at the band's upper bound ensures every `min_gap` appears in the output.
    sentinel_row = bookings.sparkSession.range(1).select(
        F.lit(widest_band.longest).alias("max_idle_days"),
        F.lit(0).alias("hotels"),
        F.lit(0),
    )
    return (
        counts_by_max_gap.union(sentinel_row)
        .withColumn(
            "min_gap",
            F.explode(F.sequence(F.lit(widest_band.shortest), "max_idle_days")),
        )
        .groupBy("min_gap")
        .agg(F.sum("hotels").alias("hotels"), F.sum("bookings").alias("bookings"))
    )


def _add_previous_check_in(bookings: DataFrame) -> DataFrame:
    """Add `pred_ci` using a per-hotel window. Undated rows sort first, so they get null."""
    hotel_window = Window.partitionBy("hotel_id").orderBy(
        "srch_ci", *_tie_breakers(bookings)
    )
    return bookings.withColumn("pred_ci", F.lag("srch_ci").over(hotel_window))


def _add_previous_check_in_salted(bookings: DataFrame, expected_rows: int) -> DataFrame:
    """Add `pred_ci`, salting so that neither a large hotel nor duplicate rows land in one task.

    The salt, `_lane`, is derived from the input partition id. Only the first row per hotel, date
    and salt enters the per-hotel window, so its size is bounded by the number of dates. For all
    other rows, the previous check-in equals their own.
    """
    check_in = F.col("srch_ci")
    tie_breakers = _tie_breakers(bookings)
    salted_window = Window.partitionBy("hotel_id", check_in, "_lane").orderBy(
        *tie_breakers
    )
    skips_lag = (F.row_number().over(salted_window) > 1) | check_in.isNull()
    hotel_window = Window.partitionBy("hotel_id", "_follower_group").orderBy(
        check_in, *tie_breakers
    )
    previous_check_in = F.when(
        F.col("_follower_group").isNull(), F.lag(check_in).over(hotel_window)
    )
    salted = bookings.withColumn("_lane", F.spark_partition_id() % _NUM_SALT_BUCKETS)
    grouped = bound_tasks(
        salted, expected_rows, "hotel_id", check_in, "_lane"
    ).withColumn("_follower_group", F.when(skips_lag, F.hash(check_in, "_lane")))
    return (
        bound_tasks(grouped, expected_rows, "hotel_id", "_follower_group")
        .withColumn("pred_ci", previous_check_in.otherwise(check_in))
        .drop("_lane", "_follower_group")
    )


def _tie_breakers(bookings: DataFrame) -> list[Column]:
    """Return `id`, then all other sortable columns, so ordering is deterministic on task retry."""
    other_columns = [
        name for name, dtype in bookings.dtypes if name != "id" and "map<" not in dtype
    ]
    return [F.asc_nulls_last(f"`{name}`") for name in ("id", *other_columns)]
