"""Hotel occupancy, computed from check-in and check-out events instead of a row per night."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayweave.functions.stays import has_nights


def compute_occupancy_periods(bookings: DataFrame) -> DataFrame:
    """Split each hotel's calendar into periods at every check-in and check-out date.

    Each row holds the `stays` and `rooms` for every night in [`since`, `until`), and the
    `arrivals` on the first night. The window processes at most one row per hotel and day.
    """
    sign = F.col("sign")
    daily_deltas = (
        bookings.where(F.col("hotel_id").isNotNull() & has_nights())
        .withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1))))
        .withColumn(
            "since", F.when(sign > 0, F.col("srch_ci")).otherwise(F.col("srch_co"))
        )
        .groupBy("hotel_id", "since")
        .agg(
            F.count_if(sign > 0).alias("arrivals"),
            F.sum(sign).alias("stays"),
            F.sum(sign * F.coalesce("srch_rm_cnt", F.lit(0)).cast("long")).alias(
                "rooms"
            ),
        )
    )
    hotel_window = Window.partitionBy("hotel_id").orderBy("since")
    cumulative_window = hotel_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_deltas.withColumns(
        {
            "stays": F.sum("stays").over(cumulative_window),
            "rooms": F.sum("rooms").over(cumulative_window),
            "until": F.lead("since").over(hotel_window),
        }
    ).where(F.col("until").isNotNull())


def compute_nightly_occupancy(bookings: DataFrame) -> DataFrame:
    """Return one row per hotel and occupied night, with its stays, arrivals and rooms."""
    offset = F.col("offset")
    return (
        compute_occupancy_periods(bookings)
        .where(F.col("stays") > 0)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("until", "since") - 1))
        )
        .select(
            "hotel_id",
            F.date_add("since", offset).alias("night"),
            "stays",
            F.when(offset == 0, F.col("arrivals")).otherwise(0).alias("arrivals"),
            "rooms",
        )
    )


def find_vacant_periods(bookings: DataFrame) -> DataFrame:
    """Return the periods of consecutive vacant nights between each hotel's first and last stay."""
    return (
        compute_occupancy_periods(bookings)
        .where(F.col("stays") == 0)
        .select(
            "hotel_id",
            F.col("since").alias("vacant_from"),
            F.col("until").alias("vacant_until"),
            F.datediff("until", "since").alias("nights"),
        )
    )
