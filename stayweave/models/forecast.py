"""Forecast daily check-ins from existing bookings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayweave.functions.dates import utc_date, utc_midnight
from stayweave.operators.partitioning import spread
from stayweave.workspace import materialize

# Radii in days of the windows used to pool demand. They overlap, so nearby days count twice.
_POOLING_DAYS = (2, 7)
# Half-life in days of the exponential decay applied to past check-ins.
_HALF_LIFE_DAYS = 182
# Baseline number of bookings per day that is unlikely to indicate a block booking.
_PRIOR_BOOKINGS = 10


def forecast_check_ins(
    bookings: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast each hotel's daily check-ins for `horizon_days` days from `start_date`.

    Only bookings made before `start_date` are used. The forecast is `on_books` plus the expected
    pickup (bookings still to come). Historical check-ins provide the booking curve (the share of
    guests booked at each lead time) and the weekday weights. Demand is estimated by dividing a
    hotel's bookings around each day by that share, which also tracks seasonal openings and
    closures. `actual` holds the observed outcome, for backtesting.
    """
    is_before_cutoff = F.col("booked_at") < F.lit(utc_midnight(start_date))
    offset = F.col("offset")
    hotel_bookings = bookings.where(F.col("hotel_id").isNotNull()).withColumn(
        "offset", F.datediff("srch_ci", F.lit(start_date))
    )
    booking_curve, weekday_weights = _fit_lead_time_and_weekday_weights(
        hotel_bookings.where(is_before_cutoff), horizon_days + max(_POOLING_DAYS)
    )

    offset_range = (-max(_POOLING_DAYS), horizon_days - 1 + max(_POOLING_DAYS))
    daily_counts = materialize(
        hotel_bookings.groupBy(
            "hotel_id", F.when(offset.between(*offset_range), offset).alias("offset")
        ).agg(
            F.count_if(is_before_cutoff).alias("on_books"), F.count("*").alias("actual")
        )
    )
    hotels = daily_counts.where(F.col("on_books") > 0).select("hotel_id")
    calendar = (
        spread(hotels, hotels.count() * horizon_days, "hotel_id")
        .distinct()
        .withColumn("offset", F.explode(F.sequence(*map(F.lit, offset_range))))
        .join(daily_counts, ["hotel_id", "offset"], "left")
        .fillna(0, ["on_books", "actual"])
        .withColumns(
            {
                "share": F.when(offset < 0, 1.0).otherwise(
                    F.get(F.lit(booking_curve), offset)
                ),
                "weekday": F.get(F.lit(weekday_weights), F.pmod(offset, F.lit(7))),
            }
        )
    )
    hotel_window = Window.partitionBy("hotel_id").orderBy("offset")
    windows = [hotel_window.rowsBetween(-radius, radius) for radius in _POOLING_DAYS]
    # A block booking says little about demand on neighbouring days, so down-weight outliers
    # smoothly with a soft cap based on the other days in the window.
    non_peak_bookings = F.sum("on_books").over(windows[-1]) - F.max("on_books").over(
        windows[-1]
    )
    soft_cap = _PRIOR_BOOKINGS + non_peak_bookings / 2
    capped_bookings = F.col("on_books") / F.hypot(
        F.col("on_books") / soft_cap, F.lit(1)
    )
    pooled_bookings = sum(F.sum("ordinary").over(window) for window in windows)
    exposure = sum(
        F.sum(F.col("share") * F.col("weekday")).over(window) for window in windows
    )
    expected_pickup = (
        pooled_bookings / exposure * F.col("weekday") * (1 - F.col("share"))
    )
    return (
        calendar.withColumn("ordinary", capped_bookings)
        .withColumn("forecast", F.col("on_books") + expected_pickup)
        .where(offset.between(0, horizon_days - 1))
        .select(
            "hotel_id",
            F.date_add(F.lit(start_date), offset).alias("day"),
            "on_books",
            "actual",
            "forecast",
        )
    )


def _fit_lead_time_and_weekday_weights(
    known_bookings: DataFrame, horizon: int
) -> tuple[list[float], list[float]]:
    """Return the share of guests who book more than 0, 1, ... days ahead, and the weekday weights.

    Both are estimated from a recency-weighted histogram of all past check-ins, which has at most
    `7 * (horizon + 1)` rows. Add-one smoothing keeps every result positive.
    """
    lead_days = F.datediff("srch_ci", utc_date(F.col("booked_at")))
    histogram = (
        known_bookings.where(F.col("offset") < 0)
        .groupBy(
            F.pmod("offset", F.lit(7)).alias("weekday"),
            F.least(F.greatest(lead_days, F.lit(0)), F.lit(horizon)).alias("lead"),
        )
        .agg(F.sum(F.pow(2.0, F.col("offset") / _HALF_LIFE_DAYS)).alias("guests"))
        .collect()
    )
    total = sum(row.guests for row in histogram)
    guests_booked_ahead = [
        sum(row.guests for row in histogram if row.lead > days)
        for days in range(horizon)
    ]
    guests_by_weekday = [
        sum(row.guests for row in histogram if row.weekday == day) for day in range(7)
    ]
    return (
        [(guests + 1) / (total + 1) for guests in guests_booked_ahead],
        [7 * (guests + 1) / (total + 7) for guests in guests_by_weekday],
    )
