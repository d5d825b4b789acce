"""Classify gaps between check-ins as outages or closures, using staff notices as labels.

Gap length alone is a weak signal. A week without check-ins is anomalous for a busy hotel with
one-night stays, but normal for a low-volume hotel with long stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.functions.stays import MAX_STAY_NIGHTS, has_nights, stay_nights
from stayweave.models.logistic import predict_out_of_fold
from stayweave.operators.gaps import (
    DEFAULT_IDLE_BAND,
    IdleBand,
    aggregate_check_in_days,
)
from stayweave.operators.joins import lookup_join
from stayweave.workspace import materialize

OUTAGE, CLOSURE = "outage", "closure"

_NUM_FOLDS = 10
# Prior log odds of an outage: positive inside the band, negated outside it.
_BAND_PRIOR_ODDS = 1.0
# Bin size for the range join, which avoids pairing every gap of a hotel with all of its notices.
_PERIOD_DAYS = 128


def score_gaps(
    bookings: DataFrame, notices: DataFrame, band: IdleBand = DEFAULT_IDLE_BAND
) -> DataFrame:
    """Score each hotel's gaps of 2 or more `idle_days` between check-ins `pred_ci` and `srch_ci`.

    `reported` is the kind of the notices that overlap the gap's empty days, if they agree. `score`
    is the probability of an outage, learned only from other hotels' notices. `in_band` sets the
    prior, which matters less as more notices become available.
    """
    gaps = materialize(_build_gap_features(bookings))
    labelled = lookup_join(
        gaps, _label_gaps_from_notices(gaps, notices), ["hotel_id", "pred_ci"], "left"
    )
    derived_columns = {
        "in_band": band.contains(F.col("idle_days")),
        "fold": F.pmod(F.xxhash64("hotel_id"), F.lit(_NUM_FOLDS)).cast("int"),
        "label": (F.col("reported") == OUTAGE).cast("int"),
    }
    features = [
        F.col("in_band").cast("double"),
        (F.col("idle_days") == 2).cast("double"),
        F.log(F.col("idle_days") - 1),
        F.log(F.greatest("idle_days", F.lit(band.longest + 1))),
        F.log("daily_bookings"),
        F.col("log_nights"),
        F.col("business_share"),
    ]
    prior_odds = F.when(F.col("in_band"), _BAND_PRIOR_ODDS).otherwise(-_BAND_PRIOR_ODDS)
    model_input = materialize(labelled.withColumns(derived_columns))
    return predict_out_of_fold(model_input, features, _NUM_FOLDS, prior_odds).select(
        "hotel_id", "pred_ci", "srch_ci", "idle_days", "in_band", "reported", "score"
    )


def _build_gap_features(bookings: DataFrame) -> DataFrame:
    """Return each gap with its hotel's daily bookings, mean log nights and corporate share."""

    def sum_per_hotel(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("hotel_id"))

    log_nights = F.when(
        has_nights(), F.log(F.least(stay_nights(), F.lit(MAX_STAY_NIGHTS)))
    )
    days = aggregate_check_in_days(
        bookings.dropna(subset=["hotel_id", "srch_ci"]),
        F.lit(1).alias("days"),
        F.count(log_nights).alias("stays"),
        F.sum(log_nights).alias("log_nights"),
        F.count_if(F.lower(F.trim("channel")) == "corporate").alias("business"),
    )
    return days.select(
        "hotel_id",
        F.date_sub("srch_ci", "idle_days").alias("pred_ci"),
        "srch_ci",
        "idle_days",
        (sum_per_hotel("bookings") / sum_per_hotel("days")).alias("daily_bookings"),
        F.try_divide(sum_per_hotel("log_nights"), sum_per_hotel("stays")).alias(
            "log_nights"
        ),
        (sum_per_hotel("business") / sum_per_hotel("bookings")).alias("business_share"),
    ).where("idle_days >= 2")


def _label_gaps_from_notices(gaps: DataFrame, notices: DataFrame) -> DataFrame:
    """Label gaps with their notices' kind, or null on conflict. Reversed date ranges are swapped."""
    valid_notices = notices.where(F.col("kind").isin(OUTAGE, CLOSURE))
    normalised = valid_notices.dropna(subset=["first_day", "last_day"]).select(
        "hotel_id",
        "kind",
        F.least("first_day", "last_day").alias("first_day"),
        F.greatest("first_day", "last_day").alias("last_day"),
    )
    notice_periods = _explode_periods(normalised.distinct(), "first_day", "last_day")
    return (
        lookup_join(
            _explode_periods(gaps, "pred_ci", "srch_ci"),
            notice_periods,
            ["hotel_id", "period"],
        )
        .where("first_day < srch_ci AND last_day > pred_ci")
        .groupBy("hotel_id", "pred_ci")
        .agg(F.when(F.min("kind") == F.max("kind"), F.min("kind")).alias("reported"))
    )


def _explode_periods(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    bounds = (
        F.floor(F.unix_date(name) / _PERIOD_DAYS) for name in (start_col, end_col)
    )
    return df.withColumn("period", F.explode(F.sequence(*bounds)))
