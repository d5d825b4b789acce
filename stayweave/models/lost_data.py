"""Estimate the probability that gaps between a hotel's check-ins indicate data loss.

A run of days without check-ins is modelled as a mixture of three causes: chance, which is likely
if the hotel has low volume or few check-ins on those weekdays; a feed outage, which is short; or a
seasonal closure, which is long. The likelihood of chance comes from each hotel's own check-in
pattern, while outage and closure rates are fitted across all hotels. No staff reports are needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.operators.gaps import (
    DEFAULT_IDLE_BAND,
    IdleBand,
    aggregate_check_in_days,
)
from stayweave.workspace import materialize

# Number of days on each side of a gap used as its baseline.
_CONTEXT_DAYS = 28
# Approximate relative width of the histogram bins for gap length and log-likelihood of chance.
_BIN_WIDTH = 0.02
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class GapCause:
    """A gap cause's rate per check-in day and the log-normal distribution of its length in days."""

    rate: float
    log_days: float
    spread: float

    def log_likelihood(self, log_days: Column | np.ndarray) -> Column | np.ndarray:
        """Return the rate-weighted log density for a Spark column or a NumPy array."""
        z_score = (log_days - self.log_days) / self.spread
        log_scale = math.log(self.rate / (self.spread * math.sqrt(2 * math.pi)))
        return log_scale - log_days - z_score * z_score / 2

    def with_rate_of(self, gap_counts: np.ndarray, num_trials: float) -> GapCause:
        """Re-estimate the rate from this cause's `gap_counts`, with the current rate as the prior."""
        return replace(
            self, rate=float((gap_counts.sum() + 1) / (num_trials + 1 / self.rate))
        )


# The rates are initial values. The length distributions are fixed, as they distinguish the causes.
_OUTAGE_PRIOR = GapCause(rate=0.002, log_days=math.log(7), spread=0.8)
_CLOSURE_PRIOR = GapCause(rate=0.005, log_days=math.log(120), spread=0.7)


def estimate_outage_probabilities(bookings: DataFrame) -> DataFrame:
    """Return `p_outage` per hotel and check-in day: the probability the gap before it is an outage."""
    days = materialize(_compute_gap_likelihoods(bookings))
    log_outage, log_closure = (
        cause.log_likelihood(F.log("empty_days")) for cause in _fit_cause_rates(days)
    )
    log_likelihoods = log_outage, log_closure, F.col("log_chance")
    w_outage, w_closure, w_chance = (
        F.exp(ll - F.greatest(*log_likelihoods)) for ll in log_likelihoods
    )
    p_outage = w_outage / (w_outage + w_closure + w_chance)
    return days.withColumn("p_outage", F.coalesce(p_outage, F.lit(0.0)))


def score_hotels(bookings: DataFrame, band: IdleBand = DEFAULT_IDLE_BAND) -> DataFrame:
    """Score each hotel that has dated bookings by the probability of at least one outage.

    `gap_from` and `gap_days` describe the most likely outage, and `lost_bookings` is the expected
    number of missing bookings. For comparison, `breaks_fixed_band` flags any gap within `band`.
    """
    p_outage = F.col("p_outage")
    ordering_key = F.when(p_outage > 0, F.struct(p_outage, "srch_ci"))
    in_band = band.contains(F.col("empty_days") + 1)
    return (
        estimate_outage_probabilities(bookings)
        .groupBy("hotel_id")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.count_if(F.col("empty_days") > 0).alias("gaps"),
            F.max_by(F.date_sub("srch_ci", "empty_days"), ordering_key).alias(
                "gap_from"
            ),
            F.max_by("empty_days", ordering_key).alias("gap_days"),
            F.sum(p_outage * F.coalesce("expected", F.lit(0.0))).alias("lost_bookings"),
            (1 - F.product(1 - p_outage)).alias("score"),
            (F.count_if(in_band) > 0).alias("breaks_fixed_band"),
        )
    )


def _add_weekday_adjusted_time(days: DataFrame) -> DataFrame:
    """Add each day's start (`opens`) and end (`closes`) in weeks, adjusted for weekday seasonality.

    A weekday's duration is proportional to its share of the hotel's bookings, so a weekday on which
    the hotel is always closed takes almost no time. Add-one smoothing prevents zero durations.
    """
    epoch_day = F.unix_date("srch_ci")
    week = F.floor(epoch_day / 7)
    weekday = F.pmod(epoch_day, F.lit(7))
    hotel_window = Window.partitionBy("hotel_id")
    cumulative_bookings = [
        F.sum(F.when(weekday < index, F.col("bookings")).otherwise(0)).over(
            hotel_window
        )
        + index
        for index in range(8)
    ]
    return days.withColumn("marks", F.array(*cumulative_bookings)).withColumns(
        {
            "opens": week + F.get("marks", weekday) / F.get("marks", 7),
            "closes": week + F.get("marks", weekday + 1) / F.get("marks", 7),
        }
    )


def _compute_gap_likelihoods(bookings: DataFrame) -> DataFrame:
    """Return the preceding `empty_days` and their `log_chance` per hotel and check-in day.

    Given `n` bookings in time `t`, a further interval `x` is empty by chance with probability
    `(t / (t + x)) ** n`. Every window holds at most one row per calendar day.
    """
    day_window = Window.partitionBy("hotel_id").orderBy(F.unix_date("srch_ci"))
    before = day_window.rangeBetween(-_CONTEXT_DAYS, 0)
    after = day_window.rangeBetween(0, _CONTEXT_DAYS)
    dated = bookings.dropna(subset=["hotel_id", "srch_ci"])
    days = _add_weekday_adjusted_time(aggregate_check_in_days(dated))
    context = days.withColumns(
        {
            "seen_before": F.sum("bookings").over(before),
            "time_before": F.col("closes") - F.min("opens").over(before),
            "seen_after": F.sum("bookings").over(after),
            "time_after": F.max("closes").over(after) - F.col("opens"),
        }
    )
    context_bookings = F.lag("seen_before").over(day_window) + F.col("seen_after")
    context_time = F.lag("time_before").over(day_window) + F.col("time_after")
    gap_time = F.col("opens") - F.lag("closes").over(day_window)
    # Log probabilities that the gap is empty and, given that, that the next day is also empty.
    log_p_gap_empty = -context_bookings * F.log1p(gap_time / context_time)
    log_p_next_empty = -context_bookings * F.log1p(
        (F.col("closes") - F.col("opens")) / (context_time + gap_time)
    )
    return context.select(
        "hotel_id",
        "srch_ci",
        "bookings",
        (F.col("idle_days") - 1).alias("empty_days"),
        (log_p_gap_empty + F.log(-F.expm1(log_p_next_empty))).alias("log_chance"),
        (context_bookings / context_time * gap_time).alias("expected"),
    )


def _fit_cause_rates(days: DataFrame) -> tuple[GapCause, GapCause]:
    """Fit the outage and closure rates by expectation-maximisation on a log-binned histogram.

    Every iteration increases the posterior, which is bounded, so the rates converge.
    """
    bins = (
        F.rint(F.log1p(F.abs(name)) / _BIN_WIDTH)
        for name in ("empty_days", "log_chance")
    )
    histogram = (
        days.where(F.col("empty_days").isNotNull())
        .groupBy(*bins)
        .agg(F.avg("empty_days"), F.avg("log_chance"), F.count("*"))
        .collect()
    )
    *_, empty_days, log_chance, counts = (
        np.array(sorted(histogram), dtype=float).reshape(-1, 5).T
    )
    is_gap = empty_days > 0
    log_days = np.log(empty_days[is_gap])
    num_trials = counts.sum()
    fitted = priors = _OUTAGE_PRIOR, _CLOSURE_PRIOR
    while True:
        log_likelihoods = [cause.log_likelihood(log_days) for cause in fitted]
        log_marginal = np.logaddexp.reduce([*log_likelihoods, log_chance[is_gap]])
        expected_counts = (
            counts[is_gap] * np.exp(ll - log_marginal) for ll in log_likelihoods
        )
        previous = fitted
        fitted = tuple(
            cause.with_rate_of(gaps, num_trials)
            for cause, gaps in zip(priors, expected_counts)
        )
        if all(
            math.isclose(a.rate, b.rate, rel_tol=_CONVERGENCE_TOLERANCE)
            for a, b in zip(previous, fitted)
        ):
            return fitted
