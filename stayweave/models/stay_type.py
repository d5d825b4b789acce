"""Predict a booking's stay type without using its check-out date."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.functions.dates import utc_date
from stayweave.functions.stays import (
    ERRONEOUS,
    MAX_STAY_NIGHTS,
    NIGHTS_BY_TYPE,
    has_children,
    has_nights,
    stay_nights,
    stay_type,
)
from stayweave.operators.joins import lookup_join
from stayweave.workspace import materialize

CLASSES = (*NIGHTS_BY_TYPE, ERRONEOUS)

# High-cardinality columns, target-encoded by their mean log length of stay.
_GROUP_COLUMNS = ("hotel_id", "channel")
# Pseudo-count that shrinks each group's mean towards the global mean.
_PRIOR_BOOKINGS = 2
_MAX_ITERATIONS = 1000
_MIN_PROBABILITY = 1e-6


def predict_stay_types(bookings: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the stays booked before `cutoff` and predict those booked at or after it.

    The result has the true `stayType` where known, and a `p_` column for every type. The model is
    a multinomial logistic regression. Its features are discretised, so the training rows aggregate
    into a small table of weighted combinations and the optimiser iterates only over that.
    """
    labelled = bookings.dropna(subset=["srch_ci", "booked_at"]).withColumn(
        "stayType", F.when(has_nights(), stay_type(stay_nights()))
    )
    is_before_cutoff = F.col("booked_at") < F.lit(cutoff)
    # Cap the length of stay so that mistyped years do not dominate the mean.
    log_nights = F.log(F.least(stay_nights(), F.lit(2 * MAX_STAY_NIGHTS)))
    history = labelled.where(is_before_cutoff & has_nights()).withColumn(
        "length", log_nights
    )
    totals = materialize(
        history.groupBy(*_GROUP_COLUMNS).agg(
            F.sum("length").alias("total"), F.count("*").alias("stays")
        )
    )
    sums = [F.sum(name).alias(name) for name in ("total", "stays")]
    group_totals = {key: totals.groupBy(key).agg(*sums) for key in _GROUP_COLUMNS}
    global_mean = totals.agg(F.sum("total") / F.sum("stays")).first()[0] or 0.0

    features = _build_features()
    examples = (
        _add_group_effects(history, group_totals, global_mean, leave_out_own=True)
        .groupBy("stayType", *(column.alias(name) for name, column in features.items()))
        .agg(F.count("*").cast("double").alias("weight"))
    )
    # One low-weight example per class keeps rare classes possible and handles an empty history.
    pseudo_examples = bookings.sparkSession.range(1).select(
        F.explode(F.lit(list(CLASSES))), *(F.lit(0.0) for _ in features), F.lit(0.1)
    )
    label = F.array_position(F.lit(list(CLASSES)), F.col("stayType")) - 1
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=1e-4,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    training = materialize(examples.union(pseudo_examples).withColumn("label", label))
    model = estimator.fit(assembler.transform(training))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the stay type model has not converged in {_MAX_ITERATIONS} steps"
        )

    holdout = _add_group_effects(
        labelled.where(~is_before_cutoff),
        group_totals,
        global_mean,
        leave_out_own=False,
    )
    scored = model.transform(assembler.transform(holdout.withColumns(features)))
    remaining_mass = 1 - _MIN_PROBABILITY * len(CLASSES)
    return scored.withColumn("p", vector_to_array("probability")).select(
        "id",
        "hotel_id",
        "srch_ci",
        "stayType",
        *(
            (F.get("p", index) * remaining_mass + _MIN_PROBABILITY).alias(f"p_{name}")
            for index, name in enumerate(CLASSES)
        ),
    )


def _add_group_effects(
    df: DataFrame,
    group_totals: dict[str, DataFrame],
    global_mean: float,
    leave_out_own: bool,
) -> DataFrame:
    """Target-encode each group column as its smoothed deviation from `global_mean`, in log nights.

    Set `leave_out_own` for training rows: leave-one-out encoding prevents target leakage.
    """
    for key, table in group_totals.items():
        total, stays = F.col("total"), F.col("stays")
        if leave_out_own:
            total, stays = total - F.col("length"), stays - 1
        effect = F.coalesce(
            (total - stays * global_mean) / (stays + _PRIOR_BOOKINGS), F.lit(0.0)
        )
        df = (
            lookup_join(df, table, key, "left", match_nulls=True)
            .withColumn(f"{key}_effect", F.rint(effect * 10) / 10)
            .drop("total", "stays")
        )
    return df


def _build_features() -> dict[str, Column]:
    lead_days = F.datediff("srch_ci", utc_date(F.col("booked_at")))
    hotel_effect = F.col("hotel_id_effect")
    features = {
        "hotel": hotel_effect,
        "hotel_squared": hotel_effect * hotel_effect,
        "sales_channel": F.col("channel_effect"),
        "lead": F.floor(
            F.log2(F.least(F.greatest(lead_days, F.lit(0)), F.lit(511)) + 1)
        ),
        "children": has_children(),
        "alone": F.col("srch_adults_cnt").eqNullSafe(1),
        "several_rooms": (F.col("srch_rm_cnt") > 1).eqNullSafe(True),
        "friday_or_saturday": F.weekday("srch_ci").isin(4, 5),
    }
    return {name: column.cast("double") for name, column in features.items()}
