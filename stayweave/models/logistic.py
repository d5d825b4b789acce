"""Logistic regression with a prior log-odds offset and out-of-fold prediction to avoid leakage."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.workspace import materialize

_CONVERGENCE_TOLERANCE = 1e-8
_MAX_ITERATIONS = 200


def predict_out_of_fold(
    df: DataFrame, features: Sequence[Column], num_folds: int, prior_odds: Column
) -> DataFrame:
    """Add `score`, the probability that `label` is 1, from a model trained on all other folds.

    `df` must have a `fold` below `num_folds` and a `label` of 0, 1 or null. The log odds are
    `prior_odds` plus a weighted sum of the standardised features. Each weight has a standard normal
    prior (L2 regularisation), so the model works with any number of labels and falls back to the
    prior odds when there are none. Null features are imputed with the mean.
    """
    moments = df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = (
        F.coalesce((feature - F.lit(mean)) / (stddev or 1.0), F.lit(0.0))
        for feature, (mean, stddev) in zip(features, moments)
    )
    assembled = df.withColumns(
        {"inputs": F.array(F.lit(1.0), *scaled), "prior": prior_odds}
    )
    examples = assembled.dropna(subset="label").select(
        "fold", "label", "inputs", "prior"
    )
    weights = _fit_fold_weights(materialize(examples), num_folds, len(features) + 1)
    return assembled.withColumn("score", _predict_probability(weights, "fold")).drop(
        "inputs", "prior"
    )


def _predict_probability(weights: np.ndarray, model_col: str) -> Column:
    """Return the predicted probability, using the row of `weights` indexed by `model_col`."""
    model_weights = F.get(F.array(*map(F.lit, weights)), F.col(model_col))
    terms = F.zip_with("inputs", model_weights, lambda value, weight: value * weight)
    return 1 / (1 + F.exp(-F.aggregate(terms, "prior", lambda acc, term: acc + term)))


def _fit_fold_weights(
    examples: DataFrame, num_folds: int, num_weights: int
) -> np.ndarray:
    """Fit one row of weights per fold with clipped Newton steps. Each pass updates all folds."""
    model_ids = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(num_folds - 1)), F.col("fold"))
    )
    training = examples.withColumn("model", model_ids)
    pairs = list(combinations_with_replacement(range(num_weights), 2))
    sum_exprs = [f"sum((label - chance) * inputs[{i}])" for i in range(num_weights)]
    sum_exprs += [
        f"sum(chance * (1 - chance) * inputs[{i}] * inputs[{j}])" for i, j in pairs
    ]
    weights, (row_idx, col_idx) = np.zeros((num_folds, num_weights)), np.transpose(
        pairs
    )
    for _ in range(_MAX_ITERATIONS):
        scored = training.withColumn("chance", _predict_probability(weights, "model"))
        max_step = 0.0
        for model, *totals in (
            scored.groupBy("model").agg(*map(F.expr, sum_exprs)).collect()
        ):
            hessian = np.zeros((num_weights, num_weights))
            hessian[row_idx, col_idx] = hessian[col_idx, row_idx] = totals[num_weights:]
            step = np.linalg.solve(
                hessian + np.eye(num_weights), totals[:num_weights] - weights[model]
            )
            weights[model] += step / max(np.linalg.norm(step), 1)
            max_step = max(max_step, np.linalg.norm(step))
        if max_step < _CONVERGENCE_TOLERANCE:
            return weights
    raise ArithmeticError(
        f"the regression has not converged in {_MAX_ITERATIONS} steps"
    )
