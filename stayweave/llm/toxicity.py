"""Toxicity scoring based on the log-likelihood ratio between a toxic and a non-toxic language model.
Both are Kneser-Ney models over subwords, so they generalize to unseen forms of a known stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.llm.exchange import limit_arrow_batch_size, store
from stayweave.llm.kneser_ney import NgramSample, NgramScorer
from stayweave.llm.words import NO_PUNCTUATION, TokenizedTexts, slice_by_bytes, to_utf8

TOXICITY_THRESHOLD = 0.3

_SUBWORD_BYTES = 5
_FITTING_BYTES = 1 << 20
_NUM_FOLDS = 4
# Candidate G-statistic thresholds for counting an n-gram per class. Cross-validation picks one.
_EVIDENCE_LEVELS = (15, 22, 33, 50)
# Pseudo-count of non-toxic subwords added to each text, so that a few words are weak evidence.
_PADDING_SUBWORDS = 30
_SLOPE_PENALTY = 1e-3
_NEWTON_STEPS = 200


class Calibration(NamedTuple):
    """Logistic calibration of the per-subword log-likelihood ratio, centred on non-toxic text."""

    ordinary_ratio: float
    slope: float
    intercept: float

    def excess(self, log_ratios: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (log_ratios - lengths * self.ordinary_ratio) / (
            lengths + _PADDING_SUBWORDS
        )

    def probability(self, log_ratios: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.excess(log_ratios, lengths) + self.intercept)


@dataclass(frozen=True)
class ToxicityModel:
    """The two fitted language models. Their size is bounded by the size of the training sample."""

    tables: Broadcast
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Long texts are not truncated.

        A null text or one without words scores like a typical non-toxic text, and identical texts
        get identical scores. A long text needs about twenty times its size in task memory.
        """
        tables = self.tables
        calibration = self.calibration

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = NgramScorer(tables.value)
            for texts in batches:
                scores = [
                    calibration.probability(scorer.log_ratios(tokens, lengths), lengths)
                    for tokens, lengths in (
                        _tokenize_subwords(texts[span])
                        for span in slice_by_bytes(texts)
                    )
                ]
                yield pa.array(np.concatenate(scores))

        return toxicity(to_utf8(text))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    order: int = 2,
    max_class_documents: int = 2500,
    max_class_bytes: int = 6 << 20,
) -> ToxicityModel:
    """Train on the `documents` that are labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Training uses a deterministic random sample of at most `max_class_documents` whole documents and
    `max_class_bytes` of text per class. Scores are calibrated by cross-validation to the class
    priors of the full label set.

    Null ids, null labels and extra columns are ignored. An id with both labels is treated as toxic,
    and texts are deduplicated within each class. If a class has no training text, as with an empty
    table, every text scores the fraction of toxic labels, or 0 if there are no labels.
    """
    limit_arrow_batch_size(documents.sparkSession)
    valid_labels = store(
        labels.where(
            F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    toxic_prior = valid_labels.agg(F.avg("toxic")).first()[0] or 0.0
    sample = _sample_training_documents(
        documents, valid_labels, max_class_documents, max_class_bytes
    ).toArrow()
    sample = sample.sort_by([("toxic", "ascending"), ("turn", "ascending")])
    classes = sample["toxic"].to_numpy()
    tokens, lengths = _tokenize_in_chunks(sample["text"].combine_chunks())
    ngram_sample = NgramSample(tokens, lengths, classes, order)

    g_threshold = np.inf
    calibration = Calibration(0.0, 0.0, _logit(toxic_prior))
    if all(lengths[classes == label].any() for label in (0, 1)):
        weights = (np.array([1 - toxic_prior, toxic_prior]) / np.bincount(classes))[
            classes
        ]
        cv_results = []
        for candidate in _EVIDENCE_LEVELS:
            log_ratios = _held_out_ratios(ngram_sample, tokens, lengths, candidate)
            cv_results.append(
                (
                    *_calibrate(log_ratios, lengths, classes, weights * len(classes)),
                    candidate,
                )
            )
        _, calibration, g_threshold = min(cv_results)
    tables = ngram_sample.fit(np.ones(len(classes), bool), g_threshold)
    return ToxicityModel(
        documents.sparkSession.sparkContext.broadcast(tables), calibration
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `documents` whose `text` scores below `threshold`.

    The score depends only on a row's full text, so duplicate rows are kept or dropped together. A
    null or empty text scores like a non-toxic one, and a score of exactly `threshold` is toxic. All
    columns pass through unchanged, whatever their names, and empty input gives empty output.
    """
    return documents.where(model.score("text") < threshold)


def _tokenize_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return TokenizedTexts(texts, NO_PUNCTUATION).pieces(_SUBWORD_BYTES)


def _tokenize_in_chunks(texts: pa.Array) -> tuple[np.ndarray, ...]:
    chunks = [
        _tokenize_subwords(texts[span])
        for span in slice_by_bytes(texts, _FITTING_BYTES)
    ] or [_tokenize_subwords(texts)]
    return tuple(map(np.concatenate, zip(*chunks)))


def _sample_training_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return a sample of `text` and class. Ids are sampled first to avoid shuffling the corpus."""
    matched_labels = labels.join(documents.select("doc_id"), "doc_id", "semi")
    non_toxic_ids, toxic_ids = (
        matched_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
        for label in (0, 1)
    )
    sampled_ids = F.broadcast(store(non_toxic_ids.union(toxic_ids)))
    texts = documents.select("doc_id", to_utf8("text").alias("text")).join(
        sampled_ids, "doc_id"
    )
    class_window = Window.partitionBy("toxic").orderBy(F.xxhash64("text"))
    return (
        texts.select("toxic", "text")
        .where(F.length("text") <= max_bytes)
        .distinct()
        .withColumn("turn", F.rank().over(class_window))
        .withColumn("bytes", F.sum(F.length("text")).over(class_window))
        .where((F.col("turn") <= max_documents) & (F.col("bytes") <= max_bytes))
    )


def _held_out_ratios(
    sample: NgramSample, tokens: np.ndarray, lengths: np.ndarray, g_threshold: float
) -> np.ndarray:
    log_ratios = np.zeros(len(lengths))
    for fold in range(_NUM_FOLDS):
        held_out = np.arange(len(lengths)) % _NUM_FOLDS == fold
        scorer = NgramScorer(sample.fit(~held_out, g_threshold))
        log_ratios[held_out] = scorer.log_ratios(
            tokens[np.repeat(held_out, lengths)], lengths[held_out]
        )
    return log_ratios


def _calibrate(
    log_ratios: np.ndarray,
    lengths: np.ndarray,
    classes: np.ndarray,
    weights: np.ndarray,
) -> tuple[float, Calibration]:
    """Fit a weighted logistic regression by damped Newton steps. Return its loss and calibration."""
    is_non_toxic = (classes == 0) & (lengths > 0)
    baseline = Calibration(
        float(np.median(log_ratios[is_non_toxic] / lengths[is_non_toxic])), 0.0, 0.0
    )
    excess = baseline.excess(log_ratios, lengths)
    scale = excess.std() or 1.0
    features = np.stack([excess / scale, np.ones(len(excess))], axis=1)
    penalty = np.diag([_SLOPE_PENALTY, 1e-9])

    def loss(coef: np.ndarray) -> float:
        margins = features @ coef * (1 - 2 * classes)
        return weights @ np.logaddexp(0, margins) + coef @ penalty @ coef / 2

    coef = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coef)
        gradient = features.T @ (weights * (probs - classes)) + penalty @ coef
        hessian = features.T * (weights * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        while loss(coef - step) > loss(coef):
            step /= 2
        coef -= step
        if abs(step).max() < 1e-6:
            return loss(coef), baseline._replace(
                slope=coef[0] / scale, intercept=coef[1]
            )
    raise ArithmeticError("the calibration did not converge")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _logit(probability: float) -> float:
    with np.errstate(divide="ignore"):
        return float(np.log(probability) - np.log1p(-probability))
