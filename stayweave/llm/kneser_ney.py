"""A pair of interpolated Kneser-Ney models, one per class, with pooled estimates for rare n-grams.

Two independently trained models differ mostly by sampling noise, on the many n-grams that occur in
only a few documents. Discounts, backoff weights and continuation counts are therefore pooled over
both classes. Within a context, per-class counts redistribute the probability only where they differ
significantly; a rarer n-gram inherits the class lift of the suffix that it backs off to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from stayweave.llm.words import chain, find_run_starts

DISCOUNT = 0.75
_PRIOR_COUNT = 0.5

# Per order: the n-gram keys, their log probabilities per class, and the shared log backoff weights
# of the (n-1)-grams. The last row of both tables is for unseen n-grams.
NgramTables = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


class NgramSample:
    """Indexed n-gram counts of labelled texts, for fitting models on any subset of the texts."""

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, labels: np.ndarray, order: int
    ):
        self.labels = labels
        self.keys = []
        self.contexts = []
        self.suffixes = []
        self.per_text = []
        lower_ids = np.zeros(len(symbols), np.int32)
        for keys in ngram_keys(symbols, lengths, order):
            ngram_ids, unique_keys = _factorize_keys(keys)
            context, suffix = np.zeros((2, len(unique_keys)), np.int32)
            context[ngram_ids], suffix[ngram_ids] = (
                previous(lower_ids, lengths),
                lower_ids,
            )
            self.keys.append(unique_keys)
            self.contexts.append(context)
            self.suffixes.append(suffix)
            self.per_text.append(_counts_per_text(ngram_ids, lengths))
            lower_ids = ngram_ids

    def fit(self, train_mask: np.ndarray, min_evidence: float) -> NgramTables:
        """Fit both models on the texts selected by `train_mask`.

        An n-gram's per-class counts are used only if their G statistic is at least `min_evidence`.
        """
        counts = []
        for keys, (text_ids, ngram_ids, weights) in zip(self.keys, self.per_text):
            class_masks = (
                (train_mask & (self.labels == label))[text_ids] for label in (0, 1)
            )
            class_counts = [
                np.bincount(ngram_ids[mask], weights[mask], len(keys))
                for mask in class_masks
            ]
            counts.append(np.stack(class_counts, axis=1, dtype=np.float32))

        tables, lift = [], np.ones((1, 2), np.float32)
        probs = lift / (int(counts[0].any(axis=1).sum()) + 1)
        for level, (class_counts, context, suffix) in enumerate(
            zip(counts, self.contexts, self.suffixes)
        ):
            lift = _class_lift(class_counts, context, lift[suffix], min_evidence)
            pooled = self._shared_counts(level, counts)
            discounted = np.maximum(pooled - DISCOUNT, 0)
            reserved = np.bincount(context, pooled - discounted, len(probs))
            total = np.bincount(context, pooled, len(probs))
            backoff = np.where(total > 0, _safe_divide(reserved, total), 1)[:, None]
            mass = discounted[:, None] * lift
            mass *= _safe_divide(1 - backoff, _sums(mass, context, len(probs)))[context]
            unseen = probs[0] * backoff[0] if level == 0 else np.float32(1)
            probs = mass + backoff[context] * probs[suffix]
            log_tables = _log_table(probs, unseen), _log_table(backoff, np.float32(1))
            tables.append((self.keys[level], *log_tables))
        return tables

    def _shared_counts(self, level: int, counts: list[np.ndarray]) -> np.ndarray:
        """Pool both classes: occurrence counts at the highest order, continuation counts below."""
        if level == len(counts) - 1:
            return counts[level].sum(axis=1)
        seen = counts[level + 1].any(axis=1)
        return np.bincount(self.suffixes[level + 1], seen, len(counts[level])).astype(
            np.float32
        )


class NgramScorer:
    """Scores symbol sequences against fitted n-gram tables."""

    def __init__(self, tables: NgramTables) -> None:
        self._levels = [
            (pd.Index(keys), log_probs, backoffs)
            for keys, log_probs, backoffs in tables
        ]

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log of each symbol's probability under class 0 and class 1."""
        result = lower_ids = None
        for keys, (index, log_probs, backoffs) in zip(
            ngram_keys(symbols, lengths, len(self._levels)), self._levels
        ):
            ngram_ids = index.get_indexer(keys)
            scores = log_probs.take(ngram_ids, axis=0)
            if result is not None:
                result += backoffs.take(previous(lower_ids, lengths), axis=0)
                scores = np.where(ngram_ids[:, None] < 0, result, scores)
            result, lower_ids = scores, ngram_ids
        return result

    def log_ratios(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's log-likelihood ratio of class 1 to class 0."""
        log_probs = self.log_probabilities(symbols, lengths)
        text_ids = np.repeat(np.arange(len(lengths)), lengths)
        return np.bincount(text_ids, log_probs[:, 1] - log_probs[:, 0], len(lengths))


def ngram_keys(
    symbols: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """For each n up to `order`, yield the hashes of the n-grams that end at each symbol."""
    keys = symbols
    yield keys
    for _ in range(order - 1):
        keys = chain(previous(keys, lengths), symbols)
        yield keys


def previous(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Lag `values` by one position within each text, filling the first position with zero."""
    shifted = np.roll(values, 1)
    shifted[(np.cumsum(lengths) - lengths)[lengths > 0]] = 0
    return shifted


def _class_lift(
    class_counts: np.ndarray,
    context: np.ndarray,
    suffix_lift: np.ndarray,
    min_evidence: float,
) -> np.ndarray:
    """Return the ratio of each n-gram's per-class rate to its pooled rate, given its context.

    Falls back to the lift of the n-gram's suffix unless a G-test on the class counts rejects it.
    """
    exposure = _sums(class_counts, context)[context]
    expected = class_counts.sum(axis=1, keepdims=True) * _normalize_rows(
        exposure * suffix_lift
    )
    log_ratios = np.log(
        _safe_divide(class_counts, expected),
        out=np.zeros_like(class_counts),
        where=class_counts > 0,
    )
    is_significant = (
        2 * (class_counts * log_ratios).sum(axis=1, keepdims=True) >= min_evidence
    )
    baseline = class_counts.sum(axis=1, keepdims=True) * _normalize_rows(exposure)
    return np.where(
        is_significant,
        (class_counts + _PRIOR_COUNT) / (baseline + _PRIOR_COUNT),
        suffix_lift,
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's id and the unique keys by id. Id 0 is the start-of-text padding."""
    unique_keys = np.sort(keys)
    unique_keys = unique_keys[find_run_starts(unique_keys)]
    return (np.searchsorted(unique_keys, keys) + 1).astype(np.int32), np.append(
        0, unique_keys
    )


def _counts_per_text(
    ngram_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of text id, n-gram id and the square root of its count in the text."""
    per_text = [
        np.unique(ids, return_counts=True)
        for ids in np.split(ngram_ids, np.cumsum(lengths))
    ]
    text_ids = np.repeat(
        np.arange(len(per_text), dtype=np.int32), [len(ids) for ids, _ in per_text]
    )
    unique_ids, counts = zip(*per_text)
    return (
        text_ids,
        np.concatenate(unique_ids),
        np.sqrt(np.concatenate(counts, dtype=np.float32)),
    )


def _log_table(values: np.ndarray, unseen: np.ndarray) -> np.ndarray:
    table = np.vstack([values, np.broadcast_to(unseen, values.shape[1:])])
    return np.log(table, out=table)


def _sums(
    per_class: np.ndarray, context: np.ndarray, num_contexts: int = 0
) -> np.ndarray:
    sums = [np.bincount(context, column, num_contexts) for column in per_class.T]
    return np.stack(sums, axis=1, dtype=np.float32)


def _normalize_rows(per_class: np.ndarray) -> np.ndarray:
    return _safe_divide(per_class, per_class.sum(axis=1, keepdims=True))


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    shape = np.broadcast_shapes(numerator.shape, denominator.shape)
    return np.divide(
        numerator, denominator, out=np.zeros(shape, np.float32), where=denominator > 0
    )
