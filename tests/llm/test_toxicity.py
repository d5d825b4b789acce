"""Toxicity classifier tests. The toxic terms are synthetic nonsense words."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from stayweave.llm import queries
from stayweave.llm.kneser_ney import DISCOUNT, NgramSample, NgramScorer
from stayweave.llm.toxicity import drop_toxic, train_toxicity_model
from stayweave.llm.words import mix64
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_df, make_edge_case_documents, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_class_text(seed, is_toxic, n_words=80, endings=("ish", "er", "ling")):
    rng = random.Random(seed)
    words = generate_text(seed, n_words, vocabulary=300).split()
    for _ in range(n_words // 20 * is_toxic):
        words[rng.randrange(n_words)] = rng.choice(["grub", "snor"]) + rng.choice(
            endings
        )
    return " ".join(words)


class ReferenceModels:
    """Dictionary-based reference for the two n-gram models. Results have one entry per class."""

    def __init__(self, texts, labels, order, min_evidence):
        self.order = order
        self.min_evidence = min_evidence
        self.after = defaultdict(lambda: defaultdict(lambda: np.zeros(2)))
        for text, label in zip(texts, labels):
            ngram_counts = Counter(
                ngram[start:] for ngram in self.grams(text) for start in range(order)
            )
            for ngram, count in ngram_counts.items():
                self.after[ngram[:-1]][ngram][label] += math.sqrt(count)
        self.extensions = Counter(
            ngram[1:] for ngrams in self.after.values() for ngram in ngrams
        )

    def grams(self, text):
        padded = (None,) * (self.order - 1) + tuple(text)
        return [padded[i : i + self.order] for i in range(len(text))]

    def shared(self, ngram):
        is_highest_order = len(ngram) == self.order
        return (
            self.after[ngram[:-1]][ngram].sum()
            if is_highest_order
            else self.extensions[ngram]
        )

    def lift(self, ngram):
        if not ngram:
            return np.ones(2)
        observed = self.after[ngram[:-1]][ngram]
        exposure = sum(self.after[ngram[:-1]].values())
        backoff_lift = self.lift(ngram[1:])
        expected = observed.sum() * exposure * backoff_lift / (exposure @ backoff_lift)
        g_statistic = 2 * sum(
            n * math.log(n / expected_n)
            for n, expected_n in zip(observed, expected)
            if n
        )
        baseline = observed.sum() * exposure / exposure.sum()
        return (
            (observed + 0.5) / (baseline + 0.5)
            if g_statistic >= self.min_evidence
            else backoff_lift
        )

    def chance(self, ngram):
        if not ngram:
            return np.ones(2) / (len(self.after[()]) + 1)
        seen = self.after[ngram[:-1]]
        backoff_prob = self.chance(ngram[1:])
        discounted_counts = {
            other: max(self.shared(other) - DISCOUNT, 0) for other in seen
        }
        weight = (
            sum(discounted_counts.values()) / sum(map(self.shared, seen)) if seen else 0
        )
        masses = {other: discounted_counts[other] * self.lift(other) for other in seen}
        ngram_prob = masses[ngram] / sum(masses.values()) if ngram in seen else 0
        return weight * ngram_prob + (1 - weight) * backoff_prob


def score_texts(spark, model, texts):
    rows = (
        make_df(spark, list(enumerate(texts)))
        .select("doc_id", model.score("text"))
        .collect()
    )
    return [score for _, score in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_class_text(seed, seed % 5 == 0)) for seed in range(300)
    ] + make_edge_case_documents()
    labels = [(seed, int(seed % 5 == 0)) for seed in range(300)]
    labels += [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (3, 7),
        (9001, 0),
        (9005, 0),
        (777, 0),
    ]
    return train_toxicity_model(
        make_df(spark, rows), make_df(spark, labels, LABEL_SCHEMA)
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_per_class_probabilities_sum_to_one_for_any_context(order):
    rng = np.random.default_rng(0)
    labels = np.arange(60) % 2
    texts = [rng.integers(1, 6 + 3 * label, 30) for label in labels]
    sample = NgramSample(mix64(np.concatenate(texts)), np.full(60, 30), labels, order)
    scorer = NgramScorer(sample.fit(np.ones(60, bool), min_evidence=15))
    for context in ([], [1], [7, 2], [3, 99], [8, 8]):
        sequences = np.array([[*context, symbol] for symbol in [*range(1, 9), 99]])
        log_probs = scorer.log_probabilities(
            mix64(sequences.ravel()), np.full(9, len(context) + 1)
        )
        probs = np.exp(log_probs[len(context) :: len(context) + 1])
        assert probs.sum(axis=0) == pytest.approx([1, 1], abs=1e-5)
        assert probs[6, 1] > 10 * probs[6, 0]


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("min_evidence", [2, 15])
def test_probabilities_match_reference_models(order, min_evidence):
    rng = np.random.default_rng(1)
    labels = np.arange(80) % 2
    texts = [rng.integers(1, 6 + 3 * label, rng.integers(30)) for label in labels]
    sample = NgramSample(
        mix64(np.concatenate(texts)), np.array(list(map(len, texts))), labels, order
    )
    scorer = NgramScorer(sample.fit(np.arange(80) < 60, min_evidence))
    reference = ReferenceModels(texts[:60], labels, order, min_evidence)
    eval_texts = rng.integers(1, 11, (20, 12))
    expected = [
        reference.chance(ngram)
        for text in eval_texts
        for ngram in reference.grams(text)
    ]
    log_probs = scorer.log_probabilities(mix64(eval_texts.ravel()), np.full(20, 12))
    assert np.exp(log_probs) == pytest.approx(np.array(expected), rel=1e-4)


def test_detects_unseen_forms_of_toxic_stems_at_any_text_length(spark, model):
    cases = [
        (seed, n_words) for seed in range(1000, 1010) for n_words in (40, 400, 20_000)
    ]
    toxic_texts = [
        generate_class_text(seed, True, n_words, endings=("ward", "y")).upper()
        for seed, n_words in cases
    ]
    assert min(score_texts(spark, model, toxic_texts)) > 0.5
    assert (
        max(
            score_texts(
                spark, model, [generate_class_text(seed, False, n) for seed, n in cases]
            )
        )
        < 0.1
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = generate_class_text(1, False, 5000)
    clean_score, toxic_score = score_texts(
        spark, model, [clean_text, clean_text + " grubish" * 400]
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_edge_case_rows_pass_through_unchanged(spark, model):
    docs_df = make_df(
        spark, [*make_edge_case_documents(), (1, generate_class_text(5000, True))]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), make_edge_case_documents())
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 0), ([(1, 0)], 0), ([(1, 1)], 1), ([(1, 0), (2, 1), (8, 0)], 1 / 3)],
)
def test_score_falls_back_to_prior_when_a_class_has_no_text(spark, labels, share):
    model = train_toxicity_model(
        make_df(spark, [(1, "a b"), (2, None)]), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert score_texts(spark, model, ["a b", None]) == pytest.approx([share, share])


def test_held_out_recall_and_precision_meet_thresholds(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores_df = queries.toxicity_scores(spark, folder).where("held_out")
    rows = scores_df.join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives > 0.85 * sum(row.toxic for row in rows)
    assert true_positives > 0.95 * sum(row.predicted for row in rows)
