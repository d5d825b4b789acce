import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stayweave.llm import exchange, queries, suffix_tree
from stayweave.llm.contexts import DISCOUNT
from stayweave.llm.suffix_tree import train_suffix_tree
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_df, make_edge_case_documents, generate_text, tokenize

END = None


@pytest.fixture(autouse=True)
def many_shards(monkeypatch):
    monkeypatch.setattr(suffix_tree, "_SMALLEST_SHARD", 1)


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree model."""

    def __init__(self, texts, depth, min_count, min_divergence):
        self.depth = depth
        self.after = defaultdict(Counter)
        for text in texts:
            for context, token in self.steps(text):
                for length in range(len(context) + 1):
                    self.after[context[len(context) - length :]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        frequent_contexts = [
            c for c, total in self.totals.items() if c and total >= min_count
        ]
        self.retained = {
            c for c in frequent_contexts if self.divergence(c) >= min_divergence
        } | {()}

    def steps(self, text):
        tokens = [END, *tokenize(text, lower=True), END]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(i - self.depth, 0) : i]), tokens[i]

    def chance(self, context, token, held_out=0):
        counts = self.after[context]
        count = counts[token] - held_out
        total = self.totals[context] - held_out
        if not context:
            return (count + 1) / (total + len(counts) + 1)
        backoff_mass = DISCOUNT * (len(counts) - (held_out and not count))
        backoff_prob = self.chance(context[1:], token, held_out)
        return (max(count - DISCOUNT, 0) + backoff_mass * backoff_prob) / total

    def divergence(self, context):
        return sum(
            count
            * math.log(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, count in self.after[context].items()
        )

    def score(self, text):
        steps = list(self.steps(text))
        base_score = 0.0
        score = 0.0
        for context, token in steps:
            while context not in self.retained:
                context = context[1:]
            base_score += math.log10(self.chance((), token))
            score += math.log10(self.chance(context, token))
        return (
            len(steps),
            sum(token in self.after[()] for _, token in steps),
            base_score,
            score,
        )


def phrases(seed):
    """Generate random text containing phrases whose last word depends on their first."""
    rng = random.Random(seed)
    choices = [
        "red x y Rose",
        "blue x y sky",
        "one two",
        *generate_text(0, 12).split(),
        f"rare{seed}",
    ]
    return " ".join(rng.choices(choices, k=seed % 40))


@pytest.mark.parametrize(
    ("broadcast_share", "broadcast_counts"),
    [(None, 10**6), (2e-5, 100), (2e-5, 0), (1e-2, 10), (3.0, 100)],
)
def test_scores_match_reference_across_broadcast_settings(
    spark, broadcast_share, broadcast_counts
):
    train_rows = [
        (seed, phrases(seed)) for seed in range(300)
    ] + make_edge_case_documents()
    eval_rows = train_rows[250:] + [(seed, phrases(seed)) for seed in range(1000, 1040)]
    reference = ReferenceSuffixTree([text for _, text in train_rows], 3, 4, 4.0)
    model = train_suffix_tree(
        make_df(spark, train_rows), 3, 4, 4.0, broadcast_share, broadcast_counts
    )
    counts_by_depth = Counter(map(len, reference.retained))
    assert model.retained_by_depth() == [counts_by_depth[depth] for depth in range(4)]
    assert (b"red", b"x", b"y") in reference.retained and (
        b"red",
        b"x",
    ) not in reference.retained
    expected = [(doc_id, *reference.score(text)) for doc_id, text in eval_rows]
    assert_rows_equal(model.score(make_df(spark, eval_rows)), expected)


def test_learns_rare_phrase_in_large_corpus(spark):
    train_rows = [(seed, "la " * 5000) for seed in range(100)]
    train_rows += [(seed, "open the pod bay doors") for seed in range(100, 104)]
    reference = ReferenceSuffixTree([text for _, text in train_rows], 3, 4, 4.0)
    assert (b"pod",) in reference.retained
    eval_rows = [(1, "open the pod bay doors"), (2, "la pod la bay")]
    expected = [(doc_id, *reference.score(text)) for doc_id, text in eval_rows]
    assert_rows_equal(
        train_suffix_tree(make_df(spark, train_rows)).score(make_df(spark, eval_rows)),
        expected,
    )


def test_sharded_scoring_of_larger_corpus_matches_reference(spark, monkeypatch):
    rows = [(seed, phrases(seed)) for seed in range(600)]
    reference = ReferenceSuffixTree([text for _, text in rows[:100]], 2, 2, 1.0)
    model = train_suffix_tree(
        make_df(spark, rows[:100]), 2, 2, 1.0, 0.1, broadcast_counts=10
    )
    monkeypatch.setattr(exchange, "ENTRIES_PER_SHARD", 50)
    assert_rows_equal(
        model.score(make_df(spark, rows)),
        [(doc_id, *reference.score(text)) for doc_id, text in rows],
    )


def test_hot_token_does_not_skew_shards(spark, settings, monkeypatch):
    settings({"spark.sql.shuffle.partitions": 16})
    texts = (generate_text(seed, 600, vocabulary=3000).split() for seed in range(300))
    rows = [
        (1, " ".join(w if int(w[1:]) % 3 else "the" for w in words)) for words in texts
    ]
    skew_ratios = []
    original_group_by = type(spark.range(0)).groupBy

    def spy_group_by(df, *keys):
        grouped = original_group_by(df, *keys)
        if "masks" in df.columns:
            sizes = [
                size for _, size in grouped.agg(F.sum(F.length("masks"))).collect()
            ]
            skew_ratios.append(max(sizes) * len(sizes) / sum(sizes))
        return grouped

    monkeypatch.setattr(type(spark.range(0)), "groupBy", spy_group_by)
    train_suffix_tree(make_df(spark, rows), broadcast_counts=100).score(
        make_df(spark, rows)
    )
    assert len(skew_ratios) == 6 and max(skew_ratios) < 2


def test_reference_distributions_sum_to_one():
    reference = ReferenceSuffixTree(map(phrases, range(200)), 3, 4, 4.0)
    for context in reference.retained:
        probs = [
            reference.chance(context, token)
            for token in [*reference.after[()], b"unknown"]
        ]
        assert sum(probs) == pytest.approx(1)


def test_independent_words_retain_few_contexts(spark):
    rows = [(seed, generate_text(seed, 500, vocabulary=20)) for seed in range(20)]
    assert sum(train_suffix_tree(make_df(spark, rows)).retained_by_depth()) < 40


def test_training_and_scoring_handle_empty_input(spark):
    model = train_suffix_tree(make_df(spark, []))
    assert model.train_tokens == 0
    assert_rows_equal(model.score(make_df(spark, [])), [])
    assert_rows_equal(model.score(make_df(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)])


def test_held_out_likelihood_exceeds_unigram_baseline(spark, data_dir):
    rows = queries.text_likelihoods(spark, str(data_dir / "sf0.01")).collect()
    held_out = [row for row in rows if row.held_out]
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.15 * sum(row.n_tokens for row in held_out)
