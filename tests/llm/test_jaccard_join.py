import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayweave.llm import jaccard_join, queries, queries_sql
from stayweave.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from stayweave.llm.signature_tree import SignatureJoin
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_equals_sql,
    make_df,
    make_edge_case_documents,
    generate_text,
    get_shingles,
    tokenize,
)

JACCARD_THRESHOLD = Fraction(3, 4)


def brute_force_groups(sets, threshold=JACCARD_THRESHOLD):
    groups = [{index} for index in range(len(sets))]
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    return groups


def make_near_duplicate_clusters():
    """Build edited copies above and below the threshold, a long chain, and shared boilerplate."""
    rng, texts = random.Random(0), []
    for cluster_id, num_copies in enumerate([2, 2, 3, 10, 120]):
        for _ in range(num_copies):
            words = generate_text(cluster_id, 110).split()
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
            texts.append(" ".join(words[: rng.randint(100, 110)]))
    chain_words = generate_text(10, 500).split()
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 400, 10)]
    texts += [
        f"{generate_text(11, 60)} {generate_text(-seed, seed)}" for seed in range(1, 40)
    ]
    texts += ["a b", "A\tB", "a b c", "É", "é", generate_text(9005, 29_000)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@given(st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=25))
def test_signature_join_matches_brute_force(sets):
    join = SignatureJoin(
        [np.array(sorted(tokens)) for tokens in sets],
        range(len(sets)),
        JACCARD_THRESHOLD,
    )
    labels = list(map(join.group_of, range(len(sets))))
    members = [
        {i for i, label in enumerate(labels) if label == group} for group in labels
    ]
    assert members == brute_force_groups(sets)


@pytest.mark.parametrize("step", [0, 90])
def test_signature_join_prunes_pairs_of_identical_or_dissimilar_sets(step):
    sets = [np.arange(100) + step * i for i in range(500)]
    assert SignatureJoin(sets, range(500), JACCARD_THRESHOLD).pairs_visited < 10 * 500


@pytest.mark.parametrize(("chunk_sets", "one_in"), [(256, 10**9), (8, 1)])
def test_groups_match_brute_force(spark, monkeypatch, chunk_sets, one_in):
    monkeypatch.setattr(jaccard_join, "_SAMPLE_ONE_IN", one_in)
    rows = make_near_duplicate_clusters() + make_edge_case_documents()
    sets = [get_shingles(tokenize(text, lower=True)) for _, text in rows]
    eligible_sets = [
        shingles if row[0] is not None else set() for shingles, row in zip(sets, rows)
    ]
    expected = [
        (row[0], len(shingles), min(rows[member][0] for member in group))
        for row, shingles, group in zip(rows, sets, brute_force_groups(eligible_sets))
    ]
    groups_df = group_near_duplicates(make_df(spark, rows), chunk_sets=chunk_sets)
    assert_rows_equal(groups_df.drop("row_key"), expected)


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the input row count of each `_join_tiles` call."""
    counts = []
    original_join = jaccard_join._join_tiles

    def count_and_join(tiles_df, *args):
        counts.append(tiles_df.count())
        return original_join(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_join_tiles", count_and_join)
    return counts


def test_prunes_candidates_among_documents_sharing_a_template(spark, tile_rows):
    """Short documents match each other, medium ones the bare template, and long ones nothing."""
    template = generate_text(0, 104)
    suffix_lengths = [0] + [12] * 300 + [30] * 1500 + [34] * 200
    rows = [
        (n, f"{template} {generate_text(n, size, 10**9)}")
        for n, size in enumerate(suffix_lengths)
    ]
    groups_df = group_near_duplicates(make_df(spark, rows), chunk_sets=16)
    expected = [(n, n if size == 34 else 0) for n, size in enumerate(suffix_lengths)]
    assert_rows_equal(groups_df.select("doc_id", "component_id"), expected)
    assert len(tile_rows) == 2 and sum(tile_rows) < 4 * len(rows)


def test_initially_disconnected_cluster_requires_few_chunk_pairs(
    spark, tile_rows, monkeypatch
):
    def assign_singleton_labels(members_df, *_):
        return members_df.selectExpr("set_id", "set_id AS label").distinct()

    monkeypatch.setattr(jaccard_join, "_connect_neighbours", assign_singleton_labels)
    rows = [(doc_id, f"{generate_text(0, 60)} own{doc_id}") for doc_id in range(1000)]
    groups_df = group_near_duplicates(make_df(spark, rows), chunk_sets=4)
    assert_rows_equal(groups_df.select("component_id").distinct(), [(0,)])
    assert sum(tile_rows) < 20 * len(rows)


def test_deduplicates_at_exact_threshold_and_keeps_first_document(spark):
    words = generate_text(1, 104).split()
    rows = [
        (3, " ".join(words)),
        (5, " ".join(words[:79])),
        (1, " ".join(words[26:])),
        (4, None),
    ]
    docs_df = make_df(spark, [*rows, *rows[:2], (2, None)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(deduped_df.select("doc_id"), [(1,), (2,), (3,), (4,)])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(group_near_duplicates(make_df(spark, [])), [])


def test_report_matches_reference_sql(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    report_df = queries.near_duplicate_groups(spark, str(input_dir))
    assert_equals_sql(
        report_df, input_dir, "documents", queries_sql.NEAR_DUPLICATE_GROUPS
    )
