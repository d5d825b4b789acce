import math

import numpy as np
import pytest

from stayweave.llm import queries, queries_sql
from stayweave.llm.vector_search import VectorApproximationIndex, build_index
from tests.comparing import assert_rows_equal
from tests.llm.corpus import assert_equals_sql, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors_by_id, query_ids, k):
    for query_id in query_ids:
        query = vectors_by_id[query_id]
        scores = [
            (-float(np.dot(query, vector)), vec_id)
            for vec_id, vector in vectors_by_id.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    ("bits", "block_rows", "whole"), [(1, 40, True), (5, 8192, False)]
)
def test_ranking_matches_brute_force(spark, bits, block_rows, whole):
    embeddings = np.random.default_rng(0).normal(size=(300, 8)) * 2
    valid_vectors = dict(
        enumerate((embeddings.round() if whole else embeddings).tolist())
    )
    valid_vectors |= {vec_id: valid_vectors[0] for vec_id in range(0, 300, 3)}
    valid_vectors |= {
        300: [0.0] * 8,
        310: [1.0, 2.0],
        311: [3.0, -1.0],
        320: [5.0],
        330: [],
        331: [],
    }
    invalid_rows = [(400, None), (420, [1.0, None]), (430, [math.nan, 1.0])]
    invalid_rows += [(440, [-math.inf, 1.0]), (None, [9.0, 9.0])]
    vectors_df = make_df(
        spark,
        [*valid_vectors.items(), (10, valid_vectors[10]), *invalid_rows],
        VECTOR_SCHEMA,
    )
    actual_df = build_index(vectors_df, bits, block_rows).search(
        vectors_df.where("vec_id % 10 = 0"), k=7, group_queries=12, stripe_blocks=2
    )
    assert_rows_equal(actual_df, brute_force_top_k(valid_vectors, range(0, 340, 10), 7))


@pytest.fixture
def fetched(monkeypatch):
    """Record the number of exact vectors fetched for the queries in each batch."""
    batch_sizes = []
    original_fetch = VectorApproximationIndex.fetch

    def spy_fetch(index, candidates_df, queries_df):
        batch_sizes.append(candidates_df.count())
        return original_fetch(index, candidates_df, queries_df)

    monkeypatch.setattr(VectorApproximationIndex, "fetch", spy_fetch)
    return batch_sizes


def test_fetches_only_vectors_not_pruned_by_bounds(spark, fetched):
    embeddings = np.random.default_rng(1).normal(size=(6000, 32))
    embeddings[::3], embeddings[1] = embeddings[0], 0
    vectors_by_id = dict(enumerate(embeddings.tolist()))
    vectors_df = make_df(spark, list(vectors_by_id.items()), VECTOR_SCHEMA)
    index = build_index(vectors_df, block_rows=500)
    assert "embedding" not in index.cells.columns
    actual_df = index.search(vectors_df.where("vec_id < 30"), k=10, stripe_blocks=1)
    assert_rows_equal(actual_df, brute_force_top_k(vectors_by_id, range(30), 10))
    distinct_queries = 21
    assert fetched[0] == 11 * distinct_queries and sum(fetched) < 15 * distinct_queries


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [
        (0, [2, 1]),
        (1, [2**60, 0]),
        (2, [2**60, 1]),
        (3, [2**62, 5]),
        (4, [-(2**62), -9]),
    ]
    vectors_df = make_df(spark, rows, "vec_id long, embedding array<long>")
    actual_df = (
        build_index(vectors_df).search(vectors_df.where("vec_id = 0")).drop("query_id")
    )
    assert_rows_equal(
        actual_df, [(1, 3, None), (2, 2, 2**61 + 1), (3, 1, 2**61), (4, 4, None)]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    single_row_df = make_df(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert_rows_equal(build_index(empty_df).search(single_row_df), [])
    assert_rows_equal(build_index(single_row_df).search(empty_df), [])
    assert_rows_equal(
        build_index(single_row_df).search(single_row_df, skip_own_row=False),
        [(1, 1, 1, 1.0)],
    )


def test_report_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    report_df = queries.top_inner_products(spark, str(folder))
    assert_equals_sql(report_df, folder, "embeddings", queries_sql.TOP_INNER_PRODUCTS)
