import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayweave.llm import line_dedup, queries
from stayweave.llm.line_dedup import (
    find_common_blocks,
    patience_matches,
    remove_shared_blocks,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_df, make_edge_case_documents, generate_text

A, B, C, D, E = (generate_text(seed, 12) for seed in range(5))


def run_line_dedup(spark, rows, **options):
    deduped_df = remove_shared_blocks(make_df(spark, rows), **options)
    return {
        row.doc_id: (row.text.split("\n"), row.removed_lines)
        for row in deduped_df.collect()
    }


@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_patience_matches_pair_equal_lines_in_order(old, new):
    matches = patience_matches(old, new)
    assert all(old[i] == new[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in zip(matches, matches[1:]))


@given(st.permutations(range(9)))
def test_finds_longest_common_subsequence_of_unique_lines(new):
    lcs_lengths = []
    for i, value in enumerate(new):
        lcs_lengths.append(
            1 + max((lcs_lengths[j] for j in range(i) if new[j] < value), default=0)
        )
    assert len(patience_matches(range(9), new)) == max(lcs_lengths)


def test_repeated_lines_are_aligned_around_unique_ones():
    assert find_common_blocks("x}a}}b}y", "p}a}}b}q") == [[1, 2, 3, 4, 5, 6]]


def test_removes_shared_blocks_only_from_later_document(spark):
    rows = [
        (1, "\n".join([A, "ok", "", B, C])),
        (2, "\n".join([D, f"  {A}\r", "ok", "", B, E])),
        (3, "\n".join(["own", "ok", "own too"])),
        (4, "\n".join([E, "between", C])),
    ]
    assert run_line_dedup(spark, rows) == {
        1: ([A, "ok", "", B, C], []),
        2: ([D, E], [1, 2, 3, 4]),
        3: (["own", "ok", "own too"], []),
        4: (["between"], [0, 2]),
    }


def test_aligns_only_longer_of_two_swapped_blocks(spark):
    rows = [(1, "\n".join([A, B, C])), (2, "\n".join([B, C, A]))]
    assert run_line_dedup(spark, rows)[2] == ([A], [0, 1])


def test_deduplicates_frequent_lines(spark):
    rows = [(doc_id, f"{A}\n{B}\nown {doc_id}") for doc_id in range(60)]
    result = run_line_dedup(spark, rows, rare_documents=5)
    assert result.pop(0) == ([A, B, "own 0"], [])
    assert result == {doc_id: ([f"own {doc_id}"], [0, 1]) for doc_id in range(1, 60)}


@pytest.mark.parametrize("rare_documents", [1, 100])
def test_detects_block_whose_lines_first_appear_in_separate_documents(
    spark, rare_documents
):
    menu = ["Home and garden", "Offers of the week", "", "Contact our team", "Log in"]
    rows = [
        (doc_id, f"{line}\n{generate_text(doc_id + 10, 12)}")
        for doc_id, line in enumerate(menu)
    ]
    rows += [(10, "\n".join([A, *menu])), (11, "\n".join([*menu, B]))]
    result = run_line_dedup(spark, rows, rare_documents=rare_documents)
    assert result.pop(11) == ([B], [0, 1, 2, 3, 4])
    assert not any(removed for _, removed in result.values())


def test_removed_lines_match_brute_force(spark):
    rng = random.Random(0)
    line_pool = [f"{i} ".ljust(rng.choice([4, 15, 30, 60]), "x") for i in range(14)]
    docs = [[line for line in line_pool if rng.random() < 0.6] for _ in range(120)]
    expected = {}
    for doc_id, doc in enumerate(docs):
        blocks = (
            block
            for earlier in docs[:doc_id]
            for block in find_common_blocks(earlier, doc)
        )
        long_blocks = (
            block for block in blocks if sum(len(doc[i]) for i in block) >= 50
        )
        expected[doc_id] = sorted({i for block in long_blocks for i in block})
    result = run_line_dedup(
        spark, list(enumerate(map("\n".join, docs))), rare_documents=3
    )
    assert {doc_id: removed for doc_id, (_, removed) in result.items()} == expected


def test_removes_all_lines_from_duplicates_of_reordered_document(spark):
    rows = [(1, f"{A}\n{B}\n{C}")] + [
        (doc_id, f"{B}\n{C}\n{A}") for doc_id in range(2, 300)
    ]
    result = run_line_dedup(spark, rows)
    assert (result.pop(1), result.pop(2)) == (([A, B, C], []), ([A], [0, 1]))
    assert result == {doc_id: ([""], [0, 1, 2]) for doc_id in range(3, 300)}


def test_matches_brute_force_with_repeated_and_reordered_lines(spark):
    rng = random.Random(1)
    line_pool = [f"{i} ".ljust(rng.choice([4, 15, 30, 60]), "x") for i in range(10)]
    docs = [
        rng.choices(
            [*line_pool, "", "", f"own {doc_id}", generate_text(doc_id, 12)],
            k=rng.randint(1, 9),
        )
        for doc_id in range(500)
    ]
    docs += rng.choices(docs, k=30)
    expected = {}
    for doc_id, doc in enumerate(docs):
        blocks = (
            block
            for earlier in docs[:doc_id]
            for block in find_common_blocks(earlier, doc)
        )
        long_blocks = (
            block for block in blocks if sum(len(doc[i]) for i in block) >= 50
        )
        expected[doc_id] = sorted({i for block in long_blocks for i in block})
    result = run_line_dedup(spark, list(enumerate(map("\n".join, docs))))
    assert {doc_id: removed for doc_id, (_, removed) in result.items()} == expected


def test_finds_match_when_rare_lines_block_earlier_candidates(spark):
    """The first two documents containing A align on rare lines. Only the third aligns on A."""
    docs = [[A, "p", "q"], [A, "r", "s"], [A, "t", "u"], ["p", "q", "r", "s", A]]
    rng = random.Random(2)
    for _ in range(300):
        rare_lines = [f"{i} ".ljust(30, "x") for i in rng.choices(range(400), k=3)]
        docs.append(rng.choices([B, C, "", *rare_lines], k=rng.randint(2, 7)))
    expected = {}
    for doc_id, doc in enumerate(docs):
        blocks = (
            block
            for earlier in docs[:doc_id]
            for block in find_common_blocks(earlier, doc)
        )
        long_blocks = (
            block for block in blocks if sum(len(doc[i]) for i in block) >= 50
        )
        expected[doc_id] = sorted({i for block in long_blocks for i in block})
    result = run_line_dedup(
        spark, list(enumerate(map("\n".join, docs))), rare_documents=3
    )
    assert {doc_id: removed for doc_id, (_, removed) in result.items()} == expected
    assert expected[3] == [4]


def test_frequent_unaligned_line_generates_few_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_align = line_dedup._align

    def count_and_align(candidates_df, *args):
        pair_counts.append(candidates_df.count())
        return original_align(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "_align", count_and_align)
    docs = (
        [f"a{n}", A, f"b{n}", A, f"c{n}", f"twin {n // 2}", f"d{n}"]
        for n in range(1600)
    )
    result = run_line_dedup(spark, list(enumerate(map("\n".join, docs))))
    assert (
        not any(removed for _, removed in result.values())
        and sum(pair_counts) < 5 * 1600
    )


def test_report_returns_remaining_text_per_document(spark, tmp_path):
    rows = [(1, f"{A}\n{B}"), (2, f"{A}\n{B}\n{C}"), (3, None)]
    make_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(1, 0, rows[0][1]), (2, 2, C), (3, 0, None)]
    assert_rows_equal(queries.line_removal(spark, str(tmp_path)), expected)


def test_drop_emptied_removes_documents_left_blank_by_dedup(spark):
    rows = [(1, f"{A}\n{B}"), (2, f" \n{A}\n{B}\n"), (3, f"{B}\n."), (4, " ")]
    assert run_line_dedup(spark, rows, drop_emptied=True).keys() == {1, 3, 4}


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = "\n".join(generate_text(seed, 3) for seed in range(100, 5100))
    rows = [*make_edge_case_documents(), (1, long_text), (2, f"new\n{long_text}")]
    docs_df = make_df(spark, rows)
    deduped_df = remove_shared_blocks(docs_df.selectExpr("*", "1 AS removed_lines"))
    assert deduped_df.columns == [*docs_df.columns, "removed_lines"]
    expected = [(*row, "extra", "extra") for row in [*rows[:-1], (2, "new")]]
    assert_rows_equal(deduped_df.select("doc_id", "text", "row", "lines"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_shared_blocks(make_df(spark, [])), [])
