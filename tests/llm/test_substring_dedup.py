import pytest

from stayweave.llm import queries, queries_sql
from stayweave.llm.substring_dedup import (
    Factor,
    find_long_factors,
    remove_repeated_passages,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_equals_sql,
    make_df,
    make_edge_case_documents,
    generate_text,
    tokenize,
)


def brute_force_dedup(rows, width):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        words = tokenize(text)
        for start in range(len(words) - width + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + width]), doc_id)
    for doc_id, text in rows:
        words, removed_indices = tokenize(text), set()
        for start in range(len(words) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tuple(words[start : start + width])] < doc_id
            ):
                removed_indices.update(range(start, start + width))
        yield doc_id, len(words), len(removed_indices), [
            w for i, w in enumerate(words) if i not in removed_indices
        ]


@pytest.mark.parametrize(("width", "block_words"), [(4, 3), (6, 128), (13, 16)])
def test_dedup_matches_brute_force(spark, width, block_words):
    passage = generate_text(1, 60)
    rows = [
        (doc_id, generate_text(doc_id, doc_id, vocabulary=4)) for doc_id in range(90)
    ]
    rows += [
        (100 + n, f"{generate_text(n, n)} {passage} {generate_text(-n, 3)}")
        for n in range(2, 30)
    ]
    rows += [
        (200, generate_text(9005, 30_000)[70_000:]),
        (201, "a " * 500),
        (202, "a " * 700),
    ]
    rows += make_edge_case_documents()
    deduped_rows = remove_repeated_passages(
        make_df(spark, rows), width, block_words
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tokenize(row.text))
        for row in deduped_rows
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, width), key=repr)


def test_preserves_whitespace_and_records_factor_sources(spark):
    rows = [
        (1, "a b c d"),
        (2, "x\ty\n\na  b\nc z\n"),
        (3, "A b c b c D"),
        (4, "p q r p q r"),
    ]
    deduped_rows = remove_repeated_passages(make_df(spark, rows), min_words=3).collect()
    assert {
        row.doc_id: (row.text, list(map(tuple, row.factors))) for row in deduped_rows
    } == {
        1: ("a b c d", []),
        2: ("x\ty\n\nz\n", [(2, 3, 1)]),
        3: ("A b c b c D", []),
        4: ("p q r p q r", []),
    }


def test_finds_match_across_factor_boundary():
    references = [(1, list("abcde")), (2, list("def"))]
    assert find_long_factors(list("abcdefg"), references, 3) == [
        Factor(0, 5, 1),
        Factor(3, 3, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_passages(make_df(spark, [])), [])


def test_report_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.001"
    report_df = queries.passage_removal(spark, str(folder))
    assert_equals_sql(report_df, folder, "documents", queries_sql.PASSAGE_REMOVAL)
