import random
from fractions import Fraction

import pytest

from stayweave.llm import decontamination, queries
from stayweave.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    make_df,
    make_edge_case_documents,
    generate_text,
    get_shingles,
    tokenize,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows, items, threshold):
    item_shingles = [
        (item_id, get_shingles(tokenize(text, lower=True)))
        for item_id, text in set(items)
    ]
    for doc_id, text in set(rows):
        words = tokenize(text, lower=True)
        doc_shingles = set().union(
            *(get_shingles(words, width) for width in range(1, 6))
        )
        for item_id, shingles in item_shingles:
            if shingles and Fraction(
                len(doc_shingles & shingles), len(shingles)
            ) >= Fraction(str(threshold)):
                yield doc_id, item_id, len(doc_shingles & shingles), len(
                    doc_shingles & shingles
                ) / len(shingles)


@pytest.mark.parametrize(
    ("threshold", "slots"), [(0.75, 1 << 23), (0.3, 1 << 23), (0.75, 64)]
)
def test_contamination_matches_brute_force(spark, monkeypatch, threshold, slots):
    monkeypatch.setattr(decontamination, "_FILTER_SLOTS", slots)
    rng = random.Random(0)
    items = [
        (size, generate_text(size, size)) for size in [*range(1, 40), 67, 68, 69, 500]
    ]
    rows = make_edge_case_documents()
    for doc_id in range(200):
        words = rng.choice(items)[1].split()
        item_prefix = " ".join(words[: rng.randint(len(words) // 2, len(words))])
        rows.append(
            (doc_id, f"{generate_text(-doc_id, doc_id % 3 * 200)} {item_prefix}")
        )
    items += [
        items[20],
        (900, None),
        (901, ""),
        (None, generate_text(9007, 30)),
        (902, generate_text(9005, 50)),
    ]
    matches_df = find_contamination(
        make_df(spark, rows), make_df(spark, items, ITEM_SCHEMA), threshold=threshold
    )
    expected = list(brute_force_contamination(rows, items, threshold))
    assert len(expected) > 50
    assert_rows_equal(matches_df.drop("row_key"), expected)


def test_detects_item_in_long_document_despite_case_and_punctuation(spark):
    item = "Which made-up river, if any, flows north through the old town of Zelmar?"
    contaminated_text = f"{generate_text(1, 20_000)} {item.upper().replace(',', '')}\n{generate_text(2, 20_000)}"
    rows = [
        (1, contaminated_text),
        (2, "Which made-up river, if any, is deep?"),
        (3, None),
        (3, None),
    ]
    docs_df = make_df(spark, rows)
    clean_df = drop_contaminated(docs_df, make_df(spark, [(7, item)], ITEM_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), rows[1:])


def test_detects_items_shorter_than_shingle_width(spark):
    items = [
        (1, "Zelmar"),
        (2, "blue heron"),
        (3, "one made-up"),
        (4, "over the grey dyke"),
    ]
    rows = [
        (item_id, f"{generate_text(1, 500)} {text}, {generate_text(2, 500)}")
        for item_id, text in items
    ]
    rows += [(5, "heron blue over the dyke"), (6, "a blue heron")]
    matches_df = find_contamination(
        make_df(spark, rows), make_df(spark, items, ITEM_SCHEMA)
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id"), [(1, 1), (2, 2), (3, 3), (4, 4), (6, 2)]
    )


def test_report_selects_highest_overlap_and_breaks_ties_by_item_id(spark, tmp_path):
    text_a, text_b, text_c = (generate_text(seed, 24) for seed in range(3))
    truncated_c = text_c.rpartition(" ")[0]
    rows = [
        (1, f"{text_a} {text_b} {truncated_c}"),
        (2, truncated_c),
        (3, None),
        (3, None),
    ]
    items = [(9, text_a), (8, text_b), (7, text_c)]
    make_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, items, ITEM_SCHEMA).write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = [
        (1, True, 3, 8, 1.0),
        (2, True, 1, 7, 0.95),
        *[(3, False, 0, None, None)] * 2,
    ]
    assert_rows_equal(queries.benchmark_leaks(spark, str(tmp_path)), expected)


def test_empty_input_returns_no_matches(spark):
    rows = [(1, generate_text(1, 20))]
    assert_rows_equal(
        find_contamination(make_df(spark, []), make_df(spark, rows, ITEM_SCHEMA)), []
    )
    assert_rows_equal(
        find_contamination(make_df(spark, rows), make_df(spark, [], ITEM_SCHEMA)), []
    )
