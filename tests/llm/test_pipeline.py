"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

import pytest

import corpus_pipeline
from stayweave.llm.exchange import store
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_df, make_edge_case_documents, generate_text
from tests.llm.test_toxicity import generate_class_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(-1, 30)
LINE = generate_text(-2, 30)
OWN = generate_text(-3, 30)
QUESTION = generate_text(-5, 14)
CHOICES = generate_text(-6, 40)
ANSWER = generate_text(-7, 3)
LONG_ITEM = f"{QUESTION}\n{CHOICES}\n{ANSWER}"
CLEAN_DOCS = [(seed, generate_class_text(seed, False)) for seed in range(150)]
TOXIC_DOCS = [(seed, generate_class_text(seed, True)) for seed in range(200, 240)]
SPECIAL_CASE_DOCS = [
    (300, LINE),
    (301, f"{OWN}\n{LINE}"),
    (302, CLEAN_DOCS[0][1]),
    (303, f"{CLEAN_DOCS[1][1]} and more"),
    (304, f"{generate_text(-4, 300)} {ITEM}"),
    (305, f"{generate_text(-8, 90)} {LONG_ITEM} {generate_text(-9, 90)}"),
    (306, f"{generate_text(-10, 90)} {LONG_ITEM} {generate_text(-11, 90)}"),
]


def add_metadata(rows):
    return [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCS] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS[:30]
    ]
    for name, rows, schema in [
        (
            "documents",
            add_metadata(CLEAN_DOCS + TOXIC_DOCS + SPECIAL_CASE_DOCS),
            DOCUMENT_SCHEMA,
        ),
        ("labels", labels, "doc_id long, toxic int"),
        (
            "benchmark",
            [(1, ITEM), (2, None), (3, LONG_ITEM)],
            "item_id long, text string",
        ),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_only_its_target_case(spark, folder):
    expected = CLEAN_DOCS + TOXIC_DOCS + SPECIAL_CASE_DOCS + make_edge_case_documents()
    docs_df = make_df(spark, add_metadata(expected), DOCUMENT_SCHEMA)
    columns = docs_df.columns
    dedup_changes = {
        301: OWN,
        302: None,
        306: dict(SPECIAL_CASE_DOCS)[306].replace(f"{CHOICES}\n", ""),
    }
    stage_changes = [
        dict.fromkeys(dict(TOXIC_DOCS)),
        dedup_changes,
        {303: None},
        dict.fromkeys([304, 305, 306]),
    ]
    for (name, stage), changes in zip(corpus_pipeline.STAGES, stage_changes):
        docs_df = store(stage(spark, docs_df, folder))
        if name == "jaccard_join":
            expected = list(dict.fromkeys(expected))
        retained_rows = [row for row in expected if changes.get(row[0], True)]
        expected = [
            (doc_id, changes.get(doc_id, text)) for doc_id, text in retained_rows
        ]
        assert docs_df.columns == columns
        assert_rows_equal(docs_df.select(columns[:5]), add_metadata(expected))
    assert corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).count() > 0


def test_blocks_contain_only_retained_documents(spark, folder):
    blocks = corpus_pipeline.run(spark, folder).collect()
    packed_ids = {doc_id for block in blocks for doc_id in block.doc_ids}
    assert len(packed_ids) > 100 and packed_ids <= {*dict(CLEAN_DOCS), 300, 301}
    assert sum(block.n_tokens for block in blocks) == pytest.approx(
        1.5 * (150 * 80 + 60), abs=2
    )


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert_rows_equal(stage(spark, make_df(spark, [], DOCUMENT_SCHEMA), folder), [])
