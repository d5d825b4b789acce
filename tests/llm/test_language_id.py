import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayweave.llm import queries
from stayweave.llm.language_id import (
    compile_parser,
    count_phrases,
    train_language_model,
)
from tests.llm.corpus import make_df, make_edge_case_documents

LABELLED_SCHEMA = "text string, lang string"
# Syllables for each synthetic language.
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu"],
    "ol": ["ol", "ar", "it", "um"],
    "жи": ["жи", "да", "ло"],
}


def generate_language_text(lang, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def predict_languages(spark, model, texts):
    rows = (
        make_df(spark, list(enumerate(texts)))
        .select("doc_id", model.identify("text"))
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(rows)]


def reference_phrases(text, reference):
    start = num_phrases = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        start, num_phrases = end, num_phrases + 1
    return num_phrases


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_language_text("ka", seed), "ka") for seed in range(900)]
    rows += [
        (generate_language_text("ol", 1, 20_000), "ol"),
        *[(generate_language_text("жи", 2), "жи")] * 900,
    ]
    rows += [
        (None, "none"),
        ("", "none"),
        ("12 + 3", "none"),
        (generate_language_text("ol", 3), None),
    ]
    return train_language_model(
        make_df(spark, rows, LABELLED_SCHEMA), language_bytes=4000
    )


@given(
    st.text("abc ", max_size=60), st.lists(st.text("abcd ", max_size=60), min_size=1)
)
def test_phrase_counts_match_greedy_reference(reference, texts):
    counts = count_phrases(
        pa.array(map(str.encode, texts)), [compile_parser(reference.encode())]
    )
    padded_texts = [" ".join(["", *text.split(), ""]) for text in texts]
    assert counts[:, 0].tolist() == [
        reference_phrases(text, reference) for text in padded_texts
    ]


def test_parser_finds_longest_match_without_length_limit():
    reference = f" {generate_language_text('ka', 0, 1500)} {'ab' * 150} "
    texts = [
        reference.strip(),
        "",
        "ab" * 4000,
        generate_language_text("ka", 1, 900),
        generate_language_text("ol", 2, 900),
    ]
    texts += [f"{reference[700:9000]}x{reference[20:3000]}".strip()]
    texts += ["ka" * 127 + "r" * suffix_length for suffix_length in range(4)]
    counts = count_phrases(
        pa.array(map(str.encode, texts)), [compile_parser(reference.encode())]
    )
    padded_texts = [" ".join(["", *text.split(), ""]) for text in texts]
    assert counts[:, 0].tolist() == [
        reference_phrases(text, reference) for text in padded_texts
    ]
    assert counts[0, 0] == 1


def test_identifies_languages_despite_class_imbalance(spark, model):
    assert model.languages == sorted(SYLLABLES)
    cases = [(lang, num_words) for lang in SYLLABLES for num_words in (3, 50, 5000)]
    predictions = predict_languages(
        spark,
        model,
        [
            generate_language_text(lang, -5, num_words).upper()
            for lang, num_words in cases
        ],
    )
    assert [lang for lang, _ in predictions] == [lang for lang, _ in cases]
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_language_text('ka', 1, 5000)} {generate_language_text('ol', 2, 15_000)}"
    assert predict_languages(spark, model, [text])[0][0] == "ol"


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "12 + 3 €", "😀"])
        == [("und", 0.0)] * 5
    )
    edge_case_predictions = predict_languages(
        spark, model, [text for _, text in make_edge_case_documents()[3:-2]]
    )
    assert all(
        lang in SYLLABLES and 0 < score <= 1 for lang, score in edge_case_predictions
    )
    assert predict_languages(spark, model, []) == []


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_model = train_language_model(
        make_df(spark, [("same text", "b"), ("same text", "a")], LABELLED_SCHEMA)
    )
    assert predict_languages(spark, tied_model, ["same"]) == [("a", 0.5)]
    assert predict_languages(
        spark, train_language_model(make_df(spark, [], LABELLED_SCHEMA)), ["a"]
    ) == [("und", 0.0)]


def test_accuracy_on_held_out_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    predictions_df = queries.document_languages(spark, input_dir).where("held_out")
    rows = predictions_df.join(
        queries.read_table(spark, input_dir, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang == row.lang_pred for row in rows) > 0.98 * len(rows)
