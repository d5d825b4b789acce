import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayweave.llm.exchange import partition_by_shard, flatten_list_columns
from stayweave.llm.parcels import decode_messages, send
from stayweave.llm.words import (
    PRESERVE_CASE,
    LOWER_CASE,
    TokenizedTexts,
    mix64,
    slice_by_bytes,
    hash_spans,
)
from tests.llm.corpus import get_shingles, tokenize

TEXTS = st.lists(st.text("aAbé\x00 \n\x0b\x1c", max_size=40), max_size=6)


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(to_binary_array(texts), PRESERVE_CASE)
    expected_words = [word for text in texts for word in tokenize(text)]
    hashes = tokenized.hashes().tolist()
    assert tokenized.counts.tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(expected_words, hashes, strict=True)))
        == len(set(expected_words))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_chunk_order():
    chunk_a, chunk_b = "aaaaaaaa", "bbbbbbbb"
    assert (
        len(
            set(
                TokenizedTexts(
                    to_binary_array([f"{chunk_a}{chunk_b} {chunk_b}{chunk_a}"]),
                    PRESERVE_CASE,
                ).hashes()
            )
        )
        == 2
    )


@given(TEXTS)
def test_shingle_set_overlaps_match_reference(texts):
    shingles, sizes = TokenizedTexts(to_binary_array(texts), LOWER_CASE).shingle_sets(3)
    hashed_sets = [set(hashes) for hashes in np.split(shingles, np.cumsum(sizes)[:-1])][
        : len(texts)
    ]
    reference_sets = [get_shingles(tokenize(text, lower=True), 3) for text in texts]
    assert sizes.tolist() == list(map(len, reference_sets))
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


@given(TEXTS, st.integers(1, 50))
def test_slices_cover_every_text_once(texts, max_bytes):
    assert [
        text
        for batch in slice_by_bytes(to_binary_array(texts), max_bytes)
        for text in texts[batch]
    ] == texts


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 70_000))
def test_partitioning_preserves_entries_and_colocates_keys(keys, n_shards):
    rows = partition_by_shard(
        n_shards, np.array(keys, np.int64), place=np.arange(len(keys))
    )
    partitioned_keys, positions = flatten_list_columns(pa.table(rows), "key", "place")
    assert sorted(zip(positions, partitioned_keys)) == list(enumerate(keys))
    for row in rows.to_pylist():
        assert {key % 2**64 % n_shards for key in row["key"]} == {row["shard"]}


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(-(2**63), 2**63 - 1), st.floats(-9, 9))
    )
)
@pytest.mark.parametrize("keyed", [False, True])
def test_messages_round_trip_for_each_shard(keyed, rows):
    shards, int_values = (
        np.array([row[i] for row in rows * 2], np.int64) for i in (0, 1)
    )
    columns = [
        int_values,
        int_values >> 40,
        shards,
        shards,
        np.array([row[2] for row in rows * 2], float),
    ]
    messages = send(7, shards * 70_000, *columns, keyed=keyed)
    assert decode_messages(messages, 8, 5, keyed).size == 0 and len(messages) == len(
        set(shards)
    )
    expected_bits = np.stack([column.view(np.int64) for column in columns])
    assert (
        decode_messages(messages, 7, 5, keyed)
        == expected_bits[:, np.argsort(shards, kind="stable")]
    ).all()
    for index, shard in enumerate(messages["shard"].to_pylist()):
        decoded = decode_messages(messages.slice(index, 1), 7, 5, keyed)
        assert (decoded == expected_bits[:, shards * 70_000 == shard]).all()


@given(st.lists(st.integers(1, 3), min_size=1, max_size=12))
def test_span_hashes_match_iff_spans_are_equal_regardless_of_offset(values):
    starts, ends = np.triu_indices(len(values) + 1, 1)
    hashes = hash_spans(mix64(np.array(values)), starts, ends).tolist()
    spans = [tuple(values[start:end]) for start, end in zip(starts, ends)]
    assert (
        len(set(zip(spans, hashes, strict=True))) == len(set(spans)) == len(set(hashes))
    )
