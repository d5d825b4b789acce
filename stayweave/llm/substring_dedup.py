"""Exact substring deduplication using relative Lempel-Ziv parsing.

Each document is split into overlapping blocks and serves as reference text for documents with
larger ids. A distributed index of all blocks finds the ones that contain a long factor of each
document; the rest could only yield short factors. The document is then parsed word by word against
those blocks, so text is never removed on a hash match alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.llm.exchange import (
    broadcast_if_small,
    partition_by_shard,
    flatten_list_columns,
    limit_arrow_batch_size,
    choose_shard_count_for_text,
    store,
)
from stayweave.llm.words import (
    PRESERVE_CASE,
    TokenizedTexts,
    chain,
    find_run_starts,
    split_words,
    iter_text_blocks,
    to_utf8,
)
from stayweave.operators.joins import lookup_join

_FACTOR_TYPE = pa.struct(
    [("start", pa.int32()), ("length", pa.int32()), ("source_id", pa.int64())]
)
_RESULT_SCHEMA = (
    "doc_id long, text binary, n_words long, n_removed long, "
    "factors array<struct<start: int, length: int, source_id: long>>"
)


class Factor(NamedTuple):
    """A span of `length` words at word offset `start` that also occurs in document `source_id`."""

    start: int
    length: int
    source_id: int


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 13, block_words: int = 128
) -> DataFrame:
    """Remove spans of at least `min_words` words that also occur in a document with a smaller id.

    Returns `doc_id`, the remaining `text` with its original whitespace, `n_words`, `n_removed`, and
    the long `factors` that were removed. Factors may overlap, and each references one earlier
    document that contains it. Matching runs on the original input and is sensitive to case and
    punctuation. `block_words` does not affect what is removed.

    The output has one row per input row, so empty input produces empty output. Null text is treated
    as empty. A long text is parsed in full and needs about 20 times its size in task memory.
    Duplicates within a document, or between rows with the same id, are kept. A row with a null id
    is neither modified nor used as a reference. Other columns are ignored.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"), to_utf8("text").alias("text")
    )
    texts_with_id = texts.where("doc_id IS NOT NULL")
    index = texts_with_id.mapInArrow(
        partial(
            _index_windows,
            choose_shard_count_for_text(texts_with_id),
            min_words,
            block_words,
        ),
        "shard int, key array<long>, doc_id array<long>, block array<int>",
    )
    links = index.groupBy("shard").applyInArrow(
        _link_to_first_occurrence, "doc_id long, source_id long, block int"
    )
    links = store(links.distinct())
    blocks = _get_reference_blocks(texts_with_id, links, min_words, block_words)
    references = (
        lookup_join(links, blocks, ["source_id", "block"])
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("source_id", "block", "words")).alias("references")
        )
    )
    parsed = texts.join(references, "doc_id", "left").mapInArrow(
        partial(_remove_passages, min_words), _RESULT_SCHEMA
    )
    return parsed.withColumn("text", F.col("text").cast("string"))


def find_long_factors(
    words: Sequence[bytes],
    references: Sequence[tuple[int, Sequence[bytes]]],
    min_words: int,
) -> list[Factor]:
    """Greedily parse `words` against (source id, words) blocks and return the long factors.

    A greedy factor can consume the start of another long match, so the parser rescans the last
    `min_words` - 1 positions of each factor, whose windows extend past its end.
    """
    occurrences = defaultdict(list)
    for source_id, block in references:
        for offset, window in enumerate(
            zip(*(block[shift:] for shift in range(min_words)))
        ):
            occurrences[window].append((source_id, block, offset))
    first_words = {window[0] for window in occurrences}

    factors, start = [], 0
    while start <= len(words) - min_words:
        longest = None
        if words[start] in first_words:
            for source_id, block, offset in occurrences.get(
                tuple(words[start : start + min_words]), ()
            ):
                length = min_words
                max_length = min(len(block) - offset, len(words) - start)
                while (
                    length < max_length
                    and block[offset + length] == words[start + length]
                ):
                    length += 1
                if longest is None or length > longest.length:
                    longest = Factor(start, length, source_id)
        if longest:
            factors.append(longest)
            start += longest.length - min_words
        start += 1
    return factors


def _index_windows(
    shards: int, width: int, block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each batch's distinct windows by shard, with the first document and block of each.

    Later occurrences in the same batch are resolved locally, so a passage that appears in every
    document adds only one entry per batch. Each local link is shuffled as a pair of entries under
    a synthetic key, which the shard converts back into a link like any other pair.
    """
    for batch in iter_text_blocks(batches):
        batch = batch.sort_by("doc_id")
        keys, row_indices, positions = TokenizedTexts(
            batch["text"], PRESERVE_CASE
        ).windows(width)
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        blocks = (positions // block_words).astype(np.int32)
        first_indices = _first_occurrence_indices(keys)
        duplicate_ids, source_ids, source_blocks = _distinct_links(
            doc_ids, blocks, first_indices
        )
        link_keys = chain(
            chain(duplicate_ids, source_ids), source_blocks.astype(np.int64)
        )
        is_first = first_indices == np.arange(len(keys))
        yield partition_by_shard(
            shards,
            np.concatenate([keys[is_first], link_keys, link_keys]),
            doc_id=np.concatenate([doc_ids[is_first], source_ids, duplicate_ids]),
            block=np.concatenate([blocks[is_first], source_blocks, source_blocks]),
        )


def _link_to_first_occurrence(shard: pa.Table) -> pa.Table:
    keys, doc_ids, blocks = flatten_list_columns(shard, "key", "doc_id", "block")
    order = np.argsort(doc_ids, kind="stable")
    links = _distinct_links(
        doc_ids[order], blocks[order], _first_occurrence_indices(keys[order])
    )
    return pa.table(list(links), ["doc_id", "source_id", "block"])


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each entry's key."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(keys))
    )
    return first_indices


def _distinct_links(
    doc_ids: np.ndarray, blocks: np.ndarray, first_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return distinct (doc id, source id, block) links for entries first seen at a smaller id."""
    duplicates = np.flatnonzero(doc_ids > doc_ids[first_indices])
    links = (
        doc_ids[duplicates],
        doc_ids[first_indices[duplicates]],
        blocks[first_indices[duplicates]],
    )
    order = np.lexsort(links)
    distinct_indices = order[find_run_starts(*(column[order] for column in links))]
    return tuple(column[distinct_indices] for column in links)


def _get_reference_blocks(
    texts: DataFrame, links: DataFrame, width: int, block_words: int
) -> DataFrame:
    """Return each linked block's `words`, extended into the next block to complete its windows."""
    linked_blocks = store(links.select("source_id", "block").distinct())
    source_ids = broadcast_if_small(store(linked_blocks.select("source_id").distinct()))
    sources = texts.toDF("source_id", "text").join(source_ids, "source_id", "semi")
    blocks_by_source = linked_blocks.groupBy("source_id").agg(
        F.collect_list("block").alias("blocks")
    )
    words = F.slice("words", F.col("block") * block_words + 1, block_words + width - 1)
    return store(
        sources.join(blocks_by_source, "source_id")
        .select(
            "source_id",
            "blocks",
            split_words(F.col("text").cast("string")).alias("words"),
        )
        .select("source_id", "words", F.explode("blocks").alias("block"))
        .select(
            "source_id", "block", F.array_join(words, " ").cast("binary").alias("words")
        )
    )


def _remove_passages(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_blocks(batches):
        tokenized = TokenizedTexts(batch["text"], PRESERVE_CASE)
        texts = batch["text"].to_pylist()
        removed_counts = np.zeros(len(texts), np.int64)
        factors: list[list[Factor]] = [[] for _ in texts]
        for row in np.flatnonzero(batch["references"].is_valid().to_numpy(False)):
            blocks = sorted(
                tuple(block.values()) for block in batch["references"][row].as_py()
            )
            references = [(source_id, block.split()) for source_id, _, block in blocks]
            factors[row] = find_long_factors(texts[row].split(), references, min_words)
            offsets = tokenized.starts[
                tokenized.bounds[row] : tokenized.bounds[row + 1]
            ]
            texts[row], removed_counts[row] = _remove_factors(
                texts[row], offsets - tokenized.text_starts[row], factors[row]
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.binary()),
                "n_words": tokenized.counts,
                "n_removed": removed_counts,
                "factors": pa.array(factors, pa.list_(_FACTOR_TYPE)),
            }
        )


def _remove_factors(
    text: bytes, word_offsets: np.ndarray, factors: list[Factor]
) -> tuple[bytes, int]:
    """Remove each factor and its trailing whitespace; return the text and removed word count."""
    offsets = np.append(word_offsets, len(text))
    kept_spans = []
    num_removed = 0
    next_word = 0
    next_byte = 0
    for start, length, _ in factors:
        kept_spans.append(text[next_byte : offsets[start]])
        num_removed += start + length - max(start, next_word)
        next_word = start + length
        next_byte = offsets[next_word]
    return b"".join([*kept_spans, text[next_byte:]]), num_removed
