"""Detect benchmark items in documents with size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near zero even if the document
contains the whole item. Only items are therefore sketched, using their smallest shingle hashes,
and each document probes the sketches with its own shingles. The fraction of a sketch that matches
estimates containment regardless of document length.

Items are partitioned by size, in powers of two. A partition's sketches are longer than the number
of shingles that a match may lack, so there are no false negatives. A document probes only the
partitions whose items it is large enough to contain. Items shorter than a shingle have one
partition per length, which a document probes with its word n-grams of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.llm.exchange import (
    broadcast_if_small,
    limit_arrow_batch_size,
    to_list_array,
    store,
)
from stayweave.llm.words import (
    NO_PUNCTUATION,
    TokenizedTexts,
    row_key,
    split_words,
    iter_text_blocks,
    to_utf8,
)
from stayweave.operators.joins import lookup_join

# Size of the broadcast filter, at one byte per slot. A higher load factor only affects runtime.
_FILTER_SLOTS = 1 << 23
_UNSKETCHED = 127


def find_contamination(
    documents: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Match each document to the benchmark `items` (`item_id`, `text`) that it contains.

    A document matches if at least `threshold` of an item's distinct `width`-word shingles appear
    anywhere in its text. ASCII case and punctuation are ignored. Returns `doc_id`, `row_key`,
    `item_id`, the exact number of `shared` shingles, and their fraction of the item as
    `containment`.

    An item with fewer than `width` words matches wherever those words appear consecutively, so
    exclude items that are common phrases. Null texts and texts without words match nothing. Long
    texts are searched in full and need about 20 times their size in task memory. Duplicate rows
    produce one pair, null ids are kept, empty input produces no pairs, and other columns are
    ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    limit_arrow_batch_size(documents.sparkSession)
    item_sets = store(_sketch_items(items, width, threshold))
    slots = documents.sparkSession.sparkContext.broadcast(
        _build_shingle_filter(item_sets)
    )
    short_lengths = (
        item_sets.select("words").where(F.col("words") < width).distinct().collect()
    )
    candidate_docs = store(
        documents.select(
            "doc_id", row_key().alias("row_key"), to_utf8("text").alias("text")
        )
        .mapInArrow(
            partial(
                _prefilter_shingles,
                slots,
                width,
                [row.words for row in short_lengths],
                threshold,
            ),
            f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, row_key long, "
            "found array<long>, probes array<long>",
        )
        .distinct()
    )
    probes = candidate_docs.select(
        "row_key", F.size("found").alias("n_found"), F.explode("probes").alias("value")
    )
    sketch_hash = F.explode(F.slice("shingles", 1, F.col("sketch_size")))
    sketches = item_sets.select(
        "item_key", "needed", "needed_in_sketch", sketch_hash.alias("value")
    )
    candidate_pairs = (
        lookup_join(probes, sketches, "value")
        .where("n_found >= needed")
        .groupBy("row_key", "item_key", "needed_in_sketch")
        .count()
        .where("count >= needed_in_sketch")
        .select("row_key", "item_key")
    )
    n_shared = F.size(F.array_intersect("found", "shingles"))
    return (
        lookup_join(
            lookup_join(candidate_pairs, candidate_docs, "row_key"),
            item_sets,
            "item_key",
        )
        .withColumn("shared", n_shared)
        .where("shared >= needed")
        .withColumn("containment", F.col("shared") / F.size("shingles"))
        .select("doc_id", "row_key", "item_id", "shared", "containment")
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of `documents`, unchanged, in which `find_contamination` finds no item.

    Each row is evaluated only on its full text, so duplicate rows are kept or dropped together.
    Null and empty texts are kept, as are all rows if there are no items. All columns pass through,
    regardless of name.
    """
    contaminated_keys = store(
        find_contamination(documents, items, **options).select("row_key").distinct()
    )
    keyed_rows = documents.select(
        F.struct("*").alias("row"), row_key().alias("row_key")
    )
    return keyed_rows.join(
        broadcast_if_small(contaminated_keys), "row_key", "anti"
    ).select("row.*")


def add_long_line_items(items: DataFrame, min_words: int = 13) -> DataFrame:
    """Return `items` plus each of their lines with at least `min_words` words, under the same id.

    Such a line, often the question without its answer, is contamination on its own. It may also be
    all that remains of an item after line deduplication.
    """
    lines = items.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    return items.select(*lines.columns).union(
        lines.where(F.size(split_words("text")) >= min_words)
    )


def _sketch_items(items: DataFrame, width: int, threshold: float) -> DataFrame:
    """Compute each item's word count, sorted `shingles`, size `partition` and sketch parameters."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches):
            tokenized = TokenizedTexts(batch["text"], NO_PUNCTUATION)
            with_counts = batch.drop_columns("text").append_column(
                "words", pa.array(tokenized.counts)
            )
            yield with_counts.append_column(
                "shingles", to_list_array(*tokenized.shingle_sets(width))
            )

    def min_overlap(count: Column) -> Column:
        return F.ceil(count * F.lit(threshold).cast("decimal(10, 9)")).cast("int")

    size = F.size("shingles")
    size_bound = F.expr("shiftleft(1, partition)")
    id_type = items.schema["item_id"].dataType.simpleString()
    return (
        items.select("item_id", to_utf8("text").alias("text"))
        .distinct()
        .withColumn("item_key", F.xxhash64("item_id", "text"))
        .mapInArrow(
            compute_shingles,
            f"item_id {id_type}, item_key long, words long, shingles array<long>",
        )
        .where(size > 0)
        .withColumn("partition", F.length(F.bin(size)))
        .withColumn("needed", min_overlap(size))
        .withColumn(
            "sketch_size", F.least(size, size_bound - min_overlap(size_bound) + 1)
        )
        .withColumn("needed_in_sketch", F.col("sketch_size") - size + F.col("needed"))
    )


def _build_shingle_filter(item_sets: DataFrame) -> np.ndarray:
    """Map each slot to the lowest partition sketching it, `_UNSKETCHED` if none, or 0 if empty."""
    slot_value = F.when(
        F.col("pos") < F.col("sketch_size"), F.col("partition")
    ).otherwise(_UNSKETCHED)
    occupied_slots = (
        item_sets.select("partition", "sketch_size", F.posexplode("shingles"))
        .groupBy(F.col("col").bitwiseAND(_FILTER_SLOTS - 1).cast("int").alias("slot"))
        .agg(F.min(slot_value).cast("byte").alias("mark"))
        .toArrow()
    )
    slots = np.zeros(_FILTER_SLOTS, np.int8)
    slots[occupied_slots["slot"].to_numpy()] = occupied_slots["mark"].to_numpy()
    return slots


def _prefilter_shingles(
    slots: Broadcast,
    width: int,
    narrower: list[int],
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each document's filter hits as `found`, and those in eligible sketches as `probes`."""
    for batch in iter_text_blocks(batches):
        shingles, sizes = TokenizedTexts(batch["text"], NO_PUNCTUATION).shingle_sets(
            width, narrower
        )
        slot_values = slots.value[shingles & (_FILTER_SLOTS - 1)]
        hits = np.flatnonzero(slot_values)
        row_idx = np.searchsorted(np.cumsum(sizes), hits, side="right")
        n_found = np.bincount(row_idx, minlength=len(sizes))
        _, max_partition = np.frexp(np.ceil(n_found / threshold))
        is_probe = slot_values[hits] <= max_partition[row_idx]
        n_probes = np.bincount(row_idx[is_probe], minlength=len(sizes))
        yield (
            batch.drop_columns("text")
            .append_column("found", to_list_array(shingles[hits], n_found))
            .append_column("probes", to_list_array(shingles[hits[is_probe]], n_probes))
            .filter(n_probes > 0)
        )
