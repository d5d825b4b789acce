"""Near-duplicate grouping by SimHash, using the pigeonring filter for exact Hamming search.

1. Each text is reduced to a 64-bit fingerprint, so no text is shuffled. Identical fingerprints are
   deduplicated.
2. The bucket key consists of the matching segments that a chain must start with. The key uses more
   segments as the number of fingerprints grows, which keeps buckets small.
3. Within a bucket, a pair must satisfy every threshold of the chain before its Hamming distance is
   computed. A bucket emits one edge per connected member rather than all matching pairs.
4. The members of an oversized bucket differ only in some bits. Those bits form a new ring that
   splits the bucket in the same way, repeating until no bucket is oversized.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.llm.exchange import broadcast_if_small, limit_arrow_batch_size, store
from stayweave.llm.groups import (
    deduplicate_by_component,
    map_whole_groups,
    merge_linked,
)
from stayweave.llm.pigeonring import BucketSearch, SegmentRing
from stayweave.llm.words import chain, row_key, to_utf8
from stayweave.operators.joins import lookup_join

# Matches the seed that Spark's built-in xxhash64 uses to hash a string.
_SEED = 42
_WHITE_SPACE = re.compile(rb"\s")
_STRETCH_BYTES = 1 << 20
_USUAL_BUCKET = 64
_ALL_BITS = -1
_MEMBERS = "bucket long, bits long, start byte, fingerprint long"


@dataclass(frozen=True)
class _SegmentScheme:
    """A bucketing scheme: rings have `segments` segments, of which bucket members share `equal`."""

    distance: int
    segments: int
    equal: int

    def ring(self, bits: int) -> SegmentRing:
        return SegmentRing(int(bits), self.segments, self.distance)


def fingerprint(text: Column | str, width: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text's `width`-word shingles, after ASCII lowercasing.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates.
    A text with fewer than `width` words is a single shingle, and a null text or one with no words
    hashes to zero. Long texts are not truncated and are tokenized in 1 MB chunks.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(doc_text, width) for doc_text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash(to_utf8(text))


def group_near_copies(
    documents: DataFrame,
    max_distance: int = 4,
    width: int = 4,
    bucket_limit: int = 32_768,
) -> DataFrame:
    """Return the `doc_id`, `row_key`, `fingerprint` and `component_id` of each row.

    Rows are linked if their fingerprints differ in at most `max_distance` bits, and `component_id`
    is the smallest id in the connected component. `bucket_limit` does not affect the result.

    Null texts and texts with no words have fingerprint zero and are linked as usual. A row with a
    null id is never linked and has a null component. Duplicate rows are grouped like any other
    match, and rows that share an id are each compared on their own text. Other columns are ignored.
    Empty input produces empty output.
    """
    fingerprints = store(fingerprint_documents(documents, width))
    return group_fingerprints(fingerprints, max_distance, bucket_limit)


def fingerprint_documents(documents: DataFrame, width: int = 4) -> DataFrame:
    """Return `doc_id`, `row_key` and `fingerprint`, the 24 bytes per row that grouping needs."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row_key"),
        fingerprint("text", width).alias("fingerprint"),
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, bucket_limit: int = 32_768
) -> DataFrame:
    """Group the saved output of `fingerprint_documents` or `group_near_copies` into components.

    Behaves like `group_near_copies`, but lets a corpus be extended or regrouped at another distance
    without rereading existing texts. All fingerprints must use the same shingle width. Existing
    component ids are ignored.
    """
    limit_arrow_batch_size(fingerprints.sparkSession)
    rows = fingerprints.select("doc_id", "row_key", "fingerprint")
    rows_with_id = rows.where("doc_id IS NOT NULL")
    distinct = store(
        rows_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    merged = merge_linked(link_fingerprints(distinct, max_distance, bucket_limit))
    labeled = lookup_join(distinct, merged, {"fingerprint": "label"}, "left")
    labeled = labeled.withColumn("merged", F.coalesce("merged", "fingerprint"))
    min_ids = labeled.groupBy("merged").agg(F.min("first").alias("component_id"))
    components = lookup_join(labeled, min_ids, "merged").select(
        "fingerprint", "component_id"
    )
    return lookup_join(rows, components, "fingerprint", "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    )


def drop_near_copies(documents: DataFrame, **options: int) -> DataFrame:
    """Drop near duplicates, keeping each group's smallest-id row and all null-id rows unchanged.

    If several rows have that id and the same text, an arbitrary one is kept. Null and empty texts
    form one group. Empty input produces empty output.
    """
    return deduplicate_by_component(documents, group_near_copies(documents, **options))


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int = 4, bucket_limit: int = 32_768
) -> DataFrame:
    """Return (`source`, `target`) edges spanning the components at Hamming distance `max_distance`.

    `distinct_fingerprints` must be materialized and unique on `fingerprint`. No task receives a
    bucket of more than `bucket_limit` fingerprints, unless they differ in too few bits to be split.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be from 0 to 8")
    scheme = _choose_initial_scheme(distinct_fingerprints.count(), max_distance)
    pending = distinct_fingerprints.selectExpr(
        "0L AS bucket", f"{_ALL_BITS}L AS bits", "fingerprint"
    )
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("bits")
    )
    edge_dfs = []
    while True:
        members = pending.mapInArrow(partial(_assign_buckets, scheme), _MEMBERS)
        oversized = store(
            members.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits)
            .where(F.col("size") > max(bucket_limit, 2**max_distance))
            .drop("size")
        )
        is_last_round = oversized.isEmpty()
        oversized = broadcast_if_small(oversized)
        within_limit = lookup_join(members, oversized, "bucket", "anti")
        search = partial(_search_buckets, scheme)
        edge_dfs.append(
            map_whole_groups(within_limit, "bucket", search, "source long, target long")
        )
        if is_last_round:
            return reduce(lambda acc, df: acc.union(df), edge_dfs).distinct()
        pending = store(
            lookup_join(members.select("bucket", "fingerprint"), oversized, "bucket")
        )
        scheme = _SegmentScheme(max_distance, segments=max_distance + 1, equal=1)


def _compute_simhash(text: bytes, width: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_chunks(text, width):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _iter_shingle_chunks(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    words, start, is_short = [], 0, True
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _STRETCH_BYTES)
        end = separator.end() if separator else len(text)
        words += text[start:end].lower().split()
        if len(words) >= width:
            yield map(b" ".join, zip(*(words[shift:] for shift in range(width))))
            words, is_short = words[len(words) - width + 1 :], False
        start = end
    if is_short and words:
        yield iter([b" ".join(words)])


def _choose_initial_scheme(num_fingerprints: int, max_distance: int) -> _SegmentScheme:
    """Choose the shortest keys that meet the target bucket size, assuming uniform fingerprints."""
    segments = 2 * max_distance + 1
    key_bits = (num_fingerprints // _USUAL_BUCKET).bit_length()
    key_segments = -(-key_bits * segments // 64)
    return _SegmentScheme(
        max_distance, segments, min(max(key_segments, 2), max_distance + 1)
    )


def _assign_buckets(
    split: _SegmentScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each fingerprint to one new bucket per key of the ring over its `bits` mask."""
    for batch in batches:
        buckets, ring_masks, fingerprints = (
            batch[n].to_numpy() for n in ("bucket", "bits", "fingerprint")
        )
        for bits in np.unique(ring_masks):
            parent_buckets = buckets[ring_masks == bits]
            ring_fingerprints = fingerprints[ring_masks == bits]
            for key_index, (start, mask) in enumerate(
                split.ring(bits).keys(split.equal), 1
            ):
                key_bits = ring_fingerprints & np.uint64(mask).view(np.int64)
                yield pa.record_batch(
                    {
                        "bucket": chain(
                            chain(parent_buckets, np.int64(key_index)), key_bits
                        ),
                        "bits": np.full(len(ring_fingerprints), bits),
                        "start": np.full(len(ring_fingerprints), start, np.int8),
                        "fingerprint": ring_fingerprints,
                    }
                )


def _search_buckets(split: _SegmentScheme, members: pa.Table) -> pa.Table:
    members = members.sort_by([("bucket", "ascending"), ("fingerprint", "ascending")])
    buckets, ring_masks, starts, fingerprints = (
        column.to_numpy() for column in members.columns
    )
    mask_indices, unique_masks = pd.factorize(ring_masks)
    chains = [
        list(map(split.ring(bits).chains, range(split.segments)))
        for bits in unique_masks
    ]
    chains = np.array(chains, np.uint64)[mask_indices, starts]
    search = BucketSearch(buckets, fingerprints.view(np.uint64), chains, split.distance)
    roots = fingerprints[search.leaders()]
    return pa.table({"source": fingerprints, "target": roots}).filter(
        fingerprints != roots
    )
