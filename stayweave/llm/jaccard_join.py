"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Signature trees verify every match. The remaining steps build bounded-size tiles for them that
cover every similar pair, without enumerating the pairs of a large cluster:

1. Deduplicate documents with identical shingles into one set.
2. Apply prefix filtering, with shingles ordered from rare to frequent. Similar sets share a prefix
   shingle, so each such shingle defines a bucket. Shingles that occur in exactly the same sets
   share one bucket.
3. Compare each set with one tile of its neighbours. This connects most of a cluster in linear time.
4. Pool the buckets that still span several clusters, and use a signature tree over each pool to
   find the chunk pairs to compare. If there are too many, compare a subset first, which connects
   most of the sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.llm.exchange import (
    broadcast_if_small,
    partition_by_shard,
    flatten_list_columns,
    limit_arrow_batch_size,
    to_list_array,
    choose_shard_count_for_text,
    store,
)
from stayweave.llm.groups import (
    deduplicate_by_component,
    map_whole_groups,
    merge_linked,
)
from stayweave.llm.pool_trees import set_weight, plan_tiles
from stayweave.llm.signature_tree import SignatureJoin
from stayweave.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    mix64,
    row_key,
    find_run_starts,
    iter_text_blocks,
    to_utf8,
)
from stayweave.operators.joins import lookup_join

# Frequent shingles are detected in a sample and skip the shuffle, where they would be hot keys.
# The join is exact for any shingle order, so these values only affect performance.
_SAMPLE_ONE_IN = 32
_FREQUENT_IN_SAMPLE = 8
_MOST_FREQUENT = 500_000
# Tile budget per chunk in the first pass over mixed buckets. It quadruples with each further pass.
_PAIRS_PER_CHUNK = 8


@dataclass(frozen=True)
class _SimilarityCriteria:
    """The shingle width and Jaccard threshold for a match, and the prefix lengths they imply."""

    width: int
    threshold: Fraction

    def prefix(self, size: Column) -> Column:
        """Return the prefix length within which a set shares a shingle with any similar set."""
        return _prefix_length(size, self.threshold)

    def core(self, size: Column) -> Column:
        """Return the shorter prefix length that suffices for the smaller set of a similar pair."""
        return _prefix_length(size, 2 * self.threshold / (1 + self.threshold))


def group_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5, chunk_sets: int = 256
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `row_key`, `n_shingles` and `component_id`.

    Each document is represented by its set of distinct `width`-word shingles, with ASCII letters
    lowercased. Two documents match if their Jaccard similarity is at least `threshold`, and
    `component_id` is the smallest id in the resulting connected component. `chunk_sets` controls
    the tile size and does not affect the result.

    A text with fewer than `width` words is one shingle. Long texts are compared in full and need
    about 20 times their size in task memory. Null texts and texts without words have no shingles;
    these and rows with a null id never match. Duplicate rows are treated like any other copies,
    and rows that share an id are evaluated on their own texts. Other columns are ignored, and
    empty input produces empty output. Shingles and sets are identified by 64-bit hashes.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    limit_arrow_batch_size(documents.sparkSession)
    rule = _SimilarityCriteria(width, Fraction(str(threshold)).limit_denominator(10**6))
    texts = documents.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row_key"),
        to_utf8("text").alias("text"),
    )
    frequent = documents.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(texts, width)
    )
    doc_metadata = store(
        texts.mapInArrow(
            partial(_compute_set_metadata, rule, frequent),
            "doc_id long, row_key long, set_id long, size long, n_frequent long, ranks array<int>",
        )
    )
    sets = store(
        doc_metadata.where("set_id IS NOT NULL")
        .groupBy("set_id", "size", "n_frequent", "ranks")
        .agg(F.min("row_key").alias("row_key"))
    )
    shared = _find_shared_shingles(texts.where("doc_id IS NOT NULL"), frequent, width)
    members = _get_bucket_members(shared, sets, rule)
    shingles = _get_member_shingles(members, sets, texts, width)
    labels = _connect_neighbours(members, shingles, rule, chunk_sets)
    build_tokens = partial(_build_set_tokens, shared, shingles, frequent)
    budget, is_complete = _PAIRS_PER_CHUNK, False
    while not is_complete:
        pooled = _pool_mixed_buckets(members, labels)
        tiles, is_complete = plan_tiles(
            pooled, build_tokens, rule.threshold, chunk_sets, budget
        )
        labels = _merge_labels(labels, _join_tiles(tiles, shingles, rule))
        budget = 4 * budget
    return _assign_component_ids(doc_metadata, labels)


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Return the row with the smallest id in each cluster and all unmatched rows, unchanged.

    If several rows have that id and the same text, an arbitrary one is kept.
    """
    components = group_near_duplicates(documents, **options).where("n_shingles > 0")
    return deduplicate_by_component(documents, components)


def _prefix_length(
    size: Column | np.ndarray, min_overlap: Fraction
) -> Column | np.ndarray:
    """Compute `size` - ceil(`min_overlap` * `size`) + 1 without rounding errors."""
    scaled_slack = size * (min_overlap.denominator - min_overlap.numerator)
    return (
        scaled_slack - scaled_slack % min_overlap.denominator
    ) / min_overlap.denominator + 1


def _find_frequent_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Return a bounded array of frequent shingles, in ascending sampled document frequency."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches):
            shingles, _ = TokenizedTexts(batch["text"], LOWER_CASE).shingle_sets(width)
            unique_shingles, doc_counts = np.unique(shingles, return_counts=True)
            yield pa.record_batch({"shingle": unique_shingles, "holders": doc_counts})

    sample = texts.where(F.pmod("row_key", F.lit(_SAMPLE_ONE_IN)) == 0).select("text")
    counts = store(
        sample.mapInArrow(count_shingles, "shingle long, holders long")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .where(F.col("holders") >= _FREQUENT_IN_SAMPLE)
    )
    top_shingles = (
        counts.orderBy(F.desc("holders"), "shingle").limit(_MOST_FREQUENT).toArrow()
    )
    return top_shingles["shingle"].to_numpy()[::-1].copy()


def _compute_set_ids(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(mix64(shingles))])
    return mix64(np.diff(prefix_sums[np.concatenate([[0], np.cumsum(sizes)])]))


def _compute_set_metadata(
    rule: _SimilarityCriteria, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each row's set id, set size and the `ranks` of frequent shingles in its prefix."""
    frequent_index = pd.Index(frequent.value)
    for batch in iter_text_blocks(batches):
        shingles, sizes = TokenizedTexts(batch["text"], LOWER_CASE).shingle_sets(
            rule.width
        )
        ranks = frequent_index.get_indexer(shingles)
        hits = np.flatnonzero(ranks >= 0)
        row_idx = np.searchsorted(np.cumsum(sizes), hits, side="right")
        n_frequent = np.bincount(row_idx, minlength=len(sizes))
        n_in_prefix = np.clip(
            rule.prefix(sizes).astype(np.int64) - (sizes - n_frequent), 0, n_frequent
        )
        ranks = ranks[hits][np.lexsort((ranks[hits], row_idx))]
        in_prefix = (
            np.arange(len(ranks))
            < (np.cumsum(n_frequent) - n_frequent + n_in_prefix)[row_idx]
        )
        is_excluded = (sizes == 0) | batch["doc_id"].is_null().to_numpy(False)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "set_id": pa.array(_compute_set_ids(shingles, sizes), mask=is_excluded),
                "size": sizes,
                "n_frequent": n_frequent,
                "ranks": to_list_array(ranks[in_prefix].astype(np.int32), n_in_prefix),
            }
        )


def _partition_shingles(
    shards: int, width: int, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frequent_index = pd.Index(frequent.value)
    for batch in iter_text_blocks(batches):
        shingles, sizes = TokenizedTexts(batch["text"], LOWER_CASE).shingle_sets(width)
        set_ids = _compute_set_ids(shingles, sizes)
        keep_mask = np.repeat(~pd.Index(set_ids).duplicated(), sizes)
        keep_mask &= frequent_index.get_indexer(shingles) < 0
        yield partition_by_shard(
            shards, shingles[keep_mask], set_id=np.repeat(set_ids, sizes)[keep_mask]
        )


def _bucket_shared_shingles(shard: pa.Table) -> pa.Table:
    """Bucket shared shingles by the exact sets that contain them, and count per set and bucket."""
    keys, set_ids = flatten_list_columns(shard, "key", "set_id")
    is_duplicate = pd.Index(keys).duplicated(keep=False)
    keys = keys[is_duplicate]
    set_ids = set_ids[is_duplicate]
    order = np.lexsort((set_ids, keys))
    order = order[find_run_starts(keys[order], set_ids[order])]
    keys, set_ids = keys[order], set_ids[order]
    set_counts = np.diff(find_run_starts(keys), append=len(keys))
    postings = pa.table(
        {
            "set_id": set_ids,
            "bucket": np.repeat(_compute_set_ids(set_ids, set_counts), set_counts),
            "holders": np.repeat(set_counts, set_counts),
        }
    ).filter(np.repeat(set_counts > 1, set_counts))
    shingle_counts = postings.group_by(
        postings.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return shingle_counts.rename_columns({"count_all": "shingles"})


def _find_shared_shingles(
    texts: DataFrame, frequent: Broadcast, width: int
) -> DataFrame:
    sharded = texts.select("text").mapInArrow(
        partial(
            _partition_shingles, choose_shard_count_for_text(texts), width, frequent
        ),
        "shard int, key array<long>, set_id array<long>",
    )
    return store(
        sharded.groupBy("shard")
        .applyInArrow(
            _bucket_shared_shingles,
            "set_id long, bucket long, holders long, shingles long",
        )
        .groupBy("set_id", "bucket", "holders")
        .agg(F.sum("shingles").alias("shingles"))
    )


def _get_bucket_members(
    shared: DataFrame, sets: DataFrame, rule: _SimilarityCriteria
) -> DataFrame:
    """Return bucket members. `leader` is the lowest set id with the bucket in its `core` prefix."""
    size = F.col("size")
    n_rare = F.col("size") - F.col("n_frequent")
    rarest_first = Window.partitionBy("set_id").orderBy("holders", "bucket")
    n_remaining = F.sum("shingles").over(
        rarest_first.rowsBetween(0, Window.unboundedFollowing)
    )
    rare_positions = shared.join(sets.drop("ranks"), "set_id").select(
        "bucket", "set_id", "size", (n_rare - n_remaining).alias("place")
    )
    frequent_positions = sets.select("*", F.posexplode("ranks")).select(
        F.col("col").cast("long"), "set_id", "size", n_rare + F.col("pos")
    )
    prefixes = store(
        rare_positions.union(frequent_positions).where(
            F.col("place") < rule.prefix(size)
        )
    )
    is_core = F.col("place") < rule.core(size)
    buckets = (
        prefixes.groupBy("bucket")
        .agg(
            F.min(F.when(is_core, F.col("set_id"))).alias("leader"),
            F.count("*").alias("count"),
        )
        .where("count > 1 AND leader IS NOT NULL")
    )
    members = lookup_join(prefixes, buckets, "bucket").withColumn("core", is_core)
    return store(members.select("bucket", "set_id", "size", "core", "leader"))


def _get_member_shingles(
    members: DataFrame, sets: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return the sorted `shingles` of each set that belongs to a bucket, serialized as bytes."""

    def serialize_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches):
            shingles, sizes = TokenizedTexts(batch["text"], LOWER_CASE).shingle_sets(
                width
            )
            serialized = [
                shingle_set.tobytes()
                for shingle_set in np.split(shingles, np.cumsum(sizes)[:-1])
            ]
            yield pa.record_batch(
                {"set_id": _compute_set_ids(shingles, sizes), "shingles": serialized}
            )

    member_keys = store(
        sets.join(members.select("set_id").distinct(), "set_id").select("row_key")
    )
    member_texts = texts.join(
        broadcast_if_small(member_keys), "row_key", "semi"
    ).select("text")
    return store(
        member_texts.mapInArrow(
            serialize_shingles, "set_id long, shingles binary"
        ).distinct()
    )


def _build_set_tokens(
    shared: DataFrame, shingles: DataFrame, frequent: Broadcast, sets: DataFrame
) -> DataFrame:
    """Return the weighted tokens that `sets` can share: their buckets and frequent shingles."""

    def extract_frequent_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_index = pd.Index(frequent.value)
        for batch in batches:
            serialized = batch["shingles"].to_pylist()
            ranks = frequent_index.get_indexer(
                np.frombuffer(b"".join(serialized), np.int64)
            )
            row_idx = np.repeat(
                np.arange(len(batch)), [len(blob) // 8 for blob in serialized]
            )
            tokens = ranks[ranks >= 0]
            sizes = np.bincount(row_idx[ranks >= 0], minlength=len(batch))
            arrays = {
                "tokens": to_list_array(tokens, sizes),
                "weights": to_list_array(np.ones_like(tokens), sizes),
            }
            yield pa.record_batch({"set_id": batch["set_id"], **arrays})

    rare_tokens = (
        lookup_join(shared, sets, "set_id", "semi")
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("bucket", "shingles")).alias("own"))
        .selectExpr("set_id", "own.bucket AS tokens", "own.shingles AS weights")
    )
    schema = "set_id long, tokens array<long>, weights array<long>"
    return rare_tokens.union(
        lookup_join(shingles, sets, "set_id", "semi").mapInArrow(
            extract_frequent_tokens, schema
        )
    )


def _connect_neighbours(
    members: DataFrame, shingles: DataFrame, rule: _SimilarityCriteria, chunk_sets: int
) -> DataFrame:
    """Assign each set an initial `label` that is shared only by sets connected to it.

    Each set is assigned to the lowest leader among its buckets, and that leader is replicated to
    every chunk of its followers as a `guest`. Only replicas have negative labels, so every set
    connected to the leader takes its label.
    """
    followers = store(
        members.groupBy("set_id", "size").agg(F.min("leader").alias("leader"))
    )
    n_chunks = F.least(F.ceil(F.sum(set_weight()) / chunk_sets), F.count("*")).cast(
        "int"
    )
    chunk_counts = followers.groupBy("leader").agg(n_chunks.alias("chunks"))
    chunk_id = F.pmod(F.xxhash64("set_id"), "chunks")
    follower_tiles = lookup_join(followers, chunk_counts, "leader").select(
        F.xxhash64("leader", chunk_id.cast("int")).alias("tile"),
        "set_id",
        F.lit(False).alias("guest"),
    )
    leader_replicas = chunk_counts.select(
        "leader", F.expr("explode(sequence(0, chunks - 1)) AS chunk")
    ).select(F.xxhash64("leader", "chunk"), "leader", F.lit(True))
    label = F.expr("shiftrightunsigned(set_id, 1) * IF(guest, -1, 1)")
    tiles = follower_tiles.union(leader_replicas).withColumn("label", label)
    joined = _join_tiles(tiles, shingles, rule)
    return store(
        joined.where("NOT guest").select("set_id", F.col("least").alias("label"))
    )


def _pool_mixed_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of multi-label buckets, pooled by each bucket's most common label."""
    labelled = store(lookup_join(members.drop("leader"), labels, "set_id"))
    pools = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("pool"),
            F.count("*").alias("labels"),
        )
        .where("labels > 1")
    )
    pooled = lookup_join(labelled, pools, "bucket").groupBy(
        "pool", "set_id", "size", "label"
    )
    return store(pooled.agg(F.bool_or("core").alias("core")))


def _merge_labels(labels: DataFrame, joined: DataFrame) -> DataFrame:
    edges = joined.where("label != least").selectExpr(
        "label AS source", "least AS target"
    )
    merged = lookup_join(labels, merge_linked(edges.distinct()), "label", "left")
    return store(merged.select("set_id", F.coalesce("merged", "label").alias("label")))


def _join_tiles(
    tiles: DataFrame, shingles: DataFrame, rule: _SimilarityCriteria
) -> DataFrame:
    """Self-join each `tile` and add `least`, the minimum label each set connects to within it."""

    def cluster_tiles(table: pa.Table) -> pa.Table:
        labels = table["label"].to_pylist()
        sets = [np.frombuffer(blob, np.int64) for blob in table["shingles"].to_pylist()]
        starts = find_run_starts(table["tile"].to_numpy()).tolist()
        min_labels = []
        for start, end in zip(starts, [*starts[1:], len(table)]):
            min_labels += _cluster_sets(
                sets[start:end], labels[start:end], rule.threshold
            )
        result = table.drop_columns(["tile", "shingles"])
        return result.append_column("least", pa.array(min_labels, pa.int64()))

    schema = tiles.drop("tile").withColumn("least", F.col("label")).schema.toNullable()
    return map_whole_groups(
        lookup_join(tiles, shingles, "set_id"), "tile", cluster_tiles, schema
    )


def _cluster_sets(
    sets: list[np.ndarray], labels: list[int], threshold: Fraction
) -> list[int]:
    groups = list(
        map(SignatureJoin(sets, labels, threshold).group_of, range(len(sets)))
    )
    min_label_by_group = {
        group: label for label, group in sorted(zip(labels, groups), reverse=True)
    }
    return [min_label_by_group[group] for group in groups]


def _assign_component_ids(doc_metadata: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = store(
        lookup_join(doc_metadata.drop("ranks"), labels, "set_id", "left").select(
            "doc_id", "row_key", "size", F.coalesce("label", "set_id").alias("name")
        )
    )
    min_doc_ids = labelled.groupBy("name").agg(F.min("doc_id").alias("first"))
    return lookup_join(labelled, min_doc_ids, "name", "left").select(
        "doc_id",
        "row_key",
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "doc_id").alias("component_id"),
    )
