"""Signature trees above the tile level, used to prune the set comparisons in large pools.

Each pool is sorted by label and size and split into chunks, which form the leaves of its tree. As
within a tile, each node stores the OR of its sets' token bitmaps and their size range. The tree is
self-joined one level at a time, and a node pair is pruned if its overlap upper bound is too low or
all of its sets are already connected. Only the remaining chunk pairs become tiles, so no set is
replicated until after pruning.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.llm.exchange import flatten_list_columns, store
from stayweave.llm.words import hash_pairs, positions_within_runs
from stayweave.operators.joins import lookup_join
from stayweave.operators.ordering import ChunkedOrder

# Matches the bitmap width of Spark's built-in bitmap aggregates.
_SIGNATURE_BITS = 32_768
_FAN_OUT = 16


def set_weight() -> Column:
    """Return a set's weight toward chunk capacity. A large set counts as several."""
    return F.greatest(F.lit(1), F.expr("size DIV 1024"))


def plan_tiles(
    pooled_df: DataFrame,
    get_tokens: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    sets_per_chunk: int,
    pairs_per_chunk: int,
) -> tuple[DataFrame, bool]:
    """Return the members (`set_id`, `label`) of each `tile`, and whether the tiles are complete.

    `pooled_df` holds the sets in each `pool` with their `size` and `label`. The smaller set of any
    similar pair must be flagged as `core`. Given set ids, `get_tokens` returns the `tokens` they
    share with other sets, and as `weights` the number of shingles each token represents.

    Complete tiles cover every similar pair with different labels. If that would take more than
    about `pairs_per_chunk` tiles per chunk, a random sample of that size is returned instead.
    """
    load = F.least(set_weight(), F.lit(sets_per_chunk))
    pool_loads_df = pooled_df.groupBy("pool").agg(F.sum(load).alias("load"))
    large_pools_df = store(
        pool_loads_df.where(F.col("load") > 2 * sets_per_chunk).select("pool")
    )
    small_pool_tiles_df = lookup_join(
        pooled_df, large_pools_df, "pool", "anti"
    ).selectExpr("pool AS tile", "set_id", "label")
    if large_pools_df.isEmpty():
        return small_pool_tiles_df, True

    chunked_df = store(
        _assign_chunks(
            lookup_join(pooled_df, large_pools_df, "pool", "semi"), load, sets_per_chunk
        )
    )
    levels = [
        store(
            _build_leaf_nodes(
                chunked_df, get_tokens(chunked_df.select("set_id").distinct())
            )
        )
    ]
    while not levels[-1].where(F.col("node") >= _FAN_OUT).isEmpty():
        levels.append(store(_parents(levels[-1])))

    pairs_df = large_pools_df.selectExpr("pool", "0L AS one", "0L AS other")
    is_complete = True
    for nodes_df in reversed(levels):
        pairs_df = store(_get_candidate_child_pairs(pairs_df, nodes_df, threshold))
        max_pairs = (
            pairs_per_chunk * nodes_df.count() * (1 if nodes_df is levels[0] else 4)
        )
        if (num_pairs := pairs_df.count()) > max_pairs:
            sample_key = F.pmod(F.xxhash64("pool", "one", "other"), F.lit(num_pairs))
            pairs_df = pairs_df.where(sample_key < max_pairs)
            is_complete = False
    pair_nodes = F.explode(F.array_distinct(F.array("one", "other"))).alias("node")
    tile_nodes_df = pairs_df.select(
        "pool", F.xxhash64("pool", "one", "other").alias("tile"), pair_nodes
    )
    large_pool_tiles_df = lookup_join(
        chunked_df, tile_nodes_df, ["pool", "node"]
    ).select(*small_pool_tiles_df.columns)
    return small_pool_tiles_df.union(large_pool_tiles_df), is_complete


def _assign_chunks(
    pooled_df: DataFrame, load: Column, sets_per_chunk: int
) -> DataFrame:
    """Add each set's leaf `node`. Core sets, and labels that fill a chunk, get separate leaves."""
    large_labels_df = pooled_df.groupBy("pool", "label").agg(F.sum(load).alias("load"))
    large_labels_df = large_labels_df.where(F.col("load") >= sets_per_chunk).withColumn(
        "family", F.col("label")
    )
    flagged_df = store(
        lookup_join(pooled_df, large_labels_df.drop("load"), ["pool", "label"], "left")
    )
    ordering = ChunkedOrder(["pool"], ["family", "core", "size", "label", "set_id"])
    node = F.expr(
        f"4 * (before DIV {sets_per_chunk}) + 2 * int(family IS NOT NULL) + int(core)"
    )
    running_totals_df = ordering.add_totals(ordering.cut(flagged_df), before=load)
    return running_totals_df.select(*pooled_df.columns, node.alias("node"))


def _build_leaf_nodes(chunked_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    signatures_df = (
        lookup_join(chunked_df.select("pool", "node", "set_id"), tokens_df, "set_id")
        .groupBy("pool", "node")
        .applyInArrow(
            _compute_signature, "pool long, node long, bitmap binary, hidden long"
        )
    )
    size = F.col("size")
    size_cols = {
        "smallest": size,
        "largest": size,
        "smallest_core": F.when(F.col("core"), size),
    }
    return lookup_join(
        _aggregate_nodes(chunked_df.withColumns(size_cols)),
        signatures_df,
        ["pool", "node"],
    )


def _compute_signature(chunk: pa.Table) -> pa.Table:
    """Compute the OR of the sets' bitmaps and `hidden`, the most bit collisions within any set."""
    tokens, weights = flatten_list_columns(chunk, "tokens", "weights")
    bits = (
        np.repeat(tokens, weights) + positions_within_runs(weights)
    ) % _SIGNATURE_BITS
    _, set_indices = np.unique(chunk["set_id"].to_numpy(), return_inverse=True)
    bit_set_indices = np.repeat(
        np.repeat(set_indices, chunk["tokens"].combine_chunks().value_lengths()),
        weights,
    )
    _, first_occurrences = np.unique(
        hash_pairs(bit_set_indices, bits), return_index=True
    )
    max_collisions = np.bincount(np.delete(bit_set_indices, first_occurrences)).max(
        initial=0
    )
    bitmap = np.packbits(np.bincount(bits, minlength=_SIGNATURE_BITS) > 0).tobytes()
    group_keys = {name: chunk[name][:1] for name in ("pool", "node")}
    return pa.table({**group_keys, "bitmap": [bitmap], "hidden": [max_collisions]})


def _aggregate_nodes(members_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each node's size range, and its `label` if all members share the same one."""
    is_uniform = (F.count("label") == F.count("*")) & (F.min("label") == F.max("label"))
    return members_df.groupBy("pool", "node").agg(
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
        F.min("smallest_core").alias("smallest_core"),
        F.when(is_uniform, F.min("label")).alias("label"),
        *extra_aggs,
    )


def _parents(nodes_df: DataFrame) -> DataFrame:
    signature_aggs = F.bitmap_or_agg("bitmap").alias("bitmap"), F.max("hidden").alias(
        "hidden"
    )
    return _aggregate_nodes(
        nodes_df.withColumn("node", F.expr(f"node DIV {_FAN_OUT}")), *signature_aggs
    )


def _get_candidate_child_pairs(
    pairs_df: DataFrame, children_df: DataFrame, threshold: Fraction
) -> DataFrame:
    @F.arrow_udf("long")
    def count_common_bits(left_bitmaps: pa.Array, right_bitmaps: pa.Array) -> pa.Array:
        int_bitmaps = (
            map(int.from_bytes, bitmaps.to_pylist())
            for bitmaps in (left_bitmaps, right_bitmaps)
        )
        return pa.array(
            [(left & right).bit_count() for left, right in zip(*int_bitmaps)],
            pa.int64(),
        )

    for parent_col, child_col in (("one", "a"), ("other", "b")):
        keyed_children_df = children_df.selectExpr(
            "pool", f"node DIV {_FAN_OUT} {parent_col}", f"struct(*) {child_col}"
        )
        pairs_df = lookup_join(pairs_df, keyed_children_df, ["pool", parent_col])
    signature_bound = count_common_bits("a.bitmap", "b.bitmap") + F.least(
        "a.hidden", "b.hidden"
    )
    max_overlap = F.least(signature_bound, "a.largest", "b.largest")
    min_union = (
        F.greatest("a.smallest", max_overlap)
        + F.greatest("b.smallest", max_overlap)
        - max_overlap
    )
    return (
        pairs_df.where("a.node <= b.node AND (a.label = b.label) IS NOT TRUE")
        .where("a.smallest_core <= b.largest OR b.smallest_core <= a.largest")
        .where(max_overlap * threshold.denominator >= min_union * threshold.numerator)
        .selectExpr("pool", "a.node AS one", "b.node AS other")
    )
