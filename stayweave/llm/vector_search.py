"""Exact top-k search over vector-approximation files (VA-files).

The index stores the exact vectors and blocks of their quantized cells, one byte per dimension.

1. The scan cogroups query groups with stripes of those blocks, without shuffling the exact indexed
   vectors. The cells give a lower and an upper bound on each distance.
2. Each query's k-th smallest upper bound across all stripes prunes it to a few candidates.
3. The candidates' exact vectors are fetched in lower-bound order, in batches of increasing size,
   until the next bound cannot beat the k-th result.

The distance is the negated inner product. Both query and indexed vectors are deduplicated by a
64-bit hash, so each distinct vector is searched once regardless of how many ids share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from stayweave.llm.exchange import broadcast_if_small, flatten_list_columns, store
from stayweave.llm.vectors import is_finite_vector
from stayweave.llm.words import find_run_starts
from stayweave.operators.joins import lookup_join

_QUERY_BATCH_SIZE = 128
_BATCH_GROWTH_FACTOR = 4
# Widens the bounds by more than the worst-case rounding error of an inner product.
_ROUNDING_TOLERANCE = 1e-12
_DISTANCE_SORT_KEYS = ("distance", "exact")
_BLOCKS_SCHEMA = (
    "width int, block long, keys binary, ids binary, cells binary, edges binary"
)
_CANDIDATES_SCHEMA = pa.schema(
    dict.fromkeys(("query", "key", "first_id"), pa.int64())
    | dict.fromkeys(("lower", "upper"), pa.float64())
)


@dataclass(frozen=True)
class VectorApproximationIndex:
    """Materialized tables over the distinct vectors, each identified by a hash `key`.

    - `vectors`: each `embedding`, its dimensionality (`width`) and its smallest id (`first_id`).
    - `ids`: the mapping from each `vec_id` to its key.
    - `cells`: the quantized vectors, split into `blocks` blocks per width.
    """

    vectors: DataFrame
    ids: DataFrame
    cells: DataFrame
    blocks: int

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        skip_own_row: bool = True,
        group_queries: int = 16_384,
        stripe_blocks: int = 32,
    ) -> DataFrame:
        """Find the top `k` vectors by inner product for each of `queries` (`vec_id`, `embedding`).

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties go to the smaller id, and
        fewer than `k` rows are returned if there are not enough vectors. `skip_own_row` excludes
        the row that matches both the query's id and its vector. For integer vectors the score is an
        exact long; on overflow it is null and the row is ranked as a double. Invalid queries (see
        `build_index`) return no rows, and different vectors that share a query id are ranked
        separately.
        """
        query_vectors, query_ids = _deduplicate_vectors(queries)
        search_k = k + skip_own_row
        candidates = self.candidates(
            query_vectors, search_k, group_queries, stripe_blocks
        )
        nearest = self._refine(store(candidates), query_vectors, search_k)
        ids_by_key = _top_k_per_group(self.ids, search_k, ["key"], "vec_id").drop(
            "rank"
        )
        neighbors = _top_k_per_group(
            lookup_join(nearest, ids_by_key, "key"),
            search_k,
            ["query"],
            *_DISTANCE_SORT_KEYS,
            "vec_id",
        )
        matches = lookup_join(
            query_ids.toDF("query_id", "query"), neighbors.drop("rank"), "query"
        )
        if skip_own_row:
            matches = matches.where("vec_id != query_id OR key != query")
        ranked = _top_k_per_group(
            matches, k, ["query_id", "query"], *_DISTANCE_SORT_KEYS, "vec_id"
        )
        return ranked.select(
            "query_id", "rank", "vec_id", (0 - F.col("exact")).alias("score")
        )

    def candidates(
        self, query_vectors: DataFrame, k: int, group_queries: int, stripe_blocks: int
    ) -> DataFrame:
        """Return the candidates that survive pruning per `query`, ranked by `lower` in `turn`."""
        num_queries = query_vectors.count()
        num_stripes = -(-self.blocks // stripe_blocks)
        cores_per_stripe = (
            query_vectors.sparkSession.sparkContext.defaultParallelism // num_stripes
        )
        num_groups = max(
            num_queries // group_queries + 1,
            min(2 * cores_per_stripe, num_queries // _QUERY_BATCH_SIZE),
        )
        queries = query_vectors.withColumn(
            "group", F.pmod("key", F.lit(num_groups)).cast("int")
        )
        cells = self.cells.withColumn(
            "stripe", (F.col("block") % num_stripes).cast("int")
        )
        max_partitions = int(
            query_vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = min(num_groups * num_stripes, max_partitions)
        partition_cols = ["width", "group", "stripe"]
        queries, cells = (
            df.withColumn(name, _explode_range(num_replicas))
            .repartition(num_partitions, *partition_cols)
            .groupBy(*partition_cols)
            for df, name, num_replicas in [
                (queries, "stripe", num_stripes),
                (cells, "group", num_groups),
            ]
        )
        candidate_bounds = queries.cogroup(cells).applyInArrow(
            lambda group, stripe: _scan_stripe(k, group, stripe),
            from_arrow_schema(_CANDIDATES_SCHEMA),
        )
        query_window = Window.partitionBy("query")
        upper_bound_window = query_window.orderBy("upper", "first_id").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        kth_upper_bound = F.nth_value(F.struct("upper", "first_id"), k).over(
            upper_bound_window
        )
        return (
            _filter_within_limit(candidate_bounds.withColumn("limit", kth_upper_bound))
            .withColumn(
                "turn", F.row_number().over(query_window.orderBy("lower", "first_id"))
            )
            .drop("upper")
        )

    def fetch(self, candidates: DataFrame, query_vectors: DataFrame) -> DataFrame:
        """Read the candidates' vectors and compute their `exact` distance, also as a double."""
        keys = broadcast_if_small(store(candidates.select("key").distinct()))
        vectors = self.vectors.select("key", "embedding").join(keys, "key", "semi")
        queries = query_vectors.selectExpr("key AS query", "embedding AS asked")
        pairs = lookup_join(lookup_join(candidates, vectors, "key"), queries, "query")
        exact_distance = _distance(
            "long"
            if _has_integer_elements(query_vectors) and _has_integer_elements(vectors)
            else "double"
        )
        return (
            pairs.withColumn("exact", exact_distance)
            .withColumn(
                "distance",
                F.coalesce(F.col("exact").cast("double"), _distance("double")),
            )
            .select("query", "key", "first_id", *_DISTANCE_SORT_KEYS)
        )

    def _refine(
        self, pending: DataFrame, query_vectors: DataFrame, k: int
    ) -> DataFrame:
        """Return each query's `k` nearest vectors, fetching the pending candidates in batches."""
        nearest, batch_end = None, k
        while nearest is None or not pending.isEmpty():
            scored = self.fetch(
                pending.where(F.col("turn") <= batch_end), query_vectors
            )
            scored = scored if nearest is None else scored.union(nearest.drop("rank"))
            nearest = store(
                _top_k_per_group(scored, k, ["query"], *_DISTANCE_SORT_KEYS, "first_id")
            )
            kth_distances = nearest.where(F.col("rank") == k).select(
                "query", F.struct("distance", "first_id").alias("limit")
            )
            remaining = lookup_join(
                pending.where(F.col("turn") > batch_end), kth_distances, "query"
            )
            pending = store(_filter_within_limit(remaining))
            batch_end = batch_end * _BATCH_GROWTH_FACTOR
        return nearest.drop("rank")


def build_index(
    vectors: DataFrame, bits: int = 8, block_rows: int = 16_384
) -> VectorApproximationIndex:
    """Build an index over `vectors` (`vec_id`, `embedding`), quantized to `bits` per dimension.

    A row is invalid and skipped if its id or vector is null, or if the vector contains a null or
    non-finite value. Only vectors of equal length are compared, so empty vectors all score 0
    against each other. Identical rows are deduplicated, extra columns are ignored, and empty input
    gives an index that returns no results.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8")
    distinct_vectors, ids = _deduplicate_vectors(vectors)
    num_blocks = distinct_vectors.count() // block_rows + 1
    by_block = distinct_vectors.withColumn(
        "block", F.pmod("key", F.lit(num_blocks))
    ).groupBy("width", "block")
    cells = by_block.applyInArrow(
        lambda block: _quantize_block(block, 1 << bits), _BLOCKS_SCHEMA
    )
    return VectorApproximationIndex(distinct_vectors, ids, store(cells), num_blocks)


def _has_integer_elements(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def _deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an index's `vectors` and `ids` tables, built from the valid rows of `df`."""
    embedding = F.col("embedding").cast(
        "array<long>" if _has_integer_elements(df) else "array<double>"
    )
    valid_rows = df.select(
        F.col("vec_id").cast("long"), embedding.alias("embedding")
    ).where(F.col("vec_id").isNotNull() & is_finite_vector("embedding"))
    keyed_rows = store(valid_rows.withColumn("key", F.xxhash64("embedding")))
    distinct_vectors = keyed_rows.groupBy("key", "embedding").agg(
        F.min("vec_id").alias("first_id")
    )
    ids = keyed_rows.select("vec_id", "key").distinct()
    return store(distinct_vectors.withColumn("width", F.size("embedding"))), ids


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _top_k_per_group(
    df: DataFrame, k: int, partition_cols: list[str], *order_cols: str
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def _filter_within_limit(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose (lower bound, id) is at most the (distance, id) in `limit`, if set."""
    limit = F.col("limit").cast("struct<lower: double, first_id: long>")
    return candidates.where(
        limit.isNull() | (F.struct("lower", "first_id") <= limit)
    ).drop("limit")


def _distance(element_type: str) -> Column:
    vectors = (
        F.col(name).cast(f"array<{element_type}>") for name in ("asked", "embedding")
    )
    products = F.zip_with(*vectors, lambda x, y: F.try_multiply(x, y))
    return F.aggregate(
        products, F.lit(0).cast(element_type), lambda acc, x: F.try_subtract(acc, x)
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    width = table["width"][0].as_py()
    return (
        flatten_list_columns(table, "embedding")[0]
        .astype(float)
        .reshape(len(table), width)
    )


def _quantize_block(block: pa.Table, num_cells: int) -> pa.Table:
    """Quantize each dimension into equal-frequency cells, with their min and max as `edges`."""
    vectors = _to_matrix(block)
    cells = np.zeros(vectors.shape, np.uint8)
    edges = np.zeros((2, vectors.shape[1], num_cells))
    for dimension, values in enumerate(vectors.T):
        sorted_values = np.sort(values)
        lows = np.unique(
            sorted_values[np.arange(num_cells) * len(sorted_values) // num_cells]
        )
        highs = np.append(
            sorted_values[np.searchsorted(sorted_values, lows[1:]) - 1],
            sorted_values[-1],
        )
        cells[:, dimension] = np.searchsorted(lows[1:], values, "right")
        edges[:, dimension, : len(lows)] = lows, highs
    arrays = {
        "keys": block["key"],
        "ids": block["first_id"],
        "cells": cells,
        "edges": edges,
    }
    serialized = {name: [np.asarray(array).tobytes()] for name, array in arrays.items()}
    return pa.table(
        {"width": block["width"][:1], "block": block["block"][:1], **serialized}
    )


def _scan_stripe(k: int, queries: pa.Table, stripe: pa.Table) -> pa.Table:
    candidates = _CANDIDATES_SCHEMA.empty_table()
    for block_idx in range(len(stripe) if len(queries) else 0):
        (block,) = stripe.slice(block_idx, 1).to_pylist()
        candidates = _prune_candidates(
            pa.concat_tables([candidates, *_find_block_candidates(k, queries, block)]),
            k,
        )
    return candidates


def _find_block_candidates(
    k: int, queries: pa.Table, block: dict
) -> Iterator[pa.Table]:
    """Yield the candidates that survive pruning by the distance bounds within a single block."""
    keys, ids = (np.frombuffer(block[name], np.int64) for name in ("keys", "ids"))
    width = block["width"]
    cells = np.frombuffer(block["cells"], np.uint8).reshape(len(keys), width)
    edges = np.frombuffer(block["edges"]).reshape(2, width, -1 if width else 0)
    low, high = edges[:, np.arange(width), cells]
    centre = (low + high) / 2
    radius = (high - low) / 2 + _ROUNDING_TOLERANCE * (abs(low) + abs(high))
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries.slice(offset, _QUERY_BATCH_SIZE)
        query_matrix = _to_matrix(query_batch)
        approx_distance = -query_matrix @ centre.T
        max_error = abs(query_matrix) @ radius.T
        lower = approx_distance - max_error
        upper = approx_distance + max_error
        kth_idx = min(k, len(keys)) - 1
        query_idx, vector_idx = np.nonzero(
            lower <= np.partition(upper, kth_idx)[:, kth_idx, None]
        )
        bounds = lower[query_idx, vector_idx], upper[query_idx, vector_idx]
        yield pa.table(
            [
                query_batch["key"].take(query_idx),
                keys[vector_idx],
                ids[vector_idx],
                *bounds,
            ],
            _CANDIDATES_SCHEMA,
        )


def _prune_candidates(candidates: pa.Table, k: int) -> pa.Table:
    """Drop candidates guaranteed to rank below `k` others for their query, breaking ties by id."""
    sorted_candidates = candidates.sort_by(
        [(name, "ascending") for name in ("query", "upper", "first_id")]
    )
    query_keys, _, ids, lower, upper = (
        column.to_numpy() for column in sorted_candidates.columns
    )
    group_starts = find_run_starts(query_keys)
    group_sizes = np.diff(group_starts, append=len(query_keys))
    kth_idx = np.repeat(group_starts + np.minimum(group_sizes, k) - 1, group_sizes)
    return sorted_candidates.filter(
        (lower < upper[kth_idx]) | ((lower == upper[kth_idx]) & (ids <= ids[kth_idx]))
    )
