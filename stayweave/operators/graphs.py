"""Graph algorithms over edge DataFrames with integer `source` and `target` id columns."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.operators.joins import lookup_join
from stayweave.workspace import materialize

# Target maximum number of a node's edges in one PageRank salt bucket (`lane`).
_EDGES_PER_LANE = 100_000
_MOST_EDGES_PER_TASK = 5_000_000
_STEPS_PER_BLOCK = 6


def connected_components(members: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Label each `key` with its `component`, identified by its smallest key, and that one's `size`.

    `members` maps each key to a `node`, one row per key; `edges` connect nodes. Each iteration
    contracts every node into its neighbour with the smallest hash. This shrinks the graph by a
    constant factor, so even long paths converge in few iterations.
    """
    leader_mappings = []
    remaining_edges = materialize(
        edges.select("source", "target").where("source != target")
    )
    for seed in itertools.count():
        if remaining_edges.isEmpty():
            break
        leader_mappings.append(_choose_leaders(remaining_edges, seed))
        contracted = _replace_with_leaders(
            _replace_with_leaders(remaining_edges, leader_mappings[-1], "source"),
            leader_mappings[-1],
            "target",
        )
        endpoints = F.least("source", "target"), F.greatest("source", "target")
        remaining_edges = materialize(
            contracted.where("source != target")
            .select(*endpoints)
            .toDF("source", "target")
            .distinct()
        )

    labelled = members.select(key, "node")
    if leader_mappings:
        # Later iterations produce smaller mappings, so compose them in reverse order.
        composed_mapping = leader_mappings.pop()
        for mapping in reversed(leader_mappings):
            composed_mapping = _replace_with_leaders(
                mapping, composed_mapping, "leader"
            )
        labelled = materialize(
            _replace_with_leaders(labelled, composed_mapping, "node")
        )
    components = labelled.groupBy("node").agg(
        F.min(key).alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labelled, components, "node").drop("node")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each `node`'s weighted PageRank `score`, within `tolerance` of its converged value.

    Teleportation and dangling-node scores are both distributed uniformly, so they only scale the
    result. The recurrence therefore needs no global sum, and several iterations run as one job.
    """
    edges = materialize(edges.select("source", "target", "weight"))
    # Salt the edges of high-degree nodes across several buckets. Dangling nodes have no buckets.
    out_edge_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / _EDGES_PER_LANE).alias("lanes"),
    )
    nodes = materialize(
        out_edge_stats.select(F.col("source").alias("node"), "lanes")
        .union(edges.select("target", F.lit(None)))
        .groupBy("node")
        .agg(F.max("lanes").alias("lanes"))
    )
    normalized_edges = lookup_join(edges, out_edge_stats, "source").select(
        F.col("source").alias("node"),
        F.pmod(F.xxhash64("target"), "lanes").alias("lane"),
        "target",
        (F.col("weight") / F.col("total") * damping).alias("share"),
    )
    # Cache the edges partitioned by the join key, so each iteration shuffles only the scores.
    links = (
        materialize(normalized_edges)
        .repartition(_choose_num_partitions(edges), "node", "lane")
        .persist()
    )
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        links.count()
        scores = _converge(nodes, links, damping, tolerance)
    finally:
        links.unpersist()
    total_score = scores.agg(F.sum("score")).scalar()
    return scores.select("node", (F.col("score") / total_score).alias("score"))


def _choose_num_partitions(edges: DataFrame) -> int:
    """Choose one partition per core, unless that would make them very small or very large.

    In each iteration, every task emits one partial sum per target node. More partitions make this
    map-side aggregation less effective, until the iteration shuffles one row per edge.
    """
    num_edges = edges.count()
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    return max(
        min(num_cores, 1 + num_edges // _EDGES_PER_LANE),
        1 + num_edges // _MOST_EDGES_PER_TASK,
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `leader` with a small hash at most two hops away."""
    endpoints = F.array("source", "target")
    source_has_min_hash = F.xxhash64(F.lit(seed), "source") < F.xxhash64(
        F.lit(seed), "target"
    )
    candidates = edges.select(
        F.explode(endpoints).alias("node"),
        F.when(source_has_min_hash, F.col("source"))
        .otherwise(F.col("target"))
        .alias("leader"),
    )
    one_hop_leaders = candidates.groupBy("node").agg(
        F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("leader")
    )
    return materialize(
        _replace_with_leaders(one_hop_leaders, one_hop_leaders, "leader")
    )


def _replace_with_leaders(df: DataFrame, leaders: DataFrame, column: str) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    mapping = leaders.select(F.col("node").alias("_from"), F.col("leader").alias("_to"))
    joined = lookup_join(df, mapping, {column: "_from"}, "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_to")


def _converge(
    nodes: DataFrame, links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve `score = 1 + incoming contributions` in blocks of iterations.

    The first block effectively starts from zero, so it yields the part of each score contributed
    by nearby nodes. Each block reduces the relative error by at least the smallest such fraction,
    which bounds the remaining error. Half the tolerance is reserved for the final normalization.
    """

    def run_iterations(scores: DataFrame, num_iterations: int) -> DataFrame:
        for _ in range(num_iterations):
            scores = _propagate_scores(scores, nodes, links)
        return materialize(scores)

    scores = first_block_scores = run_iterations(
        nodes.withColumn("score", F.lit(1.0)), _STEPS_PER_BLOCK - 1
    )
    local_scores = first_block_scores.selectExpr("node", "score AS nearby")
    # At the fixed point, the score lost to damping and dangling nodes equals the 1 added per node.
    # Rescaling to satisfy this invariant removes the slowest-decaying error component.
    scale_expr = F.expr(f"count(*) / sum(score * IF(lanes IS NULL, 1, 1 - {damping}))")
    scale = scores.agg(scale_expr).first()[0]
    while scale is not None:
        rescaled_scores = scores.withColumn("score", F.col("score") * scale)
        scores = run_iterations(rescaled_scores, _STEPS_PER_BLOCK)
        previous_scores = rescaled_scores.selectExpr("node", "score AS start")
        comparison = scores.join(previous_scores, "node").join(local_scores, "node")
        error_bound_expr = F.expr(
            "max(abs(score - start) / score) * (max(score / nearby) - 1)"
        )
        error_bound, scale = comparison.agg(error_bound_expr, scale_expr).first()
        if error_bound <= tolerance / 2:
            break
    return scores


def _propagate_scores(
    scores: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    salted_scores = scores.selectExpr(
        "node", "score", "explode(sequence(0L, lanes - 1)) AS lane"
    )
    contributions = links.join(
        salted_scores.hint("shuffle_hash"), ["node", "lane"]
    ).selectExpr("target AS node", "NULL AS lanes", "score * share AS score")
    return (
        contributions.union(nodes.selectExpr("node", "lanes", "1D"))
        .groupBy("node")
        .agg(F.max("lanes").alias("lanes"), F.sum("score").alias("score"))
    )
