"""Shared helpers for clustering and deduplicating similar documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayweave.llm.exchange import broadcast_if_small, store
from stayweave.llm.words import row_key, find_run_starts
from stayweave.operators.graphs import connected_components


def map_whole_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `function` to tables of complete groups, sorted by `key`. Group size must be bounded.

    Unlike `applyInArrow`, this passes many small groups in a single call.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            last_group_start = find_run_starts(table[key].to_numpy())[-1]
            if last_group_start:
                yield from function(table[:last_group_start]).to_batches()
            pending = table[last_group_start:].to_batches()
        if pending:
            yield from function(pa.Table.from_batches(pending)).to_batches()

    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(n_partitions, key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def merge_linked(edges: DataFrame) -> DataFrame:
    """Map each `label` in `edges` to the minimum label of its connected component, as `merged`."""
    edges = store(edges)
    vertices = edges.select(
        F.explode(F.array("source", "target")).alias("label")
    ).distinct()
    components = connected_components(
        vertices.withColumn("node", F.col("label")), edges, "label"
    )
    return components.select("label", F.col("component").alias("merged"))


def deduplicate_by_component(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Keep one row per `component_id` in `components`, plus all rows that are in no component.

    `components` identifies rows by `doc_id` and `row_key`. The row whose `doc_id` equals its
    `component_id` is kept.
    """
    duplicates = store(
        components.where("doc_id IS NOT NULL")
        .groupBy(
            "row_key", (F.col("doc_id") == F.col("component_id")).alias("is_first")
        )
        .count()
        .where("NOT is_first OR count > 1")
    )
    keyed_rows = documents.select(
        F.struct("*").alias("row"), row_key().alias("row_key")
    )
    deduplicated = keyed_rows.join(
        broadcast_if_small(duplicates.select("row_key")), "row_key", "anti"
    )
    canonical_keys = duplicates.where("is_first").select("row_key")
    if not canonical_keys.isEmpty():
        canonical_copies = keyed_rows.join(
            broadcast_if_small(canonical_keys), "row_key", "semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_copies.dropDuplicates(["row_key"])
        )
    return deduplicated.select("row.*")
