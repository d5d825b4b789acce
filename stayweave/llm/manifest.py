"""Merkle manifest for a corpus: a single root hash, with a short inclusion proof for each row.

Each source has a tree over its rows, and a top-level tree combines their subroots. A parent is the
SHA-256 of its children's hex digests, and caches the hash state from before each child. To
recompute the root from a row, each parent resumes from the cached state for that row's slot and
hashes only the replacement and the siblings to its right.

Trees are partitioned into tiles (subtrees of a few levels), and a task processes only whole tiles.
The tile roots of one tier are the input nodes of the next, so sources can be arbitrarily large.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayweave.llm.exchange import limit_arrow_batch_size, store
from stayweave.operators.joins import lookup_join
from stayweave.operators.ordering import ChunkedOrder
from stayweave.sources import folders

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_LENGTH = 64
_BATCH_ROWS = 2048
_TILE_KEYS = ["source", "tile"]
_DIGESTS_TYPE = pa.list_(pa.string())
# Path from a node to the root: at each level, the parent's `children` and the node's `slot` index.
_PATH_TYPE = pa.list_(pa.struct({"slot": pa.int32(), "children": _DIGESTS_TYPE}))
_PATHS_SCHEMA = pa.schema(
    {"source": pa.string(), "position": pa.int64(), "path": _PATH_TYPE}
)
# `width` is the source's total node count in the tile's tier.
_TILES_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "tile": pa.int64(),
        "width": pa.int64(),
        "digests": _DIGESTS_TYPE,
        "top": pa.string(),
    }
)
_PROOFS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source": pa.string(),
        "leaf": pa.string(),
        "subroot": pa.string(),
        "slots": pa.list_(pa.int32()),
        "siblings": _DIGESTS_TYPE,
        "folded_root": pa.string(),
    }
)


class MerkleNode:
    """Internal tree node that caches the SHA-256 state from before each of its children."""

    def __init__(self, children: Sequence[str]) -> None:
        self.children = children
        self.siblings = []
        self._states = []
        self._to_the_right = []
        state = hashlib.sha256()
        for slot, child in enumerate(children):
            self._states.append(state.copy())
            self._to_the_right.append("".join(children[slot + 1 :]))
            self.siblings.append("".join(children[:slot]) + self._to_the_right[slot])
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, replacement: str) -> str:
        """Compute this node's digest with `replacement` substituted for the child at `slot`."""
        state = self._states[slot].copy()
        state.update((replacement + self._to_the_right[slot]).encode())
        return state.hexdigest()


ProofStep = tuple[MerkleNode, int]


@dataclass(frozen=True)
class TreeShape:
    """Branching factor of the tree and number of levels per tile."""

    arity: int
    tile_levels: int

    @property
    def tile_nodes(self) -> int:
        return self.arity**self.tile_levels

    def height(self, num_nodes: int) -> int:
        """Return the number of parent levels needed to reduce `num_nodes` nodes to one root."""
        return next(levels for levels in range(64) if self.arity**levels >= num_nodes)

    def parents(self, digests: list[str], width: int) -> list[list[MerkleNode]]:
        """Build a tile's parent levels. A source's last tile is as tall as its full tiles."""
        levels = []
        for _ in range(min(self.tile_levels, self.height(width))):
            starts = range(0, len(digests), self.arity)
            levels.append(
                [MerkleNode(digests[start : start + self.arity]) for start in starts]
            )
            digests = [parent.digest for parent in levels[-1]]
        return levels

    def ways_up(self, tile: dict) -> list[list[ProofStep]]:
        """Return the proof steps for each of a tile's `digests`: in the tile, then its `path`."""
        paths = [
            [(MerkleNode(step["children"]), step["slot"]) for step in tile["path"]]
        ]
        for level in reversed(self.parents(tile["digests"], tile["width"])):
            paths = [
                [(parent, slot), *parent_path]
                for parent, parent_path in zip(level, paths)
                for slot in range(len(parent.children))
            ]
        return paths


@dataclass(frozen=True)
class Manifest:
    """Merkle `root` over the `fields` of a corpus (None if it is empty), with two backing tables.

    - `leaves`: each row's `doc_id`, `source`, `position` within the source, and `leaf` digest.
    - `tiles`: the `width` and the `path` to the root for each leaf-level `tile` of each `source`.
    """

    root: str | None
    fields: Sequence[str]
    shape: TreeShape
    leaves: DataFrame
    tiles: DataFrame

    def verify(self, received_df: DataFrame) -> DataFrame:
        """Verify each row of `received_df` independently and return one row per leaf.

        Returns `doc_id`, `source`, `leaf`, `subroot` and `root`, plus the inclusion proof: `slots`
        and the concatenated `siblings` of each level, bottom-up. `folded_root` is the root
        recomputed from the received row and the proof, and `verified` is whether it equals `root`.

        A leaf is matched to an identical row if one exists, otherwise to the unlisted row with the
        same id and the smallest digest. Ids are compared null-safely. If neither exists,
        `folded_root` is null. Duplicate received rows and extra columns are ignored.
        """
        limit_arrow_batch_size(received_df.sparkSession)
        digests_df = store(self._digests(received_df).distinct())
        intact_df = (
            digests_df.select("leaf").distinct().withColumn("intact", F.lit(True))
        )
        changed_df = (
            self._unlisted(digests_df)
            .groupBy("doc_id")
            .agg(F.min("leaf").alias("changed"))
        )
        matched_df = lookup_join(
            lookup_join(self.leaves, intact_df, "leaf", "left"),
            changed_df,
            "doc_id",
            "left",
            True,
        )
        matched_df = matched_df.withColumn(
            "received", F.expr("IF(intact, leaf, changed)")
        )
        tiled_df = _group_into_tiles(
            matched_df, self.shape, ids="doc_id", digests="leaf", received="received"
        )
        root = F.lit(self.root).cast("string")
        return (
            lookup_join(tiled_df, self.tiles, _TILE_KEYS, match_nulls=True)
            .mapInArrow(
                partial(_compute_proofs, self.shape), from_arrow_schema(_PROOFS_SCHEMA)
            )
            .withColumn("root", root)
            .withColumn("verified", root.eqNullSafe(F.col("folded_root")))
        )

    def unlisted(self, received_df: DataFrame) -> DataFrame:
        """Return the `doc_id` and `leaf` of each added or modified row in `received_df`."""
        return self._unlisted(self._digests(received_df))

    def amend(
        self, upserts_df: DataFrame, removed: DataFrame | None = None
    ) -> Manifest:
        """Apply upserts and deletes, returning a new manifest identical to a full rebuild.

        Rows in `upserts_df` replace all existing rows with the same `doc_id`. Ids in `removed` are
        deleted unless also upserted. No other text is read, and this manifest is not modified.

        Ids are compared null-safely, each duplicate in `upserts_df` gets its own leaf, and unknown
        or duplicate deletes are no-ops. Extra columns are ignored. Deleting all rows gives a
        manifest without a root.
        """
        new_leaves_df = store(_hash_documents(upserts_df, self.fields))
        stale_ids_df = new_leaves_df.select("doc_id")
        if removed is not None:
            stale_ids_df = stale_ids_df.union(
                removed.select(F.col("doc_id").cast("long"))
            )
        unchanged_df = lookup_join(
            self.leaves.drop("position"),
            stale_ids_df.distinct(),
            "doc_id",
            "anti",
            True,
        )
        return _build_merkle_tree(
            unchanged_df.unionByName(new_leaves_df), self.fields, self.shape
        )

    def write(self, folder: str) -> None:
        """Write the manifest to a new `folder`. The file containing the root is written last."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.tiles.write.parquet(f"{folder}/tiles")
        metadata = {
            "root": self.root,
            "fields": list(self.fields),
            "shape": asdict(self.shape),
        }
        folders.write_text(
            self.leaves.sparkSession, f"{folder}/manifest.json", json.dumps(metadata)
        )

    def _unlisted(self, digests_df: DataFrame) -> DataFrame:
        return lookup_join(
            digests_df, self.leaves.select("leaf").distinct(), "leaf", "anti"
        )

    def _digests(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.col("doc_id").cast("long"), leaf_digest(self.fields).alias("leaf")
        )


def build_manifest(
    documents_df: DataFrame,
    fields: Sequence[str] = FIELDS,
    arity: int = 3,
    tile_levels: int = 5,
) -> Manifest:
    """Hash each row's `fields` into a leaf and build a Merkle tree with the given `arity`.

    Leaves are sorted by `doc_id` within a source, and subroots by `source` in byte order, nulls
    first. A partial last group, even of one node, is hashed like any other, but a single-node tree
    is its own root. `tile_levels` controls the work per task and does not affect any digest.

    Null and empty values hash differently, and texts are never truncated. Rows with the same id
    are sorted by digest, and each duplicate row gets its own leaf. Extra columns are ignored, and
    empty input gives a manifest without a root.
    """
    if arity < 2 or tile_levels < 1:
        raise ValueError("a parent needs at least two children, and a tile one level")
    return _build_merkle_tree(
        _hash_documents(documents_df, fields), fields, TreeShape(arity, tile_levels)
    )


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a manifest saved by `Manifest.write`. Check its `root` against a trusted copy."""
    metadata = json.loads(folders.read_text(spark, f"{folder}/manifest.json"))
    tables = (spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "tiles"))
    return Manifest(
        metadata["root"],
        tuple(metadata["fields"]),
        TreeShape(**metadata["shape"]),
        *tables,
    )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<byte length>:<text>`, or `-` if null."""
    texts = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def verify_proof(root: str | None, fields: Sequence[str] = FIELDS) -> Column:
    """Check a row's inclusion proof (`slots` and `siblings` from `Manifest.verify`) against `root`.

    Any subset of a corpus can be verified from the root alone, without the manifest or a shuffle.
    The result is false, never null, if the proof is missing or malformed or `root` is None.
    """

    def hash_parent(digest: Column, step: Column) -> Column:
        siblings = step["siblings"]
        offset = F.try_multiply(step["slots"], F.lit(_DIGEST_LENGTH))
        right_siblings = F.right(siblings, F.length(siblings) - offset)
        parent = F.sha2(F.concat(F.left(siblings, offset), digest, right_siblings), 256)
        # Require hex digests, or forged siblings could encode a listed row containing the digest.
        are_digests = ~siblings.rlike("[^0-9a-f]") & (
            F.length(siblings) % _DIGEST_LENGTH == 0
        )
        return F.when(are_digests & offset.between(0, F.length(siblings)), parent)

    computed_root = F.aggregate(
        F.arrays_zip("slots", "siblings"), leaf_digest(fields), hash_parent
    )
    return F.coalesce(computed_root == F.lit(root), F.lit(False))


def _hash_documents(documents_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return documents_df.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        leaf_digest(fields).alias("leaf"),
    )


def _build_merkle_tree(
    hashed_df: DataFrame, fields: Sequence[str], shape: TreeShape
) -> Manifest:
    limit_arrow_batch_size(hashed_df.sparkSession)
    leaves_df = _index_leaves(hashed_df)
    source_tiers, subroots_df = _build_tiers(
        leaves_df.withColumnRenamed("leaf", "digest"), shape
    )
    subroots_df = store(_add_position(subroots_df.drop("position"), [], ["source"]))
    top_tiers, root_df = _build_tiers(
        subroots_df.withColumn("source", F.lit("")), shape
    )

    root_path_df = root_df.withColumn(
        "path", F.array().cast(from_arrow_schema(_PATHS_SCHEMA)["path"].dataType)
    )
    subroot_paths_df = _propagate_paths(top_tiers, root_path_df, shape).drop("source")
    source_paths_df = lookup_join(subroots_df, subroot_paths_df, "position").withColumn(
        "position", F.lit(0)
    )
    tiles_df = _join_paths(
        source_tiers[0].drop("digests", "top"),
        _propagate_paths(source_tiers[1:], source_paths_df, shape),
    )
    root_row = root_df.first()
    return Manifest(
        root_row and root_row.digest, tuple(fields), shape, leaves_df, store(tiles_df)
    )


def _index_leaves(hashed_df: DataFrame) -> DataFrame:
    # Order among duplicates is irrelevant. A unique tiebreaker lets a heavily skewed key be split.
    with_tiebreaker_df = store(
        hashed_df.withColumn("repeat", F.monotonically_increasing_id())
    )
    return store(
        _add_position(
            with_tiebreaker_df, ["source"], ["doc_id", "leaf", "repeat"]
        ).drop("repeat")
    )


def _add_position(
    df: DataFrame, partition_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Add each row's zero-based `position` within its group."""
    ordering = ChunkedOrder(partition_cols, order_cols)
    ranked_df = ordering.add_position(ordering.cut(df), "position")
    return ranked_df.select(*df.columns, (F.col("position") - 1).alias("position"))


def _group_into_tiles(
    nodes_df: DataFrame, shape: TreeShape, **array_cols: str
) -> DataFrame:
    """Group nodes by `source` and `tile`, collecting `array_cols` into arrays in position order."""
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("position", *array_cols.values()))
    )
    return (
        nodes_df.groupBy("source", F.expr(f"position DIV {shape.tile_nodes} AS tile"))
        .agg(sorted_nodes.alias("nodes"))
        .select(
            *_TILE_KEYS,
            *(
                F.col("nodes")[column].alias(name)
                for name, column in array_cols.items()
            ),
        )
    )


def _build_tiers(
    nodes_df: DataFrame, shape: TreeShape
) -> tuple[list[DataFrame], DataFrame]:
    """Return the tile tiers over `nodes_df` (`source`, `position`, `digest`) and source roots."""
    tiers = []
    while True:
        widths_df = nodes_df.groupBy("source").agg(F.count("*").alias("width"))
        tiles_df = lookup_join(
            _group_into_tiles(nodes_df, shape, digests="digest"),
            widths_df,
            "source",
            match_nulls=True,
        )
        hashed_df = tiles_df.mapInArrow(
            partial(_hash_tiles, shape), from_arrow_schema(_TILES_SCHEMA)
        )
        tiers.append(store(hashed_df))
        nodes_df = tiers[-1].selectExpr("source", "tile AS position", "top AS digest")
        if nodes_df.where("position > 0").isEmpty():
            return tiers, nodes_df


def _propagate_paths(
    tiers: list[DataFrame], paths_df: DataFrame, shape: TreeShape
) -> DataFrame:
    """Extend the paths of the last tier's tile roots down to the nodes of the first tier."""
    for tiles_df in reversed(tiers):
        paths_df = _join_paths(tiles_df, paths_df).mapInArrow(
            partial(_extend_paths, shape), from_arrow_schema(_PATHS_SCHEMA)
        )
    return paths_df


def _join_paths(tiles_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    tile_paths_df = paths_df.selectExpr("source", "position AS tile", "path")
    return lookup_join(tiles_df, tile_paths_df, _TILE_KEYS, match_nulls=True)


def _hash_tiles(
    shape: TreeShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def add_tile_root(tile: dict) -> dict:
        levels = shape.parents(tile["digests"], tile["width"])
        return tile | {"top": levels[-1][0].digest if levels else tile["digests"][0]}

    return _to_record_batches(map(add_tile_root, _iter_rows(batches)), _TILES_SCHEMA)


def _extend_paths(
    shape: TreeShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    paths = (
        {
            "source": tile["source"],
            "position": position,
            "path": [
                {"slot": slot, "children": parent.children} for parent, slot in path
            ],
        }
        for tile in _iter_rows(batches)
        for position, path in enumerate(
            shape.ways_up(tile), tile["tile"] * shape.tile_nodes
        )
    )
    return _to_record_batches(paths, _PATHS_SCHEMA)


def _compute_proofs(
    shape: TreeShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (
            row
            for tile in _iter_rows(batches)
            for row in _compute_tile_proofs(shape, tile)
        ),
        _PROOFS_SCHEMA,
    )


def _compute_tile_proofs(shape: TreeShape, tile: dict) -> Iterator[dict]:
    paths = shape.ways_up(tile)
    height = shape.height(tile["width"])
    subroot = paths[0][height - 1][0].digest if height else tile["digests"][0]
    for doc_id, leaf, digest, path in zip(
        tile["ids"], tile["digests"], tile["received"], paths
    ):
        if digest:
            for parent, slot in path:
                digest = parent.fold(slot, digest)
        yield {
            "doc_id": doc_id,
            "source": tile["source"],
            "leaf": leaf,
            "subroot": subroot,
            "slots": [slot for _, slot in path],
            "siblings": [parent.siblings[slot] for parent, slot in path],
            "folded_root": digest,
        }


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := [row for _, row in zip(range(_BATCH_ROWS), rows)]:
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
