"""Mix sources according to target weights, in shuffled blocks of a fixed number of tokens.

Every step is a DataFrame operation, and no task holds an entire source. Only the table with one
row per source goes through an unpartitioned window. Tokens are words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.llm.exchange import store
from stayweave.llm.words import row_key, split_words
from stayweave.operators.joins import lookup_join

_DOCUMENTS_PER_BUCKET = 50_000
_MIN_BUCKET_BITS = 8
_DRAWS_PER_ROW = 2048
_PERMUTATION_ROUNDS = 32


@dataclass(frozen=True)
class Mixture:
    """Plan that assigns tokens to output slots. Document text is only shuffled in `blocks`.

    - `sources`: `source`, `source_no`, and the token counts `source_size` and `target`.
    - `documents`: `doc_id`, `row_key`, `source_no`, `size`, and `start` offset within the source.
    - `slots`: the `source_no`, `epoch`, `block` and `length` for each `slot` of each `shard`.
    """

    sources: DataFrame
    documents: DataFrame
    slots: DataFrame
    block_tokens: int

    def pieces(self) -> DataFrame:
        """Return the document spans in each slot, as offset `skipped` and length `tokens`."""
        block_size = self.block_tokens
        last_token_sql = "start + size - 1"
        spans_df = self.documents.where("size > 0").withColumn(
            "block",
            F.expr(
                f"explode(sequence(start DIV {block_size}, ({last_token_sql}) DIV {block_size}))"
            ),
        )
        span_start = F.greatest("start", F.col("block") * block_size)
        span_end = F.least(
            F.col("start") + F.col("size"),
            F.col("block") * block_size + F.col("length"),
        )
        return (
            spans_df.join(self.slots, ["source_no", "block"])
            .withColumns(
                {
                    "skipped": span_start - F.col("start"),
                    "tokens": span_end - span_start,
                }
            )
            .where("tokens > 0")
        )

    def usage(self) -> DataFrame:
        """Return each input row's `size` and tokens `taken`, with its source's size and target."""
        join_keys = ["source_no", "start", "size"]
        taken = self.pieces().groupBy(*join_keys).agg(F.sum("tokens").alias("taken"))
        usage_df = lookup_join(
            lookup_join(self.documents, taken, join_keys, "left"),
            self.sources,
            "source_no",
        )
        taken = F.coalesce("taken", F.lit(0)).alias("taken")
        return usage_df.select(
            "doc_id", "size", "source_size", "target", taken, "source"
        )

    def blocks(self, documents_df: DataFrame) -> DataFrame:
        """Build training blocks: `shard`, `slot`, `source`, `epoch`, `n_tokens`, `doc_ids`, `text`.

        `documents_df` must be the input the mixture was planned from. Words are separated by
        spaces and documents by newlines.
        """
        slot_cols = ["shard", "slot", "source_no", "epoch", "length"]
        # Struct equality holds even when the id is null, so the join needs no separate null-safe
        # keys and can reuse the shuffle that deduplicates the texts.
        join_key = F.struct("doc_id", "row_key").alias("row")
        pieces_df = (
            self.pieces()
            .groupBy("doc_id", "row_key", "source_no", "start")
            .agg(
                F.collect_list(
                    F.struct(*slot_cols, "start", "skipped", "tokens")
                ).alias("pieces")
            )
            .select(join_key, "pieces")
        )
        keyed_df = documents_df.select("doc_id", row_key().alias("row_key"), "text")
        texts_df = keyed_df.select(join_key, "text").dropDuplicates(["row"])
        words = F.slice(
            "words", (F.col("skipped") + 1).cast("int"), F.col("tokens").cast("int")
        )
        part = F.struct("start", "doc_id", F.array_join(words, " ").alias("text"))
        blocks_df = (
            texts_df.join(pieces_df.hint("merge"), "row")
            .select("row.doc_id", "pieces", split_words("text").alias("words"))
            .select("doc_id", "words", F.inline("pieces"))
            .select(*slot_cols, part.alias("part"))
            .repartition("shard", "slot")
            .groupBy(*slot_cols)
            .agg(F.array_sort(F.collect_list("part")).alias("parts"))
        )
        return lookup_join(blocks_df, self.sources, "source_no").select(
            "shard",
            "slot",
            "source",
            "epoch",
            F.col("length").alias("n_tokens"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.array_join("parts.text", "\n").alias("text"),
        )


def plan_mixture(
    documents_df: DataFrame,
    weights_df: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    block_tokens: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Allocate `budget` times the corpus size across sources by `weights_df` (`source`, `weight`).

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed by
    weight. Each source contributes its target, rounded to a whole token, and is sampled without
    replacement within an epoch. Only the last block of an epoch and a source's final draw can be
    partial. The result is deterministic for a given input and `seed`, on any cluster.

    A null source is treated as its own source, and sources without a positive weight contribute
    nothing. Null or empty text has size 0, and long texts span blocks. Duplicate rows and ids count
    as separate documents, extra columns are ignored, and empty input gives an empty mixture.
    """
    token_count = F.size(split_words("text")).cast("long")
    doc_sizes_df = store(
        documents_df.select(
            "doc_id", "source", row_key().alias("row_key"), token_count.alias("size")
        )
    )
    sources_df = store(
        _compute_targets(doc_sizes_df, weights_df, budget, max_epochs, block_tokens)
    )
    with_source_no_df = lookup_join(
        doc_sizes_df,
        sources_df.select("source", "source_no"),
        "source",
        match_nulls=True,
    )
    packed_df = store(
        _pack_documents(with_source_no_df.drop("source"), doc_sizes_df.count(), seed)
    )
    slots_df = _assign_blocks(
        _sample_sources(sources_df, shard_blocks, seed), sources_df, block_tokens, seed
    )
    return Mixture(
        sources_df.select("source", "source_no", "source_size", "target"),
        packed_df,
        store(slots_df),
        block_tokens,
    )


def assign_cyclic_weights(
    documents_df: DataFrame, pattern: Sequence[float]
) -> DataFrame:
    """Assign the weights in `pattern` round-robin to sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*map(F.lit, pattern)), source_index % len(pattern))
    return documents_df.select("source").distinct().withColumn("weight", weight)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `size` - 1, seeded by `key`.

    Uses the swap-or-not shuffle, which works for any size and needs no lookup table.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        should_swap = F.xxhash64(key, round_no, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def _compute_targets(
    doc_sizes_df: DataFrame,
    weights_df: DataFrame,
    budget: float,
    max_epochs: float,
    block_tokens: int,
) -> DataFrame:
    """Compute each source's token target and the number of block `draws` needed to meet it.

    Uses water-filling: sources are ordered by how soon they reach their cap, and each gives a
    candidate tokens-per-weight level, assuming it is the first uncapped source. The actual level
    is the maximum of these candidates.
    """
    weights_df = weights_df.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = lookup_join(
        source_sizes_df,
        weights_df.where("weight > 0"),
        "source",
        "left",
        match_nulls=True,
    )
    global_window = Window.partitionBy()
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    token_cap = F.when(
        F.col("weight").isNotNull(), F.col("source_size") * float(max_epochs)
    )
    cap_window = Window.orderBy(token_cap / F.col("weight"), "source")
    allocated = F.sum(token_cap).over(
        cap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_budget = F.sum("source_size").over(global_window) * float(
        budget
    ) - F.coalesce(allocated, F.lit(0.0))
    remaining_weight = F.sum("weight").over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    target = F.least(token_cap, F.col("weight") * F.max("level").over(global_window))
    epoch_blocks_sql = f"(source_size + {block_tokens - 1}) DIV {block_tokens}"
    remainder_blocks_sql = (
        f"(quota % source_size + {block_tokens - 1}) DIV {block_tokens}"
    )
    draws_sql = f"IF(quota = 0, 0, (quota DIV source_size) * epoch_blocks + {remainder_blocks_sql})"
    return (
        sources_df.withColumn("level", remaining_budget / remaining_weight)
        .withColumn("target", F.coalesce(target, F.lit(0.0)))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("epoch_blocks", F.expr(epoch_blocks_sql))
        .withColumn("draws", F.expr(draws_sql))
        .withColumn("source_no", F.row_number().over(name_window))
        .withColumn("earlier_draws", F.sum("draws").over(name_window) - F.col("draws"))
        .withColumn("all_draws", F.sum("draws").over(global_window))
        .drop("level", "weight")
    )


def _pack_documents(
    documents_df: DataFrame, num_documents: int, seed: int
) -> DataFrame:
    """Pack each source's documents contiguously in random order and add their `start` offsets.

    Each `lane` is a range bucket of that order, so the bucket count does not affect the result.
    """
    bucket_bits = max(
        _MIN_BUCKET_BITS, (num_documents // _DOCUMENTS_PER_BUCKET).bit_length()
    )
    sort_key = F.xxhash64(F.lit(seed), "row_key")
    bucketed_df = documents_df.withColumn(
        "lane", F.shiftright(sort_key, 64 - bucket_bits)
    )
    buckets_df = bucketed_df.groupBy("source_no", "lane").agg(
        F.sum("size").alias("size")
    )
    bucket_start = _exclusive_cumsum("size", ["source_no"], "lane")
    buckets_df = buckets_df.select(
        "source_no", "lane", bucket_start.alias("lane_start")
    )
    start = F.col("lane_start") + _exclusive_cumsum(
        "size", ["source_no", "lane"], sort_key, "doc_id"
    )
    return bucketed_df.join(buckets_df, ["source_no", "lane"]).select(
        "doc_id", "row_key", "source_no", "size", start.alias("start")
    )


def _sample_sources(sources_df: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample a source for every slot, and number each source's draws across shards.

    A shard's source counts are multinomial, conditioned on the totals required by the targets:
    each source is expanded to one row per draw, and the rows are randomly permuted into slots.
    Independent sampling would miss the targets of small sources and exceed their epoch limits.
    """
    last_draw_sql = f"least(first + {_DRAWS_PER_ROW}, draws) - 1"
    position = permute_index(
        F.col("earlier_draws") + F.col("ticket"), F.col("all_draws"), F.lit(seed)
    )
    assignments_df = store(
        sources_df.where("draws > 0")
        .withColumn(
            "first", F.expr(f"explode(sequence(0L, draws - 1, {_DRAWS_PER_ROW}L))")
        )
        .repartition(
            int(sources_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        .withColumn("ticket", F.expr(f"explode(sequence(first, {last_draw_sql}))"))
        .select("source_no", position.alias("place"))
        .selectExpr(
            "source_no",
            f"place DIV {shard_blocks} AS shard",
            f"place % {shard_blocks} AS slot",
        )
    )
    counts_df = assignments_df.groupBy("shard", "source_no").count()
    offsets_df = counts_df.withColumn(
        "before", _exclusive_cumsum("count", ["source_no"], "shard")
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("shard", "source_no").orderBy("slot")
    )
    return assignments_df.join(offsets_df, ["shard", "source_no"]).select(
        "shard",
        "slot",
        "source_no",
        (F.col("before") + rank_in_shard - 1).alias("draw"),
    )


def _assign_blocks(
    draws_df: DataFrame, sources_df: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Map draws to blocks with a new permutation per epoch. The partial block is always last."""
    epoch = F.expr("draw DIV epoch_blocks")
    index_in_epoch = F.col("draw") % F.col("epoch_blocks")
    full_blocks = F.expr(f"source_size DIV {block_tokens}")
    shuffled_index = permute_index(index_in_epoch, full_blocks, F.col("key"))
    epoch_tokens = F.least("source_size", F.col("quota") - epoch * F.col("source_size"))
    return (
        lookup_join(draws_df, sources_df, "source_no")
        .withColumn("key", F.xxhash64(F.lit(seed), "source", epoch))
        .select(
            "shard",
            "slot",
            "source_no",
            epoch.alias("epoch"),
            F.when(index_in_epoch < full_blocks, shuffled_index)
            .otherwise(index_in_epoch)
            .alias("block"),
            F.least(
                F.lit(block_tokens), epoch_tokens - index_in_epoch * block_tokens
            ).alias("length"),
        )
    )


def _exclusive_cumsum(
    column: str, partition_cols: list[str], *order_cols: Column | str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(window) - F.col(column)
