"""A probabilistic suffix tree: a variable-order Markov language model.

As in the algorithm of Ron, Singer and Tishby, a context is retained if its next-token distribution
diverges from that of its suffix. Every context that reaches a minimum count is tested, regardless
of corpus size. A token is a word, with A to Z lowercased, or an end-of-text marker.

The model is split into three parts so that frequent keys do not skew any shard. The boundaries
between the parts do not affect the scores.

- The top tree, which holds the most frequent contexts, is broadcast with the most frequent tokens.
- The top tree's next-token counts are sharded by token and, for frequent tokens, also by the
  preceding token. The largest counts are broadcast as well.
- Every other context belongs to a subtree: a rare context whose suffix is in the top tree, plus all
  contexts that extend it. Subtrees are sharded by their root context.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema as as_struct

from stayweave.llm import exchange
from stayweave.llm.contexts import (
    NO_WORD,
    ROOT,
    ShardSubtree,
    TokenNodeMap,
    TopTree,
    divergences,
    number,
    smooth_probabilities,
    count_token_node_pairs,
)
from stayweave.llm.exchange import (
    estimate_word_count,
    limit_arrow_batch_size,
    choose_shard_count,
    store,
)
from stayweave.llm.parcels import (
    MESSAGE_SCHEMA,
    decode_messages,
    decode_messages_in_chunks,
    send,
)
from stayweave.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    chain,
    mix64,
    row_key,
    iter_text_blocks,
    to_utf8,
)
from stayweave.operators.joins import lookup_join
from stayweave.workspace import delete_materialized

_END = -1
# Shards exchange messages all-to-all, so smaller shards would produce nearly empty messages.
_SMALLEST_SHARD = 100_000
# By default, cap a subtree at a quarter of the average shard size, if the top tree stays bounded.
_BRANCHES_PER_SHARD = 4
_LEAST_BROADCAST_SHARE = 1e-6
# Score a large corpus in this many passes. Each pass frees its shuffle files before the next.
_SCORING_PARTS = 3

# Message kinds and their columns. An `offset` is the term a subtree adds to a token's probability
# in the top tree, and the partial sums are the columns of `_SCORES`.
_COUNTS = 0  # token, node, count
_OCCURRENCES = 1  # token, history
_CONTEXTS = 2  # see `ShardSubtree`
_FOLLOWERS = 3  # see `ShardSubtree`
_REPEATED = 4  # token, node
_QUESTIONS = 5  # token, node, requesting shard
_CHANCES = 6  # token, node, probability
_FOR_BRANCHES = 7  # row key, token, history
_FOR_COUNTS = 8  # row key, token, node, offset
_SUMS = 9  # row key, partial sums
_WORDS = 10  # token, count
_FREQUENT = 11  # the columns of `_REPORTS`

_FIGURES = ("copies", "n_tokens", "n_known", "base_score", "score")
_SCORES = pa.schema({"row_key": pa.int64(), **dict.fromkeys(_FIGURES, pa.float64())})
_REPORTS = pa.schema(
    dict.fromkeys(("depth", "key", "suffix", "word", "count"), pa.int64())
)
_PLAIN_COUNTS = pa.schema(dict.fromkeys(("token", "node", "count"), pa.int64()))
_GAINS = pa.schema({"node": pa.int64(), "gain": pa.float64()})

_Batches = Iterable[pa.RecordBatch]


class _TaskRunner:
    """Applies functions that map the broadcast `TopTree` and input rows to batches of `schema`."""

    def __init__(self, spark: SparkSession, top: TopTree) -> None:
        self._top = spark.sparkContext.broadcast(vars(top))

    def per_block(self, texts: DataFrame, func: Callable[..., _Batches]) -> DataFrame:
        return texts.mapInArrow(
            lambda batches: self._run(func, iter_text_blocks(batches)),
            as_struct(MESSAGE_SCHEMA),
        )

    def per_task(
        self,
        parcels: DataFrame,
        func: Callable[..., _Batches],
        schema: pa.Schema = MESSAGE_SCHEMA,
    ) -> DataFrame:
        def process_partition(batches: _Batches) -> _Batches:
            return self._run(
                func,
                [(batch.slice(i, 1) for batch in batches for i in range(len(batch)))],
            )

        return parcels.mapInArrow(process_partition, as_struct(schema))

    def per_shard(
        self,
        parcels: DataFrame,
        func: Callable[..., _Batches],
        schema: pa.Schema = MESSAGE_SCHEMA,
    ) -> DataFrame:
        return parcels.groupBy("shard").applyInArrow(
            lambda shard: pa.Table.from_batches(self._run(func, [shard]), schema),
            as_struct(schema),
        )

    def _run(
        self, func: Callable[..., _Batches], chunks: Iterable
    ) -> Iterator[pa.RecordBatch]:
        top = TopTree(**self._top.value)
        return (batch for chunk in chunks for batch in func(top, chunk))


@dataclass(frozen=True)
class SuffixTreeModel:
    """The `top` tree, with its `counts` and subtrees (`branches`) as materialized messages."""

    top: TopTree
    counts: DataFrame
    branches: DataFrame

    @property
    def train_tokens(self) -> int:
        return int(self.top.total[ROOT])

    def retained_by_depth(self) -> list[int]:
        """Return the number of retained contexts at each depth."""

        def extract_retained_depths(_: TopTree, parcels: _Batches) -> _Batches:
            for *_, depths, _, retained in (
                decode_messages(message, _CONTEXTS, 5) for message in parcels
            ):
                yield pa.record_batch({"depth": depths[retained == 1]})

        top = self.top
        schema = pa.schema({"depth": pa.int64()})
        top_depths = top.depth[top.state == np.arange(len(top.state))]
        depth_counts = np.bincount(top_depths, minlength=top.max_depth + 1)
        runner = _TaskRunner(self.branches.sparkSession, top)
        subtree_depths = runner.per_task(self.branches, extract_retained_depths, schema)
        for depth, count in subtree_depths.groupBy("depth").count().collect():
            depth_counts[depth] += count
        return np.trim_zeros(depth_counts, "b").tolist()

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        `score` is the log10 probability of the whole text, with each token conditioned on the
        longest retained suffix of its history. `base_score` is the same under the root (unigram)
        model, which uses add-one smoothing and treats all unknown tokens as one. `n_known` is the
        number of tokens that were seen in training.

        Each token is routed to its subtree, then to the shard holding its counts unless those were
        broadcast. If the corpus is much larger than the training corpus, each shard is replicated
        into salted copies (`lanes`).

        A null or empty text consists of just its end token. Long texts are not truncated and need
        about fifty times their size in task memory. Duplicate rows and null ids are scored like
        any others, extra columns are ignored, and empty input gives empty output.
        """
        limit_arrow_batch_size(documents.sparkSession)
        runner = _TaskRunner(documents.sparkSession, self.top)
        texts = documents.select(
            row_key().alias("row_key"), to_utf8("text").alias("text")
        )
        load_factor = (estimate_word_count(texts) + 1) / (
            self.top.shards * exchange.ENTRIES_PER_SHARD
        )
        num_passes = min(math.ceil(_SCORING_PARTS * load_factor), _SCORING_PARTS)
        lanes = math.ceil(load_factor / num_passes)
        pass_id = F.pmod(F.xxhash64("row_key"), F.lit(num_passes))
        pass_sums = [
            self._sums(runner, texts.where(pass_id == i), lanes)
            for i in range(num_passes)
        ]
        doc_keys = documents.select("doc_id", row_key().alias("row_key"))
        return lookup_join(
            doc_keys, reduce(lambda acc, df: acc.union(df), pass_sums), "row_key"
        ).select(
            "doc_id",
            *(
                (F.col(name) / F.col("copies")).cast("long").alias(name)
                for name in _FIGURES[1:3]
            ),
            *((F.col(name) / F.col("copies")).alias(name) for name in _FIGURES[3:]),
        )

    def _sums(self, runner: _TaskRunner, texts: DataFrame, lanes: int) -> DataFrame:
        salted_shard = F.explode(
            F.expr(f"sequence(shard * {lanes}, shard * {lanes} + {lanes - 1})")
        )
        subtrees = self.branches.withColumn("shard", salted_shard)
        counts = self.counts.withColumn("shard", salted_shard)
        block_output = runner.per_block(texts, partial(_score_in_block, lanes))
        subtree_output = store(
            runner.per_shard(
                block_output.union(subtrees), partial(_score_in_subtree, lanes)
            )
        )
        partial_sums = runner.per_shard(
            subtree_output.union(counts), _score_with_counts, _SCORES
        )
        sums = store(
            partial_sums.groupBy("row_key").agg(
                *(F.sum(name).alias(name) for name in _FIGURES)
            )
        )
        delete_materialized(subtree_output)
        return sums


def train_suffix_tree(
    documents: DataFrame,
    max_depth: int = 3,
    min_count: int = 4,
    min_divergence: float = 4.0,
    broadcast_share: float | None = None,
    broadcast_counts: int = 600_000,
) -> SuffixTreeModel:
    """Train a suffix tree on every token in the `text` column of `documents`.

    Every context of up to `max_depth` tokens that occurs at least `min_count` times is tested. It
    is retained if its count times the Kullback-Leibler divergence from its suffix is at least
    `min_divergence` nats. The test uses leave-one-out estimates, so almost no context is retained
    by chance. Distributions are smoothed towards their suffix's distribution by absolute
    discounting.

    The broadcast holds the contexts that precede at least `broadcast_share` of all tokens, plus at
    most `broadcast_counts` tokens and as many counts. Both settings only affect where the work is
    done, never the model.

    Null texts are treated as empty, long texts are not truncated, and duplicate rows are counted
    each time. Extra columns are ignored. With empty input, every token is unknown and has
    probability 1.
    """
    spark = documents.sparkSession
    min_count = max(min_count, 2)
    limit_arrow_batch_size(spark)
    texts = documents.select(to_utf8("text").alias("text"))
    num_words = estimate_word_count(texts)
    shards = min(choose_shard_count(texts, num_words), num_words // _SMALLEST_SHARD + 1)
    share = broadcast_share or max(
        1 / (_BRANCHES_PER_SHARD * shards), _LEAST_BROADCAST_SHARE
    )
    top = _build_top_tree(texts, shards, max_depth, share, broadcast_counts)

    # If no token follows a context twice, that context and its extensions have negative divergence.
    count_shard = partial(_count_in_shard, min_count, 2 if min_divergence > 0 else 1)
    runner = _TaskRunner(spark, top)
    shard_output = store(
        runner.per_shard(runner.per_block(texts, _count_in_block), count_shard)
    )
    counts = store(shard_output.where(F.col("kind") == _COUNTS))
    top = _with_totals(
        top, runner.per_task(counts, _decode_counts, _PLAIN_COUNTS), broadcast_counts
    )

    runner = _TaskRunner(spark, top)
    gains = runner.per_task(counts, partial(_compute_top_tree_gains, min_count), _GAINS)
    requests = runner.per_task(
        shard_output.where(F.col("kind") == _REPEATED), _request_probabilities
    )
    responses = runner.per_shard(requests.union(counts), _serve_probabilities)
    candidates = shard_output.where(F.col("kind") != _COUNTS).union(responses)
    subtrees = store(
        runner.per_shard(candidates, partial(_test_subtree_divergence, min_divergence))
    )
    delete_materialized(shard_output)
    return SuffixTreeModel(_with_states(top, gains, min_divergence), counts, subtrees)


def _tokenize(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's token hashes and the number of tokens in each text."""
    tokenized = TokenizedTexts(block["text"], LOWER_CASE)
    return (
        np.insert(tokenized.hashes(), tokenized.bounds[1:], _END),
        tokenized.counts + 1,
    )


def _encode_tokens(vocabulary: pd.Index, hashes: np.ndarray) -> np.ndarray:
    ranks = vocabulary.get_indexer(hashes)
    return np.where(ranks < 0, hashes, ranks + 1)


def _build_history(tokens: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """Return the `depth` tokens before each token. An end token also marks the next text's start."""
    history = np.empty((depth, len(tokens)), np.int64)
    starts = np.cumsum(lengths) - lengths
    history[0] = np.roll(tokens, 1)
    for newer, older in pairwise(history):
        older[1:] = newer[:-1]
        older[starts] = NO_WORD
    return history


def _count_block_candidates(
    shards: int, max_depth: int, share: float, batches: _Batches
) -> _Batches:
    """Per block, count all tokens and the contexts with a relative frequency of at least `share`."""
    for block in iter_text_blocks(batches):
        tokens, lengths = _tokenize(block)
        words, counts = np.unique(tokens, return_counts=True)
        yield send(_WORDS, words % shards, words, counts)
        positions = np.arange(len(tokens))
        suffixes = np.zeros_like(tokens)
        for depth, words in enumerate(_build_history(tokens, lengths, max_depth), 1):
            keys = chain(suffixes, words[positions])
            group_ids, unique_idx = number(keys)
            counts = np.bincount(group_ids)
            oldest_words = words[positions[unique_idx]]
            is_frequent = (counts >= share * len(tokens)) & (oldest_words != NO_WORD)
            frequent_idx = unique_idx[is_frequent]
            active_idx = np.flatnonzero(is_frequent[group_ids])
            columns = (
                keys[frequent_idx],
                suffixes[frequent_idx],
                oldest_words[is_frequent],
                counts[is_frequent],
            )
            yield send(
                _FREQUENT,
                keys[frequent_idx] % shards,
                np.full_like(frequent_idx, depth),
                *columns,
            )
            positions = positions[active_idx]
            suffixes = keys[active_idx]


def _aggregate_candidate_counts(parcels: pa.Table) -> pa.Table:
    """Sum counts per token (a `word` at depth 0) and per context (`suffix` plus oldest `word`)."""
    words, word_counts = decode_messages(parcels, _WORDS, 2)
    words, zeros, word_counts = count_token_node_pairs(
        words, np.zeros_like(words), word_counts
    )
    *context_columns, counts = decode_messages(parcels, _FREQUENT, len(_REPORTS))
    group_ids, unique_idx = number(context_columns[1])
    contexts = [
        *(column[unique_idx] for column in context_columns),
        np.bincount(group_ids, counts).astype(int),
    ]
    return pa.table(
        list(map(np.append, [zeros, zeros, zeros, words, word_counts], contexts)),
        _REPORTS,
    )


def _build_top_tree(
    texts: DataFrame, shards: int, max_depth: int, share: float, max_words: int
) -> TopTree:
    """Build a top tree that includes every context with a relative frequency of at least `share`.

    Each block reports the contexts that reach `share` / 2 locally. A context's unreported
    occurrences total less than `share` / 2 overall, so filtering the reported counts at `share` / 2
    misses no frequent context and keeps at most 2 / `share` per depth. Only the root's totals are
    populated.
    """
    count_candidates = partial(_count_block_candidates, shards, max_depth, share / 2)
    by_shard = texts.mapInArrow(count_candidates, as_struct(MESSAGE_SCHEMA)).groupBy(
        "shard"
    )
    candidates = store(
        by_shard.applyInArrow(_aggregate_candidate_counts, as_struct(_REPORTS))
    )
    vocabulary = candidates.where("depth = 0").select("word", "count")
    num_tokens, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    frequent_words = _keep_most_frequent(vocabulary, max_words).sort_by(
        [("count", "descending")]
    )
    nodes = candidates.where(
        (F.col("depth") > 0) & (F.col("count") >= share / 2 * num_tokens)
    ).toArrow()
    delete_materialized(candidates)

    words = pd.Index(frequent_words["word"].to_numpy())
    counts = np.pad(frequent_words["count"].to_numpy(), 1)
    depths, raw_keys, suffixes, oldest_words = (
        np.append(0, column.to_numpy()) for column in nodes.columns[:4]
    )
    parents = pd.Index(raw_keys).get_indexer(suffixes)
    oldest_words = _encode_tokens(words, oldest_words)
    keys, newest_words, total, types = np.zeros((4, len(depths)), np.int64)
    total[ROOT], types[ROOT] = num_tokens, vocab_size
    for depth in range(1, max_depth + 1):
        at_depth = depths == depth
        keys[at_depth] = chain(keys[parents[at_depth]], oldest_words[at_depth])
        newest_words[at_depth] = (
            newest_words[parents[at_depth]] if depth > 1 else oldest_words[at_depth]
        )
    node_fields = pd.Index(keys), parents, depths, newest_words, total, types
    word_nodes = np.maximum(
        node_fields[0].get_indexer(mix64(np.arange(len(words)) + 1)), ROOT
    )
    return TopTree(
        shards,
        max_depth,
        words,
        counts,
        np.pad(word_nodes, 1, constant_values=-1),
        *node_fields,
    )


def _keep_most_frequent(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect rows whose `count` reaches the lowest power of two that keeps at most `max_rows`."""
    bit_length = F.length(F.bin("count"))
    histogram = dict(df.groupBy(bit_length).count().collect())
    min_bits = next(
        n
        for n in range(1, 66)
        if sum(v for k, v in histogram.items() if k >= n) <= max_rows
    )
    return df.where(F.col("count") >= 1 << min_bits - 1).toArrow()


def _with_totals(top: TopTree, counts: DataFrame, max_broadcast_counts: int) -> TopTree:
    node_totals = (
        counts.where(F.col("node") != ROOT)
        .groupBy("node")
        .agg(F.sum("count"), F.count("*"))
    )
    nodes, *aggregates = (column.to_numpy() for column in node_totals.toArrow().columns)
    total, types = top.total.copy(), top.types.copy()
    total[nodes], types[nodes] = aggregates
    common = TokenNodeMap.of(
        *(
            column.to_numpy()
            for column in _keep_most_frequent(counts, max_broadcast_counts).columns
        )
    )
    top = replace(top, common_pairs=common.pairs, common_counts=common.values)
    return replace(top, total=total, types=types)


def _with_states(top: TopTree, gains: DataFrame, min_divergence: float) -> TopTree:
    node_gains = gains.groupBy("node").agg(F.sum("gain").alias("gain"))
    retained = (
        node_gains.where(F.col("gain") >= min_divergence).toArrow()["node"].to_numpy()
    )
    states = np.arange(len(top.parent))
    for _ in range(top.max_depth):
        states = np.where(np.isin(states, retained), states, top.parent[states])
    return replace(top, state=states)


def _count_in_block(top: TopTree, block: pa.RecordBatch) -> _Batches:
    hashes, lengths = _tokenize(block)
    tokens = _encode_tokens(top.words, hashes)
    history = _build_history(tokens, lengths, top.max_depth)
    nodes, subtree_keys = top.locate(history)
    uncounted_idx = np.flatnonzero(~top.is_word_count(tokens, nodes))
    pair_counts = count_token_node_pairs(tokens[uncounted_idx], nodes[uncounted_idx])
    yield send(_COUNTS, top.home(*pair_counts[:2]), *pair_counts)
    yield send(
        _OCCURRENCES,
        subtree_keys % top.shards,
        tokens,
        *history,
        where=subtree_keys != 0,
    )


def _count_in_shard(
    min_count: int, min_repeats: int, top: TopTree, parcels: pa.Table
) -> _Batches:
    shard = parcels["shard"][0].as_py()
    level_counts = [count_token_node_pairs(*decode_messages(parcels, _COUNTS, 3))]
    for _ in range(top.max_depth):
        tokens, nodes, counts = (
            column[level_counts[-1][1] != ROOT] for column in level_counts[-1]
        )
        level_counts.append((tokens, top.parent[nodes], counts))
    total_counts = np.stack(
        count_token_node_pairs(*map(np.concatenate, zip(*level_counts)))
    )
    yield send(_COUNTS, shard, *total_counts[:, ~top.is_word_count(*total_counts[:2])])

    occurrences = decode_messages(parcels, _OCCURRENCES, 1 + top.max_depth)
    subtree = ShardSubtree.count(
        top, occurrences[0], occurrences[1:], min_count, min_repeats
    )
    yield from _encode_subtree(shard, subtree)
    yield send(_REPEATED, shard, *subtree.repeated())


def _encode_subtree(shard: int, subtree: ShardSubtree) -> _Batches:
    return send(_CONTEXTS, shard, *subtree.contexts), send(
        _FOLLOWERS, shard, *subtree.followers
    )


def _decode_subtree(parcels: pa.Table) -> ShardSubtree:
    return ShardSubtree(
        decode_messages(parcels, _CONTEXTS, 5), decode_messages(parcels, _FOLLOWERS, 3)
    )


def _decode_counts(_: TopTree, parcels: _Batches) -> _Batches:
    return (
        pa.record_batch(list(decode_messages(message, _COUNTS, 3)), _PLAIN_COUNTS)
        for message in parcels
    )


def _compute_top_tree_gains(
    min_count: int, top: TopTree, parcels: _Batches
) -> _Batches:
    """Compute this partition's contribution to the divergence of each tested node."""
    gains = np.zeros(len(top.parent))
    is_tested = np.zeros(len(top.parent), bool)
    for shard_counts in (decode_messages(message, _COUNTS, 3) for message in parcels):
        tokens, nodes, counts = shard_counts[
            :, (shard_counts[1] != ROOT) & (top.total[shard_counts[1]] >= min_count)
        ]
        suffix_probs, _ = top.estimate(
            TokenNodeMap.of(*shard_counts), tokens, top.parent[nodes], left_out=1
        )
        gains += divergences(top, nodes, counts, suffix_probs)
        is_tested[nodes] = True
    yield pa.record_batch([np.flatnonzero(is_tested), gains[is_tested]], _GAINS)


def _request_probabilities(top: TopTree, parcels: _Batches) -> _Batches:
    for message in parcels:
        pairs = decode_messages(message, _REPEATED, 2)
        tokens, nodes = pairs[:, ~top.covers(*pairs)]
        requesting_shards = np.full(len(tokens), message["shard"][0].as_py())
        yield send(
            _QUESTIONS, top.home(tokens, nodes), tokens, nodes, requesting_shards
        )


def _serve_probabilities(top: TopTree, parcels: pa.Table) -> _Batches:
    counts = TokenNodeMap.of(*decode_messages(parcels, _COUNTS, 3))
    for tokens, nodes, requesting_shards in decode_messages_in_chunks(
        parcels, _QUESTIONS, 3
    ):
        yield send(
            _CHANCES,
            requesting_shards,
            tokens,
            nodes,
            top.estimate(counts, tokens, nodes, 1)[0],
        )


def _test_subtree_divergence(
    min_divergence: float, top: TopTree, parcels: pa.Table
) -> _Batches:
    pairs = decode_messages(parcels, _REPEATED, 2)
    responses = decode_messages(parcels, _CHANCES, 3)
    local_pairs = pairs[:, top.covers(*pairs)]
    probs = np.append(
        top.estimate(top.common, *local_pairs, left_out=1)[0], responses[2].view(float)
    )
    top_tree_probs = TokenNodeMap.of(
        *np.hstack([local_pairs, responses[:2]]), probs, other=1.0
    )
    tested_subtree = _decode_subtree(parcels).tested(top_tree_probs, min_divergence)
    return _encode_subtree(parcels["shard"][0].as_py(), tested_subtree)


class _ScoreAccumulator:
    """Accumulates one task's partial sums of `_FIGURES` per row. Tokens refer to rows by index."""

    def __init__(self, top: TopTree, row_keys: np.ndarray, lanes: int = 1) -> None:
        self._top, self._lanes = top, lanes
        self.row_keys = row_keys
        self.figures = np.zeros((len(_FIGURES), len(row_keys)))

    def add(self, row_idx: np.ndarray, **metrics: np.ndarray | None) -> None:
        """Add one value per entry of `row_idx` to each named metric. None adds 1 per entry."""
        for name, values in metrics.items():
            self.figures[_FIGURES.index(name)] += np.bincount(
                row_idx, values, len(self.row_keys)
            )

    def finish(
        self, counts: TokenNodeMap, row_idx: np.ndarray, *columns: np.ndarray
    ) -> None:
        """Score tokens whose `counts` are local. `columns` holds the tokens, nodes and offsets."""
        tokens, nodes, offsets = columns
        probs, rare_counts = self._top.estimate(counts, tokens, nodes)
        self.add(row_idx, score=np.log10(offsets + probs))
        self.add(
            row_idx[rare_counts > 0],
            n_known=None,
            base_score=np.log10(rare_counts[rare_counts > 0] + 1),
        )

    def finish_or_pass_on(self, row_idx: np.ndarray, *columns: np.ndarray) -> _Batches:
        """Score the tokens covered by the broadcast, then forward the rest and the partial sums."""
        top = self._top
        is_covered = self._top.covers(*columns[:2])
        local_idx = np.flatnonzero(is_covered)
        remote_idx = np.flatnonzero(~is_covered)
        self.finish(
            top.common, row_idx[local_idx], *(column[local_idx] for column in columns)
        )
        remote_columns = [column[remote_idx] for column in columns]
        yield self.send(
            _FOR_COUNTS,
            top.home(*remote_columns[:2]),
            row_idx[remote_idx],
            *remote_columns,
        )
        all_rows = np.arange(len(self.row_keys))
        yield self.send(
            _SUMS, (self.row_keys >> 32) % top.shards, all_rows, *self.figures
        )

    def send(
        self,
        kind: int,
        shards: np.ndarray,
        row_idx: np.ndarray,
        *columns: np.ndarray,
        **options,
    ) -> pa.RecordBatch:
        """Encode entries with their row keys, salting each destination shard by the row key."""
        salts = (self.row_keys % self._lanes)[row_idx]
        keyed_columns = self.row_keys[row_idx], *columns
        return send(
            kind, shards * self._lanes + salts, *keyed_columns, keyed=True, **options
        )


def _score_in_block(lanes: int, top: TopTree, block: pa.RecordBatch) -> _Batches:
    """Start scoring a block. Rare tokens are treated as unknown until their counts are looked up."""
    (hashes, lengths), all_rows = _tokenize(block), np.arange(len(block))
    tokens = _encode_tokens(top.words, hashes)
    row_idx = np.repeat(all_rows, lengths)
    acc = _ScoreAccumulator(top, block["row_key"].to_numpy(), lanes)
    counts = top.count_if_frequent(tokens)
    acc.add(all_rows, copies=None, n_tokens=lengths)
    acc.add(row_idx, n_known=counts > 0, base_score=np.log10(top.base(counts)))

    history = _build_history(tokens, lengths, top.max_depth)
    nodes, subtree_keys = top.locate(history)
    in_subtree = subtree_keys != 0
    top_idx = np.flatnonzero(subtree_keys == 0)
    yield acc.send(
        _FOR_BRANCHES,
        subtree_keys % top.shards,
        row_idx,
        tokens,
        *history,
        where=in_subtree,
    )
    states = top.state[nodes[top_idx]]
    yield from acc.finish_or_pass_on(
        row_idx[top_idx], tokens[top_idx], states, np.zeros(len(top_idx))
    )


def _score_in_subtree(lanes: int, top: TopTree, parcels: pa.Table) -> _Batches:
    yield from parcels.filter(
        np.isin(parcels["kind"], [_FOR_COUNTS, _SUMS])
    ).to_batches()
    subtree = _decode_subtree(parcels)
    counts = TokenNodeMap.of(*subtree.followers)
    for chunk in decode_messages_in_chunks(
        parcels, _FOR_BRANCHES, 2 + top.max_depth, keyed=True
    ):
        (row_idx, row_keys), tokens = pd.factorize(chunk[0]), chunk[1]
        states, nodes = subtree.states(top, chunk[2:])
        subtree_probs, backoff_weights = smooth_probabilities(
            subtree, counts, tokens, states
        )
        acc = _ScoreAccumulator(top, row_keys, lanes)
        acc.add(row_idx, score=np.log10(backoff_weights))
        yield from acc.finish_or_pass_on(
            row_idx, tokens, nodes, subtree_probs / backoff_weights
        )


def _score_with_counts(top: TopTree, parcels: pa.Table) -> _Batches:
    counts = TokenNodeMap.of(*decode_messages(parcels, _COUNTS, 3))
    for keys, tokens, nodes, offsets in decode_messages_in_chunks(
        parcels, _FOR_COUNTS, 4, keyed=True
    ):
        row_idx, row_keys = pd.factorize(keys)
        acc = _ScoreAccumulator(top, row_keys)
        acc.finish(counts, row_idx, tokens, nodes, offsets.view(float))
        yield pa.record_batch([row_keys, *acc.figures], _SCORES)
    for partial_sums in decode_messages_in_chunks(
        parcels, _SUMS, 1 + len(_FIGURES), keyed=True
    ):
        row_idx, row_keys = pd.factorize(partial_sums[0])
        acc = _ScoreAccumulator(top, row_keys)
        acc.add(row_idx, **dict(zip(_FIGURES, partial_sums[1:].view(float))))
        yield pa.record_batch([row_keys, *acc.figures], _SCORES)
