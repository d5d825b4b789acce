"""Task-local parts of a probabilistic suffix tree: the shared top tree and per-shard subtrees.

Both index their nodes from the root, 0. Each node is a context, and its `parent` is that context
without the oldest token. `total` and `types` count the total and distinct tokens that follow it.
A `history` array has one column per token and one row per lookback step, padded with `NO_WORD`
before the start of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from stayweave.llm.words import chain, mix64, hash_pairs

DISCOUNT = 0.9
ROOT = 0
NO_WORD = 0


@dataclass(frozen=True)
class TokenNodeMap:
    """Lookup table keyed by (token, node). The last of `values` is the default for missing keys."""

    pairs: pd.Index
    values: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, nodes: np.ndarray, values: np.ndarray, other=0
    ) -> TokenNodeMap:
        return cls(pd.Index(hash_pairs(tokens, nodes)), np.append(values, other))

    def __call__(self, tokens: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        return self.values[self.pairs.get_indexer(hash_pairs(tokens, nodes))]


@dataclass(frozen=True)
class TopTree:
    """The frequent tokens, frequent contexts and largest counts, shared by all tasks.

    Frequent `words` have ids starting at 1; any other token is identified by its hash.
    `word_counts` and `word_nodes` map a word id to its count and its context node. Their first and
    last entries are sentinels for all other tokens. For each node, `newest` is its most recent
    token and `state` is the longest retained context among the node and its ancestors.
    """

    shards: int
    max_depth: int
    words: pd.Index
    word_counts: np.ndarray
    word_nodes: np.ndarray
    keys: pd.Index
    parent: np.ndarray
    depth: np.ndarray
    newest: np.ndarray
    total: np.ndarray
    types: np.ndarray
    state: np.ndarray | None = None
    common_pairs: pd.Index | None = None
    common_counts: np.ndarray | None = None

    @property
    def common(self) -> TokenNodeMap:
        return TokenNodeMap(self.common_pairs, self.common_counts)

    def count_if_frequent(self, tokens: np.ndarray) -> np.ndarray:
        return self.word_counts.take(tokens, mode="clip")

    def is_word_count(self, tokens: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return whether each (token, node) count is stored in `word_counts` instead of a shard."""
        return (nodes == ROOT) & (self.count_if_frequent(tokens) > 0)

    def base(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return the root probability, with add-one smoothing that includes the unknown token."""
        return (counts - left_out + 1) / (
            self.total[ROOT] - left_out + self.types[ROOT] + 1
        )

    def locate(self, history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's deepest matching node and the branch key below it (0 if none)."""
        # Nearly all tokens stop at the first step, where an array lookup is faster than hashing.
        nodes = self.word_nodes.take(history[0], mode="clip")
        branch_keys = mix64(history[0])
        unresolved = np.flatnonzero(nodes < 0)
        nodes[unresolved] = np.maximum(
            self.keys.get_indexer(branch_keys[unresolved]), ROOT
        )
        active = np.flatnonzero(nodes != ROOT)
        keys, branch_keys[active] = branch_keys[active], 0
        for words in history[1:]:
            words = words[active]
            keys = np.where(words == NO_WORD, 0, chain(keys, words))
            matches = self.keys.get_indexer(keys)
            branch_keys[active] = np.where(matches < 0, keys, 0)
            in_tree = np.flatnonzero(matches > ROOT)
            active, keys = active[in_tree], keys[in_tree]
            nodes[active] = matches[in_tree]
        return nodes, branch_keys

    def home(self, tokens: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the shard that stores each token's counts at a node and its ancestors.

        A frequent token needs no root count in its shard, so it is salted with the preceding token.
        """
        salt = np.where(self.count_if_frequent(tokens) > 0, self.newest[nodes], NO_WORD)
        return chain(tokens, salt) % self.shards

    def covers(self, tokens: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return whether `common` suffices. Ancestor counts are no smaller, so it has them too."""
        covered = self.is_word_count(tokens, nodes)
        remaining = np.flatnonzero(~covered)
        covered[remaining] = self.common(tokens[remaining], nodes[remaining]) > 0
        return covered

    def estimate(
        self,
        counts: TokenNodeMap,
        tokens: np.ndarray,
        nodes: np.ndarray,
        left_out: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability at its node and its root count (0 if it is frequent)."""
        probs, backoff_weight = smooth_probabilities(
            self, counts, tokens, nodes, left_out
        )
        frequent_counts = self.count_if_frequent(tokens)
        rare_counts = np.zeros(len(tokens), np.int64)
        rare_idx = np.flatnonzero(frequent_counts == 0)
        rare_counts[rare_idx] = counts(tokens[rare_idx], ROOT)
        return (
            probs + backoff_weight * self.base(frequent_counts + rare_counts, left_out),
            rare_counts,
        )


class ShardSubtree:
    """A shard's contexts below the top tree, stored as one tree whose root represents the top tree.

    The rows of `contexts` are `key`, `parent`, `depth`, the top-tree `node` that the context
    descends from, and the `retained` flag. The rows of `followers` are token, context and count.
    """

    def __init__(self, contexts: np.ndarray, followers: np.ndarray) -> None:
        self.contexts = contexts
        self.followers = followers
        with_root = np.insert(contexts, ROOT, 0, axis=1)
        self.key, self.parent, self.depth, self.node, self.retained = with_root
        self.total = np.bincount(followers[1], followers[2], len(self.key))
        self.types = np.bincount(followers[1], minlength=len(self.key))

    @classmethod
    def count(
        cls,
        top_tree: TopTree,
        tokens: np.ndarray,
        history: np.ndarray,
        min_count: int,
        min_repeats: int,
    ) -> ShardSubtree:
        """Build a subtree of contexts seen `min_count` times, `min_repeats` before one token."""
        nodes, keys = top_tree.locate(history)
        active = np.arange(len(keys))
        depths = top_tree.depth[nodes] + 1
        parents = np.zeros_like(nodes)
        contexts, followers, n_contexts = [], [], 0
        for _ in history:
            codes, key_positions = number(keys)
            frequent = np.flatnonzero((np.bincount(codes) >= min_count)[codes])
            next_tokens, context_ids, counts = count_token_node_pairs(
                tokens[active[frequent]], codes[frequent]
            )
            keep_mask = np.zeros(len(key_positions), bool)
            keep_mask[context_ids[counts >= min_repeats]] = True
            new_ids = n_contexts + np.cumsum(keep_mask)
            selected = key_positions[keep_mask]
            fields = (
                keys[selected],
                parents[active[selected]],
                depths[selected],
                nodes[active[selected]],
            )
            contexts.append(np.stack([*fields, np.zeros_like(selected)]))
            pair_idx = np.flatnonzero(keep_mask[context_ids])
            followers.append(
                np.stack(
                    [
                        next_tokens[pair_idx],
                        new_ids[context_ids[pair_idx]],
                        counts[pair_idx],
                    ]
                )
            )
            remaining = np.flatnonzero(keep_mask[codes])
            n_contexts = n_contexts + len(selected)
            parents[active[remaining]] = new_ids[codes[remaining]]
            active, keys, depths = _extend_contexts(
                history, active[remaining], keys[remaining], depths[remaining]
            )
        return cls(np.hstack(contexts), np.hstack(followers))

    def repeated(self) -> tuple[np.ndarray, ...]:
        """Return the (token, top-tree node) pairs whose probabilities `tested` needs.

        Under leave-one-out, a token seen only once in a branch gets all of its probability from the
        top tree, and that factor cancels in the divergence.
        """
        tokens, context_ids, _ = self.followers.compress(self.followers[2] > 1, axis=1)
        return count_token_node_pairs(tokens, self.node[context_ids])[:2]

    def tested(self, top_probs: TokenNodeMap, min_divergence: float) -> ShardSubtree:
        """Prune to the contexts that reach `min_divergence` and the ancestors that smooth them."""
        tokens, context_ids, counts = self.followers
        probs, backoff_weight = smooth_probabilities(
            self, TokenNodeMap.of(*self.followers), tokens, self.parent[context_ids], 1
        )
        parent_probs = probs + backoff_weight * top_probs(
            tokens, self.node[context_ids]
        )
        retained = (
            divergences(self, context_ids, counts, parent_probs) >= min_divergence
        )
        keep_mask = retained.copy()
        for _ in range(self.depth.max()):
            keep_mask[self.parent[keep_mask]] = True
        keep_mask[ROOT] = False
        new_ids = np.cumsum(keep_mask)
        contexts = np.stack(
            [self.key, new_ids[self.parent], self.depth, self.node, retained]
        )
        followers = np.stack([tokens, new_ids[context_ids], counts])
        return ShardSubtree(
            contexts[:, keep_mask], followers.compress(keep_mask[context_ids], axis=1)
        )

    def states(
        self, top_tree: TopTree, history: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's longest retained subtree context and its top-tree backoff node."""
        nodes, keys = top_tree.locate(history)
        active = np.arange(len(keys))
        depths = top_tree.depth[nodes] + 1
        states = np.zeros_like(nodes)
        key_index = pd.Index(self.key)
        while len(active):
            matches = key_index.get_indexer(keys)
            in_tree = np.flatnonzero(matches > ROOT)
            active = active[in_tree]
            matches = matches[in_tree]
            states[active] = np.where(self.retained[matches], matches, states[active])
            active, keys, depths = _extend_contexts(
                history, active, keys[in_tree], depths[in_tree]
            )
        return states, np.where(states == ROOT, top_tree.state[nodes], nodes)


def smooth_probabilities(
    tree: TopTree | ShardSubtree,
    counts: TokenNodeMap,
    tokens: np.ndarray,
    nodes: np.ndarray,
    left_out: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's probability mass from non-root nodes and the root's backoff weight."""
    probs = np.zeros(len(tokens))
    backoff_weight = np.ones(len(tokens))
    active = np.flatnonzero(nodes != ROOT)
    nodes = nodes[active]
    while len(active):
        discounted_probs, node_backoff = _apply_discount(
            tree, nodes, counts(tokens[active], nodes), left_out
        )
        probs[active] += backoff_weight[active] * discounted_probs
        backoff_weight[active] *= node_backoff
        nodes = tree.parent[nodes]
        non_root = np.flatnonzero(nodes != ROOT)
        active, nodes = active[non_root], nodes[non_root]
    return probs, backoff_weight


def divergences(
    tree: TopTree | ShardSubtree,
    nodes: np.ndarray,
    counts: np.ndarray,
    parent_probs: np.ndarray,
) -> np.ndarray:
    """Return each node's leave-one-out log-likelihood gain over its parent context."""
    discounted_probs, backoff_weight = _apply_discount(tree, nodes, counts, left_out=1)
    return np.bincount(
        nodes,
        counts * np.log(discounted_probs / parent_probs + backoff_weight),
        len(tree.parent),
    )


def number(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize `keys`, returning each key's code and one position at which each code occurs."""
    codes, uniques = pd.factorize(keys, size_hint=len(keys) // 3 + 1)
    positions = np.empty(len(uniques), np.int64)
    positions[codes] = np.arange(len(keys))
    return codes, positions


def count_token_node_pairs(
    tokens: np.ndarray, nodes: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (token, node) pairs with their occurrence counts or summed `counts`."""
    codes, positions = number(hash_pairs(tokens, nodes))
    return (
        tokens[positions],
        nodes[positions],
        np.bincount(codes, counts).astype(np.int64),
    )


def _apply_discount(
    tree: TopTree | ShardSubtree, nodes: np.ndarray, counts: np.ndarray, left_out: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's probability after absolute discounting and its node's backoff weight."""
    total = tree.total[nodes]
    types = tree.types[nodes]
    if left_out:
        counts, total, types = counts - 1, total - 1, types - (counts == 1)
    return np.maximum(counts - DISCOUNT, 0) / total, DISCOUNT * types / total


def _extend_contexts(
    history: np.ndarray, active: np.ndarray, keys: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend each context by one older token, dropping contexts with no history left."""
    words = history[np.minimum(depths, len(history) - 1), active]
    extendable = np.flatnonzero((depths < len(history)) & (words != NO_WORD))
    return (
        active[extendable],
        chain(keys[extendable], words[extendable]),
        depths[extendable] + 1,
    )
