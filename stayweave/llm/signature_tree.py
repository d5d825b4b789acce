"""Set similarity self-join over a bounded batch, using dual traversal of a signature tree."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np


@dataclass(slots=True)
class SignatureNode:
    """A tree node holding the bitwise OR of its subtree's token bitmaps and its set size range.

    Once all sets in the subtree are known to be connected, `group` is the index of one of them.
    """

    bitmap: int
    smallest: int
    largest: int
    group: int | None = None
    children: tuple[SignatureNode, SignatureNode] | None = None


class SignatureJoin:
    """Connects sets whose Jaccard similarity is at least `threshold`, using union-find.

    Sets with equal `labels` start in the same component. Each token shared by two or more sets has
    its own bit, so the overlap bound for a pair of nodes is exact when both are leaves.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], labels: Sequence[int], threshold: Fraction
    ) -> None:
        self._over = threshold.numerator
        self._under = threshold.denominator
        root_by_label: dict[int, int] = {}
        self._parents = [
            root_by_label.setdefault(label, i) for i, label in enumerate(labels)
        ]
        self.pairs_visited = 0
        leaves = [
            SignatureNode(bitmap, len(tokens), len(tokens), i)
            for i, (tokens, bitmap) in enumerate(zip(sets, _build_bitmaps(sets)))
        ]
        # Sets with the same first token tend to be similar, so sorting by it keeps bitmaps sparse.
        leaves.sort(key=lambda leaf: (sets[leaf.group][0], leaf.smallest))
        self._join_within(_build_tree(leaves))

    def group_of(self, index: int) -> int:
        """Return the union-find root of the component that contains the set at `index`."""
        parents = self._parents
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index

    def _join_within(self, node: SignatureNode) -> None:
        if node.children:
            left, right = node.children
            self._join_within(left)
            self._join_within(right)
            self._join(left, right)
            if self._connected(left, right):
                node.group = left.group

    def _join(self, node_a: SignatureNode, node_b: SignatureNode) -> None:
        self.pairs_visited += 1
        if self._connected(node_a, node_b) or not self._may_be_similar(node_a, node_b):
            return
        if node_a.children is None and node_b.children is None:
            self._parents[self.group_of(node_a.group)] = self.group_of(node_b.group)
        elif node_a.children:
            for child in node_a.children:
                self._join(node_b, child)
        else:
            for child in node_b.children:
                self._join(node_a, child)

    def _connected(self, node_a: SignatureNode, node_b: SignatureNode) -> bool:
        if node_a.group is None or node_b.group is None:
            return False
        return self.group_of(node_a.group) == self.group_of(node_b.group)

    def _may_be_similar(self, node_a: SignatureNode, node_b: SignatureNode) -> bool:
        overlap = min(
            (node_a.bitmap & node_b.bitmap).bit_count(), node_a.largest, node_b.largest
        )
        union = max(node_a.smallest, overlap) + max(node_b.smallest, overlap) - overlap
        return overlap * self._under >= union * self._over


def _build_bitmaps(sets: Sequence[np.ndarray]) -> list[int]:
    _, token_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bit_index = np.cumsum(is_shared) - 1
    num_bits = is_shared.sum()
    bitmaps = []
    for set_token_ids in np.split(
        token_ids, np.cumsum([len(tokens) for tokens in sets])[:-1]
    ):
        bits = np.zeros(num_bits, bool)
        bits[bit_index[set_token_ids[is_shared[set_token_ids]]]] = True
        bitmaps.append(int.from_bytes(np.packbits(bits).tobytes()))
    return bitmaps


def _build_tree(leaves: list[SignatureNode]) -> SignatureNode:
    if len(leaves) == 1:
        return leaves[0]
    left = _build_tree(leaves[: len(leaves) // 2])
    right = _build_tree(leaves[len(leaves) // 2 :])
    size_range = min(left.smallest, right.smallest), max(left.largest, right.largest)
    return SignatureNode(
        left.bitmap | right.bitmap, *size_range, children=(left, right)
    )
