"""Pigeonring filter for Hamming distance search, based on Qin and Xiao.

The bits are split into m segments arranged in a ring. If two fingerprints differ in at most k bits,
there is a start from which every chain of l consecutive segments has at most l * k / m differences.
This is much more selective than the pigeonhole principle's single matching segment, and still has
no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np

from stayweave.llm.words import positions_within_runs, find_run_starts

# Buckets up to this size are searched together in a vectorized pass, larger ones individually.
_SMALL_BUCKET_SIZE = 128


class SegmentRing:
    """The set bits of `bits`, split into a ring. `num_segments` must exceed `max_distance`."""

    def __init__(self, bits: int, num_segments: int, max_distance: int) -> None:
        bit_masks = [1 << position for position in range(64) if bits >> position & 1]
        boundaries = [
            len(bit_masks) * i // num_segments for i in range(num_segments + 1)
        ]
        self.segments = [
            sum(bit_masks[start:end]) for start, end in zip(boundaries, boundaries[1:])
        ]
        self.budgets = [
            length * max_distance // num_segments
            for length in range(1, num_segments + 1)
        ]

    def keys(self, num_matching: int) -> list[tuple[int, int]]:
        """Return each possible (start, mask) for a chain's first `num_matching` matching segments.

        Each differing segment uses up error budget, which limits where the matching ones can be.
        """
        patterns = [
            positions
            for positions in combinations(
                range(num_matching + self.budgets[-1]), num_matching
            )
            if all(
                position - n <= self.budgets[max(position - 1, 0)]
                for n, position in enumerate(positions)
            )
        ]
        return [
            (start, sum(self._from(start)[position] for position in positions))
            for start in range(len(self.segments))
            for positions in patterns
        ]

    def chains(self, start: int) -> list[int]:
        """Return the mask of the longest chain from `start` for error budgets 0, 1, 2 and so on."""
        mask_by_budget = dict(zip(self.budgets, accumulate(self._from(start))))
        return [mask_by_budget[budget] for budget in range(self.budgets[-1])]

    def _from(self, start: int) -> list[int]:
        return self.segments[start:] + self.segments[:start]


class BucketSearch:
    """Finds connected components of fingerprints within `max_distance` in each bucket.

    `fingerprints` must be unsigned and sorted by `buckets`. `chains` has one row per fingerprint,
    holding the chain masks for its bucket's ring and start.
    """

    def __init__(
        self,
        buckets: np.ndarray,
        fingerprints: np.ndarray,
        chains: np.ndarray,
        max_distance: int,
    ) -> None:
        self._fingerprints = fingerprints
        self._chains = chains.T.copy()
        self._distance = max_distance
        self._starts = find_run_starts(buckets)
        self._sizes = np.diff(self._starts, append=len(buckets))
        self.candidates = self.full_checks = 0

    def leaders(self) -> np.ndarray:
        """Return, for each fingerprint, the smallest index in its connected component."""
        roots = np.arange(len(self._fingerprints))
        is_small = self._sizes <= _SMALL_BUCKET_SIZE
        for left, right in self._links_in(is_small):
            _union_groups(roots, left, right)
        for start, size in zip(self._starts[~is_small], self._sizes[~is_small]):
            self._flood(roots, np.arange(start, start + size))
        return roots

    def _near(self, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that pass every chain filter and the full distance check."""
        diff_bits = self._fingerprints[left] ^ self._fingerprints[right]
        remaining = np.arange(len(right))
        for budget, masks in enumerate(self._chains):
            remaining = remaining[
                np.bitwise_count(diff_bits[remaining] & masks[right[remaining]])
                <= budget
            ]
        self.candidates += len(right)
        self.full_checks += len(remaining)
        return remaining[np.bitwise_count(diff_bits[remaining]) <= self._distance]

    def _links_in(
        self, bucket_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the edges within the selected buckets, at index offsets 1, 2, 3 and so on."""
        num_following = (
            np.repeat(self._sizes * bucket_mask, self._sizes)
            - positions_within_runs(self._sizes)
            - 1
        )
        left = np.flatnonzero(num_following > 0)
        offset = 1
        while len(left):
            matched = left[self._near(left, left + offset)]
            yield matched, matched + offset
            left = left[num_following[left] > offset]
            offset = offset + 1

    def _flood(self, roots: np.ndarray, unvisited: np.ndarray) -> None:
        """Label components by breadth-first search, comparing only against unvisited nodes."""
        while len(unvisited):
            component = [unvisited[0]]
            unvisited = unvisited[1:]
            for member in component:
                neighbors = self._near(member, unvisited)
                if len(neighbors):
                    component.extend(unvisited[neighbors])
                    unvisited = np.delete(unvisited, neighbors)
            roots[component] = component[0]


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components at both ends of each edge in place, keeping the smallest root."""
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
