"""A hierarchical index for Hamming search over 64-bit fingerprints (Tang et al., 2015).

Fingerprints adjacent in Gray code order differ in few bits, so consecutive runs share many. Each tree node
stores the bits common to all its descendants that no ancestor already stores. A search accumulates the
Hamming distance over those bits as it descends, and prunes a subtree once the distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from chargemart.llm.arrays import offsets_to_parent_indices, concat_ranges, run_offsets

FAN_OUT = 4

# Approximate number of (query, node) pairs that a search holds in memory per level.
FRONTIER_SIZE = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


@dataclass
class _Level:
    """One tree level: each node's bit mask and pattern, last leaf, and child offsets into the level below."""

    masks: np.ndarray
    patterns: np.ndarray
    last_leaves: np.ndarray
    children: np.ndarray | None = None


class GrayIndex:
    """Index with one tree per bucket of fingerprints. All trees are built and searched together."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        self._order = np.lexsort((gray_rank(fingerprints), buckets))
        self._leaves = fingerprints[self._order]
        self._trees = tree_ids = offsets_to_parent_indices(
            run_offsets(buckets[self._order])
        )
        self._levels = [
            _Level(~np.zeros_like(self._leaves), self._leaves, np.arange(len(tree_ids)))
        ]
        while len(tree_offsets := run_offsets(tree_ids)) <= len(tree_ids):
            children = run_offsets(
                tree_ids, (np.arange(len(tree_ids)) - tree_offsets[tree_ids]) // FAN_OUT
            )
            self._levels.append(self._factor_out(self._levels[-1], children))
            tree_ids = tree_ids[children[:-1]]

    @staticmethod
    def _factor_out(level: _Level, children: np.ndarray) -> _Level:
        """Move the bits shared by each group of sibling nodes to a new parent."""
        ones = np.bitwise_and.reduceat(level.masks & level.patterns, children[:-1])
        zeros = np.bitwise_and.reduceat(level.masks & ~level.patterns, children[:-1])
        level.masks = level.masks & ~np.repeat(ones | zeros, np.diff(children))
        return _Level(ones | zeros, ones, level.last_leaves[children[1:] - 1], children)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for all fingerprints in the same bucket within Hamming distance ``max_distance``."""
        queries = np.arange(len(self._leaves))
        stack = [
            (
                len(self._levels) - 1,
                queries,
                self._trees,
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            depth, queries, nodes, distances = stack.pop()
            level = self._levels[depth]
            differing_bits = (
                self._leaves[queries] ^ level.patterns[nodes]
            ) & level.masks[nodes]
            distances = distances + np.bitwise_count(differing_bits)
            candidates = np.flatnonzero(
                (distances <= max_distance) & (level.last_leaves[nodes] > queries)
            )
            for start in range(0, len(candidates), FRONTIER_SIZE):
                batch = candidates[start : start + FRONTIER_SIZE]
                if depth == 0:
                    yield self._order[queries[batch]], self._order[nodes[batch]]
                    continue
                child_starts = level.children[nodes[batch]]
                child_counts = level.children[nodes[batch] + 1] - child_starts
                batch = np.repeat(batch, child_counts)
                stack.append(
                    (
                        depth - 1,
                        queries[batch],
                        concat_ranges(child_starts, child_counts),
                        distances[batch],
                    )
                )
