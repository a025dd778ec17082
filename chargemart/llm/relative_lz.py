"""Relative Lempel-Ziv parsing of a reference block's passages against the block itself."""

from __future__ import annotations

import numpy as np

from chargemart.llm.arrays import offsets_to_parent_indices, concat_ranges, run_offsets


class ReferenceBlock:
    """Concatenated passages of word ids, indexed by a suffix array.

    Each passage ends in a unique sentinel, so matches cannot cross passage boundaries.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        passage_ids = np.arange(len(offsets) - 1)
        self.starts = offsets[:-1] + passage_ids
        self.ends = offsets[1:] + passage_ids
        rank = np.insert(
            words.astype(np.int64) + len(passage_ids), offsets[1:], passage_ids
        )

        # Prefix doubling. Two positions have the same rank at level k if their next 2 ** k symbols match.
        self._levels: list[np.ndarray] = []
        while not self._levels or rank.max() < len(rank) - 1:
            keys = rank << 32 | np.roll(rank, -(1 << len(self._levels)))
            self._levels.append(rank.astype(np.int32))
            self._suffixes = np.argsort(keys)
            rank[self._suffixes] = offsets_to_parent_indices(
                run_offsets(keys[self._suffixes])
            )
        self._slots = rank

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match at any other position in the block."""
        max_lengths = np.zeros(len(positions), np.int64)
        for direction in (-1, 1):
            neighbors = self._suffixes[
                (self._slots[positions] + direction) % len(self._suffixes)
            ]
            lengths = np.zeros_like(max_lengths)
            for level, rank in reversed(list(enumerate(self._levels))):
                lengths += (rank[positions + lengths] == rank[neighbors + lengths]) * (
                    1 << level
                )
            max_lengths = np.maximum(max_lengths, lengths)
        return max_lengths

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Greedily parse all passages and return factor starts and ends in order. A unique word is its own factor."""
        factor_ends = np.zeros(len(self._suffixes), np.int64)
        cursors, limits = self.starts, self.ends
        while len(cursors):
            factor_ends[cursors] = next_cursors = cursors + np.maximum(
                self.longest_match(cursors), 1
            )
            cursors = next_cursors[next_cursors < limits]
            limits = limits[next_cursors < limits]
        starts = np.flatnonzero(factor_ends)
        return starts, factor_ends[starts]

    def duplicate_spans(
        self, min_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (passage, start, end) arrays of spans covering every repeated sequence of ``min_words`` words.

        Factors of at least that length qualify directly. The greedy parse can also split a repeat across two
        factors (never three, as the middle one would then be longer), so factor boundaries are checked too.
        """
        starts, ends = self.factors()
        first_starts = np.maximum(starts[:-1], ends[:-1] - min_words) + 1
        last_starts = np.minimum(ends[:-1] - 1, ends[1:] - min_words)
        crossing_starts = concat_ranges(
            first_starts,
            np.maximum(last_starts - first_starts + 1, 0) * (ends[:-1] == starts[1:]),
        )
        starts = np.append(starts[ends - starts >= min_words], crossing_starts)
        ends = starts + self.longest_match(starts)

        is_long = ends - starts >= min_words
        passage_ids = np.searchsorted(self.starts, starts[is_long], side="right") - 1
        return (
            passage_ids,
            starts[is_long] - self.starts[passage_ids],
            ends[is_long] - self.starts[passage_ids],
        )
