"""Approximate substring search over word sequences under edit distance, using CGK embedding and sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a window. Each step emits the
current word, and a random bit derived from the step and the word decides whether to advance. Walks over
two windows a few edits apart tend to resynchronize, so their outputs are close in Hamming distance.
Each hash table samples a few steps of one walk; tables are added until the target recall is met.

Sequences are concatenated word hashes, each terminated by ``END_TOKEN``, which a walk never advances past.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from chargemart.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    slice_by_size,
)

END_TOKEN = np.uint64(0)
SAMPLED_STEPS = 4
TABLES_PER_WALK = 16

# An item is added to a table only if the sampled steps cover at least this many distinct word positions.
MIN_SAMPLED_WORDS = 3

# Walks diverge permanently after many edits, so long items are embedded in pieces but verified in full.
# At least one piece of a match has no more than its proportional share of the edits.
PIECE_WORDS = 64

# Items whose lengths are within this ratio are calibrated together, using this many simulated leaks.
SIZE_CLASS_RATIO = 1.5
CALIBRATION_LEAKS = 1000

VERIFY_BATCH_CELLS = 1 << 18


class _WalkStep(NamedTuple):
    """State at one step: each distinct walker's position and representative window, and each window's walker."""

    places: np.ndarray
    windows: np.ndarray
    walkers: np.ndarray


def embed_windows(
    words: np.ndarray, starts: np.ndarray, seed: int, steps: Collection[int]
) -> dict[int, _WalkStep]:
    """Embed the windows that begin at the sorted ``starts`` and return the walk state at the given steps.

    Walks that reach the same position are identical from then on, so merging them avoids most of the work.
    """
    multipliers = np.random.default_rng(seed).integers(
        2**64, size=max(steps) + 1, dtype=np.uint64
    ) | np.uint64(1)
    positions = starts
    windows = np.arange(len(starts))
    walkers, states, next_merge = windows, {}, 1
    for step, multiplier in enumerate(multipliers):
        if step == next_merge:
            is_distinct = np.append(True, positions[1:] != positions[:-1])
            distinct_idx = np.flatnonzero(is_distinct)
            positions = positions[distinct_idx]
            windows = windows[distinct_idx]
            walkers = (np.cumsum(is_distinct) - 1)[walkers]
            next_merge = 2 * step + 2
        if step in steps:
            states[step] = _WalkStep(positions, windows, walkers)
        positions = positions + ((words[positions] * multiplier) >> np.uint64(63)).view(
            np.int64
        )
    return states


@dataclass
class _HashTable:
    """LSH table of items, keyed by the words that one walk emits at the sampled steps.

    ``keys`` holds the prefix hash after each step, and ``leads`` the first sampled word's offset in its item.
    """

    steps: list[int]
    keys: np.ndarray
    items: np.ndarray
    leads: np.ndarray

    @cached_property
    def _sieve(self) -> tuple[np.ndarray, np.uint64]:
        """Bitmap prefilter over all prefix hashes, which rejects most windows within a step or two."""
        bits = (32 * self.keys.size + 1).bit_length()
        bitmap = np.zeros(1 << bits, dtype=bool)
        bitmap[self.keys >> np.uint64(64 - bits)] = True
        return bitmap, np.uint64(64 - bits)

    def probe(self, words: np.ndarray, embedded: dict[int, _WalkStep]) -> np.ndarray:
        """Return one column per collision: the item, the first sampled word's position, and its offset in the item."""
        bitmap, shift = self._sieve
        first_state = embedded[self.steps[0]]
        windows, keys = first_state.windows, words[first_state.places] * HASH_BASE
        for state in (embedded[step] for step in self.steps[1:]):
            passed = np.flatnonzero(bitmap[(keys >> shift).view(np.int64)])
            windows = windows[passed]
            keys = (
                keys[passed] + words[state.places[state.walkers[windows]]]
            ) * HASH_BASE
        low, high = (
            np.searchsorted(self.keys[-1], keys, side) for side in ("left", "right")
        )
        entries = concat_ranges(low, high - low)
        positions = np.repeat(
            first_state.places[first_state.walkers[windows]], high - low
        )
        return np.array([self.items[entries], positions, self.leads[entries]])


class ItemIndex:
    """LSH index that finds every exact match of an item, and matches at the edit limit with probability ``recall``."""

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        max_edit_rate: float,
        recall: float,
    ):
        self._words = words
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets) - 1
        self._allowed = np.floor(self._lengths * max_edit_rate + 1e-9).astype(np.int64)
        piece_counts = np.maximum(self._lengths // PIECE_WORDS, 1)
        self._piece_items = offsets_to_parent_indices(lengths_to_offsets(piece_counts))
        self._piece_starts = self._starts[
            self._piece_items
        ] + PIECE_WORDS * concat_ranges(np.zeros_like(piece_counts), piece_counts)
        self.tables: list[_HashTable] = []
        rng = np.random.default_rng(0)
        size_classes = np.floor(np.log(self._lengths) / np.log(SIZE_CLASS_RATIO))
        for size_class in np.unique(size_classes):
            self._calibrate(np.flatnonzero(size_classes == size_class), recall, rng)

    def search(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return (sequence, item, start, end, edits) rows with the closest window for each item found in a sequence."""
        items, positions, item_offsets = np.hstack(
            [np.empty((3, 0), np.int64), *self._collisions(words, 0)]
        )
        sequences = np.searchsorted(offsets, positions, side="right") - 1
        # Collisions from the same match give start estimates a few words apart. Round them to share one verification.
        starts = positions - item_offsets
        starts -= starts % (self._allowed[items] + 1)
        candidates = _sort_and_deduplicate(
            np.array([sequences, items, starts]), distinct=3
        )

        verified = [np.empty((5, 0), np.int64)]
        length_buckets = np.ceil(np.log2(self._lengths[candidates[1]]))
        for bucket in np.unique(length_buckets):
            bucket_candidates = candidates[:, length_buckets == bucket]
            for batch_slice in slice_by_size(
                self._lengths[bucket_candidates[1]], VERIFY_BATCH_CELLS
            ):
                verified.append(
                    self._verify(words, offsets, *bucket_candidates[:, batch_slice])
                )
        return _sort_and_deduplicate(np.hstack(verified), distinct=2)[[0, 1, 3, 4, 2]].T

    def _collisions(self, words: np.ndarray, first_table: int) -> Iterator[np.ndarray]:
        """Probe tables from ``first_table`` onward with the window at every word. A table's steps set the window size."""
        table_indices = range(first_table, len(self.tables))
        for seed in sorted({i // TABLES_PER_WALK for i in table_indices}):
            tables = [
                self.tables[i] for i in table_indices if i // TABLES_PER_WALK == seed
            ]
            embedded = embed_windows(
                words,
                np.arange(len(words)),
                seed,
                {step for table in tables for step in table.steps},
            )
            yield from (table.probe(words, embedded) for table in tables)

    def _calibrate(
        self, pending_items: np.ndarray, recall: float, rng: np.random.Generator
    ) -> None:
        """Add tables sized for these items until all are indexed and simulated leaks reach the target recall."""
        leaked_items = rng.choice(pending_items, CALIBRATION_LEAKS)
        leaks = [self._simulated_leak(item, rng) for item in leaked_items]
        words = np.concatenate(leaks)
        leak_ids = offsets_to_parent_indices(
            lengths_to_offsets([len(leak) for leak in leaks])
        )
        # Aim two standard errors above the target, since stopping at the first passing estimate biases it upward.
        recall_threshold = min(
            recall + 2 * np.sqrt(recall * (1 - recall) / CALIBRATION_LEAKS), 1.0
        )
        found = np.zeros(CALIBRATION_LEAKS, dtype=bool)
        num_probed = 0
        while True:
            for table, (items, positions, _) in zip(
                self.tables[num_probed:], self._collisions(words, num_probed)
            ):
                found[
                    leak_ids[positions][leaked_items[leak_ids[positions]] == items]
                ] = True
                pending_items = np.setdiff1d(pending_items, table.items)
            if found.mean() >= recall_threshold and not len(pending_items):
                return
            num_probed = len(self.tables)
            self._add_table(min(self._lengths[leaked_items].min(), PIECE_WORDS), rng)

    def _add_table(self, window_words: int, rng: np.random.Generator) -> None:
        """Add a table of the items long enough to cover its sampled steps. A walk averages two steps per word."""
        steps = sorted(
            rng.choice(2 * window_words, SAMPLED_STEPS, replace=False).tolist()
        )
        embedded = embed_windows(
            self._words, self._piece_starts, len(self.tables) // TABLES_PER_WALK, steps
        )
        positions = np.array([embedded[step].places for step in steps])
        has_min_words = (
            np.count_nonzero(np.diff(positions, axis=0), axis=0) + 1
            >= MIN_SAMPLED_WORDS
        )
        pieces = np.flatnonzero(
            has_min_words & (self._words[positions[-1]] != END_TOKEN)
        )
        keys = self._words[positions[:, pieces]] * HASH_BASE
        for row in range(1, len(keys)):
            keys[row] += keys[row - 1] * HASH_BASE
        order = np.argsort(keys[-1])
        items = self._piece_items[pieces[order]]
        self.tables.append(
            _HashTable(
                steps,
                keys[:, order],
                items,
                positions[0, pieces[order]] - self._starts[items],
            )
        )

    def _simulated_leak(self, item: int, rng: np.random.Generator) -> np.ndarray:
        """Apply the maximum allowed random edits to an item (truncated if long) and pad it with random words."""
        length = min(self._lengths[item], 4 * PIECE_WORDS)
        random_words = rng.integers(1, 2**64, (3, length), dtype=np.uint64)
        slots = np.array(
            [random_words[0], self._words[self._starts[item] :][:length]]
        ).T
        slot_mask = np.tile([False, True], (length, 1))
        substitute_delete_insert = np.array(
            [[True, False], [False, False], [True, True]]
        )
        edit_positions = rng.permutation(length)[
            : self._allowed[item] * length // self._lengths[item]
        ]
        slot_mask[edit_positions] = substitute_delete_insert[
            rng.integers(3, size=len(edit_positions))
        ]
        return np.concatenate(
            [random_words[1], slots[slot_mask], random_words[2], [END_TOKEN]]
        )

    def _verify(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        sequences: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Compute each candidate's exact edit distance to its best nearby window, keeping those within the limit.

        Returns the rows sequence, item, edits, start and end. Each dynamic programming cell stores
        ``edits * width + start``, so the best window's start is recovered along with its distance.
        """
        lengths = self._lengths[items]
        max_edits = self._allowed[items]
        region_starts = np.maximum(starts - max_edits, offsets[sequences])
        region_sizes = (
            np.minimum(starts + lengths + 2 * max_edits, offsets[sequences + 1] - 1)
            - region_starts
        )
        columns = np.arange(region_sizes.max() + 1)
        width = len(columns)
        region = words.take(region_starts[:, None] + columns[:-1], mode="clip")

        cells = np.tile(columns, (len(items), 1))
        last_row = cells.copy()
        for row in range(lengths.max()):
            mismatches = (
                region
                != self._words.take(self._starts[items] + row, mode="clip")[:, None]
            )
            substitution_costs = cells[:, :-1] + mismatches * width
            cells += width
            np.minimum(cells[:, 1:], substitution_costs, out=cells[:, 1:])
            cells = (
                np.minimum.accumulate(cells - columns * width, axis=1) + columns * width
            )
            last_row[lengths == row + 1] = cells[lengths == row + 1]

        match_ends = np.where(
            columns <= region_sizes[:, None], last_row, last_row.max() + 1
        ).argmin(axis=1)
        edits, match_starts = np.divmod(
            last_row[np.arange(len(items)), match_ends], width
        )
        base = region_starts - offsets[sequences]
        return np.array(
            [sequences, items, edits, base + match_starts, base + match_ends]
        )[:, edits <= max_edits]


def _sort_and_deduplicate(rows: np.ndarray, distinct: int) -> np.ndarray:
    """Sort the columns lexicographically and deduplicate on the leading ``distinct`` rows, keeping the first."""
    rows = rows[:, np.lexsort(rows[::-1])]
    return rows[:, run_offsets(*rows[:distinct])[:-1]]
