"""An interpolated Kneser-Ney character n-gram model for one language, stored in sorted hash arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chargemart.llm.arrays import (
    HASH_BASE,
    lookup_sorted,
    lengths_to_offsets,
    encode_characters,
)

BLANK, START = ord(" "), 0

# The base case of the recursion is a uniform distribution over roughly the number of Unicode letters in use.
ALPHABET_SIZE = 1 << 16


@dataclass(frozen=True)
class NGrams:
    """The ``distinct`` n-grams in a batch of texts, and the index of the n-gram ending at each predicted symbol."""

    distinct: np.ndarray
    occurrences: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], order: int) -> NGrams:
        """Extract n-grams over lowercased words, each followed by one space. Digits and punctuation count as spaces."""
        symbols, offsets = encode_characters(
            [f"{' ' * order}{text} " for text in texts], _encode_character, np.uint32
        )
        is_target = symbols != BLANK
        is_target[1:] |= is_target[:-1].copy()
        padding = offsets[:-1, None] + np.arange(order)
        symbols[padding[:, :-1]] = START
        keep_mask = is_target.copy()
        keep_mask[padding] = True

        windows = sliding_window_view(symbols[keep_mask], order)
        target_indices = np.flatnonzero(is_target[keep_mask][order - 1 :])
        keys, occurrences = np.unique(
            ngram_keys(windows)[target_indices], return_inverse=True
        )
        unique_indices = np.empty(len(keys), np.intp)
        unique_indices[occurrences] = target_indices
        return cls(
            windows[unique_indices],
            occurrences,
            lengths_to_offsets(
                np.add.reduceat(is_target, offsets[:-1], dtype=np.int64)
            ),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class NGramLevel:
    """Parameters for one order: each n-gram's discounted probability and each context's backoff weight."""

    grams: np.ndarray
    masses: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


def ngram_keys(grams: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        keys += column
        keys *= HASH_BASE
    return keys.view(np.int64)


def fit_levels(text_ngrams: NGrams) -> list[NGramLevel]:
    """Fit all levels, returning unigrams first. The highest order uses raw counts; lower orders use continuation counts."""
    grams = text_ngrams.distinct
    counts = np.bincount(text_ngrams.occurrences)
    levels = []
    while grams.shape[1]:
        n1 = np.count_nonzero(counts == 1)
        n2 = np.count_nonzero(counts == 2)
        discount = (n1 + 1) / (n1 + 2 * n2 + 2)
        contexts, context_ids = np.unique(
            ngram_keys(grams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        backoffs = discount * np.bincount(context_ids) / totals
        levels.append(
            NGramLevel(
                ngram_keys(grams),
                (counts - discount) / totals[context_ids],
                contexts,
                backoffs,
            )
        )
        _, unique_indices, counts = np.unique(
            ngram_keys(grams[:, 1:]), return_index=True, return_counts=True
        )
        grams = grams[unique_indices, 1:]
    return levels[::-1]


def ngram_probabilities(levels: Sequence[NGramLevel], grams: np.ndarray) -> np.ndarray:
    """Return the conditional probability of each n-gram's last symbol given its context."""
    result = np.full(len(grams), 1 / ALPHABET_SIZE)
    for order, level in enumerate(levels, 1):
        mass = lookup_sorted(
            level.grams, level.masses, ngram_keys(grams[:, -order:]), 0.0
        )
        result = (
            mass
            + lookup_sorted(
                level.contexts, level.backoffs, ngram_keys(grams[:, -order:-1]), 1.0
            )
            * result
        )
    return result


def cross_entropies(levels: Sequence[NGramLevel], text_ngrams: NGrams) -> np.ndarray:
    """Return each text's cross-entropy in bits per symbol, or 0 if it has no symbols."""
    neg_log_probs = np.append(
        -np.log2(ngram_probabilities(levels, text_ngrams.distinct))[
            text_ngrams.occurrences
        ],
        0,
    )
    return (
        np.add.reduceat(neg_log_probs, text_ngrams.offsets[:-1])
        * (text_ngrams.lengths > 0)
        / np.maximum(text_ngrams.lengths, 1)
    )


def _encode_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else BLANK
    )
