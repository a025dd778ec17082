"""Partition the bigrams of a corpus into shards of bounded size.

Each text is ASCII-lowercased, split into words and terminated with an end token, which also serves as the
context of the first word. Every token is therefore a context exactly once. Words are represented by 64-bit
hashes. Bigrams are partitioned by context; to limit skew, frequent contexts are salted across several shards
using the next word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargemart.llm.arrays import (
    factorize,
    build_list_array,
    lookup_sorted,
    serialize_arrays,
    run_offsets,
    hash_words,
)
from chargemart.llm.corpus import map_chunks, to_utf8_bytes

END_TOKEN = 0

# Bytes of text over which bigrams are pre-aggregated before the shuffle.
COMBINE_BYTES = 4 << 20

# Fraction of texts sampled to estimate sizes. Affects only how the work is partitioned.
PLANNING_FRACTION = 0.02

# A context is salted until each of its splits fills at most this fraction of a shard.
CONTEXT_FILL_RATIO = 1 / 8
MAX_SALTED_CONTEXTS = 1 << 20


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context hash and word hash of every token, and the token count of each text."""
    words, offsets = hash_words([text.lower() for text in to_utf8_bytes(texts)])
    words = np.insert(words.view(np.int64), offsets[1:], END_TOKEN)
    return np.roll(words, 1), words, np.diff(offsets) + 1


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning plan: the shard count, the sorted frequent contexts and the number of shards each one spans."""

    shards: int
    frequent: np.ndarray
    spans: np.ndarray

    @classmethod
    def plan(cls, texts_df: DataFrame, shard_bytes: int) -> ShardLayout:
        def count_contexts(chunk: pa.RecordBatch) -> dict:
            return dict(
                zip(
                    ("context", "tokens"),
                    np.unique(extract_bigrams(chunk["text"])[0], return_counts=True),
                )
            )

        num_shards = math.ceil(
            (texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1)
            / shard_bytes
        )
        sample_counts = {}
        if num_shards > 1:
            counts_df = map_chunks(
                texts_df.sample(PLANNING_FRACTION, seed=0),
                count_contexts,
                "context long, tokens long",
            )
            ranked_df = (
                counts_df.rollup("context")
                .agg(F.sum("tokens").alias("tokens"))
                .orderBy(F.desc("tokens"))
            )
            sample_counts = dict(
                ranked_df.take(
                    min(round(num_shards / CONTEXT_FILL_RATIO), MAX_SALTED_CONTEXTS) + 1
                )
            )
        tokens_per_split = sample_counts.pop(None, 0) / num_shards * CONTEXT_FILL_RATIO
        frequent_contexts = sorted(
            context
            for context, count in sample_counts.items()
            if count > tokens_per_split
        )
        spans = [
            min(math.ceil(sample_counts[context] / tokens_per_split), num_shards)
            for context in frequent_contexts
        ]
        return cls(
            num_shards, np.array(frequent_contexts, np.int64), np.array(spans, np.int64)
        )

    def shards_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return (
            contexts % self.shards
            + words % lookup_sorted(self.frequent, self.spans, contexts, 1)
        ) % self.shards

    def frequent_in(self, shard: int) -> np.ndarray:
        return self.frequent[
            (shard - self.frequent % self.shards) % self.shards < self.spans
        ]


@dataclass(frozen=True)
class BigramCounts:
    """The sorted distinct bigrams of a shard, with their counts.

    ``contexts`` and ``dishes`` (the next words) are indices into the sorted vocabulary ``words``, and
    ``customers`` holds the counts, following Chinese restaurant process (CRP) terminology.
    """

    words: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    customers: np.ndarray

    @classmethod
    def count(
        cls,
        contexts: np.ndarray,
        dishes: np.ndarray,
        weights: np.ndarray | None = None,
        also: np.ndarray = (),
    ) -> BigramCounts:
        """Aggregate counts by pair of word hashes. Words in ``also`` are added to the vocabulary even if unused."""
        words, word_indices = factorize(
            np.concatenate([contexts, dishes, np.asarray(also, np.int64)])
        )
        size = len(contexts)
        keys, inverse = np.unique(
            word_indices[:size] << 32 | word_indices[size : 2 * size],
            return_inverse=True,
        )
        counts = np.bincount(inverse, weights).astype(np.int64)
        return cls(words, (keys >> 32).astype(np.int32), keys.astype(np.int32), counts)

    def repeated(self) -> BigramCounts:
        """Return the bigrams with a count above 1, preserving order. A singleton always has exactly one CRP table."""
        mask = self.customers > 1
        return BigramCounts.count(
            self.words[self.contexts[mask]],
            self.words[self.dishes[mask]],
            self.customers[mask],
        )

    def sums(
        self, word_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum per-bigram values for each word, grouping by ``word_indices`` (either ``contexts`` or ``dishes``)."""
        return np.bincount(word_indices, values, len(self.words)).astype(np.int64)

    def packed(self) -> bytes:
        return serialize_arrays(**vars(self))


def group_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> dict:
    """Return one row per shard, collecting each column's values into a list in input order."""
    order = np.sort(shard_ids << 32 | np.arange(len(shard_ids))) & 0xFFFFFFFF
    offsets = run_offsets(shard_ids[order])
    return {"shard": shard_ids[order[offsets[:-1]]]} | {
        name: build_list_array(offsets, values[order])
        for name, values in columns.items()
    }
