"""Train a hierarchical Pitman-Yor bigram model (Teh, 2006) on a full corpus with distributed Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that
follow it. Each of its tables adds a customer to a parent restaurant shared by all contexts. The parent's base
distribution is uniform over the vocabulary plus one unknown word. A Gibbs sweep has two parallelized stages:

1. Per bigram shard: resample table counts, given the contexts' auxiliary variables and the words' parent weights.
2. Per word: sum table counts across shards, then resample its parent table count, auxiliary variable and weight.

Only a few aggregates are collected to the driver. The vocabulary and bigrams stay distributed regardless of size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargemart.llm.arrays import serialize_arrays, deserialize_arrays
from chargemart.llm.bigram_shards import (
    COMBINE_BYTES,
    ShardLayout,
    BigramCounts,
    extract_bigrams,
    group_by_shard,
)
from chargemart.llm.corpus import (
    flatten_column,
    map_chunks,
    null_to_empty,
    to_arrow_table,
)
from chargemart.llm.seating import PitmanYorPrior
from chargemart.runtime import materialize_to_parquet, temporary_spool


@dataclass(frozen=True)
class BigramModel:
    """Predictive probabilities averaged over the samples, in back-off form.

    ``parts`` are DataFrames of (shard, model); part ``n`` holds the shards where ``shard % len(parts) == n``.
    """

    layout: ShardLayout
    parts: list[DataFrame]
    tokens: int
    vocabulary: int
    unknown_probability: float


def train_bigram_model(
    docs: DataFrame,
    context_prior: PitmanYorPrior = PitmanYorPrior(discount=0.75, strength=1.0),
    parent_prior: PitmanYorPrior = PitmanYorPrior(discount=0.75, strength=1.0),
    *,
    burn_in: int = 3,
    samples: int = 3,
    text_col: str = "text",
    shard_bytes: int = 8 << 20,
    passes: int = 3,
) -> BigramModel:
    """Run Gibbs sampling over all tokens in the corpus and average the predictions of the last ``samples`` sweeps.

    Null texts are treated as empty, and every duplicate row is counted. Each task holds the bigrams of about
    ``shard_bytes`` of text. Shards are finalized, and later scored, in up to ``passes`` passes: each extra pass
    costs a scan but lowers peak shuffle disk usage. Both settings affect the model only through its random draws.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("needs burn_in >= 0 and samples >= 1")
    texts = docs.select(null_to_empty(text_col).alias("text"))
    layout = ShardLayout.plan(texts, shard_bytes)
    passes = min(passes, layout.shards)
    with temporary_spool(docs.sparkSession) as materialize:
        shards = materialize(_count_pairs(texts, layout))
        word_counts = materialize(_count_words(shards))
        num_tokens, vocab_size = word_counts.agg(
            F.zeroifnull(F.sum("customers")), F.count("*")
        ).first()
        sampler = _GibbsSampler(context_prior, parent_prior, vocab_size, burn_in)

        # Words that occur once have fixed table counts, so exclude them from the sweeps.
        initial_cols = {
            "more_tables": F.lit(0),
            "more_sent": F.lit(0),
            "history": F.array().cast("array<float>"),
        }
        state = sampler.seat_parent(
            word_counts.filter(F.col("customers") > 1).withColumns(initial_cols),
            materialize,
        )
        shard_vocabs = materialize(_shard_vocabularies(shards, "repeated"))
        for _ in range(burn_in + samples):
            state = sampler.seat_parent(
                sampler.seat_contexts(shards, shard_vocabs, state), materialize
            )
        shard_groups = (
            shards.filter(F.col("shard") % passes == pass_index)
            for pass_index in range(passes)
        )
        parts = [
            materialize_to_parquet(sampler.average(shard_group, state))
            for shard_group in shard_groups
        ]
    unknown_prob = np.mean(
        [totals.probability(0.0) for totals in sampler.totals[burn_in + 1 :]]
    )
    return BigramModel(layout, parts, num_tokens, vocab_size, float(unknown_prob))


@dataclass(frozen=True)
class _ParentTotals:
    """Parent aggregates after a sweep: table count, per-word new-table weight, and mass and weight normalizers."""

    tables: int
    spare: float
    all_masses: float
    all_weights: float

    def probability(self, masses: np.ndarray | float) -> np.ndarray | float:
        return (masses + self.spare) / self.all_masses


@dataclass
class _GibbsSampler:
    """Gibbs update steps. The sampler state is a DataFrame with one row per word.

    As a context, a word has ``customers``, ``tables`` and an auxiliary variable, ``pull``. As a next word (dish),
    it has a parent customer count, ``sent``; ``mass`` is that count after discounting, and ``weight`` is drawn
    from Gamma(mass). ``tables`` and ``sent`` assume one table per bigram; each sweep samples the extra counts
    ``more_tables`` and ``more_sent``. For each sweep after burn-in, ``history`` records the initial auxiliary
    variable and weight, and the resulting table count and mass.
    """

    contexts: PitmanYorPrior
    parent: PitmanYorPrior
    vocabulary: int
    burn_in: int
    totals: list[_ParentTotals] = field(default_factory=list)

    def seat_contexts(
        self, shards: DataFrame, shard_vocabs: DataFrame, state: DataFrame
    ) -> DataFrame:
        sweep = len(self.totals) - 1
        schema = StructType.fromDDL("word long, more_tables long, more_sent long")

        def resample_shard(shard: pa.Table, vocab: pa.Table) -> pa.Table:
            bigrams = BigramCounts(**deserialize_arrays(shard["repeated"][0]))
            vocab = vocab.sort_by("word")
            extra = (
                self._draw_tables(
                    shard,
                    sweep,
                    bigrams,
                    vocab["pull"].to_numpy(),
                    vocab["weight"].to_numpy(),
                )
                - 1
            )
            tables = bigrams.sums(bigrams.contexts, extra)
            parent_counts = bigrams.sums(bigrams.dishes, extra)
            mask = tables + parent_counts > 0
            return to_arrow_table(
                {
                    "word": bigrams.words[mask],
                    "more_tables": tables[mask],
                    "more_sent": parent_counts[mask],
                },
                schema,
            )

        vocab_state = shard_vocabs.join(state.select("word", "pull", "weight"), "word")
        resampled = _cogroup_by_shard(
            shards.select("shard", "repeated"), vocab_state, resample_shard, schema
        )
        extra_counts = resampled.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("more_tables", "more_sent"))
        )
        return state.join(extra_counts, "word", "left").fillna(
            0, ["more_tables", "more_sent"]
        )

    def seat_parent(
        self, word_counts: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        sweep = len(self.totals)
        prev_tables = self.totals[-1].tables if self.totals else self.vocabulary
        rate = self.parent.draw_pull(prev_tables, np.random.default_rng(sweep)) / (
            self.vocabulary + 1
        )
        static_cols = ("word", "customers", "tables", "sent")
        sampled_ddl = "parent_tables long, mass float, weight float, pull float, history array<float>"
        schema = StructType.fromDDL(
            ", ".join([*(f"{name} long" for name in static_cols), sampled_ddl])
        )

        def resample_words(words: pa.RecordBatch) -> pa.Table:
            rng = np.random.default_rng([sweep, 2, abs(words["word"][0].as_py())])
            tables, parent_counts = (
                words[name].to_numpy() + words[f"more_{name}"].to_numpy()
                for name in ("tables", "sent")
            )
            parent_tables = self.parent.draw_tables(
                parent_counts, np.full(len(parent_counts), rate), rng
            )
            mass = parent_counts - self.parent.discount * parent_tables
            history = words["history"]
            if sweep > self.burn_in:
                prev_history = history.flatten().to_numpy().reshape(len(words), -1)
                rows = np.column_stack(
                    [prev_history, words["pull"], words["weight"], tables, mass]
                ).astype(np.float32)
                history = pa.FixedSizeListArray.from_arrays(
                    rows.ravel(), rows.shape[1]
                ).cast(history.type)
            draws = {
                "weight": rng.gamma(mass),
                "pull": self.contexts.draw_pull(tables, rng),
            }
            updates = {"parent_tables": parent_tables, "mass": mass, "history": history}
            return to_arrow_table(
                {name: words[name] for name in static_cols} | draws | updates, schema
            )

        state = materialize(
            word_counts.mapInArrow(
                lambda batches: (
                    resample_words(batch).to_batches()[0] for batch in batches
                ),
                schema,
            )
        )
        sums = [
            F.zeroifnull(F.sum(name)) for name in ("parent_tables", "mass", "weight")
        ]
        num_sampled, tables, total_mass, total_weight = state.agg(
            F.count("*"), *sums
        ).first()
        num_singletons = self.vocabulary - num_sampled
        new_table_weight = self.parent.new_table_weight(tables + num_singletons)
        base_mass = new_table_weight / (self.vocabulary + 1)
        residual = new_table_weight + num_singletons * (1 - self.parent.discount)
        self.totals.append(
            _ParentTotals(
                tables + num_singletons,
                base_mass,
                total_mass + residual,
                total_weight + residual,
            )
        )
        return state

    def average(self, shards: DataFrame, state: DataFrame) -> DataFrame:
        """Build each shard's ``model``, whose terms sum to a text's log10 probability.

        Each token contributes its word's ``base``: its log parent probability plus its log back-off weight as a
        context. A bigram seen in training also contributes a ``bonus`` that corrects this to the mean prediction.
        """
        schema = StructType.fromDDL("shard long, model binary")
        prior = self.contexts
        sweeps = range(self.burn_in, len(self.totals) - 1)

        def average_shard(shard: pa.Table, vocab: pa.Table) -> pa.Table:
            bigrams = BigramCounts(**deserialize_arrays(shard["pairs"][0]))
            sampled_indices = np.searchsorted(bigrams.words, vocab["word"].to_numpy())
            customers = np.ones(len(bigrams.words), np.int64)
            customers[sampled_indices] = vocab["customers"].to_numpy()
            history = np.tile(
                [1.0, 1.0, 1.0, 1 - self.parent.discount],
                (len(bigrams.words), len(sweeps), 1),
            )
            history[sampled_indices] = flatten_column(vocab, "history").reshape(
                -1, len(sweeps), 4
            )

            bigram_mass = np.zeros(len(bigrams.customers))
            mean_parent_probs = 0
            backoff = 0
            for sweep, (aux_vars, weights, tables, masses) in zip(
                sweeps, history.transpose(1, 2, 0)
            ):
                parent_probs = self.totals[sweep + 1].probability(masses)
                new_table_weights = prior.new_table_weight(tables)
                bigram_mass += bigrams.customers - prior.discount * self._draw_tables(
                    shard, sweep, bigrams, aux_vars, weights
                )
                bigram_mass += (
                    new_table_weights[bigrams.contexts] * parent_probs[bigrams.dishes]
                )
                mean_parent_probs = mean_parent_probs + parent_probs / len(sweeps)
                backoff = backoff + new_table_weights / len(sweeps)
            bonus = np.log10(
                bigram_mass
                / len(sweeps)
                / backoff[bigrams.contexts]
                / mean_parent_probs[bigrams.dishes]
            )
            base = np.log10(mean_parent_probs * backoff / (prior.strength + customers))
            log_terms = {
                "base": base.astype(np.float32),
                "bonus": bonus.astype(np.float32),
            }
            model = {**vars(bigrams), "customers": customers, **log_terms}
            return to_arrow_table(
                {
                    "shard": shard["shard"].to_pylist(),
                    "model": [serialize_arrays(**model)],
                },
                schema,
            )

        vocab_state = _shard_vocabularies(shards, "pairs").join(
            state.select("word", "customers", "history"), "word"
        )
        return _cogroup_by_shard(
            shards.select("shard", "pairs"), vocab_state, average_shard, schema
        )

    def _draw_tables(
        self,
        shard: pa.Table,
        sweep: int,
        bigrams: BigramCounts,
        aux_vars: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Sample a shard's table counts for a sweep. The draw is seeded, so it is recomputed rather than stored."""
        totals = self.totals[sweep]
        rng = np.random.default_rng([sweep, 1, shard["shard"][0].as_py()])
        parent_probs = (weights.astype(np.float64) + totals.spare) / totals.all_weights
        rates = np.maximum(
            aux_vars[bigrams.contexts] * parent_probs[bigrams.dishes], 1e-300
        )
        return self.contexts.draw_tables(bigrams.customers, rates, rng)


def _count_pairs(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Return one row per shard, even if empty, with serialized counts of all ``pairs`` and the ``repeated`` ones."""
    schema = StructType.fromDDL("shard long, pairs binary, repeated binary")

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        bigrams = BigramCounts.count(*extract_bigrams(chunk["text"])[:2])
        contexts = bigrams.words[bigrams.contexts]
        next_words = bigrams.words[bigrams.dishes]
        return group_by_shard(
            layout.shards_of(contexts, next_words),
            contexts=contexts,
            dishes=next_words,
            customers=bigrams.customers,
        )

    def merge_counts(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        columns = [
            flatten_column(rows, name) for name in ("contexts", "dishes", "customers")
        ]
        bigrams = BigramCounts.count(*columns, also=layout.frequent_in(shard))
        return to_arrow_table(
            {
                "shard": [shard],
                "pairs": [bigrams.packed()],
                "repeated": [bigrams.repeated().packed()],
            },
            schema,
        )

    partial_schema = (
        "shard long, contexts array<long>, dishes array<long>, customers array<long>"
    )
    shard_ids = texts.sparkSession.range(0, layout.shards, numPartitions=1).toDF(
        "shard"
    )
    partial_counts = map_chunks(
        texts, count_chunk, partial_schema, COMBINE_BYTES
    ).unionByName(shard_ids, allowMissingColumns=True)
    return partial_counts.groupBy("shard").applyInArrow(merge_counts, schema)


def _count_words(shards: DataFrame) -> DataFrame:
    """Aggregate the ``customers``, ``tables`` and ``sent`` counts per word, assuming one table per bigram."""

    def count_shard(row: pa.RecordBatch) -> dict:
        bigrams = BigramCounts(**deserialize_arrays(row["pairs"][0]))
        context_counts = {
            "customers": bigrams.sums(bigrams.contexts, bigrams.customers),
            "tables": bigrams.sums(bigrams.contexts),
        }
        return {
            "word": bigrams.words,
            "sent": bigrams.sums(bigrams.dishes),
            **context_counts,
        }

    counts = map_chunks(
        shards.select("pairs"),
        count_shard,
        "word long, customers long, tables long, sent long",
        1,
    )
    return counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("customers", "tables", "sent"))
    )


def _shard_vocabularies(shards: DataFrame, column: str) -> DataFrame:
    """Return each shard's vocabulary. A word has at most one row per shard, regardless of its frequency."""

    def list_words(row: pa.RecordBatch) -> dict:
        words = deserialize_arrays(row[column][0])["words"]
        return {"shard": np.full(len(words), row["shard"][0].as_py()), "word": words}

    return map_chunks(
        shards.select(column, "shard"), list_words, "shard long, word long", 1
    )


def _cogroup_by_shard(
    shards: DataFrame, shard_vocabs: DataFrame, func: Callable, schema: StructType
) -> DataFrame:
    return (
        shards.groupBy("shard")
        .cogroup(shard_vocabs.groupBy("shard"))
        .applyInArrow(func, schema)
    )
