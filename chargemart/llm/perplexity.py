"""Document scoring with a sharded Pitman-Yor bigram model: shuffle tokens by shard, then sum scores by document."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargemart.llm.arrays import factorize, find, slice_by_size, deserialize_arrays
from chargemart.llm.bigram_shards import (
    COMBINE_BYTES,
    END_TOKEN,
    PLANNING_FRACTION,
    ShardLayout,
    extract_bigrams,
    group_by_shard,
)
from chargemart.llm.corpus import (
    join_results,
    flatten_column,
    in_fold,
    map_chunks,
    read_documents,
    to_arrow_table,
)
from chargemart.llm.pitman_yor import BigramModel, train_bigram_model
from chargemart.operators.joins import lookup_join
from chargemart.runtime import materialize_to_parquet, temporary_spool

# Fields summed per document key. ``rows`` counts the input rows that share the key.
_SUM_FIELDS = {
    "rows": "long",
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
TOKENS_PER_BATCH = 1 << 18


def score_documents(
    docs: DataFrame,
    model: BigramModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    task_tokens: int = 1 << 21,
) -> DataFrame:
    """Add the log10 probability of each full text as ``score``, and its per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score``, the unigram log10 probability
    with add-0.5 smoothing. A null or empty text is scored as just the end token. If the model was trained on empty
    input, all tokens are out of vocabulary and all scores are 0. Duplicate rows get identical scores, ids may be
    null or non-unique, and input columns with the same name as an output column are overwritten.

    To mitigate skew, such as from a very frequent bigram, any shard expected to receive more than ``task_tokens``
    tokens is replicated across several tasks.
    """
    join_key = F.xxhash64(id_col, text_col)
    texts_df = docs.select(F.col(text_col).alias("text"), join_key.alias("key"))
    sampled_tokens_df = _tokens_by_shard(
        texts_df.sample(PLANNING_FRACTION, seed=0), model.layout
    )
    estimated_load = F.sum(F.size("words")) / PLANNING_FRACTION / task_tokens
    shard_loads_df = materialize_to_parquet(
        sampled_tokens_df.groupBy("shard").agg(estimated_load.alias("load"))
    )
    hot_shards_df = materialize_to_parquet(
        shard_loads_df.filter(F.col("load") > 1).select(
            "shard", F.ceil("load").alias("tasks")
        )
    )
    n_reducers = math.ceil(
        (shard_loads_df.agg(F.sum("load")).first()[0] or 1) / len(model.parts)
    )
    with temporary_spool(docs.sparkSession) as materialize:
        partial_dfs = [
            materialize(
                _score_shard_group(
                    texts_df, model, group_idx, hot_shards_df, n_reducers
                )
            )
            for group_idx in range(len(model.parts))
        ]
        # Duplicate rows share a key, so divide the sums by the row count to get per-row values.
        agg_exprs = [
            (F.sum(name) / F.sum("rows")).cast(dtype).alias(name)
            for name, dtype in _SUM_FIELDS.items()
        ]
        scores_df = materialize_to_parquet(
            reduce(DataFrame.union, partial_dfs)
            .groupBy("key")
            .agg(*agg_exprs)
            .drop("rows")
        )
    return join_results(
        docs,
        join_key,
        scores_df.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        ),
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bigram model on 80% of the documents and score every document."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 5, 1)
    )
    model = train_bigram_model(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def _tokens_by_shard(
    texts_df: DataFrame, layout: ShardLayout, group_idx: int = 0, n_groups: int = 1
) -> DataFrame:
    """Return the tokens assigned to each shard in one shard group, along with their document keys."""

    def partition_chunk(chunk: pa.RecordBatch) -> dict:
        contexts, words, lengths = extract_bigrams(chunk["text"])
        shard_ids = layout.shards_of(contexts, words)
        keys = np.repeat(chunk["key"].to_numpy(), lengths)
        indices = np.flatnonzero(shard_ids % n_groups == group_idx)
        indices = indices[np.argsort(contexts[indices])]
        return group_by_shard(
            shard_ids[indices],
            contexts=contexts[indices],
            words=words[indices],
            keys=keys[indices],
        )

    schema = "shard long, contexts array<long>, words array<long>, keys array<long>"
    return map_chunks(texts_df, partition_chunk, schema, COMBINE_BYTES)


def _score_shard_group(
    texts_df: DataFrame,
    model: BigramModel,
    group_idx: int,
    hot_shards_df: DataFrame,
    n_reducers: int,
) -> DataFrame:
    """Compute per-document sums for one shard group. Partial sums are shuffled as arrays to ``n_reducers`` tasks."""
    fields = {"key": "long", **_SUM_FIELDS}.items()
    row_schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in fields)
    )
    packed_schema = StructType.fromDDL(
        ", ".join(["shard long", *(f"{name} array<{dtype}>" for name, dtype in fields)])
    )
    smoothed_total = model.tokens + 0.5 * (model.vocabulary + 1)
    unknown_probability = model.unknown_probability

    def score_shard(shard: pa.Table, tokens: pa.Table) -> pa.Table:
        scorer = _ShardScorer(
            deserialize_arrays(shard["model"][0]), smoothed_total, unknown_probability
        )
        batch_slices = slice_by_size(
            pc.list_value_length(tokens["keys"]).to_numpy(), TOKENS_PER_BATCH
        )
        batch_sums = [
            _sum_by_key(scorer.score(tokens[batch_slice]))
            for batch_slice in list(batch_slices) or [slice(0)]
        ]
        sums = _sum_by_key(
            {
                name: np.concatenate([batch[name] for batch in batch_sums])
                for name in row_schema.names
            }
        )
        return to_arrow_table(
            group_by_shard(sums["key"] % n_reducers, **sums), packed_schema
        )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        return to_arrow_table(
            _sum_by_key(
                {name: flatten_column(partial_sums, name) for name in row_schema.names}
            ),
            row_schema,
        )

    def group_by_salted_shard(df: DataFrame, salt: Column) -> GroupedData:
        return (
            lookup_join(df, hot_shards_df, "shard", "left")
            .withColumn("task", salt)
            .drop("tasks")
            .groupBy("shard", "task")
        )

    n_tasks = F.coalesce("tasks", F.lit(1))
    shard_replicas = group_by_salted_shard(
        model.parts[group_idx], F.explode(F.sequence(F.lit(0), n_tasks - 1))
    )
    grouped_tokens = group_by_salted_shard(
        _tokens_by_shard(texts_df, model.layout, group_idx, len(model.parts)),
        F.pmod(F.col("keys")[0], n_tasks),
    )
    return (
        shard_replicas.cogroup(grouped_tokens)
        .applyInArrow(score_shard, packed_schema)
        .groupBy("shard")
        .applyInArrow(merge_partial_sums, row_schema)
    )


class _ShardScorer:
    """Scorer for one model shard. The last entry of each per-word score array is for out-of-vocabulary words."""

    def __init__(
        self,
        model: dict[str, np.ndarray],
        smoothed_total: float,
        unknown_probability: float,
    ):
        self._words = model["words"]
        self._pairs = model["contexts"].astype(np.int64) << 32 | model["dishes"]
        self._by_counts = np.log10(
            (np.append(model["customers"], 0) + 0.5) / smoothed_total
        )
        self._base = np.append(model["base"], np.log10(unknown_probability))
        self._bonus = np.append(model["bonus"], 0)

    def score(self, tokens: pa.Table) -> dict[str, np.ndarray]:
        """Return each token's contribution to the sums. Per-word terms use the context word, which this shard stores."""
        contexts = flatten_column(tokens, "contexts")
        context_indices = find(self._words, contexts)
        bigram_indices = find(
            self._pairs,
            context_indices << 32 | find(self._words, flatten_column(tokens, "words")),
        )
        return {
            "key": flatten_column(tokens, "keys"),
            "rows": contexts == END_TOKEN,
            "n_tokens": np.ones(len(contexts)),
            "n_known": context_indices >= 0,
            "base_score": self._by_counts[context_indices],
            "score": self._base[context_indices] + self._bonus[bigram_indices],
        }


def _sum_by_key(columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    unique_keys, key_indices = factorize(columns["key"])
    return {"key": unique_keys} | {
        name: np.bincount(key_indices, columns[name]) for name in _SUM_FIELDS
    }
