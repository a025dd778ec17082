"""Language identification with character n-gram models: the model with the lowest cross-entropy is selected."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargemart.llm.corpus import (
    chunked_udf,
    in_fold,
    null_to_empty,
    read_table,
    with_struct_fields,
)
from chargemart.llm.kneser_ney import NGrams, NGramLevel, cross_entropies, fit_levels
from chargemart.operators.joins import lookup_join
from chargemart.runtime import materialize_to_parquet

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")

# One fold of each language's training texts is held out to calibrate its rejection threshold.
CALIBRATION_FOLDS = 4

# Minimum threshold margin, as a fraction of the cross-entropy gap between the held-out median and random
# characters. Keeps the threshold from being too strict when the held-out texts are very similar.
MIN_MARGIN = 0.3

# Cross-entropy is noisy for short texts, so the threshold is raised by SHORT_TEXT_BITS / sqrt(length).
SHORT_TEXT_BITS = 6.0

_LEVEL_SCHEMA = """
    lang string, limit double, order int,
    grams array<long>, masses array<float>, contexts array<long>, backoffs array<float>
"""


@dataclass(frozen=True)
class LanguageModel:
    """A character n-gram model for one language, with its cross-entropy rejection threshold (``limit``)."""

    lang: str
    levels: list[NGramLevel]
    limit: float


def train_language_models(
    labelled_df: DataFrame,
    *,
    order: int = 4,
    false_reject_rate: float = 0.002,
    sample_bytes: int = 8 << 20,
    max_languages: int = 1000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> list[LanguageModel]:
    """Fit and calibrate one model per language, each in a separate task.

    Training uses a hash-based sample of deduplicated, untruncated texts. The ``sample_bytes`` budget is split
    evenly across languages, which bounds both task size and model size. Rows with no label or no letters are
    skipped. Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.

    Thresholds are calibrated to reject at most about ``false_reject_rate`` of in-language texts. A language with
    too few texts to calibrate falls back to the highest calibrated threshold. Its model is the least specific and
    therefore the best fit for gibberish, so without a threshold one spurious label would disable rejection.
    """
    spark_schema = StructType.fromDDL(_LEVEL_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def fit_language(group: pa.Table) -> pa.Table:
        texts = group.sort_by("draw")["text"].to_pylist()
        metadata = {
            "lang": group["lang"][0].as_py(),
            "limit": _calibrate_threshold(texts, order, false_reject_rate),
        }
        levels = enumerate(fit_levels(NGrams.of(texts, order)), 1)
        return pa.Table.from_pylist(
            [{**metadata, "order": n, **asdict(level)} for n, level in levels],
            arrow_schema,
        )

    texts_df = labelled_df.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    sample_df = _sample_per_language(texts_df.dropna(), sample_bytes, max_languages)
    fitted_levels = (
        sample_df.groupBy("lang").applyInArrow(fit_language, spark_schema).toArrow()
    )
    models: dict[str, LanguageModel] = {}
    for row in fitted_levels.sort_by(
        [("lang", "ascending"), ("order", "ascending")]
    ).to_struct_array():
        lang = row["lang"].as_py()
        model = models.setdefault(lang, LanguageModel(lang, [], row["limit"].as_py()))
        model.levels.append(
            NGramLevel(
                *(row[field.name].values.to_numpy() for field in fields(NGramLevel))
            )
        )
    max_threshold = max(
        (model.limit for model in models.values() if model.limit < math.inf),
        default=math.inf,
    )
    return [
        replace(model, limit=min(model.limit, max_threshold))
        for model in models.values()
    ]


def identify_languages(
    docs: DataFrame, models: Sequence[LanguageModel], *, text_col: str = "text"
) -> DataFrame:
    """Predict each text's language, adding ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

    ``score`` is a confidence from 0 to 1 relative to the other languages. Texts are never truncated, and ties
    go to the first model. A text is rejected if its cross-entropy exceeds the best model's threshold. Null texts
    and texts with no letters are labelled ``und``, scored 0 and rejected. If ``models`` is empty, all other texts
    are ``und`` but not rejected. Rows are processed independently, so duplicate rows and nulls in other columns
    are preserved. Input columns with the same name as an output column are overwritten.
    """
    languages = np.array(
        [model.lang for model in models] or [UNDETERMINED], dtype=object
    )
    thresholds = np.array([model.limit for model in models] or [math.inf])

    def identify_chunk(chunk: pa.Array) -> dict:
        texts = chunk.to_pylist()
        ngrams = NGrams.of(
            texts, max((len(model.levels) for model in models), default=1)
        )
        entropies = np.array(
            [cross_entropies(model.levels, ngrams) for model in models]
            or [np.zeros(len(texts))]
        )
        best_idx = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        sqrt_lengths = np.sqrt(np.maximum(ngrams.lengths, 1))
        has_no_letters = np.array([LETTER.search(text) is None for text in texts])
        is_undetermined = has_no_letters | (not models)
        return {
            "lang_pred": np.where(is_undetermined, UNDETERMINED, languages[best_idx]),
            "score": np.where(
                is_undetermined,
                0.0,
                1 / np.exp2((min_entropy - entropies) * sqrt_lengths).sum(axis=0),
            ),
            "cross_entropy": pa.array(min_entropy, mask=is_undetermined),
            "rejected": has_no_letters
            | (min_entropy > thresholds[best_idx] + SHORT_TEXT_BITS / sqrt_lengths),
        }

    result_schema = (
        "lang_pred string, score double, cross_entropy double, rejected boolean"
    )
    return with_struct_fields(
        docs, chunked_udf(identify_chunk, result_schema)(null_to_empty(text_col))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language models on 75% of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 4, 2)
    )
    models = train_language_models(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), models).drop(
        "text"
    )


def _sample_per_language(
    texts_df: DataFrame, sample_bytes: int, max_languages: int
) -> DataFrame:
    """Sample each language's distinct texts in ascending hash order until its byte budget is reached."""
    text_bytes = F.octet_length("text")
    stats_df = materialize_to_parquet(
        texts_df.groupBy("lang").agg(
            F.approx_count_distinct("text").alias("n"), F.avg(text_bytes).alias("mean")
        )
    )
    if (n_languages := stats_df.count()) > max_languages:
        raise ValueError(
            f"the labels name {n_languages} languages, but max_languages is {max_languages}"
        )
    byte_budget = sample_bytes / max(n_languages, 1)

    # Downsample to slightly more than the budget first, to avoid shuffling the full corpus.
    sample_rate = (1.5 * byte_budget / (F.col("mean") + 1) + 20) / F.col("n")
    sample_df = lookup_join(
        texts_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5),
        stats_df,
        "lang",
        measure=True,
    )
    sample_df = sample_df.filter(
        (F.col("draw") < sample_rate) & F.col("text").rlike(LETTER.pattern)
    )
    preceding_bytes = (
        F.sum(text_bytes).over(Window.partitionBy("lang").orderBy("draw")) - text_bytes
    )
    return (
        sample_df.select("lang", "draw", "text")
        .distinct()
        .withColumn("before", preceding_bytes)
        .filter(F.col("before") < byte_budget)
    )


def _calibrate_threshold(
    texts: Sequence[str], order: int, false_reject_rate: float
) -> float:
    """Estimate the cross-entropy rejection threshold on held-out texts. Return infinity if there are too few texts."""
    if len(texts) < CALIBRATION_FOLDS:
        return math.inf
    levels = fit_levels(
        NGrams.of(
            [text for i, text in enumerate(texts) if i % CALIBRATION_FOLDS], order
        )
    )
    held_out = NGrams.of(texts[::CALIBRATION_FOLDS], order)
    entropies = cross_entropies(levels, held_out)
    noise_code_points = np.random.default_rng(0).choice(
        held_out.distinct[held_out.occurrences, -1], 10_000
    )
    noise_entropy = cross_entropies(
        levels, NGrams.of(["".join(map(chr, noise_code_points))], order)
    )[0]
    quantile = np.quantile(
        entropies - SHORT_TEXT_BITS / np.sqrt(np.maximum(held_out.lengths, 1)),
        1 - false_reject_rate,
    )
    return float(
        max(
            quantile,
            np.median(entropies) + MIN_MARGIN * (noise_entropy - np.median(entropies)),
        )
    )
