"""Five-stage pipeline that turns raw documents into a tokenized training corpus.

Each stage takes a Spark session, the previous stage's output, and the directory of the input
tables. All stages except the last preserve their input columns.

Every stage processes texts without truncation and returns empty output for empty input. Extra columns pass
through regardless of name or value, except for the three that the last stage overwrites. Duplicate rows and null ids
get no special handling until near-deduplication, which keeps one row per group.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.llm.byte_bpe import encode
from chargemart.llm.corpus import read_table, apply_preserving_columns
from chargemart.llm.decontamination import add_leaked_lines, find_benchmark_leaks
from chargemart.llm.language import identify_languages, train_language_models
from chargemart.llm.line_templates import remove_template_lines
from chargemart.llm.simhash import drop_near_duplicates
from chargemart.runtime import build_session, materialize_to_parquet, temporary_spool
from chargemart.sources.files import Folder
from chargemart.sources.manifest import digest

COMPLETION_MARKER = "_FINISHED"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on labelled documents and drop texts that match no model, have no letters or are null."""
    models = train_language_models(docs)
    return apply_preserving_columns(
        docs, lambda df: identify_languages(df, models).filter(~F.col("rejected"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching recurring templates, recompute ``n_chars``, and drop documents left blank.

    Each template is kept in its first document; otherwise a large cluster of near-duplicates would be dropped entirely.
    It is also kept in exact duplicates of that document, so that they still match during near-deduplication.
    Benchmark lines and lines that even partly overlap a leak are preserved too: removing them would let a frequently
    leaked item go undetected during decontamination.
    Texts that were already null or blank pass through.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    has_content = (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    with temporary_spool(spark) as materialize:
        contaminated = materialize(
            find_benchmark_leaks(docs.select("doc_id", "text"), benchmark).filter(
                "contaminated"
            )
        )
        options = {
            "keep_first": True,
            "spared": benchmark,
            "protected": add_leaked_lines(contaminated),
        }
        cleaned = apply_preserving_columns(
            docs, lambda df: remove_template_lines(df, **options).filter(has_content)
        )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash similarity, keeping a single row with the smallest id from each group.

    Null and empty texts form one group. Null ids sort last, and ties are broken by content.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null or empty texts and items never match."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs,
        lambda df: find_benchmark_leaks(df, benchmark).filter(~F.col("contaminated")),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty texts produce no tokens.

    The ids are decoded for verification, and ``round_trip`` indicates whether they reproduce the text byte for byte.
    """
    return encode(docs, verify=True).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written as Parquet and read by the next stage.

    Without ``output``, only the final result is kept, in the shared folder. With it, every stage is checkpointed
    there, and a rerun on unchanged input tables resumes after the last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    if output is None:
        with temporary_spool(spark) as materialize:
            for _, stage in STAGES[:-1]:
                docs = materialize(stage(spark, docs, sf_dir))
            return materialize_to_parquet(STAGES[-1][1](spark, docs, sf_dir))

    inputs = Folder(spark, sf_dir)
    input_fingerprint = digest(
        [inputs.location, inputs.last_changes("{documents,benchmark}.parquet")]
    )
    for name, stage in STAGES:
        docs = _read_or_compute(
            spark,
            f"{output}/{name}/from-{input_fingerprint}",
            partial(stage, spark, docs, sf_dir),
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training corpus."
    )
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where stage results are kept; a stopped run resumes there",
    )
    args = parser.parse_args(argv)
    corpus = run(build_session("corpus pipeline"), args.data, args.output)
    parent_dir = F.regexp_replace(F.min("_metadata.file_path"), "/[^/]*$", "")
    doc_count, token_count, location = corpus.agg(
        F.count("*"), F.sum("n_tokens"), parent_dir
    ).first()
    print(
        f"{doc_count} documents with {token_count} tokens are in {location}"
        if doc_count
        else "no document is left"
    )


def _read_or_compute(
    spark: SparkSession, location: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a completed attempt under ``location``, or compute and write one. Incomplete attempts are left in place."""
    attempts = Folder(spark, location)
    attempt = min(
        (
            name
            for name in attempts.names("*")
            if attempts.exists(f"{name}/{COMPLETION_MARKER}")
        ),
        default=None,
    )
    if attempt is None:
        attempt = uuid.uuid4().hex
        compute().write.parquet(f"{attempts.location}/{attempt}", compression="zstd")
        attempts.create_text(f"{attempt}/{COMPLETION_MARKER}", "")
    return spark.read.parquet(f"{attempts.location}/{attempt}")


if __name__ == "__main__":
    main()
