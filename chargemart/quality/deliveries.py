"""File-level quality checks, run on the landing table before staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.functions.measures import money_sum
from chargemart.operators.joins import lookup_join
from chargemart.operators.sequences import add_position_and_lag
from chargemart.runtime import materialize
from chargemart.schema import CSV_LAYOUT, INSURANCE_LINES
from chargemart.sources.store import read_tables
from chargemart.views.staged import validate_lines

DIGEST_PARTS = 3
HEX_DIGITS_PER_PART = 15


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals per delivered file: data lines, malformed lines, rejects and accepted charges."""
    lines = read_tables(spark, data_dir)[INSURANCE_LINES]
    # Keep headers in the scan, without counting them, so header-only files still appear in the report.
    is_data = CSV_LAYOUT.is_data(F.col("line_no"))
    is_rejected = F.col("reject_reason").isNotNull()
    return (
        validate_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & F.col("misshapen")).alias("misshapen_lines"),
            F.count_if(is_data & is_rejected).alias("rejected_lines"),
            F.try_divide(F.count_if(is_data & is_rejected), F.count_if(is_data)).alias(
                "reject_rate"
            ),
            money_sum(F.when(is_data & ~is_rejected, F.col("charges"))).alias(
                "accepted_charges"
            ),
        )
    )


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with the same data lines as an earlier file, which would create duplicate people if loaded.

    Headers and carriage returns are ignored, but line order matters. No file is collected into a single
    task: a cheap sum of line hashes, computed during the scan, identifies candidates with the same lines.
    Only those candidates are sorted and compared by a 180-bit digest of their numbered lines.
    """
    lines = read_tables(spark, data_dir)[INSURANCE_LINES]
    lines = lines.withColumn("line_text", F.replace("line_text", F.lit("\r")))
    is_data = CSV_LAYOUT.is_data(F.col("line_no"))
    files = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count_if(is_data).alias("data_lines"),
        F.sum(F.when(is_data, F.xxhash64("line_text").cast("decimal(28,0)"))).alias(
            "unordered"
        ),
    )
    candidates = materialize(
        _find_duplicate_files(
            files.filter(F.col("data_lines") > 0), ["data_lines", "unordered"]
        )
    )
    candidate_lines = lookup_join(
        lines.filter(is_data).drop("landed_at"),
        candidates.select("file_name"),
        "file_name",
        "left_semi",
        spread_by="line_no",
        measure=True,
    )
    digests = _compute_ordered_digests(
        add_position_and_lag(candidate_lines, "file_name", ["line_no"])
    )
    return (
        _find_duplicate_files(
            candidates.drop("original_file").join(digests, "file_name"),
            ["data_lines", "digest"],
        )
        .filter(F.col("file_name") != F.col("original_file"))
        .select("file_name", "original_file", "data_lines")
    )


def _compute_ordered_digests(lines: DataFrame) -> DataFrame:
    """XOR each file's SHA-256 line hashes. Hashes include the position, so duplicate lines do not cancel out."""
    parts = [
        F.conv(
            F.substring("sha", 1 + part * HEX_DIGITS_PER_PART, HEX_DIGITS_PER_PART),
            16,
            10,
        ).cast("bigint")
        for part in range(DIGEST_PARTS)
    ]
    return (
        lines.withColumn("sha", F.sha2(F.concat_ws(":", "position", "line_text"), 256))
        .groupBy("file_name")
        .agg(F.concat_ws(":", *map(F.bit_xor, parts)).alias("digest"))
    )


def _find_duplicate_files(files: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return files that match another on ``key_columns``, with each group's earliest file as ``original_file``."""
    files = materialize(files)
    originals = (
        files.groupBy(*key_columns)
        .agg(
            F.min(F.struct("landed_at", "file_name")).alias("first"),
            F.count("*").alias("files"),
        )
        .filter(F.col("files") > 1)
        .select(*key_columns, F.col("first.file_name").alias("original_file"))
    )
    return lookup_join(files, originals, key_columns, spread_by="file_name")
