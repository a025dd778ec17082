"""Data quality checks and profiling for the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.operators.profiling import (
    count_failures,
    count_invalid_values,
    profile_text,
)
from chargemart.operators.ranking import top_n_per_group
from chargemart.operators.validation import valid_rows
from chargemart.schema import CSV_LAYOUT, FIELDS, FIELD_NAMES, INSURANCE_RAW
from chargemart.sources.store import read_tables
from chargemart.views.staged import get_validated_staging


def count_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that fail each rule, including failures masked by an earlier rule."""
    return count_failures(read_tables(spark, data_dir)[INSURANCE_RAW], FIELDS)


def profile_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for nulls, padding, line breaks, unexpected characters, length and cardinality."""
    return profile_text(
        read_tables(spark, data_dir)[INSURANCE_RAW], FIELD_NAMES, CSV_LAYOUT.max_width
    )


def frequent_invalid_values(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """List the ``n`` most frequent invalid raw values per field, to help prioritize fixes."""
    counts = count_invalid_values(read_tables(spark, data_dir)[INSURANCE_RAW], FIELDS)
    top = top_n_per_group(
        counts,
        ["field_name"],
        [F.desc("n_rows"), "raw_value"],
        n,
        "value_rank",
        "raw_value",
    )
    return top.select("field_name", "value_rank", "raw_value", "n_rows")


def find_identical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid records that are duplicates after cleansing; each would be loaded as a separate person."""
    return (
        valid_rows(get_validated_staging(read_tables(spark, data_dir)))
        .groupBy(*FIELD_NAMES)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .withColumns(
            {name: F.col(name).cast("tinyint") for name in ("age", "children")}
        )
        .select("first_row_id", "last_row_id", "copies", *FIELD_NAMES)
    )
