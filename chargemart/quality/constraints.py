"""Constraint violation reports for tables that were loaded without validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.operators.integrity import (
    KeyColumn,
    check_keys,
    check_rows,
    count_key_violations,
    foreign_keys,
    unique_columns,
)
from chargemart.schema import CORE_TABLES, FACT_CHARGE, WAREHOUSE_TABLES
from chargemart.sources.store import read_tables


def check_value_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each range and allowed-values constraint in the normalized tables."""
    findings = check_rows(
        read_tables(spark, data_dir).frames(CORE_TABLES), rules=["check"]
    )
    return findings.select("table_name", "column_name", "checked_rows", "violations")


def check_required_and_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and maximum-length violations in the normalized tables."""
    findings = check_rows(
        read_tables(spark, data_dir).frames(CORE_TABLES), rules=["not_null", "width"]
    )
    return findings.drop("checked_rows")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary keys, policy numbers and lineage ids, and policies with multiple facts."""
    frames = read_tables(spark, data_dir).frames([*CORE_TABLES, FACT_CHARGE])
    duplicates = check_keys(
        frames,
        unique=[*unique_columns(CORE_TABLES), KeyColumn(FACT_CHARGE, "policy_id")],
    )
    return duplicates.select("table_name", "column_name", "key_value", "n_rows")


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List violated constraints in the warehouse tables, with the number of violating rows."""
    frames = read_tables(spark, data_dir).frames(WAREHOUSE_TABLES)
    row_violations = (
        check_rows(frames).drop("checked_rows").filter(F.col("violations") > 0)
    )
    return row_violations.unionByName(count_key_violations(frames))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values with no parent row in the normalized tables and the warehouse."""
    frames = read_tables(spark, data_dir).frames(CORE_TABLES + WAREHOUSE_TABLES)
    return check_keys(frames, foreign=foreign_keys(frames)).select(
        "table_name",
        "column_name",
        F.col("key_value").cast("bigint").alias("missing_key"),
        F.col("n_rows").alias("orphan_rows"),
    )
