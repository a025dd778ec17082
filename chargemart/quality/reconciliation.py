"""Reconciliation checks between the staging, normalized and warehouse layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.functions.measures import MONEY_TOTAL_TYPE
from chargemart.operators.joins import lookup_join
from chargemart.operators.validation import rejected_rows
from chargemart.plans.report import CONTROL_COUNTS
from chargemart.schema import (
    DIM_PERSON,
    FACT_CHARGE,
    INSURANCE_POLICY,
    INSURANCE_RAW,
    INSURANCE_REJECTS,
    PERSON,
    POLICY_CHARGE,
)
from chargemart.sources.store import read_tables
from chargemart.views.normalized import (
    get_non_null_charges,
    get_person_lineage,
    resolve_policies,
)
from chargemart.views.staged import get_validated_staging

STAGED_ATTRIBUTES = ("age", "sex", "region", "children")


def report_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report control counts for staging, rejects, the normalized tables and the warehouse."""
    tables = read_tables(spark, data_dir)
    frames = tables.frames(
        [
            INSURANCE_RAW,
            PERSON,
            INSURANCE_POLICY,
            POLICY_CHARGE,
            DIM_PERSON,
            FACT_CHARGE,
        ]
    )
    frames[INSURANCE_REJECTS] = rejected_rows(get_validated_staging(tables))
    counts = [
        df.agg(
            F.lit(CONTROL_COUNTS[table.name]).alias("metric"),
            F.count("*").alias("n_rows"),
        )
        for table, df in frames.items()
    ]
    return reduce(DataFrame.union, counts)


def map_staged_rows_to_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map staged row ids to person ids, for data providers who only know their row numbers."""
    return get_person_lineage(read_tables(spark, data_dir))


def trace_person_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each person with their source row in staging.

    The outcome is 'missing' if that row no longer exists, 'rejected' if it is invalid, 'changed' if
    any fields differ (listed in ``changed_fields``), and 'same' otherwise.
    """
    tables = read_tables(spark, data_dir)
    staged = get_validated_staging(tables).select(
        F.col("row_id").alias("stg_row_id"),
        F.col("reject_reason").isNotNull().alias("rejected"),
        *[F.col(name).alias(f"staged_{name}") for name in STAGED_ATTRIBUTES],
    )
    people = tables[PERSON].filter(F.col("stg_row_id").isNotNull())
    changed_fields = F.concat_ws(
        ",",
        *[
            F.when(~F.col(name).eqNullSafe(F.col(f"staged_{name}")), name)
            for name in STAGED_ATTRIBUTES
        ],
    )
    outcome = (
        F.when(F.col("rejected").isNull(), "missing")
        .when(F.col("rejected"), "rejected")
        .when(changed_fields != "", "changed")
        .otherwise("same")
    )
    return lookup_join(
        people, staged, "stg_row_id", "left", spread_by="person_id"
    ).select(
        "person_id",
        "stg_row_id",
        outcome.alias("outcome"),
        F.when(outcome == "changed", changed_fields).alias("changed_fields"),
    )


def explain_dropped_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the policies that a fact load against the current dimensions would drop, and why."""
    return (
        resolve_policies(read_tables(spark, data_dir), "left")
        .select(
            "policy_id",
            "person_id",
            F.col("annual_charge").isNull().alias("no_charge"),
            F.col("person_key").isNull().alias("no_person"),
            F.col("policy_start_date_key").isNull().alias("no_date"),
            "annual_charge",
        )
        .filter(F.col("no_charge") | F.col("no_person") | F.col("no_date"))
    )


def reconcile_facts_with_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the policies whose facts are missing, stale, duplicated or changed.

    The differences sum to the system of record's total minus the warehouse total.
    """
    tables = read_tables(spark, data_dir)
    source = (
        get_non_null_charges(tables)
        .join(tables[INSURANCE_POLICY], "policy_id", "left_semi")
        .select("policy_id", F.col("annual_charge").alias("source_charge"))
    )
    facts = (
        tables[FACT_CHARGE]
        .groupBy("policy_id")
        .agg(
            F.count("*").alias("fact_rows"), F.sum("annual_charge").alias("fact_charge")
        )
    )
    finding = (
        F.when(F.col("fact_rows").isNull(), "missing")
        .when(F.col("source_charge").isNull(), "stale")
        .when(F.col("fact_rows") > 1, "repeated")
        .when(F.col("source_charge") != F.col("fact_charge"), "changed")
    )
    difference = F.zeroifnull("source_charge") - F.zeroifnull("fact_charge")
    return (
        source.join(facts, "policy_id", "full")
        .select(
            "policy_id",
            finding.alias("finding"),
            "source_charge",
            F.zeroifnull("fact_rows").alias("fact_rows"),
            "fact_charge",
            difference.cast(MONEY_TOTAL_TYPE).alias("difference"),
        )
        .filter(F.col("finding").isNotNull())
    )
