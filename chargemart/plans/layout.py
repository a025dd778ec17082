"""Partitioning and clustering for partition pruning and data skipping. Later loads preserve the layout."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.runtime import run_concurrently
from chargemart.schema import (
    START_MONTH_PARTITIONING,
    FACT_CHARGE,
    HEALTH_PROFILE,
    INSURANCE_POLICY,
    MONTHLY_FACTS,
    PERSON,
    POLICY_CHARGE,
)
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import Load, Tables, open_working_store

LOOKUP_ORDER = {
    PERSON: ("region", "sex", "age"),
    HEALTH_PROFILE: ("smoker", "bmi"),
    INSURANCE_POLICY: ("person_id",),
    POLICY_CHARGE: ("annual_charge",),
}


def cluster_facts(load: Load) -> DataFrame:
    load.cluster(FACT_CHARGE, ["person_key"], START_MONTH_PARTITIONING)
    return load[MONTHLY_FACTS]


def cluster_fact_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the fact table partitioned by start month and sorted by person."""
    with open_working_store(spark, data_dir, output).load() as load:
        return cluster_facts(load)


def _cluster_by_lookup_order(load: Load, *tables: TableSpec) -> None:
    run_concurrently(
        load.spark,
        [partial(load.cluster, table, LOOKUP_ORDER[table]) for table in tables],
    )


def find_cohort(
    tables: Tables,
    *,
    region: str,
    sex: str,
    ages: tuple[int, int],
    smoker: str,
    bmis: tuple[int, int],
) -> DataFrame:
    """Return people matching the given values and inclusive ranges. All filters are pushed down to the scans."""
    people = tables[PERSON].filter(
        (F.col("region") == region)
        & (F.col("sex") == sex)
        & F.col("age").between(*ages)
    )
    profiles = tables[HEALTH_PROFILE].filter(
        (F.col("smoker") == smoker) & F.col("bmi").between(*bmis)
    )
    return people.join(profiles.dropDuplicates(["person_id"]), "person_id").select(
        "person_id", "age", "children", "bmi"
    )


def cluster_people_for_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster people and health profiles for selective reads, then return a high-risk cohort.

    The cohort is obese male smokers aged 40 to 64 in the southeast.
    """
    with open_working_store(spark, data_dir, output).load() as load:
        _cluster_by_lookup_order(load, PERSON, HEALTH_PROFILE)
    return find_cohort(
        load, region="southeast", sex="male", ages=(40, 64), smoker="yes", bmis=(30, 80)
    )


def cluster_policies_for_lookup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_charge: int = 40_000,
) -> DataFrame:
    """Cluster policies by holder and charges by amount, then return policies charged at least ``min_charge``."""
    with open_working_store(spark, data_dir, output).load() as load:
        _cluster_by_lookup_order(load, INSURANCE_POLICY, POLICY_CHARGE)
    high_charges = (
        load[POLICY_CHARGE]
        .filter(F.col("annual_charge") >= min_charge)
        .dropDuplicates(["policy_id"])
    )
    policies = load[INSURANCE_POLICY].join(high_charges, "policy_id")
    return policies.select(
        "policy_id", "person_id", "policy_number", "policy_status", "annual_charge"
    )
