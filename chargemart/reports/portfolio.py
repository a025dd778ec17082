"""Policy and policyholder reports based on the current state of the system of record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargemart.functions.measures import MONEY_TOTAL_TYPE, money_sum
from chargemart.operators.sequences import add_position_and_lag
from chargemart.schema import HEALTH_PROFILE, INSURANCE_POLICY, PERSON
from chargemart.sources.store import read_tables
from chargemart.views.normalized import get_non_null_charges
from chargemart.views.star import aggregate_by_holder


def policy_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down policies, policyholders and charges by status within each region and start year."""
    tables = read_tables(spark, data_dir)
    # Pre-aggregate by holder, year and status to reduce skew from group policyholders and avoid a distinct count.
    holder_totals = (
        tables[INSURANCE_POLICY]
        .dropna(subset=["policy_start_dt", "policy_status"])
        .join(get_non_null_charges(tables), "policy_id", "left")
        .groupBy(
            "person_id", F.year("policy_start_dt").alias("start_year"), "policy_status"
        )
        .agg(
            F.count("*").alias("policies"), F.sum("annual_charge").alias("total_charge")
        )
    )
    region_year_window = Window.partitionBy("region", "start_year")
    return (
        holder_totals.join(tables[PERSON].dropna(subset=["region"]), "person_id")
        .groupBy("region", "start_year", "policy_status")
        .agg(
            F.sum("policies").alias("policies"),
            F.count("*").alias("holders"),
            money_sum("total_charge").alias("total_charge"),
        )
        .withColumn(
            "policy_share",
            F.col("policies") / F.sum("policies").over(region_year_window),
        )
    )


def policyholder_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every person's policies and charges, including people who have none."""
    tables = read_tables(spark, data_dir)
    start_date = F.col("policy_start_dt")
    latest_policy = F.max(
        F.when(start_date.isNotNull(), F.struct(start_date, "policy_id"))
    )
    portfolios = (
        tables[INSURANCE_POLICY]
        .join(get_non_null_charges(tables), "policy_id", "left")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("policies"),
            F.count_if(F.col("policy_status") == "active").alias("active_policies"),
            F.sum("annual_charge").alias("total_charge"),
            F.min(start_date).alias("first_start"),
            latest_policy["policy_id"].alias("latest_policy_id"),
        )
    )
    return (
        tables[PERSON]
        .join(portfolios, "person_id", "left")
        .select(
            "person_id",
            F.zeroifnull("policies").alias("policies"),
            F.zeroifnull("active_policies").alias("active_policies"),
            F.zeroifnull("total_charge").cast(MONEY_TOTAL_TYPE).alias("total_charge"),
            "first_start",
            "latest_policy_id",
        )
    )


def policy_charge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each policy that has a start date and a charge with the same policyholder's previous one."""
    tables = read_tables(spark, data_dir)
    dated_policies = tables[INSURANCE_POLICY].filter(
        F.col("policy_start_dt").isNotNull()
    )
    lag_cols = ["policy_id", "policy_start_dt", "annual_charge"]
    policies = dated_policies.join(get_non_null_charges(tables), "policy_id").select(
        "person_id", *lag_cols
    )
    return add_position_and_lag(
        policies,
        "person_id",
        ["policy_start_dt", "policy_id"],
        lag_cols,
        skew_of=dated_policies,
    ).select(
        "policy_id",
        "person_id",
        F.col("position").alias("policy_no"),
        "previous_policy_id",
        F.datediff("policy_start_dt", "previous_policy_start_dt").alias(
            "days_since_previous"
        ),
        "annual_charge",
        (F.col("annual_charge") - F.col("previous_annual_charge")).alias(
            "charge_change"
        ),
    )


def preview_segment_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the next load would reclassify people and charges across regions and smoker statuses.

    The person dimension keeps no history (SCD Type 1), so overwriting a person restates all of their past facts.
    """
    tables = read_tables(spark, data_dir)
    current_attributes = (
        tables[PERSON]
        .join(tables.once(HEALTH_PROFILE), "person_id")
        .dropna(subset=["age", "children", "sex", "smoker", "region"])
        .select(
            "person_id",
            F.col("region").alias("current_region"),
            F.col("smoker").alias("current_smoker"),
        )
    )
    return (
        aggregate_by_holder(tables)
        .join(current_attributes, "person_id", "left")
        .groupBy(
            F.col("region").alias("old_region"),
            F.col("smoker").alias("old_smoker"),
            F.coalesce("current_region", "region").alias("new_region"),
            F.coalesce("current_smoker", "smoker").alias("new_smoker"),
        )
        .agg(
            F.count("*").alias("people"),
            F.sum("facts").alias("facts"),
            money_sum("total_charge").alias("total_charge"),
        )
    )
