"""Smoker premium analysis: demographic adjustment, confidence intervals and BMI breakdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.functions import measures
from chargemart.schema import (
    BMI_RANGE,
    HEALTH_PROFILE,
    INSURANCE_POLICY,
    SMOKER_STATUSES,
)
from chargemart.sources.store import read_tables
from chargemart.views.normalized import get_non_null_charges
from chargemart.views.star import aggregate_charges, aggregate_by_holder

Z_95 = 1.96


def adjusted_smoker_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's smoker premium, controlling for age, sex and number of children.

    Smokers with no matching non-smokers are included in the raw premium but not in the adjusted one.
    """
    strata = (
        aggregate_charges(read_tables(spark, data_dir), "age", "children")
        .groupingSets(
            [["region"], ["region", "sex", "age", "children"]],
            "region",
            "sex",
            "age",
            "children",
        )
        .agg(
            (F.grouping("sex") == 1).alias("whole_region"),
            measures.facts("yes").alias("smokers"),
            measures.smoker_premium().alias("premium"),
        )
    )
    is_region_total = F.col("whole_region")
    matched_count = F.when(
        ~is_region_total & F.col("premium").isNotNull(), F.col("smokers")
    ).otherwise(0)
    return (
        strata.groupBy("region")
        .agg(
            F.max("smokers").alias("smoker_facts"),
            F.sum(matched_count).alias("matched_facts"),
            F.max(F.when(is_region_total, F.col("premium"))).alias("raw_premium"),
            F.try_divide(
                F.sum(matched_count * F.col("premium")), F.sum(matched_count)
            ).alias("adjusted_premium"),
        )
        .filter(F.col("smoker_facts") > 0)
    )


def smoker_premium_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoker premium and its 95% confidence interval by region and sex.

    Each person contributes one observation, their mean charge, so that a group policyholder's many
    policies are not treated as independent samples.
    """
    holder_totals = aggregate_by_holder(read_tables(spark, data_dir))
    mean_charge = F.col("total_charge").cast("double") / F.col("facts")
    smoker_charge, non_smoker_charge = (
        F.when(F.col("smoker") == value, mean_charge) for value in ("yes", "no")
    )
    premium_variance = F.try_divide(
        F.var_samp(smoker_charge), F.count(smoker_charge)
    ) + F.try_divide(F.var_samp(non_smoker_charge), F.count(non_smoker_charge))
    margin = Z_95 * F.col("std_error")
    return (
        holder_totals.groupBy("region", "sex")
        .agg(
            F.count(smoker_charge).alias("smokers"),
            F.count(non_smoker_charge).alias("non_smokers"),
            (F.avg(smoker_charge) - F.avg(non_smoker_charge)).alias("premium"),
            F.sqrt(premium_variance).alias("std_error"),
        )
        .filter(F.least("smokers", "non_smokers") >= 2)
        .withColumns(
            {"ci_low": F.col("premium") - margin, "ci_high": F.col("premium") + margin}
        )
    )


def bmi_smoker_costs(spark: SparkSession, data_dir: str, band: int = 5) -> DataFrame:
    """Compare smoker and non-smoker charges by BMI band.

    Reads the normalized tables because ``bmi`` is not loaded into the warehouse.
    """
    tables = read_tables(spark, data_dir)
    holder_totals = (
        tables[INSURANCE_POLICY]
        .join(get_non_null_charges(tables), "policy_id")
        .groupBy("person_id")
        .agg(*measures.cell_aggregates())
    )
    valid_profiles = (
        tables[HEALTH_PROFILE]
        .filter(BMI_RANGE.holds(F.col("bmi")) & SMOKER_STATUSES.holds(F.col("smoker")))
        .dropDuplicates(["person_id"])
    )
    return (
        holder_totals.join(valid_profiles, "person_id")
        .groupBy(
            measures.band_lower_bound(F.col("bmi"), band).cast("int").alias("bmi_from")
        )
        .agg(
            measures.facts("yes").alias("smoker_policies"),
            measures.facts("no").alias("non_smoker_policies"),
            measures.average_charge("yes").alias("smoker_avg"),
            measures.average_charge("no").alias("non_smoker_avg"),
            measures.smoker_premium().alias("smoker_premium"),
        )
    )
