"""Exact charge distribution reports: percentiles, histogram, outliers and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargemart.functions.measures import band_lower_bound, money_sum
from chargemart.operators.joins import lookup_join
from chargemart.operators.keys import add_surrogate_keys
from chargemart.operators.ranking import exact_percentiles
from chargemart.runtime import materialize
from chargemart.schema import FACT_CHARGE
from chargemart.sources.store import read_tables
from chargemart.views.star import (
    SEGMENT,
    SEGMENT_KEYS,
    join_facts_to_holders,
    build_star_view,
    with_segment_labels,
)

PERCENTILES = {
    "min_charge": 0,
    "p25": 25,
    "p50": 50,
    "p75": 75,
    "p90": 90,
    "p99": 99,
    "max_charge": 100,
}


def segment_charge_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact charge percentiles per segment, since a few large charges distort the averages."""
    tables = read_tables(spark, data_dir)
    charges = materialize(
        join_facts_to_holders(tables).select(*SEGMENT_KEYS, "annual_charge")
    )
    percentiles = exact_percentiles(charges, SEGMENT_KEYS, "annual_charge", PERCENTILES)
    return with_segment_labels(percentiles, tables).select(
        *SEGMENT, F.col("group_rows").alias("facts"), *PERCENTILES
    )


def charge_histogram(spark: SparkSession, data_dir: str, band: int = 2500) -> DataFrame:
    """Count charges in equal-width bins by smoker status, with cumulative shares."""
    cohort_window = Window.partitionBy("smoker")
    cohort_fact_count = F.sum("facts").over(cohort_window)
    return (
        build_star_view(read_tables(spark, data_dir))
        .groupBy(
            "smoker", band_lower_bound(F.col("annual_charge"), band).alias("band_from")
        )
        .agg(F.count("*").alias("facts"))
        .withColumn("fact_share", F.col("facts") / cohort_fact_count)
        .withColumn(
            "cumulative_share",
            F.sum("facts").over(cohort_window.orderBy("band_from")) / cohort_fact_count,
        )
    )


def charge_outliers(spark: SparkSession, data_dir: str, fence: int = 3) -> DataFrame:
    """Find outlier charges within each age and smoker status group using Tukey's fences.

    An outlier is more than ``fence`` interquartile ranges below Q1 or above Q3.
    """
    group_cols = ["age", "smoker"]
    facts = materialize(
        build_star_view(read_tables(spark, data_dir)).select(
            "fact_id", "policy_id", *group_cols, "annual_charge"
        )
    )
    quartiles = exact_percentiles(
        facts, group_cols, "annual_charge", {"q1": 25, "q3": 75}
    )
    iqr_margin = fence * (F.col("q3") - F.col("q1"))
    fences = quartiles.withColumns(
        {"lowest": F.col("q1") - iqr_margin, "highest": F.col("q3") + iqr_margin}
    )
    charge = F.col("annual_charge")
    direction = F.when(charge > F.col("highest"), "high").when(
        charge < F.col("lowest"), "low"
    )
    return (
        lookup_join(
            facts, materialize(fences), group_cols, spread_by="fact_id", measure=True
        )
        .select(*facts.columns, "q1", "q3", direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of total charges by policyholder percentile, highest charges first."""
    facts = read_tables(spark, data_dir)[FACT_CHARGE]
    holder_totals = facts.groupBy("person_key").agg(
        F.sum("annual_charge").alias("total")
    )
    # Comparing high-precision decimals is slow; sorting by the double first resolves nearly every comparison.
    order_by = [F.desc("rough_total"), F.desc("total"), "person_key"]
    ranked = add_surrogate_keys(
        holder_totals.withColumn("rough_total", F.col("total").cast("double")),
        "place",
        order_by,
        start=0,
    )
    percentiles = (
        ranked.withColumn("all_holders", ranked.agg(F.count("*")).scalar())
        .groupBy(F.expr("int(100 * place div all_holders) + 1").alias("percentile_no"))
        .agg(
            F.count("*").alias("holders"),
            money_sum("total").alias("total_charge"),
            F.min("total").alias("lowest_total"),
        )
    )
    # These unpartitioned windows process at most 100 rows.
    cumulative_window = Window.orderBy("percentile_no")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.try_divide(
        *(
            F.sum("total_charge").over(window).cast("double")
            for window in (cumulative_window, total_window)
        )
    )
    return percentiles.withColumn("cumulative_share", cumulative_share)
