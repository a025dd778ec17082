"""Approximate, sketch-based metrics that are cheap enough for every report refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargemart.functions.measures import SUBTOTAL_LABEL, label_subtotals
from chargemart.schema import INSURANCE_POLICY
from chargemart.sources.store import read_tables
from chargemart.views.star import (
    SEGMENT_KEYS,
    join_facts_to_holders,
    with_segment_labels,
)

PERCENTILES = (5, 25, 50, 75, 95, 99)

# Per-partition sketches are first merged into this many buckets, so that no single task has to merge them all.
SKETCH_BUCKETS = 64


def approx_charge_quantiles(
    spark: SparkSession, data_dir: str, sketch_size: int = 8192
) -> DataFrame:
    """Estimate charge quantiles by region and smoker status, with subtotals.

    Each fact is added to one KLL sketch, and subtotals merge those sketches. An estimate is always an observed
    charge; with the default ``sketch_size`` its rank error is below 0.04% with 99% confidence.
    """
    tables = read_tables(spark, data_dir)
    cents = (F.col("annual_charge") * 100).cast("bigint")
    sketches = (
        join_facts_to_holders(tables)
        .withColumn("bundle", F.spark_partition_id() % SKETCH_BUCKETS)
        .groupBy(*SEGMENT_KEYS, "bundle")
        .agg(
            F.count("*").alias("facts"),
            F.kll_sketch_agg_bigint(cents, sketch_size).alias("sketch"),
        )
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percent / 100 for percent in PERCENTILES])
    )
    charge = (F.col("cents").cast("decimal(14,0)") / 100).cast("decimal(12,2)")
    return (
        with_segment_labels(sketches, tables)
        .cube("region", "smoker")
        .agg(
            F.sum("facts").alias("facts"),
            F.kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles)).alias(
                "pct", "cents"
            ),
        )
        .select(
            label_subtotals("region"),
            label_subtotals("smoker"),
            "pct",
            "facts",
            charge.alias("charge"),
        )
    )


def approx_distinct_policyholders(
    spark: SparkSession, data_dir: str, precision: int = 14
) -> DataFrame:
    """Estimate the distinct policyholder count by policy start month, by start year and overall.

    Each policy is added to one monthly HyperLogLog sketch, and longer periods union those sketches. The
    default ``precision`` has a standard error of 0.8%.
    """
    monthly_sketches = (
        read_tables(spark, data_dir)[INSURANCE_POLICY]
        .filter(F.col("policy_start_dt").isNotNull())
        .groupBy(F.trunc("policy_start_dt", "month").alias("month"))
        .agg(
            F.count("*").alias("policies"),
            F.hll_sketch_agg("person_id", precision).alias("sketch"),
        )
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
        F.lit(SUBTOTAL_LABEL),
    )
    return (
        monthly_sketches.withColumn("start_period", F.explode(periods))
        .groupBy("start_period")
        .agg(
            F.sum("policies").alias("policies"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("holders"),
        )
    )


def approx_heavy_policyholders(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Find heavy hitters: group policyholders who own at least ``1 / one_in`` of all policies.

    A frequent-items sketch per bucket of partitions yields a few hundred candidates, including every heavy
    hitter, and a second scan counts those exactly. Neither pass shuffles the policy rows.
    """
    policies = read_tables(spark, data_dir)[INSURANCE_POLICY]
    # A bucket's top-k omits only holders below a third of the threshold, and overestimates by less than a tenth of it.
    # The summed estimates therefore rank every heavy hitter in the top 2 * one_in.
    top_k = F.call_function(
        "approx_top_k", "person_id", F.lit(5 * one_in), F.lit(40 * one_in)
    )
    top_k_by_bucket = policies.groupBy(
        (F.spark_partition_id() % SKETCH_BUCKETS).alias("bundle")
    ).agg(top_k.alias("top"))
    estimates = (
        top_k_by_bucket.select(F.inline("top"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimate"))
    )
    candidate_ids = [
        row["item"] for row in estimates.orderBy(F.desc("estimate")).take(2 * one_in)
    ]
    # Non-candidates share a null key, so the window below processes only the candidates plus one row.
    candidate_id = F.when(F.col("person_id").isin(candidate_ids), F.col("person_id"))
    return (
        policies.groupBy(candidate_id.alias("person_id"))
        .agg(F.count("*").alias("policies"))
        .withColumn("all_policies", F.sum("policies").over(Window.partitionBy()))
        .filter(
            F.col("person_id").isNotNull()
            & (F.col("policies") * one_in >= F.col("all_policies"))
        )
    )
