"""Cost rankings of segments (region, sex and smoker status), with policy-level drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargemart.functions.measures import exact_mean
from chargemart.operators.ranking import top_n_per_group
from chargemart.runtime import materialize_to_parquet
from chargemart.sources.store import Tables, read_tables
from chargemart.views.star import (
    SEGMENT,
    SEGMENT_KEYS,
    aggregate_charges,
    join_facts_to_holders,
    with_segment_labels,
)


def avg_charge_by_segment(tables: Tables) -> DataFrame:
    """Return each segment's fact count and its average charge to six decimal places."""
    avg_charge = exact_mean(F.col("total_charge"), F.col("facts")).cast("decimal(16,6)")
    return aggregate_charges(tables).select(
        *SEGMENT, "facts", avg_charge.alias("avg_charge")
    )


def _rank_by_avg_charge(segments: DataFrame, n: int | None = None) -> DataFrame:
    """Rank segments by average charge. The unpartitioned window holds at most one row per segment."""
    order_by = [F.desc("avg_charge"), *SEGMENT]
    if n is not None:
        segments = segments.orderBy(*order_by).limit(n)
    return segments.withColumn(
        "cost_rank", F.row_number().over(Window.orderBy(*order_by))
    )


def costliest_segments(tables: Tables, n: int = 10) -> DataFrame:
    return _rank_by_avg_charge(avg_charge_by_segment(tables).drop("facts"), n)


def top_segments(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Find the segments with the highest average charge."""
    return costliest_segments(read_tables(spark, data_dir), n)


def ranked_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every segment by its average charge."""
    return _rank_by_avg_charge(avg_charge_by_segment(read_tables(spark, data_dir)))


def costliest_policies_per_segment(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` policies by annual charge in each segment."""
    tables = read_tables(spark, data_dir)
    order_by = [F.desc("annual_charge"), "policy_id", "fact_id"]
    top_policies = top_n_per_group(
        join_facts_to_holders(tables), SEGMENT_KEYS, order_by, n, "cost_rank", "fact_id"
    )
    return with_segment_labels(top_policies, tables).select(
        *SEGMENT, "cost_rank", "fact_id", "policy_id", "person_id", "annual_charge"
    )


def sample_facts_for_audit(
    spark: SparkSession, data_dir: str, n: int = 50, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of up to ``n`` facts per segment, weighted by the inverse sampling fraction.

    Sampling selects the lowest hashes of the fact IDs, so it doesn't depend on row order.
    """
    tables = read_tables(spark, data_dir)
    facts = materialize_to_parquet(
        join_facts_to_holders(tables).select("fact_id", *SEGMENT_KEYS, "annual_charge")
    )
    sample_hash = F.xxhash64(F.lit(seed), "fact_id")
    sampled_facts = top_n_per_group(
        facts, SEGMENT_KEYS, [sample_hash, "fact_id"], n, "draw", "fact_id"
    )
    segment_counts = facts.groupBy(*SEGMENT_KEYS).count()
    weight = F.col("count") / F.least("count", F.lit(n))
    return with_segment_labels(
        sampled_facts.join(segment_counts, list(SEGMENT_KEYS)), tables
    ).select("fact_id", *SEGMENT, "annual_charge", weight.alias("weight"))
