"""Earned and unearned charges, with each annual charge prorated daily over its coverage year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.sources.spec import TableSpec
from chargemart.sources.store import open_working_store
from chargemart.views.star import SEGMENT, aggregate_charges

COVERAGE_MONTHS = 12
MONTHLY_ACCRUALS = TableSpec.unconstrained(
    "reports",
    "monthly_accruals",
    **dict.fromkeys(SEGMENT, "string"),
    month_start="date",
    covered_days="bigint",
    earned_charge="double",
    in_force="bigint",
    unearned_charge="double",
)


def accrue_earned_charges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write earned charges per segment and month, with the month-end in-force count and unearned charges.

    Facts with the same start date accrue on the same schedule, so they are pre-aggregated and only
    those few totals are exploded by month. A rerun overwrites the snapshot.
    """
    start = F.col("start_date")
    month = F.col("month_start")
    end = F.add_months(start, COVERAGE_MONTHS)
    next_month = F.add_months(month, 1)
    months = F.array(
        *[F.add_months(F.trunc(start, "month"), n) for n in range(COVERAGE_MONTHS + 1)]
    )
    days = F.datediff(F.least(end, next_month), F.greatest(start, month))
    days_left = F.datediff(end, next_month)
    daily_rate = F.col("total_charge").cast("double") / F.datediff(end, start)
    with open_working_store(spark, data_dir, output).load() as load:
        snapshot = (
            aggregate_charges(load, "start_date")
            .withColumn("month_start", F.explode(months))
            .filter(days > 0)
            .groupBy(*SEGMENT, "month_start")
            .agg(
                F.sum(F.col("facts") * days).alias("covered_days"),
                F.sum(daily_rate * days).alias("earned_charge"),
                F.sum(F.when(days_left >= 0, F.col("facts")).otherwise(0)).alias(
                    "in_force"
                ),
                F.sum(daily_rate * F.greatest(days_left, F.lit(0))).alias(
                    "unearned_charge"
                ),
            )
        )
        return load.replace(MONTHLY_ACCRUALS, snapshot)
