"""Export the warehouse as a single denormalized table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargemart.sources.spec import TableSpec
from chargemart.sources.store import open_working_store
from chargemart.views.star import build_star_view

STAR_VIEW = TableSpec.unconstrained(
    "reports",
    "star_view",
    fact_id="bigint",
    policy_id="bigint",
    person_id="bigint",
    age="tinyint",
    children="tinyint",
    sex="string",
    smoker="string",
    region="string",
    start_date="date",
    start_year="smallint",
    start_quarter="tinyint",
    start_month="tinyint",
    annual_charge="decimal(12,2)",
    currency_code="string",
)


def export_star_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Denormalize the fact table and all five dimensions into one wide table for reporting tools."""
    with open_working_store(spark, data_dir, output).load() as load:
        return load.replace(STAR_VIEW, build_star_view(load, dated=True))
