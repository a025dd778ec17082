"""Register the data layers in the catalog for SQL users and reporting tools."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.plans.layout import cluster_facts
from chargemart.plans.warehouse import run_mart
from chargemart.schema import (
    START_MONTH_PARTITIONING,
    CORE_TABLES,
    FACT_CHARGE,
    INSURANCE_RAW,
    INSURANCE_REJECTS,
    WAREHOUSE_TABLES,
)
from chargemart.sources.store import Store, open_working_store

DEFAULT_PREFIX = "chargemart"

# A typical reporting query. Pre-aggregating by holder keeps group policyholders from skewing the join.
MONTHLY_REGIONAL_TOTALS_SQL = """
    WITH held AS (
        SELECT start_month, person_key, count(*) AS facts, sum(annual_charge) AS total_charge
        FROM IDENTIFIER(:mart || '.fact_insurance_charge')
        LEFT SEMI JOIN IDENTIFIER(:mart || '.dim_date') ON policy_start_date_key = date_key
        GROUP BY start_month, person_key
    )
    SELECT :phase AS phase, bigint(start_month) AS start_month, region, sum(facts) AS facts,
        count(DISTINCT person_id) AS holders, CAST(sum(total_charge) AS decimal(22, 2)) AS total_charge
    FROM held
    JOIN IDENTIFIER(:mart || '.dim_person') USING (person_key)
    JOIN IDENTIFIER(:mart || '.dim_region') USING (region_key)
    GROUP BY start_month, region
"""


def register_catalog_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    location: str | None = None,
) -> DataFrame:
    """Register a catalog view for each table, e.g. chargemart_mart.dim_person, and return the views' row counts.

    The views reflect every later load of ``output``. Their databases are stored under ``location``,
    which defaults to the session's warehouse directory.
    """
    with open_working_store(spark, data_dir, output).load() as load:
        existing_tables = [
            table
            for table in (
                INSURANCE_RAW,
                INSURANCE_REJECTS,
                *CORE_TABLES,
                *WAREHOUSE_TABLES,
            )
            if table in load
        ]
        views = load.name_in_catalog(existing_tables, prefix, location)
    count_dfs = [
        spark.table(view).agg(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("n_rows"),
        )
        for table, view in zip(existing_tables, views)
    ]
    return reduce(DataFrame.union, count_dfs)


def register_warehouse(
    store: Store, prefix: str = DEFAULT_PREFIX, location: str | None = None
) -> None:
    """Cluster the facts by month and person, and register the warehouse views. Later loads maintain both."""
    with store.load() as load:
        if load.stored(FACT_CHARGE).partition_by != START_MONTH_PARTITIONING:
            cluster_facts(load)
        load.name_in_catalog(WAREHOUSE_TABLES, prefix, location)


def serve_warehouse_across_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the warehouse views and query totals by month and region before and after a refresh.

    A scratch copy is registered as chargemart_trial_mart, so that it never replaces the views users query.
    """
    store = open_working_store(spark, data_dir, output)
    prefix = DEFAULT_PREFIX if output else f"{DEFAULT_PREFIX}_trial"
    register_warehouse(store, prefix)
    # Views resolve to files when the query is analyzed, so this still reads the pre-refresh snapshot.
    before_df = spark.sql(
        MONTHLY_REGIONAL_TOTALS_SQL, {"mart": f"{prefix}_mart", "phase": "before"}
    )
    run_mart(store)
    return before_df.union(
        spark.sql(
            MONTHLY_REGIONAL_TOTALS_SQL, {"mart": f"{prefix}_mart", "phase": "after"}
        )
    )
