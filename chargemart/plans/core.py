"""Full reload of the normalized tables from staging."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.functions.policies import default_policy_columns
from chargemart.operators.integrity import enforce_constraints
from chargemart.operators.keys import add_sequential_ids
from chargemart.operators.validation import rejected_rows, valid_rows
from chargemart.plans.report import PREVIEW_ROWS, LoadReport
from chargemart.runtime import run_concurrently
from chargemart.schema import (
    HEALTH_PROFILE,
    INSURANCE_POLICY,
    INSURANCE_REJECTS,
    PERSON,
    POLICY_CHARGE,
)
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import Store, Tables, open_working_store
from chargemart.views.staged import get_validated_staging


def normalize(tables: Tables) -> dict[TableSpec, DataFrame]:
    """Split staged rows into the reject log and one person, profile, policy and charge per valid row.

    Valid and rejected rows get separate id sequences, ordered by ``row_id``, from a single sort. A
    policy reuses its holder's id, so all five tables are projections of the numbered rows and need
    no key lookups.
    """
    # Range partitioning samples its input, so it runs first to avoid validating every row twice.
    validated_df = (
        get_validated_staging(tables, lambda df: df.repartitionByRange("row_id"))
        .withColumn("rejected", F.col("reject_reason").isNotNull())
        .sortWithinPartitions("rejected", "row_id")
    )
    numbered_df = add_sequential_ids(validated_df, "serial", apart="rejected")
    serial_id = F.col("serial")
    valid_df = valid_rows(numbered_df).withColumns(
        {
            "person_id": serial_id,
            "policy_id": serial_id,
            "stg_row_id": F.col("row_id"),
            "annual_charge": F.col("charges"),
            **default_policy_columns(serial_id),
        }
    )
    return {
        INSURANCE_REJECTS: rejected_rows(numbered_df).select(
            serial_id.alias("reject_id"), "row_id", "reject_reason"
        ),
        PERSON: valid_df.select(
            "person_id", "age", "sex", "region", "children", "stg_row_id"
        ),
        HEALTH_PROFILE: valid_df.select("person_id", "bmi", "smoker"),
        INSURANCE_POLICY: valid_df.select(
            "policy_id",
            "person_id",
            "policy_number",
            "policy_start_dt",
            "policy_status",
        ),
        POLICY_CHARGE: valid_df.select("policy_id", "annual_charge"),
    }


def run_core(store: Store, run_time: datetime | None = None) -> LoadReport:
    """Replace the reject log and the normalized tables, publishing them only if all checks pass."""
    with store.load(run_time=run_time) as load:
        tables = normalize(load)
        run_concurrently(
            store.spark,
            [partial(load.replace, table, df) for table, df in tables.items()],
        )
        row_counts = enforce_constraints(load.frames(tables))
    in_preview = F.col("reject_id") > row_counts[INSURANCE_REJECTS] - PREVIEW_ROWS
    last_rejects_df = (
        load[INSURANCE_REJECTS].filter(in_preview).orderBy(F.desc("reject_id"))
    )
    return LoadReport.of(row_counts, last_rejects=last_rejects_df).logged("core")


def load_core_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload the normalized tables from staging, and return each person's record as stored."""
    store = open_working_store(spark, data_dir, output)
    run_core(store)
    tables = store.tables()
    return (
        tables[PERSON]
        .join(tables[HEALTH_PROFILE], "person_id")
        .join(tables[INSURANCE_POLICY], "person_id")
        .join(tables[POLICY_CHARGE], "policy_id")
        .select(
            "person_id",
            "stg_row_id",
            "age",
            "sex",
            "region",
            "children",
            "bmi",
            "smoker",
            "policy_id",
            "policy_number",
            "policy_start_dt",
            "policy_status",
            "annual_charge",
            "currency_code",
        )
    )
