"""Idempotent maintenance jobs that update the normalized tables between full reloads."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.functions.policies import default_policy_columns
from chargemart.operators.cascade import cascade_delete, label_violations
from chargemart.operators.joins import anti_join_new, lookup_join
from chargemart.operators.keys import next_key, add_surrogate_keys
from chargemart.operators.validation import valid_rows
from chargemart.plans.report import log
from chargemart.runtime import run_concurrently, materialize, materialize_to_parquet
from chargemart.schema import (
    CORE_TABLES,
    HEALTH_PROFILE,
    INSURANCE_POLICY,
    PERSON,
    POLICY_CHARGE,
)
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import Load, Tables, open_working_store
from chargemart.views.normalized import get_person_lineage
from chargemart.views.staged import get_validated_staging

QUARANTINE_TABLES = {
    table: TableSpec("audit", f"quarantined_{table.name}", table.columns).extended(
        reason="string"
    )
    for table in CORE_TABLES
}
REISSUED_POLICY_NUMBERS = TableSpec.unconstrained(
    "audit", "reissued_policy_numbers", policy_id="bigint", policy_number="string"
)


def find_unloaded_records(tables: Tables) -> DataFrame:
    """Return valid staged rows with no matching person on ``stg_row_id``."""
    loaded = get_person_lineage(tables).withColumnRenamed("stg_row_id", "row_id")
    records = valid_rows(
        get_validated_staging(tables, lambda df: anti_join_new(df, loaded, "row_id"))
    )
    return materialize(records.withColumnRenamed("row_id", "stg_row_id"))


def append_policies(load: Load, policies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append policies, returning the added rows and the subset whose policy number was already in use.

    Policy numbers are derived from the holder's id, so conflicts are logged and audited but do not fail the load.
    """
    existing_numbers = load[INSURANCE_POLICY].select("policy_number").distinct()
    added = load.append(INSURANCE_POLICY, policies)
    conflicts = load.append(
        REISSUED_POLICY_NUMBERS, added.join(existing_numbers, "policy_number")
    )
    if n_conflicts := conflicts.count():
        log.warning(
            "%d new policies have a number that is already in use; see %s",
            n_conflicts,
            REISSUED_POLICY_NUMBERS.name,
        )
    return added, conflicts


def append_new_people(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append a person and a health profile for each valid staged row that has no person yet.

    New ids start above the maximum in either table, so they never match an orphaned profile.
    """
    with open_working_store(spark, data_dir, output).load() as load:
        start_id = next_key("person_id", load[PERSON], load[HEALTH_PROFILE])
        people = add_surrogate_keys(
            find_unloaded_records(load).drop("charges"),
            "person_id",
            ["stg_row_id"],
            start_id,
        )
        added, profiles = run_concurrently(
            spark, [partial(load.append, t, people) for t in (PERSON, HEALTH_PROFILE)]
        )
    return added.join(profiles, "person_id").select(
        "stg_row_id", "person_id", "age", "sex", "region", "children", "bmi", "smoker"
    )


def issue_missing_policies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create a default policy for each person without one, and audit policy number conflicts."""
    with open_working_store(spark, data_dir, output).load() as load:
        policies = load[INSURANCE_POLICY]
        uninsured = anti_join_new(
            load[PERSON].select("person_id"), policies, "person_id"
        )
        numbered = add_surrogate_keys(
            uninsured, "policy_id", ["person_id"], next_key("policy_id", policies)
        )
        added, _ = append_policies(
            load, numbered.withColumns(default_policy_columns(F.col("person_id")))
        )
    return added.select(
        "person_id", "policy_id", "policy_number", "policy_start_dt", "policy_status"
    )


def backfill_policy_charges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing charge rows from each policyholder's source row in staging."""
    with open_working_store(spark, data_dir, output).load() as load:
        policies = load[INSURANCE_POLICY]
        uncharged = anti_join_new(policies, load[POLICY_CHARGE], "policy_id")
        lineage = lookup_join(
            uncharged,
            get_person_lineage(load),
            "person_id",
            spread_by="policy_id",
            skew_of=policies,
        )
        lineage = materialize_to_parquet(
            lineage.select("policy_id", F.col("stg_row_id").alias("row_id"))
        )
        source_row_ids = lineage.select("row_id").distinct()
        staged = valid_rows(
            get_validated_staging(
                load, lambda df: df.join(source_row_ids, "row_id", "left_semi")
            )
        )
        charges = lookup_join(
            lineage, staged.select("row_id", "charges"), "row_id", spread_by="policy_id"
        )
        charges = materialize(
            charges.withColumnsRenamed(
                {"row_id": "stg_row_id", "charges": "annual_charge"}
            )
        )
        load.append(POLICY_CHARGE, charges)
    charges = POLICY_CHARGE.extended(stg_row_id="bigint").conform(
        charges, load.run_time
    )
    return charges.select("policy_id", "stg_row_id", "annual_charge", "currency_code")


def cascade_delete_people(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete people without an active policy, cascading to their profiles, policies and charges.

    Returns the remaining keys in each table, with their row counts.
    """
    with open_working_store(spark, data_dir, output).load() as load:
        active_policies = load[INSURANCE_POLICY].filter(
            F.col("policy_status") == "active"
        )
        inactive_people = anti_join_new(load[PERSON], active_policies, "person_id")
        remaining = cascade_delete(load.frames(CORE_TABLES), PERSON, inactive_people)
        run_concurrently(
            spark, [partial(load.replace, table, df) for table, df in remaining.items()]
        )
    keys = reduce(
        DataFrame.union, [_select_row_keys(table, load[table]) for table in CORE_TABLES]
    )
    return keys.groupBy("table_name", "row_key").agg(F.count("*").alias("n_rows"))


def publish_checked_core(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the rows that satisfy all constraints and quarantine the rest with their dependent rows.

    Quarantined rows are stored in full and retained across runs. Returns the table, key and
    reason for each row quarantined by this run.
    """
    with open_working_store(spark, data_dir, output).load() as load:
        deduplicated = {
            table: load.once(table) for table in (HEALTH_PROFILE, POLICY_CHARGE)
        }
        labelled = label_violations(load.frames(CORE_TABLES) | deduplicated)
        is_valid = F.col("reason").isNull()
        quarantine_tasks = [
            partial(load.append, QUARANTINE_TABLES[t], labelled[t].filter(~is_valid))
            for t in CORE_TABLES
        ]
        replace_tasks = [
            partial(load.replace, t, labelled[t].filter(is_valid)) for t in CORE_TABLES
        ]
        written = run_concurrently(spark, quarantine_tasks + replace_tasks)
    return reduce(
        DataFrame.union,
        [
            _select_row_keys(table, df, "reason")
            for table, df in zip(CORE_TABLES, written)
        ],
    )


def _select_row_keys(table: TableSpec, df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("row_key"),
        *extra_columns,
    )
