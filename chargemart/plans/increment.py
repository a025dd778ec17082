"""Incremental load of newly staged records through all layers, without a full reload."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.functions.dates import date_key
from chargemart.functions.policies import default_policy_columns
from chargemart.operators.integrity import IntegrityError, enforce_constraints
from chargemart.operators.joins import lookup_join
from chargemart.operators.keys import add_surrogate_keys
from chargemart.plans.dimensions import write_calendar, write_categories
from chargemart.plans.maintenance import append_policies, find_unloaded_records
from chargemart.plans.report import LoadReport
from chargemart.plans.validation import write_rejects, write_validated
from chargemart.runtime import run_concurrently
from chargemart.schema import (
    CATEGORY_DIMENSIONS,
    CORE_TABLES,
    CURRENCY,
    DIM_DATE,
    DIM_PERSON,
    FACT_CHARGE,
    HEALTH_PROFILE,
    INSURANCE_POLICY,
    INSURANCE_RAW,
    PERSON,
    POLICY_CHARGE,
)
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import Load, Store, open_working_store

ID_COLUMNS = ("person_id", "policy_id", "person_key", "fact_id")

# Staged rows loaded incrementally into the fact table since it was last rewritten.
CARRIED_ROWS = TableSpec.unconstrained("audit", "carried_rows", stg_row_id="bigint")


def run_increment(
    store: Store, run_time: datetime | None = None
) -> tuple[LoadReport, DataFrame]:
    """Append a person, profile, policy, charge, dimension row and fact for each valid staged row without a person.

    Also rebuilds the reject log and extends the date and category dimensions as needed. Only new rows are
    checked, so existing violations do not block the load. The load is atomic and idempotent: an interrupted run
    publishes nothing, and a rerun after success adds nothing. Returns the load report and the new records.
    """
    with store.load(run_time=run_time) as load:
        write_validated(load)
        rejects, records = run_concurrently(
            store.spark, [partial(write_rejects, load), partial(_new_records, load)]
        )
        loaded_row_ids = _merge_carried_rows(load, records)
        start_dates = records.select(F.col("policy_start_dt").alias("date")).distinct()
        dimension_tasks = [
            partial(write_calendar, load, start_dates),
            partial(write_categories, load, records, records),
        ]
        run_concurrently(store.spark, dimension_tasks)

        keyed = records
        for name, dimension in CATEGORY_DIMENSIONS.items():
            keyed = lookup_join(
                keyed,
                load[dimension],
                name,
                "left",
                spread_by="person_id",
                skew_of=records,
            )
        sources = dict.fromkeys(
            [PERSON, HEALTH_PROFILE, POLICY_CHARGE, FACT_CHARGE], records
        ) | {DIM_PERSON: keyed}
        added = dict(
            zip(
                sources,
                run_concurrently(
                    store.spark,
                    [partial(load.append, *item) for item in sources.items()],
                ),
            )
        )
        added[INSURANCE_POLICY], conflicts = append_policies(load, records)
        load.replace(CARRIED_ROWS, loaded_row_ids, made_from=FACT_CHARGE)
        counts = enforce_constraints(
            added, keys_from=load.frames([DIM_DATE, *CATEGORY_DIMENSIONS.values()])
        )

    report = LoadReport.of(
        counts,
        first_staged_rows=load[INSURANCE_RAW].orderBy("row_id"),
        last_rejects=rejects.orderBy(F.desc("reject_id")),
    )
    conflict_flags = conflicts.select("policy_id", F.lit(True).alias("number_clash"))
    return report.logged("increment"), records.join(
        conflict_flags, "policy_id", "left"
    ).fillna({"number_clash": False})


def load_staged_increment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load staged records that have no person yet into the normalized tables and the warehouse."""
    _, records = run_increment(open_working_store(spark, data_dir, output))
    return records.select(
        "stg_row_id",
        *ID_COLUMNS,
        "policy_number",
        "number_clash",
        "policy_start_date_key",
        F.col("age").cast("tinyint"),
        "sex",
        "bmi",
        F.col("children").cast("tinyint"),
        "smoker",
        "region",
        "annual_charge",
    )


def _new_records(load: Load) -> DataFrame:
    """Return unloaded records with surrogate keys and default policy columns. All four keys share one sort."""
    numbered = add_surrogate_keys(find_unloaded_records(load), "serial", ["stg_row_id"])
    return (
        numbered.withColumns(
            {name: F.col("serial") + max_id for name, max_id in _max_ids(load).items()}
        )
        .withColumns(default_policy_columns(F.col("person_id")))
        .withColumns(
            {
                "policy_start_date_key": date_key(F.col("policy_start_dt")),
                "currency_code": F.lit(CURRENCY),
            }
        )
        .withColumnRenamed("charges", "annual_charge")
    )


def _merge_carried_rows(load: Load, records: DataFrame) -> DataFrame:
    """Return the staged row ids loaded by this and earlier increments.

    Raises on overlap, so a new export that lacks an earlier increment's people cannot duplicate their facts.
    """
    new_row_ids = records.select("stg_row_id")
    if not load.is_current(CARRIED_ROWS, FACT_CHARGE):
        return new_row_ids
    if not new_row_ids.intersect(load[CARRIED_ROWS]).isEmpty():
        raise IntegrityError(
            "some staged rows have a fact but no longer a person; refresh the warehouse first"
        )
    return new_row_ids.union(load[CARRIED_ROWS])


def _max_ids(load: Load) -> dict[str, int]:
    """Return each id's maximum across all tables (at least 0), so new ids never match orphaned foreign keys."""
    ids = [
        load[t].select([name for name in ID_COLUMNS if name in t.names])
        for t in (*CORE_TABLES, DIM_PERSON, FACT_CHARGE)
    ]
    all_ids = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), ids)
    return (
        all_ids.agg(
            *[F.greatest(F.max(name), F.lit(0)).alias(name) for name in ID_COLUMNS]
        )
        .first()
        .asDict()
    )
