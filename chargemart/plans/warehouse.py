"""Full warehouse load: write dimensions and facts, check constraints, then publish atomically."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.functions.measures import cell_aggregates
from chargemart.operators.integrity import enforce_constraints
from chargemart.plans.dimensions import (
    MERGED_PERSON,
    PERSON_ATTRIBUTES,
    policy_date_spine,
    write_calendar,
    write_categories,
    write_people,
)
from chargemart.plans.facts import write_facts
from chargemart.plans.report import LoadReport
from chargemart.runtime import run_concurrently
from chargemart.schema import (
    DIM_PERSON,
    FACT_CHARGE,
    HEALTH_PROFILE,
    PERSON,
    WAREHOUSE_TABLES,
)
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import Load, Store, open_working_store
from chargemart.views.star import (
    SEGMENT_KEYS,
    join_facts_to_holders,
    with_segment_labels,
)


class LoadCancelledError(RuntimeError):
    """Raised when a load is cancelled before anything is published."""


def run_mart(
    store: Store,
    *,
    reset: bool = False,
    run_time: datetime | None = None,
    load_id: str | None = None,
    should_stop: Callable[[], bool] | None = None,
    renumbered: bool = False,
) -> LoadReport:
    """Upsert the dimensions and overwrite the facts. The first load, or a ``reset``, starts from empty tables.

    A reset also assigns fact ids in policy order, so surrogate keys are deterministic for a given input.
    ``renumbered`` indicates that the normalized tables come directly from ``run_core``. Their ids are then
    contiguous from 1 and are reused as surrogate keys, which avoids a sort.

    ``should_stop`` is called after the dimensions are written, so a scheduler can cancel a load that
    overruns its window. After a cancellation or crash, a load with the same ``load_id``, input and
    ``reset`` reuses those dimensions and resumes at the facts. Any other load starts from scratch.
    """
    with store.load(
        load_id and f"{load_id}-{'reset' if reset else 'refresh'}", run_time
    ) as load:
        if not load.has_written(DIM_PERSON):
            _write_dimensions(load, reset, renumbered)
            load.save_progress()
        if should_stop and should_stop():
            raise LoadCancelledError("stopped between the dimensions and the facts")
        write_facts(load, ordered=reset, renumbered=renumbered)
        counts = _check_constraints(load)
    return LoadReport.of(counts).logged("warehouse")


def _write_dimensions(load: Load, reset: bool, renumbered: bool) -> None:
    date_spine = policy_date_spine(load)
    if reset or not any(table in load for table in WAREHOUSE_TABLES):
        load.clear(*WAREHOUSE_TABLES)
    categories_task = partial(
        write_categories, load, load[PERSON], load[HEALTH_PROFILE]
    )
    run_concurrently(
        load.spark, [partial(write_calendar, load, date_spine), categories_task]
    )
    write_people(load, renumbered)


def _check_constraints(load: Load) -> dict[TableSpec, int]:
    """Enforce not-null and key constraints, ignoring orphaned foreign keys in rows this load did not modify."""
    is_upserted = F.col("merge_action") != "kept"
    people = load[MERGED_PERSON].withColumns(
        {key: F.when(is_upserted, F.col(key)) for key in SEGMENT_KEYS}
    )
    return enforce_constraints(
        load.frames(WAREHOUSE_TABLES),
        rules=["not_null"],
        keys_from={DIM_PERSON: people},
    )


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Refresh the warehouse from the normalized tables, and return the facts with policyholder attributes."""
    store = open_working_store(spark, data_dir, output)
    run_mart(store, load_id=load_id)
    tables = store.tables()
    return with_segment_labels(
        join_facts_to_holders(tables), tables, "left", spread_by="fact_id"
    ).select(
        "policy_id",
        "fact_id",
        "person_key",
        "age",
        "children",
        "sex",
        "smoker",
        "region",
        "policy_start_date_key",
        "annual_charge",
        "currency_code",
    )


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fully rebuild the warehouse from the normalized tables, and return each person's fact totals."""
    store = open_working_store(spark, data_dir, output)
    run_mart(store, reset=True)
    tables = store.tables()
    first_date = F.min("policy_start_date_key").alias("first_date_key")
    totals = (
        tables[FACT_CHARGE].groupBy("person_key").agg(*cell_aggregates(), first_date)
    )
    return (
        tables[DIM_PERSON]
        .join(totals, "person_key", "left")
        .fillna({"facts": 0})
        .select(
            "person_id",
            "person_key",
            *PERSON_ATTRIBUTES,
            "facts",
            "total_charge",
            "first_date_key",
        )
    )
