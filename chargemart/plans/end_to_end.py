"""End-to-end pipeline that loads a source delivery into the warehouse.

The staging, normalized and warehouse layers are published in order, each atomically. Every step
overwrites its own output, so an interrupted run can simply be retried. A delivery with no valid rows
still writes its reject log but never modifies the warehouse.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.functions.dates import truncated_timestamp_lit
from chargemart.plans.core import run_core
from chargemart.plans.report import LoadReport
from chargemart.plans.staging import stage_files, stage_lines
from chargemart.plans.warehouse import run_mart
from chargemart.reports.segments import costliest_segments
from chargemart.schema import DIM_PERSON, FACT_CHARGE, INSURANCE_LINES
from chargemart.sources.store import Store, open_working_store
from chargemart.views.star import build_star_view, with_segment_labels

NEXT_DELIVERY_FROM = datetime(2025, 1, 1, tzinfo=timezone.utc)


def build_from_files(
    store: Store,
    folder: str,
    *,
    reset: bool = True,
    run_time: datetime | None = None,
    encoding: str = "UTF-8",
) -> LoadReport:
    """Load the CSV files under ``folder`` through all layers.

    Without ``reset`` the warehouse keeps its dimensions and their keys. The report contains row counts
    for every layer, the first staged rows, the last stored rejects and the top segments by average charge.
    """
    run_time = run_time or datetime.now(timezone.utc)
    report = stage_files(store, folder, encoding)
    report |= run_core(store, run_time)
    report |= run_mart(store, reset=reset, run_time=run_time, renumbered=True)
    return report | LoadReport.of(
        {}, costliest_segments=costliest_segments(store.tables())
    )


def csv_folder_to_warehouse(
    spark: SparkSession, folder: str, output: str | None = None, encoding: str = "UTF-8"
) -> DataFrame:
    """Build a new warehouse from a folder of CSV files, and return its facts with their dimension attributes."""
    store = open_working_store(spark, None, output)
    build_from_files(store, folder, encoding=encoding)
    return build_star_view(store.tables()).select(
        "policy_id",
        "person_key",
        "policy_start_date_key",
        "age",
        "children",
        "sex",
        "smoker",
        "region",
        "annual_charge",
        "currency_code",
    )


def load_delivery(
    store: Store, landing_df: DataFrame, *, reset: bool, run_time: datetime
) -> None:
    """Load rows from the landing table through all layers."""
    stage_lines(store, landing_df)
    run_core(store, run_time)
    run_mart(store, reset=reset, run_time=run_time, renumbered=True)


def reload_next_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = NEXT_DELIVERY_FROM,
) -> DataFrame:
    """Build a warehouse from the rows landed before ``cutoff``, then reload it from the remaining rows.

    Returns every person with the run that created them and their current charge. Deliveries have
    no natural key, so people are identified by their position among the valid rows: the second run
    overwrites one person per valid row, and the rest stay in the dimension without a fact.
    """
    store = open_working_store(spark, data_dir, output)
    landing_df = store.tables()[INSURANCE_LINES]
    is_before_cutoff = F.col("landed_at") < truncated_timestamp_lit(cutoff)
    first_run_time = datetime.now(timezone.utc)
    load_delivery(
        store, landing_df.filter(is_before_cutoff), reset=True, run_time=first_run_time
    )
    # The runs are distinguished only by their timestamps, which have one-second precision.
    second_run_time = max(
        datetime.now(timezone.utc), first_run_time + timedelta(seconds=1)
    )
    load_delivery(
        store,
        landing_df.filter(~is_before_cutoff),
        reset=False,
        run_time=second_run_time,
    )

    tables = store.tables()
    created_run = F.when(
        F.col("created_utc") == truncated_timestamp_lit(first_run_time), 1
    ).otherwise(2)
    return (
        with_segment_labels(tables[DIM_PERSON], tables, spread_by="person_key")
        .join(tables[FACT_CHARGE], "person_key", "left")
        .select(
            "person_id",
            "person_key",
            "age",
            "children",
            "sex",
            "smoker",
            "region",
            created_run.alias("created_run"),
            "annual_charge",
        )
    )
