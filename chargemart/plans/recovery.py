"""Recovery drill that demonstrates, on real data, that a warehouse load can be safely interrupted."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.functions.measures import money_sum
from chargemart.plans.warehouse import LoadCancelledError, run_mart
from chargemart.schema import DIM_DATE, DIM_PERSON, FACT_CHARGE
from chargemart.sources.store import Tables, open_working_store


def compute_control_totals(tables: Tables) -> DataFrame:
    """Return a single row of control totals for comparing warehouse states."""
    table_totals = [
        tables[DIM_DATE].agg(F.count("*").alias("dim_date_rows")),
        tables[DIM_PERSON].agg(
            F.count("*").alias("dim_person_rows"),
            F.max("person_key").alias("max_person_key"),
        ),
        tables[FACT_CHARGE].agg(
            F.count("*").alias("fact_rows"),
            money_sum("annual_charge").alias("total_charge"),
        ),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        table_totals,
    )
    metrics = (
        "dim_date_rows",
        "dim_person_rows",
        "fact_rows",
        "max_person_key",
        "total_charge",
    )
    return combined.agg(*[F.max(name).alias(name) for name in metrics]).fillna(
        {"max_person_key": 0}
    )


def resume_stopped_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cancel a warehouse load midway, resume it, rerun it, and return the published control totals after each run.

    Readers must see the old warehouse after run 1 and the same fully loaded one after runs 2 and 3.
    """
    store = open_working_store(spark, data_dir, output)
    run_totals = []
    for should_stop in (lambda: True, None, None):
        with suppress(LoadCancelledError):
            run_mart(store, load_id="drill", should_stop=should_stop)
        run_totals.append(compute_control_totals(store.tables()))
    runs = [
        totals.select(F.lit(run_no).alias("run_no"), "*")
        for run_no, totals in enumerate(run_totals, start=1)
    ]
    return reduce(DataFrame.union, runs)
