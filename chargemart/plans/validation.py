"""Staging table validation and the reject log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargemart.operators.keys import add_surrogate_keys
from chargemart.operators.validation import rejected_rows
from chargemart.plans.report import PREVIEW_ROWS
from chargemart.runtime import materialize
from chargemart.schema import INSURANCE_RAW, INSURANCE_REJECTS
from chargemart.sources.store import Load, Tables, read_tables, open_working_store
from chargemart.views.staged import VALIDATED, get_validated_staging


def _materialize_rejects(tables: Tables) -> DataFrame:
    """Materialize the rejected row ids and reasons so that staging is validated only once."""
    return materialize(
        rejected_rows(get_validated_staging(tables)).select("row_id", "reject_reason")
    )


def write_validated(load: Load) -> DataFrame:
    """Write the typed staging rows and their reject reasons, unless the stored copy is already up to date."""
    if not load.is_current(VALIDATED, INSURANCE_RAW):
        load.replace(
            VALIDATED,
            get_validated_staging(load).toDF(*VALIDATED.names),
            made_from=INSURANCE_RAW,
        )
    return load[VALIDATED]


def write_rejects(load: Load) -> DataFrame:
    return load.replace(
        INSURANCE_REJECTS,
        add_surrogate_keys(_materialize_rejects(load), "reject_id", ["row_id"]),
    )


def validate_staged_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every staged row, cleansed and typed, with the first validation rule it fails.

    Later jobs on the same store reuse these rows instead of parsing staging, until staging is reloaded.
    """
    with open_working_store(spark, data_dir, output).load() as load:
        return write_validated(load)


def write_reject_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the log of invalid staged rows, with the reject reason and run timestamp."""
    with open_working_store(spark, data_dir, output).load() as load:
        return write_rejects(load).select(
            "row_id", "reject_id", "reject_reason", "rejected_at"
        )


def latest_rejects(
    spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the last ``n`` entries that a full rebuild of the reject log would produce.

    Reject ids count down from the total reject count, which avoids sorting the remaining rejects.
    """
    rejects = _materialize_rejects(read_tables(spark, data_dir))
    newest_first = F.desc("row_id")
    reverse_rank = F.row_number().over(Window.orderBy(newest_first))
    reject_id = rejects.agg(F.count("*")).scalar() + 1 - reverse_rank
    return (
        rejects.orderBy(newest_first).limit(n).select(reject_id.alias("reject_id"), "*")
    )
