"""Load raw data lines into staging as numbered rows of strings, without cleansing or dropping any."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.operators.keys import add_surrogate_keys
from chargemart.plans.report import PREVIEW_ROWS, LoadReport
from chargemart.schema import CSV_LAYOUT, INSURANCE_RAW
from chargemart.sources.delimited import ingest_delimited, pinned_splits, split_fields
from chargemart.sources.store import Store, read_tables, open_working_store
from chargemart.views.staged import data_lines

STAGING_TABLE = INSURANCE_RAW.extended(malformed="boolean")


def stage_files(store: Store, folder: str, encoding: str = "UTF-8") -> LoadReport:
    """Create or replace the staging table with the data lines of the CSV files under ``folder``."""
    with pinned_splits(store.spark):
        return _replace_staging(
            store, ingest_delimited(store.spark, folder, CSV_LAYOUT, encoding)
        )


def stage_lines(store: Store, lines: DataFrame) -> LoadReport:
    """Replace the staging table with lines from the landing table, assigning the same row ids as file ingestion."""
    data = data_lines(lines).select("file_name", "line_no", "line_text")
    numbered = add_surrogate_keys(data, "row_id", order_by=["file_name", "line_no"])
    return _replace_staging(store, split_fields(numbered, CSV_LAYOUT))


def _replace_staging(store: Store, df: DataFrame) -> LoadReport:
    with store.load() as load:
        staged = load.replace(STAGING_TABLE, df)
    # Ids start at 1, so this filter lets the preview skip all but the first row group.
    first_rows = staged.filter(F.col("row_id") <= PREVIEW_ROWS).orderBy("row_id")
    return LoadReport.of(
        {STAGING_TABLE: staged.count()}, first_staged_rows=first_rows
    ).logged("staging")


def stage_csv_folder(
    spark: SparkSession, folder: str, output: str | None = None, encoding: str = "UTF-8"
) -> DataFrame:
    """Load a folder of CSV files into the staging table as strings, assigning a row id to every data line."""
    store = open_working_store(spark, None, output)
    stage_files(store, folder, encoding)
    return store.tables()[STAGING_TABLE]


def preview_staging(
    spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` staged rows, to check that fields were parsed into the right columns."""
    return read_tables(spark, data_dir)[INSURANCE_RAW].orderBy("row_id").limit(n)
