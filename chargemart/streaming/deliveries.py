"""Streaming validation of incoming raw lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargemart.functions.dates import utc_date
from chargemart.operators.validation import first_failure, rejected_rows, valid_rows
from chargemart.runtime import run_concurrently
from chargemart.schema import FIELDS
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import Load, Store, Tables
from chargemart.streaming.runner import publish_stream
from chargemart.views.staged import data_lines, validate_lines

ACCEPTED_LINES = TableSpec.unconstrained(
    "staging",
    "accepted_lines",
    file_name="string",
    line_no="bigint",
    age="tinyint",
    sex="string",
    bmi="decimal(5,2)",
    children="tinyint",
    smoker="string",
    region="string",
    charges="decimal(12,2)",
)
REJECTED_LINES = TableSpec.unconstrained(
    "audit",
    "rejected_lines",
    file_name="string",
    line_no="bigint",
    landed_at="timestamp",
    failed_field="string",
    reject_reason="string",
    line_text="string",
)
DAILY_REJECT_RATES = TableSpec.unconstrained(
    "audit",
    "daily_reject_rates",
    landed_date="date",
    data_lines="bigint",
    rejected_lines="bigint",
    reject_rate="double",
)


def route_lines(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to ``ACCEPTED_LINES`` and invalid lines, with their raw text, to ``REJECTED_LINES``."""

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        dfs_by_table = {
            ACCEPTED_LINES: valid_rows(batch_df),
            REJECTED_LINES: rejected_rows(batch_df),
        }
        run_concurrently(
            load.spark,
            [partial(load.append, table, df) for table, df in dfs_by_table.items()],
        )

    failed_field = first_failure(FIELDS, lambda rule: rule.field)
    validated_df = validate_lines(data_lines(lines)).withColumn(
        "failed_field", failed_field
    )
    return publish_stream(
        validated_df, store, [ACCEPTED_LINES, REJECTED_LINES], write_batch, every=every
    )


def read_routed_lines(tables: Tables) -> DataFrame:
    """Return all routed lines: accepted ones with cleaned values, rejected ones with the first ``failed_field``."""
    rejected_df = tables[REJECTED_LINES].select("file_name", "line_no", "failed_field")
    return rejected_df.unionByName(tables[ACCEPTED_LINES], allowMissingColumns=True)


def track_reject_rates(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of ingested and rejected lines per UTC day. The streaming state is one row per day."""
    rates_df = (
        validate_lines(data_lines(lines))
        .groupBy(utc_date(F.col("landed_at")).alias("landed_date"))
        .agg(
            F.count("*").alias("data_lines"),
            F.count("reject_reason").alias("rejected_lines"),
        )
        .withColumn("reject_rate", F.col("rejected_lines") / F.col("data_lines"))
    )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        load.replace(DAILY_REJECT_RATES, batch_df)

    return publish_stream(
        rates_df, store, [DAILY_REJECT_RATES], write_batch, mode="complete", every=every
    )
