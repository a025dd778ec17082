"""Streaming jobs that monitor newly created policies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargemart.functions.dates import utc_date
from chargemart.runtime import materialize
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import Load, Store
from chargemart.streaming.runner import publish_stream

INTAKE_WINDOW_DAYS = 7

POLICY_INTAKE = TableSpec.unconstrained(
    "reports",
    "policy_intake",
    window_start="date",
    policies="bigint",
    backdated="bigint",
    undated="bigint",
)
POLICY_NUMBER_COLLISIONS = TableSpec.unconstrained(
    "audit",
    "policy_number_clashes",
    policy_number="string",
    policies="bigint",
    first_policy_id="bigint",
    last_created_at="timestamp",
)


def track_policy_intake(
    policies: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count new, backdated and undated policies over seven-day sliding windows starting at each UTC midnight.

    The stream computes daily counts that are then rolled up into windows, so each policy is processed
    once rather than once for each of its seven windows.
    """
    created_date = utc_date(F.col("created_at"))
    start_date = F.col("policy_start_dt")
    daily_counts_df = policies.groupBy(created_date.alias("day")).agg(
        F.count("*").alias("policies"),
        F.count_if(start_date < created_date).alias("backdated"),
        F.count_if(start_date.isNull()).alias("undated"),
    )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        window_starts = F.sequence(
            F.unix_date("day") - (INTAKE_WINDOW_DAYS - 1), F.unix_date("day")
        )
        window_counts_df = (
            batch_df.withColumn("start", F.explode(window_starts))
            .groupBy(F.date_from_unix_date("start").alias("window_start"))
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("policies", "backdated", "undated")
                ]
            )
        )
        load.replace(POLICY_INTAKE, window_counts_df)

    return publish_stream(
        daily_counts_df,
        store,
        [POLICY_INTAKE],
        write_batch,
        mode="complete",
        every=every,
    )


def track_number_clashes(
    policies: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of policy numbers that have ever been used by more than one policy."""
    collisions_df = (
        policies.groupBy("policy_number")
        .agg(
            F.count("*").alias("policies"),
            F.min(F.struct("created_at", "policy_id"))["policy_id"].alias(
                "first_policy_id"
            ),
            F.max("created_at").alias("last_created_at"),
        )
        .filter(F.col("policies") > 1)
    )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        load.upsert(POLICY_NUMBER_COLLISIONS, materialize(batch_df), "policy_number")

    return publish_stream(
        collisions_df,
        store,
        [POLICY_NUMBER_COLLISIONS],
        write_batch,
        mode="update",
        every=every,
        keyed_by="policy_number",
    )
