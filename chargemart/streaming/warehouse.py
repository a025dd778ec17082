"""Streaming jobs that update the person dimension, facts and regional KPIs between batch loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargemart.functions import measures
from chargemart.functions.dates import date_key
from chargemart.operators.joins import lookup_join, build_key_filter
from chargemart.operators.keys import next_key
from chargemart.plans.dimensions import (
    PERSON_ATTRIBUTES,
    build_person_source,
    merge_people,
)
from chargemart.runtime import run_concurrently, materialize
from chargemart.schema import DIM_PERSON, HEALTH_PROFILE
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import Load, Store, Tables
from chargemart.streaming.runner import publish_stream
from chargemart.views.star import SEGMENT, aggregate_charges

ARRIVED_FACTS = TableSpec.unconstrained(
    "mart",
    "arrived_charge_facts",
    policy_id="bigint",
    person_key="bigint",
    policy_start_date_key="bigint",
    annual_charge="decimal(12,2)",
    currency_code="string",
)
PENDING_POLICIES_AND_CHARGES = TableSpec.unconstrained(
    "staging",
    "waiting_policies_and_charges",
    policy_id="bigint",
    person_id="bigint",
    policy_start_dt="date",
    annual_charge="decimal(12,2)",
    currency_code="string",
)
MAX_PERSON_KEY = TableSpec.unconstrained(
    "mart", "highest_person_key", person_key="bigint"
)
SEGMENT_TOTALS = TableSpec.unconstrained(
    "reports",
    "segment_totals",
    **dict.fromkeys(SEGMENT, "string"),
    facts="bigint",
    total_charge=measures.MONEY_TOTAL_TYPE,
)
REGIONAL_KPIS = TableSpec.unconstrained(
    "reports",
    "regional_kpis",
    region="string",
    facts="bigint",
    total_charge=measures.MONEY_TOTAL_TYPE,
    avg_charge="double",
    smoker_premium="double",
    smoker_premium_pct="double",
)


def upsert_people(
    people: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming people into the person dimension. Surrogate keys never change once assigned.

    Each merge uses only the health profiles and dimension rows that match the batch, and rewrites only
    the files that contain a changed person. The maximum key is stored separately, so a batch scans the
    dimension for it only if another load has modified the dimension in between.
    """

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        filter_to_batch = build_key_filter(batch_df, "person_id")
        keys_df = load[
            (
                MAX_PERSON_KEY
                if load.is_current(MAX_PERSON_KEY, DIM_PERSON)
                else DIM_PERSON
            )
        ]
        start_key = next_key("person_key", keys_df)
        source_df = build_person_source(
            batch_df, filter_to_batch(load[HEALTH_PROFILE]), load
        )
        merged_df = merge_people(
            filter_to_batch(load[DIM_PERSON]), source_df, load.run_time, start_key
        )
        load.upsert(
            DIM_PERSON,
            merged_df.filter(F.col("merge_action").isin("inserted", "updated")),
            "person_id",
        )
        max_key = F.greatest(F.max("person_key"), F.lit(start_key - 1)).alias(
            "person_key"
        )
        load.replace(MAX_PERSON_KEY, merged_df.agg(max_key), made_from=DIM_PERSON)

    return publish_stream(
        people, store, [DIM_PERSON], write_batch, every=every, keyed_by="person_id"
    )


def join_previous_person_keys(before: Tables, after: Tables) -> DataFrame:
    """Join the person dimension to an earlier version's keys. ``old_person_key`` is null for new people."""
    old_keys_df = before[DIM_PERSON].select(
        "person_id", F.col("person_key").alias("old_person_key")
    )
    people_df = after[DIM_PERSON].join(old_keys_df, "person_id", "left")
    return people_df.select(
        "person_id", "person_key", "old_person_key", *PERSON_ATTRIBUTES
    )


def pair_policies_and_charges(
    policies: DataFrame, charges: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append one fact for each policy once both it and its charge have arrived, in either order.

    Unmatched policies and charges are buffered in a pending table that is committed with the facts, and
    are deleted once matched. Unlike stream-stream join state, that table does not grow with the number of
    matched policies. A late duplicate of a charge whose fact already exists is dropped.

    A matched pair whose policyholder is not yet in the person dimension is left to the next batch load.
    """
    dated_policies_df = policies.select(
        "policy_id", "person_id", "policy_start_dt"
    ).dropna(subset=["policy_start_dt"])
    events_df = dated_policies_df.unionByName(
        charges.dropna(subset=["annual_charge"]), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        filter_to_batch = build_key_filter(batch_df, "policy_id")
        # Unlike a join, an aggregation deduplicates charges before the shuffle.
        max_exprs = [
            F.max(name).alias(name) for name in PENDING_POLICIES_AND_CHARGES.names[1:]
        ]
        merged_df = (
            filter_to_batch(load[PENDING_POLICIES_AND_CHARGES])
            .unionByName(batch_df)
            .groupBy("policy_id")
            .agg(*max_exprs)
        )
        merged_df = materialize(
            merged_df.join(
                filter_to_batch(load[ARRIVED_FACTS]), "policy_id", "left_anti"
            )
        )
        is_matched = (
            F.col("policy_start_dt").isNotNull() & F.col("annual_charge").isNotNull()
        )
        policyholders_df = build_key_filter(merged_df.filter(is_matched), "person_id")(
            load[DIM_PERSON].select("person_id", "person_key")
        )
        facts_df = lookup_join(
            merged_df.filter(is_matched),
            policyholders_df,
            "person_id",
            spread_by="policy_id",
        )
        facts_df = facts_df.withColumn(
            "policy_start_date_key", date_key(F.col("policy_start_dt"))
        )
        write_tasks = [
            partial(load.append, ARRIVED_FACTS, facts_df),
            partial(
                load.upsert,
                PENDING_POLICIES_AND_CHARGES,
                merged_df,
                "policy_id",
                delete=is_matched,
            ),
        ]
        run_concurrently(load.spark, write_tasks)

    return publish_stream(
        events_df,
        store,
        [ARRIVED_FACTS, PENDING_POLICIES_AND_CHARGES],
        write_batch,
        every=every,
        keyed_by="policy_id",
    )


def track_regional_kpis(
    facts: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep each region's average charge and smoker premium up to date as facts arrive.

    Each batch is aggregated to segment totals with the same logic as the reports, then added to the stored totals.
    """

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        policyholders_df = build_key_filter(batch_df, "person_key")(load[DIM_PERSON])
        batch_totals_df = aggregate_charges(
            load, facts=batch_df, holders=policyholders_df
        ).select(SEGMENT_TOTALS.names)
        sum_exprs = [F.sum(name).alias(name) for name in ("facts", "total_charge")]
        totals_df = load.replace(
            SEGMENT_TOTALS,
            load[SEGMENT_TOTALS]
            .union(batch_totals_df)
            .groupBy(*SEGMENT)
            .agg(*sum_exprs),
        )
        total_charge = F.sum("total_charge").alias("total_charge")
        load.replace(
            REGIONAL_KPIS,
            totals_df.groupBy("region").agg(
                total_charge, *measures.headline_measures()
            ),
        )

    return publish_stream(
        facts, store, [REGIONAL_KPIS, SEGMENT_TOTALS], write_batch, every=every
    )
