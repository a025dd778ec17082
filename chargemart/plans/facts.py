"""Load the fact table at a grain of one row per policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargemart.operators.keys import add_surrogate_keys
from chargemart.schema import FACT_CHARGE
from chargemart.sources.store import Load, open_working_store
from chargemart.views.normalized import resolve_policies


def write_facts(
    load: Load, ordered: bool = False, renumbered: bool = False
) -> DataFrame:
    """Overwrite the facts with one row per policy that has a charge and matching person and date keys.

    Nothing references ``fact_id``, so the sort that makes it deterministic is skipped unless ``ordered``.
    If policies were just ``renumbered`` from 1, each produces a fact and ``policy_id`` is reused as ``fact_id``.
    """
    facts_df = resolve_policies(load).select(
        "policy_id",
        "person_key",
        "policy_start_date_key",
        "annual_charge",
        "currency_code",
    )
    if renumbered:
        return load.replace(
            FACT_CHARGE, facts_df.withColumn("fact_id", facts_df["policy_id"])
        )
    return load.replace(
        FACT_CHARGE,
        add_surrogate_keys(facts_df, "fact_id", ["policy_id"] if ordered else []),
    )


def reload_charge_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload all facts from current policies and charges, using the existing dimensions."""
    with open_working_store(spark, data_dir, output).load() as load:
        facts_df = write_facts(load)
    return facts_df.select("policy_id", *facts_df.drop("policy_id").columns)
