"""Views of the normalized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargemart.operators.joins import lookup_join
from chargemart.schema import (
    DIM_DATE,
    DIM_PERSON,
    INSURANCE_POLICY,
    PERSON,
    POLICY_CHARGE,
)
from chargemart.sources.store import Tables


def get_person_lineage(tables: Tables) -> DataFrame:
    """Return the ``stg_row_id`` and ``person_id`` of every person loaded from a staging row."""
    return (
        tables[PERSON]
        .filter(F.col("stg_row_id").isNotNull())
        .select("stg_row_id", "person_id")
    )


def get_non_null_charges(tables: Tables) -> DataFrame:
    """Return the non-null charges, deduplicated by ``policy_id``."""
    return (
        tables[POLICY_CHARGE]
        .filter(F.col("annual_charge").isNotNull())
        .dropDuplicates(["policy_id"])
    )


def resolve_policies(tables: Tables, how: str = "inner") -> DataFrame:
    """Look up the policyholder key, start date key and charge for each policy.

    An inner join drops policies missing any of them; a left join leaves the missing values null.
    """
    policies = tables[INSURANCE_POLICY]
    holders = tables[DIM_PERSON].select("person_id", "person_key")
    start_dates = tables[DIM_DATE].select(
        F.col("date").alias("policy_start_dt"),
        F.col("date_key").alias("policy_start_date_key"),
    )
    with_person_key = lookup_join(
        policies, holders, "person_id", how, spread_by="policy_id"
    )
    with_date_key = lookup_join(
        with_person_key,
        start_dates,
        "policy_start_dt",
        how,
        spread_by="policy_id",
        skew_of=policies,
    )
    return with_date_key.join(get_non_null_charges(tables), "policy_id", how)
