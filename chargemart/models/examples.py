"""Policy-level and policyholder-level training examples."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargemart.operators.joins import lookup_join
from chargemart.schema import HEALTH_PROFILE, INSURANCE_POLICY, PERSON, POLICY_CHARGE
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import Tables

ATTRIBUTES = ("age", "sex", "region", "children", "bmi", "smoker")
HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return the holdout set predicate. Splitting by person keeps a holder's policies in the same split."""
    return F.col("person_id") % HOLDOUT_MODULUS == 0


def _filter_valid_rows(tables: Tables, table: TableSpec) -> DataFrame:
    checks = [
        column.check.holds(F.col(column.name))
        for column in table.columns
        if column.check
    ]
    return tables[table].filter(reduce(and_, checks))


def _policyholders(tables: Tables) -> DataFrame:
    profiles = _filter_valid_rows(tables, HEALTH_PROFILE).dropDuplicates(["person_id"])
    return (
        _filter_valid_rows(tables, PERSON)
        .join(profiles, "person_id")
        .select("person_id", *ATTRIBUTES)
    )


def _policies_with_charges(tables: Tables) -> DataFrame:
    charges = _filter_valid_rows(tables, POLICY_CHARGE).dropDuplicates(["policy_id"])
    return (
        tables[INSURANCE_POLICY]
        .join(charges, "policy_id")
        .select("policy_id", "person_id", "annual_charge")
    )


def policy_examples(tables: Tables) -> DataFrame:
    """Return one row per policy whose charge and six policyholder attributes are all non-null and valid."""
    return lookup_join(
        _policies_with_charges(tables),
        _policyholders(tables),
        "person_id",
        spread_by="policy_id",
        skew_of=tables[INSURANCE_POLICY],
    )


def holder_examples(tables: Tables) -> DataFrame:
    """Return one row per holder of valid policies: attributes, ``examples``, ``total_charge`` and ``mean_charge``."""
    totals = (
        _policies_with_charges(tables)
        .groupBy("person_id")
        .agg(
            F.count("*").alias("examples"), F.sum("annual_charge").alias("total_charge")
        )
        .withColumn(
            "mean_charge", F.col("total_charge").cast("double") / F.col("examples")
        )
    )
    return totals.join(_policyholders(tables), "person_id")
