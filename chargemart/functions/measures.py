"""Shared definitions of the report measures.

Reports pre-aggregate fact rows into cube cells with the additive columns ``facts`` and ``total_charge``.
These measures aggregate over those cells, so a subtotal is always an average over fact rows rather than an
average of averages. ``where`` filters the cells included in a measure, like a report slicer. A missing
cohort or division by zero yields null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(22,2)"
SUBTOTAL_LABEL = "(all)"


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0 for empty or all-null input."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def exact_mean(total: Column, count: Column) -> Column:
    """Divide a monetary total by a count to 18 decimal places, so that equal means always compare equal."""
    return F.try_divide(total.cast(MONEY_TOTAL_TYPE), count)


def variance(value: Column | str) -> Column:
    """Return the population variance, forced to exactly 0 for constant input to avoid floating-point error."""
    return F.when(F.min(value) < F.max(value), F.var_pop(value)).otherwise(0.0)


def band_lower_bound(value: Column, width: int) -> Column:
    """Round a value of up to 15 digits down to the nearest multiple of ``width``."""
    return F.floor(value.cast("double") / width) * width


def label_subtotals(col_name: str) -> Column:
    """Cast a grouping column to string and label its subtotal rows '(all)'."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(SUBTOTAL_LABEL)).alias(
        col_name
    )


def cell_aggregates() -> list[Column]:
    """Return the aggregate expressions for a cell: the row count and the sum of ``annual_charge``."""
    return [F.count("*").alias("facts"), F.sum("annual_charge").alias("total_charge")]


def _conditional_sum(col_name: str, smoker: str | None, where: Column | None) -> Column:
    value = (
        F.col(col_name)
        if smoker is None
        else F.when(F.col("smoker") == smoker, F.col(col_name))
    )
    return F.sum(value if where is None else F.when(where, value))


def facts(smoker: str | None = None, where: Column | None = None) -> Column:
    """Return the fact row count, optionally filtered by smoker status."""
    return F.zeroifnull(_conditional_sum("facts", smoker, where))


def average_charge(smoker: str | None = None, where: Column | None = None) -> Column:
    """Return the average annual charge, optionally filtered by smoker status."""
    return exact_mean(
        _conditional_sum("total_charge", smoker, where),
        _conditional_sum("facts", smoker, where),
    ).cast("double")


def smoker_premium(where: Column | None = None) -> Column:
    """Return the average smoker charge minus the average non-smoker charge."""
    return average_charge("yes", where) - average_charge("no", where)


def smoker_premium_pct(where: Column | None = None) -> Column:
    """Return the smoker premium as a percentage of the average non-smoker charge."""
    return F.try_divide(100 * smoker_premium(where), average_charge("no", where))


def smoker_cost_ratio(where: Column | None = None) -> Column:
    """Return the ratio of the average smoker charge to the average non-smoker charge."""
    return F.try_divide(average_charge("yes", where), average_charge("no", where))


def headline_measures(where: Column | None = None) -> list[Column]:
    """Return the KPIs shown at the top of every report page."""
    return [
        facts(where=where).alias("facts"),
        average_charge(where=where).alias("avg_charge"),
        smoker_premium(where).alias("smoker_premium"),
        smoker_premium_pct(where).alias("smoker_premium_pct"),
        smoker_cost_ratio(where).alias("cost_ratio"),
    ]
