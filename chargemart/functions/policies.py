"""Expressions that generate a default policy for people who have none in the source data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The number format, start date range and status of a generated policy.
NUMBER_PREFIX, NUMBER_DIGITS = "POL-", 6
FIRST_START = date(2024, 1, 1)
START_CYCLE_DAYS = 365
DEFAULT_STATUS = "active"


def policy_number(
    person_id: Column, prefix: str = NUMBER_PREFIX, width: int = NUMBER_DIGITS
) -> Column:
    """Return the prefix plus the ID zero-padded to ``width`` digits. Longer IDs are not truncated, so stay unique."""
    digits = F.ltrim(person_id.cast("string"), F.lit("-"))
    padded = F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(
        digits
    )
    return F.concat(F.when(person_id < 0, prefix + "-").otherwise(prefix), padded)


def policy_start_date(
    person_id: Column, first: date = FIRST_START, cycle: int = START_CYCLE_DAYS
) -> Column:
    """Derive a start date from the person ID, distributed evenly over ``cycle`` days starting at ``first``."""
    return F.date_add(
        F.lit(first.isoformat()).cast("date"), (person_id % cycle).cast("int")
    )


def default_policy_columns(person_id: Column) -> dict[str, Column]:
    """Return the number, start date and status columns of a person's default policy."""
    return {
        "policy_number": policy_number(person_id),
        "policy_start_dt": policy_start_date(person_id),
        "policy_status": F.lit(DEFAULT_STATUS),
    }
