"""Date and timestamp expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONDAY, SATURDAY, SUNDAY = 1, 6, 7
SECONDS_PER_DAY = 86_400


def date_key(day: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def day_of_week(day: Column, week_start: int = SUNDAY) -> Column:
    """Return the 1-based day of the week for weeks starting on ``week_start`` (Monday = 1, Sunday = 7)."""
    return F.pmod(F.weekday(day) + 1 - week_start, 7) + 1


def is_weekend(day: Column) -> Column:
    return day_of_week(day, MONDAY) >= SATURDAY


def truncated_timestamp_lit(timestamp: datetime) -> Column:
    """Return a timestamp literal truncated to whole seconds, the precision of the audit columns."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone")
    return F.timestamp_seconds(F.lit(int(timestamp.timestamp())))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
