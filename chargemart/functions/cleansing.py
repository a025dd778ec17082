"""Normalize raw text and cast it to numeric types without raising on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match plain ASCII numbers only. Spark's casts alone would also accept exponents, tabs and non-ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


def clean_category(text: Column) -> Column:
    """Trim spaces and lowercase. Tabs and line breaks are preserved, so values containing them fail validation."""
    return F.lower(F.trim(text))


def clean_numeric_text(text: Column) -> Column:
    """Remove every CR and LF, even between digits, then trim leading and trailing spaces."""
    return F.trim(F.replace(F.replace(text, F.lit("\r")), F.lit("\n")))


def safe_cast_int(text: Column) -> Column:
    """Cast to a 32-bit integer, returning null on malformed input or overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def safe_cast_decimal(text: Column, precision: int, scale: int) -> Column:
    """Cast to a decimal, rounding half away from zero. Return null on malformed input or overflow."""
    return F.when(
        text.rlike(DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})")
    )
