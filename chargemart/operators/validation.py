"""Cast text fields and validate them against an ordered list of rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargemart.functions.cleansing import (
    clean_category,
    clean_numeric_text,
    safe_cast_decimal,
    safe_cast_int,
)
from chargemart.sources.spec import Between, OneOf


@dataclass(frozen=True)
class Rule:
    """A validation rule for one typed field. ``fails`` may return any condition; null counts as a pass."""

    field: str
    reason: str
    fails: Callable[[Column], Column]

    def broken(self) -> Column:
        return self.fails(F.col(self.field))


def rule_required(field: str, reason: str) -> Rule:
    """Build a rule that rejects nulls, including those produced by a failed cast."""
    return Rule(field, reason, lambda value: value.isNull())


def rule_range(field: str, bounds: Between, reason: str) -> Rule:
    """Build a rule that rejects values outside ``bounds``. Nulls pass."""
    return Rule(field, reason, lambda value: ~bounds.holds(value))


def rule_domain(field: str, allowed: OneOf, reason: str) -> Rule:
    """Build a rule that rejects nulls and values not in ``allowed``."""
    return Rule(field, reason, lambda value: value.isNull() | ~allowed.holds(value))


@dataclass(frozen=True)
class Field:
    """A text column with its parser and its validation rules in priority order."""

    name: str
    parse: Callable[[Column], Column]
    rules: tuple[Rule, ...]


def category_field(name: str, allowed: OneOf) -> Field:
    """Build a categorical field whose trimmed, lowercased value must be in ``allowed``."""
    return Field(name, clean_category, (rule_domain(name, allowed, f"invalid {name}"),))


def number_field(
    name: str,
    bounds: Between,
    decimal: tuple[int, int] | None = None,
    breach: str = "out of range",
) -> Field:
    """Build an integer field, or one with ``decimal`` precision and scale. Bounds apply after rounding."""

    def parse(text: Column) -> Column:
        cleaned = clean_numeric_text(text)
        return (
            safe_cast_decimal(cleaned, *decimal) if decimal else safe_cast_int(cleaned)
        )

    rules = rule_required(name, f"{name} not numeric"), rule_range(
        name, bounds, f"{name} {breach}"
    )
    return Field(name, parse, rules)


def flatten_rules(fields: Sequence[Field]) -> list[Rule]:
    return [rule for field in fields for rule in field.rules]


def cast_fields(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast each text field to its target type, keeping all other columns."""
    typed_cols = {
        field.name: field.parse(F.col(field.name)).alias(field.name) for field in fields
    }
    passthrough_cols = [name for name in raw_df.columns if name not in typed_cols]
    # Predicate pushdown would inline the parsing into every downstream filter on these columns, once per rule.
    # Spark doesn't push filters through a generator, so this single-element array parses each field once.
    return raw_df.select(
        *passthrough_cols, F.inline(F.array(F.struct(*typed_cols.values())))
    )


def first_failure(
    fields: Sequence[Field], get_label: Callable[[Rule], object]
) -> Column:
    """Return the label of the first rule that a typed row fails, or null for a valid row."""
    return F.coalesce(
        *[F.when(rule.broken(), get_label(rule)) for rule in flatten_rules(fields)]
    )


def validate(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast the fields and add ``reject_reason``, in one pass without a shuffle."""
    reason = first_failure(fields, lambda rule: rule.reason)
    return cast_fields(raw_df, fields).withColumn("reject_reason", reason)


def valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reject_reason").isNotNull())
