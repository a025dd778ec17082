"""Data profiling for raw text columns and their validation failures, in one scan per profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargemart.operators.validation import (
    Field,
    first_failure,
    flatten_rules,
    cast_fields,
)
from chargemart.runtime import create_small_df


def count_failures(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count each rule's ``failing_rows`` and its ``first_failures``, which pass all earlier rules."""
    rule_numbers = {
        rule: number for number, rule in enumerate(flatten_rules(fields), start=1)
    }
    rule_counts = [
        F.struct(
            F.lit(number).alias("rule_no"),
            F.lit(rule.reason).alias("reason"),
            F.count_if(rule.broken()).alias("failing_rows"),
            F.count_if(F.col("_first") == number).alias("first_failures"),
        )
        for rule, number in rule_numbers.items()
    ]
    typed_df = cast_fields(raw_df, fields).withColumn(
        "_first", first_failure(fields, rule_numbers.get)
    )
    return typed_df.agg(F.array(*rule_counts).alias("tallies")).select(
        F.inline("tallies")
    )


def count_invalid_values(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count rows per ``field_name`` and non-null ``raw_value`` that fails one of that field's rules."""
    raw_cols = [F.col(field.name).alias(f"_raw_{field.name}") for field in fields]
    field_names = [field.name for field in fields]
    invalid_value_cols = [
        F.when(
            first_failure([field], lambda rule: True), F.col(f"_raw_{field.name}")
        ).alias(field.name)
        for field in fields
    ]
    return (
        cast_fields(raw_df.select(*field_names, *raw_cols), fields)
        .select(invalid_value_cols)
        .unpivot([], field_names, "field_name", "raw_value")
        .filter(F.col("raw_value").isNotNull())
        .groupBy("field_name", "raw_value")
        .agg(F.count("*").alias("n_rows"))
    )


def profile_text(df: DataFrame, columns: Sequence[str], max_width: int) -> DataFrame:
    """Return one row of data quality metrics per text column. Lengths are in code points.

    Values are aggregated before the checks run, so each distinct value is checked only once.
    """
    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    value_counts_df = (
        df.unpivot([], list(columns), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    zero_counts_df = create_small_df(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "field_name string, value string, count bigint",
    )
    return (
        value_counts_df.union(zero_counts_df)
        .groupBy("field_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(F.trim(value) == "").alias("blank_rows"),
            count_rows_where(F.trim(value) != value).alias("padded_rows"),
            count_rows_where(value.contains("\r") | value.contains("\n")).alias(
                "line_break_rows"
            ),
            count_rows_where(F.octet_length(value) > F.length(value)).alias(
                "non_ascii_rows"
            ),
            count_rows_where(F.length(value) > max_width).alias("over_width_rows"),
            F.max(F.length(value)).alias("max_length"),
            F.count(value).alias("distinct_values"),
        )
    )
