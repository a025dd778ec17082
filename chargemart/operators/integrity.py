"""Validation of declared table constraints."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chargemart.runtime import run_concurrently, materialize, session_settings
from chargemart.sources.spec import TableSpec

Frames = Mapping[TableSpec, DataFrame]

ROW_RULES = ("not_null", "width", "check")

# Counting key values takes 100 to 250 bytes of task memory per value, because nearly all are distinct.
VALUES_PER_TASK = 1_000_000


class IntegrityError(RuntimeError):
    """Raised when tables violate their constraints and must not be published."""


class EmptyInputError(RuntimeError):
    """Raised when a load's input is empty and continuing would wipe its target."""


class KeyColumn(NamedTuple):
    table: TableSpec
    column: str


ForeignKeys = Mapping[KeyColumn, KeyColumn]


def require_non_empty(rows: DataFrame, message: str) -> Row:
    """Return the first row, or raise ``EmptyInputError`` if there is none."""
    if (first_row := rows.first()) is None:
        raise EmptyInputError(message)
    return first_row


def row_violation_conditions(
    table: TableSpec, rules: Collection[str] = ROW_RULES
) -> Iterator[tuple[str, str, Column]]:
    """Yield (column, rule, violation condition) tuples. As in SQL, nulls pass check constraints."""
    for column in table.columns:
        value = F.col(column.name)
        if "not_null" in rules and not column.nullable:
            yield column.name, "not_null", value.isNull()
        if "width" in rules and column.width:
            yield column.name, "width", F.length(value) > column.width
        if "check" in rules and column.check:
            yield column.name, "check", ~column.check.holds(value)


def check_rows(frames: Frames, rules: Collection[str] = ROW_RULES) -> DataFrame:
    """Count the violations of each row-level constraint, scanning each table once.

    Returns ``table_name``, ``column_name``, ``rule_name``, ``violations`` and ``checked_rows``.
    """
    result_dfs = []
    for table, df in frames.items():
        if checks := list(row_violation_conditions(table, rules)):
            counts = F.array(*[F.count_if(condition) for _, _, condition in checks])
            stack_args = ", ".join(
                f"'{column}', '{rule}', counts[{n}]"
                for n, (column, rule, _) in enumerate(checks)
            )
            result_dfs.append(
                df.agg(
                    counts.alias("counts"), F.count("*").alias("checked_rows")
                ).selectExpr(
                    f"'{table.name}' AS table_name",
                    f"stack({len(checks)}, {stack_args}) AS (column_name, rule_name, violations)",
                    "checked_rows",
                )
            )
    return reduce(DataFrame.union, result_dfs)


def unique_columns(tables: Collection[TableSpec]) -> list[KeyColumn]:
    return [
        KeyColumn(table, c.name) for table in tables for c in table.columns if c.unique
    ]


def foreign_keys(tables: Collection[TableSpec]) -> ForeignKeys:
    """Map each foreign key column to the parent key it references."""
    return {
        KeyColumn(table, column.name): KeyColumn(column.parent, column.parent.key)
        for table in tables
        for column in table.foreign_keys
    }


def check_keys(
    frames: Frames, unique: Sequence[KeyColumn] = (), foreign: ForeignKeys | None = None
) -> DataFrame:
    """Find duplicate values in ``unique`` columns and ``foreign`` key values missing from the parent table.

    Returns ``table_name``, ``column_name``, ``rule_name`` ('unique' or 'foreign_key'), ``n_rows``
    and ``key_value`` as a string. Nulls are exempt from both checks.

    Instead of one aggregation or join per constraint, each table is scanned once and all constraints
    share one shuffle, which counts each value in its key column and in the referencing columns. The
    counts are partially aggregated before the shuffle, so hot keys do not cause skew.

    Row counts are computed first, so larger tables get more tasks rather than larger ones. The check
    then runs eagerly, and its results are materialized in the shared directory.
    """
    families = _group_related_keys(unique, foreign or {})
    violation_exprs = []
    for family_id, key_columns in enumerate(families):
        for position, key_column in enumerate(key_columns):
            if position or key_column in unique:
                rule, condition = (
                    ("foreign_key", f"n0 = 0 AND n{position} > 0")
                    if position
                    else ("unique", "n0 > 1")
                )
                violation_exprs.append(
                    f"IF(family = {family_id} AND {condition}, struct('{key_column.table.name}' AS table_name, "
                    f"'{key_column.column}' AS column_name, '{rule}' AS rule_name, n{position} AS n_rows), NULL)"
                )
    counts = [
        F.expr(f"count_if(place = {position}) AS n{position}")
        for position in range(max(map(len, families)))
    ]
    violations_df = (
        _key_values(frames, families)
        .groupBy("family", "number", "text")
        .agg(*counts)
        .filter("n0 != 1")
        .selectExpr(
            f"inline(array({', '.join(violation_exprs)}))",
            "coalesce(text, string(number)) AS key_value",
        )
        .filter("n_rows IS NOT NULL")
    )
    spark = violations_df.sparkSession
    with session_settings(spark, _partition_size_settings(spark, frames, families)):
        return materialize(violations_df)


def count_key_violations(frames: Frames) -> DataFrame:
    """Return one row per violated unique or foreign key constraint, with its number of ``violations``."""
    violations_df = check_keys(frames, unique_columns(frames), foreign_keys(frames))
    return violations_df.groupBy("table_name", "column_name", "rule_name").agg(
        F.sum("n_rows").alias("violations")
    )


def keys_hold(frames: Frames) -> bool:
    """Return whether all unique and foreign key constraints are satisfied. Faster than listing violations.

    Integer keys are packed into 64-bit masks before the shuffle, which nearly eliminates it for the
    consecutive keys that loads generate. A mask with fewer set bits than rows indicates a duplicate
    key, and a row is an orphan if it sets a bit that is missing from the parent's mask.
    """
    masks_df = (
        _key_values(
            frames, _group_related_keys(unique_columns(frames), foreign_keys(frames))
        )
        .selectExpr(
            "*",
            "shiftright(number, 6) AS block",
            "shiftleft(1L, int(zeroifnull(number) & 63)) AS bit",
        )
        .groupBy("family", "block", "text")
        .agg(
            F.expr("count_if(place = 0) AS owners"),
            F.expr("bit_or(IF(place = 0, bit, 0)) AS owned"),
            F.expr("bit_or(bit) AS used"),
        )
    )
    return masks_df.filter("bit_count(owned) != owners OR used != owned").count() == 0


def enforce_constraints(
    frames: Frames, rules: Collection[str] = ROW_RULES, keys_from: Frames | None = None
) -> dict[TableSpec, int]:
    """Raise ``IntegrityError`` if any key constraint or given row rule is violated; otherwise return row counts.

    ``keys_from`` overrides tables for the key checks only. Set a key to null there to exempt it.
    """
    checks_df = check_rows(frames, rules)
    key_frames = {**frames, **(keys_from or {})}
    results, keys_valid = run_concurrently(
        checks_df.sparkSession, [checks_df.collect, partial(keys_hold, key_frames)]
    )
    row_counts = {result.table_name: result.checked_rows for result in results}
    if not keys_valid:
        results += count_key_violations(key_frames).collect()
    if failures := sorted(result for result in results if result.violations):
        raise IntegrityError(
            "; ".join(
                f"{f.table_name}.{f.column_name} {f.rule_name}: {f.violations} rows"
                for f in failures
            )
        )
    return {
        table: row_counts[table.name] for table in frames if table.name in row_counts
    }


def _group_related_keys(
    unique: Sequence[KeyColumn], foreign: ForeignKeys
) -> list[list[KeyColumn]]:
    """Group key columns into families: a unique or parent key, followed by the foreign keys that reference it."""
    families = {column: [column] for column in unique}
    for child, parent in foreign.items():
        families.setdefault(parent, [parent]).append(child)
    return list(families.values())


def _partition_size_settings(
    spark: SparkSession, frames: Frames, families: Sequence[Sequence[KeyColumn]]
) -> dict[str, str]:
    """Return Spark settings that limit scan and shuffle partitions to about ``VALUES_PER_TASK`` values.

    Spark sizes partitions by compressed bytes, which for keys is at most a tenth of the memory needed
    to count them. Scan partitions cannot be smaller than the files' row groups.
    """
    column_counts = Counter(
        key_column.table for key_columns in families for key_column in key_columns
    )
    row_counts = run_concurrently(
        spark, [frames[table].count for table in column_counts]
    )
    value_counts = [
        n_rows * n_columns
        for n_rows, n_columns in zip(row_counts, column_counts.values(), strict=True)
    ]

    def get_partition_count(n_values: int) -> str:
        return str(
            max(
                math.ceil(n_values / VALUES_PER_TASK),
                spark.sparkContext.defaultParallelism,
            )
        )

    return {
        "spark.sql.files.minPartitionNum": get_partition_count(max(value_counts)),
        "spark.sql.shuffle.partitions": get_partition_count(sum(value_counts)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def _key_values(frames: Frames, families: Sequence[Sequence[KeyColumn]]) -> DataFrame:
    """Unpivot non-null keys into ``number`` or ``text``, with their column's ``family`` and position (``place``)."""
    stack_args_by_table = defaultdict(list)
    for family_id, key_columns in enumerate(families):
        for position, (table, column) in enumerate(key_columns):
            is_integer = dict(frames[table].dtypes)[column].endswith("int")
            number_expr, text_expr = (
                (f"`{column}`", "NULL") if is_integer else ("NULL", f"`{column}`")
            )
            stack_args_by_table[table].append(
                f"{family_id}, {position}, bigint({number_expr}), string({text_expr})"
            )
    unpivoted_dfs = [
        frames[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (family, place, number, text)"
        )
        for table, stack_args in stack_args_by_table.items()
    ]
    return reduce(DataFrame.union, unpivoted_dfs).filter(
        "number IS NOT NULL OR text IS NOT NULL"
    )
