"""Maintenance of calendar, category, SCD Type 1 and SCD Type 2 dimensions. Existing keys never change."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargemart.functions.dates import (
    SUNDAY,
    date_key,
    day_of_week,
    is_weekend,
    truncated_timestamp_lit,
)
from chargemart.operators.joins import is_broadcastable
from chargemart.operators.keys import next_key, add_surrogate_keys
from chargemart.runtime import materialize


class ConflictingSourceError(ValueError):
    """Raised when a merge source has conflicting attribute values for the same business key."""


def date_bounds(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the column's ``first_date`` and ``last_date``, both null if there are no dates."""
    return df.agg(F.min(column).alias("first_date"), F.max(column).alias("last_date"))


def date_spine(
    spark: SparkSession, first_date: date, last_date: date, pad_days: int = 7
) -> DataFrame:
    """Generate every ``date`` from ``first_date`` to ``last_date``, padded by ``pad_days`` on each side."""
    offsets_df = spark.range(
        -pad_days, (last_date - first_date).days + pad_days + 1, numPartitions=1
    )
    start = F.lit(first_date.isoformat()).cast("date")
    return offsets_df.select(F.date_add(start, F.col("id").cast("int")).alias("date"))


def calendar_attributes(dates_df: DataFrame, week_start: int = SUNDAY) -> DataFrame:
    """Derive the date key, date parts and English month and day names for each ``date``."""
    date_col = F.col("date")
    return dates_df.select(
        date_key(date_col).alias("date_key"),
        date_col,
        F.year(date_col).cast("smallint").alias("year"),
        F.quarter(date_col).cast("tinyint").alias("quarter"),
        F.month(date_col).cast("tinyint").alias("month"),
        F.date_format(date_col, "MMMM").alias("month_name"),
        F.dayofmonth(date_col).cast("tinyint").alias("day"),
        day_of_week(date_col, week_start).cast("tinyint").alias("day_of_week"),
        F.date_format(date_col, "EEEE").alias("day_name"),
        is_weekend(date_col).alias("is_weekend"),
    )


def add_missing_days(
    calendar_df: DataFrame, spine_df: DataFrame, week_start: int = SUNDAY
) -> DataFrame:
    """Append the dates in ``spine_df`` that are missing from the calendar, flagged with ``is_new``."""
    new_dates_df = calendar_attributes(
        spine_df.join(calendar_df, "date", "left_anti"), week_start
    )
    return _union_old_and_new(calendar_df, new_dates_df)


def distinct_values(*source_dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null (``column``, ``value``) pairs, scanning each source once."""
    unpivoted_df = reduce(
        DataFrame.union,
        [df.unpivot([], df.columns, "column", "value") for df in source_dfs],
    )
    return unpivoted_df.filter(F.col("value").isNotNull()).distinct()


def extend_dimension(
    dim_df: DataFrame, values_df: DataFrame, column: str, key: str
) -> DataFrame:
    """Append the ``distinct_values`` of ``column`` that are missing from the dimension, flagged with ``is_new``.

    New surrogate keys continue from the maximum existing key, in value order. If both inputs are small
    enough to broadcast, as they nearly always are, the dimension is extended in a single task.
    """
    values_df = values_df.filter(F.col("column") == column).select(
        F.col("value").alias(column)
    )
    if not (is_broadcastable(dim_df) and is_broadcastable(values_df)):
        unmatched = values_df.join(dim_df, column, "left_anti")
        return _union_old_and_new(
            dim_df, add_surrogate_keys(unmatched, key, [column], next_key(key, dim_df))
        )
    unmatched = F.bool_and("is_new").over(Window.partitionBy(column))
    df = (
        _union_old_and_new(dim_df, values_df)
        .coalesce(1)
        .withColumn("unseen", unmatched)
        .filter("unseen OR NOT is_new")
    )
    running_window = Window.orderBy("is_new", column)
    new_key = F.zeroifnull(F.max(key).over(running_window)) + F.count_if("is_new").over(
        running_window
    )
    return df.withColumn(key, F.coalesce(key, new_key)).drop("unseen")


def _union_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    old_df = old_df.withColumn("is_new", F.lit(False))
    new_df = new_df.withColumn("is_new", F.lit(True))
    return old_df.unionByName(new_df, allowMissingColumns=True)


def scd1_merge(
    target_df: DataFrame,
    source_df: DataFrame,
    *,
    on: str,
    key: str,
    attributes: Sequence[str],
    created: str,
    run_time: datetime,
    start: int | None = None,
) -> DataFrame:
    """Upsert ``source_df`` into an SCD Type 1 dimension by the business key ``on``.

    Returns the merged dimension with each row's ``merge_action``. Matched rows take the source's
    attributes, including nulls, and are 'updated' or 'unchanged'; rows missing from the source are
    'kept'. Both retain their ``key`` and ``created`` timestamp. New rows are 'inserted' at ``run_time``
    and get surrogate keys in ``on`` order, from ``start`` or, by default, after the target's maximum key.

    Identical source rows are deduplicated, and conflicting ones raise ``ConflictingSourceError``.
    """
    incoming_df = _deduplicate_source(source_df, on, attributes)
    is_target_only = F.col("_conflict").isNull()
    is_new = F.col(key).isNull()
    is_unchanged = reduce(
        and_, (F.col(name).eqNullSafe(F.col(f"_new_{name}")) for name in attributes)
    )
    action = (
        F.when(is_target_only, "kept")
        .when(is_new, "inserted")
        .when(is_unchanged, "unchanged")
    )
    merged_df = materialize(
        target_df.join(incoming_df, on, "full").select(
            key,
            on,
            *[
                F.when(is_target_only, F.col(a)).otherwise(F.col(f"_new_{a}")).alias(a)
                for a in attributes
            ],
            created,
            action.otherwise("updated").alias("merge_action"),
            "_conflict",
        )
    )
    max_key, n_inserts, n_conflicts, first_conflict = merged_df.agg(
        F.max(key),
        F.count_if(is_new),
        F.count_if("_conflict"),
        F.min(F.when(F.col("_conflict"), F.col(on))),
    ).first()
    if n_conflicts:
        raise ConflictingSourceError(
            f"{n_conflicts} values of {on} have conflicting rows, first {first_conflict}"
        )
    merged_df = merged_df.drop("_conflict")
    if not n_inserts:
        return merged_df

    start = (max_key or 0) + 1 if start is None else start
    inserted_df = add_surrogate_keys(merged_df.filter(is_new), key, [on], start)
    inserted_df = inserted_df.withColumn(created, truncated_timestamp_lit(run_time))
    return merged_df.filter(~is_new).unionByName(inserted_df)


def scd2_merge(
    dim_df: DataFrame,
    source_df: DataFrame,
    *,
    on: str,
    attributes: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Merge one source row per key into an SCD Type 2 dimension with ``version_no``, ``valid_from`` and ``valid_to``.

    When an attribute changes, the open version is closed and a new one starts at the later of ``run_time`` and
    the open version's ``valid_from``. New keys get version 1. Other rows are unchanged, and closed versions are
    not shuffled.
    """
    is_open = F.col("valid_to").isNull()
    effective_time = F.greatest(truncated_timestamp_lit(run_time), "valid_from")
    incoming_df = source_df.select(on, F.struct(*attributes).alias("_new"))
    has_open_version = F.col("version_no").isNotNull()
    is_changed = F.col("_new").isNotNull() & (
        ~has_open_version | (F.col("_new") != F.struct(*attributes))
    )

    def build_version(
        version_no: Column, columns: Sequence[str], start: Column, end: Column
    ) -> Column:
        return F.struct(
            version_no.alias("version_no"),
            *columns,
            start.alias("valid_from"),
            end.alias("valid_to"),
        )

    old = build_version(
        F.col("version_no"),
        attributes,
        F.col("valid_from"),
        F.when(is_changed, effective_time),
    )
    new = build_version(
        F.zeroifnull("version_no") + 1,
        ["_new.*"],
        effective_time,
        F.lit(None).cast("timestamp"),
    )
    versions = F.inline(
        F.array_compact(F.array(F.when(has_open_version, old), F.when(is_changed, new)))
    )
    return dim_df.filter(~is_open).unionByName(
        dim_df.filter(is_open).join(incoming_df, on, "full").select(on, versions)
    )


def _deduplicate_source(
    source_df: DataFrame, on: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per key with ``_new_`` attributes and a non-null ``_conflict`` flag, true if its rows differ."""

    def has_conflict(name: str) -> Column:
        return (F.count(name) > 0) & (
            (F.count(name) < F.count("*")) | (F.min(name) != F.max(name))
        )

    return source_df.groupBy(on).agg(
        *[F.min(name).alias(f"_new_{name}") for name in attributes],
        reduce(or_, map(has_conflict, attributes)).alias("_conflict"),
    )
