"""Cascading deletes and quarantine labelling across related tables.

Both operators take stored tables, ordered parents before children, and follow their declared foreign keys.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargemart.operators.integrity import Frames, row_violation_conditions
from chargemart.operators.joins import lookup_join
from chargemart.runtime import materialize
from chargemart.sources.spec import TableSpec


def cascade_delete(
    frames: Frames, table: TableSpec, keys_df: DataFrame
) -> dict[TableSpec, DataFrame]:
    """Return the tables after deleting the given keys from ``table`` and cascading to dependent rows.

    ``keys_df`` must contain distinct keys of existing rows. Duplicate rows are deleted or retained together.
    """
    # The row ID distinguishes duplicate rows. Assign it before any shuffle so it is stable across retries.
    remaining = {
        spec: df.withColumn("_place", F.monotonically_increasing_id())
        for spec, df in frames.items()
    }
    join_on_key = partial(lookup_join, spread_by="_place", measure=True)
    parent_tables = {column.parent for child in frames for column in child.foreign_keys}
    deleted_keys = {table: materialize(keys_df.select(table.key))}
    remaining[table] = join_on_key(
        remaining[table], deleted_keys[table], table.key, "left_anti"
    )
    for child in frames:
        cascaded_key_dfs = []
        for column in (c for c in child.foreign_keys if c.parent in deleted_keys):
            child_df = remaining[child]
            deleted_parents_df = deleted_keys[column.parent].toDF(column.name)
            remaining[child] = join_on_key(
                child_df, deleted_parents_df, column.name, "left_anti"
            )
            if child in parent_tables:
                cascaded_key_dfs.append(
                    join_on_key(
                        child_df, deleted_parents_df, column.name, "left_semi"
                    ).select(child.key)
                )
        if cascaded_key_dfs:
            deleted_keys[child] = materialize(reduce(DataFrame.union, cascaded_key_dfs))
    return {spec: df.select(frames[spec].columns) for spec, df in remaining.items()}


def label_violations(frames: Frames) -> dict[TableSpec, DataFrame]:
    """Label each row with the first applicable quarantine ``reason``. Tables must have one row per key.

    'invalid' rows violate a row-level constraint. 'duplicate' rows share a unique column's value with
    a row that has a lower key. 'orphan' rows reference a missing or quarantined parent. Rows with a
    null reason satisfy all constraints.
    """
    labelled_frames: dict[TableSpec, DataFrame] = {}
    for table, df in frames.items():
        labelled_frames[table] = materialize(
            _with_violation_reason(table, df, labelled_frames)
        )
    return labelled_frames


def _with_violation_reason(
    table: TableSpec, source_df: DataFrame, labelled_frames: Frames
) -> DataFrame:
    left_join = partial(lookup_join, how="left", spread_by=table.key, skew_of=source_df)
    df = source_df
    is_orphan = F.lit(False)
    is_duplicate = F.lit(False)
    for column in table.foreign_keys:
        found_col = f"_found_{column.name}"
        valid_df = labelled_frames[column.parent].filter(F.col("reason").isNull())
        parent_keys_df = valid_df.select(
            F.col(column.parent.key).alias(column.name), F.lit(True).alias(found_col)
        )
        df = left_join(df, parent_keys_df, column.name)
        is_orphan |= F.col(column.name).isNotNull() & F.col(found_col).isNull()
    for column in (c for c in table.columns[1:] if c.unique):
        min_key_col = f"_first_{column.name}"
        duplicates_df = _find_duplicate_values(source_df, column.name, table.key).toDF(
            column.name, min_key_col
        )
        df = left_join(df, materialize(duplicates_df), column.name, measure=True)
        is_duplicate |= F.col(min_key_col) < F.col(table.key)
    is_invalid = reduce(
        or_,
        (condition for _, _, condition in row_violation_conditions(table)),
        F.lit(False),
    )
    reason = (
        F.when(is_invalid, "invalid")
        .when(is_duplicate, "duplicate")
        .when(is_orphan, "orphan")
    )
    return df.select(*table.names, reason.alias("reason"))


def _find_duplicate_values(df: DataFrame, column: str, key: str) -> DataFrame:
    """Return each duplicated non-null value of ``column`` with its minimum key."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.min(key).alias(key), F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
        .drop("_rows")
    )
