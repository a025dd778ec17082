"""Consecutive integer keys, generated without moving all rows to a single partition.

Each task numbers its own rows, and the result is materialized so that the ids stay stable after
executor loss. Per-partition row counts then give the offsets that make the ids consecutive.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargemart.runtime import materialize_to_parquet

# monotonically_increasing_id stores the row index in this many low bits and the partition id above them.
ROW_INDEX_BITS = 33


def add_surrogate_keys(
    df: DataFrame, key_col: str, order_by: Sequence[str | Column] = (), start: int = 1
) -> DataFrame:
    """Add consecutive surrogate keys as ``key_col``, beginning at ``start``.

    With a unique ``order_by`` the keys are deterministic across runs. Without ``order_by`` the order
    is unspecified and no shuffle is needed.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return add_sequential_ids(df, key_col, start)


def add_sequential_ids(
    df: DataFrame, key_col: str, start: int = 1, apart: str | None = None
) -> DataFrame:
    """Add consecutive ids as ``key_col``, following the current partition and row order.

    ``apart`` names a boolean column whose true rows get a separate id sequence; in every partition
    they must come after the false rows.
    """
    materialized_df = materialize_to_parquet(
        df.withColumn(key_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(key_col, ROW_INDEX_BITS).cast("int")
    series_id = F.col(apart).cast("int") if apart else F.lit(0)

    # Collect at most two counts per partition. A single sequence in a single file needs no offsets.
    sizes = np.zeros((1, 2), dtype=np.int64)
    if apart or len(materialized_df.inputFiles()) > 1:
        counts = (
            materialized_df.groupBy(
                partition_id.alias("partition"), series_id.alias("series")
            )
            .count()
            .collect()
        )
        sizes = np.zeros(
            (max((row["partition"] for row in counts), default=0) + 1, 2),
            dtype=np.int64,
        )
        for row in counts:
            sizes[row["partition"], row["series"]] = row["count"]
    offsets = sizes.cumsum(axis=0) - sizes
    offsets[:, 1] -= sizes[:, 0]

    row_index = F.col(key_col).bitwiseAND(2**ROW_INDEX_BITS - 1)
    offset = F.zeroifnull(F.get(F.lit(offsets.ravel()), 2 * partition_id + series_id))
    return materialized_df.withColumn(key_col, offset + row_index + start)


def next_key(key_col: str, *dfs: DataFrame) -> int:
    """Return the maximum key across all DataFrames plus one, or 1 if they are empty."""
    keys_df = reduce(DataFrame.union, [df.select(key_col) for df in dfs])
    return (keys_df.agg(F.max(key_col)).first()[0] or 0) + 1
