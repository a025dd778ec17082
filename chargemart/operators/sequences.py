"""Row numbers and lagged values within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargemart.operators.joins import salt_buckets_per_key
from chargemart.runtime import materialize, materialize_to_parquet


def add_position_and_lag(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    lag_cols: Sequence[str] = (),
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Add each row's ``position`` in its group and a ``previous_<name>`` column for each of ``lag_cols``.

    ``group_col`` must be non-null and ``order_by`` unique within each group. Non-skewed groups use a
    single window. Hot keys, detected by sampling ``skew_of`` (default: ``df``), are range-partitioned
    and processed in parallel; each partition's results are then adjusted using the row count and
    last row of the preceding partitions.
    """

    def apply_window(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        lag_exprs = {f"previous_{name}": F.lag(name).over(window) for name in lag_cols}
        return input_df.withColumns(
            {"position": F.row_number().over(window).cast("bigint"), **lag_exprs}
        )

    num_buckets = salt_buckets_per_key(df if skew_of is None else skew_of, [group_col])
    if num_buckets is None:
        return apply_window(df, [group_col])

    # Materialize an expensive input, since the skewed and non-skewed branches both read it.
    is_hot_key = num_buckets > 1
    df = df if skew_of is None else materialize_to_parquet(df)
    skewed_df = df.filter(is_hot_key).repartitionByRange(group_col, *order_by)
    partitioned_df = materialize(skewed_df.withColumn("_slice", F.spark_partition_id()))
    last_row = F.max(F.struct(*dict.fromkeys([*order_by, *lag_cols])))
    boundary_window = Window.partitionBy(group_col).orderBy("_slice")
    boundaries_df = (
        partitioned_df.groupBy(group_col, "_slice")
        .agg(F.count("*").alias("_rows"), last_row.alias("_last"))
        .select(
            group_col,
            "_slice",
            (F.sum("_rows").over(boundary_window) - F.col("_rows")).alias("_before"),
            F.lag("_last").over(boundary_window).alias("_previous"),
        )
    )
    is_first_row = F.col("position") == 1
    adjusted_lag_exprs = {
        f"previous_{name}": F.when(is_first_row, F.col("_previous")[name]).otherwise(
            F.col(f"previous_{name}")
        )
        for name in lag_cols
    }
    skewed_result_df = (
        apply_window(partitioned_df, [group_col, "_slice"])
        .join(boundaries_df, [group_col, "_slice"])
        .withColumns(
            {"position": F.col("position") + F.col("_before"), **adjusted_lag_exprs}
        )
        .drop("_slice", "_before", "_previous")
    )
    return apply_window(df.filter(~is_hot_key), [group_col]).unionByName(
        skewed_result_df
    )
