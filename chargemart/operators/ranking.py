"""Exact ranks, percentiles and top-N rows for groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargemart.operators.joins import lookup_join
from chargemart.runtime import materialize

TOP_N_SALT_BUCKETS = 256


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
    spread_by: str,
) -> DataFrame:
    """Return the top ``n`` rows per group by a unique ordering, with a one-based rank in ``rank_col``.

    For a small ``n``, Spark's window group limit keeps only each task's top rows before the shuffle.
    Above that optimization's threshold, groups are first salted by ``spread_by``, a row id.
    """

    def select_top_n(
        candidates_df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= n
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_n(
            df, [*group_cols, F.pmod(F.xxhash64(spread_by), TOP_N_SALT_BUCKETS)]
        )
    return select_top_n(df, group_cols)


def cumulative_value_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    wanted: Column | None = None,
) -> DataFrame:
    """Compute cumulative counts of each group's distinct non-null monetary amounts, in ascending order.

    Returns the group, the amount, its count (``rows``), the count of smaller amounts (``rows_before``)
    and the group total (``group_rows``). ``wanted`` is a predicate on those three counts that selects
    the amounts at given ranks; range buckets containing none of those ranks are pruned.

    ``df`` should be materialized, as it is read twice: once to count rows per bucket, and once to
    count equal amounts within each bucket. Only counts are shuffled. The bucket is the square root of
    the amount in cents, so for amounts below ten billion, neither the window over a group's buckets nor
    the window over a bucket's amounts exceeds two million rows, regardless of group size.
    """
    value = F.col(amount_col)
    bucket = (F.signum(value) * F.sqrt(F.abs(value.cast("double")) * 100)).cast(
        "bigint"
    )
    wanted = F.lit(True) if wanted is None else wanted
    # Wrapping the join key in a struct makes the join null-safe for the group columns.
    bucketed_df = df.filter(value.isNotNull()).select(
        F.struct(*group_cols, bucket.alias("band")).alias("slot"), amount_col
    )

    group_window = Window.partitionBy(*[F.col("slot")[name] for name in group_cols])
    offsets_df = (
        bucketed_df.groupBy("slot")
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "rows_before",
            F.sum("rows").over(group_window.orderBy("slot.band")) - F.col("rows"),
        )
        .withColumn("group_rows", F.sum("rows").over(group_window))
        .filter(wanted)
        .drop("rows")
    )
    offset_in_bucket = F.sum("rows").over(
        Window.partitionBy("slot").orderBy(amount_col)
    ) - F.col("rows")
    return (
        lookup_join(
            bucketed_df,
            materialize(offsets_df),
            "slot",
            spread_by=F.monotonically_increasing_id(),
            measure=True,
        )
        .groupBy("slot", "rows_before", "group_rows", amount_col)
        .agg(F.count("*").alias("rows"))
        .withColumn("rows_before", F.col("rows_before") + offset_in_bucket)
        .filter(wanted)
        .select(
            *[F.col("slot")[name].alias(name) for name in group_cols],
            amount_col,
            "rows",
            "rows_before",
            "group_rows",
        )
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return one row per group with ``group_rows`` and a column for each entry in ``percentiles``.

    Uses the nearest-rank method: percentile p is the amount at rank ceil(n * p / 100), with no
    interpolation; 0 gives the minimum and 100 the maximum. ``df`` should be materialized.
    """

    def contains_percentile(percentile: int) -> Column:
        rank_sql = f"greatest((group_rows * {percentile:d} + 99) div 100, 1)"
        return F.expr(f"{rank_sql} BETWEEN rows_before + 1 AND rows_before + `rows`")

    conditions = {
        name: contains_percentile(percentile)
        for name, percentile in percentiles.items()
    }
    value_counts_df = cumulative_value_counts(
        df, group_cols, amount_col, wanted=reduce(or_, conditions.values())
    )
    return value_counts_df.groupBy(*group_cols).agg(
        F.max("group_rows").alias("group_rows"),
        *[
            F.max(F.when(condition, F.col(amount_col))).alias(name)
            for name, condition in conditions.items()
        ],
    )
