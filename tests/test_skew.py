"""Tests for operator correctness and partition balance under skew, where one key has a third of the rows."""

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chargemart.operators.joins import anti_join_new, lookup_join, salt_buckets_per_key
from chargemart.operators.ranking import (
    exact_percentiles,
    top_n_per_group,
    cumulative_value_counts,
)
from chargemart.operators.sequences import add_position_and_lag
from chargemart.runtime import session_settings, create_small_df
from tests.support import physical_plan, to_sorted_tuples

ROWS = 9000


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a DataFrame whose key is 0 in a third of the rows and null in a sixth; other keys have a few rows each."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id") % 1500)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield spark.range(ROWS).select(
            "id", key.alias("key"), (F.col("id") * 7919 % 5).alias("day")
        )


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_lookup_join_matches_unsalted_join(spark, skewed, how, first_key):
    lookup_df = spark.range(first_key, 1000).select(
        F.col("id").cast("int").alias("key"), F.hex("id").alias("label")
    )
    joined_df = lookup_join(skewed, lookup_df, "key", how, spread_by="id")
    assert "BroadcastExchange" not in physical_plan(joined_df)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )
    assert largest_partition_share(joined_df) < 0.15


def test_all_hot_keys_are_salted_with_many_shuffle_partitions(spark, as_if_large):
    df = spark.range(1100 * 30).select((F.col("id") % 1100).alias("key"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert df.agg(F.min(salt_buckets_per_key(df, ["key"]))).first()[0] > 1


def test_lookup_join_handles_composite_hot_keys(spark, skewed):
    lookup_df = skewed.groupBy("key", "day").count()
    assert to_sorted_tuples(
        lookup_join(skewed, lookup_df, ["key", "day"], "left")
    ) == to_sorted_tuples(skewed.join(lookup_df, ["key", "day"], "left"))


def test_lookup_is_broadcast_only_when_known_to_be_small(spark, skewed):
    def is_broadcast(lookup_df, **options):
        return "BroadcastExchange" in physical_plan(
            lookup_join(skewed, lookup_df, "day", **options)
        )

    derived_df = skewed.groupBy("day").count()
    assert is_broadcast(spark.range(5).toDF("day"))
    assert not is_broadcast(derived_df)
    assert is_broadcast(derived_df, measure=True)
    assert not is_broadcast(
        derived_df.withColumn("note", F.repeat(F.lit("x"), 1000)), measure=True
    )


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_default_sampling_detects_hot_key(spark):
    df = spark.range(3_000_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    assert to_sorted_tuples(
        df.filter(salt_buckets_per_key(df, ["key"]) > 1).distinct()
    ) == [(-1,)]
    assert salt_buckets_per_key(spark.range(3_000_000), ["id"]) is None


def test_anti_join_keeps_new_rows_when_target_has_null_keys(spark, skewed):
    source_df = spark.range(-2, 1).toDF("key")
    assert to_sorted_tuples(anti_join_new(source_df, skewed, "key")) == [(-2,), (-1,)]


def test_position_and_lag_splits_hot_key_across_partitions(skewed):
    df = skewed.dropna().withColumn("amount", F.nullif(F.col("id") % 4, F.lit(0)))
    window = Window.partitionBy("key").orderBy("day", "id")
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.lag("id").over(window),
        F.lag("amount").over(window),
    )
    result_df = add_position_and_lag(df, "key", ["day", "id"], ["id", "amount"])
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected_df)
    assert largest_partition_share(result_df) < 0.15


@pytest.mark.parametrize("optimizer_limit", ["1000", "-1"])
def test_top_n_per_group(spark, skewed, optimizer_limit):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": optimizer_limit}
    ):
        top_rows = to_sorted_tuples(
            top_n_per_group(skewed, ["day"], [F.desc("id")], 3, "rank", "id").select(
                "day", "rank", "id"
            )
        )
    ids_by_day = {
        day: [n for n in reversed(range(ROWS)) if n * 7919 % 5 == day]
        for day in range(5)
    }
    assert top_rows == [
        (day, rank, ids[rank - 1])
        for day, ids in ids_by_day.items()
        for rank in (1, 2, 3)
    ]


def test_percentiles_and_cumulative_counts_match_local_sort(spark):
    cents = {
        None: [5, 1, 3],
        "one": [7],
        "ties": [240_000] * 70 + list(range(239_990, 240_020)),
        "wide": [(-1) ** n * n**5 for n in range(250)],
    }
    amounts = {
        group: sorted(Decimal(n) / 100 for n in values)
        for group, values in cents.items()
    }
    rows = [
        (group, amount)
        for group, values in amounts.items()
        for amount in [*values, None]
    ]
    df = create_small_df(spark, rows, "label string, amount decimal(12,2)")

    percentiles = {f"p{percent}": percent for percent in (0, 1, 7, 50, 99, 100)}
    for row in exact_percentiles(df, ["label"], "amount", percentiles).collect():
        values = amounts[row.label]
        assert row[1:] == (
            len(values),
            *(
                values[max(-(-len(values) * p // 100), 1) - 1]
                for p in percentiles.values()
            ),
        )
    assert set(to_sorted_tuples(cumulative_value_counts(df, ["label"], "amount"))) == {
        (group, value, values.count(value), values.index(value), len(values))
        for group, values in amounts.items()
        for value in values
    }
