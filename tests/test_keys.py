import pytest
from pyspark.sql import functions as F

from chargemart.operators.keys import next_key, add_sequential_ids, add_surrogate_keys
from tests.support import to_sorted_tuples


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_keys_do_not_depend_on_partitioning(spark, as_if_large, partitions):
    df = spark.range(2000, numPartitions=partitions).select(
        F.xxhash64("id").alias("sparse_id")
    )
    keyed_df = add_surrogate_keys(df, "key", ["sparse_id"], start=2**40)
    assert keyed_df.rdd.getNumPartitions() > 1
    assert [key for _, key in to_sorted_tuples(keyed_df)] == list(
        range(2**40, 2**40 + 2000)
    )


def test_unordered_keys_are_contiguous_and_stable_with_empty_partitions(spark):
    df = (
        spark.range(1000, numPartitions=10)
        .filter("id < 130 OR id > 870")
        .withColumn("lot", F.expr("uuid()"))
    )
    keyed_df = add_surrogate_keys(df, "key", start=-3)
    assert sorted(row.key for row in keyed_df.collect()) == list(range(-3, 256))
    assert to_sorted_tuples(keyed_df.filter("id > 900")) == [
        row for row in to_sorted_tuples(keyed_df) if row[0] > 900
    ]


def test_flagged_rows_get_separate_id_sequence(spark):
    df = spark.range(100, numPartitions=6).withColumn(
        "flag", F.expr("id % 3 = 0 AND id > 20 OR id > 80")
    )
    keyed_rows = to_sorted_tuples(
        add_sequential_ids(df.sortWithinPartitions("flag", "id"), "key", apart="flag")
    )
    for flag_value in (False, True):
        keys = [key for _, flag, key in keyed_rows if flag == flag_value]
        assert keys == list(range(1, len(keys) + 1))


def test_add_surrogate_keys_handles_empty_input(spark):
    assert add_surrogate_keys(spark.range(0), "key", ["id"]).collect() == []


def test_next_key_increments_max_key_across_tables(spark):
    assert next_key("id", spark.range(0)) == 1
    assert next_key("id", spark.range(-9, -4)) == -4
    assert next_key("id", spark.range(3), spark.range(70, 80), spark.range(0)) == 80
