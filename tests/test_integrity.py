"""Tests that each injected constraint violation blocks publishing."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chargemart.operators import integrity
from chargemart.operators.cascade import cascade_delete
from chargemart.operators.integrity import (
    EmptyInputError,
    IntegrityError,
    KeyColumn,
    check_keys,
    enforce_constraints,
    require_non_empty,
)
from chargemart.plans.core import run_core
from chargemart.runtime import session_settings
from chargemart.schema import (
    CORE_TABLES,
    HEALTH_PROFILE,
    INSURANCE_POLICY,
    PERSON,
    POLICY_CHARGE,
)
from chargemart.sources.store import open_working_store
from tests.support import to_sorted_tuples

LARGE_NEGATIVE_KEY = -(2**62) - 1
PERSON_ID = KeyColumn(PERSON, "person_id")
SMALL_TASK_SIZE = 1000


@pytest.fixture(scope="module")
def clean(spark, odd_dir):
    store = open_working_store(spark, odd_dir)
    run_core(store)
    return store.tables().frames(CORE_TABLES)


@pytest.fixture(params=[3, 9])
def many_values(request, spark, monkeypatch):
    """Return a value count large enough to require several tasks per core."""
    monkeypatch.setattr(integrity, "VALUES_PER_TASK", SMALL_TASK_SIZE)
    return request.param * spark.sparkContext.defaultParallelism * SMALL_TASK_SIZE


def replace_column_values(frames, table, column, values_by_key):
    expr = F.col(column)
    for key, new_value in values_by_key.items():
        expr = F.when(F.col(table.key) == key, F.lit(new_value)).otherwise(expr)
    return {**frames, table: frames[table].withColumn(column, expr)}


@pytest.mark.parametrize(
    ("table", "column", "values", "message"),
    [
        (
            INSURANCE_POLICY,
            "policy_status",
            {1: "pending"},
            "insurance_policy.policy_status check: 1 rows",
        ),
        (PERSON, "sex", {1: None}, "person.sex not_null: 1 rows"),
        (
            INSURANCE_POLICY,
            "policy_number",
            {1: "x" * 31},
            "insurance_policy.policy_number width: 1 rows",
        ),
        (
            INSURANCE_POLICY,
            "policy_number",
            {1: "POL-000002"},
            "insurance_policy.policy_number unique: 2 rows",
        ),
        (
            PERSON,
            "stg_row_id",
            {1: None, 2: None, 3: LARGE_NEGATIVE_KEY, 4: LARGE_NEGATIVE_KEY},
            "person.stg_row_id unique: 2 rows",
        ),
        (
            HEALTH_PROFILE,
            "person_id",
            {1: 63},
            "health_profile.person_id unique: 2 rows",
        ),
        (
            POLICY_CHARGE,
            "policy_id",
            {1: 0},
            "policy_charge.policy_id foreign_key: 1 rows",
        ),
        (
            INSURANCE_POLICY,
            "person_id",
            {1: 2**40, 2: 2**40},
            "insurance_policy.person_id foreign_key: 2 rows",
        ),
    ],
)
def test_error_message_identifies_violated_constraint(
    clean, table, column, values, message
):
    with pytest.raises(IntegrityError) as exc_info:
        enforce_constraints(replace_column_values(clean, table, column, values))
    assert str(exc_info.value) == message


def test_valid_tables_pass_and_return_row_counts(clean):
    with_multiple_policies = replace_column_values(
        clean, INSURANCE_POLICY, "person_id", {1: 5, 2: 5}
    )
    with_null_lineage = replace_column_values(
        with_multiple_policies, PERSON, "stg_row_id", {1: None, 2: None}
    )
    assert enforce_constraints(with_null_lineage) == dict.fromkeys(
        CORE_TABLES, clean[PERSON].count()
    )


def test_key_check_bounds_aggregation_partition_size(spark, many_values):
    people_df = spark.range(many_values).selectExpr("id div 2 * 1000003 AS person_id")
    duplicates_df = check_keys({PERSON: people_df}, unique=[PERSON_ID])
    assert (
        max(
            size
            for _, size in to_sorted_tuples(
                duplicates_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= SMALL_TASK_SIZE
    )
    assert to_sorted_tuples(duplicates_df.select("key_value", "n_rows")) == sorted(
        (str(n * 1000003), 2) for n in range(many_values // 2)
    )


def test_key_check_bounds_scan_partition_size(spark, tmp_path, many_values):
    pq.write_table(
        pa.table({"id": range(many_values)}),
        tmp_path / "people.parquet",
        row_group_size=SMALL_TASK_SIZE // 4,
    )
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "0"}):
        # Use the scan partition ID as the key, so the duplicate counts equal the rows read per task.
        partition_ids_df = spark.read.parquet(str(tmp_path)).select(
            F.spark_partition_id().alias("person_id")
        )
        partition_sizes = [
            row.n_rows
            for row in check_keys(
                {PERSON: partition_ids_df}, unique=[PERSON_ID]
            ).collect()
        ]
    assert sum(partition_sizes) == many_values
    assert max(partition_sizes) <= 1.5 * SMALL_TASK_SIZE


def test_counts_orphans_for_skewed_key_and_preserves_session_config(spark, many_values):
    frames = {
        PERSON: spark.range(1, many_values - 1).toDF("person_id"),
        INSURANCE_POLICY: spark.range(many_values).selectExpr(
            "IF(id % 3 = 0, 0, nullif(id, 1)) AS person_id"
        ),
    }
    original_conf = spark.conf.getAll
    orphans_df = check_keys(
        frames, foreign={KeyColumn(INSURANCE_POLICY, "person_id"): PERSON_ID}
    )
    assert to_sorted_tuples(orphans_df.select("key_value", "n_rows")) == [
        ("0", many_values // 3),
        (str(many_values - 1), 1),
    ]
    assert spark.conf.getAll == original_conf


def test_delete_cascades_to_child_tables_only(spark, clean):
    def count_deleted_rows(table):
        remaining = cascade_delete(clean, table, spark.range(7, 9).toDF(table.key))
        return [
            clean[spec].count() - row_count
            for spec, row_count in enforce_constraints(remaining).items()
        ]

    assert count_deleted_rows(PERSON) == [2, 2, 2, 2]
    assert count_deleted_rows(INSURANCE_POLICY) == [0, 0, 2, 2]


def test_require_non_empty_rejects_empty_input(spark):
    assert require_non_empty(spark.range(1), "no rows").id == 0
    with pytest.raises(EmptyInputError, match="no rows"):
        require_non_empty(spark.range(0), "no rows")
