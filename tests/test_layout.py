"""Tests that clustering preserves all rows and enables file skipping."""

import re
from pathlib import Path

import pyarrow.parquet as pq

from chargemart.plans.catalog import serve_warehouse_across_loads
from chargemart.plans.increment import load_staged_increment
from chargemart.plans.layout import (
    LOOKUP_ORDER,
    cluster_fact_table,
    cluster_people_for_lookup,
    cluster_policies_for_lookup,
)
from chargemart.reports.dashboard import slice_measures
from chargemart.schema import FACT_CHARGE, HEALTH_PROFILE
from chargemart.sources.store import read_tables
from tests.support import physical_plan, to_sorted_tuples


def read_stored_files(folder: Path, columns):
    return [
        pq.ParquetFile(path).read(list(columns))
        for path in sorted(folder.rglob("*.parquet"))
    ]


def assert_sorted_across_files(files):
    sort_keys = [
        tuple((value is not None, value) for value in row.values())
        for file in files
        for row in file.to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


def test_facts_are_partitioned_by_month_and_sorted_by_person(
    spark, odd_dir, tmp_path, as_if_large
):
    clustered_df = cluster_fact_table(spark, odd_dir, str(tmp_path))
    partition_dirs = list(tmp_path.rglob("start_month=*"))
    assert len(partition_dirs) == clustered_df.select("start_month").distinct().count()
    for partition_dir in partition_dirs:
        assert_sorted_across_files(read_stored_files(partition_dir, ["person_key"]))
    assert "PartitionFilters: [isnotnull(start_month" in physical_plan(
        clustered_df.filter("start_month = 202401")
    )
    assert to_sorted_tuples(
        read_tables(spark, str(tmp_path))[FACT_CHARGE]
    ) == to_sorted_tuples(read_tables(spark, odd_dir)[FACT_CHARGE])


def test_people_and_policies_are_stored_in_lookup_order(
    spark, odd_dir, tmp_path, as_if_large
):
    cohort_df = cluster_people_for_lookup(spark, odd_dir, str(tmp_path))
    cluster_policies_for_lookup(spark, odd_dir, str(tmp_path))
    for table, sort_cols in LOOKUP_ORDER.items():
        files = read_stored_files(tmp_path / table.layer / table.name, sort_cols)
        assert len(files) == 4
        assert_sorted_across_files(files)
        assert to_sorted_tuples(
            read_tables(spark, str(tmp_path))[table]
        ) == to_sorted_tuples(read_tables(spark, odd_dir)[table])
    plan = physical_plan(cohort_df, "formatted")
    assert all(
        predicate in plan
        for predicate in [
            "EqualTo(region,southeast)",
            "LessThanOrEqual(age,64)",
            "OrEqual(bmi,30",
        ]
    )


def test_skewed_values_are_distributed_across_files(
    spark, odd_dir, tmp_path, as_if_large
):
    cluster_people_for_lookup(spark, odd_dir, str(tmp_path))
    row_counts = [
        len(file)
        for file in read_stored_files(tmp_path / "core" / HEALTH_PROFILE.name, ["bmi"])
    ]
    assert max(row_counts) < 0.3 * sum(row_counts)


def test_served_facts_keep_layout_and_catalog_name_across_loads(
    spark, odd_dir, tmp_path, as_if_large
):
    serve_warehouse_across_loads(spark, odd_dir, str(tmp_path))
    load_staged_increment(spark, odd_dir, str(tmp_path))
    tables = read_tables(spark, str(tmp_path))
    refresh_dir, append_dir = (
        Path(folder.removeprefix("file:"))
        for folder in tables.stored(FACT_CHARGE).folders
    )
    for folder in (refresh_dir, append_dir):
        assert (partition_dirs := list(folder.glob("start_month=*")))
        for partition_dir in partition_dirs:
            assert_sorted_across_files(read_stored_files(partition_dir, ["person_key"]))

    served_df = spark.table("chargemart_mart.fact_insurance_charge")
    assert to_sorted_tuples(served_df.drop("start_month")) == to_sorted_tuples(
        tables[FACT_CHARGE]
    )
    assert (
        physical_plan(served_df.filter("start_month = 202401")).count(
            "PartitionFilters: [isnotnull(start_month"
        )
        == 2
    )


def test_selection_filters_are_pushed_down_to_scans(spark, odd_dir, tmp_path):
    cluster_fact_table(spark, odd_dir, str(tmp_path))
    tables = read_tables(spark, str(tmp_path))
    selection = {"chosen": {"start_year": [2024], "region": ["southeast"]}}
    filtered_df = slice_measures(tables, selection)
    combined_df = slice_measures(tables, {**selection, "all": {}})
    plan = physical_plan(filtered_df, "formatted")
    assert re.search(r"PartitionFilters: .*start_month#\w+ >= 2024", plan)
    assert (
        "GreaterThanOrEqual(policy_start_date_key,2024" in plan
        and "EqualTo(region_key," in plan
    )
    assert filtered_df.first().facts > 0 and to_sorted_tuples(
        filtered_df
    ) == to_sorted_tuples(combined_df.filter("selection = 'chosen'"))
