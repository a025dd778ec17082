"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from chargemart.jobs import JOBS
from chargemart.operators.validation import valid_rows
from chargemart.sources.store import read_tables
from chargemart.views.staged import get_validated_staging
from chargemart.views.star import build_star_view
from tests.support import physical_plan

REPORTS = [
    name
    for name, job in JOBS.items()
    if job.__module__.startswith("chargemart.reports")
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins(spark, odd_dir, name):
    assert not re.search(
        "EvalPython|InPandas|Cartesian|NestedLoop",
        physical_plan(JOBS[name](spark, odd_dir)),
    )


def test_validation_parses_each_field_once_without_a_shuffle(spark, odd_dir):
    plan = physical_plan(
        valid_rows(get_validated_staging(read_tables(spark, odd_dir))), "formatted"
    )
    assert plan.count("RLIKE") == 4
    assert "Exchange" not in plan


def test_top_segments_prunes_fact_columns_and_avoids_full_sort(spark, odd_dir):
    plan = physical_plan(JOBS["top_segments"](spark, odd_dir), "formatted")
    assert "ReadSchema: struct<person_key:bigint,annual_charge:decimal(12,2)>" in plan
    assert "TakeOrderedAndProject" in plan


def test_large_person_dimension_is_salted_and_only_small_dimensions_are_broadcast(
    spark, odd_dir, as_if_large
):
    plan = physical_plan(build_star_view(read_tables(spark, odd_dir)))
    assert re.search(r"hashpartitioning\(person_key#\w+, _salt", plan)
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == [
        "smoker_key",
        "sex_key",
        "region_key",
    ]


def test_reports_preaggregate_facts_by_person_before_joining_large_dimension(
    spark, odd_dir, as_if_large
):
    plan = physical_plan(JOBS["top_segments"](spark, odd_dir))
    assert (
        re.search(r"HashAggregate\(keys=\[person_key#\w+\], functions=\[partial_", plan)
        and "_salt" not in plan
    )
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == [
        "smoker_key",
        "sex_key",
        "region_key",
    ]


def test_audit_sample_joins_facts_once(spark, odd_dir):
    assert "person_key" not in physical_plan(
        JOBS["sample_facts_for_audit"](spark, odd_dir)
    )


@pytest.mark.parametrize(
    "name", ["costliest_policies_per_segment", "sample_facts_for_audit"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial", physical_plan(JOBS[name](spark, odd_dir))
    )


@pytest.mark.parametrize(
    "name", ["segment_charge_percentiles", "charge_outliers", "cost_concentration"]
)
def test_rank_reports_do_not_rescan_fact_table(spark, odd_dir, name):
    assert not re.search(
        r"FileScan parquet \[[^]]*annual_charge",
        physical_plan(JOBS[name](spark, odd_dir)),
    )
