"""Tests comparing sketch-based estimates and samples with exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chargemart.definitions import read_sql_definition
from chargemart.reports.estimates import (
    PERCENTILES,
    SKETCH_BUCKETS,
    approx_charge_quantiles,
    approx_distinct_policyholders,
    approx_heavy_policyholders,
)
from chargemart.reports.segments import sample_facts_for_audit
from chargemart.runtime import session_settings
from chargemart.views.star import SEGMENT
from tests.odd_tables import generate_edge_case_rows
from tests.support import run_sql, to_sorted_tuples, write_tables


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_charges_within_rank_tolerance(spark, data_dir):
    facts_pdf = run_sql(data_dir, read_sql_definition("labelled_facts")).to_pandas()
    cube_pdf = pd.concat([facts_pdf, facts_pdf.assign(region="(all)")])
    cube_pdf = pd.concat([cube_pdf, cube_pdf.assign(smoker="(all)")])
    charges_by_group = {
        key: np.sort(group.annual_charge)
        for key, group in cube_pdf.groupby(["region", "smoker"])
    }

    estimates_pdf = (
        approx_charge_quantiles(spark, data_dir).toPandas().sort_values("pct")
    )
    assert len(estimates_pdf) == len(charges_by_group) * len(PERCENTILES)
    for row in estimates_pdf.itertuples():
        charges = charges_by_group[row.region, row.smoker]
        ranks = np.flatnonzero(charges == row.charge) + 1
        assert row.facts == len(charges)
        assert np.abs(ranks - row.facts * row.pct / 100).min() <= 0.002 * row.facts + 1
    assert estimates_pdf.groupby(
        ["region", "smoker"]
    ).charge.is_monotonic_increasing.all()


def test_approx_distinct_policyholders_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """
        SELECT period, count(*), count(DISTINCT person_id)
        FROM (
            SELECT person_id, unnest([month, month[:4], '(all)']) AS period
            FROM (SELECT person_id, strftime(policy_start_dt, '%Y-%m') AS month FROM insurance_policy)
            WHERE month IS NOT NULL
        )
        GROUP BY period
        """,
    )
    for estimate, expected in zip(
        to_sorted_tuples(approx_distinct_policyholders(spark, data_dir)),
        to_sorted_tuples(exact_counts),
        strict=True,
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2] == pytest.approx(expected[2], rel=0.05, abs=3)


def test_finds_heavy_hitters_regardless_of_distribution_across_files(
    spark, odd_dir, tmp_path
):
    id_col, row_count = F.col("id"), 200_000
    person_id = (
        F.when(id_col % 100 == 0, -1)
        .when(id_col <= 2020, -2)
        .when(id_col % 100 == 1, -3)
        .otherwise(id_col)
    )
    template_df = spark.read.parquet(f"{odd_dir}/insurance_policy.parquet")
    constant_cols = {
        field.name: F.lit(value).cast(field.dataType)
        for field, value in zip(template_df.schema, template_df.first())
    }
    policies_df = spark.range(row_count, numPartitions=SKETCH_BUCKETS + 6).withColumns(
        constant_cols
    )
    policies_df = policies_df.withColumns(
        {"policy_id": id_col, "person_id": person_id}
    ).drop("id")
    policies_df.write.parquet(f"{tmp_path}/insurance_policy.parquet")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        heavy_hitters = approx_heavy_policyholders(spark, str(tmp_path)).collect()
    assert sorted(heavy_hitters) == [(-2, 2000, row_count), (-1, 2000, row_count)]


def test_audit_sample_is_stratified_unbiased_and_weighted(spark, data_dir):
    facts_pdf = run_sql(data_dir, read_sql_definition("labelled_facts")).to_pandas()
    sample_pdf = sample_facts_for_audit(spark, data_dir).toPandas()
    assert sample_pdf.fact_id.is_unique
    assert sample_pdf.weight.sum() == pytest.approx(len(facts_pdf))
    for _, segment_pdf in facts_pdf.groupby(list(SEGMENT)):
        segment_sample_pdf = segment_pdf.assign(
            position=segment_pdf.fact_id.rank()
        ).merge(sample_pdf)
        assert len(segment_sample_pdf) == min(50, len(segment_pdf))
        assert np.allclose(
            segment_sample_pdf.weight, len(segment_pdf) / len(segment_sample_pdf)
        )
        assert abs(
            segment_sample_pdf.position.mean() - (len(segment_pdf) + 1) / 2
        ) <= 0.2 * len(segment_pdf)


def test_audit_sample_depends_on_seed_not_row_order(spark, odd_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path,
        {table: rows[::-1] for table, rows in generate_edge_case_rows().items()},
    )
    sample = to_sorted_tuples(sample_facts_for_audit(spark, odd_dir, n=5))
    assert sample == to_sorted_tuples(sample_facts_for_audit(spark, reversed_dir, n=5))
    assert sample != to_sorted_tuples(
        sample_facts_for_audit(spark, odd_dir, n=5, seed=1)
    )
