"""Tests for reports on small fact tables with ties, zeros and gaps."""

from decimal import Decimal

import pytest

from chargemart.jobs import JOBS
from chargemart.schema import DIM_PERSON, FACT_CHARGE
from tests.odd_tables import EPOCH, generate_edge_case_rows
from tests.support import assert_matches_reference_sql, write_tables

MALE = 7
FEMALE = -2
SMOKES = -7
ABSTAINS = -3
SOUTHWEST = 1
NORTHWEST = 4
HOLDERS = [
    (sex, smoker, region)
    for region in (SOUTHWEST, NORTHWEST)
    for sex in (MALE, FEMALE)
    for smoker in (SMOKES, SMOKES, ABSTAINS, ABSTAINS)
]
CHARGES = {
    "all equal": lambda smoker: Decimal("1250.25"),
    "all zero": lambda smoker: 0,
    "non-smokers pay nothing": lambda smoker: 500 * (smoker == SMOKES),
    "charges cancel out": lambda smoker: 500 if smoker == SMOKES else -500,
}
REPORTS = [
    "adjusted_smoker_premium",
    "charge_outliers",
    "cost_concentration",
    "executive_overview_report",
    "monthly_charge_trend",
    "rank_cost_drivers",
    "smoker_premium_intervals",
    "top_segments",
]


@pytest.fixture(scope="module", params=CHARGES)
def tied_dir(request, tmp_path_factory):
    """Write tables for 16 policyholders, each with one fact row in January of 2023, 2024 and 2025."""
    charge_fn = CHARGES[request.param]
    people = [
        (key, key, 40, 0, *dimension_keys, EPOCH)
        for key, dimension_keys in enumerate(HOLDERS)
    ]
    facts = [
        (
            year * 100 + key,
            key,
            key,
            year * 10_000 + 120,
            charge_fn(smoker),
            "USD",
            EPOCH,
        )
        for key, (_, smoker, _) in enumerate(HOLDERS)
        for year in (2023, 2024, 2025)
    ]
    return write_tables(
        tmp_path_factory.mktemp("tied"),
        generate_edge_case_rows() | {DIM_PERSON: people, FACT_CHARGE: facts},
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_reference_sql_with_ties_and_zeros(spark, tied_dir, name):
    assert_matches_reference_sql(spark, name, tied_dir)


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("charge_by_region", "avg_charge", True),
        ("top_segments", "avg_charge", True),
        ("ranked_segments", "avg_charge", True),
        ("latest_rejects", "reject_id", True),
        ("preview_staging", "row_id", False),
    ],
)
def test_rankings_and_previews_are_sorted(
    spark, odd_dir, as_if_large, name, column, descending
):
    values = [row[column] for row in JOBS[name](spark, odd_dir).collect()]
    assert len(set(values)) > 2 and values == sorted(values, reverse=descending)
