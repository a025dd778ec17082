"""Check models against brute-force references and holdout accuracy. Hand-built person records are synthetic."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chargemart.definitions import read_sql_definition
from chargemart.models import tariff
from chargemart.models.plausibility import score_implausible_records
from chargemart.models.prediction import predict_annual_charge, predict_smoker_status
from chargemart.models.profiles import cluster_risk_profiles
from chargemart.models.regression import charge_correlations, fit_charge_regression
from chargemart.models.segmentation import FEATURES, discover_cost_segments
from chargemart.models.tariff import (
    RATING_ATTRIBUTES,
    RATING_FACTORS,
    balance_rating_factors,
)
from chargemart.operators.kmeans import NotConvergedError, kmeans
from chargemart.schema import (
    HEALTH_PROFILE,
    INSURANCE_POLICY,
    INSURANCE_RAW,
    PERSON,
    POLICY_CHARGE,
)
from chargemart.sources.store import read_tables
from tests.odd_tables import EPOCH, REGIONS
from tests.support import run_sql, to_sorted_tuples, write_tables


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_examples(data_dir) -> pd.DataFrame:
    examples = run_sql(data_dir, read_sql_definition("policy_examples")).to_pandas()
    return examples.assign(charge=examples.annual_charge.astype(float))


def load_people(data_dir) -> pd.DataFrame:
    attribute_aggs = dict.fromkeys(["age", "bmi", "children", "smoker"], "first")
    return (
        load_examples(data_dir)
        .groupby("person_id")
        .agg({**attribute_aggs, "charge": "mean"})
    )


def generate_people(num_people):
    rng = random.Random(3)
    people = []
    for _ in range(num_people):
        age = rng.randrange(18, 65)
        is_smoker = rng.random() < 0.25
        people.append(
            {
                "age": age,
                "sex": rng.choice(["male", "female"]),
                "region": rng.choice(REGIONS),
                "children": rng.randrange(4),
                "bmi": Decimal(rng.randrange(1800, 4200)) / 100,
                "smoker": "yes" if is_smoker else "no",
                "charge": 200 * age + 15_000 * is_smoker + rng.randrange(1000),
            }
        )
    return people


def write_insured_people(output_dir, people) -> str:
    """Write tables with one policy per person, using the list index as both person_id and policy_id."""
    indexed_people = list(enumerate(people))
    rows_by_table = {
        PERSON: [
            (i, p["age"], p["sex"], p["region"], p["children"], None, EPOCH)
            for i, p in indexed_people
        ],
        HEALTH_PROFILE: [(i, p["bmi"], p["smoker"], EPOCH) for i, p in indexed_people],
        INSURANCE_POLICY: [
            (i, i, f"P{i}", date(2024, 1, 1), "active", EPOCH)
            for i, _ in indexed_people
        ],
        POLICY_CHARGE: [(i, p["charge"], "USD") for i, p in indexed_people],
    }
    return write_tables(output_dir, rows_by_table)


def test_regression_matches_numpy_least_squares(spark, data_dir):
    pdf = load_examples(data_dir)
    terms = {
        "intercept": 1,
        "age": pdf.age,
        "bmi": pdf.bmi,
        "children": pdf.children,
        "male": pdf.sex == "male",
    }
    terms |= {"smoker": pdf.smoker == "yes"} | {
        region: pdf.region == region for region in REGIONS[1:]
    }
    coefficients, (rss,), _, _ = np.linalg.lstsq(
        pd.DataFrame(terms).to_numpy(float), pdf.charge
    )

    rows = fit_charge_regression(spark, data_dir).collect()
    assert {row.term: row.coefficient for row in rows} == pytest.approx(
        dict(zip(terms, coefficients)), rel=1e-8
    )
    [(num_examples, r_squared)] = {(row.examples, row.r_squared) for row in rows}
    assert (num_examples, r_squared) == (
        len(pdf),
        pytest.approx(1 - rss / (pdf.charge.var(ddof=0) * len(pdf))),
    )


@pytest.mark.parametrize(
    "tie",
    [
        lambda person: {"bmi": Decimal("27.31")},
        lambda person: {"smoker": "yes" if person["sex"] == "male" else "no"},
        lambda person: {"region": person["region"].replace("northeast", "southwest")},
        lambda person: {"children": 0},
    ],
)
def test_rank_deficient_regression_returns_nulls(spark, tmp_path, tie):
    rows = fit_charge_regression(
        spark, write_insured_people(tmp_path, [p | tie(p) for p in generate_people(80)])
    ).collect()
    assert [row[1:] for row in rows] == [(None, 80, None)] * 9


def test_correlation_is_null_for_constant_columns(spark, tmp_path):
    people = [
        p | {"bmi": Decimal("27.31"), "charge": Decimal("0.10")}
        for p in generate_people(80)
    ]
    result_df = (
        charge_correlations(spark, write_insured_people(tmp_path, people))
        .select("feature", "correlation", "slope")
        .distinct()
    )
    assert to_sorted_tuples(result_df) == [
        ("age", None, 0.0),
        ("bmi", None, None),
        ("children", None, 0.0),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_charge_predictions_beat_smoker_group_mean_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    examples = load_examples(data_dir)
    is_holdout = examples.person_id % 5 == 0
    scored = (
        predict_annual_charge(spark, data_dir)
        .toPandas()
        .merge(examples, validate="one_to_one")
    )
    assert sorted(scored.policy_id) == sorted(examples[is_holdout].policy_id)
    baseline = scored.smoker.map(examples[~is_holdout].groupby("smoker").charge.mean())
    assert (scored.predicted_charge - scored.charge).abs().mean() <= 0.7 * (
        baseline - scored.charge
    ).abs().mean()


def test_charge_predictions_are_robust_to_extreme_outlier(spark, tmp_path):
    people = generate_people(2000)
    people[1]["charge"] = Decimal("9999999999.99")
    scored = predict_annual_charge(
        spark, write_insured_people(tmp_path, people)
    ).toPandas()
    assert (
        scored.predicted_charge - scored.annual_charge.astype(float)
    ).abs().mean() < 400


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_smoker_classifier_meets_auc_and_brier_score_thresholds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    people = load_people(data_dir)
    scored = predict_smoker_status(spark, data_dir).toPandas()
    assert (
        dict(zip(scored.person_id, scored.smoker))
        == people[people.index % 5 == 0].smoker.to_dict()
    )
    is_smoker = scored.smoker == "yes"
    probability = scored.smoker_probability
    auc = (probability.rank()[is_smoker].mean() - (is_smoker.sum() + 1) / 2) / (
        ~is_smoker
    ).sum()
    base_rate = (people[people.index % 5 != 0].smoker == "yes").mean()
    assert auc >= 0.95
    assert ((probability - is_smoker) ** 2).mean() <= 0.5 * (
        (base_rate - is_smoker) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("predict", "label"),
    [
        (predict_annual_charge, {"charge": 7}),
        (predict_smoker_status, {"smoker": "yes"}),
    ],
)
def test_holdout_labels_do_not_leak_into_training(spark, tmp_path, predict, label):
    people = generate_people(200)
    relabelled = [
        person | label if i % 5 == 0 else person for i, person in enumerate(people)
    ]
    original_rows = to_sorted_tuples(
        predict(spark, write_insured_people(tmp_path / "first", people))
    )
    relabelled_rows = to_sorted_tuples(
        predict(spark, write_insured_people(tmp_path / "second", relabelled))
    )
    assert [row[-1] for row in original_rows] == pytest.approx(
        [row[-1] for row in relabelled_rows]
    )


def test_predictions_are_in_valid_range_on_edge_case_rows(spark, odd_dir, as_if_large):
    assert all(
        math.isfinite(row.predicted_charge)
        for row in predict_annual_charge(spark, odd_dir).collect()
    )
    assert all(
        0 <= row.smoker_probability <= 1
        for row in predict_smoker_status(spark, odd_dir).collect()
    )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_risk_profile_clusters_are_compact_and_converged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    people = load_people(data_dir)
    points = (
        people[["age", "bmi", "children"]]
        .astype(float)
        .assign(cost=np.log1p(people.charge))
    )
    points = (points - points.mean()) / points.std(ddof=0)
    assignments = (
        cluster_risk_profiles(spark, data_dir)
        .toPandas()
        .set_index("person_id")
        .sort_index()
    )
    assert assignments.index.equals(points.index)
    assert set(assignments.cluster_no) == {1, 2, 3, 4, 5, 6}

    centroids = points.groupby(assignments.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.cluster_no - 1],
    )
    assert (distances.argmin(axis=1) + 1 == assignments.cluster_no).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.5 * points.size


def test_people_with_identical_features_share_a_cluster(spark, tmp_path):
    duplicates = [person | {"children": 1} for person in generate_people(2)] * 20
    assignments = cluster_risk_profiles(
        spark, write_insured_people(tmp_path, duplicates)
    ).toPandas()
    assert assignments.groupby(
        assignments.person_id % 2
    ).cluster_no.nunique().tolist() == [1, 1]
    assert np.allclose(assignments.distance, 0)


def test_kmeans_assigns_rare_outliers_to_separate_clusters(spark):
    feature = F.when(F.col("id") < 12, F.col("id") + 1.0).otherwise(0.0)
    clustered_df = kmeans(
        spark.range(200_000).select(feature.alias("x"), (feature % 5).alias("y")),
        ["x", "y"],
        6,
    )
    num_clusters, inertia = clustered_df.agg(
        F.count_distinct("cluster"), F.sum(F.col("distance") ** 2)
    ).first()
    assert num_clusters == 6 and inertia < 0.1 * 2 * 200_000


def test_non_convergence_raises_and_publishes_nothing(
    spark, odd_dir, store, monkeypatch
):
    with pytest.raises(NotConvergedError):
        kmeans(
            spark.range(100).select(F.sqrt("id").alias("x")),
            ["x"],
            3,
            tolerance=-1,
            max_passes=1,
        )
    monkeypatch.setattr(tariff, "MAX_STEPS", 1)
    with pytest.raises(NotConvergedError):
        balance_rating_factors(spark, odd_dir, store.location)
    assert RATING_FACTORS not in store.tables()


def test_outliers_bias_predictions_only_without_clipping(spark, tmp_path):
    people = [
        person | {"charge": 10**9} if i < 4 else person
        for i, person in enumerate(generate_people(1500))
    ]
    data_dir = write_insured_people(tmp_path, people)
    clipped, unclipped = (
        predict_annual_charge(spark, data_dir, clip).toPandas() for clip in (3, None)
    )
    assert clipped.predicted_charge.mean() < 20_000 < unclipped.predicted_charge.mean()


def assert_tariff_balances(spark, data_dir, output_dir):
    examples = load_examples(data_dir)
    examples["age_from"] = (examples.age // 10 * 10).clip(upper=70)
    cells = balance_rating_factors(spark, data_dir, output_dir).toPandas()
    observed = examples.groupby(list(RATING_ATTRIBUTES)).charge.agg(["size", "mean"])
    assert np.allclose(
        cells.sort_values(list(RATING_ATTRIBUTES))[["examples", "avg_charge"]], observed
    )

    factors = (
        read_tables(spark, output_dir)[RATING_FACTORS]
        .toPandas()
        .set_index(["attribute", "level"])
        .factor
    )
    assert (factors >= 0).all()
    assert np.allclose(
        math.prod(
            cells[attr].astype(str).map(factors[attr]) for attr in RATING_ATTRIBUTES
        ),
        cells.fitted_charge,
    )
    for attr in RATING_ATTRIBUTES:
        fitted_totals = (
            (cells.examples * cells.fitted_charge).groupby(cells[attr]).sum()
        )
        assert np.allclose(
            fitted_totals, examples.groupby(attr).charge.sum(), rtol=1e-9, atol=1e-6
        )


def test_tariff_matches_marginal_totals(spark, data_dir, tmp_path):
    assert_tariff_balances(spark, data_dir, str(tmp_path))


def test_tariff_handles_level_with_zero_charges(spark, tmp_path):
    people = [
        p | {"charge": 0} if p["region"] == "southwest" else p
        for p in generate_people(100)
    ]
    assert_tariff_balances(
        spark,
        write_insured_people(tmp_path / "given", people),
        str(tmp_path / "output"),
    )


def test_tariff_handles_cell_with_zero_fitted_charge(spark, tmp_path):
    [person] = generate_people(1)
    cells = [("male", "yes", 900), ("male", "no", 0), ("female", "no", 500)]
    people = [
        person | {"sex": sex, "smoker": smoker, "charge": charge}
        for sex, smoker, charge in cells
    ]
    assert_tariff_balances(
        spark,
        write_insured_people(tmp_path / "given", people),
        str(tmp_path / "output"),
    )


def grow_reference_tree(rows, node_id=1):
    """Yield regression tree nodes by exhaustively evaluating every split on the unaggregated rows."""

    def squared_error(subset):
        return sum(row["cents"] ** 2 for row in subset) - Fraction(
            sum(row["cents"] for row in subset) ** 2, len(subset)
        )

    best_error = squared_error(rows)
    best_split = (None, None)
    best_subsets = []
    for feature in FEATURES if node_id < 8 else ():
        for threshold in sorted({row[feature] for row in rows}):
            subsets = [row for row in rows if row[feature] <= threshold], [
                row for row in rows if row[feature] > threshold
            ]
            if (
                min(map(len, subsets)) >= 30
                and (split_error := sum(map(squared_error, subsets))) < best_error
            ):
                best_error = split_error
                best_split = (feature, threshold)
                best_subsets = subsets
    yield node_id, len(rows), sum(row["cents"] for row in rows) / (
        100 * len(rows)
    ), *best_split
    for child_id, child_rows in enumerate(best_subsets, start=2 * node_id):
        yield from grow_reference_tree(child_rows, child_id)


def assert_tree_is_exact(spark, data_dir):
    rows = [
        row
        | {
            "cents": int(row["annual_charge"] * 100),
            "smoker": row["smoker"] == "yes",
            "sex": row["sex"] == "male",
        }
        for row in run_sql(data_dir, read_sql_definition("policy_examples")).to_pylist()
    ]
    nodes = to_sorted_tuples(discover_cost_segments(spark, data_dir))
    assert nodes == sorted(grow_reference_tree(rows))
    return nodes


def test_tree_matches_brute_force(spark, data_dir):
    assert len(assert_tree_is_exact(spark, data_dir)) > 3


def test_tree_breaks_ties_by_feature_order_and_skips_zero_gain_splits(spark, tmp_path):
    people = [
        p
        | (
            {"sex": "male", "charge": 900}
            if p["smoker"] == "yes"
            else {"sex": "female", "charge": Decimal("0.10")}
        )
        for p in generate_people(300)
    ]
    assert [
        node[3]
        for node in assert_tree_is_exact(spark, write_insured_people(tmp_path, people))
    ] == ["smoker", None, None]


def test_injected_anomalies_rank_in_top_five(spark, tmp_path):
    people = generate_people(3000)
    baseline = people[0] | {
        "age": 40,
        "bmi": 30,
        "children": 1,
        "smoker": "no",
        "charge": 8500,
    }
    anomalies = [
        baseline | {"age": 119, "children": 0},
        baseline | {"children": 17, "charge": 10**9},
        baseline | {"bmi": 79},
    ]
    field_order = "age", "sex", "bmi", "children", "smoker", "region", "charge"
    rows = [
        (i, *(str(person[field]) for field in field_order))
        for i, person in enumerate(anomalies + people)
    ]
    ranked_df = score_implausible_records(
        spark, write_tables(tmp_path, {INSURANCE_RAW: rows})
    )
    top_df = ranked_df.filter("score_rank <= 5 AND row_id < 3").select(
        "row_id", "oddest_field"
    )
    assert to_sorted_tuples(top_df) == [(0, "age"), (1, "children"), (2, "bmi")]
