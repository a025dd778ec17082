"""An exact regression tree over the policy examples.

Library implementations bin their features, which only approximates the thresholds this job must report.
Here Spark builds a histogram of exact feature values per node, in one pass per tree level. The allowed
ranges limit each node to 7,147 such values, so every split can be evaluated in exact arithmetic.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.models.examples import policy_examples
from chargemart.runtime import materialize, create_small_df
from chargemart.sources.store import read_tables

FEATURES = ("smoker", "sex", "age", "bmi", "children")
NODE_SCHEMA = "node_no int, examples bigint, avg_charge double, split_feature string, split_value decimal(5,2)"


class FeatureBin(NamedTuple):
    """Example count and total charge in cents for one feature value within a node."""

    value: Decimal
    examples: int
    cents: int


def discover_cost_segments(
    spark: SparkSession, data_dir: str, depth: int = 3, min_examples: int = 30
) -> DataFrame:
    """Fit a regression tree to find the thresholds that best separate low-cost from high-cost policies.

    Returns one row per node. Node k routes examples whose feature is at most the split value to node
    2k and the rest to 2k + 1. Smoker and male are encoded as 1.
    """
    examples_df = policy_examples(read_tables(spark, data_dir)).withColumns(
        {
            "smoker": (F.col("smoker") == "yes").cast("int"),
            "sex": (F.col("sex") == "male").cast("int"),
        }
    )
    cells_df = materialize(
        examples_df.groupBy(
            [F.col(name).cast("decimal(5,2)").alias(name) for name in FEATURES]
        ).agg(
            F.count("*").alias("examples"), F.sum("annual_charge").alias("total_charge")
        )
    )
    node_totals: dict[int, tuple[int, int]] = {}
    splits: dict[int, tuple[str, Decimal]] = {}
    cells_df = cells_df.withColumn("node_no", F.lit(1))
    for _ in range(depth):
        child_exprs = []
        for node, histograms in _build_histograms(cells_df).items():
            node_totals[node] = _sum_bins(histograms[FEATURES[0]])
            if split := _find_best_split(histograms, min_examples):
                feature, threshold = splits[node] = split
                node_totals[2 * node] = _sum_bins(
                    [bin_ for bin_ in histograms[feature] if bin_.value <= threshold]
                )
                node_totals[2 * node + 1] = _sum_bins(
                    [bin_ for bin_ in histograms[feature] if bin_.value > threshold]
                )
                child_exprs.append(
                    F.when(
                        F.col("node_no") == node,
                        2 * node + (F.col(feature) > threshold).cast("int"),
                    )
                )
        if not child_exprs:
            break
        cells_df = cells_df.withColumn("node_no", F.coalesce(*child_exprs)).dropna(
            subset=["node_no"]
        )
    nodes = [
        (node, n, cents / (100 * n), *splits.get(node, (None, None)))
        for node, (n, cents) in node_totals.items()
    ]
    return create_small_df(spark, sorted(nodes), NODE_SCHEMA)


def _build_histograms(
    cells_df: DataFrame,
) -> Mapping[int, Mapping[str, list[FeatureBin]]]:
    bin_totals = (
        cells_df.unpivot(
            ["node_no", "examples", "total_charge"], list(FEATURES), "feature", "value"
        )
        .groupBy("node_no", "feature", "value")
        .agg(F.sum("examples"), F.sum("total_charge"))
        .toArrow()
        .sort_by("value")
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature, value, n_examples, total_charge in zip(
        *bin_totals.to_pydict().values()
    ):
        histograms[node][feature].append(
            FeatureBin(value, n_examples, int(total_charge * 100))
        )
    return histograms


def _sum_bins(bins: Sequence[FeatureBin]) -> tuple[int, int]:
    return sum(bin_.examples for bin_ in bins), sum(bin_.cents for bin_ in bins)


def _find_best_split(
    histograms: Mapping[str, Sequence[FeatureBin]], min_examples: int
) -> tuple[str, Decimal] | None:
    """Return the split that most reduces squared error, breaking ties by feature order, then lowest value."""
    n_total, total_cents = _sum_bins(histograms[FEATURES[0]])
    best_split, best_gain = None, Fraction(0)
    for feature in FEATURES:
        n_left = left_cents = 0
        for bin_ in histograms[feature][:-1]:
            n_left += bin_.examples
            left_cents += bin_.cents
            if min(n_left, n_total - n_left) >= min_examples:
                # Reduction in squared error, scaled by the node's example count.
                gain = Fraction(
                    (left_cents * n_total - total_cents * n_left) ** 2,
                    n_left * (n_total - n_left),
                )
                if gain > best_gain:
                    best_split = (feature, bin_.value)
                    best_gain = gain
    return best_split
