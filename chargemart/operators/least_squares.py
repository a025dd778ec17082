"""Single-pass linear least squares using the normal equations.

Spark aggregates the cross products of the terms, and only that small system is solved on the driver.
Unlike an iterative solver, this reports whether the solution is unique, and the fitted model is a
plain column expression.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargemart.functions.measures import variance

# Singular values below this fraction of the largest are treated as floating-point noise.
RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A linear model fitted on ``rows`` observations. If not ``unique``, other solutions fit equally well."""

    coefficients: dict[str, float]
    rows: int
    unique: bool
    r_squared: float | None

    def predict(self, terms: Mapping[str, Column]) -> Column:
        return sum(
            terms[name].cast("double") * weight
            for name, weight in self.coefficients.items()
        )


def fit_least_squares(
    df: DataFrame, terms: Mapping[str, Column], target: Column
) -> LinearFit:
    """Fit ``target`` as a linear combination of ``terms``, which must be non-null and include any intercept."""
    columns = [*terms.values(), target]
    num_terms = len(terms)
    upper_indices = np.triu_indices(num_terms + 1)
    products_sql = ", ".join(
        f"zeroifnull(sum(x{i} * x{j}))" for i, j in zip(*upper_indices)
    )
    row_count, ss_total, product_sums = (
        df.select(
            [column.cast("double").alias(f"x{i}") for i, column in enumerate(columns)]
        )
        .agg(
            F.count("*"),
            variance(f"x{num_terms}") * F.count("*"),
            F.expr(f"array({products_sql})"),
        )
        .first()
    )
    moments = np.zeros((num_terms + 1, num_terms + 1))
    moments[upper_indices] = moments.T[upper_indices] = product_sums
    gram = moments[:num_terms, :num_terms]
    xty = moments[:num_terms, num_terms]

    # Scaling every term to unit length makes the rank test independent of the terms' units.
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    scaled_weights, _, rank, _ = np.linalg.lstsq(
        gram / np.outer(scale, scale), xty / scale, RANK_TOLERANCE
    )
    weights = scaled_weights / scale
    ss_residual = max(moments[num_terms, num_terms] - weights @ xty, 0.0)
    r_squared = float(1 - ss_residual / ss_total) if ss_total else None
    return LinearFit(
        dict(zip(terms, weights.tolist())),
        row_count,
        bool(rank == num_terms),
        r_squared,
    )
