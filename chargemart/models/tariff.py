"""A multiplicative tariff, fitted by the method of marginal totals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.functions.measures import band_lower_bound
from chargemart.models.examples import policy_examples
from chargemart.operators.kmeans import NotConvergedError
from chargemart.runtime import create_small_df
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import open_working_store

RATING_ATTRIBUTES = ("age_from", "sex", "smoker", "region")
AGE_BAND, TOP_AGE_BAND = 10, 70
MAX_STEPS = 200

# Target and fallback relative tolerances. Rounding error can prevent reaching the first, but not the second.
BALANCE_TOLERANCE, WORST_BALANCE = 1e-13, 1e-9

RATING_FACTORS = TableSpec.unconstrained(
    "models", "rating_factors", attribute="string", level="string", factor="double"
)
CELL_SCHEMA = "age_from int, sex string, smoker string, region string, examples bigint, avg_charge double, fitted_charge double"


def balance_rating_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store one rating factor per age band, sex, smoker status and region.

    A rating cell's fitted charge is the product of its four factors, and the fitted total equals the
    actual total for every level. Spark aggregates the policies into at most 128 cells, one per
    combination of allowed values; the factors depend only on these aggregates.
    """
    with open_working_store(spark, data_dir, output).load() as load:
        age_from = F.least(
            band_lower_bound(F.col("age"), AGE_BAND), F.lit(TOP_AGE_BAND)
        )
        cells_pdf = (
            policy_examples(load)
            .withColumn("age_from", age_from)
            .groupBy(*RATING_ATTRIBUTES)
            .agg(
                F.count("*").alias("examples"),
                F.avg(F.col("annual_charge").cast("double")).alias("avg_charge"),
            )
            .toArrow()
            .to_pandas()
        )
        factors, cells_pdf["fitted_charge"] = _fit_rating_factors(cells_pdf)
        load.replace(
            RATING_FACTORS,
            create_small_df(spark, factors, RATING_FACTORS.schema).coalesce(1),
        )
    return create_small_df(spark, cells_pdf.itertuples(index=False), CELL_SCHEMA)


def _fit_rating_factors(
    pdf: pd.DataFrame,
) -> tuple[list[tuple[str, str, float]], np.ndarray]:
    """Return the rating factor for each level and the fitted charge for each cell."""
    levels = [
        (name, level) for name in RATING_ATTRIBUTES for level in sorted(set(pdf[name]))
    ]
    one_hot = (
        np.array([pdf[name] == level for name, level in levels], bool)
        .reshape(len(levels), len(pdf))
        .T
    )
    counts = pdf["examples"].to_numpy(float)
    totals = counts * pdf["avg_charge"].to_numpy(float)

    # A level with zero total charge gets factor 0. Exclude its cells, which carry no information on other levels.
    nonzero_levels = totals @ one_hot > 0
    included_cells = ~one_hot[:, ~nonzero_levels].any(axis=1)
    factors = np.zeros(len(levels))
    if nonzero_levels.any():
        design = one_hot[included_cells][:, nonzero_levels].astype(float)
        factors[nonzero_levels] = np.exp(
            _solve_log_factors(design, counts[included_cells], totals[included_cells])
        )
    fitted_charges = np.where(one_hot, factors, 1).prod(axis=1)
    return [
        (name, str(level), factor) for (name, level), factor in zip(levels, factors)
    ], fitted_charges


def _solve_log_factors(
    design: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Solve the balance equations, equivalent to a Poisson regression, using damped Newton steps."""
    log_factors = np.full(
        design.shape[1], np.log(totals.sum() / counts.sum()) / len(RATING_ATTRIBUTES)
    )
    for _ in range(MAX_STEPS):
        expected = counts * np.exp(design @ log_factors)
        if np.allclose(
            expected @ design, totals @ design, rtol=BALANCE_TOLERANCE, atol=0
        ):
            return log_factors
        weights = np.sqrt(expected)
        step = np.linalg.lstsq(
            design * weights[:, None], (totals - expected) / weights, rcond=None
        )[0]
        log_factors += step / max(1, np.abs(design @ step).max())
    if not np.allclose(
        counts * np.exp(design @ log_factors) @ design,
        totals @ design,
        rtol=WORST_BALANCE,
        atol=0,
    ):
        raise NotConvergedError(f"the tariff had not balanced after {MAX_STEPS} steps")
    return log_factors
