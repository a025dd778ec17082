"""Correlation and multiple regression of the annual charge against policyholder attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.functions.measures import label_subtotals, variance
from chargemart.models.examples import policy_examples
from chargemart.operators.least_squares import fit_least_squares
from chargemart.runtime import create_small_df
from chargemart.schema import REGIONS
from chargemart.sources.store import read_tables

NUMERIC_ATTRIBUTES = ("age", "bmi", "children")


def main_effects() -> dict[str, Column]:
    """Return the intercept and main-effect terms. The reference group is female non-smokers in the northeast."""
    return {
        "intercept": F.lit(1),
        **{name: F.col(name) for name in NUMERIC_ATTRIBUTES},
        "male": F.col("sex") == "male",
        "smoker": F.col("smoker") == "yes",
        **{region: F.col("region") == region for region in REGIONS.values[1:]},
    }


def fit_charge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's effect on a policy's charge using ordinary least squares.

    The coefficients are null if the design matrix is rank deficient.
    """
    model = fit_least_squares(
        policy_examples(read_tables(spark, data_dir)),
        main_effects(),
        F.col("annual_charge"),
    )
    rows = [
        (
            (term, coefficient, model.rows, model.r_squared)
            if model.unique
            else (term, None, model.rows, None)
        )
        for term, coefficient in model.coefficients.items()
    ]
    return create_small_df(
        spark,
        rows,
        "term string, coefficient double, examples bigint, r_squared double",
    )


def charge_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and slope of charges against age, BMI and children, by smoker status and overall."""
    charge = F.col("annual_charge").cast("double")
    charge_variance = variance(charge)

    def build_feature_stats(feature: str) -> Column:
        covariance = F.when(
            charge_variance > 0, F.covar_pop(feature, charge)
        ).otherwise(0.0)
        return F.struct(
            F.lit(feature).alias("feature"),
            F.count("*").alias("examples"),
            F.try_divide(covariance, F.sqrt(variance(feature) * charge_variance)).alias(
                "correlation"
            ),
            F.try_divide(covariance, variance(feature)).alias("slope"),
        )

    return (
        policy_examples(read_tables(spark, data_dir))
        .rollup(F.col("smoker").alias("cohort"))
        .agg(F.array(*map(build_feature_stats, NUMERIC_ATTRIBUTES)).alias("features"))
        .select(label_subtotals("cohort"), F.inline("features"))
    )
