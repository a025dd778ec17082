"""Charge and smoker status prediction for held-out policyholders.

Both models make a small, fixed number of passes over the data, regardless of its size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.models.examples import (
    ATTRIBUTES,
    holder_examples,
    is_held_out,
    policy_examples,
)
from chargemart.models.regression import main_effects
from chargemart.operators.least_squares import LinearFit, fit_least_squares
from chargemart.runtime import materialize
from chargemart.sources.store import read_tables

# Standard BMI thresholds for overweight, class I obesity and class II obesity.
BMI_THRESHOLDS = (25, 30, 35)

OUTLIER_DEVIATIONS = 3.0

# The smoker score is binned into integer grades from LOWEST_GRADE to HIGHEST_GRADE. At 0 a person's
# charge matches their prediction as a non-smoker, and at SMOKER_GRADE their prediction as a smoker.
LOWEST_GRADE = -20
SMOKER_GRADE = 20
HIGHEST_GRADE = 40
NEIGHBOUR_WEIGHTS = (0.1, 0.5, 1.0, 0.5, 0.1)


def _charge_terms(is_smoker: Column) -> dict[str, Column]:
    """Return the main effects, a quadratic age term and smoker interactions, with a knot at each BMI threshold."""
    age = F.col("age").cast("double")
    bmi = F.col("bmi").cast("double")
    smoker = is_smoker.cast("double")
    return {
        **main_effects(),
        "smoker": smoker,
        "age_squared": age * age,
        "smoker_age": smoker * age,
        **{
            f"smoker_bmi_over_{t}": smoker * F.greatest(bmi - t, F.lit(0.0))
            for t in BMI_THRESHOLDS
        },
        "obese_smoker": smoker * (bmi >= BMI_THRESHOLDS[1]).cast("double"),
    }


def fit_charge_model(
    train_df: DataFrame, clip: float | None = OUTLIER_DEVIATIONS
) -> LinearFit:
    """Regress ``mean_charge`` on the attributes. Each person has equal weight, including group holders.

    Charges are capped at ``clip`` standard deviations above the mean on a log scale, so a single
    outlier cannot distort the fit. Pass None to disable clipping.
    """
    charge = F.col("mean_charge")
    if clip is not None:
        upper_bound = train_df.agg(
            F.expm1(F.avg(F.log1p(charge)) + clip * F.stddev_pop(F.log1p(charge)))
        ).first()[0]
        charge = F.least(charge, F.lit(upper_bound))
    return fit_least_squares(train_df, _charge_terms(F.col("smoker") == "yes"), charge)


def expected_charge(model: LinearFit, is_smoker: Column) -> Column:
    return F.greatest(model.predict(_charge_terms(is_smoker)), F.lit(0.0))


def predict_annual_charge(
    spark: SparkSession, data_dir: str, clip: float | None = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Fit the charge model on policyholder attributes and predict annual charges for held-out holders' policies."""
    examples_df = materialize(policy_examples(read_tables(spark, data_dir)))
    train_df = (
        examples_df.filter(~is_held_out())
        .groupBy("person_id", *ATTRIBUTES)
        .agg(F.avg(F.col("annual_charge").cast("double")).alias("mean_charge"))
    )
    prediction = expected_charge(
        fit_charge_model(materialize(train_df), clip), F.col("smoker") == "yes"
    )
    return examples_df.filter(is_held_out()).select(
        "policy_id", "person_id", "annual_charge", prediction.alias("predicted_charge")
    )


def predict_smoker_status(
    spark: SparkSession, data_dir: str, clip: float | None = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Predict each held-out person's probability of smoking, to detect misreported smoker status.

    The charge model predicts a person's charge as a smoker and as a non-smoker. The position of the
    actual charge between the two is the smoker score, and the smoker rate among training examples
    with a similar score is the probability.
    """
    holders_df = materialize(
        holder_examples(read_tables(spark, data_dir)).drop("examples", "total_charge")
    )
    model = fit_charge_model(holders_df.filter(~is_held_out()), clip)
    smoker_charge, nonsmoker_charge = (
        expected_charge(model, F.lit(is_smoker)) for is_smoker in (True, False)
    )
    score = F.zeroifnull(
        F.try_divide(
            F.col("mean_charge") - nonsmoker_charge, smoker_charge - nonsmoker_charge
        )
    )
    grade = F.least(
        F.greatest(F.rint(score * SMOKER_GRADE), F.lit(LOWEST_GRADE)),
        F.lit(HIGHEST_GRADE),
    )
    binned_df = holders_df.withColumn("step", grade.cast("int") - LOWEST_GRADE)
    smoker_rates = _smoothed_smoker_rates(binned_df.filter(~is_held_out()))
    return binned_df.filter(is_held_out()).select(
        "person_id",
        "smoker",
        F.get(F.lit(smoker_rates), "step").alias("smoker_probability"),
    )


def _smoothed_smoker_rates(df: DataFrame) -> np.ndarray:
    """Return the smoker rate per ``step`` bin, smoothed over neighbouring bins and shrunk toward the overall rate."""
    smokers, totals = np.zeros((2, HIGHEST_GRADE - LOWEST_GRADE + 1))
    for step, n_smokers, total in (
        df.groupBy("step")
        .agg(F.count_if(F.col("smoker") == "yes"), F.count("*"))
        .collect()
    ):
        smokers[step], totals[step] = n_smokers, total
    overall_rate = smokers.sum() / totals.sum() if totals.any() else 0.5
    smokers, totals = (
        np.convolve(counts, NEIGHBOUR_WEIGHTS, "same") for counts in (smokers, totals)
    )
    return (smokers + overall_rate) / (totals + 1)
