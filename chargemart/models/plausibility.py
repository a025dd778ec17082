"""Anomaly scoring for records that pass validation but are implausible, such as a toddler with four children."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargemart.operators.joins import lookup_join
from chargemart.operators.validation import valid_rows
from chargemart.runtime import materialize, materialize_to_parquet
from chargemart.schema import FIELD_NAMES
from chargemart.sources.store import read_tables
from chargemart.views.staged import get_validated_staging

AGE_BAND = BMI_BAND = 5
CHARGE_BANDS_PER_DOUBLING = 2
OBESITY_BMI_THRESHOLD = 30

# Tail decay rate of a Laplace distribution, in powers of ten per standard deviation.
TAIL_DECADES_PER_DEVIATION = math.sqrt(2) / math.log(10)

# Maps each scored field to its band column and the columns that define its peer group.
SCORED_ATTRIBUTES = {
    "age": ("age_band", ()),
    "bmi": ("bmi_band", ("age_band",)),
    "children": ("children", ("age_band",)),
    "charges": ("charge_band", ("age_band", "smoker", "obese")),
}
CELL_COLUMNS = ("age_band", "bmi_band", "children", "smoker", "charge_band")


def score_implausible_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all valid staged records by an anomaly score over age, BMI, children and charges.

    A field scores 0 if it is typical of the record's peer group, and 3 if only one peer in a thousand
    is as extreme. ``score`` is the L2 norm of the four field scores, so one extreme outlier outweighs
    several mild ones. ``oddest_field`` names the highest-scoring field, and ``score_rank`` is one plus
    the number of records with a higher score.

    Scores depend only on a record's combination of bands (its cell), and the validation rules allow
    about a million cells. All windows run over the aggregated cells; the records are never sorted.
    """
    charge_band = F.floor(
        F.log2(F.col("charges").cast("double") + 1.005) * CHARGE_BANDS_PER_DOUBLING
    )
    records_df = materialize_to_parquet(
        valid_rows(get_validated_staging(read_tables(spark, data_dir)))
    ).withColumns(
        {
            "age_band": F.floor(F.col("age") / AGE_BAND),
            "bmi_band": F.floor(F.col("bmi").cast("double") / BMI_BAND),
            "charge_band": charge_band,
        }
    )
    scores = {field: F.col(f"{field}_score") for field in SCORED_ATTRIBUTES}
    total_score = F.round(F.sqrt(sum(score * score for score in scores.values())), 6)
    top_field = F.coalesce(
        *[
            F.when(score == F.greatest(*scores.values()), field)
            for field, score in scores.items()
        ]
    )
    score_window = Window.orderBy(F.desc("score"))
    higher_score_count = F.sum("count").over(score_window) - F.sum("count").over(
        score_window.rangeBetween(0, 0)
    )
    cells_df = (
        records_df.groupBy(*CELL_COLUMNS)
        .count()
        .withColumn("obese", F.col("bmi_band") * BMI_BAND >= OBESITY_BMI_THRESHOLD)
        .withColumns(
            {
                f"{field}_score": _tail_surprisal(*spec)
                for field, spec in SCORED_ATTRIBUTES.items()
            }
        )
        .select(
            *CELL_COLUMNS,
            "count",
            total_score.alias("score"),
            top_field.alias("oddest_field"),
        )
        .withColumn("score_rank", higher_score_count + 1)
    )
    scored_df = lookup_join(
        records_df,
        materialize(cells_df),
        CELL_COLUMNS,
        spread_by="row_id",
        measure=True,
    )
    return scored_df.select(
        "row_id", *FIELD_NAMES, "score", "oddest_field", "score_rank"
    )


def _tail_surprisal(band_col: str, peer_cols: Sequence[str]) -> Column:
    """Return -log10 of the two-sided tail probability of a cell's band within its peer group.

    Averages two estimates. The empirical tail accounts for extreme values that are common, such as
    a flat rate. The exponential tail accounts for how far a value lies beyond all the others.
    """
    band_window = Window.partitionBy(*peer_cols).orderBy(band_col)
    peer_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_peers = F.sum("count").over(peer_window)
    n_at_or_below = F.sum("count").over(band_window)
    n_at_or_above = (
        n_peers - n_at_or_below + F.sum("count").over(band_window.rangeBetween(0, 0))
    )
    empirical_surprisal = F.greatest(
        F.log10(n_peers / (2 * F.least(n_at_or_below, n_at_or_above))), F.lit(0.0)
    )

    value = F.col(band_col)
    mean, mean_square = (
        F.sum(F.col("count") * power).over(peer_window) / n_peers
        for power in (value, value * value)
    )
    # Floor the standard deviation at one band, so a value just past a band boundary is not an outlier.
    stddev = F.sqrt(F.greatest(mean_square - mean * mean, F.lit(1.0)))
    return (
        empirical_surprisal + TAIL_DECADES_PER_DEVIATION * F.abs(value - mean) / stddev
    ) / 2
