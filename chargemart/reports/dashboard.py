"""Management dashboard metrics: overview, smoker impact, slicers, cost drivers and trend.

Each job scans the facts once. Subtotals, selections and windows then run on a few thousand pre-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargemart.functions import measures
from chargemart.functions.measures import (
    SUBTOTAL_LABEL,
    MONEY_TOTAL_TYPE,
    label_subtotals,
)
from chargemart.schema import CATEGORY_DIMENSIONS, DIM_DATE, DIM_PERSON, DIM_REGION
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import Tables, read_tables, open_working_store
from chargemart.views.star import (
    SEGMENT,
    SEGMENT_KEYS,
    aggregate_charges,
    filter_facts_by_years,
    join_facts_to_holders,
    with_segment_labels,
)

# A selection maps slicers to their accepted values. Omitted slicers are not filtered.
Selection = Mapping[str, Sequence[str | int]]

SLICERS = (*SEGMENT, "start_year")
SAVED_SELECTIONS: Mapping[str, Selection] = {
    "everything": {},
    "south_recent": {"region": ["southeast", "southwest"], "start_year": [2024, 2025]},
    "north_female": {"region": ["northeast", "northwest"], "sex": ["female"]},
    "smokers_2024": {"smoker": ["yes"], "start_year": [2024]},
}

SLICER_CUBE = TableSpec.unconstrained(
    "reports",
    "slicer_cube",
    **dict.fromkeys(SLICERS, "string"),
    facts="bigint",
    **dict.fromkeys(
        ["avg_charge", "smoker_premium", "smoker_premium_pct", "cost_ratio"], "double"
    ),
)


def _unpivot_attributes(
    df: DataFrame, attributes: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Unpivot ``attributes`` into name and string value columns, keeping all original columns."""
    string_cols = [
        F.col(attribute).cast("string").alias(attribute) for attribute in attributes
    ]
    return df.unpivot(df.columns, string_cols, name_col, value_col)


def compute_measures_by(tables: Tables, *attributes: str) -> DataFrame:
    """Compute the headline measures by any segment, policyholder or start date attributes, or overall if none."""
    charge_totals = aggregate_charges(
        tables, *[name for name in attributes if name not in SEGMENT]
    )
    return charge_totals.groupBy(*attributes).agg(*measures.headline_measures())


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the average charge and the smoker premium as an amount, percentage and ratio."""
    return compute_measures_by(read_tables(spark, data_dir))


def charge_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline measures by region, sorted by descending average charge."""
    return compute_measures_by(read_tables(spark, data_dir), "region").orderBy(
        F.desc("avg_charge"), "region"
    )


def charge_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline measures by sex, age and number of children."""
    return compute_measures_by(read_tables(spark, data_dir), "sex", "age", "children")


def smoker_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average charge for each stored smoker value, including values other than yes and no."""
    return compute_measures_by(read_tables(spark, data_dir), "smoker").select(
        "smoker", "facts", "avg_charge"
    )


def executive_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average charge and smoker premium overall and by region, sex, age and children."""
    charge_totals = aggregate_charges(
        read_tables(spark, data_dir), "age", "children"
    ).withColumn("overall", F.lit(SUBTOTAL_LABEL))
    rank_window = Window.partitionBy("breakdown").orderBy(
        F.desc("avg_charge"), "member"
    )
    return (
        _unpivot_attributes(
            charge_totals,
            ["overall", "region", "sex", "age", "children"],
            "breakdown",
            "member",
        )
        .groupBy("breakdown", "member")
        .agg(*measures.headline_measures())
        .drop("cost_ratio")
        .withColumn("cost_rank", F.row_number().over(rank_window))
    )


def smoker_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare smoker and non-smoker charges overall, by region, by sex and by both."""
    report = (
        aggregate_charges(read_tables(spark, data_dir))
        .cube("region", "sex")
        .agg(
            measures.facts("yes").alias("smoker_facts"),
            measures.facts("no").alias("non_smoker_facts"),
            measures.average_charge("yes").alias("smoker_avg"),
            measures.average_charge("no").alias("non_smoker_avg"),
            measures.smoker_premium().alias("smoker_premium"),
            measures.smoker_cost_ratio().alias("cost_ratio"),
        )
    )
    return report.withColumns(
        {name: label_subtotals(name) for name in ("region", "sex")}
    )


def slicer_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cube of the headline measures over the region, sex, smoker and year slicers."""
    with open_working_store(spark, data_dir, output).load() as load:
        cube = (
            aggregate_charges(load, "start_year")
            .cube(*SLICERS)
            .agg(*measures.headline_measures())
        )
        return load.replace(
            SLICER_CUBE,
            cube.withColumns({name: label_subtotals(name) for name in SLICERS}),
        )


def slice_measures(tables: Tables, selections: Mapping[str, Selection]) -> DataFrame:
    """Compute the headline measures for each named selection, including those that match no facts.

    A slicer set by every selection is pushed down to filter the facts or policyholders before the join.
    """

    def build_measures_struct(name: str, selection: Selection) -> Column:
        predicate = reduce(
            and_,
            (F.col(slicer).isin(*values) for slicer, values in selection.items()),
            F.lit(True),
        )
        return F.struct(
            F.lit(name).alias("selection"), *measures.headline_measures(predicate)
        )

    selection_structs = F.array(
        *[
            build_measures_struct(name, selection)
            for name, selection in selections.items()
        ]
    )
    facts, holders = None, tables[DIM_PERSON]
    for slicer in SLICERS:
        if not all(slicer in selection for selection in selections.values()):
            continue
        values = {
            value for selection in selections.values() for value in selection[slicer]
        }
        if dimension := CATEGORY_DIMENSIONS.get(slicer):
            members = tables[dimension].filter(F.col(slicer).isin(*values)).collect()
            holders = holders.filter(
                F.col(dimension.key).isin([member[dimension.key] for member in members])
            )
        else:
            facts = filter_facts_by_years(tables, values)
    charge_totals = aggregate_charges(
        tables, "start_year", facts=facts, holders=holders
    )
    return charge_totals.agg(selection_structs.alias("selections")).select(
        F.inline("selections")
    )


def sliced_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline measures for the saved selections, which allow multiple values per slicer."""
    return slice_measures(read_tables(spark, data_dir), SAVED_SELECTIONS)


def rank_cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank smoker status, sex and region by the spread between their highest and lowest average charges.

    ``variance_share`` is the fraction of the variance in charges that the factor explains on its own.
    """
    tables = read_tables(spark, data_dir)
    segment_stats = (
        join_facts_to_holders(tables)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            *measures.cell_aggregates(),
            (measures.variance("annual_charge") * F.count("*")).alias("within"),
        )
    )
    segment_mean = measures.exact_mean(F.col("total_charge"), F.col("facts")).cast(
        "double"
    )
    factor_window = Window.partitionBy("factor")
    overall_mean = measures.exact_mean(
        F.sum("total_charge").over(factor_window), F.sum("facts").over(factor_window)
    )
    level_stats = (
        _unpivot_attributes(
            with_segment_labels(segment_stats, tables), SEGMENT, "factor", "level"
        )
        .withColumn("overall", overall_mean.cast("double"))
        .groupBy("factor", "level", "overall")
        .agg(
            measures.facts().alias("facts"),
            measures.exact_mean(F.sum("total_charge"), F.sum("facts")).alias("mean"),
            F.sum(
                F.col("within")
                + F.col("facts") * (segment_mean - F.col("overall")) ** 2
            ).alias("squares"),
        )
    )
    explained_sum_of_squares = F.sum(
        F.col("facts") * (F.col("mean") - F.col("overall")) ** 2
    )
    return (
        level_stats.groupBy("factor")
        .agg(
            F.min_by("level", F.struct(-F.col("mean"), "level")).alias("costliest"),
            F.min_by("level", F.struct("mean", "level")).alias("cheapest"),
            (F.max("mean") - F.min("mean")).cast("double").alias("spread"),
            F.try_divide(explained_sum_of_squares, F.sum("squares")).alias(
                "variance_share"
            ),
        )
        .withColumn(
            "driver_rank",
            F.row_number().over(Window.orderBy(F.desc("spread"), "factor")),
        )
    )


def monthly_charge_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute charges by region for every calendar month, with year-to-date totals and year-over-year ratios."""
    tables = read_tables(spark, data_dir)
    group_cols = ["region", "start_year", "start_month"]
    calendar_month = F.struct(
        F.col("year").alias("start_year"), F.col("month").alias("start_month")
    )
    calendar_months = tables[DIM_DATE].agg(F.collect_set(calendar_month)).scalar()
    month_spine = (
        tables[DIM_REGION]
        .withColumn("months", calendar_months)
        .select("region", F.inline("months"))
    )
    ytd_window = Window.partitionBy("region", "start_year").orderBy("start_month")
    yoy_window = Window.partitionBy("region", "start_month").orderBy(
        F.col("start_year").cast("int")
    )
    prior_year_avg = F.max("avg_charge").over(yoy_window.rangeBetween(-1, -1))
    return (
        aggregate_charges(tables, "start_year", "start_month")
        .unionByName(month_spine, allowMissingColumns=True)
        # One shuffle of this small aggregate covers the groupBy and both windows.
        .repartition("region")
        .groupBy(*group_cols)
        .agg(
            measures.facts().alias("facts"),
            measures.money_sum("total_charge").alias("total_charge"),
            measures.average_charge().alias("avg_charge"),
        )
        .withColumn(
            "ytd_charge", F.sum("total_charge").over(ytd_window).cast(MONEY_TOTAL_TYPE)
        )
        .withColumn("yoy_ratio", F.try_divide("avg_charge", prior_year_avg))
    )
