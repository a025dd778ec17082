"""Star schema views for reporting at three grains: fact, policyholder and aggregate cell.

The person dimension is nearly as large as the fact table, and a group policyholder can account for a
third of all facts, so that join is either salted or pre-aggregated to handle the skew. Facts with no
matching dimension row are excluded from every view.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargemart.functions.measures import cell_aggregates, money_sum
from chargemart.operators.joins import is_broadcastable, lookup_join
from chargemart.schema import (
    START_MONTH_PARTITIONING,
    CATEGORY_DIMENSIONS,
    DIM_DATE,
    DIM_PERSON,
    FACT_CHARGE,
    MONTHLY_FACTS,
)
from chargemart.sources.store import Tables

SEGMENT = ("region", "sex", "smoker")
SEGMENT_KEYS = tuple(CATEGORY_DIMENSIONS[name].key for name in SEGMENT)
START_ATTRIBUTES = {
    "start_date": "date",
    "start_year": "year",
    "start_quarter": "quarter",
    "start_month": "month",
}


def join_facts_to_holders(tables: Tables, dated: bool = False) -> DataFrame:
    """Join facts to the person dimension and, if ``dated``, to the date dimension on the policy start date."""
    facts = tables[FACT_CHARGE]
    joined_df = lookup_join(
        facts, tables[DIM_PERSON], "person_key", spread_by="fact_id"
    )
    return _join_start_date(joined_df, tables, skew_of=facts) if dated else joined_df


def filter_facts_by_years(tables: Tables, years: Collection[int]) -> DataFrame:
    """Return facts with a start year from the earliest to the latest of ``years``, using predicate pushdown."""
    dates = tables[DIM_DATE].filter(F.col("year").isin(*years))
    min_key, max_key = dates.agg(
        F.zeroifnull(F.min("date_key")), F.coalesce(F.max("date_key"), F.lit(-1))
    ).first()
    facts = tables[FACT_CHARGE]
    if tables.stored(FACT_CHARGE).partition_by == START_MONTH_PARTITIONING:
        partition_filter = F.col("start_month").between(min_key // 100, max_key // 100)
        facts = tables[MONTHLY_FACTS].filter(partition_filter).drop("start_month")
    return facts.filter(F.col("policy_start_date_key").between(min_key, max_key))


def with_segment_labels(
    df: DataFrame, tables: Tables, how: str = "inner", spread_by: str | None = None
) -> DataFrame:
    """Add the region, sex and smoker labels by joining the three category dimensions."""
    for dimension in CATEGORY_DIMENSIONS.values():
        df = lookup_join(df, tables[dimension], dimension.key, how, spread_by=spread_by)
    return df


def build_star_view(tables: Tables, dated: bool = False) -> DataFrame:
    """Return one denormalized row per fact."""
    return with_segment_labels(
        join_facts_to_holders(tables, dated), tables, spread_by="fact_id"
    )


def aggregate_by_holder(tables: Tables) -> DataFrame:
    """Return the attributes, ``facts`` and ``total_charge`` of each person with at least one fact."""
    totals = tables[FACT_CHARGE].groupBy("person_key").agg(*cell_aggregates())
    return with_segment_labels(
        totals.join(tables[DIM_PERSON], "person_key"), tables, spread_by="person_key"
    )


def aggregate_charges(
    tables: Tables,
    *attributes: str,
    facts: DataFrame | None = None,
    holders: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``facts`` and ``total_charge`` by segment and any given policyholder or start date attributes.

    The ``facts`` and ``holders`` arguments default to the full stored tables. Facts are grouped by integer keys,
    and labels are joined only to the small aggregated result. If ``holders`` is too large to broadcast, facts
    are pre-aggregated per policyholder so that a group policyholder does not become a hot key.
    """
    facts = tables[FACT_CHARGE] if facts is None else facts
    holders = tables[DIM_PERSON] if holders is None else holders
    date_cols = [name for name in attributes if name in START_ATTRIBUTES]
    df = _join_start_date(facts, tables, skew_of=facts) if date_cols else facts
    agg_exprs = cell_aggregates()
    if is_broadcastable(holders):
        holders = F.broadcast(holders)
    else:
        df = df.groupBy("person_key", *date_cols).agg(*agg_exprs)
        agg_exprs = F.sum("facts").alias("facts"), money_sum("total_charge").alias(
            "total_charge"
        )
    return with_segment_labels(
        df.join(holders, "person_key")
        .groupBy(*SEGMENT_KEYS, *attributes)
        .agg(*agg_exprs),
        tables,
    )


def _join_start_date(df: DataFrame, tables: Tables, skew_of: DataFrame) -> DataFrame:
    start_dates = tables[DIM_DATE].select(
        F.col("date_key").alias("policy_start_date_key"),
        *[
            F.col(source_col).alias(name)
            for name, source_col in START_ATTRIBUTES.items()
        ],
    )
    return lookup_join(
        df, start_dates, "policy_start_date_key", spread_by="fact_id", skew_of=skew_of
    )
