"""Load the five dimensions from the normalized tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.operators.dimensions import (
    add_missing_days,
    date_bounds,
    date_spine,
    distinct_values,
    extend_dimension,
    scd1_merge,
)
from chargemart.operators.integrity import require_non_empty
from chargemart.operators.joins import lookup_join
from chargemart.runtime import run_concurrently, materialize_to_parquet
from chargemart.schema import (
    CATEGORY_DIMENSIONS,
    DIM_DATE,
    DIM_PERSON,
    HEALTH_PROFILE,
    INSURANCE_POLICY,
    PERSON,
)
from chargemart.sources.store import Load, Tables, open_working_store

PERSON_ATTRIBUTES = ("age", "children", "sex_key", "smoker_key", "region_key")

# Stored dimensions also record the action that the last load applied to each row.
MERGED_PERSON = DIM_PERSON.extended(merge_action="string")


def policy_date_spine(tables: Tables) -> DataFrame:
    """Build a date spine from a week before the earliest policy start to a week after the latest.

    Raises ``EmptyInputError`` if no policy has a start date, since such a load would delete all facts.
    """
    bounds_df = date_bounds(tables[INSURANCE_POLICY], "policy_start_dt").dropna()
    start_date, end_date = require_non_empty(
        bounds_df, "no policy has a start date, so there is nothing to load"
    )
    return date_spine(tables.spark, start_date, end_date)


def write_calendar(load: Load, days: DataFrame) -> DataFrame:
    """Write the date dimension, adding any missing dates from ``days``."""
    return load.replace(
        DIM_DATE.extended(is_new="boolean"), add_missing_days(load[DIM_DATE], days)
    )


def write_categories(
    load: Load, people: DataFrame, profiles: DataFrame
) -> list[DataFrame]:
    """Write the three category dimensions, adding new values from ``people`` and ``profiles``."""
    values_df = materialize_to_parquet(
        distinct_values(people.select("region", "sex"), profiles.select("smoker"))
    )

    def write_dimension(name: str) -> DataFrame:
        dimension = CATEGORY_DIMENSIONS[name]
        members_df = extend_dimension(load[dimension], values_df, name, dimension.key)
        return load.replace(dimension.extended(is_new="boolean"), members_df)

    return run_concurrently(
        load.spark, [partial(write_dimension, name) for name in CATEGORY_DIMENSIONS]
    )


def build_person_source(
    people: DataFrame, profiles: DataFrame, tables: Tables
) -> DataFrame:
    """Return people with complete dimension attributes, with categories resolved to surrogate keys."""

    def add_dimension_keys(df: DataFrame, *categories: str) -> DataFrame:
        for name in categories:
            df = lookup_join(
                df, tables[CATEGORY_DIMENSIONS[name]], name, spread_by="person_id"
            )
        return df

    demographics_df = add_dimension_keys(
        people.dropna(subset=["age", "children"]), "region", "sex"
    )
    smoker_status_df = add_dimension_keys(profiles, "smoker").dropDuplicates(
        ["person_id"]
    )
    return demographics_df.join(smoker_status_df, "person_id").select(
        "person_id", *PERSON_ATTRIBUTES
    )


def merge_people(
    dim_df: DataFrame,
    source_df: DataFrame,
    run_time: datetime,
    start: int | None = None,
) -> DataFrame:
    """Return the dimension after an SCD Type 1 merge of ``source_df``, with each row's ``merge_action``."""
    return scd1_merge(
        dim_df,
        source_df,
        on="person_id",
        key="person_key",
        attributes=PERSON_ATTRIBUTES,
        created="created_utc",
        run_time=run_time,
        start=start,
    )


def write_people(load: Load, renumbered: bool = False) -> DataFrame:
    """Merge all current people into the person dimension and write it.

    On an initial load, ids just ``renumbered`` from 1 are reused as surrogate keys, skipping the merge and sort.
    """
    source_df = build_person_source(load[PERSON], load[HEALTH_PROFILE], load)
    if renumbered and not load.stored(DIM_PERSON).folders:
        initial_load_cols = {
            "person_key": F.col("person_id"),
            "merge_action": F.lit("inserted"),
        }
        return load.replace(MERGED_PERSON, source_df.withColumns(initial_load_cols))
    return load.replace(
        MERGED_PERSON, merge_people(load[DIM_PERSON], source_df, load.run_time)
    )


def extend_calendar(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extend the date dimension to cover the padded range of policy start dates."""
    with open_working_store(spark, data_dir, output).load() as load:
        return write_calendar(load, policy_date_spine(load))


def extend_category_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add new region, sex and smoker values to their dimensions, without normalizing them."""
    with open_working_store(spark, data_dir, output).load() as load:
        dim_dfs = write_categories(load, load[PERSON], load[HEALTH_PROFILE])
    member_dfs = [
        df.select(
            F.lit(name).alias("dimension_name"),
            F.col(name).alias("member"),
            F.col(dimension.key).alias("member_key"),
            "is_new",
        )
        for (name, dimension), df in zip(CATEGORY_DIMENSIONS.items(), dim_dfs)
    ]
    return reduce(DataFrame.union, member_dfs)


def merge_person_dimension(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert current people into the person dimension, using the existing category dimensions.

    Inserted rows are timestamped with ``run_time``, which defaults to the current time. Pass the
    scheduled run time to make reruns deterministic.
    """
    with open_working_store(spark, data_dir, output).load(run_time=run_time) as load:
        merged_df = write_people(load)
    return merged_df.select(
        "person_id", "person_key", *PERSON_ATTRIBUTES, "created_utc", "merge_action"
    )
