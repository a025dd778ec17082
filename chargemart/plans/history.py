"""SCD Type 2 history of person attributes, preserving the values that a Type 1 load overwrites."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.operators.dimensions import scd2_merge
from chargemart.schema import DIM_PERSON, HEALTH_PROFILE, PERSON
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import Load, open_working_store
from chargemart.views.star import with_segment_labels

TRACKED_COLUMNS = {
    "age": "tinyint",
    "children": "tinyint",
    "sex": "string",
    "smoker": "string",
    "region": "string",
}
PERSON_HISTORY = TableSpec.unconstrained(
    "mart",
    "person_history",
    person_id="bigint",
    version_no="int",
    **TRACKED_COLUMNS,
    valid_from="timestamp",
    valid_to="timestamp",
)


def keep_person_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Add an SCD Type 2 version for each new or changed person, and return the full history.

    The first run seeds the history from the person dimension; later runs merge into it. Only people with
    a health profile and all five attributes count as current. ``run_time`` defaults to the current time.
    """
    with open_working_store(spark, data_dir, output).load(run_time=run_time) as load:
        history = (
            load[PERSON_HISTORY] if PERSON_HISTORY in load else _initial_versions(load)
        )
        people = (
            load[PERSON]
            .join(load.once(HEALTH_PROFILE), "person_id")
            .select("person_id", *TRACKED_COLUMNS)
            .dropna()
        )
        versions = scd2_merge(
            history,
            people,
            on="person_id",
            attributes=list(TRACKED_COLUMNS),
            run_time=load.run_time,
        )
        return load.replace(PERSON_HISTORY, versions)


def _initial_versions(load: Load) -> DataFrame:
    people = with_segment_labels(load[DIM_PERSON], load, "left", spread_by="person_key")
    versions = people.withColumns(
        {"version_no": F.lit(1), "valid_from": F.col("created_utc")}
    )
    return PERSON_HISTORY.conform(versions, load.run_time)
