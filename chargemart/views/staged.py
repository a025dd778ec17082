"""Views that parse and validate raw staging data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargemart.operators.validation import validate
from chargemart.schema import CSV_LAYOUT, FIELD_NAMES, FIELDS, INSURANCE_RAW
from chargemart.sources.delimited import split_fields
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import Tables

VALIDATED = TableSpec.unconstrained(
    "staging",
    "insurance_validated",
    row_id="bigint",
    age_i="int",
    sex_txt="string",
    bmi_d="decimal(5,2)",
    children_i="int",
    smoker_txt="string",
    region_txt="string",
    charges_d="decimal(12,2)",
    reject_reason="string",
)


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header rows from the landed lines."""
    return lines.filter(CSV_LAYOUT.is_data(F.col("line_no")))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate landed lines, adding typed fields and ``reject_reason``."""
    return validate(split_fields(lines, CSV_LAYOUT), FIELDS)


def get_validated_staging(
    tables: Tables, prepare: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return staging rows with typed fields and ``reject_reason``, reusing the stored result if it is up to date.

    ``prepare`` filters or partitions the rows by ``row_id`` before any text is parsed.
    """
    if tables.is_current(VALIDATED, INSURANCE_RAW):
        return prepare(tables[VALIDATED].toDF("row_id", *FIELD_NAMES, "reject_reason"))
    return validate(prepare(tables[INSURANCE_RAW]), FIELDS)
