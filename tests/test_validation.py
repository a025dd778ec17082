"""Tests for edge cases in data cleansing and validation rules. Malformed inputs are synthetic."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from chargemart.operators.validation import (
    Field,
    Rule,
    rejected_rows,
    valid_rows,
    validate,
)
from chargemart.runtime import session_settings, create_small_df
from chargemart.schema import FIELDS, FIELD_NAMES, INSURANCE_RAW

VALID_ROW = dict(
    zip(FIELD_NAMES, ["40", "male", "25.5", "1", "no", "northeast", "1000.00"])
)

# Each case overrides one field of VALID_ROW: (field, raw text, expected value, expected reject reason).
CASES = [
    ("age", "0", 0, None),
    ("age", "120", 120, None),
    ("age", "4\r0", 40, None),
    ("age", " \n+33 \r", 33, None),
    ("age", "0" * 60 + "7", 7, None),
    ("age", "121", 121, "age out of range"),
    ("age", "300", 300, "age out of range"),
    ("age", "-2147483648", -2147483648, "age out of range"),
    ("age", "2147483648", None, "age not numeric"),
    ("age", "40.0", None, "age not numeric"),
    ("age", "\t28", None, "age not numeric"),
    ("age", "28\u2028", None, "age not numeric"),
    ("age", "４２", None, "age not numeric"),
    ("age", "   ", None, "age not numeric"),
    ("age", None, None, "age not numeric"),
    ("sex", " MALE ", "male", None),
    ("sex", "male\r", "male\r", "invalid sex"),
    ("sex", "female\u00a0", "female\u00a0", "invalid sex"),
    ("sex", "MÄNNLICH", "männlich", "invalid sex"),
    ("sex", None, None, "invalid sex"),
    ("bmi", "9.995", Decimal("10.00"), None),
    ("bmi", "80.004", Decimal("80.00"), None),
    ("bmi", "80.004" + "9" * 80, Decimal("80.00"), None),
    ("bmi", "0" * 60 + "31.", Decimal("31.00"), None),
    ("bmi", "9.994", Decimal("9.99"), "bmi out of range"),
    ("bmi", "80.005", Decimal("80.01"), "bmi out of range"),
    ("bmi", "999.995", None, "bmi not numeric"),
    ("bmi", "2e1", None, "bmi not numeric"),
    ("bmi", "２５", None, "bmi not numeric"),
    ("bmi", ".", None, "bmi not numeric"),
    ("children", "20", 20, None),
    ("children", "21", 21, "children out of range"),
    ("children", "two", None, "children not numeric"),
    ("smoker", "y", "y", "invalid smoker"),
    ("smoker", None, None, "invalid smoker"),
    ("region", "central", "central", "invalid region"),
    ("charges", "1234.565\r", Decimal("1234.57"), None),
    ("charges", "-0.004", Decimal("0.00"), None),
    ("charges", ".5", Decimal("0.50"), None),
    ("charges", "9999999999.994", Decimal("9999999999.99"), None),
    ("charges", "-0.005", Decimal("-0.01"), "charges negative"),
    ("charges", "1,000", None, "charges not numeric"),
    ("charges", "10000000000", None, "charges not numeric"),
    ("charges", "9" * 100, None, "charges not numeric"),
]


def create_staging_df(spark, row_overrides):
    rows = [
        (row_id, *(VALID_ROW | overrides).values())
        for row_id, overrides in enumerate(row_overrides)
    ]
    return create_small_df(spark, rows, INSURANCE_RAW.schema)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_and_validates_edge_cases(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = create_staging_df(
            spark, [{field: text} for field, text, _, _ in CASES]
        )
        rows = validate(raw_df, FIELDS).orderBy("row_id").collect()
    assert [
        (field, text, row[field], row.reject_reason)
        for (field, text, _, _), row in zip(CASES, rows)
    ] == CASES


def test_first_failed_rule_sets_reject_reason(spark):
    validated_df = validate(
        create_staging_df(spark, [{"age": "-1", "region": "central"}, {}]), FIELDS
    )
    assert [
        (row.row_id, row.reject_reason) for row in rejected_rows(validated_df).collect()
    ] == [(0, "age out of range")]
    assert [row.row_id for row in valid_rows(validated_df).collect()] == [1]


def test_charge_parsing_matches_python_decimal_on_random_input(spark):
    def parse_decimal(text):
        text = text.replace("\r", "").replace("\n", "").strip(" ")
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text, re.ASCII):
            return None
        value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return value if abs(value) < 10**10 else None

    rng = random.Random(1)
    raw_values = [
        "".join(rng.choices("0459" * 6 + "...+- \r\n\te", k=rng.randrange(15)))
        for _ in range(5000)
    ]
    rows = (
        validate(
            create_staging_df(spark, [{"charges": text} for text in raw_values]), FIELDS
        )
        .orderBy("row_id")
        .collect()
    )
    assert [row.charges for row in rows] == [parse_decimal(text) for text in raw_values]


def test_rule_accepts_custom_predicate(spark):
    child_smoker_rule = Rule(
        "smoker", "child smokes", lambda smoker: (smoker == "yes") & (F.col("age") < 10)
    )
    fields = [FIELDS[0], Field("smoker", F.lower, (child_smoker_rule,))]
    raw_df = create_staging_df(
        spark,
        [{"age": "4", "smoker": "YES"}, {"age": "4"}, {"age": "4", "smoker": None}],
    )
    assert [row.reject_reason for row in validate(raw_df, fields).collect()] == [
        "child smokes",
        None,
        None,
    ]
