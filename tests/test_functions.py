from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chargemart.functions import measures
from chargemart.functions.dates import (
    MONDAY,
    day_of_week,
    utc_date,
    truncated_timestamp_lit,
)
from chargemart.functions.policies import policy_number, policy_start_date
from chargemart.runtime import create_small_df


def evaluate(spark, column_fn, dtype, values):
    df = create_small_df(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_policy_numbers_are_zero_padded_without_truncation(spark):
    policy_numbers = evaluate(
        spark, policy_number, "bigint", [1, 999_999, 1_000_001, -5, -(2**63)]
    )
    assert policy_numbers == [
        "POL-000001",
        "POL-999999",
        "POL-1000001",
        "POL--000005",
        f"POL-{-(2**63)}",
    ]


def test_policy_start_dates_wrap_every_365_days(spark):
    start_dates = evaluate(
        spark, policy_start_date, "bigint", [364, 365, -1, 365 * 2**40 + 1]
    )
    assert start_dates == [
        date(2024, 12, 30),
        date(2024, 1, 1),
        date(2023, 12, 31),
        date(2024, 1, 2),
    ]


def test_day_of_week_supports_custom_week_start(spark):
    sunday_and_monday = [date(2024, 1, 7), date(2024, 1, 8)]
    assert evaluate(spark, day_of_week, "date", sunday_and_monday) == [1, 2]
    assert evaluate(
        spark, lambda date_col: day_of_week(date_col, MONDAY), "date", sunday_and_monday
    ) == [7, 1]


def test_utc_date_rolls_over_at_utc_midnight(spark):
    midnights = [datetime(year, 1, 1, tzinfo=timezone.utc) for year in (1970, 2025)]
    timestamps = [
        midnight - timedelta(microseconds=n) for midnight in midnights for n in (0, 1)
    ]
    assert evaluate(spark, utc_date, "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]


def test_timestamp_literal_requires_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        truncated_timestamp_lit(datetime(2025, 1, 1))


def test_band_lower_bound_rounds_toward_negative_infinity(spark):
    charges = map(
        Decimal, ["-2500.01", "-2500", "-0.01", "0", "2499.99", "2500", "9999999999.99"]
    )
    lower_bounds = evaluate(
        spark,
        lambda charge: measures.band_lower_bound(charge, 2500),
        "decimal(12,2)",
        charges,
    )
    assert lower_bounds == [-5000, -2500, -2500, 0, 0, 2500, 9_999_997_500]


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        (
            [("yes", 1, 30), ("no", 1, 4), ("no", 3, 36), ("former", 5, 130)],
            (10, 20.0, 20.0, 200.0, 3.0),
        ),
        ([("yes", 2, 30)], (2, 15.0, None, None, None)),
        ([("yes", 1, 30), ("no", 1, 0)], (2, 15.0, 30.0, None, None)),
        ([], (0, None, None, None, None)),
    ],
)
def test_headline_measures_are_weighted_by_fact_count(spark, cells, expected):
    df = create_small_df(
        spark, cells, "smoker string, facts bigint, total_charge decimal(22,2)"
    )
    assert tuple(df.agg(*measures.headline_measures()).first()) == expected
