"""Small synthetic tables of edge-case rows for the tests.

They cover negative and very large ids, key skew (one holder has a third of the policies), many duplicates,
tied and extreme charges, orphaned foreign keys, unknown categories and deliberately malformed text.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from chargemart import schema

EPOCH = datetime(2024, 12, 20, tzinfo=timezone.utc)
REGIONS = list(schema.REGIONS.values)
EDGE_CASE_TEXT = {
    "age": [
        None,
        "",
        "  ",
        "4\r0",
        "+33",
        "-0",
        "121",
        "-1",
        "40.0",
        "2147483648",
        "\t28",
        "４２",
        "7\u2028",
        "007",
    ],
    "sex": [None, " MALE ", "male\r", '"male"', "女", "m", "female\u00a0"],
    "bmi": [
        None,
        "9.995",
        "9.994",
        "80.004",
        "80.005",
        "999.995",
        "2e1",
        "31.",
        ".",
        "NaN",
        "25." + "4" * 60,
    ],
    "children": [None, "20", "21", "two", "٣", "1 \r"],
    "smoker": [None, "YES ", "y", "🚬", "no" + " " * 60],
    "region": [None, "SouthEast", "central", "NULL", "x" * 51],
    "charges": [
        None,
        "-0.004",
        "-0.005",
        ".5",
        "1234.565\r",
        "1,000",
        "9999999999.994",
        "9999999999.995",
        "$5",
    ],
}


def generate_edge_case_rows(seed: int = 7) -> dict:
    rng = random.Random(seed)
    person_ids = [-400, -5, 0, *range(1, 400, 3), 999_999, 1_000_001, 2**40, 2**40 + 1]
    raw_rows = [(row_id, *_fields(rng)) for row_id in rng.sample(range(-50, 900), 400)]
    raw_rows += [
        (2**50 + n, "40", " Male", "30.0", "1", "no", "southeast", f"2400.00{n % 3}")
        for n in range(60)
    ]
    policies = _generate_policies(rng, person_ids)
    dim_person = _generate_dim_person(rng, person_ids)
    return {
        schema.INSURANCE_LINES: _generate_lines(rng),
        schema.INSURANCE_RAW: raw_rows,
        schema.PERSON: [
            _generate_person(rng, person_id, raw_rows) for person_id in person_ids
        ],
        schema.HEALTH_PROFILE: _with_duplicates(
            rng, [_generate_profile(rng, p) for p in [*person_ids[:-3], 2**41]]
        ),
        schema.INSURANCE_POLICY: policies,
        schema.POLICY_CHARGE: _with_duplicates(
            rng,
            [
                (
                    policy_id,
                    _sample_with_edge_cases(rng, _random_charge(rng), [None]),
                    _sample_with_edge_cases(rng, "USD", ["usd", "DOLLAR", ""]),
                )
                for policy_id in [*(policy[0] for policy in policies[40:]), 2**45]
            ],
        ),
        schema.DIM_DATE: [
            _make_dim_date_row(date(2022, 12, 1) + timedelta(n))
            for n in [*range(70), *range(400, 800)]
        ],
        schema.DIM_SEX: [(7, "male"), (-2, "female"), (3, "")],
        schema.DIM_SMOKER: [(-3, "no"), (-7, "yes"), (-9, "former")],
        schema.DIM_REGION: [
            (2**33, "southeast"),
            (1, "southwest"),
            (4, "northwest"),
            (9, "unused"),
        ],
        schema.DIM_PERSON: dim_person,
        schema.FACT_CHARGE: _generate_facts(
            rng, policies, [row[0] for row in dim_person]
        ),
    }


def _sample_with_edge_cases(rng, typical_value, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else typical_value


def _random_timestamp(rng):
    return EPOCH + timedelta(
        days=rng.randrange(30), microseconds=rng.choice([0, -1, 1, 43_200_000_000])
    )


def _random_charge(rng):
    typical_cents = rng.choice(
        [240_000, rng.randrange(100_000, 4_000_000), rng.randrange(100_000, 4_000_000)]
    )
    return (
        Decimal(
            _sample_with_edge_cases(
                rng,
                typical_cents,
                [0, -1, -250_000, -250_001, 250_000, 18_000_000, 999_999_999_999],
            )
        )
        / 100
    )


def _fields(rng):
    typical_values = {
        "age": str(rng.randrange(18, 65)),
        "sex": rng.choice(["male", "female"]),
        "bmi": f"{rng.uniform(16, 45):.3f}",
        "children": str(rng.randrange(4)),
        "smoker": rng.choice(["yes", "no"]),
        "region": rng.choice(REGIONS),
        "charges": f"{rng.uniform(1000, 50000):.4f}",
    }
    return [
        _sample_with_edge_cases(rng, text, EDGE_CASE_TEXT[name])
        for name, text in typical_values.items()
    ]


def _generate_lines(rng):
    def generate_csv_lines(count):
        malformed_lines = [
            "",
            "\r",
            "40,male",
            "40;male;25;1;no;southeast;100",
            "40,male,25,1,no,southeast,1,2",
            ",,,,,,",
        ]
        return [
            _sample_with_edge_cases(
                rng, ",".join(text or "" for text in _fields(rng)), malformed_lines
            )
            for _ in range(count)
        ]

    base_lines = generate_csv_lines(60)
    files = {
        "b.csv": (0, base_lines),
        "a b.csv": (0, [line + "\r" for line in base_lines]),
        "a!.csv": (20, base_lines),
        "swapped.csv": (21, [base_lines[1], base_lines[0], *base_lines[2:]]),
        "swapped again.csv": (22, [base_lines[1], base_lines[0], *base_lines[2:]]),
        "corrected.csv": (1, [*base_lines[:-1], base_lines[-1] + "0"]),
        "Z+%41.csv": (2, generate_csv_lines(150)),
        "é.csv": (12, generate_csv_lines(5)),
        "header only.csv": (3, []),
        "_header only too.csv": (25, []),
    }
    return [
        (name, line_number, text, EPOCH + timedelta(days=day_offset))
        for name, (day_offset, lines) in files.items()
        # One file has gaps in its line numbers.
        for line_number, text in zip(
            range(1, 9999, 3 if name == "a!.csv" else 1), [f"\ufeffage,{name}", *lines]
        )
    ]


def _generate_person(rng, person_id, raw_rows):
    if person_id == 1:
        return 1, 44, "male", "southeast", 2, raw_rows[-1][0], EPOCH
    return (
        person_id,
        _sample_with_edge_cases(
            rng, rng.choice([30, 40, 41, 64, 120]), [None, -1, 127]
        ),
        _sample_with_edge_cases(
            rng,
            rng.choice(["male", "female"]),
            [None, "Male", "", "not recorded at all"],
        ),
        _sample_with_edge_cases(
            rng, rng.choice(REGIONS), [None, "southeast ", "🌍", "\uffee", "x" * 21]
        ),
        _sample_with_edge_cases(rng, rng.randrange(3), [None, 21]),
        rng.choice(
            [
                None,
                None,
                raw_rows[-2][0],
                77_777,
                *(row[0] for row in rng.sample(raw_rows, 6)),
            ]
        ),
        _random_timestamp(rng),
    )


def _generate_profile(rng, person_id):
    if person_id == 1:
        return 1, Decimal("30.00"), "yes", EPOCH
    bmi = _sample_with_edge_cases(
        rng,
        Decimal(rng.randrange(1600, 4500)) / 100,
        [None, *map(Decimal, ["9.99", "10", "80", "80.01"])],
    )
    return (
        person_id,
        bmi,
        _sample_with_edge_cases(
            rng, rng.choice(["yes", "no"]), [None, "YES", "former"]
        ),
        _random_timestamp(rng),
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, 10) + [rows[len(rows) // 2]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _generate_policies(rng, person_ids):
    return [
        (
            policy_id,
            rng.choice([1, *rng.choices([*person_ids[2:-3], 555_555], k=2)]),
            _sample_with_edge_cases(
                rng, f"P{policy_id}", ["P", "P", "p", "P ", "P" * 31]
            ),
            _sample_with_edge_cases(
                rng,
                date(2024, 12, 1)
                + timedelta(rng.choice([31, rng.randrange(-700, 120)])),
                [None],
            ),
            _sample_with_edge_cases(
                rng,
                rng.choice(schema.POLICY_STATUSES.values),
                [None, "Active", "under appraisal"],
            ),
            _random_timestamp(rng),
        )
        for policy_id in [2**44, *rng.sample(range(-20, 2000), 450)]
    ]


def _make_dim_date_row(day):
    return (
        int(f"{day:%Y%m%d}"),
        *(day, day.year, (day.month + 2) // 3, day.month, f"{day:%B}", day.day),
        *(day.isoweekday() % 7 + 1, f"{day:%A}", day.isoweekday() > 5),
    )


def _generate_dim_person(rng, person_ids):
    random_rows = [
        (
            person_key,
            person_id,
            rng.choice([30, 40]),
            rng.randrange(2),
            _sample_with_edge_cases(rng, rng.choice([7, -2]), [3, 8]),
            _sample_with_edge_cases(rng, rng.choice([-3, -7]), [-9, 0]),
            _sample_with_edge_cases(rng, rng.choice([2**33, 1, 4]), [0]),
            _random_timestamp(rng),
        )
        for person_key, person_id in zip(
            rng.sample(range(-9, 500), 111), [444_444, *rng.sample(person_ids[4:], 110)]
        )
    ]
    return [(2**35, 1, 40, 1, 7, -3, 1, EPOCH), *random_rows]


def _generate_facts(rng, policies, person_keys):
    return [
        (
            fact_id,
            _sample_with_edge_cases(rng, rng.choice(policies)[0], [31_337]),
            rng.choice([person_keys[0], *rng.choices([*person_keys, 666_666], k=2)]),
            _sample_with_edge_cases(
                rng,
                _make_dim_date_row(date(2022, 12, 1) + timedelta(rng.randrange(800)))[
                    0
                ],
                [19000101],
            ),
            _random_charge(rng),
            "USD",
            EPOCH,
        )
        for fact_id in rng.sample(range(-100, 10**6), 900)
    ]
