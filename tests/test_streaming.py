"""Tests for streaming jobs with restarts, late data and replayed micro-batches. All rows are synthetic."""

import uuid
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from chargemart import schema
from chargemart.runtime import session_settings, create_small_df
from chargemart.schema import (
    DIM_PERSON,
    FACT_CHARGE,
    INSURANCE_LINES,
    INSURANCE_POLICY,
    PERSON,
    POLICY_CHARGE,
)
from chargemart.sources.store import Store, open_working_store
from chargemart.streaming import deliveries, policies, warehouse
from chargemart.streaming.runner import watch_folder
from tests.support import to_sorted_tuples, write_rows, write_tables

NOW = datetime(2025, 6, 10, tzinfo=timezone.utc)
LONG_AGO = datetime(2022, 1, 1, 23, 59, 59, tzinfo=timezone.utc)
VALID_LINE = "40,Male,25.555,1,no,northeast,10\r"


class StreamHarness:
    """Writes rows to source directories and runs a streaming job until all available input is processed."""

    def __init__(self, spark, folder, crash):
        static_tables = {
            schema.HEALTH_PROFILE: [
                (person_id, 25, "yes", NOW) for person_id in (1, 3, 3, 4, 5)
            ],
            schema.DIM_SEX: [(1, "male")],
            schema.DIM_SMOKER: [(1, "no"), (2, "yes")],
            schema.DIM_REGION: [(1, "northeast"), (2, "southeast")],
            DIM_PERSON: [
                (10, 1, 30, 0, 1, 1, 1, LONG_AGO),
                (20, 2, 50, 0, 1, 2, 1, LONG_AGO),
            ],
        }
        self.spark = spark
        self.folder = folder
        self.crash = crash
        self.store = open_working_store(
            spark, write_tables(folder / "static", static_tables)
        )

    def run(self, job, rows_by_table):
        streams = []
        for table, rows in rows_by_table.items():
            write_rows(
                self.folder / table.name / f"{uuid.uuid4()}.parquet", table, rows
            )
            streams.append(
                watch_folder(self.spark, str(self.folder / table.name), table)
            )
        if self.crash:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(Store, "_publish", self.crash)
                job(*streams, self.store).awaitTermination()
            self.crash = None
        job(*streams, self.store).awaitTermination()
        return self.store.tables()


@pytest.fixture(params=["crash before publishing", "crash after publishing"])
def feed(request, spark, tmp_path, as_if_large):
    """Return a harness whose first micro-batch fails before or after publishing, forcing Spark to replay it."""
    original_publish = Store._publish

    def failing_publish(store, load):
        is_micro_batch = bool(load.changes.batches)
        if not is_micro_batch or request.param == "crash after publishing":
            original_publish(store, load)
        if is_micro_batch:
            raise OSError("power cut")

    return StreamHarness(spark, tmp_path, failing_publish)


def make_policy(
    policy_id, person_id=1, number=None, start=date(2025, 6, 10), created=NOW
):
    return policy_id, person_id, number or f"P{policy_id}", start, None, created


def test_lines_are_routed_exactly_once(feed):
    feed.run(
        deliveries.route_lines,
        {INSURANCE_LINES: [("a", 1, VALID_LINE, NOW), ("a", 2, VALID_LINE, NOW)]},
    )
    tables = feed.run(
        deliveries.route_lines,
        {INSURANCE_LINES: [("a", 3, "", NOW), ("b", 2, "40,m,x", LONG_AGO)]},
    )
    assert to_sorted_tuples(deliveries.read_routed_lines(tables)) == [
        ("a", 2, None, 40, "male", Decimal("25.56"), 1, "no", "northeast", 10),
        ("a", 3, "age", *[None] * 7),
        ("b", 2, "sex", *[None] * 7),
    ]
    rejected_df = tables[deliveries.REJECTED_LINES].select("line_text", "reject_reason")
    assert to_sorted_tuples(rejected_df) == [
        ("", "age not numeric"),
        ("40,m,x", "invalid sex"),
    ]


def test_late_lines_are_counted_by_event_date(feed):
    first_batch = [
        ("a", 2, VALID_LINE, NOW),
        ("b", 2, VALID_LINE, LONG_AGO),
        ("c", 1, "header", NOW + timedelta(9)),
    ]
    feed.run(deliveries.track_reject_rates, {INSURANCE_LINES: first_batch})
    tables = feed.run(
        deliveries.track_reject_rates, {INSURANCE_LINES: [("b", 3, "", LONG_AGO)]}
    )
    assert to_sorted_tuples(tables[deliveries.DAILY_REJECT_RATES]) == [
        (LONG_AGO.date(), 2, 1, 0.5),
        (NOW.date(), 1, 0, 0.0),
    ]


def test_upsert_people_preserves_surrogate_keys(feed):
    def make_person(person_id, age, region="southeast"):
        return person_id, age, "male", region, 0, None, NOW

    snapshot = feed.store.tables()
    feed.run(
        warehouse.upsert_people,
        {PERSON: [make_person(1, 31), make_person(2, 51), make_person(4, 44)]},
    )
    tables = feed.run(
        warehouse.upsert_people,
        {
            PERSON: [
                make_person(3, 33),
                make_person(4, 45),
                make_person(5, 55, "central"),
            ]
        },
    )
    assert to_sorted_tuples(warehouse.join_previous_person_keys(snapshot, tables)) == [
        (1, 10, 10, 31, 0, 1, 2, 2),
        (2, 20, 20, 50, 0, 1, 2, 1),
        (3, 22, None, 33, 0, 1, 2, 2),
        (4, 21, None, 45, 0, 1, 2, 2),
    ]


def test_policies_and_charges_are_buffered_until_matched(feed):
    first_batch = {
        INSURANCE_POLICY: [
            make_policy(1),
            make_policy(2, 2),
            make_policy(4, start=None),
            make_policy(5),
            make_policy(6, 99),
            make_policy(7),
        ],
        POLICY_CHARGE: [
            (1, 100, "USD"),
            (1, 100, "USD"),
            (3, -300, "usd"),
            (4, 400, "USD"),
            (8, 800, "USD"),
        ],
    }
    second_batch = {
        INSURANCE_POLICY: [make_policy(3, created=LONG_AGO)],
        POLICY_CHARGE: [
            (1, 100, "USD"),
            (2, 200, "USD"),
            (3, -300, "usd"),
            (5, None, "USD"),
            (6, 600, "USD"),
        ],
    }
    assert (
        feed.run(warehouse.pair_policies_and_charges, first_batch)[
            warehouse.ARRIVED_FACTS
        ].count()
        == 1
    )
    assert to_sorted_tuples(
        feed.run(warehouse.pair_policies_and_charges, second_batch)[
            warehouse.ARRIVED_FACTS
        ]
    ) == [
        (1, 10, 20250610, 100, "USD"),
        (2, 20, 20250610, 200, "USD"),
        (3, 10, 20250610, -300, "usd"),
    ]
    pending_df = feed.store.tables()[warehouse.PENDING_POLICIES_AND_CHARGES].select(
        "policy_id", "annual_charge"
    )
    assert to_sorted_tuples(pending_df) == [(4, 400), (5, None), (7, None), (8, 800)]


def test_policy_charge_join_works_without_adaptive_execution(spark, tmp_path):
    batch = {
        INSURANCE_POLICY: [make_policy(1), make_policy(2)],
        POLICY_CHARGE: [(1, 100, "USD")],
    }
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        tables = StreamHarness(spark, tmp_path, crash=None).run(
            warehouse.pair_policies_and_charges, batch
        )
    assert to_sorted_tuples(tables[warehouse.ARRIVED_FACTS]) == [
        (1, 10, 20250610, 100, "USD")
    ]


def test_regional_kpis_accumulate_across_batches(feed):
    def make_fact_batch(*entries):
        return {
            FACT_CHARGE: [
                (fact_id, 1, key, 20250610, charge, "USD", NOW)
                for fact_id, key, charge in entries
            ]
        }

    tables = feed.run(
        warehouse.track_regional_kpis, make_fact_batch((1, 10, 100), (2, 99, 5))
    )
    assert to_sorted_tuples(tables[warehouse.REGIONAL_KPIS]) == [
        ("northeast", 1, 100, 100.0, None, None)
    ]
    tables = feed.run(
        warehouse.track_regional_kpis, make_fact_batch((3, 10, 300), (4, 20, 500))
    )
    assert to_sorted_tuples(tables[warehouse.REGIONAL_KPIS]) == [
        ("northeast", 3, 900, 300.0, 300.0, 150.0)
    ]


def test_policy_is_counted_in_seven_sliding_windows_even_when_late(feed):
    feed.run(
        policies.track_policy_intake,
        {INSURANCE_POLICY: [make_policy(1, start=date(2025, 6, 9))]},
    )
    late_batch = [
        make_policy(2, start=None, created=LONG_AGO),
        make_policy(3, created=NOW - timedelta(seconds=1)),
    ]
    tables = feed.run(policies.track_policy_intake, {INSURANCE_POLICY: late_batch})
    assert to_sorted_tuples(tables[policies.POLICY_INTAKE]) == [
        *[(date(2021, 12, 26) + timedelta(n), 1, 0, 1) for n in range(7)],
        (date(2025, 6, 3), 1, 0, 0),
        *[(date(2025, 6, day), 2, 1, 0) for day in range(4, 10)],
        (date(2025, 6, 10), 1, 1, 0),
    ]


def test_policy_number_collisions_are_detected_across_batches(feed):
    first_batch = [
        make_policy(5, number="A"),
        make_policy(6, number="A"),
        make_policy(7, number="B"),
        make_policy(8, number="C"),
    ]
    second_batch = [
        make_policy(9, number="A", created=LONG_AGO),
        make_policy(1, number="B"),
        make_policy(2, number="c"),
    ]
    feed.run(policies.track_number_clashes, {INSURANCE_POLICY: first_batch})
    tables = feed.run(policies.track_number_clashes, {INSURANCE_POLICY: second_batch})
    assert to_sorted_tuples(tables[policies.POLICY_NUMBER_COLLISIONS]) == [
        ("A", 3, 9, NOW),
        ("B", 2, 1, NOW),
    ]


def test_lost_checkpoint_raises_instead_of_skipping_rows(spark, store, tmp_path):
    with store.load() as load:
        load.changes.batches["accepted_lines"] = 5
    write_rows(
        tmp_path / "inbox" / "a.parquet", INSURANCE_LINES, [("a", 2, VALID_LINE, NOW)]
    )
    with pytest.raises(StreamingQueryException, match="behind its table"):
        deliveries.route_lines(
            watch_folder(spark, str(tmp_path / "inbox"), INSURANCE_LINES), store
        ).awaitTermination()


def test_checkpoint_lost_after_first_batch_raises(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    write_rows(input_dir / "a.parquet", INSURANCE_LINES, [("a", 2, VALID_LINE, NOW)])
    deliveries.route_lines(
        watch_folder(spark, str(input_dir), INSURANCE_LINES), store
    ).awaitTermination()
    (tmp_path / "store" / "_streams").rename(tmp_path / "lost")
    write_rows(input_dir / "b.parquet", INSURANCE_LINES, [("b", 2, VALID_LINE, NOW)])
    with pytest.raises(StreamingQueryException, match="behind its table"):
        deliveries.route_lines(
            watch_folder(spark, str(input_dir), INSURANCE_LINES), store
        ).awaitTermination()


def test_surrogate_keys_continue_after_keys_added_by_another_load(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, crash=None)
    harness.run(
        warehouse.upsert_people, {PERSON: [(3, 33, "male", "southeast", 0, None, NOW)]}
    )
    with harness.store.load() as load:
        load.append(
            DIM_PERSON,
            create_small_df(spark, [(70, 7, 30, 0, 1, 1, 1, NOW)], DIM_PERSON.schema),
        )
    tables = harness.run(
        warehouse.upsert_people, {PERSON: [(4, 44, "male", "southeast", 0, None, NOW)]}
    )
    assert dict(
        to_sorted_tuples(tables[DIM_PERSON].select("person_id", "person_key"))
    ) == {1: 10, 2: 20, 3: 21, 7: 70, 4: 71}
    assert tables.stored(DIM_PERSON).sort_by == ["person_id"]


def test_query_stays_active_with_processing_time_trigger(spark, store, tmp_path):
    for line_no in (2, 3):
        write_rows(
            tmp_path / "inbox" / f"{line_no}.parquet",
            INSURANCE_LINES,
            [("a", line_no, VALID_LINE, NOW)],
        )
    lines_df = watch_folder(
        spark, str(tmp_path / "inbox"), INSURANCE_LINES, files_per_batch=1
    )
    query = deliveries.route_lines(lines_df, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert store.tables().manifest.batches == {"accepted_lines": 1}
    assert store.tables()[deliveries.ACCEPTED_LINES].count() == 2
