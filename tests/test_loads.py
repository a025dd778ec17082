"""Tests for load behavior across repeated runs and failures. All person records are synthetic."""

from datetime import date, datetime, timezone
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from chargemart.definitions import read_sql_definition
from chargemart.jobs import JOBS
from chargemart.operators.dimensions import ConflictingSourceError, scd1_merge
from chargemart.operators.integrity import (
    EmptyInputError,
    IntegrityError,
    enforce_constraints,
)
from chargemart.plans import increment, maintenance, warehouse
from chargemart.plans.end_to_end import build_from_files, load_delivery
from chargemart.plans.history import keep_person_history
from chargemart.plans.increment import run_increment
from chargemart.plans.staging import stage_files
from chargemart.plans.warehouse import LoadCancelledError, run_mart
from chargemart.reports.dashboard import slice_measures
from chargemart.runtime import create_small_df
from chargemart.schema import (
    CORE_TABLES,
    DIM_DATE,
    DIM_PERSON,
    DIM_REGION,
    FACT_CHARGE,
    HEALTH_PROFILE,
    INSURANCE_LINES,
    INSURANCE_POLICY,
    INSURANCE_RAW,
    INSURANCE_REJECTS,
    PERSON,
    POLICY_CHARGE,
    WAREHOUSE_TABLES,
)
from chargemart.sources.store import read_tables, open_working_store
from tests.odd_tables import generate_edge_case_rows
from tests.support import run_sql, to_sorted_tuples, write_tables

FIRST_RUN = datetime(2025, 1, 1, 2, tzinfo=timezone.utc)
SECOND_RUN = datetime(2025, 2, 1, 2, tzinfo=timezone.utc)
DECEMBER = date(2024, 12, 30)
JANUARY = date(2025, 1, 2)

FIRST_PEOPLE = [
    (1, 30, "female", "no", "northwest", DECEMBER),
    (2, 45, "male", "yes", "southeast", DECEMBER),
    (3, 52, "female", "no", "southeast", DECEMBER),
]
SECOND_PEOPLE = [
    FIRST_PEOPLE[0],
    (2, 46, "male", "no", "southeast", DECEMBER),
    (4, 23, "male", "yes", "northeast", JANUARY),
]


def write_core_tables(store, people):
    """Overwrite the normalized core tables with one insured person per entry in `people`."""
    rows_by_table = {
        PERSON: [
            (n, age, sex, region, 0, None, FIRST_RUN)
            for n, age, sex, _, region, _ in people
        ],
        HEALTH_PROFILE: [
            (n, 25, smoker, FIRST_RUN) for n, _, _, smoker, _, _ in people
        ],
        INSURANCE_POLICY: [
            (n, n, f"P{n}", start_date, "active", FIRST_RUN)
            for n, *_, start_date in people
        ],
        POLICY_CHARGE: [(n, 100 * n, "USD") for n, *_ in people],
    }
    with store.load() as load:
        for table in CORE_TABLES:
            load.replace(
                table, create_small_df(store.spark, rows_by_table[table], table.schema)
            )


def collect_tables(tables, specs):
    return {table.name: to_sorted_tuples(tables[table]) for table in specs}


def test_second_load_upserts_dimensions_and_replaces_facts(store):
    write_core_tables(store, FIRST_PEOPLE)
    run_mart(store, run_time=FIRST_RUN)
    assert store.tables()[DIM_DATE].count() == 15

    write_core_tables(store, SECOND_PEOPLE)
    assert run_mart(store, run_time=SECOND_RUN).counts == {
        "dim_person_rows": 4,
        "fact_rows": 3,
    }
    tables = store.tables()
    assert tables[DIM_DATE].count() == 18
    assert to_sorted_tuples(tables[DIM_REGION]) == [
        (1, "northwest"),
        (2, "southeast"),
        (3, "northeast"),
    ]
    assert to_sorted_tuples(
        tables[DIM_PERSON].select(
            "person_key", "person_id", "age", "smoker_key", "created_utc"
        )
    ) == [
        (1, 1, 30, 1, FIRST_RUN),
        (2, 2, 46, 1, FIRST_RUN),
        (3, 3, 52, 1, FIRST_RUN),
        (4, 4, 23, 2, SECOND_RUN),
    ]
    assert to_sorted_tuples(tables[FACT_CHARGE].select("person_key", "load_utc")) == [
        (n, SECOND_RUN) for n in (1, 2, 4)
    ]
    measures_df = slice_measures(
        tables, {"2025": {"start_year": [2025]}, "none": {"region": []}}
    )
    assert to_sorted_tuples(measures_df.select("selection", "facts", "avg_charge")) == [
        ("2025", 1, 400.0),
        ("none", 0, None),
    ]

    run_mart(store)
    assert collect_tables(store.tables(), WAREHOUSE_TABLES[:-1]) == collect_tables(
        tables, WAREHOUSE_TABLES[:-1]
    )


def test_restart_reuses_dimensions_from_cancelled_load(store, monkeypatch):
    write_core_tables(store, FIRST_PEOPLE)
    with pytest.raises(LoadCancelledError):
        run_mart(
            store,
            load_id="2025-01-01T02:00",
            run_time=FIRST_RUN,
            should_stop=lambda: True,
        )
    assert not any(table in store.tables() for table in WAREHOUSE_TABLES)

    monkeypatch.delattr(warehouse, "write_people")
    assert (
        run_mart(store, load_id="2025-01-01T02:00", run_time=SECOND_RUN).counts[
            "fact_rows"
        ]
        == 3
    )
    assert to_sorted_tuples(
        store.tables()[DIM_PERSON].select("created_utc").distinct()
    ) == [(FIRST_RUN,)]


def test_checkpoint_is_ignored_when_input_changes(store):
    write_core_tables(store, FIRST_PEOPLE)
    with pytest.raises(LoadCancelledError):
        run_mart(store, load_id="2025-01-01T02:00", should_stop=lambda: True)
    write_core_tables(store, SECOND_PEOPLE)
    run_mart(store, load_id="2025-01-01T02:00")
    assert to_sorted_tuples(store.tables()[DIM_PERSON].select("person_id")) == [
        (1,),
        (2,),
        (4,),
    ]


def test_reset_does_not_resume_cancelled_refresh(store):
    write_core_tables(store, FIRST_PEOPLE)
    run_mart(store)
    write_core_tables(store, SECOND_PEOPLE)
    with pytest.raises(LoadCancelledError):
        run_mart(store, load_id="monday", should_stop=lambda: True)
    assert run_mart(store, load_id="monday", reset=True).counts == {
        "dim_person_rows": 3,
        "fact_rows": 3,
    }


def test_load_without_start_dates_writes_nothing(store, tmp_path):
    write_core_tables(store, [(1, 30, "female", "no", "northwest", None)])
    with pytest.raises(EmptyInputError):
        run_mart(store)
    assert not (tmp_path / "store" / "mart").exists()


def test_load_violating_fact_grain_is_not_published(store):
    write_core_tables(store, [FIRST_PEOPLE[0], FIRST_PEOPLE[0]])
    with pytest.raises(IntegrityError, match="fact_insurance_charge.policy_id unique"):
        run_mart(store)
    assert FACT_CHARGE not in store.tables()


def merge(spark, source):
    target = create_small_df(
        spark,
        [(10, 1, "a", FIRST_RUN)],
        "key bigint, id bigint, label string, created timestamp",
    )
    source = create_small_df(spark, source, "id bigint, label string")
    return scd1_merge(
        target,
        source,
        on="id",
        key="key",
        attributes=["label"],
        created="created",
        run_time=SECOND_RUN,
    )


def test_merge_overwrites_with_null_and_deduplicates_source(spark):
    assert to_sorted_tuples(
        merge(spark, [(1, None), (1, None), (5, "b"), (5, "b"), (-2, "c")])
    ) == [
        (10, 1, None, FIRST_RUN, "updated"),
        (11, -2, "c", SECOND_RUN, "inserted"),
        (12, 5, "b", SECOND_RUN, "inserted"),
    ]


@pytest.mark.parametrize("other", ["b", None])
def test_merge_rejects_conflicting_source_rows(spark, other):
    with pytest.raises(ConflictingSourceError, match="first 2"):
        merge(spark, [(1, "a"), (2, "a"), (2, other)])


@pytest.fixture
def delivery(tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "b.csv").write_text(
        "header\n" + "50,female,30,0,yes,southeast,300\n" * 11
    )
    (folder / "a.csv").write_text(
        "header\r\n20,MALE,22,1,no,northwest,100.005\r\n20,male,5,1,no,northwest,1\r\n"
    )
    return str(folder)


def test_staging_reports_row_count_and_preview(store, delivery):
    stage_files(store, delivery)
    report = stage_files(store, delivery)
    assert report.counts == {"rows_loaded": 13}
    preview_rows = report.previews["first_staged_rows"]
    assert [(row.row_id, row.age) for row in preview_rows] == list(
        enumerate(["20"] * 2 + ["50"] * 8, start=1)
    )


def test_end_to_end_build_produces_same_tables_after_restart(store, delivery, request):
    report = build_from_files(store, delivery, run_time=FIRST_RUN)
    loaded_counts = dict.fromkeys(
        [
            "oltp_persons",
            "oltp_policies",
            "oltp_charges",
            "dim_person_rows",
            "fact_rows",
        ],
        12,
    )
    assert report.counts == {"rows_loaded": 13, "rejected_rows": 1, **loaded_counts}
    assert [row.row_id for row in report.previews["first_staged_rows"]] == list(
        range(1, 11)
    )
    assert [
        (row.row_id, row.rejected_at.astimezone())
        for row in report.previews["last_rejects"]
    ] == [(2, FIRST_RUN)]
    assert [tuple(row) for row in report.previews["costliest_segments"]] == [
        ("southeast", "female", "yes", 300, 1),
        ("northwest", "male", "no", Decimal("100.01"), 2),
    ]
    all_tables = [INSURANCE_RAW, INSURANCE_REJECTS, *CORE_TABLES, *WAREHOUSE_TABLES]
    baseline = collect_tables(store.tables(), all_tables)
    assert baseline["insurance_rejects"] == [(1, 2, "bmi out of range", FIRST_RUN)]

    # Rerun with a failure after the dimensions are written, then restart with different physical plans.
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(warehouse, "write_facts", Mock(side_effect=OSError("power cut")))
        build_from_files(store, delivery, run_time=FIRST_RUN)
    request.getfixturevalue("as_if_large")
    build_from_files(store, delivery, run_time=FIRST_RUN)
    assert collect_tables(store.tables(), all_tables) == baseline


def test_row_counts_and_charge_totals_reconcile_across_layers(
    spark, tmp_path, as_if_large
):
    data_dir = write_tables(tmp_path, generate_edge_case_rows(seed=11))
    quality_report_pdf = run_sql(
        data_dir, read_sql_definition("delivery_quality_report")
    ).to_pandas()
    store = open_working_store(spark, data_dir)
    load_delivery(
        store, store.tables()[INSURANCE_LINES], reset=True, run_time=FIRST_RUN
    )

    tables = store.tables()
    staged_count, rejected_count = (
        tables[table].count() for table in (INSURANCE_RAW, INSURANCE_REJECTS)
    )
    assert (staged_count, rejected_count) == (
        quality_report_pdf.data_lines.sum(),
        quality_report_pdf.rejected_lines.sum(),
    )
    assert {
        tables[table].count() for table in (*CORE_TABLES, DIM_PERSON, FACT_CHARGE)
    } == {staged_count - rejected_count}
    assert (
        tables[FACT_CHARGE].agg(F.sum("annual_charge")).first()[0]
        == quality_report_pdf.accepted_charges.sum()
    )


def test_delivery_without_valid_lines_leaves_warehouse_unchanged(
    spark, odd_dir, tmp_path
):
    (tmp_path / "a.csv").write_text("header\nnonsense\n")
    store = open_working_store(spark, odd_dir)
    with pytest.raises(EmptyInputError):
        build_from_files(store, str(tmp_path))
    assert store.tables()[INSURANCE_REJECTS].count() == 1
    assert collect_tables(store.tables(), WAREHOUSE_TABLES) == collect_tables(
        read_tables(spark, odd_dir), WAREHOUSE_TABLES
    )


@pytest.mark.parametrize(
    ("name", "targets"),
    [
        ("append_new_people", [PERSON, HEALTH_PROFILE]),
        ("issue_missing_policies", [INSURANCE_POLICY]),
        ("backfill_policy_charges", [POLICY_CHARGE]),
    ],
)
def test_appends_preserve_existing_rows_and_are_idempotent(
    spark, odd_dir, tmp_path, name, targets
):
    appended_count = JOBS[name](spark, odd_dir, str(tmp_path)).count()
    assert JOBS[name](spark, odd_dir, str(tmp_path)).count() == 0
    before = read_tables(spark, odd_dir)
    after = read_tables(spark, str(tmp_path))
    for table in targets:
        assert before[table].exceptAll(after[table]).isEmpty()
        assert (
            after[table].exceptAll(before[table]).dropna().count() == appended_count > 0
        )


@pytest.mark.parametrize(
    ("name", "change"),
    [
        ("extend_calendar", "is_new"),
        ("extend_category_dimensions", "is_new"),
        ("merge_person_dimension", "merge_action IN ('inserted', 'updated')"),
    ],
)
def test_dimension_loads_are_idempotent(spark, odd_dir, tmp_path, name, change):
    first_run_df, second_run_df = (
        JOBS[name](spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert (
        first_run_df.filter(change).count() > 0 == second_run_df.filter(change).count()
    )
    assert to_sorted_tuples(
        first_run_df.drop("is_new", "merge_action")
    ) == to_sorted_tuples(second_run_df.drop("is_new", "merge_action"))


@pytest.mark.parametrize(
    ("name", "table", "stamp"),
    [
        ("write_reject_log", INSURANCE_REJECTS, "rejected_at"),
        ("reload_charge_facts", FACT_CHARGE, "load_utc"),
    ],
)
def test_reloads_overwrite_table_and_set_load_timestamp(
    spark, odd_dir, tmp_path, as_if_large, name, table, stamp
):
    row_count = JOBS[name](spark, odd_dir, str(tmp_path)).count()
    start_time = datetime.now(timezone.utc).replace(microsecond=0)
    JOBS[name](spark, odd_dir, str(tmp_path))
    stored_df = read_tables(spark, str(tmp_path))[table]
    assert to_sorted_tuples(stored_df.select(table.key)) == [
        (n,) for n in range(1, row_count + 1)
    ]
    [(run_time,)] = to_sorted_tuples(stored_df.select(stamp).distinct())
    assert (
        start_time <= run_time <= datetime.now(timezone.utc)
        and run_time.microsecond == 0
    )


def test_deleting_lapsed_people_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df, second_run_df = (
        maintenance.cascade_delete_people(spark, odd_dir, str(tmp_path))
        for _ in range(2)
    )
    assert to_sorted_tuples(first_run_df) == to_sorted_tuples(second_run_df)


def test_checked_core_publishes_valid_rows_and_quarantines_the_rest(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        maintenance.publish_checked_core(spark, odd_dir, str(tmp_path))
    source = read_tables(spark, odd_dir)
    published = read_tables(spark, str(tmp_path))
    enforce_constraints(published.frames(CORE_TABLES))
    for table, quarantine in maintenance.QUARANTINE_TABLES.items():
        assert published[quarantine].filter(F.col("reason").isNull()).isEmpty()
        assert to_sorted_tuples(
            published[table].union(published[quarantine].drop("reason"))
        ) == to_sorted_tuples(source[table].distinct())


@pytest.mark.parametrize("second_place", ["monday", "tuesday"])
def test_new_export_supersedes_working_copies(spark, tmp_path, second_place):
    output_dir = str(tmp_path / "output")
    maintenance.publish_checked_core(
        spark,
        write_tables(tmp_path / "monday", generate_edge_case_rows(seed=1)),
        output_dir,
    )
    new_export_dir = write_tables(
        tmp_path / second_place, generate_edge_case_rows(seed=2)
    )
    assert collect_tables(
        open_working_store(spark, new_export_dir, output_dir).tables(), CORE_TABLES
    ) == collect_tables(read_tables(spark, new_export_dir), CORE_TABLES)
    quarantined_df = maintenance.publish_checked_core(spark, new_export_dir, output_dir)
    assert to_sorted_tuples(quarantined_df) == to_sorted_tuples(
        run_sql(new_export_dir, read_sql_definition("publish_checked_core"))
    )


def test_merge_defaults_created_timestamp_to_current_time(spark, odd_dir):
    start_time = datetime.now(timezone.utc).replace(microsecond=0)
    inserted_df = JOBS["merge_person_dimension"](spark, odd_dir).filter(
        "merge_action = 'inserted'"
    )
    [(created_utc,)] = to_sorted_tuples(inserted_df.select("created_utc").distinct())
    assert start_time <= created_utc <= datetime.now(timezone.utc)


def test_refresh_assigns_contiguous_fact_ids(spark, odd_dir, as_if_large):
    fact_ids = to_sorted_tuples(
        JOBS["load_warehouse"](spark, odd_dir).select("fact_id")
    )
    assert fact_ids and fact_ids == [(n,) for n in range(1, len(fact_ids) + 1)]


def test_incremental_load_appends_once_and_reports_policy_number_collisions(
    store, delivery, monkeypatch
):
    write_core_tables(store, FIRST_PEOPLE)
    run_mart(store, run_time=FIRST_RUN)
    stage_files(store, delivery)
    with store.load() as load:
        orphan_rows = [(9, 20, "POL-000022", None, None, FIRST_RUN)]
        load.append(
            INSURANCE_POLICY,
            create_small_df(store.spark, orphan_rows, INSURANCE_POLICY.schema),
        )
    before = store.tables()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(
            increment, "enforce_constraints", Mock(side_effect=OSError("power cut"))
        )
        run_increment(store)

    report, records_df = run_increment(store, SECOND_RUN)
    assert set(report.counts.values()) == {12} and list(
        map(len, report.previews.values())
    ) == [10, 1]
    assert to_sorted_tuples(records_df.filter("number_clash").select("person_id")) == [
        (22,)
    ]
    assert set(run_increment(store)[0].counts.values()) == {0}

    after = store.tables()
    enforce_constraints(after.frames(WAREHOUSE_TABLES))
    assert to_sorted_tuples(after[maintenance.REISSUED_POLICY_NUMBERS]) == [
        (11, "POL-000022")
    ]
    for table in (*CORE_TABLES, DIM_PERSON, FACT_CHARGE):
        rows_before = set(to_sorted_tuples(before[table]))
        rows_after = to_sorted_tuples(after[table])
        assert (
            rows_before <= set(rows_after) and len(rows_after) == len(rows_before) + 12
        )
    first_new_fact_df = after[FACT_CHARGE].filter("fact_id = 4")
    assert to_sorted_tuples(first_new_fact_df) == [
        (4, 10, 4, 20240122, Decimal("100.01"), "USD", SECOND_RUN)
    ]

    write_core_tables(store, SECOND_PEOPLE)
    with pytest.raises(IntegrityError, match="no longer a person"):
        run_increment(store)


def test_scd2_history_adds_versions_without_modifying_expired_rows(spark, store):
    third_run = datetime(2025, 3, 1, tzinfo=timezone.utc)
    write_core_tables(store, FIRST_PEOPLE)
    run_mart(store, run_time=FIRST_RUN)
    for people, run_time in [
        (SECOND_PEOPLE, SECOND_RUN),
        (FIRST_PEOPLE, third_run),
        (FIRST_PEOPLE, None),
    ]:
        write_core_tables(store, people)
        history_df = keep_person_history(
            spark, store.location, store.location, run_time
        )
    assert to_sorted_tuples(
        history_df.select("person_id", "version_no", "age", "valid_from", "valid_to")
    ) == [
        (1, 1, 30, FIRST_RUN, None),
        (2, 1, 45, FIRST_RUN, SECOND_RUN),
        (2, 2, 46, SECOND_RUN, third_run),
        (2, 3, 45, third_run, None),
        (3, 1, 52, FIRST_RUN, None),
        (4, 1, 23, SECOND_RUN, None),
    ]
