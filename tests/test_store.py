import json
from datetime import datetime, timezone
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chargemart.runtime import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    session_settings,
    ensure_shared_folder,
)
from chargemart.schema import DIM_SEX, PERSON, POLICY_CHARGE
from chargemart.sources.files import Folder
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import (
    ConcurrentLoadError,
    Store,
    read_tables,
    open_working_store,
)
from tests.support import read_file_contents, get_scanned_files, to_sorted_tuples

LEFT = TableSpec.unconstrained("test", "left", id="bigint")
RIGHT = TableSpec.unconstrained("test", "right", id="bigint")


def publish(store, table, size):
    with store.load() as load:
        load.replace(table, store.spark.range(size, numPartitions=1))


def test_replacing_table_from_itself_preserves_reader_snapshots(store):
    publish(store, LEFT, 2)
    snapshot = store.tables()
    with store.load() as load:
        load.replace(LEFT, load[LEFT].withColumn("id", F.col("id") + 10))
        assert to_sorted_tuples(store.tables()[LEFT]) == [(0,), (1,)]
    assert to_sorted_tuples(store.tables()[LEFT]) == [(10,), (11,)]
    assert to_sorted_tuples(snapshot[LEFT]) == [(0,), (1,)]


def test_failed_load_publishes_no_tables(spark, store):
    publish(store, LEFT, 2)
    with pytest.raises(PySparkException), store.load() as load:
        load.replace(LEFT, spark.range(5))
        load.replace(RIGHT, spark.range(5).select(F.raise_error("broken").alias("id")))
    assert store.tables()[LEFT].count() == 2
    assert RIGHT not in store.tables()


def test_upsert_rewrites_only_affected_files(spark, tmp_path):
    store = Store(spark, str(tmp_path / "50% a+b"))
    table = LEFT.extended(label="string")
    with store.load() as load:
        old_files = get_scanned_files(
            load.replace(
                table, spark.range(9, numPartitions=3).withColumn("label", F.lit("old"))
            )
        )
    for id_range, label in [
        ((8, 11), "first"),
        ((10, 12), "second"),
        ((20, 21), "third"),
    ]:
        with store.load() as load:
            load.upsert(
                table, spark.range(*id_range).withColumn("label", F.lit(label)), "id"
            )
    stored_df = store.tables()[table]
    upserted_rows = [
        (8, "first"),
        (9, "first"),
        (10, "second"),
        (11, "second"),
        (20, "third"),
    ]
    assert to_sorted_tuples(stored_df) == [(n, "old") for n in range(8)] + upserted_rows
    assert len(old_files & get_scanned_files(stored_df)) == 2


def test_upsert_of_narrow_key_range_rewrites_and_retires_few_files(
    spark, store, as_if_large
):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "32"}
    ), store.load() as load:
        load.replace(LEFT, spark.range(100_000).repartition("id"))
        load.cluster(LEFT, ["id"])
    old_files = get_scanned_files(store.tables()[LEFT])
    with store.load() as load:
        load.upsert(
            LEFT, spark.range(50_000, 50_200), "id", delete=F.col("id") < 50_100
        )
        [view] = load.name_in_catalog([LEFT], "upserted")
    metadata = store.tables().stored(LEFT)
    assert (
        len(old_files) == 32
        and len(old_files - get_scanned_files(store.tables()[LEFT]))
        == len(metadata.retired)
        <= 2
    )
    assert len(metadata.folders) == 2
    working_copy = open_working_store(spark, store.location).tables()
    assert (
        store.tables()[LEFT].count()
        == spark.table(view).count()
        == working_copy[LEFT].count()
        == 99_900
    )


def test_reads_manifest_that_lists_only_folders(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "rows"))
    manifest = {
        "tables": {"left": [str(tmp_path / "rows")]},
        "inherited": {},
        "batches": {},
    }
    Folder(spark, str(tmp_path)).create_text(
        "_versions/1/manifest.json", json.dumps(manifest)
    )
    assert read_tables(spark, str(tmp_path))[LEFT].count() == 3


def test_latest_version_is_resolved_after_each_commit(store):
    for version in range(1, 20):
        with store.load() as load:
            load.clear(LEFT)
        assert store.tables().version == version


def test_concurrent_loads_of_same_table_reject_later_commit(spark, store):
    with pytest.raises(ConcurrentLoadError), store.load() as stale_load:
        stale_load.append(LEFT, spark.range(1))
        publish(store, LEFT, 3)
    assert store.tables()[LEFT].count() == 3


def test_concurrent_loads_of_different_tables_succeed(spark, store):
    tables = [
        TableSpec.unconstrained("test", f"table_{n}", id="bigint") for n in range(6)
    ]
    run_concurrently(
        spark, [partial(publish, store, table, n) for n, table in enumerate(tables)]
    )
    assert [store.tables()[table].count() for table in tables] == list(range(6))


def test_working_copy_does_not_modify_source(spark, odd_dir, tmp_path):
    original_contents = read_file_contents(odd_dir)
    with open_working_store(spark, odd_dir, str(tmp_path)).load() as load:
        load.append(DIM_SEX, spark.sql("SELECT 99 AS sex_key, 'other' AS sex"))
        load.clear(POLICY_CHARGE)
    working_copy = read_tables(spark, str(tmp_path))
    assert (working_copy[DIM_SEX].count(), working_copy[POLICY_CHARGE].count()) == (
        4,
        0,
    )
    assert to_sorted_tuples(working_copy[PERSON]) == to_sorted_tuples(
        read_tables(spark, odd_dir)[PERSON]
    )
    assert read_file_contents(odd_dir) == original_contents


def test_store_keeps_own_tables_and_inherits_others_from_latest_export(
    spark, odd_dir, empty_dir, tmp_path
):
    with open_working_store(spark, odd_dir, str(tmp_path)).load() as load:
        load.replace(DIM_SEX, load[DIM_SEX])
    tables = open_working_store(spark, empty_dir, str(tmp_path)).tables()
    assert (tables[DIM_SEX].count(), tables[PERSON].count()) == (3, 0)


def test_reading_missing_tables_raises(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tables(spark, str(tmp_path / "misspelt"))
    with pytest.raises(LookupError, match="person"):
        store.tables()[PERSON]


def test_omitted_columns_use_defaults(spark, store):
    run_time = datetime(2025, 3, 9, 10, 30, 5, 999_999, tzinfo=timezone.utc)
    with store.load(run_time=run_time) as load:
        charge_df = load.append(
            POLICY_CHARGE, spark.sql("SELECT 5 AS annual_charge, 1 AS policy_id")
        )
        person_df = load.append(
            PERSON,
            spark.sql(
                "SELECT 1 person_id, 30 age, 'male' sex, 'north' region, 0 children"
            ),
        )
        with pytest.raises(ValueError, match="annual_charge is required"):
            load.append(POLICY_CHARGE, spark.sql("SELECT 2 AS policy_id"))
    assert to_sorted_tuples(charge_df) == [(1, 5, "USD")]
    assert to_sorted_tuples(person_df) == [
        (1, 30, "male", "north", 0, None, run_time.replace(microsecond=0))
    ]


def test_catalog_views_reflect_latest_published_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a store's folder"))
    with store.load() as load:
        load.append(LEFT, spark.range(2))
        load.append(LEFT, spark.range(1))
        load.create(RIGHT)
        load.name_in_catalog(
            [LEFT, RIGHT], prefix="views", location=str(tmp_path / "a catalog's folder")
        )
    assert "catalog's" in spark.catalog.getDatabase("views_test").locationUri
    assert to_sorted_tuples(spark.table("views_test.left")) == [(0,), (0,), (1,)]
    assert spark.table("views_test.right").dtypes == [("id", "bigint")]
    assert spark.table("views_test.right").count() == 0

    publish(Store(spark, store.location), RIGHT, 4)
    assert spark.table("views_test.right").count() == 4


def test_working_store_defaults_to_shared_folder(spark, odd_dir):
    shared_dir = spark.conf.get(
        SHARED_FOLDER_SETTING, spark.sparkContext.getCheckpointDir()
    )
    assert open_working_store(spark, odd_dir).location.startswith(
        Folder(spark, shared_dir).location
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        ensure_shared_folder(stub_session)
