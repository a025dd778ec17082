"""Versioned Parquet tables with atomic multi-table commits.

A load writes each table to a new folder, then commits by adding a small manifest that lists
each table's folders. Readers use the latest manifest, so they never see a partial
load, and nothing is ever overwritten or deleted::

    <location>/<layer>/<table>/<id>/            Parquet files
    <location>/_versions/<n>/manifest.json      committed snapshot
    <location>/_progress/<name>/manifest.json   checkpoint of an uncommitted load

A store can overlay a *base*: another store or a folder of ``<table>.parquet`` exports. Tables that
it has never written are inherited from the base, so creating a working copy copies no data. The base
remains the system of record for the exported layers: a new export there supersedes the working copy.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce
from urllib.parse import quote_plus, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.operators.joins import build_key_filter
from chargemart.runtime import new_scratch_path
from chargemart.sources.catalog import create_databases_and_views, describe_view
from chargemart.sources.files import Folder
from chargemart.sources.manifest import Manifest, StoredTable, digest
from chargemart.sources.spec import TableSpec

EXPORTED_LAYERS = ("landing", "staging", "core")


class ConcurrentLoadError(RuntimeError):
    """Raised when a concurrent load commits a change to one of the same tables first."""


class Tables:
    """A consistent snapshot of tables. ``tables[PERSON]`` reads a table with its declared schema."""

    def __init__(self, spark: SparkSession, manifest: Manifest, version: int):
        self.spark = spark
        self.manifest = manifest
        self.version = version
        self._opened: dict[tuple, DataFrame] = {}

    def __contains__(self, table: TableSpec) -> bool:
        return table.name in self._visible()

    def stored(self, table: TableSpec) -> StoredTable:
        if table not in self:
            raise LookupError(f"there is no table {table.name}")
        return self._visible()[table.name]

    def __getitem__(self, table: TableSpec) -> DataFrame:
        return self._read(table, self.stored(table))

    def once(self, table: TableSpec) -> DataFrame:
        """Read a table and deduplicate it by key, since its export may contain redelivered rows."""
        return self[table].dropDuplicates([table.key])

    def frames(self, tables: Sequence[TableSpec]) -> dict[TableSpec, DataFrame]:
        return {table: self[table] for table in tables}

    def is_current(self, table: TableSpec, source: TableSpec) -> bool:
        """Return whether ``table`` exists and was built from the current version of ``source``."""
        return (
            table in self
            and self.stored(table).made_from.get(source.name)
            == self.stored(source).stamp
        )

    def _visible(self) -> dict[str, StoredTable]:
        return self.manifest.visible

    def _read(self, table: TableSpec, stored: StoredTable) -> DataFrame:
        """Read a table's folders, memoizing the DataFrame because file listing is slow for large tables."""
        cache_key = table, stored.stamp
        if cache_key not in self._opened:
            reader = self.spark.read.schema(table.schema)
            # Spark's partition discovery supports only one root folder at a time.
            folder_dfs = (
                map(reader.parquet, stored.folders)
                if stored.partition_by and stored.folders
                else None
            )
            df = (
                reduce(DataFrame.union, folder_dfs)
                if folder_dfs
                else reader.parquet(*stored.folders)
            )
            if stored.retired:
                df = df.filter(~F.col("_metadata.file_path").isin(stored.retired))
            if df.columns != table.names:
                df = df.select(table.names)
            # The explicit limit lets the optimizer eliminate joins with a table that has no files.
            self._opened[cache_key] = df if stored.folders else df.limit(0)
        return self._opened[cache_key]


class Load(Tables):
    """A write transaction. Reads through it see its uncommitted changes on top of the committed tables."""

    def __init__(self, store: Store, load_id: str | None, run_time: datetime | None):
        snapshot = store.tables()
        super().__init__(store.spark, snapshot.manifest, snapshot.version)
        self.run_time = run_time or datetime.now(timezone.utc)
        self._store = store
        input_fingerprint = digest(
            {name: table.stamp for name, table in self.manifest.visible.items()}
        )
        self._progress = (
            load_id and f"_progress/{quote_plus(load_id)}-from-{input_fingerprint}"
        )
        self.changes = (
            self._progress and store.read_manifest(self._progress)
        ) or Manifest()

    def has_written(self, table: TableSpec) -> bool:
        return table.name in self.changes.tables

    def create(self, *tables: TableSpec) -> None:
        """Create an empty table for each of ``tables`` that does not exist yet."""
        self.clear(*[table for table in tables if table not in self])

    def clear(self, *tables: TableSpec) -> None:
        """Truncate the tables, preserving their layout and creating any that are missing."""
        self.changes.tables.update(
            {table.name: self._emptied(table) for table in tables}
        )

    def replace(
        self, table: TableSpec, df: DataFrame, made_from: TableSpec | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows. Records ``made_from`` for ``is_current``."""
        empty_table = self._emptied(table)
        if made_from:
            empty_table.made_from[made_from.name] = self.stored(made_from).stamp
        return self._write(table, df, empty_table)

    def append(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the appended rows as stored."""
        self.create(table)
        return self._write(table, df, self.stored(table))

    def cluster(
        self,
        table: TableSpec,
        sort_by: Sequence[str],
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        """Rewrite a table with a sort order and partitioning that later writes preserve (see ``StoredTable``).

        Ties are broken by current row position, so files are evenly sized even with a heavily skewed
        key or many identical rows.
        """
        layout = replace(
            self._emptied(table),
            sort_by=list(sort_by),
            partition_by=dict(partition_by or {}),
        )
        if self.stored(table).folders:
            self._write(
                table, self[table], layout, tie_break=F.monotonically_increasing_id()
            )
        else:
            self.changes.tables[table.name] = layout

    def upsert(
        self,
        table: TableSpec,
        updates_df: DataFrame,
        key: str,
        delete: Column | None = None,
    ) -> None:
        """Upsert ``updates_df``, which must be materialized, into a table on the unique column ``key``.

        Rows for which ``delete`` is true delete the matching stored row instead. Only files that contain
        a matching key are rewritten. The output is range-clustered by key, so later batches with a narrow
        key range read and rewrite few files. The table must be unpartitioned.
        """
        stored = replace(self.stored(table), sort_by=[key])
        keys_df = updates_df.select(key)
        stale_files = []
        if stored.folders:
            matched_df = build_key_filter(keys_df, key)(
                self[table].select(key, "_metadata.file_path")
            )
            stale_files = sorted(
                row.file_path
                for row in matched_df.select("file_path").distinct().collect()
            )
        unchanged_df = self._read(
            table, StoredTable([*map(unquote, stale_files)])
        ).join(keys_df, key, "left_anti")
        upserts_df = table.conform(
            (
                updates_df
                if delete is None
                else updates_df.filter(~delete.eqNullSafe(True))
            ),
            self.run_time,
        )
        self._write(
            table,
            unchanged_df.unionByName(upserts_df),
            self._without(stored, stale_files),
        )

    def name_in_catalog(
        self, tables: Sequence[TableSpec], prefix: str, location: str | None = None
    ) -> list[str]:
        """Register tables as views named ``<prefix>_<layer>.<table>``, refreshed by this and every later load.

        The databases are created under ``location``, which defaults to the session's warehouse directory.
        """
        views = dict(describe_view(table, prefix, location) for table in tables)
        self.changes.views.update(views)
        return list(views)

    def save_progress(self) -> None:
        """Checkpoint the load without committing it, so a restart with the same load id and input can resume."""
        if self._progress:
            self._store.add_manifest(self._progress, self.changes)

    def _visible(self) -> dict[str, StoredTable]:
        return self.manifest.visible | self.changes.tables

    def _emptied(self, table: TableSpec) -> StoredTable:
        stored = self._visible().get(table.name, StoredTable())
        return StoredTable(
            sort_by=stored.sort_by,
            partition_by=stored.partition_by,
            made_from=self._export_of(table),
        )

    def _export_of(self, table: TableSpec) -> dict[str, str]:
        export = self.manifest.inherited.get(table.name)
        return (
            {table.name: export.stamp}
            if export and table.layer in EXPORTED_LAYERS
            else {}
        )

    def _without(self, stored: StoredTable, files: list[str]) -> StoredTable:
        """Return ``stored`` with ``files`` marked as retired, omitting folders that have no active files left."""
        folders, retired = [], []
        for folder in stored.folders:
            stale_files = [
                path
                for path in (*stored.retired, *files)
                if f"{unquote(path)}/".startswith(f"{folder}/")
            ]
            if not stale_files or len(stale_files) < Folder(self.spark, folder).count(
                "[!_.]*"
            ):
                folders.append(folder)
                retired += stale_files
        return replace(stored, folders=folders, retired=retired)

    def _write(
        self,
        table: TableSpec,
        df: DataFrame,
        stored: StoredTable,
        tie_break: Column | None = None,
    ) -> DataFrame:
        """Write ``df`` to a new folder in the layout of ``stored``, and record the table as ``stored`` plus it."""
        folder = f"{self._store.location}/{table.layer}/{table.name}/{uuid.uuid4().hex}"
        df = table.conform(df, self.run_time)
        if sort_cols := [*stored.partition_by, *stored.sort_by]:
            partition_cols = {
                name: F.expr(expression)
                for name, expression in stored.partition_by.items()
            }
            df = df.withColumns(
                {
                    **partition_cols,
                    "_tie": (
                        F.xxhash64(*table.names) if tie_break is None else tie_break
                    ),
                }
            )
            df = (
                df.repartitionByRange(*sort_cols, "_tie")
                .drop("_tie")
                .sortWithinPartitions(*sort_cols)
            )
        df.write.parquet(folder, partitionBy=list(stored.partition_by) or None)
        # An empty partitioned write produces no data files, and Spark SQL cannot read such a folder.
        new_folders = (
            [folder]
            if not stored.partition_by or Folder(self.spark, folder).count("*=*")
            else []
        )
        made_from = stored.made_from | self._export_of(table)
        self.changes.tables[table.name] = replace(
            stored, folders=[*stored.folders, *new_folders], made_from=made_from
        )
        return self._read(
            table, StoredTable(new_folders, partition_by=stored.partition_by)
        )


class Store:
    """The committed versions of a set of tables at one location."""

    def __init__(self, spark: SparkSession, location: str, base: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        has_base = base and Folder(spark, base).location != self.location
        self._base = (
            read_tables(spark, base).manifest.visible
            if has_base
            else _discover_exports(self._folder)
        )

    def tables(self) -> Tables:
        """Return a snapshot of the latest committed version. Later loads do not affect it."""
        version = self._latest_version()
        manifest = self.read_manifest(f"_versions/{version}") if version else Manifest()
        return Tables(self.spark, manifest.over(self._base), version)

    @contextmanager
    def load(
        self, load_id: str | None = None, run_time: datetime | None = None
    ) -> Iterator[Load]:
        """Atomically commit all writes made in the ``with`` block, unless it raises.

        ``load_id`` identifies the input, for example by its business date. A load restarted
        with the same id resumes from its checkpoint.
        """
        load = Load(self, load_id, run_time)
        yield load
        self._publish(load)
        if load.manifest.views or load.changes.views:
            create_databases_and_views(self.spark, self.tables().manifest)

    def read_manifest(self, path: str) -> Manifest | None:
        if not self._folder.exists(f"{path}/manifest.json"):
            return None
        return Manifest.from_json(self._folder.read_text(f"{path}/manifest.json"))

    def add_manifest(self, path: str, manifest: Manifest) -> bool:
        """Write a manifest under a new path. Return False if another writer stored a different one first.

        A folder rename never replaces a non-empty folder, so exactly one concurrent writer succeeds.
        """
        temp_path = f"_drafts/{uuid.uuid4().hex}"
        self._folder.create_text(f"{temp_path}/manifest.json", manifest.to_json())
        self._folder.rename(temp_path, path)
        stored_manifest = self.read_manifest(path)
        if stored_manifest is None:
            raise OSError(f"could not create {self.location}/{path}")
        return stored_manifest == manifest

    def _publish(self, load: Load) -> None:
        latest: Tables = load
        while not self.add_manifest(
            f"_versions/{latest.version + 1}", latest.manifest.updated(load.changes)
        ):
            latest = self.tables()
            for name in load.changes.tables:
                if latest.manifest.tables.get(name) != load.manifest.tables.get(name):
                    raise ConcurrentLoadError(
                        f"another load changed {name} in {self.location}"
                    )

    def _latest_version(self) -> int:
        """Find the latest version. Versions are consecutive from 1, so a binary search avoids listing them."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(f"_versions/{version}/manifest.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def read_tables(spark: SparkSession, location: str) -> Tables:
    """Open a store, or a plain folder of ``<table>.parquet`` exports, for reading."""
    tables = Store(spark, location).tables()
    if not (tables.version or tables.manifest.visible):
        raise FileNotFoundError(
            f"there are no tables in {Folder(spark, location).location}"
        )
    return tables


def open_working_store(
    spark: SparkSession, data_dir: str | None, output_dir: str | None = None
) -> Store:
    """Open a store at ``output_dir`` that uses ``data_dir`` as its read-only base.

    ``output_dir`` defaults to a new scratch path in the cluster's shared folder.
    """
    return Store(spark, output_dir or new_scratch_path(spark, "store"), base=data_dir)


def _discover_exports(folder: Folder) -> dict[str, StoredTable]:
    return {
        name.removesuffix(".parquet"): StoredTable(
            [f"{folder.location}/{name}"], modified=modified_at
        )
        for name, modified_at in folder.last_changes("*.parquet").items()
    }
