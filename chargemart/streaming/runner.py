"""Read folders as streams and commit each micro-batch exactly once.

None of the jobs sets a watermark, because rows may arrive months late and must still be counted. Instead,
state is kept small by storing only daily totals or unmatched rows. State that cannot be kept small uses RocksDB.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chargemart.runtime import session_settings, get_shuffle_partitions
from chargemart.sources.files import Folder
from chargemart.sources.spec import TableSpec
from chargemart.sources.store import Load, Store

# A few thousand rows of state do not benefit from more state store partitions, regardless of cluster size.
SMALL_STATE_PARTITIONS = 32

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def watch_folder(
    spark: SparkSession,
    folder: str,
    table: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def publish_stream(
    stream_df: DataFrame,
    store: Store,
    targets: Sequence[TableSpec],
    write_batch: Callable[[DataFrame, Load], object],
    *,
    mode: str = "append",
    every: str | None = None,
    keyed_by: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` and commits it to ``store`` as one load.

    Missing ``targets`` are created, and the query's checkpoint in the store is named after the first
    target. The query id and batch id are committed with the tables, so batch replays after a restart are
    idempotent and a lost checkpoint raises an error. With a trigger interval in ``every``, such as
    '5 minutes', the query keeps running; otherwise it stops after processing all available data.

    If ``keyed_by`` is set, the targets are clustered by that key once, before the first batch, so that each
    batch reads and rewrites only the files that contain its keys.
    """
    stream_name = targets[0].name
    checkpoint = Folder(store.spark, f"{store.location}/_streams/{stream_name}")
    _prepare_targets(store, targets, keyed_by)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        manifest = store.tables().manifest
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        last_batch_id = manifest.batches.get(stream_name, -1)
        if (
            batch_id < last_batch_id
            or manifest.query_ids.get(stream_name, query_id) != query_id
        ):
            raise RuntimeError(
                f"the checkpoint of {stream_name} is behind its table; was it removed or restored?"
            )
        if batch_id == last_batch_id:
            # A replayed batch must still run so that its stateful operators save their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.load() as load:
            write_batch(batch_df, load)
            load.changes.batches[stream_name], load.changes.query_ids[stream_name] = (
                batch_id,
                query_id,
            )

    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint.location)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(commit_batch)
    )
    with session_settings(
        stream_df.sparkSession, _state_settings(stream_df.sparkSession, mode)
    ):
        return writer.start()


def _prepare_targets(
    store: Store, targets: Sequence[TableSpec], keyed_by: str | None
) -> None:
    snapshot = store.tables()
    ready_targets = [
        t
        for t in targets
        if t in snapshot and (not keyed_by or snapshot.stored(t).sort_by == [keyed_by])
    ]
    if len(ready_targets) < len(targets):
        with store.load() as load:
            load.create(*targets)
            for table in targets:
                if keyed_by and table not in ready_targets:
                    load.cluster(table, [keyed_by])


def _state_settings(spark: SparkSession, mode: str) -> dict[str, str]:
    """Return state store settings, assuming small state in complete mode and large state in update mode."""
    if mode == "complete":
        return {
            "spark.sql.shuffle.partitions": str(
                min(get_shuffle_partitions(spark), SMALL_STATE_PARTITIONS)
            )
        }
    return ROCKSDB_STATE_SETTINGS if mode == "update" else {}
