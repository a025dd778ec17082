"""Utilities for Spark sessions, shared scratch storage, checkpoints and concurrent actions."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargemart.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "CHARGEMART_LOCAL_SCRATCH"

# These settings affect performance and display only; results are the same in any session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "chargemart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and set the checkpoint directory if it is unset.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only a local-mode session without that
    setting falls back to ``CHARGEMART_LOCAL_SCRATCH``, then to ``_scratch`` in its warehouse directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = (
            os.environ.get(LOCAL_FOLDER_VARIABLE)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{ensure_shared_folder(spark)}/chargemart/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it survives executor loss."""
    ensure_shared_folder(df.sparkSession)
    # toDF assigns new attribute IDs; without them, Spark can fail to join the checkpoint with its own source.
    return df.toDF(*df.columns).checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back.

    Unlike a checkpoint, the copy is compact, has size statistics and supports column pruning. It preserves
    neither partitioning nor row order.
    """
    return _write_and_read_parquet(new_scratch_path(df.sparkSession, "spool"), df)


@contextmanager
def temporary_spool(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``materialize_to_parquet`` that limits disk usage in multi-step jobs.

    Inside the block, each step's shuffle files are cleaned up as soon as it finishes. The tables are written
    to a dedicated temporary folder, which is deleted on exit.
    """
    folder = Folder(spark, new_scratch_path(spark, "spool"))
    try:
        with session_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            yield lambda df: _write_and_read_parquet(
                f"{folder.location}/{uuid.uuid4().hex}", df
            )
    finally:
        folder.remove()


def _write_and_read_parquet(path: str, df: DataFrame) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Returns their results in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
