"""Read delimited text files, preserving the raw text and position of every line."""

from __future__ import annotations

import re
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce
from itertools import count, takewhile
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargemart.operators.joins import is_broadcastable
from chargemart.runtime import session_settings, materialize_to_parquet
from chargemart.sources.files import Folder

# Names that Spark's readers skip, and the subset that is safe to ignore, such as writer and OS metadata files.
UNREADABLE_GLOB = "{_*,.*,*._COPYING_}"
IGNORABLE_NAME_PATTERN = re.compile(r"_SUCCESS|\..*\.crc|\.DS_Store|_.*=.*")


class UnreadableFileError(RuntimeError):
    """Raised when the input contains files that Spark would silently skip."""


@dataclass(frozen=True)
class Layout:
    """Positional field layout. Quoting is not supported, and the last field takes the rest of the line."""

    fields: tuple[str, ...]
    delimiter: str = ","
    header_lines: int = 1
    max_width: int = 50

    def is_data(self, line_no: Column) -> Column:
        return ~line_no.between(1, self.header_lines)


def read_lines(
    spark: SparkSession, folder: str, header_lines: int = 1, encoding: str = "UTF-8"
) -> DataFrame:
    """Read the data lines of all files under ``folder``.

    Returns ``row_id``, ``file_path``, ``line_no`` and ``line_text``. ``row_id`` is consecutive from 1,
    ordered by path and then by line. LF is the only line separator, so a CR stays in the text.
    ``encoding`` may also be ISO-8859-1 or US-ASCII. A file or folder that Spark cannot read because of
    its name raises ``UnreadableFileError``.

    Large files are read in parallel splits, without copying or sorting the lines. A first scan counts
    the lines in each split to compute its per-file and global offsets. The returned DataFrame is a
    second scan, which fails if the splits have changed; use ``pinned_splits`` to keep them stable.
    """
    _check_no_unreadable_files(Folder(spark, folder))
    line_text = F.col("value")
    if encoding.upper() != "UTF-8":
        line_text = F.decode(line_text.cast("binary"), encoding)
    lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.xxhash64("_metadata").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        line_text.alias("line_text"),
    )
    offsets_df = materialize_to_parquet(_compute_split_offsets(lines_df, header_lines))
    split_error = F.raise_error(
        F.lit("the files or their splits changed between counting and reading")
    )
    position = F.when(
        F.col("place").between(F.col("first_place"), F.col("last_place")),
        F.col("place"),
    ).otherwise(split_error)
    return (
        lines_df.join(
            F.broadcast(offsets_df) if is_broadcastable(offsets_df) else offsets_df,
            "split",
            "left",
        )
        .select(
            (position + F.col("row_offset")).alias("row_id"),
            "file_path",
            (position + F.zeroifnull("line_offset")).alias("line_no"),
            "line_text",
        )
        .filter(F.col("line_no") > header_lines)
    )


def pinned_splits(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that keeps file splits stable across scans, even if the executor count changes."""
    conf_key = "spark.sql.files.minPartitionNum"
    return session_settings(
        spark,
        {
            conf_key: spark.conf.get(conf_key, None)
            or str(spark.sparkContext.defaultParallelism)
        },
    )


def _check_no_unreadable_files(folder: Folder) -> None:
    glob_prefixes = takewhile(
        lambda prefix: folder.count(f"{prefix}*"), ("*/" * depth for depth in count())
    )
    hidden_names = {
        name
        for prefix in glob_prefixes
        for name in folder.names(prefix + UNREADABLE_GLOB)
    }
    if unreadable := sorted(
        name for name in hidden_names if not IGNORABLE_NAME_PATTERN.fullmatch(name)
    ):
        raise UnreadableFileError(
            f"rename or remove these entries of {folder.location}: {', '.join(unreadable)}"
        )


def _compute_split_offsets(lines_df: DataFrame, header_lines: int) -> DataFrame:
    """Compute the per-split offsets that convert a line's ``place`` to its line number and row id.

    The running sums operate on one row per split, a list that Spark already holds in memory to plan the scan.
    """
    # Decode the paths: Spark percent-encodes them, which would sort "a b" after "a!".
    decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    last_line_no = F.sum("lines").over(
        Window.partitionBy("name").orderBy("file_block_start")
    )
    data_line_count = F.least(
        "lines", F.greatest(F.col("last_line_no") - header_lines, F.lit(0))
    )
    last_row_id = F.sum(data_line_count).over(
        Window.orderBy("name", "file_block_start")
    )
    return (
        lines_df.groupBy("split", "file_path", "file_block_start")
        .agg(
            F.count("*").alias("lines"),
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
        )
        .repartition(1)
        .withColumn("name", decoded_path)
        .withColumn("last_line_no", last_line_no)
        .select(
            "split",
            "first_place",
            "last_place",
            (F.col("last_line_no") - F.col("last_place")).alias("line_offset"),
            (last_row_id - F.col("last_place")).alias("row_offset"),
        )
    )


def split_fields(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Split ``line_text`` into one string column per field.

    Empty and missing fields become null; other values are unchanged. ``misshapen`` flags lines with
    too few or too many delimiters; ``malformed`` also flags lines with a field longer than ``max_width``.
    """
    num_fields = len(layout.fields)
    parts = F.col("_parts")
    field_cols = {
        name: F.nullif(F.get(parts, index), F.lit(""))
        for index, name in enumerate(layout.fields)
    }
    has_wrong_field_count = F.coalesce(
        F.get(parts, num_fields - 1).contains(layout.delimiter), F.lit(True)
    )
    exceeds_max_width = reduce(
        or_, (F.length(name) > layout.max_width for name in layout.fields)
    )
    return (
        lines_df.withColumn(
            "_parts", F.split("line_text", re.escape(layout.delimiter), num_fields)
        )
        .withColumns({**field_cols, "misshapen": has_wrong_field_count})
        .withColumn(
            "malformed", F.col("misshapen") | exceeds_max_width.eqNullSafe(True)
        )
        .drop("_parts")
    )


def ingest_delimited(
    spark: SparkSession, folder: str, layout: Layout, encoding: str = "UTF-8"
) -> DataFrame:
    """Read a folder of delimited files as numbered rows of string fields."""
    return split_fields(
        read_lines(spark, folder, layout.header_lines, encoding), layout
    )
