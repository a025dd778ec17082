"""Helpers for reading corpus tables, running vectorized code over texts, and joining results back to documents."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargemart.llm.arrays import slice_by_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process about this much text at a time to bound memory use. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a relative path against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def null_to_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: str | Column) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Return whether a row's id hashes to ``fold`` out of ``num_folds`` deterministic folds. Null ids match no fold."""
    return (F.crc32(F.col(id_col).cast("string")) % num_folds).eqNullSafe(fold)


def row_key(id_col: str, text_col: str) -> Column:
    """Build the join key for results. It is never null and distinguishes texts that share an id."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side of a join with the texts.

    This side grows with the corpus and is far smaller on disk than in memory, so it must not be broadcast.
    Building a hash table per partition lets the texts stream through the join without a sort.
    """
    return df.hint("shuffle_hash")


def join_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``docs``. The ``key`` column of ``results`` must be unique."""
    key_col = unique_column_name(docs, "row_key")
    values_col = unique_column_name(docs, "results")
    packed = results.select(
        F.col("key").alias(key_col),
        F.struct(*results.drop("key").columns).alias(values_col),
    )
    joined = docs.withColumn(key_col, key).join(
        hint_shuffle_hash(packed), key_col, "left"
    )
    return with_struct_fields(joined, F.col(values_col)).drop(key_col, values_col)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that may filter rows or modify ``text``, and return exactly the input columns."""
    other_cols = docs.drop("text").columns
    result = operator(
        docs.select(
            "doc_id", "text", F.struct(*map(quoted, other_cols)).alias("others")
        )
    )
    return result.select(
        [
            F.col("others")[name].alias(name) if name in other_cols else name
            for name in docs.columns
        ]
    )


def quoted(name: str) -> str:
    """Quote a column name for Spark, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def iter_chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes for string arrays, or ``limit`` elements for list arrays."""
    sizes = (
        values.value_lengths()
        if isinstance(values, pa.ListArray)
        else pc.binary_length(values)
    )
    return slice_by_size(sizes.fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES, limit)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return (
        texts.fill_null("")
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def flatten_column(table: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(table[name]).to_numpy()


def to_record_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, using the schema's column order and types."""
    return pa.record_batch([columns[name] for name in schema.names], schema)


def to_arrow_table(columns: Mapping[str, Any], spark_schema: StructType) -> pa.Table:
    return pa.table(to_record_batch(columns, to_arrow_schema(spark_schema)))


def chunked_udf(
    func: Callable[..., Mapping[str, Any]], schema_ddl: str, limit: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that returns a struct matching ``schema_ddl`` for each row.

    ``func`` receives Arrow arrays, chunked by the size of the first argument, and returns the fields by name.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.field(0), limit):
                yield to_record_batch(
                    func(*batch[chunk].flatten()), arrow_schema
                ).to_struct_array()

    # The UDF is deterministic. It is marked otherwise only to stop a downstream filter from re-evaluating it.
    udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    return lambda *columns: udf(
        F.struct(*[column.alias(f"arg{n}") for n, column in enumerate(columns)])
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema_ddl: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``df``, sized by its first column, to any number of rows matching ``schema_ddl``."""
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch[0], limit):
                yield to_record_batch(func(batch[chunk]), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_blocks(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema_ddl: str,
    block_rows: int,
) -> DataFrame:
    """Repartition by ``key_col`` and apply ``func`` to blocks containing many complete groups.

    Each block is sorted by the key and has at most ``3 * block_rows`` rows. Only groups larger than
    ``2 * block_rows`` can be split, and each resulting part has at least ``block_rows`` rows.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            while len(buffer) > 3 * block_rows:
                keys = buffer[key_col].to_numpy()
                group_end = keys.searchsorted(keys[block_rows], side="right")
                block_end = group_end if group_end <= 3 * block_rows else 2 * block_rows
                yield to_record_batch(func(buffer[:block_end]), arrow_schema)
                buffer = buffer[block_end:]
        if buffer:
            yield to_record_batch(func(buffer), arrow_schema)

    return (
        df.repartition(key_col)
        .sortWithinPartitions(key_col)
        .mapInArrow(process_batches, spark_schema)
    )
