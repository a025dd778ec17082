"""Detect benchmark contamination by finding exact and approximate matches of benchmark items in documents."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.llm.arrays import (
    build_list_array,
    concat_ranges,
    hash_spans,
    encode_characters,
)
from chargemart.llm.cgk import END_TOKEN, MIN_SAMPLED_WORDS, ItemIndex
from chargemart.llm.corpus import (
    ROW_OVERHEAD_BYTES,
    join_results,
    chunked_udf,
    null_to_empty,
    read_table,
    read_documents,
    row_key,
)
from chargemart.runtime import materialize_to_parquet

WORD_CHARACTER = regex.compile(r"[\p{L}\p{M}\p{N}]")

# In scripts written without spaces, each character counts as a word.
UNSPACED_CHARACTER = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
UNSPACED_FLAG = 1 << 21


def hash_word_sequences(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, ignoring case and punctuation. Each text ends with ``END_TOKEN``."""
    symbols, offsets = encode_characters(
        [f" {text.casefold()} " for text in texts], _encode_character, np.uint32
    )
    is_word_char = symbols > 0
    is_boundary = (symbols == 0) | (symbols >= UNSPACED_FLAG)
    boundaries = np.flatnonzero(is_boundary[:-1] | is_boundary[1:]) + 1
    starts = boundaries[is_word_char[boundaries]]
    ends = boundaries[is_word_char[boundaries - 1]]
    word_offsets = np.searchsorted(starts, offsets)
    return np.insert(
        hash_spans(symbols, starts, ends), word_offsets[1:], END_TOKEN
    ), word_offsets + np.arange(len(word_offsets))


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.15,
    recall: float = 0.95,
    *,
    min_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``leaks``, the ``benchmark`` items (item_id, text) found in each document, and a ``contaminated`` flag.

    An item matches if its word-level edit distance to some window is at most ``max_edit_rate`` times its word
    count, ignoring case and punctuation. Each leak has the item id, the closest window's word positions and
    the exact number of ``edits``. Exact matches are always found; matches with the maximum allowed edits at
    random positions are found with probability ``recall``. Items that are null or shorter than ``min_words``
    never match, and duplicate items are reported once.

    Every window is searched regardless of text length; null and empty texts have no leaks. Duplicate rows and null
    ids pass through, and input columns named like an output column are replaced. The benchmark is indexed in blocks
    of about ``block_bytes``, each requiring one scan. With a single block the documents are not shuffled.
    """
    if not (
        0 <= max_edit_rate <= 0.3 and 0 < recall < 1 and min_words >= MIN_SAMPLED_WORDS
    ):
        raise ValueError(
            f"needs 0 <= max_edit_rate <= 0.3, 0 < recall < 1 and min_words >= {MIN_SAMPLED_WORDS}"
        )
    items = benchmark.select("item_id", "text").dropna(subset="text").distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    leaks_type = f"array<struct<item_id: {id_type}, start: int, end: int, edits: int>>"
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)

    def build_leaks_column(block: int) -> Column:
        block_items = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
            )
            .toArrow()
            .sort_by("text")
        )
        block_items = block_items.filter(
            np.diff(hash_word_sequences(block_items["text"].to_pylist())[1]) > min_words
        )
        index = ItemIndex(
            *hash_word_sequences(block_items["text"].to_pylist()), max_edit_rate, recall
        )
        item_ids = block_items["item_id"].combine_chunks()

        def search_chunk(texts: pa.Array) -> dict:
            row_indices, item_indices, *match_fields = index.search(
                *hash_word_sequences(texts.to_pylist())
            ).T
            fields = [
                item_ids.take(item_indices),
                *(pa.array(field, pa.int32()) for field in match_fields),
            ]
            leaks = pa.StructArray.from_arrays(
                fields, ["item_id", "start", "end", "edits"]
            )
            return {
                "leaks": build_list_array(
                    np.searchsorted(row_indices, np.arange(len(texts) + 1)), leaks
                )
            }

        return chunked_udf(search_chunk, f"leaks {leaks_type}")(
            null_to_empty(text_col)
        )["leaks"].alias("leaks")

    if num_blocks == 1:
        annotated_docs = docs.withColumn("leaks", build_leaks_column(0))
    else:
        join_key = row_key(id_col, text_col)
        scans = (
            docs.select(join_key.alias("key"), build_leaks_column(block))
            for block in range(num_blocks)
        )
        matches = reduce(
            DataFrame.union,
            [
                materialize_to_parquet(
                    scan.select("key", F.explode("leaks").alias("leak"))
                )
                for scan in scans
            ],
        )
        annotated_docs = join_results(
            docs,
            join_key,
            matches.groupBy("key").agg(F.collect_set("leak").alias("leaks")),
        )
    annotated_docs = annotated_docs.withColumn(
        "leaks", F.sort_array(F.coalesce("leaks", F.array().cast(leaks_type)))
    )
    return annotated_docs.withColumn("contaminated", F.size("leaks") > 0)


def add_leaked_lines(annotated_docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add or replace ``line_numbers``, the zero-based lines overlapping the ``leaks`` from ``find_benchmark_leaks``."""

    def find_leaked_lines(text: str, leaks: list[dict]) -> list[int]:
        offsets = hash_word_sequences(text.split("\n"))[1]
        # A leak's word positions exclude the END_TOKEN after each line.
        line_starts = offsets - np.arange(len(offsets))
        leak_bounds = [
            [leak["start"] for leak in leaks],
            [leak["end"] - 1 for leak in leaks],
        ]
        first_lines, last_lines = (
            np.searchsorted(line_starts, leak_bounds, side="right") - 1
        )
        return np.unique(
            concat_ranges(first_lines, last_lines - first_lines + 1)
        ).tolist()

    def process_chunk(texts: pa.Array, leaks: pa.Array) -> dict:
        return {
            "numbers": list(
                map(find_leaked_lines, texts.to_pylist(), leaks.to_pylist())
            )
        }

    leaked_lines = chunked_udf(process_chunk, "numbers array<int>")(
        null_to_empty(text_col), F.col("leaks")
    )
    return annotated_docs.withColumn("line_numbers", leaked_lines["numbers"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination status, with the matched benchmark items and their positions."""
    annotated_docs = find_benchmark_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return annotated_docs.select(
        "doc_id", "contaminated", F.size("leaks").cast("long").alias("n_leaks"), "leaks"
    )


def _encode_character(character: str) -> int:
    if not WORD_CHARACTER.match(character):
        return 0
    return ord(character) | (
        UNSPACED_FLAG if UNSPACED_CHARACTER.match(character) else 0
    )
