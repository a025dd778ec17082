"""Exact substring deduplication using relative Lempel-Ziv parsing against the corpus itself.

The corpus is partitioned by content into reference blocks. Each sliding window of words has an anchor (minimizer),
its n-gram with the smallest hash, and consecutive windows that share an anchor form a passage. Identical windows
have identical anchors, so passages are partitioned by anchor, and parsing a passage against its own block finds
the same duplicates as parsing it against every block. Anchors that occur only once are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chargemart.llm.arrays import (
    flatten_lists,
    concat_ranges,
    run_offsets,
    hash_spans,
    hash_words,
)
from chargemart.llm.corpus import (
    join_results,
    chunked_udf,
    map_blocks,
    map_chunks,
    hint_shuffle_hash,
    read_documents,
    row_key,
    to_utf8_bytes,
    with_struct_fields,
    split_words,
)
from chargemart.llm.relative_lz import ReferenceBlock
from chargemart.operators.joins import lookup_join
from chargemart.runtime import materialize_to_parquet, temporary_spool

WINDOW_WORDS = 35
BLOCK_PASSAGES = 1024
WORD_WITH_SPACE = re.compile(rb"\s*\S+\s*")


class _Passage(NamedTuple):
    """Words ``start`` to ``end`` of a row. ``route`` is the block partition key, or None for a skewed anchor."""

    row: int
    start: int
    end: int
    route: int | None
    words: bytes | None


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_anchor_passages: int = 512,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Adds ``n_words``, ``n_removed`` and ``duplicate_spans``, the removed ranges of word positions. Words are split
    on ASCII whitespace and compared exactly. Duplicates are detected on the input and all occurrences are removed,
    so duplicate rows match each other. Texts shorter than a window, including null and empty ones, are unchanged,
    and long texts are not truncated. Ids may be null or non-unique. Existing columns with the same name as an
    output column are overwritten.

    Anchors with more than ``max_anchor_passages`` passages are partitioned by individual window instead, which
    keeps blocks small without changing the result.
    """
    texts = docs.select(
        F.col(text_col).alias("text"), row_key(id_col, text_col).alias("key")
    )
    span_schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, start int, end int"
    )
    with temporary_spool(docs.sparkSession) as materialize:
        anchored = materialize(
            map_chunks(
                texts,
                partial(_split_into_passages, window),
                f"{span_schema}, anchor long",
            )
        )
        shared_anchors = anchored.groupBy("anchor").count().filter(F.col("count") > 1)
        partition_key = F.when(F.col("count") <= max_anchor_passages, F.col("anchor"))
        candidate_spans = F.collect_set(
            F.struct("start", "end", partition_key.alias("route"))
        ).alias("wanted")
        candidates = materialize(
            lookup_join(anchored, shared_anchors, "anchor")
            .groupBy("key")
            .agg(candidate_spans)
        )

        candidates = texts.join(hint_shuffle_hash(candidates), "key").select(
            "text", "key", "wanted"
        )
        passages = map_chunks(
            candidates,
            partial(_extract_passages, window),
            f"{span_schema}, route long, words string",
            4 << 20,
        )
        # A partition key that overflows a block holds only copies of one window, which still match after a split.
        block_passages = max(BLOCK_PASSAGES, max_anchor_passages)
        spans = map_blocks(
            passages,
            "route",
            partial(_find_duplicate_spans, window),
            span_schema,
            block_passages,
        )
        spans = materialize_to_parquet(
            spans.groupBy("key").agg(
                F.collect_set(F.array("start", "end")).alias("duplicate_spans")
            )
        )

    result_schema = f"`{text_col}` string, n_words long, n_removed long, duplicate_spans array<struct<start: int, end: int>>"
    docs_with_spans = join_results(docs, row_key(id_col, text_col), spans)
    remove_spans_udf = chunked_udf(partial(_remove_spans, text_col), result_schema)
    return with_struct_fields(
        docs_with_spans, remove_spans_udf(F.col(text_col), F.col("duplicate_spans"))
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and a SHA-256 digest of its remaining words."""
    digest = F.sha2(F.array_join(split_words("text"), " "), 256).alias("kept_sha256")
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def _split_into_passages(window: int, chunk: pa.RecordBatch) -> dict:
    """Split texts into overlapping passages so that each window belongs to exactly one passage."""
    word_hashes, offsets = hash_words(to_utf8_bytes(chunk["text"]))
    anchor_words = (window + 2) // 3
    positions = np.arange(max(len(word_hashes) - anchor_words + 1, 0))
    anchors = hash_spans(word_hashes, positions, positions + anchor_words).view(
        np.int64
    )

    # Sliding-window minimum by doubling. Packing the position into the low bits resolves ties to the leftmost hash.
    minima = anchors >> 32 << 32 | positions
    width = 1
    anchors_per_window = window - anchor_words + 1
    while step := min(width, anchors_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
    )
    anchor_positions = minima[window_starts] & 0xFFFFFFFF
    runs = run_offsets(anchor_positions)
    first_starts = window_starts[runs[:-1]]
    last_starts = window_starts[runs[1:] - 1]
    rows = np.searchsorted(offsets, first_starts, side="right") - 1
    return {
        "key": chunk["key"].take(rows),
        "start": first_starts - offsets[rows],
        "end": last_starts + window - offsets[rows],
        "anchor": anchors[anchor_positions[runs[:-1]]],
    }


def _extract_passages(window: int, chunk: pa.RecordBatch) -> dict:
    """Extract distinct candidate passages. Duplicates within the chunk match in full and are emitted without text."""
    duplicate_spans: list[list[tuple[int, int]]] = [[] for _ in range(len(chunk))]

    def iter_candidates() -> Iterator[_Passage]:
        for row, (text, candidates) in enumerate(
            zip(to_utf8_bytes(chunk["text"]), chunk["wanted"])
        ):
            words = text.split()
            for start, end, partition_key in zip(
                *(column.to_pylist() for column in candidates.values.flatten())
            ):
                yield _Passage(
                    row, start, end, partition_key, b" ".join(words[start:end])
                )

    def deduplicate(passages: Iterable[_Passage]) -> Iterable[_Passage]:
        first_by_text: dict[bytes, _Passage] = {}
        for passage in passages:
            if (
                first := first_by_text.setdefault(passage.words, passage)
            ) is not passage:
                duplicate_spans[first.row].append((first.start, first.end))
                duplicate_spans[passage.row].append((passage.start, passage.end))
        return first_by_text.values()

    def split_if_skewed(passage: _Passage) -> Iterator[_Passage]:
        if passage.route is not None:
            yield passage
            return
        words = passage.words.split()
        for offset in range(len(words) - window + 1):
            start = passage.start + offset
            text = b" ".join(words[offset : offset + window])
            yield _Passage(
                passage.row, start, start + window, xxh3_64_intdigest(text) >> 1, text
            )

    passages = list(
        deduplicate(
            part
            for passage in deduplicate(iter_candidates())
            for part in split_if_skewed(passage)
        )
    )
    for row, (key, spans) in enumerate(zip(chunk["key"].to_pylist(), duplicate_spans)):
        passages += [
            _Passage(row, *span, xxh3_64_intdigest(repr(key).encode()) >> 1, None)
            for span in _merge_spans(spans)
        ]
    columns = dict(zip(_Passage._fields, map(list, zip(*passages))))
    return {**columns, "key": chunk["key"].take(columns["row"])}


def _find_duplicate_spans(window: int, block: pa.RecordBatch) -> dict:
    """Return the duplicate spans in a block's passages, plus those already identified during extraction."""
    has_words = block["words"].is_valid().to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(~has_words)
    starts = block["start"].to_numpy()[rows]
    ends = block["end"].to_numpy()[rows]
    if has_words.any():
        words, offsets = flatten_lists(
            pc.split_pattern(block["words"].drop_null(), " ")
        )
        reference = ReferenceBlock(
            words.dictionary_encode().indices.to_numpy(), offsets
        )
        passage_ids, rel_starts, rel_ends = reference.duplicate_spans(window)
        matched_rows = np.flatnonzero(has_words)[passage_ids]
        base = block["start"].to_numpy()[matched_rows]
        rows = np.append(rows, matched_rows)
        starts = np.append(starts, base + rel_starts)
        ends = np.append(ends, base + rel_ends)
    return {"key": block["key"].take(rows), "start": starts, "end": ends}


def _remove_spans(text_col: str, texts: pa.Array, spans_of_texts: pa.ListArray) -> dict:
    result = {text_col: [], "n_words": [], "n_removed": [], "duplicate_spans": []}
    for text, spans in zip(texts.cast(pa.large_binary()).to_pylist(), spans_of_texts):
        spans = (
            _merge_spans(spans.values.flatten().to_numpy().reshape(-1, 2).tolist())
            if spans.is_valid
            else []
        )
        words = WORD_WITH_SPACE.findall(text) if spans else (text or b"").split()
        if spans:
            bounds = [0, *(bound for span in spans for bound in span), len(words)]
            text = b"".join(
                b"".join(words[start:end])
                for start, end in zip(bounds[::2], bounds[1::2])
            )
        result[text_col].append(text)
        result["n_words"].append(len(words))
        result["n_removed"].append(sum(end - start for start, end in spans))
        result["duplicate_spans"].append(spans)
    return result


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
