"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.llm.arrays import flatten_lists, build_list_array, lengths_to_offsets
from chargemart.llm.corpus import (
    chunked_udf,
    null_to_empty,
    read_documents,
    resolve_tokenizer_path,
    to_utf8_bytes,
    with_struct_fields,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SLICE_CHARS = 1 << 16

# The pre-tokenization pattern that the rank files were built for. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Boundaries that no match or lookahead crosses: the start of whitespace, or a period or comma after a letter or digit.
SAFE_SPLIT_PATTERN = regex.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-z一-龥])(?=[.,。，])"
)


class ByteCodec:
    """A byte-level BPE codec whose ranks are loaded on the driver and serialized with the tasks."""

    def __init__(self, rank_file: str):
        lines = Path(resolve_tokenizer_path(rank_file)).read_bytes().splitlines()
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }

    @cached_property
    def of_texts(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "texts",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def of_matches(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "matches", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    def encode(self, text: str, slice_chars: int) -> np.ndarray:
        id_arrays = [np.empty(0, np.uint32)]
        for text_slice in split_at_token_boundaries(text, slice_chars):
            if len(text_slice) <= 2 * slice_chars:
                id_arrays.append(
                    self.of_texts.encode_to_numpy(text_slice, disallowed_special=())
                )
            else:
                # tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
                matches = regex.findall(SPLIT_PATTERN, text_slice)
                id_arrays.extend(
                    self.of_matches.encode_to_numpy(match, disallowed_special=())
                    for match in matches
                )
        return np.concatenate(id_arrays)


def split_at_token_boundaries(text: str, slice_chars: int) -> Iterator[str]:
    """Split a text roughly every ``slice_chars`` characters, only at boundaries that preserve its tokenization."""
    start = 0
    while start < len(text):
        boundary = SAFE_SPLIT_PATTERN.search(text, start + slice_chars)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def encode(
    docs_df: DataFrame,
    rank_file: str = RANK_FILE,
    *,
    text_col: str = "text",
    slice_chars: int = SLICE_CHARS,
    verify: bool = False,
) -> DataFrame:
    """Tokenize each document and add ``token_ids`` and ``n_tokens``, matching tiktoken's output for the full text.

    Null or empty text yields no tokens, and special token strings are encoded as ordinary text. Long texts are
    encoded in slices to bound memory usage, which does not change the IDs. Rows are processed independently, so
    duplicate rows and nulls in other columns are preserved. Output columns overwrite input columns of the same name.

    If ``verify`` is set, also add ``round_trip``, which is true when the IDs decode to the text's original bytes.
    """
    codec = ByteCodec(rank_file)

    def encode_chunk(texts: pa.Array) -> dict:
        id_arrays = [codec.encode(text, slice_chars) for text in texts.to_pylist()]
        lengths = [len(token_ids) for token_ids in id_arrays]
        columns = {
            "token_ids": build_list_array(
                lengths_to_offsets(lengths), np.concatenate(id_arrays).view(np.int32)
            ),
            "n_tokens": lengths,
        }
        if verify:
            decoded = (
                codec.of_texts.decode_bytes(token_ids.tolist())
                for token_ids in id_arrays
            )
            columns["round_trip"] = [
                actual == expected
                for actual, expected in zip(decoded, to_utf8_bytes(texts))
            ]
        return columns

    output_schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_struct_fields(
        docs_df, chunked_udf(encode_chunk, output_schema)(null_to_empty(text_col))
    )


def decode(
    rows: DataFrame, rank_file: str = RANK_FILE, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs to raw bytes, adding or replacing the ``decoded`` column.

    The bytes may not be valid UTF-8, because a token can end mid-character. A null or empty list yields
    empty bytes. A list containing a null or out-of-vocabulary ID yields null.
    """
    codec = ByteCodec(rank_file)
    vocab_ids = np.fromiter(codec.ranks.values(), np.int64)

    def decode_chunk(id_lists: pa.ListArray) -> dict:
        values, offsets = flatten_lists(id_lists)
        flat_ids = values.fill_null(-1).to_numpy()
        invalid_counts = np.diff(
            lengths_to_offsets(~np.isin(flat_ids, vocab_ids))[offsets]
        )
        sequences = zip(np.split(flat_ids, offsets[1:-1]), invalid_counts)
        return {
            "decoded": [
                None if num_invalid else codec.of_texts.decode_bytes(ids.tolist())
                for ids, num_invalid in sequences
            ]
        }

    return with_struct_fields(
        rows, chunked_udf(decode_chunk, "decoded binary")(F.col(ids_col))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of its token IDs and decoded bytes."""
    return decode(encode(read_documents(spark, data_dir))).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
