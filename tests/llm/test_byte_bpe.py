from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargemart.llm.byte_bpe import (
    RANK_FILE,
    ByteCodec,
    decode,
    encode,
    token_round_trip,
)
from chargemart.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_records,
    read_sample_table,
)


@pytest.fixture(scope="module")
def codec():
    return ByteCodec(RANK_FILE)


@settings(deadline=None, max_examples=400, derandomize=True)
@given(st.text(" \n\t\r\u00a0\u3000\x1casl'1٣.,é中。𝄞", max_size=60), st.integers(1, 9))
def test_chunked_encoding_matches_full_text_encoding(codec, text, slice_chars):
    assert codec.encode(text, slice_chars).tolist() == codec.of_texts.encode_ordinary(
        text
    )


@pytest.mark.parametrize("unit", [" ", "a", "中", "-"])
def test_long_run_without_safe_split_point_round_trips(codec, unit):
    text = unit * 1_100_000 + "x"
    assert (
        codec.of_texts.decode_bytes(codec.encode(text, 1 << 16).tolist())
        == text.encode()
    )


def test_edge_case_rows_round_trip(spark, codec):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "<|endoftext|> isn't special\x00"),
        (2, "a long text, " * 30_000),
    ]
    docs = create_documents_df(spark, rows).withColumn("n_tokens", F.lit("replaced"))
    result = collect_records(decode(encode(docs)))
    assert [(row["doc_id"], row["text"]) for row in result] == rows
    for row in result:
        assert row["token_ids"] == codec.of_texts.encode_ordinary(row["text"] or "")
        assert (row["n_tokens"], row["decoded"]) == (
            len(row["token_ids"]),
            (row["text"] or "").encode(),
        )
    assert decode(encode(create_documents_df(spark, []))).collect() == []


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark, codec):
    token_id_lists = [[codec.ranks[b"\xc3"]], None, [], [5, 60_000], [None], [-1]]
    decoded = decode(
        create_small_df(spark, zip(token_id_lists), "token_ids array<int>")
    ).collect()
    assert [row.decoded for row in decoded] == [b"\xc3", b"", b"", None, None, None]


def test_report_digests_match_tiktoken(spark, small_dir, codec):
    expected = []
    for doc in read_sample_table(small_dir):
        ids = codec.of_texts.encode_ordinary(doc["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(token_round_trip(spark, small_dir).collect()) == sorted(expected)
