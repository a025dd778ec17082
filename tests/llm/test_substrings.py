from collections import Counter
from random import Random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargemart.definitions import read_sql_definition
from chargemart.llm import substrings
from chargemart.llm.arrays import lengths_to_offsets
from chargemart.llm.relative_lz import ReferenceBlock
from chargemart.llm.substrings import remove_repeated_passages, repeated_passage_report
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_records,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_coverage(sequences, window):
    ngrams = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in sequences
    ]
    counts = Counter(ngram for seq_ngrams in ngrams for ngram in seq_ngrams)
    starts = [
        [start for start, ngram in enumerate(seq_ngrams) if counts[ngram] > 1]
        for seq_ngrams in ngrams
    ]
    return [
        {start + offset for start in seq_starts for offset in range(window)}
        for seq_starts in starts
    ]


def make_reference_block(passages):
    _, word_ids = np.unique(np.concatenate(passages), return_inverse=True)
    return ReferenceBlock(
        word_ids, lengths_to_offsets([len(passage) for passage in passages])
    )


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=30), min_size=1, max_size=5
    ),
    st.integers(1, 6),
)
def test_duplicate_spans_match_brute_force_coverage(passages, window):
    covered = [set() for _ in passages]
    for passage_index, start, end in zip(
        *make_reference_block(passages).duplicate_spans(window)
    ):
        covered[passage_index].update(range(start, end))
    assert covered == brute_force_coverage(passages, window)


def test_detects_duplicate_across_greedy_factor_boundary():
    block = make_reference_block([list("abcdef"), list("abc"), list("bcde")])
    starts, ends = block.factors()
    assert (ends - starts)[:3].tolist() == [3, 2, 1]
    assert sorted(zip(*block.duplicate_spans(4))) == [(0, 1, 5), (2, 0, 4)]


@pytest.mark.parametrize(("window", "max_anchor_passages"), [(35, 512), (6, 2)])
def test_removal_matches_brute_force(spark, window, max_anchor_passages):
    rng = Random(window)
    shared_passages = [generate_text(rng, window + extra) for extra in (-1, 0, 1, 30)]
    rows = [
        (
            n,
            "\n".join(
                [
                    generate_text(rng, 9),
                    *rng.choices(shared_passages, k=2),
                    generate_text(rng, 40),
                ]
            ),
        )
        for n in range(30)
    ]
    single_doc_passage = generate_text(rng, 50)
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (31, "la " * (window + 1)),
        (32, f"{single_doc_passage} x {single_doc_passage}"),
        (None, shared_passages[3].upper()),
    ]
    rows += [(0, f"{generate_text(rng, 160_000)}\t{shared_passages[1]}")]
    docs_df = create_documents_df(spark, rows).repartition(3)
    result = collect_records(
        remove_repeated_passages(
            docs_df, window, max_anchor_passages=max_anchor_passages
        )
    )

    sequences = [split_words(text) for _, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            len(removed_indices),
            tuple(
                word for index, word in enumerate(words) if index not in removed_indices
            ),
        )
        for (doc_id, _), words, removed_indices in zip(
            rows, sequences, brute_force_coverage(sequences, window)
        )
    ]
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            tuple(split_words(row["text"])),
        )
        for row in result
    ]
    assert Counter(actual) == Counter(expected)
    assert all(
        (row["doc_id"], row["text"]) in rows
        for row in result
        if not row["duplicate_spans"]
    )


def test_removes_all_copies_when_partition_count_exceeds_block_size(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK_PASSAGES", 2)
    docs_df = spark.range(17, numPartitions=17).selectExpr(
        "id AS doc_id", "concat(id, ' a b c d ', id) AS text"
    )
    result_df = remove_repeated_passages(docs_df, window=3, max_anchor_passages=2)
    assert sorted((row.doc_id, row.text) for row in result_df.collect()) == [
        (n, f"{n} {n}") for n in range(17)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            read_sql_definition("repeated_passage_report")
        ).to_arrow_table()
    assert_same_rows(repeated_passage_report(spark, small_dir).toArrow(), expected)
