import re
from random import Random

import pytest
from pyspark.sql import functions as F

from chargemart.llm import bottom_k
from chargemart.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_records,
    split_words,
)
from tests.support import physical_plan


def shingles(text):
    words = split_words((text or "").lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def estimate_set_metrics(spark, pairs, k):
    pairs_df = create_small_df(spark, pairs, "a string, b string")
    left, right = F.col("a"), F.col("b")
    sketches = pairs_df.select(
        [bottom_k.compute_sketch(name, k).alias(name) for name in "ab"]
    )
    metrics = bottom_k.estimate_jaccard(left, right, k), bottom_k.estimate_containment(
        left, right, k
    )
    return sketches.select(
        *metrics, bottom_k.estimate_distinct_count(left, k)
    ).collect()


def exact_set_metrics(pair):
    left, right = map(shingles, pair)
    overlap = len(left & right)
    return (
        overlap / len(left | right) if left | right else 1,
        overlap / len(left) if left else 1,
        len(left),
    )


def test_estimates_are_exact_below_sketch_capacity(spark):
    text = generate_text(Random(0), 100)
    pairs = [
        (text, text[200:]),
        (text.upper(), text),
        (None, ""),
        ("", "a"),
        ("a", None),
    ]
    pairs += [("a b", "a  b"), ("a " * 900, "a")]
    assert estimate_set_metrics(spark, pairs, 128) == [
        pytest.approx(exact_set_metrics(pair)) for pair in pairs
    ]


def test_full_sketch_estimates_are_within_error_bounds(spark):
    words = generate_text(Random(1), 30_000).split()
    pairs = [
        (" ".join(words[:10_000]), " ".join(words[start:]))
        for start in (0, 2_000, 5_000, 9_000, 10_000)
    ]
    for (jaccard, containment, count), pair in zip(
        estimate_set_metrics(spark, pairs, 1024), pairs
    ):
        assert (jaccard, containment) == pytest.approx(
            exact_set_metrics(pair)[:2], abs=0.08
        )
        assert count == pytest.approx(exact_set_metrics(pair)[2], rel=0.1)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(Random(2), 3_000).split()
    chunks = [
        (1, " ".join(words[start : start + 1_004]))
        for start in (0, 1_000, 2_000, 2_000)
    ]
    [full_doc] = collect_records(
        bottom_k.add_sketches(create_documents_df(spark, [(1, " ".join(words))]))
    )
    sketched = bottom_k.add_sketches(
        create_documents_df(spark, [*chunks, (1, None), (None, "")])
    )
    assert dict(bottom_k.merge_sketches(sketched, "doc_id").collect()) == {
        1: full_doc["sketch"],
        None: [],
    }
    half_sketches = [
        bottom_k.compute_sketch(F.lit(" ".join(half)))
        for half in (words[:1_504], words[1_500:])
    ]
    assert (
        spark.range(1).select(bottom_k.union_sketches(*half_sketches)).first()[0]
        == full_doc["sketch"]
    )


def test_sketches_edge_case_rows_without_python_udfs_or_shuffle(spark):
    sketched = bottom_k.add_sketches(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (1, generate_text(Random(3), 200_000))]
        ).coalesce(1)
    )
    assert [len(row["sketch"]) for row in collect_records(sketched)] == [
        0,
        0,
        0,
        1,
        0,
        1,
        1,
        1,
        128,
    ]
    assert not re.search("Python|Arrow|Exchange", physical_plan(sketched))
    assert (
        bottom_k.merge_sketches(
            bottom_k.add_sketches(create_documents_df(spark, [])), "doc_id"
        ).collect()
        == []
    )
