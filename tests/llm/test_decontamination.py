"""Tests for benchmark decontamination. The items defined here and their corrupted copies are synthetic."""

from random import Random

import numpy as np
import pytest

from chargemart.llm.cgk import ItemIndex, embed_windows
from chargemart.llm.decontamination import (
    benchmark_leaks,
    find_benchmark_leaks,
    hash_word_sequences,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_records,
    read_sample_table,
)

ITEMS_SCHEMA = "item_id long, text string"


def min_window_edit_distance(item, words):
    row = [0] * (len(words) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + num_deleted] = generate_text(rng, num_inserted, "bb").split()
    return words


def test_merged_cgk_walks_match_individual_walks():
    words, _ = hash_word_sequences([generate_text(Random(0), 200)])
    merged = embed_windows(words, np.arange(len(words)), 7, [0, 5, 40])
    for start in range(0, len(words), 9):
        for step, individual in embed_windows(
            words, np.array([start]), 7, [0, 5, 40]
        ).items():
            assert (
                merged[step].places[merged[step].walkers[start]] == individual.places[0]
            )
    assert len(merged[40].places) < len(words) / 2


def test_search_meets_target_recall_and_reports_exact_edit_distances():
    rng = Random(1)
    items = [generate_text(rng, rng.randint(5, 70)).split() for _ in range(60)]
    index = ItemIndex(
        *hash_word_sequences([" ".join(item) for item in items]),
        max_edit_rate=0.15,
        recall=0.95,
    )
    texts, expected = [], {}
    for row in range(600):
        item = items[row % 60]
        max_edits = len(item) * 15 // 100
        corrupted = apply_random_edits(item, max_edits + (row >= 480) * 3, rng)
        texts.append(
            [
                *generate_text(rng, row % 7).split(),
                *corrupted,
                *generate_text(rng, row % 5).split(),
            ]
        )
        if (distance := min_window_edit_distance(item, texts[-1])) <= max_edits:
            expected[row, row % 60] = distance

    matches = index.search(*hash_word_sequences([" ".join(words) for words in texts]))
    assert len(matches) >= 0.95 * len(expected) > 400
    for row, item, start, end, edits in matches:
        assert (
            edits
            == expected[row, item]
            == min_window_edit_distance(items[item], texts[row][start:end])
        )


def test_long_item_is_matched_and_verified_without_truncation():
    rng = Random(3)
    item = generate_text(rng, 3_000).split()
    index = ItemIndex(
        *hash_word_sequences([" ".join(item)]), max_edit_rate=0.15, recall=0.95
    )
    texts = [apply_random_edits(item, 450, rng), item[400:], item[:2_000]]
    matches = index.search(*hash_word_sequences([" ".join(words) for words in texts]))
    assert matches[:, 0].tolist() == [0, 1] and matches[1].tolist() == [
        1,
        0,
        0,
        2_600,
        400,
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_flags_leaks_among_edge_case_rows(spark, block_bytes):
    rng = Random(2)
    first = generate_text(rng, 30)
    second = "Größe, " + generate_text(rng, 12, "bb")
    unspaced = "今天天气很好我们出去"
    items = [
        (1, first),
        (1, first),
        (None, second),
        (3, unspaced),
        (4, "no id"),
        (5, None),
        (6, ""),
    ]
    rows = [
        (1, f"{generate_text(rng, 200_000)} {first}"),
        (None, "!! ".join(second.upper().split())),
        (2, f"你好{unspaced}吧"),
        (2, f"你好{unspaced}吧"),
        (3, first[: len(first) // 2]),
        (4, first[len(first) // 2 :]),
        *EDGE_CASE_ROWS,
    ]
    flagged_df = find_benchmark_leaks(
        create_documents_df(spark, rows),
        create_documents_df(spark, items, ITEMS_SCHEMA),
        block_bytes=block_bytes,
    )
    result = collect_records(flagged_df)
    leaks = [(row["doc_id"], *leak.values()) for row in result for leak in row["leaks"]]
    assert sorted(leaks, key=str) == [
        (1, 1, 200_000, 200_030, 0),
        *[(2, 3, 2, 12, 0)] * 2,
        (None, None, 0, 13, 0),
    ]
    assert (len(result), sum(row["contaminated"] for row in result)) == (len(rows), 4)


def test_empty_tables(spark):
    empty_benchmark = create_documents_df(spark, [], ITEMS_SCHEMA)
    assert not any(
        row["contaminated"]
        for row in collect_records(
            find_benchmark_leaks(
                create_documents_df(spark, EDGE_CASE_ROWS), empty_benchmark
            )
        )
    )
    assert (
        find_benchmark_leaks(create_documents_df(spark, []), empty_benchmark).collect()
        == []
    )


def test_report_includes_all_exact_matches_and_few_others(spark, small_dir):
    items = read_sample_table(small_dir, "benchmark")
    exact_matches = {
        (doc["doc_id"], item["item_id"])
        for doc in read_sample_table(small_dir)
        for item in items
        if item["text"].casefold() in doc["text"].casefold()
    }
    rows = benchmark_leaks(spark, small_dir).collect()
    matches = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    assert (
        exact_matches
        and exact_matches <= matches
        and len(matches) <= 2 * len(exact_matches)
    )
