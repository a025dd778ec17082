from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest

from chargemart.llm.kneser_ney import (
    ALPHABET_SIZE,
    NGrams,
    cross_entropies,
    fit_levels,
    ngram_probabilities,
)
from chargemart.llm.language import (
    document_languages,
    identify_languages,
    train_language_models,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    collect_records,
    read_sample_table,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def reference_kneser_ney(counts, ngram):
    """Return the Kneser-Ney probability of the last symbol of ``ngram``, given n-gram counts of the same order."""
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_kneser_ney(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def trigrams(text):
    padded = f"\0\0 {text} "
    return [padded[end - 3 : end] for end in range(4, len(padded) + 1)]


@pytest.fixture(scope="module")
def models(spark):
    rng = Random(0)
    rows = [
        (n, generate_text(rng, 80, lang), lang)
        for n in range(300)
        for lang in SYLLABLES
    ]
    rows += [rows[0]] * 400 + [
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, "unlabelled", None),
    ]
    return train_language_models(
        create_documents_df(spark, rows, LABELLED_SCHEMA), sample_bytes=90_000
    )


def test_cross_entropy_matches_reference_implementation():
    training = [generate_text(Random(n), 60, "bb") for n in range(3)]
    unseen = ["ungkeit q ber", "ö"]
    levels = fit_levels(NGrams.of(training, 3))
    counts = Counter(ngram for text in training for ngram in trigrams(text))
    expected = [
        -np.mean(
            [np.log2(reference_kneser_ney(counts, ngram)) for ngram in trigrams(text)]
        )
        for text in unseen
    ]
    variant_ngrams = NGrams.of(["", " UngKeit, 12 q\nber!", "?", "Ö", ""], 3)
    assert cross_entropies(levels, variant_ngrams) == pytest.approx(
        [0, expected[0], 0, expected[1], 0]
    )


@pytest.mark.parametrize("context", ["ka", " k", "zz"])
def test_probabilities_sum_to_one(context):
    ngrams = np.array(
        [[*map(ord, context), symbol] for symbol in range(ALPHABET_SIZE)], np.uint32
    )
    assert ngram_probabilities(
        fit_levels(NGrams.of([generate_text(Random(1), 200)], 3)), ngrams
    ).sum() == pytest.approx(1)


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, models):
    rng = Random(2)
    known = [
        (0, generate_text(rng, size, lang).upper(), lang)
        for lang in SYLLABLES
        for size in (*range(3, 60), 150_000)
    ]
    unknown = [
        (1, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=300)), None),
        (2, "αβγ δεζ " * 20, None),
    ]
    result = collect_records(
        identify_languages(
            create_documents_df(spark, known + unknown, LABELLED_SCHEMA), models
        )
    )
    assert [model.lang for model in models] == list(SYLLABLES)
    assert all(
        row["lang_pred"] == row["lang"] and 0.9 < row["score"] <= 1
        for row in result[:-2]
    )
    assert [row["rejected"] for row in result] == [False] * len(known) + [True] * 2


def test_rare_label_does_not_disable_rejection(spark):
    rng = Random(3)
    rows = [(n, generate_text(rng, 80), "aa") for n in range(40)] + [
        (40, generate_text(rng, 30, "bb"), "bb")
    ]
    unknown = [(41, "qxj wvp fgd " * 30, None), (42, "αβγ δεζ " * 20, None)]
    docs = create_documents_df(spark, rows + unknown, LABELLED_SCHEMA)
    result = collect_records(identify_languages(docs, train_language_models(docs)))
    assert [row["doc_id"] for row in result if row["rejected"]] == [41, 42]


def test_raises_when_labels_exceed_max_languages(spark):
    docs = create_documents_df(
        spark, [(n, "some text", f"label {n}") for n in range(3)], LABELLED_SCHEMA
    )
    with pytest.raises(ValueError, match="3 languages"):
        train_language_models(docs, max_languages=2)


def test_texts_without_letters_are_undetermined(spark, models):
    result = collect_records(
        identify_languages(
            create_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 \u0301 ½")]), models
        )
    )
    undetermined = [
        (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
        for row in result
    ]
    assert undetermined == [True, True, True, False, True, False, False, False, True]
    assert identify_languages(create_documents_df(spark, []), models).collect() == []


def test_texts_with_letters_are_accepted_without_training_data(spark):
    empty_models = train_language_models(
        create_documents_df(spark, [], LABELLED_SCHEMA)
    )
    result = collect_records(
        identify_languages(
            create_documents_df(spark, [(1, "some text"), (2, "")]), empty_models
        )
    )
    assert [(row["lang_pred"], row["rejected"]) for row in result] == [
        ("und", False),
        ("und", True),
    ]


def test_held_out_documents_are_identified(spark, small_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_sample_table(small_dir)}
    rows = document_languages(spark, small_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id] and not row.rejected
                for row in rows
                if row.held_out
            ]
        )
        > 0.95
    )
