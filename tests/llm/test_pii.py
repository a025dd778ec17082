"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargemart.llm import lstm_crf, pii
from chargemart.llm.corpus import read_documents
from chargemart.llm.lstm_crf import Tagger, viterbi_decode
from chargemart.llm.pii_rules import PII_KINDS, pattern_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_records,
    read_sample_table,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.- \n+(é٣0",
    "b.c",
    "x@y.z",
    "1.2.",
    "255",
    "0256",
    "4111111111111111",
    "+1 555 010 ",
]


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            digit if index % 2 == 0 else 2 * digit % 9 or digit
            for index, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return pii.train_tagger(
        pii.build_training_snippets(read_documents(spark, small_dir))
    )


@settings(deadline=None, max_examples=1000, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert pattern_spans(text) == reference_spans(text)


def test_patterns_avoid_quadratic_backtracking_on_long_runs():
    assert pattern_spans("a" * 500_000 + " @ " + "1" * 300_000 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = Tagger(
        *(
            rng.normal(0, 0.3, weights.shape)
            for weights in Tagger.untrained(6, 3, rng).parameters
        )
    )
    windows = rng.integers(6, size=(7, 4))
    tags = rng.integers(3, size=(7, 4))
    loss, gradients = model.loss_and_gradients(windows, tags)
    for parameter, gradient in zip(model.parameters, gradients):
        delta = rng.normal(0, 1e-7, parameter.shape)
        parameter += delta
        assert model.loss_and_gradients(windows, tags)[0] - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        parameter -= delta


def test_windowed_decoding_matches_single_viterbi_pass(monkeypatch):
    monkeypatch.setattr(lstm_crf, "MARGIN", 1)
    rng = np.random.default_rng(1)
    scores = rng.integers(-999, 999, (60, 3))
    transitions = rng.integers(-999, 999, (3, 3)) + 4000 * np.eye(3)

    def reference_viterbi(emissions):
        paths = [(score, [tag]) for tag, score in enumerate(emissions[0])]
        for row in emissions[1:]:
            candidates = [
                [
                    (total + transitions[path[-1], tag], [*path, tag])
                    for total, path in paths
                ]
                for tag in range(3)
            ]
            paths = [
                (total + score, path)
                for (total, path), score in zip(map(max, candidates), row)
            ]
        return max(paths)[1]

    windows = np.float32(scores).reshape(15, 4, 3).transpose(1, 2, 0)
    tags = viterbi_decode(windows, np.float32(transitions), np.isin(range(15), [0, 10]))
    assert tags.T.ravel().tolist() == reference_viterbi(
        scores[:40]
    ) + reference_viterbi(scores[40:])


def test_tagger_alone_recovers_pattern_spans_in_unseen_documents(
    tagger, small_dir, medium_dir
):
    train_texts = {doc["text"] for doc in read_sample_table(small_dir)}
    texts = [
        doc["text"]
        for doc in read_sample_table(medium_dir)
        if doc["text"] not in train_texts
    ]
    expected = {
        (n, *span) for n, text in enumerate(texts) for span in pattern_spans(text)
    }
    predicted = {
        (n, *span)
        for n, spans in enumerate(pii.predict_spans(tagger, texts))
        for span in spans
    }
    assert len(predicted & expected) >= 0.85 * max(len(expected), len(predicted)) > 30


def test_tagger_detects_alternative_formats_across_window_boundaries(spark, tagger):
    kind_by_value = {
        "(212) 555-0187": "phone",
        "kari [at] example [dot] com": "email",
        "2001:db8::8a2e:7334": "ip",
    }
    filler = generate_text(Random(0), 150)
    rows = [
        (start, f"{filler[:start]} {value} {filler}")
        for value in kind_by_value
        for start in range(300, 345)
    ]
    result = collect_records(pii.detect_pii(create_documents_df(spark, rows), tagger))
    detected = [
        {
            row["text"][span["start"] : span["end"]]: span["kind"]
            for span in row["spans"]
        }
        for row in result
    ]
    assert not any(row["pattern_spans"] for row in result)
    assert (
        np.mean(
            [
                len(entities) == 1 and entities.items() <= kind_by_value.items()
                for entities in detected
            ]
        )
        > 0.9
    )


def test_tagger_learns_custom_pii_kind(spark):
    rng = Random(2)

    def make_labelled_row(doc_id):
        prefix = f"{generate_text(rng, 3)} Dr. "
        name = generate_text(rng, 1, "bb")
        ignored_spans = [None, ("hobby", 0, 2), (None, 0, 2), ("name", None, 2)]
        return (
            doc_id,
            f"{prefix}{name} {generate_text(rng, 2)}",
            [("name", len(prefix), len(prefix + name)), *ignored_spans],
        )

    train_rows = [make_labelled_row(n) for n in range(300)]
    test_rows = [make_labelled_row(n) for n in range(50)]
    labelled_df = create_documents_df(
        spark, train_rows, f"doc_id long, text string, spans {pii.SPANS_TYPE}"
    )
    name_tagger = pii.train_tagger(labelled_df, steps=100, kinds=["name"])
    result = collect_records(
        pii.detect_pii(
            create_documents_df(spark, [row[:2] for row in test_rows]), name_tagger
        )
    )
    detected = [[tuple(span.values()) for span in row["spans"]] for row in result]
    assert (
        np.mean([spans == row[2][:1] for spans, row in zip(detected, test_rows)]) > 0.9
    )


def test_redaction_replaces_exactly_the_detected_spans(spark, tagger):
    long_text = generate_text(Random(3), 50_000)
    rows = [
        (1, "𝄞 a@b.example, 10.0.0.1."),
        (2, "call +30569309025904 now"),
        (3, f"{long_text} a@b.example"),
    ]
    result = collect_records(
        pii.redact(
            pii.detect_pii(create_documents_df(spark, [*rows, *EDGE_CASE_ROWS]), tagger)
        )
    )
    expected = [
        (1, "𝄞 [email], [ip]."),
        (2, "call [phone] now"),
        (3, f"{long_text} [email]"),
        *EDGE_CASE_ROWS,
    ]
    assert [(row["doc_id"], row["text"]) for row in result] == expected
    assert [span["kind"] for span in result[1]["spans"]] == ["phone", "card"]
    assert (
        pii.redact(pii.detect_pii(create_documents_df(spark, []), tagger)).collect()
        == []
    )


def test_detection_handles_edge_case_rows_and_empty_input(spark, tagger):
    long_text = (
        "𝄞 "
        + generate_text(Random(1), 160_000)
        + " on 2024-05-17, version 1.22.3: a@b.example"
    )
    result = collect_records(
        pii.detect_pii(
            create_documents_df(spark, [*EDGE_CASE_ROWS, (1, long_text)]), tagger
        )
    )
    assert [row["spans"] for row in result[:-1]] == [[]] * len(EDGE_CASE_ROWS)
    assert result[-1]["spans"] == [
        {"kind": "email", "start": len(long_text) - 11, "end": len(long_text)}
    ]

    empty_df = create_documents_df(spark, [])
    untrained_tagger = pii.train_tagger(pii.build_training_snippets(empty_df))
    assert pii.detect_pii(empty_df, untrained_tagger).collect() == []
    assert pii.predict_spans(untrained_tagger, ["a@b.example"]) == [[]]


def test_report_counts_pattern_spans(spark, small_dir, tagger, monkeypatch):
    monkeypatch.setattr(pii, "train_tagger", lambda _: tagger)
    expected = []
    for doc in read_sample_table(small_dir):
        spans = reference_spans(doc["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )
    assert sorted(pii.personal_data_report(spark, small_dir).collect()) == sorted(
        expected
    )
