"""Finding email addresses, IP addresses, card numbers and phone numbers with a character-level tagger.

Patterns find the standard spellings. The tagger reads every character as well, and adds what they miss:
national phone numbers, disguised email addresses, IPv6 and the like. From labelled spans it also learns
kinds that have no pattern, such as names.
"""

from __future__ import annotations

from collections.abc import Sequence
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.llm.arrays import run_offsets, encode_characters
from chargemart.llm.corpus import (
    chunked_udf,
    null_to_empty,
    read_documents,
    with_struct_fields,
)
from chargemart.llm.lstm_crf import Tagger
from chargemart.llm.pii_rules import (
    NON_PII_TEMPLATES,
    PII_KINDS,
    PII_TEMPLATES,
    Span,
    is_plausible,
    generate_synthetic_value,
    pattern_spans,
)
from chargemart.runtime import materialize_to_parquet

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
EXAMPLE_CHARS = 80
MAX_EXAMPLES = 12_000
TRAINING_STEPS = 400

# The tagger's alphabet is lowercase ASCII with one digit for all, any other letter, and any other character.
OTHER_LETTER = 128
OTHER_CHARACTER = 129
ALPHABET_SIZE = 130
PADDING = "\n"


class SpanTagger(NamedTuple):
    """A trained network, and the kinds that its tags from 1 on stand for."""

    network: Tagger
    kinds: tuple[str, ...]


def build_training_snippets(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, *, text_col: str = "text"
) -> DataFrame:
    """Training rows of (text, spans) for a corpus that nobody has labelled: at most ``max_examples`` snippets.

    Half of a document's snippets lie around a digit or an at sign, if it has one. The patterns label them.
    Most also get a made-up value: personal data in a spelling that the patterns may miss, or a look-alike.
    """
    text, size = F.col("text"), docs.count()
    per_document = max(2, -(-max_examples // max(size, 1)))
    texts = _downsample(
        docs.select(F.col(text_col).alias("text")), "text", size, max_examples // 2
    ).filter(text != "")
    texts = texts.withColumns(
        {"seed": F.xxhash64(text), "sign": F.regexp_instr(text, F.lit("[0-9@]"))}
    )

    def snippet(number: Column) -> Column:
        draw = F.xxhash64("seed", number)
        near_sign = F.greatest(
            F.col("sign") - 15 - F.pmod(draw, F.lit(EXAMPLE_CHARS // 2)), F.lit(1)
        )
        anywhere = (
            F.pmod(draw, F.greatest(F.length(text) - EXAMPLE_CHARS // 2, F.lit(1))) + 1
        )
        start = F.when((F.col("sign") > 0) & (number % 2 == 0), near_sign).otherwise(
            anywhere
        )
        return F.struct(
            F.substring(text, start.cast("int"), F.lit(EXAMPLE_CHARS)).alias("text"),
            draw.alias("draw"),
        )

    def label_chunk(snippets: pa.Array, draws: pa.Array) -> dict:
        labelled = [
            _label_and_augment(each, Random(draw))
            for each, draw in zip(snippets.to_pylist(), draws.to_pylist())
        ]
        return {
            "text": [each for each, _ in labelled],
            "spans": [spans for _, spans in labelled],
        }

    snippets = texts.select(
        F.inline(F.transform(F.sequence(F.lit(1), F.lit(per_document)), snippet))
    )
    labels = chunked_udf(label_chunk, f"text string, spans {SPANS_TYPE}")(
        text, F.col("draw")
    )
    return materialize_to_parquet(
        with_struct_fields(
            snippets.distinct().orderBy("draw").limit(max_examples), labels
        ).drop("draw")
    )


def train_tagger(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    steps: int = TRAINING_STEPS,
    *,
    kinds: Sequence[str] = PII_KINDS,
) -> SpanTagger:
    """Train on rows of ``text`` and ``spans`` (kind, start, end), cut into short pieces.

    At most ``max_examples`` pieces, drawn by hash, are collected. Null texts are skipped. Spans that
    are null, have a null field or are of none of ``kinds`` are ignored. A tagger that had no examples tags nothing.
    """
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{EXAMPLE_CHARS}}}"), 0)
    pieces = labelled.select("spans", F.posexplode(cut).alias("number", "piece"))
    start = F.col("number") * EXAMPLE_CHARS
    inside = F.filter(
        "spans", lambda span: (span.end > start) & (span.start < start + EXAMPLE_CHARS)
    )
    wanted = F.filter(inside, lambda span: span.kind.isin(*kinds))
    pieces = pieces.select("piece", start.alias("start"), wanted.alias("spans"))
    examples = (
        _downsample(pieces, "piece", pieces.count(), max_examples)
        .orderBy(F.xxhash64("piece"))
        .take(max_examples)
    )

    random = np.random.default_rng(0)
    network = Tagger.untrained(ALPHABET_SIZE, len(kinds) + 1, random)
    if examples:
        padded = [example.piece.ljust(EXAMPLE_CHARS, PADDING) for example in examples]
        symbols, _ = encode_characters(padded, _encode_character, np.uint8)
        tags = np.zeros((len(examples), EXAMPLE_CHARS), np.int8)
        for of_example, example in zip(tags, examples):
            for span in example.spans or ():
                of_example[
                    max(span.start - example.start, 0) : span.end - example.start
                ] = (kinds.index(span.kind) + 1)
        network.fit(symbols.reshape(tags.shape).T, tags.T, steps, random)
    return SpanTagger(network, tuple(kinds))


def detect_pii(
    docs: DataFrame, tagger: SpanTagger, *, text_col: str = "text"
) -> DataFrame:
    """Add ``pattern_spans``, and ``spans``, which has those and the tagger's. Both are sorted by start and kind.

    A tagged span is added if it overlaps no pattern's span and is plausible for its kind. Positions are code
    points, with exclusive ends. A long text is tagged whole, and null and empty texts have no spans. Rows are
    independent, so repeats and nulls in other columns pass through; columns with a result's name are replaced.
    """

    def find_in_chunk(chunk: pa.Array) -> dict:
        texts = chunk.to_pylist()
        matched = [pattern_spans(text) for text in texts]
        return {
            "pattern_spans": matched,
            "spans": list(
                map(_merge_spans, texts, matched, predict_spans(tagger, texts))
            ),
        }

    return with_struct_fields(
        docs,
        chunked_udf(find_in_chunk, f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}")(
            null_to_empty(text_col)
        ),
    )


def redact(
    docs: DataFrame, placeholder: str = "[{kind}]", *, text_col: str = "text"
) -> DataFrame:
    """Replace the ``spans`` that ``find_personal_data`` added by a placeholder, which may name their kind.

    Spans that overlap share the placeholder of the first. A text that is null or has no spans stays as it
    is, and so do all other columns: the spans still refer to the original text. Rows are independent.
    """

    def redact_chunk(texts: pa.Array, spans: pa.Array) -> dict:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return {
            "text": [
                text and _redact_text(text, of_text or [], placeholder)
                for text, of_text in rows
            ]
        }

    return docs.withColumn(
        text_col,
        chunked_udf(redact_chunk, "text string")(F.col(text_col), F.col("spans"))[
            "text"
        ],
    )


def predict_spans(tagger: SpanTagger, texts: list[str]) -> list[list[Span]]:
    """For each text, the runs of characters to which the tagger gives one kind."""
    symbols, offsets = encode_characters(
        [text + PADDING for text in texts], _encode_character, np.uint8
    )
    tags = tagger.network.tag(symbols, offsets, _encode_character(PADDING))
    tags[offsets[1:] - 1] = 0
    runs = run_offsets(tags)
    found: list[list[Span]] = [[] for _ in texts]
    for run in np.flatnonzero(tags[runs[:-1]]):
        row = np.searchsorted(offsets, runs[run], side="right") - 1
        found[row].append(
            Span(
                tagger.kinds[tags[runs[run]] - 1],
                *(runs[run : run + 2] - offsets[row]).tolist(),
            )
        )
    return found


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger on the corpus, and list the personal data of every document with the patterns' counts."""
    docs = read_documents(spark, data_dir)

    def listed(spans: str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(docs, train_tagger(build_training_snippets(docs))).select(
        "doc_id",
        *map(count, PII_KINDS),
        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def _downsample(rows: DataFrame, column: str, size: int, wanted: int) -> DataFrame:
    """Of ``size`` rows, about twice the wanted number by hash, so that choosing among them is bounded work."""
    return rows.filter(
        F.xxhash64(F.lit("thinning"), column) / 2.0**64 + 0.5
        < 2 * wanted / max(size, 1)
    )


def _merge_spans(text: str, matched: list[Span], tagged: list[Span]) -> list[Span]:
    if not tagged:
        return matched
    taken = np.zeros(len(text), dtype=bool)
    for span in matched:
        taken[span.start : span.end] = True
    added = [
        Span(kind, start, end)
        for kind, start, end in tagged
        if not taken[start:end].any() and is_plausible(kind, text[start:end])
    ]
    return sorted(matched + added, key=lambda span: span.order)


def _redact_text(text: str, spans: list[dict], placeholder: str) -> str:
    pieces, done = [], 0
    for span in spans:
        if span["start"] >= done:
            pieces += text[done : span["start"]], placeholder.format(kind=span["kind"])
        done = max(done, span["end"])
    return "".join(pieces) + text[done:]


def _label_and_augment(snippet: str, random: Random) -> tuple[str, list[Span]]:
    """A snippet with its spans. One without any usually gets a made-up value between two of its words."""
    if (spans := pattern_spans(snippet)) or random.random() < 0.15:
        return snippet, spans
    kind = random.choices([*PII_KINDS, None], weights=[4, 2, 2, 4, 5])[0]
    value = generate_synthetic_value(
        random.choice(PII_TEMPLATES[kind] if kind else NON_PII_TEMPLATES), random
    )
    start = snippet.rfind(" ", 0, random.randrange(EXAMPLE_CHARS - len(value))) + 1
    after = random.choices([" ", ", ", ". ", ".\n", "\n"], weights=[6, 1, 1, 1, 1])[0]
    text = snippet[:start] + value + after + snippet[start:]
    return text[:EXAMPLE_CHARS], [Span(kind, start, start + len(value))] if kind else []


def _encode_character(character: str) -> int:
    if character.isascii():
        return ord("0" if character.isdigit() else character.lower())
    return OTHER_LETTER if character.isalpha() else OTHER_CHARACTER
