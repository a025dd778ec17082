"""Tests for chat formatting and loss masking. All conversation turns are synthetic."""

from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargemart.llm.chat import (
    ChatTemplate,
    load_chat_tokenizer,
    format_conversations,
    span_mask,
)
from tests.llm.support import create_documents_df, collect_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# The default rank file's vocabulary in another library's format, used to cross-check ids and offsets.
TOKENIZER_FILE = "byte_bpe_50k.json"
FRAGMENTS = [*ChatTemplate().markers, "\\", "<", "turn>", "/", "\n", " ", "é", "𝄞"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def format_turns(spark, turns, **options):
    rows = collect_records(
        format_conversations(
            create_documents_df(spark, turns, TURNS_SCHEMA), **options
        ),
        keeps_columns=False,
    )
    return {(row["conv_id"], row["part"]): row for row in rows}


def decode_masked_tokens(row):
    ids = list(compress(row["token_ids"], row["loss_mask"]))
    return load_chat_tokenizer(TOKENIZER_FILE).decode(ids)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_escaping_prevents_turn_marker_injection(turns):
    template = ChatTemplate()
    text, spans = template.render(turns)
    assert template.parse(text) == turns
    assert [template.unescape(text[start:end]) for start, end in spans] == [
        content for _, content in turns
    ]
    assert all(text.count(marker) == len(turns) for marker in template.markers)


def test_span_mask_selects_overlapping_tokens():
    tokens = [(0, 2), (2, 3), (2, 3), (3, 7), (7, 9), (9, 12)]
    spans = [(1, 1), (2, 3), (6, 8), (12, 12)]
    assert span_mask(tokens, spans).tolist() == [False, True, True, True, True, False]


def test_rank_and_json_tokenizers_return_same_ids_and_offsets():
    rank_tokenizer = load_chat_tokenizer()
    json_tokenizer = load_chat_tokenizer(TOKENIZER_FILE)

    def assert_same_encoding(turns):
        text, _ = ChatTemplate().render(turns)
        for actual, expected in zip(
            rank_tokenizer.encode_with_offsets(text),
            json_tokenizer.encode_with_offsets(text),
        ):
            assert actual.tolist() == expected.tolist()

    assert rank_tokenizer.special_ids == json_tokenizer.special_ids
    settings(deadline=None, derandomize=True)(
        given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))(
            assert_same_encoding
        )
    )()
    assert_same_encoding(
        [
            ("user", "it's 語 𝄞é,  да\n" * 10_000),
            ("", ""),
            ("assistant", " " * 200_000 + "x"),
        ]
    )


def test_encodes_long_whitespace_run():
    text, _ = ChatTemplate().render([("user", " " * 1_500_000)])
    tokenizer = load_chat_tokenizer()
    ids, spans = tokenizer.encode_with_offsets(text)
    assert (tokenizer.decode(ids.tolist()), spans[-1, 1]) == (text, len(text))


@pytest.mark.parametrize("options", [{}, {"tokenizer_file": TOKENIZER_FILE}])
def test_loss_mask_covers_exactly_the_assistant_content(spark, options):
    messages = [" yes 𝄞  ", "\\</turn><|endoftext|>\n", "long " * 40_000]
    turns = [
        (1, 2 * n + k, role, text)
        for n, text in enumerate(messages)
        for k, role in enumerate(["user", "assistant"])
    ]
    [row] = format_turns(spark, turns[::-1], **options).values()
    tokenizer = load_chat_tokenizer(TOKENIZER_FILE)
    assert ChatTemplate.unescape(decode_masked_tokens(row)) == "".join(messages)
    assert tokenizer.decode(row["token_ids"]) == row["formatted"]
    assert tokenizer.special_ids["<|endoftext|>"] not in row["token_ids"]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    turns = [
        (1, None, "user", "z"),
        (1, 5, "tool", "b"),
        (1, 5, "tool", "a"),
        (1, 5, "tool", "a"),
        (1, -1, None, None),
    ]
    rows = format_turns(
        spark,
        [*turns, (None, 0, "tool", "")],
        trained_roles=["tool"],
        train_turn_end=True,
    )
    expected = [("", ""), ("tool", "a"), ("tool", "a"), ("tool", "b"), ("user", "z")]
    assert ChatTemplate().parse(rows[1, 0]["formatted"]) == expected
    assert (decode_masked_tokens(rows[1, 0]), decode_masked_tokens(rows[None, 0])) == (
        "a</turn>a</turn>b</turn>",
        "</turn>",
    )
    assert format_turns(spark, []) == {}


def test_splits_oversized_conversation_at_turn_boundaries(spark, as_if_large):
    turns = [(1, n**5, "user", f"turn {n}") for n in range(400)] + [
        (1, None, "user", "last")
    ] * 200
    rows = format_turns(
        spark, [*turns, (2, 0, "user", "a"), (2, 10**15, "user", "b")], part_bytes=300
    )
    parts = [ChatTemplate().parse(rows[key]["formatted"]) for key in sorted(rows)]
    assert parts.pop() == [("user", "a"), ("user", "b")]
    assert [turn for part in parts for turn in part] == [turn[2:] for turn in turns]
    assert max(map(len, parts)) < 30
    assert all(row["is_cut"] == (row["conv_id"] == 1) for row in rows.values())
