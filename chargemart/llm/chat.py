"""Format conversations as token ids, with a loss mask aligned by character offsets.

Each conversation is rendered in full and encoded once, so its tokens match those the model sees at
inference time. The mask is built by intersecting the spans of the trained turns with the token spans.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargemart.llm.chat_tokenizers import JsonTokenizer, RankFileTokenizer
from chargemart.llm.corpus import chunked_udf, null_to_empty, with_struct_fields
from chargemart.operators.joins import lookup_join
from chargemart.operators.sequences import add_position_and_lag
from chargemart.runtime import materialize_to_parquet

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
TURN_ORDER = ("unnumbered", "turn", "role", "text")
TURNS_PER_CHUNK = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``<turn>role<text>text</turn>``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of any
    marker or other ``reserved`` string. This prevents turn injection and makes rendering reversible.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        if any(
            len(control) < 2 or "\\" in control
            for control in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in (*self.markers, *self.reserved)
        ]
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns and return the string with the character span of each turn's text."""
        rendered_turns, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.turn_start}{self.escape(role)}{self.text_start}"
            body = self.escape(text)
            rendered_turns.append(header + body + self.turn_end)
            spans.append((offset + len(header), offset + len(header) + len(body)))
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation back into (role, text) turns."""
        turns = re.findall(
            "(?s)" + "(.*?)".join(map(re.escape, self.markers)), rendered
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def load_chat_tokenizer(
    tokenizer_file: str = TOKENIZER_FILE, template: ChatTemplate = ChatTemplate()
) -> JsonTokenizer | RankFileTokenizer:
    """Load a JSON tokenizer or rank file. Template markers become special tokens, so no token crosses their boundaries."""
    tokenizer_cls = (
        JsonTokenizer if tokenizer_file.endswith(".json") else RankFileTokenizer
    )
    return tokenizer_cls(tokenizer_file, template.markers)


def span_mask(token_spans: ArrayLike, spans: Sequence[tuple[int, int]]) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Both inputs are sorted, so each span takes two binary searches."""
    token_starts, token_ends = np.asarray(token_spans, dtype=np.int64).reshape(-1, 2).T
    starts, ends = (
        np.array([span for span in spans if span[0] < span[1]], dtype=np.int64)
        .reshape(-1, 2)
        .T
    )
    mask = np.zeros(len(token_starts), dtype=bool)
    for first, stop in zip(
        token_ends.searchsorted(starts, side="right"), token_starts.searchsorted(ends)
    ):
        mask[first:stop] = True
    return mask


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str = TOKENIZER_FILE,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_roles: Collection[str] = ("assistant",),
    train_turn_end: bool = False,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Convert rows of (conv_id, turn, role, text) to (conv_id, part, is_cut, formatted, token_ids, loss_mask).

    The mask is true for the text tokens of ``trained_roles`` and, with ``train_turn_end``, for their end-of-turn
    markers. A conversation normally yields one row with ``part`` 0. One that exceeds ``part_bytes``, far beyond a
    model's context window, is flagged ``is_cut`` and split at turn boundaries into parts formatted by separate tasks.

    Null roles and texts are treated as empty, null turn numbers sort last, and null ids form one conversation.
    Ties are broken by role and text, and duplicate rows are kept as separate turns. Text is never truncated,
    other columns are ignored, and empty input produces an empty result.
    """
    tokenizer = load_chat_tokenizer(tokenizer_file, template)
    template = replace(template, reserved=(*template.reserved, *tokenizer.special_ids))
    suffix_length = len(template.turn_end) if train_turn_end else 0

    def format_chunk(conversations: pa.ListArray) -> dict:
        result = {"formatted": [], "token_ids": [], "loss_mask": []}
        for rows in conversations.to_pylist():
            text, spans = template.render((row["role"], row["text"]) for row in rows)
            trained_spans = [
                span for span, row in zip(spans, rows) if row["role"] in trained_roles
            ]
            ids, token_spans = tokenizer.encode_with_offsets(text)
            result["formatted"].append(text)
            result["token_ids"].append(ids)
            result["loss_mask"].append(
                span_mask(
                    token_spans, [(lo, hi + suffix_length) for lo, hi in trained_spans]
                )
            )
        return result

    sorted_turns = F.sort_array(F.collect_list(F.struct(*TURN_ORDER)))
    conversations = (
        _assign_parts(turns, part_bytes)
        .groupBy("conv_id", "part", "is_cut")
        .agg(sorted_turns.alias("turns"))
    )
    fields = "formatted string, token_ids array<int>, loss_mask array<boolean>"
    return with_struct_fields(
        conversations,
        chunked_udf(format_chunk, fields, TURNS_PER_CHUNK)(F.col("turns")),
    ).drop("turns")


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``is_cut`` to flag oversized conversations, and ``part`` to split each into ranges with equal turn counts."""
    turns = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    turns = turns.withColumns(
        {"conversation": F.struct("conv_id"), "unnumbered": F.isnull("turn")}
    )
    total_bytes = F.sum(F.octet_length("role") + F.octet_length("text") + 1)
    turns_per_part = F.when(
        total_bytes > part_bytes, F.ceil(F.count("*") / total_bytes * part_bytes)
    )
    oversized = materialize_to_parquet(
        turns.groupBy("conversation").agg(turns_per_part.alias("part_turns")).dropna()
    )
    if oversized.isEmpty():
        return turns.withColumns(
            {"part": F.lit(0).cast("long"), "is_cut": F.lit(False)}
        )

    joined = lookup_join(turns, oversized, "conversation", "left", spread_by="turn")
    within_limit = F.isnull("part_turns")
    numbered = add_position_and_lag(
        materialize_to_parquet(joined.filter(~within_limit)), "conversation", TURN_ORDER
    )
    part = F.zeroifnull(F.floor((F.col("position") - 1) / F.col("part_turns")))
    all_turns = numbered.unionByName(
        joined.filter(within_limit), allowMissingColumns=True
    )
    return all_turns.withColumns({"part": part, "is_cut": ~within_limit})
