"""Tokenizers that register a template's markers as special tokens and report each token's character offsets.

``encode_with_offsets`` returns the token ids and a (start, end) span in code points for each. When a
character's bytes are split across tokens, each of those tokens' spans includes the character.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from chargemart.llm.byte_bpe import SLICE_CHARS, SPLIT_PATTERN, ByteCodec
from chargemart.llm.corpus import resolve_tokenizer_path

END_OF_TEXT = "<|endoftext|>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class JsonTokenizer:
    """Tokenizer backed by a Hugging Face ``tokenizers`` file. The library tracks offsets itself."""

    def __init__(self, tokenizer_file: str, markers: Sequence[str]):
        self._tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
        self._tokenizer.add_special_tokens(list(markers))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.special_ids = {
            token.content: token_id
            for token_id, token in added_tokens.items()
            if token.special
        }

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        tokens = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(tokens.ids, np.int32), np.array(
            tokens.offsets, np.int64
        ).reshape(-1, 2)

    def decode(self, ids: list[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)


class RankFileTokenizer:
    """Tokenizer backed by a tiktoken rank file. ``END_OF_TEXT`` and the markers get the ids after the highest rank.

    Byte-level tokens cover the text contiguously, so offsets are cumulative counts of the characters that
    start in each token. This is several times cheaper than tracking offsets through the BPE merges.
    """

    def __init__(self, rank_file: str, markers: Sequence[str]):
        self._codec = ByteCodec(rank_file)
        special_tokens = dict.fromkeys((END_OF_TEXT, *markers))
        self.special_ids = {
            text: token_id
            for token_id, text in enumerate(
                special_tokens, max(self._codec.ranks.values()) + 1
            )
        }
        self._special = re.compile("(" + "|".join(map(re.escape, special_tokens)) + ")")

        special_vocab = {
            text.encode(): token_id for text, token_id in self.special_ids.items()
        }
        tokens, ids = map(list, zip(*self._codec.ranks.items(), *special_vocab.items()))
        self._characters_begun, self._starts_mid_character = np.zeros(
            (2, max(ids) + 1), np.int32
        )
        self._characters_begun[ids] = [
            len(token.translate(None, CONTINUATION_BYTES)) for token in tokens
        ]
        self._starts_mid_character[ids] = [
            token[0] in CONTINUATION_BYTES for token in tokens
        ]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = self._codec.ranks
        return tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special_ids,
        )

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self._encode(text).astype(np.int32)
        char_counts = self._characters_begun[ids]
        ends = char_counts.cumsum()
        return (
            ids,
            np.array([ends - char_counts - self._starts_mid_character[ids], ends]).T,
        )

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode(ids)

    def _encode(self, text: str) -> np.ndarray:
        if len(text) <= SLICE_CHARS:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        # Long text could overflow tiktoken's stack, so split it at boundaries that do not affect tokenization.
        ids = [
            (
                [self.special_ids[segment]]
                if segment in self.special_ids
                else self._codec.encode(segment, SLICE_CHARS)
            )
            for segment in self._special.split(text)
        ]
        return np.concatenate(ids)
