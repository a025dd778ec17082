"""PII detection rules: regex patterns, validators, and synthetic values for training."""

from __future__ import annotations

import ipaddress
import re
import string
from random import Random
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A PII span over the half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int

    @property
    def order(self) -> tuple[int, int]:
        return self.start, (*PII_KINDS, self.kind).index(self.kind)


# A match only counts if its capture group matched. Consuming failed candidates keeps the search linear.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])+)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
_CANDIDATE_LINE = re.compile(r"[0-9@]")

# Looser patterns used to validate tagged spans.
_AT = r" ?@ ?| at | ?[\[(]at[\])] ?"
_DOT = r"\.| dot | ?[\[(]dot[\])] ?"
_LOOSE_EMAIL = re.compile(rf"(?i)[\w.%+-]+(?:{_AT})[\w-]+(?:(?:{_DOT})[\w-]+)+")
_LOOSE_NUMBER = re.compile(r"[+(]?[0-9][ ()./0-9-]+[0-9]")
MAX_LOOSE_CHARS = 254

# Synthetic value templates: # is a digit, x a hex digit, w a word and b a byte. Other characters are literal.
PII_TEMPLATES = {
    "email": (
        "w@w.com",
        "w.w@w.org",
        "w##@w.w.net",
        "w [at] w [dot] com",
        "w.w[at]w[dot]org",
        "w (at) w.net",
        "w(at)w(dot)de",
        "w at w dot com",
        "w @ w.com",
    ),
    "ip": ("b.b.b.b", "xxxx:xxx:xxxx:x:xxxx:xxxx:xx:xxxx", "xxxx:xxx::xxxx:xxxx"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
}
NON_PII_TEMPLATES = (
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "####-####",
    "#.##.#",
    "$#,###.##",
    "###,###,###",
    "#.######",
    "########",
    "(####)",
    "###",
    "##%",
    "xxxxxxxxxxxxxxxxxxxx",
    "@w",
    "w.com",
    "at w.org",
    "w (w) [w]",
)


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start and then kind."""
    spans, end = [], 0
    # Matches never contain a newline, so only lines with a digit or an at sign are searched.
    while candidate := _CANDIDATE_LINE.search(text, end):
        start = text.rfind("\n", 0, candidate.start()) + 1
        end = text.find("\n", candidate.start()) % (len(text) + 1)
        for kind in PII_KINDS if text.find("@", start, end) >= 0 else PII_KINDS[1:]:
            matches = PATTERNS[kind].finditer(text, start, end)
            spans += [
                Span(kind, *match.span())
                for match in matches
                if match[1] and _is_valid(kind, match[0])
            ]
    return sorted(spans, key=lambda span: span.order)


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a value no pattern matched could be of this kind. Only ``PII_KINDS`` have format checks."""
    if len(value) > MAX_LOOSE_CHARS:
        return False
    if kind not in PII_KINDS:
        return True
    if kind == "email":
        return bool(_LOOSE_EMAIL.fullmatch(value))
    if kind == "ip":
        try:
            return not ipaddress.ip_address(value).is_unspecified
        except ValueError:
            return False
    digits = _digits(value) if _LOOSE_NUMBER.fullmatch(value) else []
    return (
        9 <= len(digits) <= 15
        if kind == "phone"
        else 13 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def generate_synthetic_value(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "x": lambda: rng.choice("0123456789abcdef"),
        "w": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))),
        "b": lambda: str(rng.randrange(256)),
    }
    return "".join(
        generators[character]() if character in generators else character
        for character in template
    )


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet) < 3 or (len(octet) == 3 and octet <= "255")
            for octet in re.split(r"(?:^|\.)0*", value)
        )
    digits = _digits(value)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0
