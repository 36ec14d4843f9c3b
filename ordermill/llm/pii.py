"""PII detection: match candidate spans with regexes, validate them, and adjust their scores using context words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from ordermill.llm.checksums import (
    extract_digits,
    is_card_number,
    is_ipv4,
    is_ipv6,
    is_social_security_number,
    passes_mod97,
)
from ordermill.llm.spans import with_spans


class Recognizer(NamedTuple):
    """A PII detection rule. ``score`` is the base score of a validated match; a nearby word from ``cues`` raises it."""

    kind: str
    pattern: regex.Pattern
    confirm: Callable[[str], bool]
    score: float
    cues: str


_CARD_CUES = "card credit debit visa mastercard amex payment karte carte tarjeta"
_PHONE_CUES = "phone tel telephone mobile cell call fax telefon téléphone teléfono"
_HOST_CUES = "ip address host server client login"

# After a failed match, (*SKIP) resumes past the consumed characters, which keeps matching linear on very long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
        bool,
        0.8,
        "mail email contact write courriel correo",
    ),
    Recognizer(
        "ip", regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), is_ipv4, 0.6, _HOST_CUES
    ),
    Recognizer(
        "card",
        regex.compile("[0-9](?:[ -]?[0-9])++"),
        lambda text: is_card_number(text, 16, 19),
        0.7,
        _CARD_CUES,
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(extract_digits(text)) <= 15,
        0.6,
        _PHONE_CUES,
    ),
    Recognizer(
        "iban",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} (?=[A-Z]*[0-9])[A-Z0-9]{1,4})\b"
        ),
        passes_mod97,
        0.9,
        "iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "short_card",
        regex.compile("[0-9](?:[ -]?[0-9])++"),
        lambda text: is_card_number(text, 13, 15),
        0.3,
        _CARD_CUES,
    ),
    Recognizer(
        "ssn",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        is_social_security_number,
        0.5,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "local_phone",
        regex.compile(
            r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
        ),
        lambda text: extract_digits(text)[0] >= "2",
        0.3,
        _PHONE_CUES,
    ),
    Recognizer(
        "ipv6",
        regex.compile(r"(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"),
        is_ipv6,
        0.6,
        _HOST_CUES,
    ),
)
# Always reported, regardless of score.
CORE_KINDS = ("email", "ip", "card", "phone")

# Context words that indicate a non-personal identifier and lower the score.
_NEGATIVE_CUES = {
    "version",
    "release",
    "build",
    "isbn",
    "serial",
    "sku",
    "order",
    "invoice",
    "tracking",
    "sample",
    "dummy",
}
_CONTEXT_CHARACTERS = 40
_CONTEXT_WEIGHT = 0.3
_PREFILTER_PATTERN = "[0-9@]|[A-Fa-f]{4}:"
_PII_COLUMN_DDL = "pii array<struct<kind string, start int, end int, score double>>"


def find_pii(
    docs: DataFrame, min_score: float = 0.5, mask: str | None = None
) -> DataFrame:
    """Add a ``pii`` column of spans (``kind``, ``start``, ``end``, ``score``) in ``RECOGNIZERS`` order, then by start.

    Matches are leftmost and non-overlapping within a kind; substrings of a match that fails validation are not retried.
    ``CORE_KINDS`` are always reported. Other kinds must not be fully covered by earlier spans and must reach
    ``min_score``, which low-confidence kinds only do near a context word such as "phone". If ``mask`` is given, a
    ``masked_text`` column is added with the spans replaced by it.

    A null or empty text has no spans. All rows are returned, including duplicates, and input columns are preserved
    unless an output column replaces them.
    """
    return with_spans(
        docs,
        _PII_COLUMN_DDL,
        _PREFILTER_PATTERN,
        lambda text: _find_pii_spans(text, min_score),
        mask,
    )


def _find_pii_spans(text: str, min_score: float) -> list[tuple]:
    spans, covered = [], bytearray(len(text))
    for recognizer in RECOGNIZERS:
        for start, end in _iter_confirmed_spans(recognizer, text):
            score = _score_match(recognizer, text, start, end)
            if recognizer.kind in CORE_KINDS or (
                score >= min_score and not all(covered[start:end])
            ):
                covered[start:end] = b"\1" * (end - start)
                spans.append((recognizer.kind, start, end, score))
    return spans


def _iter_confirmed_spans(
    recognizer: Recognizer, text: str
) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in recognizer.pattern.finditer(text)
        if recognizer.confirm(match[0])
    )


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - _CONTEXT_CHARACTERS) : start]} {text[end : end + _CONTEXT_CHARACTERS]}"
    context_words = set(regex.findall(r"\p{L}+", context.lower()))
    context_score = bool(context_words.intersection(recognizer.cues.split())) - bool(
        context_words & _NEGATIVE_CUES
    )
    return round(
        min(1.0, max(0.0, recognizer.score + _CONTEXT_WEIGHT * context_score)), 2
    )
