"""Credential detection in documents.

Matches of three fixed patterns are always reported. Any other value in a credential context is scored by its guess
cost: ``pwd: your_password_here`` is easy to guess and is ignored, while a hard-to-guess value is treated as a secret.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.guess_cost import (
    COMMON_WORDS,
    LONGEST_WORD,
    find_min_cost_segments,
    build_word_index,
)
from ordermill.llm.spans import with_spans
from ordermill.llm.words import word_counts
from ordermill.operators.frames import scratch

# Maps each kind to (regex, minimum secret length). Group 1 captures the secret.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
KINDS = (*SECRET_PATTERNS, "credential")

_NAMES = "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[_-]?key"
_VALUE = r"""["']?([^\s"'`]*[^\s"'`.,;:)])"""
# Credential contexts: an assignment or sentence, a command-line option, an HTTP header and a URL.
_CONTEXT_PATTERNS = [
    re.compile(
        rf"""(?ai)(?:{_NAMES})(?:["']?[ \t]*(?::=|=>|[:=])[ \t]*| is ){_VALUE}"""
    ),
    re.compile(rf"(?ai)--(?:{_NAMES}) +{_VALUE}"),
    re.compile(r"(?ai)(?:bearer|authorization: *basic) +([\w+/.=~-]*[\w=])"),
    re.compile(r"://[^\s:/@]+:([^\s/@]+)@"),
]
_PREFILTER_PATTERN = f"(?i:{_NAMES}|bearer|authorization)|://|AKIA|[0-9a-f]{{24}}"
_SECRETS_COLUMN_DDL = "secrets array<struct<kind string, start int, end int, match_start int, bits double, patterns string>>"


def find_secrets(
    docs: DataFrame,
    extra_words: Sequence[str] = (),
    min_bits: float = 36.0,
    mask: str | None = None,
) -> DataFrame:
    """Add a ``secrets`` column of spans (``kind``, ``start``, ``end``), sorted by match position, then ``KINDS`` order.

    ``match_start`` is the start of the full match, including any key name, ``bits`` is the value's guess cost and
    ``patterns`` is its minimum-cost segmentation, such as ``word+date``. ``SECRET_PATTERNS`` matches are reported
    regardless of cost. Any other value in a credential context is a ``credential`` if it costs at least ``min_bits``.

    ``extra_words`` extends the attacker's dictionary, most likely word first. Use ``find_frequent_words`` to build it
    from the corpus, so that ordinary prose after "the password is" scores low. If ``mask`` is set, also add
    ``masked_text``, with the secrets replaced by the mask.

    Null or empty text yields no spans. All rows are kept, including duplicates. Existing output columns are overwritten
    and other columns pass through.
    """
    word_ranks = {
        word: rank
        for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *extra_words]), 1)
    }
    word_index = docs.sparkSession.sparkContext.broadcast(build_word_index(word_ranks))
    return with_spans(
        docs,
        _SECRETS_COLUMN_DDL,
        _PREFILTER_PATTERN,
        lambda text: _find_secret_spans(text, word_index.value, min_bits),
        mask,
    )


def find_frequent_words(
    docs: DataFrame, min_frequency: float = 1e-6, min_count: int = 5
) -> list[str]:
    """Return the words that meet both ``min_count`` and the relative ``min_frequency``, most frequent first.

    The result has at most 1 / ``min_frequency`` words.
    """
    with scratch(docs.sparkSession, "word-counts") as store:
        counts_df = store(
            word_counts(docs).filter(F.length("word").between(2, LONGEST_WORD))
        )
        total_count = counts_df.agg(F.zeroifnull(F.sum("count"))).first()[0]
        frequent_words = counts_df.filter(
            F.col("count") >= max(min_count, min_frequency * total_count)
        ).toArrow()
    return frequent_words.sort_by([("count", "descending"), ("word", "ascending")])[
        "word"
    ].to_pylist()


def _find_secret_spans(
    text: str, word_index: Automaton, min_bits: float
) -> list[tuple]:
    pattern_matches = [
        (kind, match)
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    seen_spans = {match.span(1) for _, match in pattern_matches}
    context_matches = {
        match.span(1): match
        for pattern in _CONTEXT_PATTERNS
        for match in pattern.finditer(text)
    }
    spans = []
    for kind, match in pattern_matches + [
        ("credential", match)
        for span, match in context_matches.items()
        if span not in seen_spans
    ]:
        segments = find_min_cost_segments(match[1], word_index)
        bits = sum(segment.bits for segment in segments)
        if kind in SECRET_PATTERNS or bits >= min_bits:
            spans.append(
                (
                    kind,
                    *match.span(1),
                    match.start(),
                    bits,
                    "+".join(segment.kind for segment in segments),
                )
            )
    return sorted(spans, key=lambda span: (span[3], KINDS.index(span[0])))
