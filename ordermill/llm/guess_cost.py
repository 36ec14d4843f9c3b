"""Estimate the guesses needed to crack a password, based on Wheeler, "Low-Budget Password Strength Estimation" (2016).

A value is segmented into dictionary words, dates, repeats, keyboard walks and brute-force spans. Each segment has a
cost in bits (log2 of its guess count), and dynamic programming finds the minimum-cost segmentation.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from heapq import merge
from itertools import pairwise
from math import log2
from operator import attrgetter
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from ahocorasick import Automaton

# Well-known passwords and placeholders, most likely first.
COMMON_WORDS = (
    "password",
    "admin",
    "secret",
    "test",
    "example",
    "changeme",
    "your",
    "my",
    "token",
    "key",
    "api",
    "here",
    "none",
    "null",
    "true",
    "false",
    "default",
    "redacted",
    "required",
    "optional",
    "string",
    "value",
    "placeholder",
    "dummy",
    "sample",
    "user",
    "name",
    "login",
    "root",
    "guest",
    "pass",
    "access",
    "welcome",
    "letmein",
    "iloveyou",
    "master",
    "monkey",
    "dragon",
    "sunshine",
    "princess",
    "football",
    "baseball",
    "shadow",
    "hunter",
    "summer",
    "winter",
    "hello",
    "world",
    "config",
    "settings",
    "environ",
    "env",
    "get",
    "self",
    "incorrect",
    "invalid",
    "expired",
    "missing",
)
LONGEST_WORD = 20

# The rows of a US keyboard, unshifted and shifted. Each row begins half a key further right than the one above.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column + row / 2)
    for rows in (_KEY_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
# The (row, column) offset from each key to each adjacent key.
_ADJACENT_KEY_OFFSETS = {
    (key, other): (other_row - row, other_column - column)
    for key, (row, column) in _KEY_POSITIONS.items()
    for other, (other_row, other_column) in _KEY_POSITIONS.items()
    if max(abs(other_row - row), abs(other_column - column)) == 1
}
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)
# Digits and symbols commonly substituted for letters (leetspeak).
_LEET_SUBSTITUTIONS = str.maketrans("013457@$!", "oieastasi")

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_FULL_DATES = [
    (_YEAR, _MONTH, _DAY),
    (_DAY, _MONTH, _YEAR),
    (_MONTH, _DAY, _YEAR),
    (_DAY, _MONTH, "[0-9]{2}"),
]
# Date patterns and their guess counts, assuming 200 years and four separator options.
_DATES = [(re.compile(f"(?=({_YEAR}))"), 200)] + [
    (re.compile(f"(?=({'[-./]?'.join(parts)}))"), 200 * 365 * 4)
    for parts in _FULL_DATES
]
_REPEAT = re.compile(r"(.{1,32}?)\1++", re.DOTALL)
# Fixed cost of choosing the next pattern type.
_PATTERN_BITS = 1.0
_END = attrgetter("end")


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


def build_word_index(ranks: Mapping[str, int]) -> Automaton:
    """Build an Aho-Corasick index of an attacker's word list. ``ranks`` maps lowercase words to their 1-based rank."""
    index = Automaton()
    for word, rank in ranks.items():
        if 2 <= len(word) <= LONGEST_WORD:
            index.add_word(word, (word, rank))
    index.make_automaton()
    return index


def find_min_cost_segments(value: str, word_index: Automaton) -> list[Segment]:
    """Return the segmentation of ``value`` with the lowest total cost in bits, or an empty list if ``value`` is empty.

    ``word_index`` comes from ``build_word_index``. Brute force has a constant cost per character, so the dynamic
    programming table stores only the prefixes whose last pattern improves on the best savings so far.
    """
    char_bits = bits_per_character(value)
    last_segments = [Segment("brute", 0, 0, 0.0)]
    best_savings = [0.0]

    def find_best_prefix(position: int) -> int:
        return bisect_right(last_segments, position, key=_END) - 1

    for segment in find_pattern_segments(value, word_index):
        savings = (
            best_savings[find_best_prefix(segment.start)]
            + char_bits * (segment.end - segment.start)
            - segment.bits
        )
        if savings > best_savings[-1]:
            last_segments.append(segment)
            best_savings.append(savings)

    reversed_segments, end = [], len(value)
    while end:
        segment = last_segments[find_best_prefix(end)]
        if segment.end < end:
            segment = Segment(
                "brute", segment.end, end, char_bits * (end - segment.end)
            )
        reversed_segments.append(segment)
        end = segment.start
    return reversed_segments[::-1]


def find_pattern_segments(value: str, word_index: Automaton) -> Iterator[Segment]:
    """Return the word, date, repeat and keyboard walk matches in ``value``, ordered by end position.

    Repeats and walks also get trimmed variants, since an adjacent word may overlap them, as in "password" + "fghj".
    """
    lowercased = value.translate(_LOWER_CASE)
    word_matches = [
        _words(value, variant, word_index)
        for variant in dict.fromkeys(
            [lowercased, lowercased.translate(_LEET_SUBSTITUTIONS)]
        )
    ]
    date_matches = [
        _match_dates(value, pattern, guesses) for pattern, guesses in _DATES
    ]
    return merge(
        *word_matches,
        *date_matches,
        _match_repeats(value, word_index),
        _match_keyboard_walks(value),
        key=_END,
    )


def bits_per_character(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes present in ``value``."""
    chars = set(value)
    char_classes = (ascii_lowercase, ascii_uppercase, digits)
    num_symbols = 33 if chars.difference(*char_classes) else 0
    return log2(
        max(
            1,
            num_symbols
            + sum(
                len(char_class)
                for char_class in char_classes
                if chars.intersection(char_class)
            ),
        )
    )


def _make_pattern_segment(kind: str, start: int, end: int, bits: float) -> Segment:
    return Segment(kind, start, end, bits + _PATTERN_BITS)


def _words(value: str, normalized: str, word_index: Automaton) -> Iterator[Segment]:
    for last_idx, (word, rank) in word_index.iter(normalized) if word_index else ():
        start = last_idx + 1 - len(word)
        end = last_idx + 1
        token = value[start:end]
        # Add one bit per uppercase letter or leet substitution; an all-caps word counts as one uppercase letter.
        token = token.capitalize() if token.isupper() else token
        yield _make_pattern_segment(
            "word", start, end, log2(rank) + sum(a != b for a, b in zip(token, word))
        )


def _match_dates(value: str, pattern: re.Pattern, guesses: int) -> Iterator[Segment]:
    return (
        _make_pattern_segment("date", *match.span(1), log2(guesses))
        for match in pattern.finditer(value)
    )


def _match_repeats(value: str, word_index: Automaton) -> Iterator[Segment]:
    unit_bits = {}
    for match in _REPEAT.finditer(value):
        if (unit := match[1]) not in unit_bits:
            unit_bits[unit] = sum(
                segment.bits for segment in find_min_cost_segments(unit, word_index)
            )
        boundaries = range(match.start(), match.end() + 1, len(unit))
        for end in boundaries[-LONGEST_WORD:]:
            for start in boundaries[:LONGEST_WORD]:
                if (count := (end - start) // len(unit)) >= 2:
                    yield _make_pattern_segment(
                        "repeat", start, end, unit_bits[unit] + log2(count)
                    )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys. The cost covers the starting key, length and each direction choice."""
    turns_before, turns, direction = {}, 0, None
    for end, offset in enumerate(map(_ADJACENT_KEY_OFFSETS.get, pairwise(value)), 2):
        turns = turns + (offset != direction)
        direction = offset
        if not offset:
            turns_before.clear()
        elif len(turns_before) < LONGEST_WORD:
            turns_before[end - 2] = turns - 1
        for start, prior_turns in turns_before.items():
            if end - start >= 3:
                yield _make_pattern_segment(
                    "walk",
                    start,
                    end,
                    log2(len(_KEY_POSITIONS) * (end - start))
                    + (turns - prior_turns) * log2(6),
                )
