"""Tests for PII detection. All addresses and numbers in this file are synthetic."""

from __future__ import annotations

import random
import re

from ordermill.llm.checksums import passes_luhn, passes_mod97
from ordermill.llm.pii import find_pii
from ordermill.llm.queries import pii_scan
from tests.llm.samples import collect_by_id, make_corpus, digest, read_sample_column

# Luhn lookup table: index d holds the digit sum of 2 * d.
LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


def reference_core_pii_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    def get_reversed_digits(match) -> list[int]:
        return [int(char) for char in reversed(match[0]) if char.isdigit()]

    def is_luhn_valid(match) -> bool:
        return (
            sum(
                LUHN_DOUBLED_DIGITS[digit] if pos % 2 else digit
                for pos, digit in enumerate(get_reversed_digits(match))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(get_reversed_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(get_reversed_digits(match)) <= 15,
        ),
    }
    return {
        kind: [match.span() for match in re.finditer(pattern, text) if is_valid(match)]
        for kind, (pattern, is_valid) in rules.items()
    }


def test_checksums_detect_all_single_digit_errors():
    for number, is_valid in (
        ("4111111111111111", passes_luhn),
        ("GB82WEST12345698765432", passes_mod97),
    ):
        assert is_valid(number)
        digit_positions = [pos for pos, char in enumerate(number) if char.isdigit()]
        variants = {
            number[:pos] + digit + number[pos + 1 :]
            for pos in digit_positions
            for digit in "0123456789"
        }
        assert list(filter(is_valid, variants)) == [number]


def test_detects_non_core_pii_using_validators_and_context(spark):
    expected = {
        "Pay to GB82 WEST 1234 5698 7654 32 NOW": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "Pay to GB83 WEST 1234 5698 7654 32 NOW": [],
        "Amex 3782 822463 10005": [("short_card", "3782 822463 10005")],
        "Parcel 3782 822463 10005": [],
        "😀 call (212) 555-0142": [("local_phone", "(212) 555-0142")],
        "Sizes 212 555 0142": [],
        "Call +1 (212) 555-0142": [("phone", "+1 (212) 555-0142")],
        "It is 219-09-9999.": [("ssn", "219-09-9999")],
        "Serial 219-09-9999.": [],
        "SSN 000-09-9999.": [],
        "From 2001:db8::8a2e:370:7334 at 1230:45:10": [
            ("ipv6", "2001:db8::8a2e:370:7334")
        ],
    }
    rows = find_pii(make_corpus(spark, list(expected))).collect()
    assert {
        row.text: [(kind, row.text[start:end]) for kind, start, end, _ in row.pii]
        for row in rows
    } == expected


def test_context_adjusts_core_span_score_without_dropping_span(spark):
    rows = collect_by_id(
        find_pii(
            make_corpus(spark, ["server 10.2.3.4", "10.2.3.4", "version 10.2.3.4"])
        )
    )
    assert [[span.score for span in rows[doc_id].pii] for doc_id in range(3)] == [
        [0.9],
        [0.6],
        [0.3],
    ]


def test_very_long_runs_are_scanned_in_linear_time(spark):
    runs = ["a" * 10**6 + "@", "7" * 10**6, "0" * 10**6 + ".1.2.3", "+1" + " " * 10**6]
    rows = collect_by_id(
        find_pii(make_corpus(spark, [f"{run}; a@b.example" for run in runs])).drop(
            "text"
        )
    )
    assert [[span.kind for span in rows[doc_id].pii] for doc_id in range(4)] == [
        ["email"],
        ["email"],
        ["email", "ip"],
        ["email"],
    ]


def test_report_matches_reference_for_core_pii_types(spark, data_root, tmp_path):
    rng = random.Random(6)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "1.",
        "255.",
        "256",
        "007",
        " ",
        "-",
        "+4",
        "(",
        ")",
        "4111",
        "😀",
        "٣",
    ]
    texts = [
        "".join(rng.choices([*fragments, "1111", " 4111111111111111 "], k=50))
        for _ in range(2000)
    ] + [None, ""]
    texts += read_sample_column(data_root / "sf0.01").values()
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_by_id(pii_scan(spark, str(tmp_path)))
    assert len(report) == len(texts)
    for doc_id, row in report.items():
        spans = reference_core_pii_spans(texts[doc_id] or "")
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, offsets in spans.items()
            for start, end in offsets
        )
        assert row[1:6] == (*map(len, spans.values()), digest(formatted_spans))
        assert row.spans.startswith(formatted_spans)
