"""Tests for secret detection. All passwords, keys and tokens in this file are synthetic."""

from __future__ import annotations

import random
import re
import tracemalloc
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordermill.llm.guess_cost import (
    bits_per_character,
    find_min_cost_segments,
    find_pattern_segments,
    build_word_index,
)
from ordermill.llm.queries import secret_scan
from ordermill.llm.secrets import find_secrets, find_frequent_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    digest,
    read_sample_column,
)

RANKS = build_word_index({"password": 1, "dragon": 20, "summer": 300})
FRAGMENTS = ["dragon", "Summer", "1999", "asdf", "aa", "x", "7", "İ", "!"]


def reference_pattern_matches(text: str) -> list[tuple[int, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (match.start(), 0, match.end())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) > 5
    ]
    spans += [
        (match.start(), 1, match.end())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        (match.start(), 2, match.end())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans)


@pytest.mark.parametrize(
    ("value", "parts"),
    [
        ("P@ssw0rd", [("word", "P@ssw0rd")]),
        ("Dragon1987", [("word", "Dragon"), ("date", "1987")]),
        ("summer24.12.2001", [("word", "summer"), ("date", "24.12.2001")]),
        ("qwertyuiop", [("walk", "qwertyuiop")]),
        ("k9zk9zk9zk9z", [("repeat", "k9zk9zk9zk9z")]),
        (
            "x7Qm!dragonzxcvbn",
            [("brute", "x7Qm!"), ("word", "dragon"), ("walk", "zxcvbn")],
        ),
        ("passwordfghjkl", [("word", "password"), ("walk", "fghjkl")]),
        ("dragonnnnnnnn", [("word", "dragon"), ("repeat", "nnnnnnn")]),
        ("dddddddragon", [("repeat", "dddddd"), ("word", "dragon")]),
        ("😀İdragon", [("brute", "😀İ"), ("word", "dragon")]),
        ("", []),
    ],
)
def test_segments_value_into_min_cost_patterns(value, parts):
    assert [
        (kind, value[start:end])
        for kind, start, end, _ in find_min_cost_segments(value, RANKS)
    ] == parts


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join))
def test_segmentation_has_minimum_cost(value):
    patterns = list(find_pattern_segments(value, RANKS))

    @cache
    def min_suffix_cost(pos: int) -> float:
        brute_force_costs = [
            (end - pos) * bits_per_character(value) + min_suffix_cost(end)
            for end in range(pos + 1, len(value) + 1)
        ]
        pattern_costs = [
            bits + min_suffix_cost(end)
            for _, start, end, bits in patterns
            if start == pos
        ]
        return min(brute_force_costs + pattern_costs, default=0)

    segments = find_min_cost_segments(value, RANKS)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert sum(segment.bits for segment in segments) == pytest.approx(
        min_suffix_cost(0)
    )


@pytest.mark.parametrize(
    "value",
    ["a" * 20_000, random.Random(1).randbytes(10_000).hex()],
    ids=["run", "dump"],
)
def test_long_value_is_fully_segmented_within_memory_limit(value):
    tracemalloc.start()
    segments = find_min_cost_segments(value, RANKS)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert peak_bytes < 60 * len(value)


def test_non_dictionary_patterns_match_with_empty_word_list():
    assert [
        segment.kind
        for segment in find_min_cost_segments("dragon1987", build_word_index({}))
    ] == ["brute", "date"]


def test_credential_context_flags_only_high_entropy_values(spark):
    expected = {
        "pwd: k8#Vq!x2Lp0z.": [("credential", "k8#Vq!x2Lp0z")],
        "pwd: changeme123": [],
        "passphrase => 'qwerty2019'": [],
        "😀 db://app:Zr7$wq9Tn4@host/x": [("credential", "Zr7$wq9Tn4")],
        "Authorization: Bearer u8Jk2mQx7Lw9Pz3R": [("credential", "u8Jk2mQx7Lw9Pz3R")],
        "run --password Hq7!mZ2x#Lp9": [("credential", "Hq7!mZ2x#Lp9")],
        "The password is required.": [],
        "password = password": [("assign", "password")],
        "k8#Vq!x2Lp0z": [],
    }
    rows = find_secrets(make_corpus(spark, list(expected))).collect()
    assert {
        row.text: [(kind, row.text[start:end]) for kind, start, end, *_ in row.secrets]
        for row in rows
    } == expected


def test_frequent_corpus_words_are_not_flagged_as_credentials(spark):
    docs = make_corpus(
        spark, ["The password is unforgettable.", *["An unforgettable!"] * 5]
    )
    assert find_frequent_words(docs) == ["unforgettable", "an"]
    assert collect_by_id(find_secrets(docs))[0].secrets
    assert not collect_by_id(find_secrets(docs, find_frequent_words(docs)))[0].secrets


def test_overlapping_spans_share_one_mask(spark):
    docs = make_corpus(
        spark, [f"é token={'a1' * 15}Z and {'0f' * 12}", "nothing", None, ""]
    )
    masked = collect_by_id(find_secrets(docs, mask="#"))
    assert [masked[doc_id].masked_text for doc_id in range(4)] == [
        "é token=# and #",
        "nothing",
        None,
        "",
    ]


def test_report_matches_reference_for_secret_patterns(spark, data_root, tmp_path):
    rng = random.Random(5)
    fragments = [
        "ToKen",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "passwd",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "AKIA",
    ]
    fragments += ["token=", "ABCDEFGH", "0123456789ab", "abcde", "-", "!"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)] + [
        *EDGE_CASE_TEXTS,
        "token=" + "9f" * 30_000,
    ]
    texts += read_sample_column(data_root / "sf0.01").values()
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_by_id(secret_scan(spark, str(tmp_path)))
    assert len(report) == len(texts)
    for doc_id, row in report.items():
        spans = reference_pattern_matches(texts[doc_id] or "")
        formatted_spans = [
            f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
            for start, kind, end in spans
        ]
        assert row[1:5] == (
            *(sum(span[1] == kind for span in spans) for kind in range(3)),
            digest(",".join(formatted_spans)),
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("credential")
        ] == formatted_spans
