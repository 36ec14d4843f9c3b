from __future__ import annotations

import random
import re

import pytest

from ordermill.llm.queries import substring_dedup
from ordermill.llm.substrings import find_repeats, remove_repeats
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    digest,
    apply_random_edits,
    generate_words,
    read_sample_column,
    make_corpus_with_ids,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_deduplicate(texts: dict, window_size: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window)
        deduplicated[doc_id] = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
    return deduplicated


def assert_matches_brute_force(
    spark, texts: dict, min_words: int, seed_words: int
) -> None:
    result = collect_by_id(
        remove_repeats(make_corpus(spark, texts), min_words, seed_words)
    )
    assert {
        doc_id: split_words(row.kept_text) for doc_id, row in result.items()
    } == brute_force_deduplicate(texts, min_words)
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    for doc_id, row in result.items():
        assert (row.n_words, row.n_removed) == (
            len(words[doc_id]),
            row.n_words - len(split_words(row.kept_text)),
        )
        for start, length, source_id, source_start in row.repeats:
            assert length >= min_words and (source_id, source_start) < (doc_id, start)
            assert (
                words[doc_id][start : start + length]
                == words[source_id][source_start : source_start + length]
            )


@pytest.mark.parametrize(
    ("min_words", "seed_words", "vocabulary"), [(6, 2, 3), (5, 5, 3), (4, 1, 6)]
)
def test_matches_brute_force_on_small_vocabularies_with_frequent_seed_collisions(
    spark, min_words, seed_words, vocabulary
):
    rng = random.Random(min_words)
    ids = [-(2**63), -7, 2**63 - 1, *range(60)]
    texts = {
        doc_id: " ".join(generate_words(rng, rng.randrange(90), vocabulary))
        for doc_id in ids
    }
    assert_matches_brute_force(spark, texts, min_words, seed_words)


def test_matches_brute_force_on_edited_copies_of_frequent_passage_and_edge_cases(
    without_broadcasts,
):
    rng = random.Random(1)
    passage = generate_words(rng, 60)
    texts = [" ".join(passage[:15] + generate_words(rng, 20)), *EDGE_CASE_TEXTS]
    texts += [
        " ".join(
            generate_words(rng, 9) + apply_random_edits(rng, passage, rng.randrange(3))
        )
        for _ in range(700)
    ]
    assert_matches_brute_force(without_broadcasts, dict(enumerate(texts)), 20, 8)


def test_copied_passage_yields_one_maximal_repeat(spark):
    passage = generate_words(random.Random(2), 70)
    texts = [
        " ".join(["a", *passage, "b"]),
        " ".join(["c", "d", "e", *passage, "f"]),
        " ".join(["g", *passage[:19]]),
    ]
    assert find_repeats(make_corpus(spark, texts)).collect() == [(1, 3, 70, 0, 1)]


def test_handles_duplicate_and_null_ids_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a"),
        (2, "x\n\na b c y\tz"),
        (None, "a b c"),
    ]
    result = collect_by_id(
        remove_repeats(make_corpus_with_ids(spark, rows), min_words=3, seed_words=2)
    )
    assert {doc_id: row.kept_text for doc_id, row in result.items()} == {
        1: "a b c",
        2: "x\n\ny\tz",
        None: "a b c",
    }


def test_report_matches_brute_force_on_sample_corpus(spark, data_root):
    texts = read_sample_column(data_root / "sf0.01")
    expected = {
        doc_id: (
            doc_id,
            n_words := len(split_words(texts[doc_id])),
            n_words - len(kept_words),
            digest(" ".join(kept_words)),
        )
        for doc_id, kept_words in brute_force_deduplicate(texts, 20).items()
    }
    assert collect_by_id(substring_dedup(spark, str(data_root / "sf0.01"))) == expected
