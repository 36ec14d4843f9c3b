from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from ordermill.llm import jaccard
from ordermill.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_groups,
    find_similar_pairs,
)
from ordermill.llm.queries import jaccard_join
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    apply_random_edits,
    generate_words,
    read_sample_column,
    make_corpus_with_ids,
)


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(
    texts: dict, similarity: SimilarityConfig
) -> dict[tuple[int, int], float]:
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    pairs = {}
    threshold = Fraction(str(similarity.threshold))
    for low_id, high_id in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[low_id] & shingle_sets[high_id])
        union_size = (
            len(shingle_sets[low_id]) + len(shingle_sets[high_id]) - intersection_size
        )
        if intersection_size and intersection_size >= threshold * union_size:
            pairs[high_id, low_id] = intersection_size / union_size
    return pairs


def brute_force_groups(texts: dict, similarity: SimilarityConfig) -> dict[int, tuple]:
    components = {doc_id: {doc_id} for doc_id in texts}
    for high_id, low_id in brute_force_similar_pairs(texts, similarity):
        if components[high_id] is not components[low_id]:
            merged = components[high_id] | components[low_id]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (
            doc_id,
            len(shingles(text, similarity.shingle_words)),
            min(components[doc_id]),
        )
        for doc_id, text in texts.items()
    }


def generate_near_duplicates(seed: int, vocab_size: int) -> dict[int, str]:
    """Generate texts by applying a few random edits to earlier ones, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_words(rng, size, vocab_size) for size in (12, 25, 40, 80, 150, 300)
    ]
    while len(texts) < 220:
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(4)))
    rng.shuffle(texts)
    return dict(
        enumerate(
            [
                *map(" ".join, texts),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "ONE",
                "Ünï",
                "ünï",
            ],
            -20,
        )
    )


@pytest.mark.parametrize(
    ("similarity", "vocabulary"),
    [
        (SimilarityConfig(3, 0.9), 10**6),
        (SimilarityConfig(5, 0.8), 4),
        (SimilarityConfig(1, 0.6, orders=1), 300),
        (SimilarityConfig(2, 1), 9),
    ],
)
def test_groups_match_brute_force(spark, similarity, vocabulary):
    texts = generate_near_duplicates(vocabulary, vocabulary)
    groups = similar_groups(make_corpus(spark, texts), similarity)
    assert collect_by_id(groups.drop("class_id")) == brute_force_groups(
        texts, similarity
    )


def test_finds_all_similar_pairs_across_tiles(without_broadcasts, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE", 4)
    texts = generate_near_duplicates(7, 50)
    similarity = SimilarityConfig(3, 0.7)
    pairs, members = find_similar_pairs(
        make_corpus(without_broadcasts, texts), similarity
    )
    representative_ids = {row.class_id for row in members.collect()}
    expected = {
        pair: score
        for pair, score in brute_force_similar_pairs(texts, similarity).items()
        if representative_ids.issuperset(pair)
    }
    assert len(expected) > 1000 and max(expected.values()) < 1
    assert {
        (high_id, low_id): score for high_id, low_id, score in pairs.collect()
    } == expected


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified in each pass."""
    counts = []
    original_verified = jaccard._PrefixIndex.verified
    monkeypatch.setattr(
        jaccard._PrefixIndex,
        "verified",
        lambda self, pairs: counts.append(pairs.count())
        or original_verified(self, pairs),
    )
    return counts


def test_avoids_all_pairs_comparison_for_variants_just_below_threshold(spark, compared):
    rng, texts = random.Random(3), {}
    original = generate_words(rng, 300)
    for doc_id in range(600):
        replacements = {pos: f"own{doc_id}" for pos in rng.sample(range(300), 5)}
        texts[doc_id] = " ".join(
            replacements.get(pos, word) for pos, word in enumerate(original)
        )
    groups = similar_groups(make_corpus(spark, texts), SimilarityConfig(3, 0.9))
    assert collect_by_id(groups.drop("class_id")) == brute_force_groups(
        texts, SimilarityConfig(3, 0.9)
    )
    assert sum(compared) < 15 * len(texts)


def test_avoids_all_pairs_comparison_for_large_near_duplicate_group(spark, compared):
    rng = random.Random(3)
    original = generate_words(rng, 200)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randrange(3)))
        for _ in range(1500)
    ]
    groups = similar_groups(make_corpus(spark, texts), SimilarityConfig(3, 0.9))
    assert {row.component_id for row in groups.collect()} == {0}
    assert sum(compared) < 15 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h i j", "a b c d e f g h i", "a b c d e f g h x"]
    groups = collect_by_id(
        similar_groups(make_corpus(spark, texts), SimilarityConfig(1, 0.9))
    )
    assert [groups[doc_id].component_id for doc_id in range(3)] == [0, 0, 2]


def test_deduplication_keeps_one_row_per_group_and_id(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A  b"),
        (8, "c"),
        (8, "d"),
        (None, "a b"),
        (9, None),
        (10, None),
    ]
    deduplicated = collect_by_id(
        drop_near_duplicates(make_corpus_with_ids(spark, rows))
    )
    assert {doc_id: row.text for doc_id, row in deduplicated.items()} == {
        5: "a b",
        8: "d",
        None: "a b",
        9: None,
        10: None,
    }


def test_report_matches_brute_force_on_sample_corpus(spark, data_root):
    expected = brute_force_groups(
        read_sample_column(data_root / "sf0.01"), SimilarityConfig(3, 0.9)
    )
    assert collect_by_id(jaccard_join(spark, str(data_root / "sf0.01"))) == expected
