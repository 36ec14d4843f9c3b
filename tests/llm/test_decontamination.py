from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.llm.alignment import (
    find_alignment_start,
    iter_alignments,
    find_best_alignment,
)
from ordermill.llm.arrays import sizes_to_offsets
from ordermill.llm.decontamination import drop_contaminated, find_leaks
from ordermill.llm.passages import PairIndex
from ordermill.llm.queries import decontamination
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    apply_random_edits,
    generate_words,
    read_sample_column,
    make_corpus_with_ids,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14).map(np.array)


def reference_alignment_score(pattern, passage) -> int:
    dp = np.zeros((len(pattern) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(pattern), len(passage)):
        match_score = 2 if pattern[i] == passage[j] else -1
        dp[i + 1, j + 1] = max(
            0, dp[i, j] + match_score, dp[i, j + 1] - 1, dp[i + 1, j] - 1
        )
    return dp.max()


def make_benchmark_items(spark, texts: list):
    return make_corpus(spark, texts).toDF("item_id", "text")


@given(SEQUENCES, SEQUENCES)
def test_row_wise_alignment_matches_full_dp_table(pattern, passage):
    score, pattern_end, end = find_best_alignment(pattern, passage)
    start = find_alignment_start(pattern, passage, pattern_end, end)
    assert (
        score
        == reference_alignment_score(pattern, passage)
        == reference_alignment_score(pattern, passage[start:end])
    )


@pytest.mark.parametrize("meetings", [50, 500_000])
def test_seeded_search_matches_brute_force_across_blocks(spark, monkeypatch, meetings):
    monkeypatch.setattr("ordermill.llm.decontamination._MEETINGS", meetings)
    rng = random.Random(8)
    items = [generate_words(rng, rng.randrange(16, 40), 500) for _ in range(8)]
    texts = [generate_words(rng, 40, 500) for _ in range(40)]
    for text in texts[:30]:
        text[20:20] = apply_random_edits(rng, rng.choice(items), rng.randrange(9))
    expected = {
        (doc_id, item_id): score / (2 * len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, text)) >= min(len(item), 26)
    }
    docs = make_corpus(spark, list(map(" ".join, texts)))
    benchmark = make_benchmark_items(spark, list(map(" ".join, items)))
    rows = find_leaks(docs, benchmark, block_bytes=400).collect()
    assert len(expected) > 25
    assert {
        (row.doc_id, leak.item_id): leak.score for row in rows for leak in row.leaks
    } == expected


def test_finds_copies_without_shared_bigrams(spark):
    # The item and its corrupted copies are synthetic.
    item = generate_words(random.Random(12), 60)
    replaced = [
        ["other" if pos % step == 1 else word for pos, word in enumerate(item)]
        for step in (3, 2)
    ]
    texts = [
        *map(" ".join, replaced),
        " other ".join(item),
        " ".join(item[::2]),
        " ".join(item * 2),
    ]
    rows = collect_by_id(
        find_leaks(
            make_corpus(spark, texts), make_benchmark_items(spark, [" ".join(item)])
        )
    )
    scores = [
        [round(leak.score * 120) for leak in rows[doc_id].leaks] for doc_id in range(5)
    ]
    assert scores == [[60], [31], [61], [31], [120, 120]]


@pytest.mark.parametrize("vocabulary", [3, 12, 200])
def test_candidate_passages_cover_all_full_text_alignments(vocabulary):
    rng = np.random.default_rng(vocabulary)
    patterns = [rng.integers(vocabulary, size=size) for size in range(0, 30, 3)]
    texts = [
        np.repeat(np.tile(pattern, 2), rng.choice([0, 1, 1, 1, 2], 2 * len(pattern)))
        for pattern in patterns * 4
    ]
    texts = [
        np.where(
            rng.random(len(text)) < 0.3, rng.integers(-1, vocabulary, len(text)), text
        )
        for text in texts
    ]
    min_scores = np.array([8, 2, 5, 20, 12, 7.5, 16, 9, 24, 14])
    index = PairIndex(
        np.concatenate(patterns),
        sizes_to_offsets(list(map(len, patterns))),
        rng.random(vocabulary),
        min_scores,
    )

    def align_passages(passages) -> list:
        return sorted(
            (row, item, score, passage_start + start, passage_start + end)
            for row, item, passage_start, passage_end in passages
            for score, _, start, end in iter_alignments(
                patterns[item], texts[row][passage_start:passage_end], min_scores[item]
            )
        )

    expected = align_passages(
        (row, item, 0, None) for row, item in np.ndindex(len(texts), len(patterns))
    )
    assert len(expected) > 20
    assert (
        align_passages(
            index.passages(
                np.concatenate(texts), sizes_to_offsets(list(map(len, texts))), 500
            )
        )
        == expected
    )


def test_blocked_search_uses_one_udf_and_matches_single_block_on_edge_cases(
    without_broadcasts,
):
    spark, rng = without_broadcasts, random.Random(10)
    items = [" ".join(generate_words(rng, 12)) for _ in range(9)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(items)]),
        *[(None, items[0])] * 40,
        (1, items[1]),
        (1, items[2]),
    ]
    conflicting_columns = dict.fromkeys(
        ["digest", "leaks", "row", "partition", "a.b"], F.create_map(F.lit(1), F.lit(2))
    )
    docs = make_corpus_with_ids(spark, rows).withColumns(conflicting_columns)
    single_block_df, multi_block_df = (
        find_leaks(docs, make_benchmark_items(spark, items), block_bytes=size)
        for size in (10**6, 300)
    )
    assert sum(len(row.leaks) for row in single_block_df.collect()) == 9 + 40 + 2
    assert sorted(map(repr, multi_block_df.collect())) == sorted(
        map(repr, single_block_df.collect())
    )
    assert (
        multi_block_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert (
        find_leaks(
            docs.limit(0), make_benchmark_items(spark, items), block_bytes=600
        ).collect()
        == []
    )


def test_locates_copies_ignoring_case_and_punctuation(spark):
    item = "Which river runs through the old town of Élan, and why?"
    filler = "lorem " * 30_000
    texts = [
        f"{filler}WHICH river - runs through\nthe old town of ÉLAN and why! {filler}{item}",
        "Which river runs?",
    ]
    rows = collect_by_id(
        find_leaks(make_corpus(spark, texts), make_benchmark_items(spark, [item, item]))
    )
    assert rows[0].leaks == [
        (start, start + 11, item_id, 1)
        for start in (30_000, 60_011)
        for item_id in (0, 1)
    ]
    assert rows[1].leaks == []


def test_drops_frequent_item_copies_but_keeps_template_only_document(spark):
    rng = random.Random(9)
    template = generate_words(rng, 15)
    items = [" ".join(template + generate_words(rng, 20)) for _ in range(30)]
    clean_df = drop_contaminated(
        make_corpus(spark, [" ".join(template), *[items[0]] * 3000]),
        make_benchmark_items(spark, items),
    )
    assert list(collect_by_id(clean_df)) == [0]


@pytest.mark.parametrize("block_bytes", [10**6, 3000])
def test_template_detection_is_independent_of_block_size(spark, block_bytes):
    rng = random.Random(9)
    template = generate_words(rng, 15)
    items = [" ".join(template + generate_words(rng, 20)) for _ in range(30)]
    docs = make_corpus(spark, [" ".join(template), items[7]])
    rows = collect_by_id(
        find_leaks(docs, make_benchmark_items(spark, items), block_bytes=block_bytes)
    )
    assert (rows[0].leaks, rows[1].leaks) == ([], [(0, 35, 7, 1)])


def test_short_null_and_missing_items_drop_no_documents(spark):
    docs = make_corpus(spark, EDGE_CASE_TEXTS)
    for items in ([], [None, "", "one", "1 2 3"]):
        assert drop_contaminated(
            docs, make_benchmark_items(spark, items)
        ).count() == len(EDGE_CASE_TEXTS)


def test_report_matches_substring_search_on_sample_corpus(spark, data_root):
    def normalize_texts(texts: dict) -> dict:
        return {
            key: "".join(filter(str.isalnum, text.casefold()))
            for key, text in texts.items()
        }

    data_dir = data_root / "sf0.01"
    items = normalize_texts(read_sample_column(data_dir, table="benchmark"))
    expected = {
        doc_id: ",".join(
            str(item_id) for item_id in sorted(items) if items[item_id] in text
        )
        for doc_id, text in normalize_texts(read_sample_column(data_dir)).items()
    }
    rows = decontamination(spark, str(data_dir)).collect()
    assert any(expected.values())
    assert {row.doc_id: row.items for row in rows} == expected
    assert all(row.contaminated == bool(row.items) == (row.score > 0) for row in rows)
