from __future__ import annotations

from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from ordermill.llm.quality import (
    QUALITY_METRICS,
    fit_quality,
    add_quality_metrics,
    score_quality,
)
from ordermill.llm.queries import quality_scores
from tests.llm.samples import collect_by_id, make_corpus, read_sample_column


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.7, 0.6, 0.55])
    is_good = rng.random(20_000) < 0.7
    predicted_good = (rng.random((len(is_good), 5)) < accuracies) == is_good[:, None]
    votes = np.where(
        rng.random(predicted_good.shape) < 0.3,
        ABSTAIN,
        np.where(predicted_good, GOOD, BAD),
    )
    votes_df = spark.createDataFrame(
        zip(votes.tolist(), is_good.tolist()), "votes array<int>, is_good boolean"
    )

    model = fit_label_model(votes_df, F.col("votes"), 5)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.shares[1] == pytest.approx(0.7, abs=0.02)
    model_accuracy = votes_df.filter(
        (model.posterior(F.col("votes")) > 0.5) == F.col("is_good")
    ).count() / len(is_good)
    assert model_accuracy > ((votes.mean(axis=1) >= ABSTAIN) == is_good).mean() + 0.04


def test_quality_metrics_are_independent_of_adjacent_rows(spark):
    rows = collect_by_id(
        add_quality_metrics(
            make_corpus(
                spark,
                ["go", "go go go go\nSTOP!! | 7 Now.\ngo go go go", None],
                partitions=1,
            )
        )
    )
    assert rows[1].asDict() == pytest.approx(
        {
            "doc_id": 1,
            "text": rows[1].text,
            "words": 12,
            "plain": 9 / 12,
            "short": 8 / 12,
            "noisy": 2 / 12,
            "shouted": 1 / 12,
            "letterless": 2 / 12,
            "echoes": 6 / 12,
            "reused_phrases": 3 / 10,
            "reused_lines": 1 / 3,
            "closed_lines": 1 / 3,
        }
    )
    assert set(rows[2][2:]) == {0}


def test_blank_texts_are_ignored_in_training_and_rejected_in_scoring(spark):
    model = fit_quality(make_corpus(spark, [None, " "]))
    rows = collect_by_id(
        score_quality(make_corpus(spark, [None, " ", "Some words."]), model)
    )
    assert [(rows[doc_id].score, rows[doc_id].keep) for doc_id in range(3)] == [
        (0, False),
        (0, False),
        (0.5, True),
    ]


def test_fit_respects_max_training_docs(spark):
    docs = make_corpus(spark, [f"word{i}" for i in range(60)])
    # All texts have the same features apart from their single unique word.
    word_weight_counts = [
        np.count_nonzero(fit_quality(docs, max_training_docs=limit).weights)
        - len(QUALITY_METRICS)
        for limit in (9, 60)
    ]
    assert 0 < word_weight_counts[0] <= 9 and word_weight_counts[1] == 60


def test_smaller_training_shards_give_nearly_identical_predictions(
    spark, data_root, monkeypatch
):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    baseline_model = fit_quality(docs)
    monkeypatch.setattr("ordermill.llm.quality._FEATURES_PER_SHARD", 80_000)
    sharded_model = fit_quality(docs)
    baseline_ids, sharded_ids = (
        set(collect_by_id(score_quality(docs, model).filter("keep")))
        for model in (baseline_model, sharded_model)
    )
    assert not np.allclose(baseline_model.weights, sharded_model.weights)
    assert len(baseline_ids ^ sharded_ids) < 0.01 * len(baseline_ids)


def test_scores_agree_with_held_out_labels(spark, data_root):
    labels = read_sample_column(data_root / "sf0.01", "quality", "labels")
    rows = collect_by_id(quality_scores(spark, str(data_root / "sf0.01")))
    assert (
        mean(rows[doc_id].keep for doc_id, quality in labels.items() if quality) > 0.98
    )
    assert (
        mean(rows[doc_id].keep for doc_id, quality in labels.items() if not quality)
        < 0.1
    )


def test_keeps_nearly_all_documents_in_clean_corpus(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    clean_df = docs.join(labels.filter("quality = 1"), "doc_id").select("text")
    prefixes_df = clean_df.select(
        F.concat(F.substring_index("text", " ", 3), F.lit(".")).alias("text")
    )
    corpus_df = clean_df.union(prefixes_df)
    assert (
        score_quality(corpus_df, fit_quality(corpus_df)).filter("keep").count()
        > 0.99 * corpus_df.count()
    )
