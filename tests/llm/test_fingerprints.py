from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm.fingerprints import MinHash
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus, generate_words


def estimate_similarities(spark, minhash: MinHash, pairs: list[tuple]) -> np.ndarray:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similarity = minhash.likeness(
        minhash.fingerprint(F.col("one")), minhash.fingerprint(F.col("other"))
    )
    return np.array(pairs_df.select(similarity).collect()).ravel()


@pytest.mark.parametrize(
    "minhash",
    [MinHash(), MinHash(bins=512, bits=1), MinHash(bins=128, bits=8, shingle_words=2)],
)
def test_estimates_are_unbiased_across_shingle_counts(spark, minhash):
    rng = random.Random(10)
    sizes = (3, 30, 300, 3000)
    trials = 60
    pairs = []
    for size in np.repeat(sizes, trials).tolist():
        words = generate_words(rng, size + minhash.shingle_words - 1)
        pairs.append(
            (
                " ".join(words),
                " ".join(words[: -size // 3] + generate_words(rng, size // 3)),
            )
        )
    estimates = estimate_similarities(spark, minhash, pairs).reshape(len(sizes), trials)
    assert estimates.mean(axis=1) == pytest.approx(0.5, abs=0.025)
    assert estimates.std(axis=1).max() < 0.08


def test_unrelated_short_texts_have_low_similarity(spark):
    estimates = estimate_similarities(
        spark, MinHash(), [(f"a{i}", f"b{i}") for i in range(100)]
    )
    assert 0 <= estimates.min() and estimates.max() < 0.08


def test_fingerprints_match_only_for_identical_normalized_words(spark):
    texts = [*EDGE_CASE_TEXTS, " ONE\n", "1 3 2"]
    fingerprints = dict(
        make_corpus(spark, texts)
        .select("text", MinHash().fingerprint(F.col("text")))
        .collect()
    )
    assert all(re.fullmatch("[0-9a-f]{256}", value) for value in fingerprints.values())
    assert (
        fingerprints[None] == fingerprints[""] == fingerprints[" \t\n"]
        and fingerprints["one"] == fingerprints[" ONE\n"]
    )
    assert len(set(fingerprints.values())) == len(texts) - 3


def test_self_similarity_is_one_and_nulls_propagate(spark):
    minhash = MinHash()
    fingerprint = minhash.fingerprint(F.lit("some text"))
    null_fingerprint = F.lit(None).cast("string")
    assert spark.range(1).select(
        minhash.likeness(fingerprint, fingerprint),
        minhash.likeness(fingerprint, null_fingerprint),
    ).first() == (1, None)


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan = (
        docs.select(MinHash().fingerprint(F.col("text")))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)
