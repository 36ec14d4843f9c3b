"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document and a label model estimates their accuracies. Its posterior labels train a
linear classifier on hashed features, which can also score documents on which all labellers abstain.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    list_sums,
    hash_ngrams,
    parent_indices,
    mix64,
    sorted_unique_per_list,
    hash_strings,
)
from ordermill.llm.corpus import annotate, sanitized_text
from ordermill.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from ordermill.llm.words import TokenizedTexts
from ordermill.operators.frames import scratch

# Word categories. Each gives one metric: the fraction of a text's words that match the pattern.
_WORD_KINDS = {
    "plain": r"""^[("'«“¿¡]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*[)"'»”]?[.,;:!?]?$""",
    "short": r"^\p{Ll}{1,3}[.,]?$",
    "noisy": r"[#$%&*|^~<>{}\\]|[!?]{2}",
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "letterless": r"^\P{L}+$",
}
# The other metrics are the word count and the fractions of consecutive duplicate words (echoes), duplicate word
# trigrams (reused_phrases), duplicate lines (reused_lines) and lines with terminal punctuation (closed_lines).
QUALITY_METRICS = (
    "words",
    *_WORD_KINDS,
    "echoes",
    "reused_phrases",
    "reused_lines",
    "closed_lines",
)

# Each labeller is a (bad, good) pair of SQL predicates on the metrics; bad takes precedence. The labellers overlap
# intentionally, because the label model learns only from their agreement.
LABELLERS = {
    "plain_words": ("words >= 5 AND plain < 0.6", "plain > 0.9"),
    "symbols": ("noisy > 0.25", "false"),
    "shouting": ("shouted > 0.5", "false"),
    "letters": ("words >= 10 AND letterless > 0.35", "false"),
    "function_words": ("words >= 30 AND short < 0.04", "short BETWEEN 0.15 AND 0.6"),
    "stutter": ("words >= 5 AND echoes > 0.3", "false"),
    "phrases": ("reused_phrases > 0.4", "words >= 20 AND reused_phrases < 0.1"),
    "lines": ("reused_lines > 0.4", "false"),
    "sentences": ("words >= 30 AND closed_lines < 0.5", "closed_lines > 0.9"),
    "fresh_prose": (
        "words >= 5 AND plain * (1 - reused_phrases) < 0.6",
        "plain * (1 - reused_phrases) > 0.8",
    ),
}

_METRICS_SCHEMA = ", ".join(f"{name} double" for name in QUALITY_METRICS)
_BUCKETS_PER_RATIO = 5
# Target document and total feature counts per training task; the tighter limit sets the number of shards.
_DOCS_PER_SHARD = 2000
_FEATURES_PER_SHARD = 4_000_000
# Iterations, learning rate, momentum and L2 regularization strength. A feature vector's squared norm is about 11.
_STEPS = 150
_STEP_SIZE = 0.3
_MOMENTUM = 0.95
_PENALTY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Classifier ``weights`` indexed by feature hash, and each labeller's estimated accuracy."""

    weights: np.ndarray
    accuracies: dict[str, float]


def fit_quality(
    docs: DataFrame,
    labellers: Mapping[str, tuple[str, str]] = LABELLERS,
    max_training_docs: int = 10_000,
    feature_bits: int = 16,
) -> QualityModel:
    """Fit the label model on all rows and the classifier on up to ``max_training_docs`` distinct, hash-sampled texts.

    Only ``text`` is used. Texts without words are ignored; if no others remain, the model predicts a constant 0.5.
    """
    texts = docs.select(sanitized_text())
    votes = F.array(
        *[
            F.when(F.expr(bad), BAD).when(F.expr(good), GOOD).otherwise(ABSTAIN)
            for bad, good in labellers.values()
        ]
    )
    label_model = fit_label_model(
        add_quality_metrics(texts).filter("words > 0"), votes, len(labellers)
    )

    text_hash = F.xxhash64("text").alias("draw")
    n_features = 2**feature_bits
    sampled = texts.filter(
        text_hash / 2.0**64 + 0.5 <= max_training_docs / max(docs.count(), 1)
    ).distinct()
    labelled = (
        add_quality_metrics(sampled)
        .filter("words > 0")
        .select("text", text_hash, label_model.posterior(votes).alias("good"))
    )

    def featurize_batch(texts: pa.Array) -> list:
        indices, values, offsets = _extract_features(texts, n_features)
        return [to_list_array(indices, offsets), to_list_array(values, offsets)]

    with scratch(docs.sparkSession, "quality-examples") as checkpoint:
        examples = checkpoint(
            annotate(
                labelled, featurize_batch, "slots array<long>, values array<double>"
            ).drop("text")
        )
        weights = _fit_in_shards(examples, max_training_docs, n_features)
    return QualityModel(
        weights, dict(zip(labellers, label_model.accuracies().tolist()))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the text is good, and ``keep``, true if the score is at least ``min_score``.

    A text that is null or has no words scores 0. All rows are returned, including duplicates, and input columns are
    preserved unless an output column replaces them.
    """

    def score_batch(texts: pa.Array) -> list:
        indices, values, offsets = _extract_features(texts, len(model.weights))
        margins = list_sums(model.weights[indices] * values, offsets)
        return [(np.diff(offsets) > 0) / (1 + np.exp(-margins))]

    return annotate(docs, score_batch, "score double").withColumn(
        "keep", F.col("score") >= min_score
    )


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``QUALITY_METRICS`` columns used by the labellers."""
    return annotate(
        docs,
        lambda texts: _compute_metrics(texts, TokenizedTexts.of(texts)),
        _METRICS_SCHEMA,
    )


def _fit_in_shards(examples: DataFrame, limit: int, n_features: int) -> np.ndarray:
    """Fit one model per shard of the ``limit`` lowest-hash examples and average the weights (Mann et al., 2009).

    Shard size is bounded because an example has at most ``n_features`` entries, regardless of text length.
    """
    sample = (
        examples.select("draw", F.size("slots").alias("features"))
        .orderBy("draw")
        .limit(limit)
    )
    n_examples, n_nonzero, max_hash = sample.agg(
        F.count("*"), F.sum("features"), F.max("draw")
    ).first()
    if not n_examples:
        return np.zeros(n_features)
    n_shards = ceil(max(n_examples / _DOCS_PER_SHARD, n_nonzero / _FEATURES_PER_SHARD))
    sharded = examples.filter(F.col("draw") <= max_hash).withColumn(
        "shard", F.pmod("draw", F.lit(n_shards))
    )
    shard_weights = sharded.groupBy("shard").applyInArrow(
        lambda shard: _fit_logistic_regression(shard, n_features),
        "weights array<double>",
    )
    return np.stack(shard_weights.toArrow()["weights"].to_numpy()).mean(axis=0)


def _fit_logistic_regression(examples: pa.Table, n_features: int) -> pa.Table:
    """Fit logistic regression on the soft labels in ``good`` using Nesterov accelerated gradient descent."""
    examples = examples.sort_by("draw")
    indices, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("slots", "values")
    )
    labels = examples["good"].to_numpy()
    sizes = pc.list_value_length(examples["slots"]).to_numpy()
    offsets = sizes_to_offsets(sizes)
    weights = np.zeros(n_features)
    velocity = np.zeros(n_features)
    for _ in range(_STEPS):
        lookahead = weights + _MOMENTUM * velocity
        errors = (
            1 / (1 + np.exp(-list_sums(lookahead[indices] * values, offsets))) - labels
        )
        gradient = (
            np.bincount(indices, np.repeat(errors, sizes) * values, n_features)
            / len(labels)
            + _PENALTY * lookahead
        )
        velocity = _MOMENTUM * velocity - _STEP_SIZE * gradient
        weights += velocity
    return pa.table({"weights": [weights]})


def _compute_metrics(texts: pa.Array, words: TokenizedTexts) -> list[np.ndarray]:
    def fraction_true(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return list_sums(flags, offsets) / np.maximum(np.diff(offsets), 1)

    def fraction_matching(tokens: TokenizedTexts, pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(tokens.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        return fraction_true(matches[tokens.codes], tokens.bounds)

    def fraction_duplicated(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(
            offsets - sorted_unique_per_list(values, offsets)[1]
        ) / np.maximum(np.diff(offsets), 1)

    lines = TokenizedTexts.from_lists(
        pc.split_pattern(pc.replace_substring(texts, "\r", ""), "\n")
    )
    equals_previous = np.diff(words.codes, prepend=-1, append=-1) == 0
    equals_previous[words.bounds] = False
    return [
        np.diff(words.bounds).astype(float),
        *(fraction_matching(words, pattern) for pattern in _WORD_KINDS.values()),
        fraction_true(equals_previous[:-1], words.bounds),
        fraction_duplicated(
            *hash_ngrams(mix64(words.codes.astype(np.uint64)), words.bounds, 3)
        ),
        fraction_duplicated(lines.codes, lines.bounds),
        fraction_matching(lines, r"""[.!?。]["')»”]?\s*$"""),
    ]


def _extract_features(
    texts: pa.Array, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features as CSR (indices, values, offsets): sqrt term frequencies and one-hot metric buckets."""
    words = TokenizedTexts.of(texts)
    n_words, *ratios = _compute_metrics(texts, words)
    buckets = np.column_stack(
        [np.log(n_words + 1), *(_BUCKETS_PER_RATIO * ratio for ratio in ratios)]
    ).astype(np.uint64)
    bucket_hashes = mix64(buckets + hash_strings(pa.array(QUALITY_METRICS)))[
        n_words > 0
    ]

    word_rows = parent_indices(words.bounds)
    bucket_rows = np.repeat(np.flatnonzero(n_words), len(QUALITY_METRICS))
    indices = (
        np.concatenate([words.hashes(), bucket_hashes.ravel()]) % n_features
    ).astype(np.int64)
    flat_idx = np.concatenate([word_rows, bucket_rows]) * n_features + indices
    unique_idx, counts = np.unique(flat_idx, return_counts=True)
    values = np.sqrt(counts / n_words[unique_idx // n_features])
    values[np.searchsorted(unique_idx, flat_idx[len(word_rows) :])] = 1
    return (
        unique_idx % n_features,
        values,
        np.searchsorted(unique_idx, np.arange(len(texts) + 1) * n_features),
    )
