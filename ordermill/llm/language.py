"""Language identification by word-first backoff, after Jauhiainen et al., "HeLI, a Word-Based Backoff Method" (2016).

A word seen in training is scored by its log frequency in each language. An out-of-vocabulary (OOV) word backs off to
its longest known character n-grams. The score of a text is the sum of its word scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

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
    to_utf8_bytes,
)
from ordermill.llm.corpus import annotate, scan, sanitized_text
from ordermill.llm.words import NOT_LETTERS, TokenizedTexts, lookup_indices, word_counts
from ordermill.operators.frames import materialize, scratch, union_by_name
from ordermill.operators.joins import skew_aware_join

UNDETERMINED = "und"
# Feature level for whole words. Level n > 0 holds character n-grams of length n.
_WORD_LEVEL = 0
# With this logit margin, the combined probability of the other languages is below double precision.
_DECISIVE_MARGIN = 40.0
_PREDICTION_SCHEMA = "lang_pred string, score double"
# State after scoring a text's frequent words: the remaining words, per-language subtotals, and total word count.
_PARTIAL_SCORE_SCHEMA = "text string, subtotals array<double>, n_words long"


@dataclass(frozen=True)
class _Scorer:
    """Scores texts using each level's frequent feature hashes and log frequencies (one column per language).

    ``rare_range`` bounds the log frequencies of all other words seen in training. Its lower bound is the score of a
    word in a language where it never occurred.
    """

    languages: list[str]
    features: list[pa.Array]
    log_frequencies: list[np.ndarray]
    rare_range: tuple[float, float]

    def predict(self, texts: pa.Array) -> list:
        """Return each text's most likely language and its probability, without using the rare-word table."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        words = TokenizedTexts.of(texts).folded(NOT_LETTERS)
        totals = _sum_scores_per_text(self._word_scores(words.vocabulary)[0], words)
        return self._verdicts(totals, np.diff(words.bounds), _has_letter(texts))

    def screen(self, texts: pa.Array) -> list:
        """Like ``predict``, but add ``_PARTIAL_SCORE_SCHEMA`` columns where rare words could change the result."""
        words = TokenizedTexts.of(texts).folded(NOT_LETTERS)
        n_words = np.diff(words.bounds)
        has_letter = _has_letter(texts)
        scores, is_frequent = self._word_scores(words.vocabulary)
        word_deltas = np.where(
            is_frequent, 0, np.maximum(np.ptp(scores, axis=1), np.ptp(self.rare_range))
        )
        min_margin = (_DECISIVE_MARGIN + log(len(self.languages))) * np.sqrt(n_words)
        totals = _sum_scores_per_text(scores * is_frequent[:, None], words)
        max_delta = list_sums(word_deltas[words.codes], words.bounds)
        n_candidates = (
            totals >= (totals.max(axis=1) - max_delta - min_margin)[:, None]
        ).sum(axis=1)
        is_ambiguous = (n_candidates > 1) & (max_delta > 0) & has_letter

        is_remaining = ~is_frequent[words.codes] & np.repeat(is_ambiguous, n_words)
        remaining = to_list_array(
            words.vocabulary.take(words.codes[is_remaining]),
            sizes_to_offsets(is_remaining)[words.bounds],
        )
        subtotals = to_list_array(
            totals[is_ambiguous].ravel(),
            sizes_to_offsets(is_ambiguous) * len(self.languages),
        )
        predictions = self._verdicts(
            _sum_scores_per_text(scores, words), n_words, has_letter
        )
        return [
            *predictions,
            pc.if_else(is_ambiguous, pc.binary_join(remaining, " "), None),
            subtotals,
            n_words,
        ]

    def settle(
        self,
        texts: pa.Array,
        subtotals: pa.ListArray,
        n_words: pa.Array,
        rare_words: pa.ListArray,
    ) -> list:
        """Return each text's final prediction by adding the scores of its remaining words to its subtotals."""
        words = TokenizedTexts.of(texts)
        totals = _sum_scores_per_text(
            self._word_scores(words.vocabulary, rare_words)[0], words
        )
        return self._verdicts(
            totals + subtotals.flatten().to_numpy().reshape(totals.shape),
            n_words.to_numpy(),
            True,
        )

    def _verdicts(
        self, totals: np.ndarray, n_words: np.ndarray, has_letter: np.ndarray | bool
    ) -> list:
        # Words in a text are strongly correlated, so divide by the square root of the word count before the softmax.
        logits = totals / np.sqrt(np.maximum(n_words, 1))[:, None]
        probability = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        best_language = np.array(self.languages, object)[totals.argmax(axis=1)]
        return [
            np.where(has_letter, best_language, UNDETERMINED),
            probability * has_letter,
        ]

    def _word_scores(
        self, vocabulary: pa.Array, rare_words: pa.ListArray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return each word's per-language scores and a mask of the frequent words."""
        scores = np.zeros((len(vocabulary), len(self.languages)), np.float32)
        hashes = hash_strings(vocabulary)
        rows = lookup_indices(self.features[_WORD_LEVEL], hashes)
        is_frequent = rows >= 0
        scores[is_frequent] = self.log_frequencies[_WORD_LEVEL][rows[is_frequent]]
        oov_idx = np.flatnonzero(~is_frequent)
        if rare_words is not None:
            features, languages, frequencies = rare_words.flatten().flatten()
            rare_idx = lookup_indices(pa.array(hashes.view(np.int64)), features)
            scores[rare_idx] = self.rare_range[0]
            scores[rare_idx, lookup_indices(pa.array(self.languages), languages)] = (
                np.log(frequencies.to_numpy())
            )
            oov_idx = np.setdiff1d(oov_idx, rare_idx)
        for n in range(len(self.features) - 1, 0, -1):
            if not len(oov_idx):
                break
            ngrams, offsets = _hash_char_ngrams(vocabulary.take(oov_idx), n)
            rows = lookup_indices(self.features[n], ngrams)
            offsets = sizes_to_offsets(rows >= 0)[offsets]
            n_known = np.diff(offsets)
            scores[oov_idx] = (
                list_sums(self.log_frequencies[n][rows[rows >= 0]], offsets)
                / np.maximum(n_known, 1)[:, None]
            )
            oov_idx = oov_idx[n_known == 0]
        return scores, is_frequent


@dataclass(frozen=True)
class LanguageModel:
    """A broadcast scorer for the frequent features, plus a lookup table of rare words if there are any."""

    scorer: _Scorer
    rare_words: DataFrame | None

    @property
    def languages(self) -> list[str]:
        return self.scorer.languages


def fit_languages(
    docs: DataFrame,
    max_ngram_size: int = 4,
    min_frequency: float = 1e-5,
    max_weights: int = 50_000_000,
) -> LanguageModel:
    """Fit a language identification model on all rows that have both ``text`` and ``lang``.

    A word or n-gram is frequent in a language if its relative frequency within its level is at least ``min_frequency``.
    Each language therefore adds at most 1 / ``min_frequency`` features per level to the broadcast, regardless of corpus
    size. Rarer words are materialized under ``spark.checkpoint.dir``; the backoff uses only frequent n-grams.
    Raises ValueError if the model could exceed ``max_weights`` weights, for example when ``lang`` holds free text.
    """
    words = word_counts(
        docs.filter(F.isnotnull("lang")), F.col("lang")
    ).withColumnRenamed("word", "text")
    features = scan(
        words,
        lambda *columns: _count_features(*columns, max_ngram_size),
        "lang string, level int, feature long, count long",
        "label",
        "count",
    )
    with scratch(docs.sparkSession, "language-features") as checkpoint:
        counts = checkpoint(
            features.groupBy("lang", "level", "feature").agg(
                F.sum("count").alias("count")
            )
        )
        totals = checkpoint(
            counts.groupBy("lang", "level").agg(F.sum("count").alias("total"))
        )
        frequency = (F.col("count") / F.col("total")).alias("frequency")
        frequencies = counts.join(totals, ["lang", "level"]).select(
            "lang", "level", "feature", "total", frequency
        )
        model_features = checkpoint(
            frequencies.filter(F.col("frequency") >= min_frequency)
        )
        n_weights = model_features.agg(F.count_distinct("lang") * F.count("*")).first()[
            0
        ]
        if n_weights > max_weights:
            raise ValueError(
                f"the model would hold up to {n_weights} weights; raise min_frequency or max_weights"
            )
        below_threshold = frequencies.filter(
            (F.col("level") == _WORD_LEVEL) & (F.col("frequency") < min_frequency)
        )
        frequent_words = (
            model_features.filter(F.col("level") == _WORD_LEVEL)
            .select("feature")
            .hint("broadcast")
        )
        rare_words = below_threshold.join(
            frequent_words, "feature", "left_anti"
        ).select("feature", "lang", "frequency")
        rare_words = materialize(rare_words, "rare-words")
        model_features = union_by_name(
            [
                model_features,
                below_threshold.join(frequent_words, "feature", "left_semi"),
            ]
        )
        scorer = _build_scorer(
            model_features.toArrow(), totals.toArrow(), max_ngram_size, min_frequency
        )
        return LanguageModel(scorer, None if rare_words.isEmpty() else rare_words)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` from 0 to 1, based only on ``text``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model is empty. Ties, such as
    for a text in an unknown script, go to the language with the most training text. All rows are returned, including
    duplicates, and input columns are preserved unless an output column replaces them.
    """
    if model.rare_words is None:
        return annotate(docs, model.scorer.predict, _PREDICTION_SCHEMA)
    digest = F.sha2(sanitized_text(), 256).alias("digest")
    predictions = _materialize_predictions(
        docs.select("text", digest), model.scorer, model.rare_words
    )
    keyed_docs = docs.drop("lang_pred", "score").select(
        digest, F.struct("*").alias("row")
    )
    # The skew-aware join salts hot keys using the column after the join key, which must have a hashable type.
    keyed_docs = keyed_docs.select("digest", F.lit(0).alias("constant"), "row")
    return skew_aware_join(keyed_docs, predictions, "digest", "left").select(
        "row.*", "lang_pred", "score"
    )


def _materialize_predictions(
    texts: DataFrame, scorer: _Scorer, rare_words: DataFrame
) -> DataFrame:
    """Materialize one prediction per ``digest``, joining rare words only to texts whose result they could change.

    Only the partial scores and remaining words of those texts are checkpointed and shuffled. Their words are keyed by
    a numeric text ID, because the digest would be several times larger than a word hash.
    """

    def screen_batch(texts: pa.Array, digests: pa.Array) -> list:
        return [digests, *scorer.screen(texts)]

    with scratch(texts.sparkSession, "screened-texts") as checkpoint:
        screened = scan(
            texts,
            screen_batch,
            f"digest string, {_PREDICTION_SCHEMA}, {_PARTIAL_SCORE_SCHEMA}",
            "digest",
        )
        screened = checkpoint(
            screened.dropDuplicates(["digest"]).withColumn(
                "text_no", F.monotonically_increasing_id()
            )
        )
        ambiguous = screened.filter(F.isnotnull("text"))
        word_hashes = scan(
            ambiguous, _distinct_word_hashes, "text_no long, feature long", "text_no"
        )
        entries = F.collect_list(F.struct("feature", "lang", "frequency")).alias(
            "entries"
        )
        # Repartition first: the join spreads a text's words over partitions, so partial lists only enlarge the shuffle.
        matches = (
            word_hashes.join(rare_words, "feature")
            .repartition("text_no")
            .groupBy("text_no")
            .agg(entries)
        )
        input_columns = map(F.col, ["subtotals", "n_words", "entries"])
        rescored = annotate(
            ambiguous.join(matches, "text_no", "left"),
            scorer.settle,
            _PREDICTION_SCHEMA,
            *input_columns,
        )
        predictions = union_by_name([screened.filter(F.isnull("text")), rescored])
        return materialize(
            predictions.select("digest", "lang_pred", "score"), "languages"
        )


def _distinct_word_hashes(texts: pa.Array, keys: pa.Array) -> list:
    """Return one (text key, word hash) row per distinct word in each text."""
    words = TokenizedTexts.of(texts)
    hashes, offsets = sorted_unique_per_list(words.hashes(), words.bounds)
    return [keys.take(parent_indices(offsets)), hashes.view(np.int64)]


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _sum_scores_per_text(scores: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    return np.column_stack(
        [list_sums(column[words.codes], words.bounds) for column in scores.T]
    )


def _hash_char_ngrams(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams. For n > 1, words are padded with spaces to mark their boundaries."""
    padded = pc.binary_join_element_wise("", words, "", " ") if n > 1 else words
    code_points = np.frombuffer(
        to_utf8_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return hash_ngrams(
        mix64(code_points.astype(np.uint64)),
        sizes_to_offsets(pc.utf8_length(padded).to_numpy()),
        n,
    )


def _count_features(
    words: pa.Array, languages: pa.Array, counts: pa.Array, max_ngram_size: int
) -> list:
    """Count features per language. N-grams are extracted once per distinct word and weighted by its count."""
    levels = [(hash_strings(words), np.arange(len(words) + 1))]
    levels += [_hash_char_ngrams(words, n) for n in range(1, max_ngram_size + 1)]
    word_idx = np.concatenate([parent_indices(offsets) for _, offsets in levels])
    features = {
        "lang": languages.take(word_idx),
        "level": np.repeat(
            np.arange(len(levels)), [len(hashes) for hashes, _ in levels]
        ),
        "feature": np.concatenate([hashes for hashes, _ in levels]).view(np.int64),
    }
    table = pa.table({**features, "count": counts.take(word_idx)})
    aggregated = table.group_by(list(features), use_threads=False).aggregate(
        [("count", "sum")]
    )
    return [aggregated[name].combine_chunks() for name in (*features, "count_sum")]


def _build_scorer(
    model_features: pa.Table,
    totals: pa.Table,
    max_ngram_size: int,
    min_frequency: float,
) -> _Scorer:
    """Build the scorer. A feature missing from a language is smoothed to half the lowest retainable frequency."""
    max_word_count = max(
        totals.filter(pc.field("level") == _WORD_LEVEL)["total"].to_pylist(), default=1
    )
    word_floor = log(min(min_frequency, 1 / max_word_count) / 2)
    ngram_floor = log(min_frequency / 2)
    corpus_sizes = totals.group_by("lang").aggregate([("total", "max")])
    languages = corpus_sizes.sort_by(
        [("total_max", "descending"), ("lang", "ascending")]
    )["lang"].combine_chunks()
    features, log_frequencies = [], []
    for level in range(max_ngram_size + 1):
        rows = model_features.filter(pc.field("level") == level)
        hashes, feature_idx = np.unique(
            rows["feature"].to_numpy().view(np.uint64), return_inverse=True
        )
        weights = np.full(
            (len(hashes), len(languages)),
            word_floor if level == _WORD_LEVEL else ngram_floor,
            np.float32,
        )
        weights[feature_idx, lookup_indices(languages, rows["lang"])] = np.log(
            rows["frequency"].to_numpy()
        )
        features.append(pa.array(hashes))
        log_frequencies.append(weights)
    return _Scorer(
        languages.to_pylist(),
        features,
        log_frequencies,
        (word_floor, log(min_frequency)),
    )
