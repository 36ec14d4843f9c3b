"""Word tokenization and corpus word counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    hash_strings,
    take_lists,
)
from ordermill.llm.corpus import scan

NOT_LETTERS = r"[^\p{L}\p{M}]+"
NOT_LETTERS_OR_DIGITS = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts. Per-word operations run once per ``vocabulary`` entry.

    Text ``i`` consists of the entries ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on runs of spaces, tabs and line breaks (U+0009 to U+000D), without normalizing the words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> TokenizedTexts:
        """Build from one list of strings per text, dropping empty strings."""
        strings = word_lists.flatten()
        is_word = pc.binary_length(strings).to_numpy() > 0
        encoded = strings.filter(is_word).dictionary_encode()
        bounds = sizes_to_offsets(is_word)[
            sizes_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def folded(self, separator_pattern: str) -> TokenizedTexts:
        """Normalize case and punctuation by lowercasing the words and splitting them on ``separator_pattern``."""
        parts = self.from_lists(
            pc.split_pattern_regex(pc.utf8_lower(self.vocabulary), separator_pattern)
        )
        codes, bounds = take_lists(parts.codes, parts.bounds, self.codes)
        return type(self)(parts.vocabulary, codes, bounds[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        return hash_strings(self.vocabulary)[self.codes]


def lookup_indices(value_set: pa.Array, values: pa.Array | np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def word_counts(docs: DataFrame, group_col: Column | None = None) -> DataFrame:
    """Count words (lowercased runs of letters) per document group, returning ``label``, ``word`` and ``count``.

    Counts are pre-aggregated within batches and tasks before the shuffle, so frequent words do not cause skew.
    """
    label = F.lit("") if group_col is None else group_col.cast("string")
    partial_counts = scan(
        docs,
        _count_words,
        "label string, word string, count long",
        label.alias("label"),
    )
    return partial_counts.groupBy("label", "word").agg(F.sum("count").alias("count"))


def _count_words(texts: pa.Array, labels: pa.Array) -> list:
    words = TokenizedTexts.of(texts).folded(NOT_LETTERS)
    labels = labels.dictionary_encode(null_encoding="encode")
    num_labels = len(labels.dictionary)
    pair_keys = (
        words.codes.astype(np.int64) * num_labels
        + labels.indices.to_numpy()[parent_indices(words.bounds)]
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    return [
        labels.dictionary.take(pair_keys % num_labels),
        words.vocabulary.take(pair_keys // num_labels),
        counts,
    ]
