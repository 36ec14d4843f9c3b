"""Detect test-set contamination in training documents, including edited copies of test items.

A passage is a candidate if it shares enough nearby word pairs with an item to reach the required score. Each candidate
is aligned with the item, allowing word substitutions, insertions and deletions. Case and punctuation are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.alignment import MATCH, iter_alignments, find_best_alignment
from ordermill.llm.arrays import hash_ngrams, parent_indices, concat_ranges
from ordermill.llm.corpus import annotate, scan, sanitized_text
from ordermill.llm.passages import PairIndex
from ordermill.llm.words import NOT_LETTERS_OR_DIGITS, TokenizedTexts, lookup_indices
from ordermill.operators.frames import materialize, scratch, union_by_name
from ordermill.operators.joins import skew_aware_join

# Assumed vocabulary size for add-one smoothing of word frequencies.
_SMOOTHING_WORDS = 50_000
# Approximate number of (text position, item position) matches held in memory at a time.
_MEETINGS = 500_000
# Sentinel code that matches no word in a text, not even out-of-vocabulary words.
_NO_WORD = -2
_LEAK_SCHEMA = "struct<start int, end int, item_id long, score double>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a passage is a leaked copy of an item.

    An alignment must reach either ``min_score`` times the score of an exact copy or the score of ``sure_words``
    matching words. It must always reach the score of ``min_words`` matching words, so a short item such as "Yes." never
    flags a document.

    A qualifying alignment is a leak unless its entire score comes from template text and none of the item's rare seeds
    occurs nearby. Template text consists of the seeds that occur more than ``template_repeats`` times across all items.

    A seed is an n-gram of ``seed_words`` words. It is rare if it is not part of a template and its probability,
    estimated from corpus word frequencies, is below 1 in 2 ** ``seed_bits``. Using word frequencies instead of the
    seed's own count keeps frequently leaked items detectable. The rarest half of an item's seeds always counts as rare.
    """

    min_score: float = 0.5
    sure_words: int = 13
    min_words: int = 8
    seed_words: int = 3
    seed_bits: float = 27.0
    template_repeats: int = 20

    def needed_scores(self, item_lengths: np.ndarray) -> np.ndarray:
        return MATCH * np.clip(
            self.min_score * item_lengths, self.min_words, self.sure_words
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add a ``leaks`` column listing each document's matches against ``items`` (``item_id``, ``text``).

    Each leak has ``start``, ``end``, ``item_id`` and ``score``. Positions are zero-based word offsets with an exclusive
    end, and a complete, exact copy scores 1. Items with identical text are reported separately, duplicate item rows
    count once, and null or empty texts match nothing. All rows and columns of ``docs`` are preserved, including
    duplicate rows, except that an existing ``leaks`` column is replaced.

    Items are indexed in blocks of about ``block_bytes``, and only one block is held in memory or broadcast at a time.
    Each block takes two passes over the documents. With a single block, no text is shuffled. The block size does not
    affect the result.
    """
    items = items.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    num_blocks = max(
        1,
        ceil(
            items.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
            / block_bytes
        ),
    )
    seed_counts = _extract_seeds(items, rule).groupBy("seed").count()
    templates = materialize(
        seed_counts.filter(F.col("count") > rule.template_repeats).select("seed"),
        "template-seeds",
    )

    def build_index(block_id: int) -> _SeedIndex:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        template_seeds = (
            templates.join(_extract_seeds(block_items, rule), "seed", "left_semi")
            .toArrow()["seed"]
            .to_numpy()
        )
        block_items = block_items.toArrow()
        words = _normalize_words(block_items["text"].combine_chunks().cast(pa.string()))
        return _SeedIndex(
            block_items["item_id"].to_pylist(),
            words,
            _compute_word_surprisal(docs, words.vocabulary),
            template_seeds,
            rule,
        )

    annotated_docs = docs.withColumn(
        "leaks", F.lit(None).cast(f"array<{_LEAK_SCHEMA}>")
    )
    if num_blocks > 1:
        annotated_docs = _find_leaks_materialized(
            docs, map(build_index, range(1, num_blocks))
        )
    return _append_leaks(annotated_docs, build_index(0)).withColumn(
        "leaks", F.sort_array("leaks")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak and return the rest unchanged."""
    wrapped_docs = docs.select("text", F.struct("*").alias("row"))
    return (
        find_leaks(wrapped_docs, items, rule)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _find_leaks_materialized(
    docs: DataFrame, indexes: Iterable[_SeedIndex]
) -> DataFrame:
    """Search with each index in turn, materializing only the matches. ``leaks`` is null for rows with no match."""
    digest = F.sha2(sanitized_text(), 256).alias("digest")

    def scan_with_index(index: _SeedIndex) -> DataFrame:
        def find_batch_leaks(texts: pa.Array, digests: pa.Array) -> list:
            matches = list(index.leaks_in(texts))
            return [
                [digests[row].as_py() for row, _ in matches],
                [leak for _, leak in matches],
            ]

        return scan(
            docs, find_batch_leaks, f"digest string, leak {_LEAK_SCHEMA}", digest
        ).distinct()

    with scratch(docs.sparkSession, "leaks-by-block") as store:
        matches = union_by_name(store(scan_with_index(index)) for index in indexes)
        leaks = materialize(
            matches.groupBy("digest").agg(F.collect_list("leak").alias("leaks")),
            "leaks",
        )
    keyed_docs = docs.drop("leaks").select(digest, F.struct("*").alias("row"))
    # Skewed keys (frequent texts) are salted using the column after the join key, so its type must be hashable.
    keyed_docs = keyed_docs.select(
        "digest", F.spark_partition_id().alias("partition"), "row"
    )
    return skew_aware_join(keyed_docs, leaks, "digest", "left").select("row.*", "leaks")


def _append_leaks(docs: DataFrame, index: _SeedIndex) -> DataFrame:
    def append_batch_leaks(texts: pa.Array, existing_leaks: pa.Array) -> list:
        leaks = [row_leaks or [] for row_leaks in existing_leaks.to_pylist()]
        for row, leak in index.leaks_in(texts):
            leaks[row].append(leak)
        return [leaks]

    return annotate(
        docs, append_batch_leaks, f"leaks array<{_LEAK_SCHEMA}>", F.col("leaks")
    )


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(texts).folded(NOT_LETTERS_OR_DIGITS)


def _extract_seeds(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return one ``seed`` (n-gram hash) row for each position in each item."""

    def hash_seeds(texts: pa.Array) -> list:
        words = _normalize_words(texts)
        return [
            hash_ngrams(words.hashes(), words.bounds, rule.seed_words)[0].view(np.int64)
        ]

    return scan(items, hash_seeds, "seed long")


def _compute_word_surprisal(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return each vocabulary word's surprisal in the corpus, in bits. Out-of-vocabulary words share a single count."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_words(texts: pa.Array) -> list:
        words = _normalize_words(texts)
        counts = np.bincount(
            lookup_indices(broadcast_vocabulary.value, words.vocabulary)[words.codes]
            + 1
        )
        return [np.flatnonzero(counts), counts[counts > 0]]

    counts_table = (
        scan(docs, count_words, "word_no long, count long")
        .groupBy("word_no")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(len(vocabulary) + 1)
    counts[counts_table[0].to_numpy()] = counts_table[1].to_numpy()
    return np.log2((counts.sum() + _SMOOTHING_WORDS) / (counts[1:] + 1))


class _SeedIndex:
    """Search index for a block of items: their words, nearby word pairs, and rare-seed and template masks."""

    def __init__(
        self,
        item_ids: list,
        words: TokenizedTexts,
        word_surprisal: np.ndarray,
        template_seeds: np.ndarray,
        rule: LeakRule,
    ) -> None:
        self._item_ids = item_ids
        self._seed_words = rule.seed_words
        self._words = words
        self._needed = rule.needed_scores(np.diff(words.bounds))
        self._pairs = PairIndex(words.codes, words.bounds, word_surprisal, self._needed)

        seeds, seed_offsets = hash_ngrams(words.hashes(), words.bounds, rule.seed_words)
        item_indices = parent_indices(seed_offsets)
        positions = np.arange(len(seeds)) - seed_offsets[item_indices]
        seed_starts = concat_ranges(words.bounds[:-1], np.diff(seed_offsets))
        seed_surprisal = sum(
            word_surprisal[words.codes[seed_starts + offset]]
            for offset in range(rule.seed_words)
        )
        is_template = np.isin(seeds.view(np.int64), template_seeds)
        is_rare = (seed_surprisal >= rule.seed_bits) & ~is_template
        rarity_order = np.lexsort((-seed_surprisal, is_template, item_indices))
        is_rare[rarity_order[2 * positions < np.diff(seed_offsets)[item_indices]]] = (
            True
        )

        self._starts_rare_seed, self._in_template = np.zeros(
            (2, len(words.codes)), bool
        )
        self._starts_rare_seed[seed_starts[is_rare]] = True
        self._in_template[
            seed_starts[is_template, None] + np.arange(rule.seed_words)
        ] = True
        # Distinctive words: a text that contains none of them can match only an item's template.
        self._is_telling = ~self._in_template
        rare_positions = seed_starts[is_rare, None] + np.arange(rule.seed_words)
        self._is_telling[
            rare_positions[self._in_template[rare_positions].all(axis=1)]
        ] = True

    def leaks_in(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        words = _normalize_words(texts)
        codes = lookup_indices(self._words.vocabulary, words.vocabulary)[words.codes]
        for row, item_idx, passage_start, passage_end in self._pairs.passages(
            codes, words.bounds, _MEETINGS
        ):
            text = codes[words.bounds[row] : words.bounds[row + 1]]
            item_slice = slice(*self._words.bounds[item_idx : item_idx + 2])
            pattern = self._words.codes[item_slice]
            context = text[
                max(passage_start - 2 * len(pattern), 0) : passage_end
                + 2 * len(pattern)
            ]
            if set(pattern[self._is_telling[item_slice]].tolist()).isdisjoint(
                context.tolist()
            ):
                continue
            for score, pattern_end, start, end in iter_alignments(
                pattern, text[passage_start:passage_end], self._needed[item_idx]
            ):
                span = {"start": passage_start + start, "end": passage_start + end}
                if not self._is_only_template(
                    item_slice, text, score, pattern_end, **span
                ):
                    yield row, {
                        **span,
                        "item_id": self._item_ids[item_idx],
                        "score": score / (MATCH * len(pattern)),
                    }

    def _is_only_template(
        self,
        item_slice: slice,
        text: np.ndarray,
        score: int,
        pattern_end: int,
        start: int,
        end: int,
    ) -> bool:
        """Return whether the alignment's entire score comes from template text, with no rare seed nearby.

        The search for rare seeds covers the item's expected span in the text, padded by half its length on each side.
        """
        pattern = self._words.codes[item_slice]
        in_template = self._in_template[item_slice]
        if not in_template.any():
            return False
        item_start = end - pattern_end
        item_length = len(pattern)
        n = self._seed_words
        context = text[
            max(item_start - item_length // 2, 0) : item_start
            + item_length
            + item_length // 2
        ].tolist()
        rare_seeds = {
            tuple(pattern[pos : pos + n].tolist())
            for pos in np.flatnonzero(self._starts_rare_seed[item_slice])
        }
        if not rare_seeds.isdisjoint(zip(*(context[offset:] for offset in range(n)))):
            return False
        return (
            find_best_alignment(
                np.where(in_template, pattern, _NO_WORD), text[start:end]
            )[0]
            == score
        )
