"""Substring deduplication using seed-and-extend matching.

1. Winnowing (Schleimer et al., 2003) selects the minimum-hash n-gram in each window of ``min_words`` words as a seed.
   Its hash is the anchor. Identical windows select identical seeds, so joining documents on anchors finds every repeat.
2. Each later seed is matched against the first seed with the same anchor, and the match is extended word by word in
   both directions. An anchor with n seeds therefore yields n - 1 matches rather than all pairs. A seed that repeats
   within its own document with identical context is matched locally.
3. Two later seeds may match each other where both differ from the first. These windows are matched by hash.
4. Contiguous matches are merged into maximal repeats.

Words and windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    to_list_array,
    from_utf8_bytes,
    sizes_to_offsets,
    hash_ngrams,
    concat_ranges,
    mix64,
    sliding_argmin,
    to_utf8_bytes,
)
from ordermill.llm.corpus import annotate, deduplicate_by_id, scan
from ordermill.llm.words import TokenizedTexts
from ordermill.operators.frames import materialize, scratch
from ordermill.operators.joins import skew_aware_join

_SEEDS_PER_SALT = 256


def remove_repeats(
    docs: DataFrame, min_words: int = 20, seed_words: int = 8
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier in the corpus.

    An occurrence is earlier if it has a smaller ``doc_id`` or starts earlier in the same document, based on the
    original input. Words are split on ASCII whitespace and compared without normalization. Adds ``repeats`` (see
    ``find_repeats``), ``n_words``, ``n_removed`` and ``kept_text``, where each word keeps its trailing whitespace.

    Null text has no words. Rows are first deduplicated by id, keeping the greatest text. Rows with a null id cannot be
    ordered, so they are left intact and never used as a match source. Existing output columns are overwritten and
    other columns pass through. Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    repeats = find_repeats(docs, min_words, seed_words)
    repeats_agg = F.sort_array(F.collect_list(F.struct(*repeats.columns[1:]))).alias(
        "repeats"
    )
    joined_df = docs.drop("repeats").join(
        repeats.groupBy("doc_id").agg(repeats_agg).hint("shuffle_hash"),
        "doc_id",
        "left",
    )
    joined_df = joined_df.withColumn("repeats", F.coalesce("repeats", F.array()))
    return annotate(
        joined_df,
        _remove_repeated_spans,
        "n_words long, n_removed long, kept_text string",
        F.col("repeats"),
    )


def find_repeats(
    docs: DataFrame, min_words: int = 20, seed_words: int = 8
) -> DataFrame:
    """Return repeats of at least ``min_words`` words that cover every repeated window. Document ids must be unique.

    The ``length`` words at zero-based offset ``start`` in ``doc_id`` match an earlier occurrence at ``source_start``
    in ``source_id``. ``seed_words`` affects performance only, not the result.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("a seed has from 1 to min_words words")
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    context_words = min_words - seed_words
    with scratch(docs.sparkSession, "seeds") as store:
        local_matches, shared_seeds = _extract_seeds(docs, min_words, seed_words, store)
        extended_seeds = store(
            _extend_seeds(docs, shared_seeds, seed_words, context_words)
        )
        left, right = F.col("left"), F.col("right")
        seed_matches = extended_seeds.filter(left + right >= context_words).select(
            *_match_columns(left, seed_words, right)
        )

        windows = extended_seeds.select("doc_id", F.inline("unmatched"))
        repeated_windows = skew_aware_join(
            windows, _find_first_occurrences(windows, "window", "start"), "window"
        )
        window_matches = repeated_windows.filter(~_is_source("start")).withColumn(
            "length", F.lit(min_words)
        )
        matches = local_matches.union(seed_matches).union(
            window_matches.select(seed_matches.columns)
        )
        return materialize(_merge_matches(matches), "repeats")


def _extract_seeds(
    docs: DataFrame,
    min_words: int,
    seed_words: int,
    store: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return within-document matches and the remaining seeds with a duplicate anchor.

    Only hashes and positions are shuffled.
    """
    schema = (
        "anchor long, doc_id long, position int, before int, after int, distance int"
    )
    with scratch(docs.sparkSession, "anchors") as store_temp:
        seeds = store_temp(
            scan(
                docs,
                lambda *batch: _winnow(*batch, min_words, seed_words),
                schema,
                "doc_id",
            )
        )
        source_cols = {
            "source_id": F.col("doc_id"),
            "source_position": F.col("position") - F.col("distance"),
        }
        local_repeats = seeds.filter("distance > 0").withColumns(source_cols)
        seeds = seeds.filter("distance = 0").drop("distance")
        shared_seeds = skew_aware_join(
            seeds,
            store_temp(_find_first_occurrences(seeds, "anchor", "position")),
            "anchor",
        )
        return (
            store(
                local_repeats.select(
                    *_match_columns(F.col("before"), seed_words, F.col("after"))
                )
            ),
            store(
                shared_seeds.select(
                    *seeds.columns, "holders", _is_source("position").alias("is_first")
                )
            ),
        )


def _match_columns(left: Column, seed_words: int, right: Column) -> list[Column | str]:
    """Return the columns for a match that extends ``left`` words before a seed and ``right`` words after it."""
    return [
        "doc_id",
        (F.col("position") - left).alias("start"),
        (left + seed_words + right).alias("length"),
        "source_id",
        (F.col("source_position") - left).alias("source_start"),
    ]


def _find_first_occurrences(
    df: DataFrame, key_col: str, position_col: str
) -> DataFrame:
    """Return each duplicate key's row count (``holders``) and first occurrence (``source_id``, ``source_start``)."""
    # Pack the id and position into one decimal, since min() on a struct would force a sort-based aggregation.
    packed_position = F.col("doc_id").cast("decimal(19,0)") * 2**31 + F.col(
        position_col
    )
    key_stats = df.groupBy(key_col).agg(
        F.count("*").alias("holders"), F.min(packed_position).alias("place")
    )
    start = F.pmod("place", F.lit(2**31))
    return key_stats.filter(F.col("holders") > 1).select(
        key_col,
        "holders",
        ((F.col("place") - start) / 2**31).cast("long").alias("source_id"),
        start.cast("int").alias("source_start"),
    )


def _is_source(position_col: str) -> Column:
    return (F.col("doc_id") == F.col("source_id")) & (
        F.col(position_col) == F.col("source_start")
    )


def _extend_seeds(
    docs: DataFrame, seeds: DataFrame, seed_words: int, context_words: int
) -> DataFrame:
    """Count the words ``left`` and ``right`` of each later seed that match the context of its anchor's first seed.

    A seed's context spans the windows that selected it. Windows not covered by the match are returned in ``unmatched``.
    """
    seeds_by_doc = seeds.groupBy("doc_id").agg(
        F.collect_list(F.struct(*seeds.columns)).alias("seeds")
    )
    seed_contexts = scan(
        docs.join(seeds_by_doc.hint("shuffle_hash"), "doc_id"),
        lambda texts, seed_lists: _extract_seed_contexts(texts, seed_lists, seed_words),
        "anchor long, doc_id long, position int, holders long, is_first boolean, before array<long>, after array<long>",
        "seeds",
    )
    # Salt hot anchors to reduce skew, replicating the first seed to every salt bucket.
    max_salts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.least(F.ceil(F.col("holders") / _SEEDS_PER_SALT), F.lit(max_salts))
    row_salt = F.array(F.pmod(F.xxhash64("doc_id", "position"), num_salts))
    salted_df = seed_contexts.withColumn(
        "salt",
        F.explode(
            F.when(F.col("is_first"), F.sequence(F.lit(0), num_salts - 1)).otherwise(
                row_salt
            )
        ),
    )
    anchor_window = (
        Window.partitionBy("anchor", "salt")
        .orderBy(F.desc("is_first"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    paired_df = salted_df.withColumn(
        "first",
        F.first(F.struct("doc_id", "position", "before", "after")).over(anchor_window),
    )
    matched_df = paired_df.filter(~F.col("is_first")).withColumns(
        {
            "left": _common_prefix_length("before", "first.before"),
            "right": _common_prefix_length("after", "first.after"),
        }
    )

    def hash_window(offset: Column) -> Column:
        content_hash = F.xxhash64(
            F.slice("before", 1, offset),
            "anchor",
            F.slice("after", 1, context_words - offset),
        )
        return F.struct(
            content_hash.alias("window"), (F.col("position") - offset).alias("start")
        )

    seed_offsets = F.sequence(context_words - F.size("after"), F.size("before"))
    unmatched_offsets = F.filter(
        seed_offsets,
        lambda offset: ~offset.between(context_words - F.col("right"), F.col("left")),
    )
    return matched_df.select(
        "doc_id",
        "position",
        "left",
        "right",
        F.col("first.doc_id").alias("source_id"),
        F.col("first.position").alias("source_position"),
        F.transform(unmatched_offsets, hash_window).alias("unmatched"),
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = F.zip_with(left_col, right_col, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches that have the same source document and relative offset."""
    alignment_keys = ["doc_id", "source_id", "shift"]
    alignment_window = Window.partitionBy(*alignment_keys).orderBy("start")
    end = F.col("start") + F.col("length")
    # Each word window belongs to one match, so ordering matches by start also orders them by end.
    is_new_repeat = F.col("start") > F.lag(end, default=-1).over(alignment_window)
    aligned_df = matches.repartition("doc_id").withColumn(
        "shift", F.col("source_start") - F.col("start")
    )
    numbered_df = aligned_df.withColumn("begins", is_new_repeat).withColumn(
        "repeat_no", F.count_if("begins").over(alignment_window)
    )
    repeats = numbered_df.groupBy(*alignment_keys, "repeat_no").agg(
        F.min("start").alias("first"), F.max(end).alias("end")
    )
    return repeats.select(
        "doc_id",
        F.col("first").alias("start"),
        (F.col("end") - F.col("first")).alias("length"),
        "source_id",
        (F.col("first") + F.col("shift")).alias("source_start"),
    )


def _winnow(
    texts: pa.Array, doc_ids: pa.Array, min_words: int, seed_words: int
) -> list:
    """Select seeds by winnowing, with the number of words their windows span ``before`` and ``after`` them.

    ``distance`` is the offset back to the previous seed with identical context in the same document, or 0 if none.
    """
    words = TokenizedTexts.of(texts)
    ngram_hashes, bounds = hash_ngrams(words.hashes(), words.bounds, seed_words)
    context_words = min_words - seed_words
    window_starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - context_words, 0)
    )
    minimizers = sliding_argmin(ngram_hashes, context_words + 1)[window_starts]
    run_bounds = np.flatnonzero(np.diff(minimizers, prepend=-1, append=-1))
    seeds = minimizers[run_bounds[:-1]]
    first = window_starts[run_bounds[:-1]]
    last = window_starts[run_bounds[1:] - 1] + context_words
    doc_indices = np.searchsorted(bounds, seeds, side="right") - 1

    span_hashes = mix64((doc_indices * 2 * min_words + last - first).astype(np.uint64))
    for offset in range(0, 2 * context_words + seed_words, seed_words):
        span_hashes = mix64(
            span_hashes + ngram_hashes[np.minimum(first + offset, last)]
        )
    order = np.argsort(span_hashes, kind="stable")
    distance = np.zeros(len(seeds), np.int64)
    distance[order[1:]] = np.diff(seeds[order]) * (np.diff(span_hashes[order]) == 0)
    anchors = ngram_hashes[seeds].view(np.int64)
    return [
        anchors,
        doc_ids.take(doc_indices),
        seeds - bounds[doc_indices],
        seeds - first,
        last - seeds,
        distance,
    ]


def _extract_seed_contexts(
    texts: pa.Array, seed_lists: pa.ListArray, seed_words: int
) -> list:
    """Return each seed with the hashes of the words before and after it, nearest first."""
    words = TokenizedTexts.of(texts)
    hashes = words.hashes().view(np.int64)
    seeds = seed_lists.flatten()
    position, before, after = (
        seeds.field(name).to_numpy() for name in ("position", "before", "after")
    )
    start = words.bounds[pc.list_parent_indices(seed_lists).to_numpy()] + position
    return [
        *(
            seeds.field(name)
            for name in ("anchor", "doc_id", "position", "holders", "is_first")
        ),
        to_list_array(
            hashes[::-1][concat_ranges(len(hashes) - start, before)],
            sizes_to_offsets(before),
        ),
        to_list_array(
            hashes[concat_ranges(start + seed_words, after)], sizes_to_offsets(after)
        ),
    ]


def _remove_repeated_spans(texts: pa.Array, repeats: pa.ListArray) -> list:
    data, text_bounds = to_utf8_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_separator = np.append(True, is_space)
    follows_separator[text_bounds] = True
    word_starts = np.append(
        np.flatnonzero(follows_separator[:-1] & ~is_space), len(data)
    )
    word_bounds = np.searchsorted(word_starts, text_bounds)

    doc_indices = pc.list_parent_indices(repeats).to_numpy()
    first_words = word_bounds[doc_indices] + repeats.flatten().field("start").to_numpy()
    ends = np.minimum(
        word_starts[first_words + repeats.flatten().field("length").to_numpy()],
        text_bounds[doc_indices + 1],
    )
    keep_mask = np.ones(len(data), bool)
    for start, end in zip(word_starts[first_words].tolist(), ends.tolist()):
        keep_mask[start:end] = False
    removed_counts = np.diff(
        sizes_to_offsets(~keep_mask[word_starts[:-1]])[word_bounds]
    )
    output_sizes = [
        np.count_nonzero(doc_mask)
        for doc_mask in np.split(keep_mask, text_bounds[1:-1])
    ]
    return [
        np.diff(word_bounds),
        removed_counts,
        from_utf8_bytes(data[keep_mask], sizes_to_offsets(output_sizes)),
    ]
