"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

When all sets are sorted by the same global shingle ordering, two sufficiently similar sets must share one of their
first few shingles. This holds for any ordering (Chaudhuri et al., 2006; Rong et al., "Efficient and Scalable Processing
of String Similarity Join", 2013). Candidate pairs are generated from the first ordering's prefixes, filtered by prefix
overlap in every other ordering, and only then verified against the full sets. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    hash_ngrams,
    parent_indices,
    sorted_unique_per_list,
)
from ordermill.llm.corpus import filter_by_ids, deduplicate_by_id, scan
from ordermill.llm.words import TokenizedTexts
from ordermill.operators.frames import materialize, scratch
from ordermill.operators.identity import connected_components
from ordermill.operators.joins import skew_aware_join

# Candidate pairs for a shingle that occurs in many prefixes are processed in tiles of about this many sets per side.
_TILE = 512
# The fraction of shingles sampled for screening, as a multiple of the fraction that a matching set may lack.
_SCREENED_MARGIN = 1.7
# Size of each set's bitmap, in 64-bit words. Every shingle in the set flips one bit.
_BITMAP_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Documents match if their shingle sets' Jaccard similarity is at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. Each shingle has ``shingle_words`` words, and a shorter
    text forms a single shingle. A null or blank text has no shingles and matches nothing. The number of orderings
    (``orders``) affects only performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.orders) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need at least one word per shingle, one order and a threshold in (0, 1]"
            )

    def reaches(self, numerator: Column, denominator: Column) -> Column:
        """Check ``numerator / denominator >= threshold`` without rounding error."""
        exact_threshold = Fraction(str(self.threshold))
        return (
            numerator * exact_threshold.denominator
            >= denominator * exact_threshold.numerator
        )

    def spare(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        missing_fraction = 1 - Fraction(str(self.threshold))
        return F.call_function(
            "div",
            size * missing_fraction.numerator,
            F.lit(missing_fraction.denominator),
        )


def similar_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning each ``doc_id`` with ``n_shingles``, ``component_id`` and ``class_id``.

    ``component_id`` is the smallest id in the document's connected component. Documents with identical shingle sets
    form an equivalence class, identified by its smallest id, and only that representative takes part in the join.

    Each set is first compared with the most central set for each of its prefix shingles. Other candidate pairs are
    verified only if they are not yet connected. A cluster of near-duplicates therefore takes about one comparison per
    member, and the result is the same as for an all-pairs comparison.

    Rows are deduplicated by id, keeping the text that sorts last. A row with a null id matches nothing, and its other
    ids are also null. Other columns are ignored, and empty input produces no rows.
    """
    docs = deduplicate_by_id(docs)
    doc_classes = _assign_classes(docs, similarity)
    with scratch(docs.sparkSession, "similarity-join") as store:
        index = _PrefixIndex(docs, doc_classes, similarity, store)
        initial_components = connected_components(
            index.verified(index.pairs_with_centres()).select("high", "low")
        )
        cross_edges = store(
            index.verified(index.pairs_across(initial_components)).select("high", "low")
        )
        components = (
            initial_components
            if cross_edges.isEmpty()
            else connected_components(initial_components.unionByName(cross_edges))
        )
    grouped = skew_aware_join(
        doc_classes, components.toDF("class_id", "root"), "class_id", "left"
    )
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "class_id").alias("component_id"),
        "class_id",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching class pairs (``high``, ``low``, ``jaccard``) and the ``doc_id`` to ``class_id`` mapping.

    Duplicate ids and nulls are handled as in ``similar_groups``. Prefer that function when clusters are enough, since
    n near-duplicates produce n² / 2 pairs.
    """
    docs = deduplicate_by_id(docs)
    doc_classes = _assign_classes(docs, similarity)
    with scratch(docs.sparkSession, "similarity-join") as store:
        index = _PrefixIndex(docs, doc_classes, similarity, store)
        empty_components = docs.sparkSession.createDataFrame([], "high long, low long")
        return materialize(
            index.verified(index.pairs_across(empty_components)), "links"
        ), doc_classes.drop("may_link")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``similar_groups`` cluster, unchanged. Rows with null ids are kept."""
    groups = similar_groups(docs, similarity)
    duplicate_ids = materialize(
        groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id"),
        "near-duplicates",
    )
    return filter_by_ids(deduplicate_by_id(docs), duplicate_ids, "left_anti")


def _assign_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's ``n_shingles`` and ``class_id``; ``may_link`` flags class representatives that may match.

    A set cannot match if more of its shingles are unique to it than a matching set may lack. Counting only a fixed
    range of hashes rules out most sets this way, at a fraction of the cost of counting all shingles.
    """
    sample_fraction = min(1.0, _SCREENED_MARGIN * (1 - similarity.threshold))
    schema = "doc_id long, n_shingles long, digest string, screened array<long>"
    summaries = scan(
        docs,
        lambda *batch: _summarize_shingle_sets(
            *batch, similarity.shingle_words, sample_fraction
        ),
        schema,
        _doc_id(),
    )
    with scratch(docs.sparkSession, "shingle-summaries") as store:
        summaries = store(summaries)
        valid_summaries = summaries.filter(
            F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
        )
        by_shingle = valid_summaries.select(
            "doc_id", F.explode("screened").alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
        ).filter("holders = 1")
        classes = valid_summaries.groupBy("digest").agg(
            F.min("doc_id").alias("class_id")
        )
        doc_stats = skew_aware_join(
            summaries.drop("screened"), classes, "digest", "left"
        )
        doc_stats = doc_stats.join(
            unique_shingles.groupBy("doc_id").count(), "doc_id", "left"
        )
        is_candidate = F.zeroifnull("count") <= similarity.spare(F.col("n_shingles"))
        doc_classes = doc_stats.select(
            "doc_id",
            "n_shingles",
            F.when(F.isnotnull("doc_id"), F.coalesce("class_id", "doc_id")).alias(
                "class_id"
            ),
            ((F.col("doc_id") == F.col("class_id")) & is_candidate).alias("may_link"),
        )
        return materialize(doc_classes, "classes")


class _PrefixIndex:
    """Index of the candidate shingle sets and their prefixes under each ordering."""

    def __init__(
        self,
        docs: DataFrame,
        doc_classes: DataFrame,
        similarity: SimilarityConfig,
        store: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._similarity = similarity
        self._store = store
        shingle_sets = scan(
            filter_by_ids(docs, doc_classes.filter("may_link")),
            lambda texts, doc_ids: [
                doc_ids,
                *_sets_and_bitmaps(texts, similarity.shingle_words),
            ],
            "doc_id long, shingles array<long>, bitmap array<long>",
            _doc_id(),
        )
        self._sets = store(
            shingle_sets.withColumn("size", F.size("shingles").cast("long"))
        )
        self._prefixes = store(self._cut_prefixes())

    def _cut_prefixes(self) -> DataFrame:
        """Compute each set's prefix under each ordering.

        Every ordering puts rare shingles first, with coarser frequency buckets than the previous one and its own
        tie-breaker. A shingle is replaced by its rank: the frequency level in the top byte and a hash in the rest.
        Shingles unique to one set sort first in all orderings, so they count toward the prefix length but are omitted.
        """
        doc_shingles = self._sets.select(
            "doc_id", F.explode("shingles").alias("shingle")
        )
        shingle_counts = (
            doc_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
        )
        levels = self._store(
            shingle_counts.select(
                "shingle", F.floor(2 * F.log2("count")).alias("level")
            )
        )
        by_doc = skew_aware_join(doc_shingles, levels, "shingle").groupBy("doc_id")
        shared_ranks = by_doc.agg(
            F.collect_list(_rank(F.col("level"), F.col("shingle"))).alias("ranks")
        )

        def sort_ranks(ordering: int) -> Column:
            reranked = F.transform(
                "ranks",
                lambda rank: _rank(F.shiftright(rank, 56 + ordering), rank + ordering),
            )
            return F.sort_array(reranked if ordering else "ranks")

        prefix_length = (
            self._similarity.spare(F.col("size"))
            + 1
            - (F.col("size") - F.size("ranks"))
        )
        prefixes = F.array(
            *[
                F.slice(sort_ranks(ordering), 1, prefix_length)
                for ordering in range(self._similarity.orders)
            ]
        )
        ranked_sets = shared_ranks.join(
            self._sets.select("doc_id", "size"), "doc_id"
        ).filter(prefix_length > 0)
        return ranked_sets.select(
            "doc_id",
            "size",
            F.size("ranks").cast("long").alias("shared"),
            prefixes.alias("prefixes"),
        )

    @staticmethod
    def _entries(prefixes: DataFrame) -> DataFrame:
        """Explode the first ordering's prefixes into one row per ``rank``.

        ``room`` is an upper bound on the overlap of a pair whose first shared shingle has that rank.
        """
        exploded = prefixes.select(
            "*", F.posexplode(F.col("prefixes")[0]).alias("place", "rank")
        )
        return exploded.withColumn("room", F.col("shared") - F.col("place")).drop(
            "prefixes", "shared", "place"
        )

    def pairs_with_centres(self) -> DataFrame:
        """Pair each set with each prefix shingle's centre: the set in which the fraction of rarer shingles is lowest."""
        entries = self._entries(self._prefixes)
        centrality = F.struct(F.col("room") / F.col("size"), F.bitwise_not("doc_id"))
        centres = entries.groupBy("rank").agg(
            F.max_by(F.struct("doc_id", "size", "room"), centrality).alias("other")
        )
        return self._pairs(
            skew_aware_join(entries, centres, "rank").filter(
                F.col("doc_id") != F.col("other.doc_id")
            )
        )

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs across components, given the component (``low``) of each connected set (``high``).

        For each shingle, the component with the most sets containing it is dominant (``home``), and its members are
        never paired with each other. In the smaller set of a pair, the shingle must appear early enough to match a set
        of the same size. Variants of a text that fall just below the threshold pass every prefix filter, so the join
        also applies a bitmap filter.
        """
        grouped = self._prefixes.join(
            components.toDF("doc_id", "group"), "doc_id", "left"
        )
        entries = self._entries(
            grouped.withColumn("group", F.coalesce("group", "doc_id"))
        )
        in_indexing_prefix = self._similarity.reaches(
            F.col("room"), 2 * F.col("size") - F.col("room")
        )
        entries = entries.withColumn("early", in_indexing_prefix)
        counts = entries.groupBy("rank", "group").agg(
            F.count("*").alias("held"), F.count_if("early").alias("led")
        )
        dominant_group = F.max(F.struct("held", "led", "group")).alias("home")
        cross_group_ranks = counts.groupBy("rank").agg(
            dominant_group, F.sum("held").alias("held"), F.sum("led").alias("led")
        )
        cross_group_ranks = cross_group_ranks.filter(
            (F.col("held") > F.col("home.held")) & (F.col("led") > 0)
        )
        entries = skew_aware_join(
            entries, cross_group_ranks, "rank", origin=self._entries(self._prefixes)
        )
        entries = self._store(
            entries.join(self._sets.select("doc_id", "bitmap"), "doc_id")
        )

        in_dominant = F.col("group") == F.col("home.group")
        from_dominant = F.col("from_home")
        num_tile_rows = F.ceil(
            F.when(from_dominant, F.col("home.led")).otherwise(
                F.col("led") - F.col("home.led")
            )
            / _TILE
        )
        num_tile_cols = F.ceil(
            (F.col("held") - F.when(from_dominant, F.col("home.held")).otherwise(0))
            / _TILE
        )
        smaller = entries.filter("early").withColumn("from_home", in_dominant)
        larger = entries.withColumn(
            "from_home",
            F.explode(F.array_distinct(F.array(F.lit(False), ~in_dominant))),
        )
        join_keys = ["rank", "from_home", "row", "column"]
        payload_cols = ["doc_id", "size", "room", "group", "bitmap"]
        smaller = _replicate_to_tiles(
            smaller, "row", num_tile_rows, "column", num_tile_cols
        ).select(*join_keys, *payload_cols)
        larger = _replicate_to_tiles(
            larger, "column", num_tile_cols, "row", num_tile_rows
        ).select(*join_keys, F.struct(*payload_cols).alias("other"))
        is_smaller = F.struct("size", "doc_id") < F.struct("other.size", "other.doc_id")
        candidates = smaller.join(larger, join_keys).filter(
            is_smaller & (F.col("group") != F.col("other.group"))
        )
        return self._pairs(candidates.filter(self._bitmaps_agree()))

    def _bitmaps_agree(self) -> Column:
        """Apply the bitmap filter of Sandes et al.: each differing bit implies a shingle in only one of two sets."""
        xor_words = [
            F.col("bitmap")[i].bitwiseXOR(F.col("other.bitmap")[i])
            for i in range(_BITMAP_WORDS)
        ]
        hamming_distance = sum(map(F.bit_count, xor_words))
        total_size = F.col("size") + F.col("other.size")
        return self._similarity.reaches(
            total_size - hamming_distance, total_size + hamming_distance
        )

    def _pairs(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct pairs of a set and its ``other`` whose overlap upper bound meets the threshold."""
        max_overlap = F.least("room", "other.room")
        filtered = candidates.filter(
            self._similarity.reaches(
                max_overlap, F.col("size") + F.col("other.size") - max_overlap
            )
        )
        endpoints = F.greatest("doc_id", "other.doc_id").alias("high"), F.least(
            "doc_id", "other.doc_id"
        ).alias("low")
        return filtered.select(*endpoints).distinct()

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass every ordering's prefix filter and meet the threshold, with their ``jaccard``."""
        prefixes_overlap = F.forall(
            F.zip_with("high_prefixes", "low_prefixes", F.arrays_overlap),
            lambda overlap: overlap,
        )
        candidates = _join_both_endpoints(
            self._store(pairs), self._prefixes, "prefixes"
        ).filter(prefixes_overlap)
        candidates = self._store(candidates.select("high", "low"))
        candidate_ids = candidates.select(
            F.explode(F.array("high", "low")).alias("doc_id")
        ).distinct()
        pair_shingles = _join_both_endpoints(
            candidates,
            self._store(filter_by_ids(self._sets, candidate_ids)),
            "shingles",
        )
        # Wrap in a generator (explode) so that the filter below does not recompute the intersection.
        intersection_size = F.explode(
            F.array(
                F.size(F.array_intersect("high_shingles", "low_shingles")).cast("long")
            )
        )
        total_size = (
            F.size("high_shingles").cast("long") + F.size("low_shingles")
        ).alias("both")
        pair_sizes = pair_shingles.select(
            "high", "low", total_size, intersection_size.alias("common")
        )
        union_size = F.col("both") - F.col("common")
        matches = pair_sizes.filter(
            self._similarity.reaches(F.col("common"), union_size)
        )
        return matches.select(
            "high", "low", (F.col("common") / union_size).alias("jaccard")
        )


def _join_both_endpoints(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Join ``column`` onto both endpoints of materialized pairs. A centre can appear in many pairs, causing skew."""
    joined = pairs
    for endpoint in ("high", "low"):
        lookup = table.select(
            F.col("doc_id").alias(endpoint), F.col(column).alias(f"{endpoint}_{column}")
        )
        joined = skew_aware_join(joined, lookup, endpoint, origin=pairs)
    return joined


def _replicate_to_tiles(
    entries: DataFrame,
    bucket_col: str,
    num_buckets: Column,
    replica_col: str,
    num_replicas: Column,
) -> DataFrame:
    """Hash each entry to one row or column of the tile grid and replicate it to every tile in that row or column."""
    bucketed = entries.filter(num_replicas > 0).withColumn(
        bucket_col, F.pmod(F.xxhash64("doc_id"), num_buckets)
    )
    return bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )


def _rank(level: Column, value: Column) -> Column:
    return F.shiftleft(level, 56) + F.shiftrightunsigned(F.xxhash64(value), 8)


def _doc_id() -> Column:
    return F.col("doc_id").cast("long")


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    shingles, offsets = hash_ngrams(
        words.hashes(), words.bounds, shingle_words, keep_short=True
    )
    return sorted_unique_per_list(shingles.view(np.int64), offsets)


def _sets_and_bitmaps(texts: pa.Array, shingle_words: int) -> list:
    shingles, offsets = _shingle_sets(texts, shingle_words)
    bitmaps = np.zeros(_BITMAP_WORDS * len(texts), np.int64)
    np.bitwise_xor.at(
        bitmaps,
        _BITMAP_WORDS * parent_indices(offsets) + (shingles >> 6) % _BITMAP_WORDS,
        1 << shingles % 64,
    )
    return [
        to_list_array(shingles, offsets),
        to_list_array(bitmaps, _BITMAP_WORDS * np.arange(len(texts) + 1)),
    ]


def _summarize_shingle_sets(
    texts: pa.Array, doc_ids: pa.Array, shingle_words: int, share: float
) -> list:
    """Return each set's id, size, 128-bit digest and the shingles in a fixed fraction (``share``) of the hash space."""
    shingles, offsets = _shingle_sets(texts, shingle_words)
    digests = [
        xxhash.xxh3_128_hexdigest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    is_sampled = shingles % 1024 < share * 1024
    return [
        doc_ids,
        np.diff(offsets),
        digests,
        to_list_array(shingles[is_sampled], sizes_to_offsets(is_sampled)[offsets]),
    ]
