"""Exact corpus token counts, computed from a single histogram of document lengths in tokens.

A corpus of t tokens has at most sqrt(2t) + 1 distinct lengths, so the histogram is cheap to store. Its suffix sums
give totals, quantiles and the effect of any context limit without re-tokenizing the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import scan
from ordermill.llm.tokens import Encoder
from ordermill.operators.frames import materialize
from ordermill.operators.ordering import running_total

_LENGTHS_PER_BAND = 4096


def length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per distinct document ``length`` in tokens, with these columns:

    - ``n_docs`` and ``n_tokens``: document and token counts at this length.
    - ``docs_at_least`` and ``tokens_at_least``: cumulative counts at this length or greater.
    - ``quantile``: the fraction of documents at this length or shorter.
    - ``truncated_tokens``: the corpus token count if every document is truncated to this length.
    - ``total_docs`` and ``total_tokens``: corpus totals.

    All rows are counted, including duplicates, and null or empty text has length 0. Other columns are ignored. Empty
    input returns no rows.
    """

    def count_lengths(texts) -> tuple:
        return np.unique(np.diff(encoder.encode(texts)[1]), return_counts=True)

    by_length = scan(docs, count_lengths, "length long, n_docs long").groupBy("length")
    length = F.col("length")
    agg_exprs = F.sum("n_docs").alias("n_docs"), (length * F.sum("n_docs")).alias(
        "n_tokens"
    )
    histogram = materialize(by_length.agg(*agg_exprs), "token-lengths")
    total_docs, total_tokens = histogram.agg(F.sum("n_docs"), F.sum("n_tokens")).first()

    bucket = -F.floor(length / _LENGTHS_PER_BAND)
    for output_col, value_col in (
        ("docs_at_least", "n_docs"),
        ("tokens_at_least", "n_tokens"),
    ):
        histogram = running_total(
            histogram, output_col, F.col(value_col), [length.desc()], bucket
        )
    total_docs_lit = F.lit(total_docs).cast("long")
    total_tokens_lit = F.lit(total_tokens).cast("long")
    return histogram.withColumns(
        {
            "quantile": (total_docs_lit - F.col("docs_at_least") + F.col("n_docs"))
            / total_docs_lit,
            "truncated_tokens": total_tokens_lit
            - F.col("tokens_at_least")
            + length * F.col("docs_at_least"),
            "total_docs": total_docs_lit,
            "total_tokens": total_tokens_lit,
        }
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the smallest ``length`` whose cumulative document fraction reaches each quantile (``share``, 0 to 1)."""
    exploded_df = histogram.withColumn(
        "share", F.explode(F.lit([Decimal(str(quantile)) for quantile in quantiles]))
    )
    cumulative_docs = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
    candidates_df = exploded_df.filter(
        cumulative_docs >= F.col("share") * F.col("total_docs")
    )
    return candidates_df.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("length").alias("length")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents (``cut_docs``), ``kept_tokens`` and ``lost_tokens`` for each ``context_limit``."""
    limit = F.col("context_limit")
    exploded_df = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    # Suffix sums decrease with length, so max() selects the values at the first length over the limit.
    exceeds_limit = F.col("length") > limit
    long_doc_count = F.max(F.when(exceeds_limit, F.col("docs_at_least")).otherwise(0))
    long_doc_tokens = F.max(
        F.when(exceeds_limit, F.col("tokens_at_least")).otherwise(0)
    )
    lost_tokens = long_doc_tokens - limit * long_doc_count
    return exploded_df.groupBy(limit).agg(
        long_doc_count.alias("cut_docs"),
        (F.max("total_tokens") - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
    )
