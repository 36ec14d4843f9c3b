"""Ready-made reports of ``(spark, data_dir)`` on a folder with ``documents.parquet`` and ``benchmark.parquet``.

Texts and spans are reported as digests and listings, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.decontamination import find_leaks
from ordermill.llm.jaccard import SimilarityConfig, similar_groups
from ordermill.llm.language import fit_languages, identify_languages
from ordermill.llm.packing import pack_documents
from ordermill.llm.pii import CORE_KINDS, find_pii
from ordermill.llm.quality import fit_quality, score_quality
from ordermill.llm.secrets import SECRET_PATTERNS, find_secrets, find_frequent_words
from ordermill.llm.spans import count_kind, format_spans
from ordermill.llm.substrings import remove_repeats
from ordermill.llm.token_counts import length_histogram
from ordermill.llm.tokens import load_encoder
from ordermill.operators.frames import repartition_if_small


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of fixed-pattern matches, all spans, and the minimum ``bits``.

    Each span starts at ``match_start``, so it includes the secret's name.
    """
    docs = read_documents(spark, data_dir)
    annotated = find_secrets(docs, find_frequent_words(docs))
    matches = F.transform(
        "secrets", lambda secret: secret.withField("start", secret.match_start)
    )
    return annotated.select(
        *_span_report_columns(matches, list(SECRET_PATTERNS)),
        F.array_min("secrets.bits").alias("least_bits"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and ``keep`` flag."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, fit_quality(docs)).select("doc_id", "score", "keep")


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the core kinds, all spans, and the highest score."""
    annotated = find_pii(read_documents(spark, data_dir))
    return annotated.select(
        *_span_report_columns(F.col("pii"), CORE_KINDS),
        F.array_max("pii.score").alias("top_score"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About a third are ``held_out`` from training to evaluate accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    model = fit_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 20 or more words; report each document's word counts and a digest of what remains."""
    deduplicated = remove_repeats(read_documents(spark, data_dir), min_words=20)
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of up to 2048 tokens and return each piece's sequence and offset."""
    return pack_documents(
        read_documents(spark, data_dir), load_encoder(spark), capacity=2048
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, its best alignment score, and the matched item IDs."""
    annotated = find_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return annotated.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.zeroifnull(F.array_max("leaks.score")).alias("score"),
        F.array_join(F.array_distinct(F.sort_array("leaks.item_id")), ",").alias(
            "items"
        ),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity >= 0.9 on three-word shingles."""
    groups = similar_groups(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document lengths in tokens, with the totals, quantile and truncated total per length."""
    return length_histogram(read_documents(spark, data_dir), load_encoder(spark))


def _span_report_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    base_spans = F.filter(spans, lambda span: span.kind.isin(*base_kinds))
    return [
        F.col("doc_id"),
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
