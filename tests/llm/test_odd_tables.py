"""Tests for the invariants shared by all operators and for the corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordermill.llm import corpus as slicing
from ordermill.llm.decontamination import find_leaks
from ordermill.llm.fingerprints import MinHash
from ordermill.llm.jaccard import similar_groups
from ordermill.llm.language import fit_languages, identify_languages
from ordermill.llm.packing import pack_documents
from ordermill.llm.pii import find_pii
from ordermill.llm.quality import fit_quality, score_quality
from ordermill.llm.secrets import find_secrets, find_frequent_words
from ordermill.llm.substrings import remove_repeats
from ordermill.llm.token_counts import length_histogram
from ordermill.llm.tokens import load_encoder
from ordermill.operators.frames import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_corpus

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "how many moons has the fourth planet and what are they called"
# Names that operators use for output and intermediate columns.
CONFLICTING_COLUMNS = "score keep secrets pii leaks repeats n_words lang_pred count label length row words size _salt a.b".split()

OPERATORS = {
    "secrets": lambda docs: find_secrets(docs, find_frequent_words(docs)),
    "quality": lambda docs: score_quality(docs, fit_quality(docs)).withColumn(
        "score", F.round("score", 2)
    ),
    "pii": find_pii,
    "language": lambda docs: identify_languages(docs, fit_languages(docs)),
    "substrings": remove_repeats,
    "packing": lambda docs: pack_documents(docs, load_encoder(docs.sparkSession)).drop(
        "sequence_id"
    ),
    "leaks": lambda docs: find_leaks(
        docs, make_corpus(docs.sparkSession, [QUESTION]).toDF("item_id", "text")
    ),
    "jaccard": similar_groups,
    "token_counts": lambda docs: length_histogram(
        docs, load_encoder(docs.sparkSession)
    ),
    "fingerprints": lambda docs: docs.withColumn(
        "fingerprint", MinHash().fingerprint(F.col("text"))
    ),
}


def make_edge_case_documents(spark):
    # The email address and the token are synthetic.
    texts = [
        *EDGE_CASE_TEXTS,
        QUESTION,
        QUESTION,
        "mail a@b.example token=0123456789abcdef01234567",
    ]
    rows = [(doc_id, text, "en", None, None) for doc_id, text in enumerate(texts)]
    rows += [rows[-1], (None, None, None, None, None), (None, QUESTION, None, "web", 1)]
    return spark.createDataFrame(rows, COLUMNS).coalesce(2)


def with_conflicting_columns(docs):
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.create_map(F.lit("key"), F.lit("value")))
    )


def collect_multiset(df) -> Counter:
    return Counter(map(repr, df.collect()))


@pytest.fixture(scope="module")
def benchmark_folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tables")
    make_corpus(spark, [QUESTION]).toDF("item_id", "text").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_is_invariant_to_extra_columns_and_slice_size_and_handles_empty_input(
    spark, name, monkeypatch
):
    operator = OPERATORS[name]
    docs = make_edge_case_documents(spark.newSession())
    baseline_df = operator(docs)
    expected = collect_multiset(baseline_df)
    monkeypatch.setattr(slicing, "SLICE_BYTES", 1)
    assert (
        collect_multiset(
            operator(with_conflicting_columns(docs)).select(baseline_df.columns)
        )
        == expected
    )
    empty_df = operator(spark.createDataFrame([], COLUMNS))
    assert (empty_df.dtypes, empty_df.collect()) == (baseline_df.dtypes, [])


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_known_languages, [4, 5, 6, 7, 8, 9, 10, 10, None]),
        (corpus_pipeline.keep_one_of_each_group, [*range(9), 10, None, None]),
        (corpus_pipeline.drop_benchmark_copies, [*range(8), 10, 10, None]),
        (corpus_pipeline.redact_secrets, [*range(11), 10, None, None]),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_schema(
    spark, benchmark_folder, stage, kept
):
    docs = with_conflicting_columns(make_edge_case_documents(spark))
    result = stage(spark, docs, benchmark_folder)
    assert result.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in result.collect()) == Counter(kept)


def test_language_filter_without_labels_drops_only_non_alphabetic_texts(
    spark, benchmark_folder
):
    docs = make_corpus(spark, [None, "123", "words"]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert list(
        collect_by_id(
            corpus_pipeline.keep_known_languages(spark, docs, benchmark_folder)
        )
    ) == [2]


def test_language_filter_drops_texts_with_tied_scores(spark, benchmark_folder):
    rows = [
        (0, "kaka kika", "ka"),
        (1, "lolo lulo", "lo"),
        (2, "日本語", None),
        (3, "kika", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(
        collect_by_id(
            corpus_pipeline.keep_known_languages(spark, docs, benchmark_folder)
        )
    ) == [0, 1, 3]


def test_each_stage_filters_or_redacts_expected_documents(spark, benchmark_folder):
    rng = random.Random(11)
    prose = [
        " ".join(
            rng.choices(["alpha", "beta", "gamma", "delta", "omega", "sigma"], k=200)
        )
        for _ in range(4)
    ]
    # The token is synthetic.
    texts = [
        prose[0],
        "12345",
        prose[0] + " beta",
        f"{prose[1]} {QUESTION}",
        f"token=x7Kp2mQ9 {prose[2]}",
        prose[3],
    ]
    docs = spark.createDataFrame(
        [(doc_id, text, "el", "web", len(text)) for doc_id, text in enumerate(texts)],
        COLUMNS,
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, benchmark_folder), name)
        stage_outputs[name] = collect_by_id(docs)
    assert list(map(sorted, stage_outputs.values())) == [
        [0, 2, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 4, 5],
        [0, 4, 5],
        [0, 4, 5],
    ]
    masked = f"token=[REDACTED] {prose[2]}"
    assert stage_outputs["secret_scan"] == {
        **stage_outputs["decontamination"],
        4: (4, masked, "el", "web", len(masked)),
    }


def test_pipeline_runs_on_empty_table(spark, benchmark_folder):
    spark.createDataFrame([], COLUMNS).write.parquet(
        f"{benchmark_folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, benchmark_folder).collect() == []


def test_pipeline_keeps_most_of_sample_corpus(spark, data_root):
    packed_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    assert 0.7 < packed_df.filter("piece = 0").count() / docs.count() < 1
