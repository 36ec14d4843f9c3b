"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``benchmark.parquet``. Every stage except the last preserves the input columns, regardless of their names and including
null values. All stages return an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import build_session
from ordermill.llm.decontamination import drop_contaminated
from ordermill.llm.jaccard import SimilarityConfig, drop_near_duplicates
from ordermill.llm.language import UNDETERMINED, fit_languages, identify_languages
from ordermill.llm.packing import pack_documents, assemble_sequences
from ordermill.llm.queries import read_benchmark, read_documents
from ordermill.llm.secrets import find_secrets, find_frequent_words
from ordermill.llm.tokens import load_encoder
from ordermill.operators.frames import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a probability above ``MIN_LANGUAGE_SCORE``.

    The model is trained on rows with a ``lang`` label and scores both labeled and unlabeled rows. Rows whose text is
    null or has no letters are dropped, and duplicate rows get the same result. If no row is labeled, all rows whose
    text contains a letter are kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_wrap_rows(docs), model)
    return scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") > MIN_LANGUAGE_SCORE)
    ).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest id in each cluster.

    Documents are clustered at a Jaccard similarity threshold of 0.8 on five-word shingles. Rows are also deduplicated
    by id. Rows with a null id or no words never match other documents and are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing an exact or edited copy of a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the text changed. No rows are dropped, and null text stays null."""
    masked_df = find_secrets(
        _wrap_rows(docs), find_frequent_words(docs), mask="[REDACTED]"
    )
    row = F.col("row").withField("text", F.col("masked_text"))
    if "n_chars" in docs.columns:
        length = F.length("masked_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.size("secrets") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return masked_df.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, one row per chunk with its token ids. Null text is treated as empty."""
    # 5000 chunks per shard take at most 40 MB, including token ids.
    return pack_documents(
        docs, load_encoder(spark), capacity=2048, with_ids=True, shard_pieces=5000
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is stored under ``spark.checkpoint.dir`` for the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and write it as packed sequences of token ids."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all input columns, so operator output columns cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
