"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1 2 3",
    "one",
    "ünï cödé 😀   text\x1c\x85 ",
    "x" * 50_000,
    "word " * 20_000,
]


def make_corpus(
    spark: SparkSession, texts: list | dict, partitions: int = 2
) -> DataFrame:
    """Build a documents DataFrame from a list of texts (ids start at 0) or a mapping of id to text."""
    return make_corpus_with_ids(
        spark,
        list(texts.items() if isinstance(texts, dict) else enumerate(texts)),
        partitions,
    )


def make_corpus_with_ids(
    spark: SparkSession, rows: list[tuple], partitions: int = 2
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def generate_words(
    rng: random.Random, count: int, vocab_size: int = 10**6
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[index : index + num_removed] = generate_words(rng, num_added)
    return words


def read_sample_column(
    folder: Path, column: str = "text", table: str = "documents"
) -> dict:
    """Read a column of a sample table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(folder / f"{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
