from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm.packing import best_two_fit, pack_documents, assemble_sequences
from ordermill.llm.queries import best_fit_packing, token_counts
from ordermill.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from ordermill.llm.tokens import DEFAULT_TOKENIZER, load_encoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    read_sample_column,
    make_corpus_with_ids,
)

WHITE_SPACE = [chr(point) for point in range(0x3001) if chr(point).isspace()]
FRAGMENTS = [
    " ",
    "  ",
    "'s",
    "'",
    "s",
    "the",
    "é",
    "à",
    "日本",
    "😀",
    "12",
    "!",
    "᠎",
    "\0",
    "<|endoftext|>",
]
TEXTS = (
    st.lists(
        st.sampled_from(FRAGMENTS) | st.sampled_from(WHITE_SPACE) | st.just(" ")
    ).map("".join)
    | st.text()
)


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def encoder(spark):
    return load_encoder(spark)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@settings(max_examples=600, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_chunked_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.by_chunk
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_other_tokenizer_type_falls_back_to_full_text_encoding(spark):
    path = tokenizer_path("word_bpe_49k.json")
    texts = ["Hello  World", "", "ünï code!"]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_texts(load_encoder(spark, path), texts) == expected


def test_histogram_gives_exact_quantiles_and_truncated_totals(spark, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("a " * size for size in range(0, 9000, 700)),
    ]
    lengths = np.array([len(plain_ids(text)) for text in texts])
    histogram = length_histogram(make_corpus(spark, texts), load_encoder(spark))
    quantiles = [0, 0.1, 0.5, 0.99, 1]
    limits = [0, 1, 701, 2048, 10**6]
    assert dict(length_quantiles(histogram, quantiles).collect()) == {
        quantile: np.quantile(lengths, quantile, method="inverted_cdf")
        for quantile in quantiles
    }
    assert sorted(truncated_totals(histogram, limits).collect()) == [
        (
            limit,
            (lengths > limit).sum(),
            kept_tokens := np.minimum(lengths, limit).sum(),
            lengths.sum() - kept_tokens,
        )
        for limit in limits
    ]


def test_sample_corpus_histogram_matches_token_lengths(spark, data_root, plain_ids):
    lengths = np.array(
        [
            len(plain_ids(text))
            for text in read_sample_column(data_root / "sf0.01").values()
        ]
    )
    rows = token_counts(spark, str(data_root / "sf0.01")).collect()
    assert {row.length: row.n_docs for row in rows} == Counter(lengths.tolist())
    for row in rows:
        tail_lengths = lengths[lengths >= row.length]
        assert (row.docs_at_least, row.tokens_at_least) == (
            len(tail_lengths),
            tail_lengths.sum(),
        )
        assert row.truncated_tokens == np.minimum(lengths, row.length).sum()
        assert (row.quantile, row.total_tokens) == (
            (lengths <= row.length).mean(),
            lengths.sum(),
        )


def test_best_two_fit_swaps_shortest_piece_for_better_fitting_pair():
    assert list(best_two_fit([50, 40, 25, 25, 30, 30], 100)) == [
        [50, 25, 25],
        [40, 30, 30],
    ]


@given(st.lists(st.integers(1, 30)))
def test_best_two_fit_packs_each_piece_once_within_capacity(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(length for packed_bin in bins for length in packed_bin) == sorted(
        lengths
    )
    assert all(0 < sum(packed_bin) <= 30 for packed_bin in bins)
    assert sum(sum(packed_bin) <= 15 for packed_bin in bins) <= 1


def validate_and_count_sequences(
    pieces: list, documents: dict[int, list[int]], capacity: int
) -> int:
    doc_offsets = Counter()
    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: (row.doc_id, row.piece)):
        token_ids = documents[row.doc_id][row.start : row.start + row.length]
        assert row.start == doc_offsets[row.doc_id] and row.piece == ceil(
            row.start / capacity
        )
        assert row.length == capacity or row.piece == 0 < row.length
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.length}I", *token_ids))
        doc_offsets[row.doc_id] += row.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in documents.items()
    }
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_assembled_sequences_match_piece_token_ids_across_shards(spark, plain_ids):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(" b" * rng.randrange(150) for _ in range(300)),
    ]
    documents = {doc_id: [*plain_ids(text), 7] for doc_id, text in enumerate(texts)}
    packed = pack_documents(
        make_corpus(spark, texts),
        load_encoder(spark),
        64,
        end_id=7,
        with_ids=True,
        shard_pieces=60,
    )
    pieces = packed.collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert validate_and_count_sequences(pieces, documents, 64) == len(sequences)
    for piece in pieces:
        row = sequences[piece.sequence_id]
        assert (
            row.ids[piece.offset :][: piece.length]
            == documents[piece.doc_id][piece.start :][: piece.length]
        )
        assert row.doc_ids[row.offsets.index(piece.offset)] == piece.doc_id


def test_packs_all_rows_with_duplicate_or_null_ids(spark):
    pieces = pack_documents(
        make_corpus_with_ids(spark, [(1, "a"), (1, "a"), (None, "a"), (2, None)]),
        load_encoder(spark),
    )
    assert Counter((row.doc_id, row.length) for row in pieces.collect()) == {
        (1, 2): 2,
        (None, 2): 1,
        (2, 1): 1,
    }


def test_sample_corpus_packs_within_one_percent_of_lower_bound(
    spark, data_root, plain_ids
):
    documents = {
        doc_id: [*plain_ids(text), 0]
        for doc_id, text in read_sample_column(data_root / "sf0.01").items()
    }
    count = validate_and_count_sequences(
        best_fit_packing(spark, str(data_root / "sf0.01")).collect(), documents, 2048
    )
    assert count <= 1.01 * sum(map(len, documents.values())) / 2048
