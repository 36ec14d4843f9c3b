"""Encode text as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ordermill.llm.arrays import (
    from_utf8_bytes,
    sizes_to_offsets,
    take_lists,
    to_utf8_bytes,
)
from ordermill.llm.words import lookup_indices

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
_CHUNKS_PER_CALL = 100
# Limits the cache to about 30 MB, including the chunk strings.
_MAX_CACHED_IDS = 3_000_000


def load_encoder(spark: SparkSession, path: str | None = None) -> Encoder:
    """Load a tokenizer file and broadcast it, so executors do not need a local copy.

    Defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = tokenizer_path.read_text(encoding="utf-8")
    return Encoder(
        spark.sparkContext.broadcast(definition),
        _is_plain_byte_level_bpe(json.loads(definition)),
    )


@dataclass
class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer never merges a space with a preceding non-whitespace character. With ``by_chunk``, texts are
    split at these positions and duplicate chunks are encoded only once. Other tokenizers encode each text whole.
    """

    definition: Broadcast
    by_chunk: bool

    def __post_init__(self) -> None:
        self._chunks = pa.array([], pa.string())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_chunk:
            return self._encode_whole(texts)
        data, text_bounds = to_utf8_bytes(texts)
        split_mask = _safe_split_mask(data)
        split_mask[text_bounds] = True
        chunk_bounds = np.flatnonzero(split_mask)
        chunks = from_utf8_bytes(data, chunk_bounds).dictionary_encode()
        ids, bounds = take_lists(
            *self._encode_distinct(chunks.dictionary), chunks.indices.to_numpy()
        )
        return ids, bounds[np.searchsorted(chunk_bounds, text_bounds)]

    def _encode_distinct(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct chunks. Each task caches the first chunks it sees, which tend to include frequent ones."""
        # Look up the cached chunks in the batch so that the hash table is built on the smaller side.
        batch_indices = lookup_indices(chunks, self._chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_chunks = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(new_chunks)
        )
        new_ids, new_bounds = self._encode_joined(new_chunks)
        ids = np.concatenate([self._ids, new_ids])
        bounds = np.concatenate([self._bounds, new_bounds[1:] + len(self._ids)])
        if len(ids) <= _MAX_CACHED_IDS:
            self._chunks, self._ids, self._bounds = (
                pa.concat_arrays([self._chunks, new_chunks]),
                ids,
                bounds,
            )
        return take_lists(ids, bounds, cache_indices)

    def _encode_joined(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode multiple chunks per tokenizer call, then recover chunk boundaries from the token byte lengths."""
        data, bounds = to_utf8_bytes(chunks)
        is_batch_boundary = ~_safe_split_mask(data)[bounds]
        is_batch_boundary[::_CHUNKS_PER_CALL] = True
        ids, _ = self._encode_whole(from_utf8_bytes(data, bounds[is_batch_boundary]))
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), sizes_to_offsets(
            [len(ids) for ids in id_lists]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary represents each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces that follow a non-whitespace character."""
    space_indices = np.flatnonzero(data[1:] == ord(" ")) + 1
    prev_byte = data[space_indices - 1]
    second_prev_byte = data[space_indices - 2]
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[space_indices] = np.where(
        prev_byte < 0x80,
        prev_byte > ord(" "),
        ~np.isin(second_prev_byte, _UNICODE_SPACE_BYTES),
    )
    return split_mask


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, for which chunked encoding gives identical results."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens_are_plain = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not any(token.get(option) for option in ("lstrip", "rstrip", "single_word"))
        for token in definition.get("added_tokens", [])
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and added_tokens_are_plain
    )
