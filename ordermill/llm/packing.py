"""Pack documents into training sequences using best-two-fit bin packing.

See Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import to_list_array, sizes_to_offsets, parent_indices
from ordermill.llm.corpus import scan
from ordermill.llm.tokens import Encoder
from ordermill.operators.frames import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Pack all document tokens into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token IDs followed by ``end_id``. It is split only if it exceeds the capacity, and
    only its first piece may be less than full. The result has one row per piece: ``doc_id``, ``piece`` (zero-based),
    ``start`` (within the document), ``length``, ``ids_crc32`` (over the IDs as little-endian 32-bit integers),
    ``sequence_id`` and ``offset`` (within the sequence, with no gaps). ``with_ids`` adds the ``ids`` column, which
    ``assemble_sequences`` uses to build the training rows.

    Full pieces need no packing. The rest are hash-partitioned into shards of about ``shard_pieces`` pieces, regardless
    of document ID or length. Each shard is packed independently, which leaves one partially filled sequence per shard.

    A null or empty text is encoded as ``end_id`` alone. Each row is a document, even with a null or duplicate ID.
    Equal-length pieces are placed by ascending ``doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    pieces = scan(
        docs,
        lambda texts, doc_ids: _split_into_pieces(
            *encoder.encode(texts), doc_ids, capacity, end_id, with_ids
        ),
        _PIECE_SCHEMA + ", ids array<int>" * with_ids,
        F.col("doc_id").cast("long"),
    )
    # Materialize so that piece_no is stable across task retries.
    pieces = materialize(
        pieces.withColumn("piece_no", F.monotonically_increasing_id()), "pieces"
    )
    full_pieces = pieces.filter(F.col("length") == capacity)
    short_pieces = pieces.filter(F.col("length") < capacity)
    singletons = full_pieces.withColumns(
        {"sequence_id": F.col("piece_no"), "offset": F.lit(0).cast("long")}
    )
    n_shards = max(1, ceil(short_pieces.count() / shard_pieces))
    by_shard = short_pieces.withColumn(
        "shard", F.pmod(F.xxhash64("piece_no"), F.lit(n_shards))
    ).groupBy("shard")
    packed = by_shard.applyInArrow(
        lambda shard: _pack_shard(shard.drop_columns("shard"), capacity),
        singletons.schema.toNullable(),
    )
    return packed.unionByName(singletons).drop("piece_no")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces with token IDs into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.flatten(ordered.ids).alias("ids"),
        ordered.doc_id.alias("doc_ids"),
        ordered.offset.alias("offsets"),
    )


def best_two_fit(lengths: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Pack piece lengths into bins, yielding one bin at a time.

    Each bin is filled greedily with the longest piece that fits. Its shortest piece is then swapped for the
    best-fitting pair of unpacked pieces, if that leaves less free space.
    """
    unpacked = _PiecePool(lengths)
    while unpacked.lengths:
        current_bin, free_space = [], capacity
        while length := unpacked.longest_within(free_space):
            current_bin.append(unpacked.take(length))
            free_space -= length
        if free_space and len(current_bin) > 1:
            pair = unpacked.best_pair_within(free_space + current_bin[-1])
            if sum(pair) > current_bin[-1]:
                unpacked.put(current_bin.pop())
                current_bin.extend(map(unpacked.take, pair))
        yield current_bin


class _PiecePool:
    """Multiset of unpacked piece lengths, stored as counts so operation cost is independent of the number of pieces."""

    def __init__(self, lengths: Iterable[int]) -> None:
        self._counts = Counter(lengths)
        self.lengths = sorted(self._counts)

    def longest_within(self, free_space: int) -> int | None:
        idx = bisect_right(self.lengths, free_space)
        return self.lengths[idx - 1] if idx else None

    def best_pair_within(self, free_space: int) -> tuple[int, ...]:
        """Return the best-fitting pair. Ties go to the most balanced one, saving the shortest pieces for later bins."""
        best_pair = ()
        for shorter in reversed(
            self.lengths[: bisect_right(self.lengths, free_space // 2)]
        ):
            longer = self.longest_within(free_space - shorter)
            if longer + shorter > sum(best_pair) and (
                longer > shorter or self._counts[shorter] > 1
            ):
                best_pair = longer, shorter
                if sum(best_pair) == free_space:
                    break
        return best_pair

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            self.lengths.remove(length)
        return length

    def put(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1


def _split_into_pieces(
    token_ids: np.ndarray,
    offsets: np.ndarray,
    doc_ids: pa.Array,
    capacity: int,
    end_id: int,
    with_ids: bool,
) -> list:
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<i4")
    doc_lengths = np.diff(offsets) + 1
    piece_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
    doc_idx = parent_indices(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    end = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
    start = np.maximum(end - capacity, 0)
    split_offsets = sizes_to_offsets(end - start)
    checksums = [
        zlib.crc32(piece) for piece in np.split(token_ids, split_offsets[1:-1])
    ]
    return [doc_ids.take(doc_idx), piece_idx, start, end - start, checksums] + [
        to_list_array(token_ids, split_offsets)
    ] * with_ids


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Assign each piece a ``sequence_id`` and ``offset``. A sequence's ID is the ``piece_no`` of its first piece."""
    length_order = pc.sort_indices(
        shard, [(name, "ascending") for name in ("length", "doc_id", "piece_no")]
    )
    bins = list(best_two_fit(shard["length"].to_pylist(), capacity))
    slot_lengths = np.concatenate(bins)
    bin_offsets = sizes_to_offsets([len(lengths) for lengths in bins])
    # Assign the k-th shortest piece to the k-th shortest slot.
    packed = shard.take(
        length_order.take(np.argsort(np.argsort(slot_lengths, kind="stable")))
    )
    first_slot = bin_offsets[parent_indices(bin_offsets)]
    token_offsets = sizes_to_offsets(slot_lengths)
    with_sequence_id = packed.append_column(
        "sequence_id", packed["piece_no"].take(first_slot)
    )
    return with_sequence_id.append_column(
        "offset", pa.array(token_offsets[:-1] - token_offsets[first_slot])
    )
