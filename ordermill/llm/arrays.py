"""NumPy helpers for ragged arrays stored as values and offsets: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def take_lists(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the lists at ``indices``, which may contain duplicates."""
    sizes = np.diff(offsets)[indices]
    return values[concat_ranges(offsets[indices], sizes)], sizes_to_offsets(sizes)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Each sum is independent of the adjacent lists."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]))
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def sorted_unique_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each list and sort it in ascending order. Return the new values and offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[offsets] = True
    return (
        values[is_first_occurrence[:-1]],
        sizes_to_offsets(is_first_occurrence[:-1])[offsets],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array, which must not contain nulls."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``to_utf8_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes values uniformly over the 64-bit range."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every ``n`` consecutive hashes within each list. Return the n-gram hashes and their offsets.

    Lists shorter than ``n`` produce no n-grams. With ``keep_short``, a non-empty short list counts as one n-gram.
    """
    sizes = np.diff(offsets)
    ngram_counts = np.maximum(sizes - n + 1, (sizes > 0) & keep_short)
    padded = np.concatenate((hashes, np.zeros(n, np.uint64)))
    short_indices = np.flatnonzero((sizes < n) & (ngram_counts > 0))
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    short_list_hashes = np.zeros(len(short_indices), np.uint64)
    for step in range(n):
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes += padded[step : step + len(hashes)]
        short_list_hashes = np.where(
            step < sizes[short_indices],
            ngram_hashes[offsets[short_indices]],
            short_list_hashes,
        )
    ngram_hashes[offsets[short_indices]] = short_list_hashes
    return mix64(
        ngram_hashes[concat_ranges(offsets[:-1], ngram_counts)]
    ), sizes_to_offsets(ngram_counts)


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window.

    Only the upper 32 bits are compared, and ties resolve to the lowest index.
    """
    window_minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        window_minima = np.minimum(window_minima[:-step], window_minima[step:])
        current_size = current_size + step
    return window_minima.astype(np.uint32).astype(np.int64)
