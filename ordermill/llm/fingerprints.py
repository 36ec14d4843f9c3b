"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' word shingles.

Each shingle is hashed once and binned by its hash (Li et al., "One Permutation Hashing", 2012). Empty bins are filled
from others (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017), and a few bits of
each bin's minimum are kept (Li and König, "b-Bit Minwise Hashing", 2010).

Only built-in column expressions are used, so no Python runs on executors and there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_BITS = 62
# Fingerprints are packed and compared in blocks of eight hexadecimal digits.
_BLOCK_BITS = 32
_EAGER_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """Compute fingerprints of ``bins`` * ``bits`` bits over shingles of ``shingle_words`` words.

    Text is lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a single
    shingle. Null, empty and blank texts therefore share one fingerprint, distinct from that of any other text.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bins < 64
            or self.bits not in (1, 2, 4, 8)
            or self.shingle_words < 1
        ):
            raise ValueError(
                "need a power of two from 64 as bins, 1, 2, 4 or 8 bits and at least one word per shingle"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint as a lowercase hexadecimal string. The result is never null."""
        return _let(
            self._minima(text),
            lambda minima: _let(self._densified(minima), self._packed),
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints; null if either is null.

        The estimate is corrected for random bin collisions, which occur with probability 1 / 2 ** ``bits``.
        """
        low_bit_mask = sum(1 << offset for offset in range(0, _BLOCK_BITS, self.bits))

        def count_mismatched_bins(xor_block: Column) -> Column:
            folded = xor_block
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftright(xor_block, shift))
            return F.bit_count(folded.bitwiseAND(low_bit_mask))

        xor_blocks = F.zip_with(
            _split_into_blocks(left),
            _split_into_blocks(right),
            lambda a, b: a.bitwiseXOR(b),
        )
        mismatches = F.aggregate(
            xor_blocks,
            F.lit(0),
            lambda acc, xor_block: acc + count_mismatched_bins(xor_block),
        )
        collision_prob = 2.0**-self.bits
        return _let(
            (1 - mismatches / self.bins - collision_prob) / (1 - collision_prob),
            lambda raw: F.when(raw < 0, 0.0).otherwise(raw),
        )

    @property
    def _value_bits(self) -> int:
        return _HASH_BITS - (self.bins.bit_length() - 1)

    def _shingle_hashes(self, text: Column) -> Column:
        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                # Out-of-range positions yield null, which xxhash64 ignores.
                shingle = [
                    F.get(word_hashes, start + offset)
                    for offset in range(self.shingle_words)
                ]
                return F.shiftrightunsigned(F.xxhash64(*shingle), 64 - _HASH_BITS)

            last_start = F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
            return F.transform(F.sequence(F.lit(0), last_start), hash_shingle_at)

        lowercased = F.lower(F.coalesce(text.cast("string"), F.lit("")))
        return _let(
            F.transform(
                F.array_remove(F.split(lowercased, r"\s+"), ""),
                lambda word: F.xxhash64(word),
            ),
            hash_shingles,
        )

    def _minima(self, text: Column) -> Column:
        """Return the minimum hash in each bin, or null for an empty bin. The top bits of a hash select its bin.

        The hashes are sorted together with a sentinel at each bin's upper bound, so a bin's minimum directly follows
        the previous bin's sentinel.
        """
        value_mask = (1 << self._value_bits) - 1
        sentinels = F.sequence(
            F.lit(value_mask), F.lit((1 << _HASH_BITS) - 1), F.lit(value_mask + 1)
        )

        def is_sentinel(value: Column) -> Column:
            return value.bitwiseAND(value_mask) == value_mask

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda _, i: (i == 0) | is_sentinel(F.get(sorted_hashes, i - 1)),
            )

        first_values = _let(
            F.sort_array(F.concat(self._shingle_hashes(text), sentinels)),
            take_first_per_bin,
        )
        return F.transform(
            first_values, lambda value: F.when(~is_sentinel(value), value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its probe sequence, and return each bin's low bits.

        A bin's probes are ``start + attempt * stride``, with a random odd stride so that they reach every bin. If the
        first few miss, non-empty bins are sparse, and it is faster to solve for the attempt that reaches each of them.
        Values are rehashed with their bin index; otherwise bins filled from the same source would collide together.
        """
        bin_hashes = [
            int.from_bytes(sha256(b"%d" % bin_idx).digest())
            for bin_idx in range(self.bins)
        ]
        starts = [bin_hash % self.bins for bin_hash in bin_hashes]
        strides = [bin_hash // self.bins % self.bins | 1 for bin_hash in bin_hashes]
        inverses = [pow(stride, -1, self.bins) for stride in strides]
        eager_probes = [
            [
                (start + attempt * stride) % self.bins
                for start, stride in zip(starts, strides)
            ]
            for attempt in range(_EAGER_PROBES)
        ]

        def densify_bin(
            minimum: Column, bin_idx: Column, filled_bins: Column
        ) -> Column:
            start, stride, inverse, *probes = (
                _lookup_constant(table, bin_idx)
                for table in (starts, strides, inverses, *eager_probes)
            )
            attempts = F.transform(
                filled_bins,
                lambda filled_bin: ((filled_bin - start) * inverse).bitwiseAND(
                    self.bins - 1
                ),
            )
            probes.append(
                (start + F.array_min(attempts) * stride)
                .bitwiseAND(self.bins - 1)
                .cast("int")
            )
            value = F.coalesce(minimum, *[F.get(minima, probe) for probe in probes])
            return F.xxhash64(value, bin_idx).bitwiseAND(2**self.bits - 1)

        return _let(
            F.transform(
                F.array_compact(minima),
                lambda minimum: F.shiftright(minimum, self._value_bits),
            ),
            lambda filled_bins: F.transform(
                minima,
                lambda minimum, bin_idx: densify_bin(minimum, bin_idx, filled_bins),
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_block = _BLOCK_BITS // self.bits

        def pack_block(start: Column) -> Column:
            block_values = F.slice(values, start, bins_per_block)
            packed = F.aggregate(
                block_values,
                F.lit(0).cast("long"),
                lambda acc, x: F.shiftleft(acc, self.bits) + x,
            )
            return F.lpad(F.hex(packed), _BLOCK_BITS // 4, "0")

        return F.lower(
            F.array_join(
                F.transform(
                    F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_block)),
                    pack_block,
                ),
                "",
            )
        )


def _split_into_blocks(fingerprint: Column) -> Column:
    hex_blocks = F.regexp_extract_all(fingerprint, F.lit(f".{{{_BLOCK_BITS // 4}}}"), 0)
    return F.transform(hex_blocks, lambda block: F.conv(block, 16, 10).cast("long"))


def _lookup_constant(values: list[int], index: Column) -> Column:
    """Return ``values[index]``. The list is passed as one string, which the optimizer constant-folds into an array."""
    return F.get(
        F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>"), index
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression referenced directly inside a lambda would be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
