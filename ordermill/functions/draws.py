"""Deterministic pseudorandom column expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeededRandom:
    """Generates an independent pseudorandom sample for each row and sample name.

    Each sample is derived from a hash of the seed, the sample name and the row id. Unlike ``rand(seed)``, the result
    does not depend on partitioning or task retries.
    """

    seed: int
    id_column: str

    def _bits(self, name: str) -> Column:
        return F.xxhash64(F.lit(f"{self.seed}:{name}"), F.col(self.id_column))

    def uniform(self, name: str) -> Column:
        """Sample a double uniformly from the open interval (0, 1)."""
        return (F.shiftrightunsigned(self._bits(name), 12) + 0.5) / float(2**52)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self._bits(name), F.lit(high - low + 1)) + low

    def choice(self, name: str, values: Iterable[str]) -> Column:
        """Sample uniformly from ``values``."""
        return self.element(name, F.lit(list(values)))

    def element(self, name: str, array: Column) -> Column:
        """Sample one element uniformly from an array column."""
        return F.get(array, F.pmod(self._bits(name), F.size(array)).cast("int"))

    def weighted(
        self, name: str, weights: Mapping[int, float] | Mapping[str, float]
    ) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        *values, last_value = weights
        sample = self.uniform(name) * sum(weights.values())
        cum_weights = accumulate(weights.values())
        return F.coalesce(
            *[
                F.when(sample < bound, value)
                for value, bound in zip(values, cum_weights)
            ],
            F.lit(last_value),
        )

    def clamped_normal(
        self, name: str, mean: float, deviation: float, low: float, high: float
    ) -> Column:
        """Sample from a normal distribution (Box-Muller) and clamp the result to ``[low, high]``."""
        radius = F.sqrt(-2 * F.log(self.uniform(f"{name}:radius")))
        standard_normal = radius * F.cos(2 * math.pi * self.uniform(f"{name}:angle"))
        return F.greatest(
            F.lit(low), F.least(F.lit(high), mean + deviation * standard_normal)
        )
