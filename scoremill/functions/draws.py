"""Seeded random values hashed from the row key, deterministic across retries and partitioning."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52


class RowRandomGenerator:
    """Per-row random value generator. Different labels produce independent values."""

    def __init__(self, seed: int, *row_key: Column | str):
        self._parts = [F.lit(str(seed)), *row_key]

    def uniform(self, label: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        bits = F.shiftrightunsigned(
            F.xxhash64(*self._parts, F.lit(label)), 64 - _MANTISSA_BITS
        )
        return (bits + 0.5) / 2**_MANTISSA_BITS

    def integer(self, label: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high`` inclusive."""
        return (low + F.floor(self.uniform(label) * (high - low + 1))).cast("int")

    def normal(self, label: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(self.uniform(f"{label} radius")))
        return mean + stddev * radius * F.cos(math.tau * self.uniform(f"{label} angle"))

    def choice(self, label: str, weights: Mapping[str | int, float]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        sample = self.uniform(label) * sum(weights.values())
        *leading_values, last_value = weights
        bounds = accumulate(weights.values())
        cases = [
            F.when(sample < bound, value)
            for value, bound in zip(leading_values, bounds)
        ]
        return F.coalesce(*cases, F.lit(last_value))

    def identifier(self, label: str) -> Column:
        """Generate a 128-bit identifier formatted as a UUID."""
        digest = F.md5(F.concat_ws("|", *self._parts, F.lit(label)))
        return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
