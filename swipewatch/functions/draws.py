"""Deterministic pseudo-random values derived from hashed keys.

``F.rand`` is seeded per partition, so its values change with the cluster size and on some retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

_BITS = 52


def uniform(*keys: Column | int | str) -> Column:
    """Return a uniform sample from the open interval (0, 1). Non-column keys are treated as literals."""
    return (shiftrightunsigned(xxhash64(*map(lit, keys)), 64 - _BITS) + 0.5) / float(
        1 << _BITS
    )


def normal(*keys: Column | int | str) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    return sqrt(-2 * log(uniform(*keys, 0))) * cos(2 * math.pi * uniform(*keys, 1))
