"""Deterministic random draws computed from a seed and a row key.

Unlike Spark's built-in generators, these do not depend on partitioning, so task retries and
repartitioned inputs produce the same values. ``purpose`` salts the hash so that different draws
for the same key are independent.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

_FRACTION_BITS = 52


def random_bits(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Draw a uniform 64-bit integer."""
    return xxhash64(lit(f"{seed}:{purpose}"), *keys)


def random_index(size: Column, seed: int, purpose: str, *keys: Column | str) -> Column:
    """Draw a uniform integer from 1 to ``size``, inclusive."""
    return pmod(random_bits(seed, purpose, *keys), size) + 1


def random_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Draw a uniform value from the open interval (0, 1)."""
    bits = shiftrightunsigned(random_bits(seed, purpose, *keys), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(2**_FRACTION_BITS)


def standard_normal(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Draw a finite standard normal value using the Box-Muller transform (1958)."""
    radius = sqrt(-2 * log(random_uniform(seed, f"{purpose}:radius", *keys)))
    return radius * cos(2 * math.pi * random_uniform(seed, f"{purpose}:angle", *keys))
