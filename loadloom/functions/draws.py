"""Deterministic random values derived by hashing a seed, a salt and the row key.

Unlike `rand(seed)`, they do not depend on partitioning or row order, so results are reproducible
when a task is retried on another executor or a job is rerun with a different file layout.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

_FRACTION_BITS = 52


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit integer. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample from the uniform distribution on the open interval (0, 1)."""
    bits = shiftrightunsigned(random_bits(seed, salt, *keys), 64 - _FRACTION_BITS)
    return (bits.cast("double") + 0.5) / float(2**_FRACTION_BITS)


def normal(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(seed, f"{salt}/radius", *keys)))
    return radius * cos(math.tau * uniform(seed, f"{salt}/angle", *keys))
