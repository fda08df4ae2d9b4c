"""Deterministic pseudorandom numbers derived by hashing row keys.

Unlike ``rand``, the values do not depend on row order, partitioning or task retries.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def random_long(seed: int, *keys: Column | str) -> Column:
    """Return a value uniformly distributed over the full bigint range."""
    return xxhash64(lit(seed), *keys)


def random_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a double uniformly distributed in [0, 1)."""
    return (
        shiftrightunsigned(random_long(seed, *keys), 64 - _DOUBLE_BITS)
        / 2.0**_DOUBLE_BITS
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + np.uint64(_GAMMA)
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def random_uniform_matrix(salts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a uniform [0, 1) value per salt (row) and integer key (column), for use in tasks."""
    bits = mix64(salts[:, None] + mix64(keys.astype(np.uint64)))
    return (bits >> (64 - _DOUBLE_BITS)) / 2.0**_DOUBLE_BITS
