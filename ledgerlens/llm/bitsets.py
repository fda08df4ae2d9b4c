"""Fixed-size bitsets built by distributed aggregation."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, expr, shiftrightunsigned


def slots(hashes: np.ndarray, probe: int, slot_bits: int) -> np.ndarray:
    """Map hashes to ``2 ** slot_bits`` slots for one Bloom filter probe, using double hashing."""
    return ((hashes + probe * (hashes >> 32)) & ((1 << slot_bits) - 1)).view(np.int64)


def slot_column(hashes: Column, n_probes: int, slot_bits: int) -> Column:
    """Compute ``slots`` for all probes as an array column, from hashes stored as signed longs."""
    low = hashes.bitwiseAND(0xFFFFFFFF)
    high = shiftrightunsigned(hashes, 32)
    return array(
        *[(low + probe * high) % (1 << slot_bits) for probe in range(n_probes)]
    )


def collect_bitset(positions: DataFrame, n_bits: int) -> np.ndarray:
    """Collect the ``bit`` column of ``positions`` into a bitset of ``n_bits``, as a byte array.

    At most one row per 64-bit word is collected to the driver, regardless of the input size.
    """
    mask = expr("shiftleft(1L, int(bit % 64))")
    words = positions.groupBy(expr("bit DIV 64").alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    word_table = words.toArrow()
    bitset = np.zeros(-(-n_bits // 64), "<i8")
    bitset[word_table["word"].to_numpy()] = word_table["bits"].to_numpy()
    return bitset.view(np.uint8)
