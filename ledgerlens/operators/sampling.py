"""Exact-size samples and splits that are independent of row order and partitioning."""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, struct, when

from ledgerlens.functions.draws import random_long
from ledgerlens.functions.numbers import multiply_exact
from ledgerlens.operators.ordering import running_totals
from ledgerlens.settings import DEFAULT_SEED

TRAIN = "train"
VALIDATION = "validation"

_BITS_PER_PASS = 10
_MAX_ROWS_TO_SORT = 4096


def train_split_condition(
    df: DataFrame, keys: Sequence[str], fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate on unique ``keys`` matching exactly ``floor(fraction * n)`` random rows."""
    random_value = random_long(seed, lit("split"), *keys)
    return _bottom_k_condition(
        df, keys, random_value, lambda n: math.floor(Fraction(str(fraction)) * n)
    )


def _bottom_k_condition(
    df: DataFrame,
    keys: Sequence[str],
    random_value: Column,
    size_fn: Callable[[int], int],
) -> Column:
    """Return a predicate matching the ``size_fn(n)`` rows with the lowest ``random_value``.

    Uses radix selection to find only the cutoff row. Counting values by their leading bits narrows
    the search about 1000x per pass, so the full dataset is never sorted or shuffled.
    """

    def count_by_bucket(candidates: DataFrame, shift: int) -> list:
        return sorted(
            candidates.groupBy(shiftright(random_value, shift)).count().collect()
        )

    shift = 64 - _BITS_PER_PASS
    buckets = count_by_bucket(df, shift)
    n_rows = sum(size for _, size in buckets)
    k = size_fn(n_rows)
    if not 0 < k < n_rows:
        return lit(k > 0)

    while True:
        for prefix, size in buckets:
            if k <= size:
                break
            k -= size
        candidates = df.filter(shiftright(random_value, shift) == prefix)
        shift -= _BITS_PER_PASS
        if size <= _MAX_ROWS_TO_SORT or shift < 0:
            break
        buckets = count_by_bucket(candidates, shift)

    sort_keys = candidates.select(random_value.alias("_draw"), *keys)
    cutoff_row = sort_keys.orderBy(*sort_keys.columns).offset(k - 1).first()
    return struct(random_value, *keys) <= struct(*map(lit, cutoff_row)).cast(
        sort_keys.schema
    )


def sample_at_most(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all if there are fewer."""
    random_value = random_long(seed, lit("sample"), *keys)
    return df.filter(_bottom_k_condition(df, keys, random_value, lambda _: size))


def train_validation_split(
    df: DataFrame, keys: Sequence[str], fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``: ``train`` for ``floor(fraction * n)`` random rows, else ``validation``."""
    return df.withColumn(
        "split", split_label(train_split_condition(df, keys, fraction, seed))
    )


def split_by_customer_id(customers: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Add ``row_no``, ordered by customer id, and ``split``, which holds out the highest ids."""
    is_train = col("position") <= multiply_exact(col("group_size"), fraction)
    return running_totals(customers, ["customerid"]).select(
        *customers.columns,
        col("position").alias("row_no"),
        split_label(is_train).alias("split")
    )


def split_label(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(VALIDATION)
