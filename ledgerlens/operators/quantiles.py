"""Exact and approximate quantiles."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from ledgerlens.functions.numbers import clip, multiply_exact
from ledgerlens.operators.ordering import running_totals

UPPER_PERCENTS = (75, 95, 97, 99)
CLIP_SHARE = 0.99


class QuantileSummary(NamedTuple):
    """A column's non-null count, minimum, maximum and quantiles in the requested order."""

    n_values: int
    lowest: float
    highest: float
    quantiles: list[float]


def grouped_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with the ``QuantileSummary`` fields, ignoring nulls.

    Quantile ``p`` is linearly interpolated at zero-based position ``p * (n - 1)`` of the sorted
    values. ``weight`` names an optional column of frequency weights.

    Spark's ``percentile`` holds all distinct values of a group in one buffer. This instead counts
    them, orders them with ``running_totals``, and keeps only those adjacent to each position.
    """
    value_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*by, col(column).cast("double").alias("value"))
        .agg((F.sum(weight) if weight else count("*")).alias("ties"))
    )
    return (
        running_totals(value_counts, ["value"], by, col("ties"))
        .withColumn("below", col("running_sum") - col("ties"))
        .groupBy(*by, "group_sum")
        .agg(
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            array(*map(_interpolate_quantile, probabilities)).alias("quantiles"),
        )
        .withColumnRenamed("group_sum", "n_values")
    )


def _interpolate_quantile(share: float) -> Column:
    position = multiply_exact(col("group_sum") - 1, share)
    n_below, value = col("below"), col("value")
    lower = F.max(when(n_below <= floor(position), value))
    upper = F.max(when(n_below <= ceil(position), value))
    return lower + (upper - lower) * (position % 1).cast("double")


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> DataFrame:
    """Compute ``grouped_quantiles`` for several columns in one pass, keyed by ``measure``."""
    values = [col(name).cast("double").alias(name) for name in columns]
    unpivoted = df.unpivot([weight] if weight else [], values, "measure", "value")
    return grouped_quantiles(unpivoted, "value", probabilities, ["measure"], weight)


def collect_quantile_summaries(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[str, QuantileSummary]:
    """Collect a ``QuantileSummary`` for each of ``columns`` that has a non-null value."""
    summaries = column_quantiles(df, columns, probabilities, weight).select(
        "measure", *QuantileSummary._fields
    )
    return {
        measure: QuantileSummary(*fields) for measure, *fields in summaries.collect()
    }


def exact_cutoffs(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int] = UPPER_PERCENTS
) -> DataFrame:
    """Return one row per column and percentile: ``measure, percent, n_values, cutoff``."""
    return _explode_cutoffs(
        column_quantiles(df, columns, [p / 100 for p in percents]), percents
    )


def approximate_cutoffs(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = UPPER_PERCENTS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate ``exact_cutoffs`` with one sketch per column, without sorting.

    Each cutoff is a value from the column with a rank error of at most about ``n / accuracy``.
    """
    probabilities = [percent / 100 for percent in percents]
    sketches = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("n_values"),
            percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(
                "quantiles"
            ),
        )
        for name in columns
    ]
    summaries = df.agg(array(*sketches).alias("measures")).select(inline("measures"))
    return _explode_cutoffs(summaries, percents)


def _explode_cutoffs(summaries: DataFrame, percents: Sequence[int]) -> DataFrame:
    cutoffs = map_from_arrays(lit(list(percents)), "quantiles")
    exploded = summaries.select("*", explode(cutoffs).alias("percent", "cutoff"))
    return exploded.select("measure", "percent", "n_values", "cutoff")


def clip_at_quantile(
    df: DataFrame,
    columns: Sequence[str],
    share: float = CLIP_SHARE,
    lower: float | None = None,
) -> DataFrame:
    """Add ``<column>_clipped``: each column clipped at its exact quantile. No rows are dropped."""
    summaries = collect_quantile_summaries(df, columns, [share])
    upper_bounds = {name: summary.quantiles[0] for name, summary in summaries.items()}
    return df.withColumns(
        {
            f"{name}_clipped": clip(
                col(name), upper_bounds.get(name, float("inf")), lower
            )
            for name in columns
        }
    )
