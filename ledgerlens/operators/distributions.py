"""Aggregations for histograms, density plots, box plots and concentration curves."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from ledgerlens.functions.binning import Axis, hexagon
from ledgerlens.functions.numbers import MONEY_TYPE, clip, multiply_exact
from ledgerlens.operators.ordering import running_totals
from ledgerlens.operators.quantiles import (
    CLIP_SHARE,
    collect_quantile_summaries,
    grouped_quantiles,
)
from ledgerlens.scratch import broadcast_if_small, materialize
from ledgerlens.session import create_local_df

Range = tuple[float, float]

HEAVY_TAILED_COLUMNS = ("spend_sum", "item_qty_sum", "basket_size_mean")

_WHISKER_IQR_MULTIPLIER = 1.5


def compute_histograms(
    df: DataFrame, ranges: Mapping[str, Range], bins: int
) -> DataFrame:
    """Compute equal-width histograms of the columns in ``ranges``, including empty bins.

    Returns one row per ``feature`` and ``bin_no``, with ``bin_low``, ``bin_high`` and ``n_rows``.
    """
    axes = {
        name: Axis(low, high, bins).widened(0.5 if low == high else 0.0)
        for name, (low, high) in ranges.items()
    }
    all_bins = create_local_df(
        df.sparkSession,
        [
            (name, bin_no, *axis.edges()[bin_no : bin_no + 2], 0)
            for name, axis in axes.items()
            for bin_no in range(bins)
        ],
        "feature string, bin_no int, bin_low double, bin_high double, n_rows bigint",
    )
    if not axes:
        return all_bins

    bin_columns = [
        axis.bin_number(col(name)).alias(name) for name, axis in axes.items()
    ]
    binned = df.unpivot([], bin_columns, "feature", "bin_no").withColumn(
        "n_rows", lit(1)
    )
    return (
        all_bins.unionByName(binned, allowMissingColumns=True)
        .groupBy("feature", "bin_no")
        .agg(
            F.max("bin_low").alias("bin_low"),
            F.max("bin_high").alias("bin_high"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def hexbin(
    points: DataFrame,
    x: str,
    y: str,
    ranges: Mapping[str, Range],
    grid_size: int,
    weight: str | None = None,
) -> DataFrame:
    """Count points per cell of a hexagonal grid that is ``grid_size`` cells wide.

    Returns one row per non-empty cell: ``hex_x``, ``hex_y``, ``centre_<x>``, ``centre_<y>`` and
    ``n_rows``. ``ranges`` must hold the min and max of both columns, unless ``points`` is empty.
    """
    x_axis = _hexbin_axis(*ranges.get(x, (0.0, 0.0)), grid_size)
    x_axis = x_axis.widened(1e-9 * (x_axis.high - x_axis.low))
    y_axis = _hexbin_axis(*ranges.get(y, (0.0, 0.0)), int(grid_size / math.sqrt(3)))
    scaled = points.withColumns(
        {"_u": x_axis.to_steps(col(x)), "_v": y_axis.to_steps(col(y))}
    )
    return (
        scaled.withColumn("cell", hexagon(col("_u"), col("_v")))
        .groupBy("cell.hex_x", "cell.hex_y")
        .agg((F.sum(weight) if weight else count("*")).alias("n_rows"))
        .select(
            "hex_x",
            "hex_y",
            x_axis.from_steps(col("hex_x") / 2).alias(f"centre_{x}"),
            y_axis.from_steps(col("hex_y") / 2).alias(f"centre_{y}"),
            "n_rows",
        )
    )


def _hexbin_axis(low: float, high: float, steps: int) -> Axis:
    return Axis(low, high, steps).widened(
        (0.1 * abs(low) or 0.1) if low == high else 0.0
    )


def _clip_with_ranges(
    df: DataFrame, columns: Sequence[str], quantile: float, weight: str | None = None
) -> tuple[DataFrame, dict[str, Range]]:
    """Return ``df`` with ``columns`` clipped at an upper quantile, and their clipped ranges."""
    materialized_df = materialize(df).frame
    summaries = collect_quantile_summaries(materialized_df, columns, [quantile], weight)
    ranges = {
        name: (summary.lowest, summary.quantiles[0])
        for name, summary in summaries.items()
    }
    clipped_columns = {
        name: clip(col(name), upper) for name, (_, upper) in ranges.items()
    }
    return materialized_df.withColumns(clipped_columns), ranges


def clipped_histograms(
    customers: DataFrame,
    columns: Sequence[str] = HEAVY_TAILED_COLUMNS,
    quantile: float = CLIP_SHARE,
    bins: int = 40,
) -> DataFrame:
    """Compute histograms of customer measures, clipping the upper tail into the last bin."""
    clipped, ranges = _clip_with_ranges(customers.select(*columns), columns, quantile)
    return compute_histograms(clipped, ranges, bins).withColumnRenamed(
        "n_rows", "n_customers"
    )


def price_quantity_hexbin(
    lines: DataFrame, quantile: float = CLIP_SHARE, grid_size: int = 60
) -> DataFrame:
    """Bin lines by clipped price and quantity, using one scan for both clip bounds and counts."""
    return hexbin_from_counts(
        lines.groupBy("price", "quantity").count(), quantile, grid_size
    )


def hexbin_from_counts(
    counts: DataFrame, quantile: float = CLIP_SHARE, grid_size: int = 60
) -> DataFrame:
    """Compute ``price_quantity_hexbin`` from a line ``count`` per ``price`` and ``quantity``."""
    clipped, ranges = _clip_with_ranges(
        counts, ["price", "quantity"], quantile, weight="count"
    )
    cells = hexbin(clipped, "price", "quantity", ranges, grid_size, weight="count")
    return cells.withColumnRenamed("n_rows", "n_lines")


def boxplot_stats(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of ``column`` per group.

    Whiskers extend to the furthest value within 1.5 interquartile ranges of the box.
    """
    materialized_df = materialize(df.select(*by, column)).frame
    quartiles = grouped_quantiles(
        materialized_df, column, [0.25, 0.5, 0.75], by
    ).selectExpr(
        *by,
        "n_values",
        "quantiles[0] AS q1",
        "quantiles[1] AS median",
        "quantiles[2] AS q3",
    )
    value = col(column)
    q1 = col("q1")
    q3 = col("q3")
    max_whisker_length = _WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = value.between(q1 - max_whisker_length, q3 + max_whisker_length)
    return (
        materialized_df.join(broadcast_if_small(materialize(quartiles)), list(by))
        .groupBy(*quartiles.columns)
        .agg(
            least(F.min(when(is_inlier, value)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), q3).alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        )
    )


def cumulative_spend(
    customers: DataFrame, sort_column: str, rank_name: str
) -> DataFrame:
    """Rank customers by ``sort_column`` descending and compute cumulative spend in that order.

    Adds the rank, ``customer_share`` and ``spend_share``. Ties are broken by customer id.
    """
    order = [desc(sort_column), asc("customerid")]
    ranked = running_totals(customers, order, amount=col("spend_sum").cast(MONEY_TYPE))
    cum_spend = col("running_sum").cast("double")
    total_spend = col("group_sum").cast("double")
    return ranked.select(
        "customerid",
        col("position").alias(rank_name),
        *[name for name in customers.columns if name != "customerid"],
        (col("position") / col("group_size")).alias("customer_share"),
        try_divide(cum_spend, total_spend).alias("spend_share"),
    )


def pareto_curve(customers: DataFrame) -> DataFrame:
    """Return cumulative spend share against cumulative customer share, by descending spend."""
    return cumulative_spend(
        customers.select("customerid", "spend_sum"), "spend_sum", "spend_rank"
    )


def pareto_point(customers: DataFrame, share: float = 0.2) -> DataFrame:
    """Return the spend of the top ``floor(share * n) + 1`` customers and its share of the total."""
    ranked = running_totals(
        customers.select("customerid", "spend_sum"),
        [desc("spend_sum"), asc("customerid")],
        amount=col("spend_sum").cast(MONEY_TYPE),
    )
    top_spend = col("running_sum").cast("double")
    n_top = floor(multiply_exact(col("group_size"), share)) + 1
    return ranked.filter(col("position") == n_top).select(
        col("group_size").alias("n_customers"),
        col("position").alias("n_top"),
        top_spend.alias("top_spend"),
        try_divide(top_spend, col("group_sum").cast("double")).alias("spend_share"),
    )
