"""Business reports on customer segments.

``assignments`` has the columns ``customerid``, ``scheme`` and ``label``. A scheme is one
segmentation of the customers, and every report covers all schemes at once. Window functions here
run over segment-level aggregates, never over customer-level rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from ledgerlens.functions.numbers import sum_money
from ledgerlens.operators.distributions import boxplot_stats
from ledgerlens.operators.features import FEATURES
from ledgerlens.operators.ordering import running_totals
from ledgerlens.operators.quantiles import grouped_quantiles
from ledgerlens.operators.sales import TOP_SKUS, sku_counts
from ledgerlens.scratch import broadcast_if_small, materialize

SEGMENT_KEYS = ("scheme", "label")
INACTIVITY_QUANTILE = 0.75

# Relative tolerance below which differences between means are treated as floating-point error.
_EQUAL_MEANS_TOLERANCE = 1e-13


def attach_labels(
    customers: DataFrame, assignments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join customers to their non-null label per scheme. ``how="left"`` keeps unlabelled rows."""
    return customers.join(
        assignments.filter(col("label").isNotNull()), "customerid", how
    )


def segment_name(metric: Column | str) -> Column:
    """Name the segments of each scheme ``S1``, ``S2`` and so on, by descending ``metric``."""
    rank_window = Window.partitionBy("scheme").orderBy(desc(metric), "label")
    return concat(lit("S"), row_number().over(rank_window).cast("string"))


def cluster_profile(
    features: DataFrame, assignments: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute per-segment feature means and their z-scores across the scheme's segment means."""
    means = (
        attach_labels(features, assignments)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            count("*").alias("n_customers"),
            *[avg(name).alias(name) for name in columns],
        )
        .unpivot([*SEGMENT_KEYS, "n_customers"], list(columns), "feature", "mean_value")
    )
    feature_window = Window.partitionBy("scheme", "feature")
    mean = col("mean_value")
    mean_of_means = avg(mean).over(feature_window)
    stddev = stddev_pop(mean).over(feature_window)
    z_score = when(
        stddev > _EQUAL_MEANS_TOLERANCE * F.abs(mean_of_means),
        (mean - mean_of_means) / stddev,
    )
    return means.select(
        *SEGMENT_KEYS, "feature", "n_customers", mean, z_score.alias("z_score")
    )


def segment_lift(customers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Rank segments by mean spend per customer and compute their lift over the scheme's mean."""
    return _compute_lift(attach_labels(customers, assignments))


def _compute_lift(members: DataFrame) -> DataFrame:
    # Scale to whole ten-thousandths, which are exact as doubles, so that equal means tie exactly.
    scaled_spend = (sum_money(col("spend_sum")) * 10_000).cast("double")
    segments = members.groupBy(*SEGMENT_KEYS).agg(
        count("*").alias("n_customers"), scaled_spend.alias("units")
    )
    scheme_window = Window.partitionBy("scheme")
    segment_mean = col("units") / col("n_customers")
    scheme_mean = F.sum("units").over(scheme_window) / F.sum("n_customers").over(
        scheme_window
    )
    return segments.select(
        *SEGMENT_KEYS,
        "n_customers",
        (segment_mean / 10_000).alias("mean_spend"),
        try_divide(segment_mean, scheme_mean).alias("lift"),
        segment_name(segment_mean).alias("segment"),
    )


def _flag_inactive(
    customers: DataFrame, assignments: DataFrame, quantile: float
) -> DataFrame:
    """Return members with their scheme's ``cutoff_days`` and the ``quiet`` inactivity flag."""
    members = materialize(
        attach_labels(
            customers.select("customerid", "recency_days", "spend_sum"), assignments
        )
    ).frame
    cutoffs = grouped_quantiles(
        members, "recency_days", [quantile], ["scheme"]
    ).selectExpr("scheme", "quantiles[0] AS cutoff_days")
    return members.join(broadcast_if_small(materialize(cutoffs)), "scheme").withColumn(
        "quiet", col("recency_days") >= col("cutoff_days")
    )


def compute_inactive_share(
    customers: DataFrame, assignments: DataFrame, quantile: float = INACTIVITY_QUANTILE
) -> DataFrame:
    """Rank segments by the share of members with recency at or above the scheme's ``quantile``."""
    segments = (
        _flag_inactive(customers, assignments, quantile)
        .groupBy(*SEGMENT_KEYS, "cutoff_days")
        .agg(count("*").alias("n_customers"), count_if("quiet").alias("n_quiet"))
        .withColumn("share_quiet", col("n_quiet") / col("n_customers"))
    )
    scheme_window = Window.partitionBy("scheme")
    return segments.select(
        *SEGMENT_KEYS,
        "n_customers",
        "share_quiet",
        "cutoff_days",
        (
            F.sum("n_quiet").over(scheme_window)
            / F.sum("n_customers").over(scheme_window)
        ).alias("baseline"),
        segment_name("share_quiet").alias("segment"),
    )


def get_inactive_customers(
    customers: DataFrame, assignments: DataFrame, quantile: float = INACTIVITY_QUANTILE
) -> DataFrame:
    """Return inactive customers to win back, with a ``priority`` by spend within each segment."""
    members = _flag_inactive(customers, assignments, quantile)
    segment_names = materialize(_compute_lift(members).select(*SEGMENT_KEYS, "segment"))
    inactive = members.filter("quiet").join(
        broadcast_if_small(segment_names), list(SEGMENT_KEYS)
    )
    return running_totals(
        inactive, [desc("spend_sum"), "customerid"], by=SEGMENT_KEYS
    ).select(
        "scheme",
        "customerid",
        "label",
        "segment",
        "recency_days",
        "spend_sum",
        col("position").alias("priority"),
    )


def compute_spend_boxplot_stats(
    customers: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute box-plot statistics of spend within each segment."""
    stats = boxplot_stats(
        attach_labels(customers, assignments), "spend_sum", SEGMENT_KEYS
    )
    return stats.withColumnRenamed("n_values", "n_customers")


def segment_top_skus(
    lines: DataFrame, assignments: DataFrame, n: int = TOP_SKUS
) -> DataFrame:
    """Return each segment's ``n`` most frequent SKUs and their share of its lines."""
    # Pre-aggregate before the join to reduce even the largest customer to one row per SKU.
    customer_skus = sku_counts(lines, "customer_id").withColumnRenamed(
        "customer_id", "customerid"
    )
    counts = materialize(
        attach_labels(customer_skus, assignments)
        .groupBy(*SEGMENT_KEYS, "stock_code")
        .agg(F.sum("n_lines").alias("n_lines"))
    ).frame
    totals = counts.groupBy(*SEGMENT_KEYS).agg(F.sum("n_lines").alias("all_lines"))
    rank_window = Window.partitionBy(*SEGMENT_KEYS).orderBy(
        desc("n_lines"), "stock_code"
    )
    ranked_skus = counts.withColumn("sku_rank", row_number().over(rank_window))
    return (
        ranked_skus.filter(col("sku_rank") <= n)
        .join(totals, list(SEGMENT_KEYS))
        .withColumn("line_share", col("n_lines") / col("all_lines"))
        .select(*SEGMENT_KEYS, "stock_code", "sku_rank", "n_lines", "line_share")
    )
