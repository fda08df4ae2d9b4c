"""Compare purchase habits across segments and measure agreement between segmentation schemes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
)

from ledgerlens.operators.segments import SEGMENT_KEYS, attach_labels
from ledgerlens.operators.sequences import purchases
from ledgerlens.session import task_count

_SCHEME_PAIR_COLUMNS = ["scheme_a", "scheme_b"]
_MIN_LINES_PER_TASK = 50_000


def compute_purchase_habits(lines: DataFrame) -> DataFrame:
    """Compute each customer's ``habit`` (share of repeat lines) and ``variety`` (distinct SKUs).

    A line is a repeat purchase unless it has the customer's earliest timestamp for that SKU. The
    first two aggregations have nearly one group per line, so the line count sets their partition
    count. Neither is keyed by customer alone, which avoids skew from large customers.
    """
    n_partitions = task_count(lines.sparkSession, lines.count(), _MIN_LINES_PER_TASK)
    return (
        purchases(lines)
        .repartition(n_partitions, "customerid", "sku", "invoice_ts")
        .groupBy("customerid", "sku", "invoice_ts")
        .agg(count("*").alias("n"))
        .repartition(n_partitions, "customerid", "sku")
        .groupBy("customerid", "sku")
        .agg(F.sum("n").alias("n_lines"), min_by("n", "invoice_ts").alias("n_first"))
        .groupBy("customerid")
        .agg(
            expr("sum(n_lines - n_first) / sum(n_lines)").alias("habit"),
            count("*").alias("variety"),
        )
    )


def habit_variety_report(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Return mean habit and variety per segment, with the scheme's mean habit as a baseline."""
    segments = (
        attach_labels(compute_purchase_habits(lines), labels)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            count("*").alias("n_customers"),
            avg("habit").alias("mean_habit"),
            avg("variety").alias("mean_variety"),
        )
    )
    window = Window.partitionBy("scheme")
    habit_sum = F.sum(col("mean_habit") * col("n_customers")).over(window)
    return segments.withColumn(
        "baseline_habit", habit_sum / F.sum("n_customers").over(window)
    )


def segmentation_overlap(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a contingency table for each pair of schemes over their shared customers.

    Each row has ``n_customers``, their share of each of the two segments, and the adjusted Rand
    index of the two schemes (Hubert and Arabie 1985), which is 1 when its denominator is zero.
    """
    memberships = (
        attach_labels(customers.select("customerid"), labels)
        .groupBy("customerid")
        .agg(collect_list(struct(*SEGMENT_KEYS)).alias("groups"))
    )
    contingency = (
        memberships.select("groups", inline("groups").alias("scheme_a", "label_a"))
        .select("*", inline("groups").alias("scheme_b", "label_b"))
        .filter("scheme_a < scheme_b")
        .groupBy(*_SCHEME_PAIR_COLUMNS, "label_a", "label_b")
        .agg(count("*").alias("n_customers"))
    )

    def count_customers(*label_columns: str) -> Column:
        return F.sum("n_customers").over(
            Window.partitionBy(*_SCHEME_PAIR_COLUMNS, *label_columns)
        )

    def count_pairs(size_column: str) -> Column:
        """Count customer pairs within groups, halving the sum because each pair appears twice."""
        ordered_pairs = col("n_customers") * (col(size_column) - 1.0)
        return F.sum(ordered_pairs).over(Window.partitionBy(*_SCHEME_PAIR_COLUMNS)) / 2

    pairs_ab, pairs_a, pairs_b, total_pairs = map(
        count_pairs, ["n_customers", "n_a", "n_b", "n"]
    )
    expected = pairs_a * try_divide(pairs_b, total_pairs)
    ari = coalesce(
        try_divide(pairs_ab - expected, (pairs_a + pairs_b) / 2 - expected), lit(1.0)
    )
    with_marginals = contingency.repartition(*_SCHEME_PAIR_COLUMNS).withColumns(
        {
            "n_a": count_customers("label_a"),
            "n_b": count_customers("label_b"),
            "n": count_customers(),
        }
    )
    return with_marginals.select(
        *contingency.columns,
        expr("n_customers / n_a AS share_of_a"),
        expr("n_customers / n_b AS share_of_b"),
        ari.alias("adjusted_rand"),
    )
