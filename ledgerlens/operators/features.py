"""Recency, frequency, spend and basket size per customer.

Lines are aggregated by invoice and then by customer. Both steps use partial aggregation before
the shuffle, so the work for a heavily skewed customer is spread across tasks, and counting
invoices needs no ``DISTINCT``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    least,
    lit,
    percentile_approx,
    split,
    to_date,
    trunc,
    when,
)

from ledgerlens.functions.arrays import nested_literal, double_array_literal
from ledgerlens.functions.numbers import days_between, sum_money
from ledgerlens.operators.cleaning import drop_null_keys, filter_sales
from ledgerlens.operators.ordering import percentile_ranks
from ledgerlens.scratch import Materialized, broadcast_if_small, materialize

MEASURES = ("tx_count", "spend_sum", "item_qty_sum", "recency_days", "basket_size_mean")
FEATURES = (*MEASURES, "rfm_score")
TOTALS = ("tx_count", "spend_sum", "item_qty_sum", "last_date")

# The weights of recency, frequency and spend in the RFM score.
RFM_WEIGHTS = (0.34, 0.33, 0.33)

# Ranking by last purchase date ascending is equivalent to ranking by recency descending.
_RANK_SOURCE_COLUMNS = {
    "r_rank": "last_date",
    "f_rank": "tx_count",
    "m_rank": "exact_spend",
}

_GRID_BITS = 9
_GRID_POINTS = 2**_GRID_BITS - 1


def invoice_basket_sizes(lines: DataFrame) -> DataFrame:
    """Count lines with a non-null SKU per invoice and customer, as ``items_per_invoice``."""
    return lines.groupBy("invoice_no", "customer_id").agg(
        count("stock_code").alias("items_per_invoice")
    )


def aggregate_by_invoice(lines: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Aggregate cleaned lines by customer, invoice and any ``extra_keys``."""
    return lines.groupBy(
        col("customer_id").alias("customerid"), "invoice_no", *extra_keys
    ).agg(*_line_aggregates(), F.max("invoice_ts").alias("last_date"))


def _line_aggregates() -> list[Column]:
    return [
        count("*").alias("n_lines"),
        count("stock_code").alias("n_items"),
        sum_money(col("line_total")).alias("exact_spend"),
        F.sum("quantity").alias("item_qty_sum"),
    ]


def roll_up(aggregates: DataFrame, keys: Sequence[str], tx_count: Column) -> DataFrame:
    """Merge partial aggregates by ``keys``, counting invoices with the ``tx_count`` expression."""
    return aggregates.groupBy(*keys).agg(
        tx_count.alias("tx_count"),
        F.sum("n_items").alias("n_items"),
        F.sum("exact_spend").alias("exact_spend"),
        F.sum("exact_spend").cast("double").alias("spend_sum"),
        F.sum("item_qty_sum").alias("item_qty_sum"),
        F.max("last_date").alias("last_date"),
    )


def aggregate_by_customer(lines: DataFrame) -> DataFrame:
    """Compute the per-customer aggregates that do not depend on other customers."""
    return roll_up(aggregate_by_invoice(lines), ["customerid"], count("*"))


def customer_totals(lines: DataFrame) -> DataFrame:
    """Return each customer's lifetime invoice count, spend, units and last purchase time."""
    return aggregate_by_customer(lines).select("customerid", *TOTALS)


def customer_measures(lines: DataFrame) -> DataFrame:
    """Compute the features without the RFM score, for reports that do not need ranking."""
    return _materialize_measures(aggregate_by_customer(lines)).frame.select(
        "customerid", *MEASURES
    )


def customer_features(lines: DataFrame, favor_recent: bool = False) -> DataFrame:
    """Compute the six customer features. Recency is relative to the latest sale in ``lines``."""
    return features_from_aggregates(aggregate_by_customer(lines), favor_recent)


def features_from_orders(
    items: DataFrame, headers: DataFrame, favor_recent: bool = False
) -> DataFrame:
    """Compute ``customer_features`` from uncleaned order items and one header per ``order_key``.

    Items are cleaned and aggregated by order before the join with the headers. This reduces the
    join input, even for a very large order, and lets the join reuse the aggregation's shuffle.
    """
    orders = filter_sales(items).groupBy("order_key").agg(*_line_aggregates())
    invoices = orders.join(drop_null_keys(headers), "order_key").withColumnsRenamed(
        {"customer_id": "customerid", "invoice_ts": "last_date"}
    )
    return features_from_aggregates(
        roll_up(invoices, ["customerid"], count("*")), favor_recent
    )


def features_from_aggregates(
    aggregates: DataFrame, favor_recent: bool = False
) -> DataFrame:
    """Compute ``customer_features`` from precomputed ``aggregate_by_customer`` output."""
    ranked = percentile_ranks(
        _materialize_measures(aggregates), _RANK_SOURCE_COLUMNS, "customerid"
    )
    return ranked.select(
        "customerid", *MEASURES, rfm_score(favor_recent).alias("rfm_score")
    )


def rfm_ranks(lines: DataFrame) -> DataFrame:
    """Return the three RFM percentile ranks per customer and a score favoring recent buyers."""
    ranked = percentile_ranks(
        materialize(aggregate_by_customer(lines)), _RANK_SOURCE_COLUMNS, "customerid"
    )
    return ranked.select(
        "customerid", *_RANK_SOURCE_COLUMNS, rfm_score(True).alias("recent_score")
    )


def rfm_score(favor_recent: bool = False) -> Column:
    """Return the weighted sum of ``r_rank``, ``f_rank`` and ``m_rank``.

    By default the recency rank is inverted, so customers who have been inactive longer score higher.
    """
    recency = col("r_rank") if favor_recent else 1 - col("r_rank")
    r_weight, f_weight, m_weight = RFM_WEIGHTS
    return r_weight * recency + f_weight * col("f_rank") + m_weight * col("m_rank")


def _materialize_measures(aggregates: DataFrame) -> Materialized:
    # Pass the latest timestamp through the driver as a string to avoid time zone conversion.
    materialized = materialize(aggregates, latest=F.max("last_date").cast("string"))
    latest_ts = lit(materialized.stats["latest"]).cast("timestamp_ntz")
    return materialized._replace(frame=_with_measures(materialized.frame, latest_ts))


def _with_measures(aggregates: DataFrame, latest_ts: Column) -> DataFrame:
    return aggregates.withColumns(
        {
            "recency_days": days_between(col("last_date"), latest_ts),
            "basket_size_mean": col("n_items") / col("tx_count"),
        }
    )


def quarterly_features(lines: DataFrame, favor_recent: bool = False) -> DataFrame:
    """Compute feature snapshots as of the end of each quarter with sales, in a single scan."""
    quarter = col("quarter")
    invoice_window = Window.partitionBy("customerid", "invoice_no")
    partials = aggregate_by_invoice(
        lines, trunc(to_date("invoice_ts"), "quarter").alias("quarter")
    )
    flagged = partials.withColumn(
        "opens_invoice", quarter == F.min(quarter).over(invoice_window)
    )
    by_quarter = materialize(
        roll_up(flagged, ["customerid", "quarter"], count_if("opens_invoice")),
        quarters=concat_ws(",", collect_set(quarter).cast("array<string>")),
    )

    quarters = split(lit(by_quarter.stats["quarters"] or None), ",").cast("array<date>")
    exploded = by_quarter.frame.withColumn(
        "quarter_start", explode(F.filter(quarters, lambda q: q >= quarter))
    )
    cumulative = materialize(
        roll_up(exploded, ["quarter_start", "customerid"], F.sum("tx_count"))
    )
    latest_sales = cumulative.frame.groupBy("quarter_start").agg(
        F.max("last_date").alias("latest")
    )

    ranked = percentile_ranks(
        cumulative, _RANK_SOURCE_COLUMNS, "customerid", by=["quarter_start"]
    )
    with_latest = ranked.join(
        broadcast_if_small(materialize(latest_sales)), "quarter_start"
    )
    return _with_measures(with_latest, col("latest")).select(
        "quarter_start",
        "customerid",
        *MEASURES,
        rfm_score(favor_recent).alias("rfm_score")
    )


def approximate_rfm_scores(lines: DataFrame, favor_recent: bool = False) -> DataFrame:
    """Approximate the RFM ranks and score to within 0.002, without sorting the customers.

    A sketch provides a grid of evenly spaced quantiles per measure. Ranks are estimated from the
    number of grid points below and equal to each value, which handles large groups of ties.
    """
    rank_inputs = {
        "r_rank": -col("recency_days"),
        "f_rank": col("tx_count").cast("double"),
        "m_rank": col("spend_sum"),
    }
    measures = customer_measures(lines).drop("item_qty_sum", "basket_size_mean")
    probabilities = double_array_literal(
        [(i + 0.5) / _GRID_POINTS for i in range(_GRID_POINTS)]
    )
    sketches = [
        percentile_approx(value, probabilities) for value in rank_inputs.values()
    ]
    n_customers, *grids = measures.agg(count("*"), *sketches).first()
    ranks = {
        name: _grid_rank(
            value, double_array_literal(grid or [0.0]), max(n_customers, 1)
        )
        for (name, value), grid in zip(rank_inputs.items(), grids)
    }
    return measures.withColumns(ranks).withColumn("rfm_score", rfm_score(favor_recent))


def _grid_rank(value: Column, grid: Column, n_values: int) -> Column:
    """Estimate the percentile rank of ``value`` with two binary searches of the sorted ``grid``."""
    strides = nested_literal(
        [2**bit for bit in reversed(range(_GRID_BITS))], "array<int>"
    )

    def count_while(predicate) -> Column:
        def advance(acc: Column, stride: Column) -> Column:
            return when(
                predicate(element_at(grid, acc + stride)), acc + stride
            ).otherwise(acc)

        return aggregate(strides, lit(0), advance)

    n_below = count_while(lambda point: point < value)
    n_at_or_below = count_while(lambda point: point <= value)
    return least(
        (n_below + n_at_or_below) / (2 * _GRID_POINTS) + 0.5 / n_values, lit(1.0)
    )
