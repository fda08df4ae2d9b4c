"""Queries for sales trends, top products, and sales and spend distributions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import distributions, quantiles, sales
from ledgerlens.operators.features import FEATURES
from ledgerlens.plans import context
from ledgerlens.queries.cleaning import CLEAN_TRANSACTIONS_SQL, clean_transactions
from ledgerlens.queries.customers import (
    CUSTOMER_FEATURES_SQL,
    CUSTOMER_TOTALS_SQL,
    customer_features,
    customer_measures,
    customer_totals,
)
from ledgerlens.session import run_concurrently
from ledgerlens.sources.outputs import OutputFolder


def histogram_sql(values: str, bins: int, count_name: str) -> str:
    """Build SQL for a histogram of ``value`` per ``feature``."""
    return f"""
    WITH vals AS ({values}),
    ranges AS (
        SELECT feature, CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS margin,
            min(value) - margin AS lo, max(value) + margin AS hi
        FROM vals GROUP BY feature),
    bins AS (
        SELECT feature, bin_no, lo + bin_no * ((hi - lo) / {bins}) AS bin_low,
            CASE WHEN bin_no = {bins - 1} THEN hi ELSE lo + (bin_no + 1) * ((hi - lo) / {bins}) END
                AS bin_high
        FROM (SELECT *, unnest(range({bins}))::INT AS bin_no FROM ranges))
    SELECT feature, bin_no, bin_low, bin_high,
        count(*) FILTER (value >= bin_low AND (value < bin_high OR bin_no = {bins - 1}))
            AS {count_name}
    FROM bins JOIN vals USING (feature)
    GROUP BY ALL"""


def hexbin_sql(
    points_sql: str, x: str, y: str, across: int, up: int, count_name: str
) -> str:
    """Build SQL that counts the rows of ``points_sql`` in each hexagonal bin."""

    def axis_bounds_sql(column: str, axis: str) -> str:
        low = f"min({column}) OVER ()"
        high = f"max({column}) OVER ()"
        margin = f"CASE WHEN {low} < {high} THEN 0 WHEN {low} = 0 THEN 0.1 ELSE abs({low}) / 10 END"
        return f"{low} - {margin} AS {axis}_min, {high} + {margin} AS {axis}_max"

    return f"""
    WITH scaled AS (
        SELECT x_min - 1e-9 * (x_max - x_min) AS x0, y_min AS y0,
            x_max + 1e-9 * (x_max - x_min) - x0 AS width, y_max - y_min AS height,
            width / {across} AS dx, height / {up} AS dy,
            ({x} - x0) / width * {across} AS u, ({y} - y0) / height * {up} AS v
        FROM (SELECT *, {axis_bounds_sql(x, "x")}, {axis_bounds_sql(y, "y")} FROM ({points_sql}))),
    cells AS (
        SELECT *, (u - round_even(u, 0)) ** 2 + 3 * (v - round_even(v, 0)) ** 2
                < (u - floor(u) - 0.5) ** 2 + 3 * (v - floor(v) - 0.5) ** 2 AS on_grid,
            CASE WHEN on_grid THEN 2 * round_even(u, 0) ELSE 2 * floor(u) + 1 END::INT AS hex_x,
            CASE WHEN on_grid THEN 2 * round_even(v, 0) ELSE 2 * floor(v) + 1 END::INT AS hex_y
        FROM scaled)
    SELECT hex_x, hex_y, x0 + hex_x / 2 * dx AS centre_{x}, y0 + hex_y / 2 * dy AS centre_{y},
        count(*) AS {count_name}
    FROM cells GROUP BY ALL"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, customer count and date range of the cleaned transactions."""
    return sales.dataset_summary(clean_transactions(spark, data_dir))


DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
    min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM ({CLEAN_TRANSACTIONS_SQL})
"""


def approx_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items and estimate distinct customers and invoices, per month and overall."""
    return sales.approximate_monthly_summary(clean_transactions(spark, data_dir))


def daily_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items per day to show seasonality, filling missing dates with zero."""
    return sales.daily_line_counts(clean_transactions(spark, data_dir))


DAILY_LINE_COUNTS_SQL = f"""
WITH days AS (SELECT invoice_ts::DATE AS sale_day, line_seq FROM ({CLEAN_TRANSACTIONS_SQL}))
SELECT sale_day, count(line_seq) AS n_lines
FROM (
    SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day
    FROM days)
LEFT JOIN days USING (sale_day)
GROUP BY sale_day
"""


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 SKUs by line item count."""
    return sales.top_skus(clean_transactions(spark, data_dir))


TOP_SKUS_SQL = f"""
SELECT row_number() OVER (ORDER BY n_lines DESC, stock_code)::INT AS sku_rank, *
FROM (
    SELECT coalesce(stock_code, 'nan') AS stock_code, count(*) AS n_lines
    FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY 1)
QUALIFY sku_rank <= 15
"""


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact upper quantiles of customer features and line item prices and quantities."""
    lines_df = clean_transactions(spark, data_dir)
    customer_quantiles_df, line_quantiles_df = run_concurrently(
        spark,
        [
            lambda: quantiles.exact_cutoffs(
                customer_features(spark, data_dir), FEATURES
            ),
            lambda: quantiles.exact_cutoffs(lines_df, ["price", "quantity"]),
        ],
    )
    return customer_quantiles_df.union(line_quantiles_df)


EXACT_QUANTILES_SQL = f"""
WITH vals AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE customerid)::DOUBLE FROM ({CUSTOMER_FEATURES_SQL})
        UNION ALL BY NAME
        SELECT price, quantity::DOUBLE AS quantity FROM ({CLEAN_TRANSACTIONS_SQL}))
    ON COLUMNS(*) INTO NAME measure VALUE amount)
SELECT measure, unnest([75, 95, 97, 99]) AS "percent", count(*) AS n_values,
    unnest(quantile_cont(amount, [0.75, 0.95, 0.97, 0.99])) AS cutoff
FROM vals GROUP BY measure
"""


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper quantiles of line item price, quantity and total with one-pass sketches."""
    lines_df = clean_transactions(spark, data_dir)
    return quantiles.approximate_cutoffs(lines_df, ["price", "quantity", "line_total"])


def clipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip line item prices and quantities at their 99th percentiles."""
    clipped_df = quantiles.clip_at_quantile(
        clean_transactions(spark, data_dir), ["price", "quantity"]
    )
    return clipped_df.select("line_seq", "price_clipped", "quantity_clipped")


CLIPPED_LINES_SQL = f"""
WITH lines AS ({CLEAN_TRANSACTIONS_SQL})
SELECT line_seq, least(price, (SELECT quantile_cont(price, 0.99) FROM lines)) AS price_clipped,
    least(quantity, (SELECT quantile_cont(quantity::DOUBLE, 0.99) FROM lines)) AS quantity_clipped
FROM lines
"""


def clipped_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of customer spend, units and basket size, clipped at the 99th percentile."""
    return distributions.clipped_histograms(customer_measures(spark, data_dir))


CLIPPED_HISTOGRAMS_SQL = histogram_sql(
    f"""
    SELECT feature, least(amount, quantile_cont(amount, 0.99) OVER (PARTITION BY feature)) AS value
    FROM (
        UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM ({CUSTOMER_FEATURES_SQL}))
        ON spend_sum, item_qty_sum, basket_size_mean INTO NAME feature VALUE amount)""",
    bins=40,
    count_name="n_customers",
)


def price_quantity_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items in hexagonal bins of unit price and quantity."""
    return distributions.price_quantity_hexbin(clean_transactions(spark, data_dir))


PRICE_QUANTITY_HEXBIN_SQL = hexbin_sql(
    f"SELECT price_clipped AS price, quantity_clipped AS quantity FROM ({CLIPPED_LINES_SQL})",
    "price",
    "quantity",
    across=60,
    up=34,
    count_name="n_lines",
)


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative shares of spend and customers, in descending order of spend."""
    return distributions.pareto_curve(customer_totals(spark, data_dir))


PARETO_CURVE_SQL = f"""
SELECT customerid, row_number() OVER ranking AS spend_rank, spend_sum,
    spend_rank / count(*) OVER () AS customer_share,
    sum(spend_sum) OVER ranking / nullif(sum(spend_sum) OVER (), 0) AS spend_share
FROM ({CUSTOMER_TOTALS_SQL})
WINDOW ranking AS (ORDER BY spend_sum DESC, customerid)
"""


def pareto_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total spend from the top 20% of customers."""
    return distributions.pareto_point(customer_totals(spark, data_dir))


PARETO_POINT_SQL = f"""
SELECT count(*) OVER () AS n_customers, spend_rank AS n_top,
    sum(spend_sum) OVER (ORDER BY spend_rank) AS top_spend, spend_share
FROM ({PARETO_CURVE_SQL})
QUALIFY n_top = n_customers // 5 + 1
"""


def context_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five descriptive sales tables and return their key metrics."""
    return context.context_report(
        clean_transactions(spark, data_dir),
        customer_measures(spark, data_dir),
        OutputFolder.of_job(spark, "context_report"),
    )


CONTEXT_REPORT_SQL = f"""
SELECT 'daily_line_counts' AS report, sale_day::VARCHAR AS item, n_lines::DOUBLE AS amount
FROM ({DAILY_LINE_COUNTS_SQL})
UNION ALL SELECT 'top_skus', stock_code, n_lines FROM ({TOP_SKUS_SQL})
UNION ALL SELECT 'clipped_histograms', feature || ':' || bin_no, n_customers
FROM ({CLIPPED_HISTOGRAMS_SQL})
UNION ALL SELECT 'price_quantity_hexbin', hex_x || ':' || hex_y, n_lines
FROM ({PRICE_QUANTITY_HEXBIN_SQL})
UNION ALL SELECT 'pareto_curve', spend_rank::VARCHAR, spend_share FROM ({PARETO_CURVE_SQL})
"""
