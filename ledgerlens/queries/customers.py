"""Customer-level aggregate and feature queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.arrays import vector_to_columns
from ledgerlens.operators import features, sampling
from ledgerlens.operators.scaling import standardize
from ledgerlens.queries.cleaning import (
    CLEAN_TRANSACTIONS_SQL,
    UPSERT_LINE_UPDATES_SQL,
    clean_transactions,
)
from ledgerlens.sources.orders import order_headers, order_items
from ledgerlens.sources.tables import read_table


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket size (number of line items) of each invoice."""
    return features.invoice_basket_sizes(clean_transactions(spark, data_dir))


INVOICE_BASKETS_SQL = f"""
SELECT invoice_no, customer_id, count(stock_code) AS items_per_invoice
FROM ({CLEAN_TRANSACTIONS_SQL})
GROUP BY ALL
"""


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lifetime invoice count, spend, quantity and last purchase time per customer."""
    return features.customer_totals(clean_transactions(spark, data_dir))


_TOTALS = """
    customer_id AS customerid, count(DISTINCT invoice_no) AS tx_count,
    sum(line_total::DECIMAL(38, 4))::DOUBLE AS spend_sum, sum(quantity)::BIGINT AS item_qty_sum,
    max(invoice_ts) AS last_date"""

CUSTOMER_TOTALS_SQL = f"SELECT {_TOTALS} FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY ALL"


def _ranked_sql(lines_sql: str) -> str:
    """Build SQL for customer metrics and RFM ranks within each ``period`` of ``lines_sql``."""

    def pct_rank_sql(column: str, direction: str) -> str:
        return f"""(rank() OVER (PARTITION BY period ORDER BY {column} {direction})
            + (count(*) OVER (PARTITION BY period, {column}) - 1) / 2)
            / count(*) OVER (PARTITION BY period)"""

    return f"""
    SELECT *, {pct_rank_sql("recency_days", "DESC")} AS r_rank, {pct_rank_sql("tx_count", "ASC")} AS f_rank,
        {pct_rank_sql("spend_sum", "ASC")} AS m_rank
    FROM (
        SELECT *, date_diff('microsecond', last_date, max(last_date) OVER (PARTITION BY period))
            / 86400e6 AS recency_days
        FROM (
            SELECT period, {_TOTALS},
                count(stock_code) / count(DISTINCT invoice_no) AS basket_size_mean
            FROM ({lines_sql})
            GROUP BY ALL))"""


_RANKED = _ranked_sql(f"SELECT 'all' AS period, * FROM ({CLEAN_TRANSACTIONS_SQL})")
_FEATURES = """customerid, tx_count, spend_sum, item_qty_sum, recency_days, basket_size_mean,
    0.34 * (1 - r_rank) + 0.33 * f_rank + 0.33 * m_rank AS rfm_score"""


def customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all customer features except the RFM score."""
    return features.customer_measures(clean_transactions(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six customer features used for segmentation and anomaly scoring."""
    return features.customer_features(clean_transactions(spark, data_dir))


CUSTOMER_FEATURES_SQL = f"SELECT {_FEATURES} FROM ({_RANKED})"

UPDATED_CUSTOMER_FEATURES_SQL = f"""
WITH merged AS ({UPSERT_LINE_UPDATES_SQL})
SELECT * FROM (WITH invoice_lines AS (SELECT * FROM merged) {CUSTOMER_FEATURES_SQL})
"""


def rfm_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM percentile ranks and a weighted score that favours recent buyers."""
    return features.rfm_ranks(clean_transactions(spark, data_dir))


RFM_RANKS_SQL = f"""
SELECT customerid, r_rank, f_rank, m_rank,
    0.34 * r_rank + 0.33 * f_rank + 0.33 * m_rank AS recent_score
FROM ({_RANKED})
"""


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate RFM ranks and scores with sketches to avoid sorting a large customer base."""
    return features.approximate_rfm_scores(clean_transactions(spark, data_dir))


def customer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's standardized feature vector in the ``point`` column."""
    return standardize(customer_features(spark, data_dir), features.FEATURES)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six features as z-score columns ``z1`` to ``z6``."""
    columns = vector_to_columns("point", len(features.FEATURES), "z", start=1)
    return customer_points(spark, data_dir).select("customerid", *columns)


_Z_SCORES = ", ".join(
    f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0
        ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS z{i}"""
    for i, name in enumerate(features.FEATURES, start=1)
)

STANDARDIZED_FEATURES_SQL = (
    f"SELECT customerid, {_Z_SCORES} FROM ({CUSTOMER_FEATURES_SQL})"
)

CUSTOMER_POINTS_SQL = f"""
SELECT customerid, [z1, z2, z3, z4, z5, z6] AS point FROM ({STANDARDIZED_FEATURES_SQL})
"""


def quarterly_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time customer features as of the end of each quarter."""
    return features.quarterly_features(clean_transactions(spark, data_dir))


_LINES_TO_QUARTER_END = f"""
WITH lines AS ({CLEAN_TRANSACTIONS_SQL})
SELECT *
FROM (SELECT DISTINCT date_trunc('quarter', invoice_ts)::DATE AS period FROM lines)
JOIN lines ON invoice_ts < period + INTERVAL 3 MONTH
"""

QUARTERLY_FEATURE_BACKFILL_SQL = f"""
SELECT period AS quarter_start, {_FEATURES} FROM ({_ranked_sql(_LINES_TO_QUARTER_END)})
"""


def features_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer features from the normalized order, line item and product tables."""
    items_df = order_items(
        read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "part")
    )
    return features.features_from_orders(
        items_df, order_headers(read_table(spark, data_dir, "orders"))
    )


FEATURES_FROM_ORDERS_SQL = f"""
WITH invoice_lines AS (
    SELECT CASE WHEN l_returnflag = 'R' THEN 'C' ELSE '' END || l_orderkey AS invoice_no,
        l_partkey::VARCHAR AS stock_code, try_cast(trunc(l_quantity) AS BIGINT) AS quantity,
        o_orderdate AS invoice_ts, p_retailprice AS price, o_custkey AS customer_id
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey)
{CUSTOMER_FEATURES_SQL}
"""


def tail_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers for autoencoder training, holding out the last 20% by ID for validation."""
    customers_df = clean_transactions(spark, data_dir).selectExpr(
        "customer_id AS customerid"
    )
    return sampling.split_by_customer_id(customers_df.distinct())


TAIL_SPLIT_SQL = f"""
SELECT customerid, row_number() OVER (ORDER BY customerid) AS row_no,
    CASE WHEN row_no <= 4 * count(*) OVER () // 5 THEN 'train' ELSE 'validation' END AS split
FROM ({CUSTOMER_TOTALS_SQL})
"""
