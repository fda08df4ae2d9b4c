"""Business reports on the segmentation schemes in ``customer_groups``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import comparisons, segments
from ledgerlens.queries.cleaning import (
    CLEAN_TRANSACTIONS_SQL,
    clean_transactions,
    strip_whitespace_sql,
)
from ledgerlens.queries.customers import (
    CUSTOMER_FEATURES_SQL,
    customer_features,
    customer_measures,
    customer_totals,
)
from ledgerlens.sources.tables import read_table

SEGMENT_MEMBERS_SQL = f"""
SELECT * FROM ({CUSTOMER_FEATURES_SQL}) JOIN customer_groups USING (customerid)
WHERE label IS NOT NULL
"""


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_groups")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's feature means and their z-scores across the scheme's segments."""
    features_df = customer_features(spark, data_dir)
    return segments.cluster_profile(features_df, customer_groups(spark, data_dir))


CLUSTER_PROFILE_SQL = f"""
SELECT scheme, label, feature, n_customers, mean_value,
    (mean_value - avg(mean_value) OVER peers) / nullif(stddev_pop(mean_value) OVER peers, 0)
        AS z_score
FROM (
    UNPIVOT (
        SELECT scheme, label, count(*) AS n_customers,
            avg(COLUMNS(* EXCLUDE (customerid, scheme, label)))
        FROM ({SEGMENT_MEMBERS_SQL}) GROUP BY scheme, label)
    ON COLUMNS(* EXCLUDE (scheme, label, n_customers)) INTO NAME feature VALUE mean_value)
WINDOW peers AS (PARTITION BY scheme, feature)
"""


def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by mean customer spend relative to the overall mean."""
    return segments.segment_lift(
        customer_totals(spark, data_dir), customer_groups(spark, data_dir)
    )


SEGMENT_LIFT_SQL = f"""
SELECT scheme, label, count(*) AS n_customers, avg(spend_sum) AS mean_spend,
    mean_spend / nullif(overall, 0) AS lift,
    'S' || row_number() OVER (PARTITION BY scheme ORDER BY mean_spend DESC, label) AS segment
FROM (SELECT *, avg(spend_sum) OVER (PARTITION BY scheme) AS overall FROM ({SEGMENT_MEMBERS_SQL}))
GROUP BY scheme, label, overall
"""

_WITH_CUTOFF = f"""
SELECT *, quantile_cont(recency_days, 0.75) OVER (PARTITION BY scheme) AS cutoff_days,
    (recency_days >= cutoff_days)::INT AS quiet
FROM ({SEGMENT_MEMBERS_SQL})
"""


def quiet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by their share of inactive customers (top quartile of ``recency_days``)."""
    return segments.compute_inactive_share(
        customer_measures(spark, data_dir), customer_groups(spark, data_dir)
    )


QUIET_SHARE_SQL = f"""
SELECT scheme, label, count(*) AS n_customers, avg(quiet) AS share_quiet, cutoff_days, baseline,
    'S' || row_number() OVER (PARTITION BY scheme ORDER BY share_quiet DESC, label) AS segment
FROM (SELECT *, avg(quiet) OVER (PARTITION BY scheme) AS baseline FROM ({_WITH_CUTOFF}))
GROUP BY scheme, label, cutoff_days, baseline
"""


def quiet_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactive customers for win-back, ranked by lifetime spend within each segment."""
    customers_df = customer_measures(spark, data_dir)
    return segments.get_inactive_customers(
        customers_df, customer_groups(spark, data_dir)
    )


QUIET_CUSTOMERS_SQL = f"""
SELECT scheme, customerid, label, segment, recency_days, spend_sum,
    row_number() OVER (PARTITION BY scheme, label ORDER BY spend_sum DESC, customerid) AS priority
FROM ({_WITH_CUTOFF}) JOIN ({SEGMENT_LIFT_SQL}) USING (scheme, label)
WHERE quiet = 1
"""


def segment_spend_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of customer spend for each segment."""
    return segments.compute_spend_boxplot_stats(
        customer_totals(spark, data_dir), customer_groups(spark, data_dir)
    )


SEGMENT_SPEND_BOXES_SQL = f"""
WITH members AS ({SEGMENT_MEMBERS_SQL}),
boxes AS (
    SELECT scheme, label, count(*) AS n_customers, quantile_cont(spend_sum, 0.25) AS q1,
        quantile_cont(spend_sum, 0.5) AS median, quantile_cont(spend_sum, 0.75) AS q3
    FROM members GROUP BY ALL),
whiskers AS (
    SELECT scheme, label, n_customers, q1, median, q3,
        least(q1, min(spend_sum) FILTER (spend_sum >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
        greatest(q3, max(spend_sum) FILTER (spend_sum <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM boxes JOIN members USING (scheme, label)
    GROUP BY scheme, label, n_customers, q1, median, q3)
SELECT whiskers.*,
    count(*) FILTER (spend_sum NOT BETWEEN whisker_low AND whisker_high) AS n_outliers
FROM whiskers JOIN members USING (scheme, label)
GROUP BY ALL
"""


def segment_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's 15 most frequent SKUs and their share of its line items."""
    lines_df = clean_transactions(spark, data_dir)
    return segments.segment_top_skus(lines_df, customer_groups(spark, data_dir))


SEGMENT_TOP_SKUS_SQL = f"""
SELECT scheme, label, stock_code,
    row_number() OVER (PARTITION BY scheme, label ORDER BY n_lines DESC, stock_code)::INT
        AS sku_rank,
    n_lines, n_lines / sum(n_lines) OVER (PARTITION BY scheme, label) AS line_share
FROM (
    SELECT scheme, label, coalesce(stock_code, 'nan') AS stock_code, count(*) AS n_lines
    FROM ({CLEAN_TRANSACTIONS_SQL}) JOIN customer_groups ON customer_id = customerid
    WHERE label IS NOT NULL
    GROUP BY 1, 2, 3)
QUALIFY sku_rank <= 15
"""


def habit_variety_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's mean repeat purchase rate and distinct SKU count per customer."""
    lines_df = clean_transactions(spark, data_dir)
    return comparisons.habit_variety_report(lines_df, customer_groups(spark, data_dir))


HABIT_VARIETY_REPORT_SQL = f"""
WITH bought AS (
    SELECT customer_id AS customerid, coalesce({strip_whitespace_sql("stock_code")}, 'nan') AS sku,
        invoice_ts > min(invoice_ts) OVER (PARTITION BY customerid, sku) AS is_rebuy
    FROM ({CLEAN_TRANSACTIONS_SQL})),
habits AS (
    SELECT customerid, avg(is_rebuy::INT) AS habit, count(DISTINCT sku) AS variety
    FROM bought GROUP BY customerid),
members AS (
    SELECT *, avg(habit) OVER (PARTITION BY scheme) AS baseline_habit
    FROM habits JOIN customer_groups USING (customerid) WHERE label IS NOT NULL)
SELECT scheme, label, count(*) AS n_customers, avg(habit) AS mean_habit,
    avg(variety) AS mean_variety, baseline_habit
FROM members GROUP BY ALL
"""


def segmentation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment overlap and the adjusted Rand index for each pair of schemes."""
    customers_df = (
        clean_transactions(spark, data_dir)
        .selectExpr("customer_id AS customerid")
        .distinct()
    )
    return comparisons.segmentation_overlap(
        customers_df, customer_groups(spark, data_dir)
    )


SEGMENTATION_OVERLAP_SQL = f"""
WITH members AS ({SEGMENT_MEMBERS_SQL}),
counts AS (
    SELECT a.scheme AS scheme_a, b.scheme AS scheme_b, a.label AS label_a, b.label AS label_b,
        grouping(a.label, b.label) AS level, count(*) AS n, n * (n - 1) / 2 AS n_pairs
    FROM members a JOIN members b ON a.customerid = b.customerid AND a.scheme < b.scheme
    GROUP BY a.scheme, b.scheme, CUBE (a.label, b.label)),
pairs AS (
    SELECT scheme_a, scheme_b, sum(n_pairs) FILTER (level = 0) AS s,
        sum(n_pairs) FILTER (level = 1) AS a, sum(n_pairs) FILTER (level = 2) AS b,
        a * b / nullif(sum(n_pairs) FILTER (level = 3), 0) AS e
    FROM counts GROUP BY scheme_a, scheme_b)
SELECT scheme_a, scheme_b, label_a, label_b, n AS n_customers,
    n / sum(n) OVER (PARTITION BY scheme_a, scheme_b, label_a) AS share_of_a,
    n / sum(n) OVER (PARTITION BY scheme_a, scheme_b, label_b) AS share_of_b,
    coalesce((s - e) / nullif((a + b) / 2 - e, 0), 1) AS adjusted_rand
FROM counts JOIN pairs USING (scheme_a, scheme_b) WHERE level = 0
"""
