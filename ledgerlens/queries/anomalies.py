"""Customer anomaly scoring, and reports on the external scores in ``outside_scores``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.models.isolation_forest import with_isolation_scores
from ledgerlens.operators import anomalies
from ledgerlens.operators.cleaning import clean_lines
from ledgerlens.operators.features import (
    aggregate_by_customer,
    features_from_aggregates,
)
from ledgerlens.plans import anomalies as anomaly_jobs
from ledgerlens.plans import saved_models
from ledgerlens.plans.ledger import apply_updates
from ledgerlens.queries.clustering import load_default_centres
from ledgerlens.queries.customers import (
    CUSTOMER_FEATURES_SQL,
    customer_features,
    customer_measures,
    customer_points,
    customer_totals,
)
from ledgerlens.queries.sales import hexbin_sql, histogram_sql
from ledgerlens.queries.segments import SEGMENT_MEMBERS_SQL, customer_groups
from ledgerlens.scratch import materialize
from ledgerlens.sources.outputs import OutputFolder
from ledgerlens.sources.tables import read_table

_USABLE = """
SELECT *, log10(greatest(ae_mse, 2.220446049250313e-16)) AS log_error
FROM outside_scores WHERE isfinite(if_score) AND isfinite(ae_mse)
"""

_RANKED = f"""
SELECT row_number() OVER (ORDER BY if_score DESC, customerid) AS anomaly_rank, *
FROM (
    SELECT * FROM ({_USABLE})
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY if_score DESC, ae_mse DESC) = 1)
JOIN ({CUSTOMER_FEATURES_SQL}) USING (customerid)
"""


def _read_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outside_scores")


def _load_score_evidence(spark: SparkSession, data_dir: str) -> anomalies.ScoreEvidence:
    return anomalies.ScoreEvidence(_read_external_scores(spark, data_dir))


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's isolation forest score; higher is more anomalous."""
    return with_isolation_scores(customer_points(spark, data_dir)).drop("point")


def rank_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank all customers, and export the scores and the top ten anomalies."""
    features = materialize(customer_features(spark, data_dir)).frame
    return anomaly_jobs.rank_anomalies(
        features, OutputFolder.of_job(spark, "rank_anomalies")
    )


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the models on the initial ledger, then score customers on the updated ledger."""
    outputs = OutputFolder.of_job(spark, "score_with_saved_models")
    model_dir = outputs.subfolder("models")
    initial_centroids = load_default_centres(spark, data_dir)
    saved_models.fit_models(
        customer_features(spark, data_dir), initial_centroids, model_dir
    )
    updated_lines = apply_updates(
        read_table(spark, data_dir, "invoice_lines"),
        read_table(spark, data_dir, "line_updates"),
    )
    features = features_from_aggregates(
        aggregate_by_customer(clean_lines(updated_lines))
    )
    return saved_models.score_with_models(features, model_dir, outputs)


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the external scores that are in the top 3% of either or both metrics."""
    return _load_score_evidence(spark, data_dir).flags()


ANOMALY_FLAGS_SQL = f"""
SELECT *, if_score >= quantile_cont(if_score, 0.97) OVER () AS if_flag,
    log_error >= quantile_cont(log_error, 0.97) OVER () AS ae_flag, if_flag AND ae_flag AS agree
FROM ({_USABLE})
"""


def anomaly_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row agreement summary of both external scores, directly from their table."""
    return _load_score_evidence(spark, data_dir).agreement()


ANOMALY_AGREEMENT_SQL = f"""
SELECT count(*) AS n_usable, (SELECT count(*) FROM outside_scores) - count(*) AS n_unusable,
    quantile_cont(if_score, 0.97) AS if_threshold, quantile_cont(log_error, 0.97) AS log_threshold,
    count(*) FILTER (agree) AS n_agree, 100 * n_agree / nullif(count(*), 0) AS pct_agree,
    quantile_cont(log_error, 0.95) AS log_p95, quantile_cont(log_error, 0.99) AS log_p99
FROM ({ANOMALY_FLAGS_SQL})
"""


def anomaly_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hexbin counts of isolation forest score against log reconstruction error."""
    return _load_score_evidence(spark, data_dir).hexbin()


ANOMALY_HEXBIN_SQL = hexbin_sql(_USABLE, "if_score", "log_error", 45, 25, "n_scores")


def _score_histogram_sql(column: str) -> str:
    values_sql = f"SELECT '{column}' AS feature, {column} AS value FROM ({_USABLE})"
    return (
        f"SELECT * EXCLUDE feature FROM ({histogram_sql(values_sql, 60, 'n_scores')})"
    )


def if_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the external isolation forest scores."""
    return _load_score_evidence(spark, data_dir).if_score_histogram()


IF_SCORE_HISTOGRAM_SQL = _score_histogram_sql("if_score")


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the external reconstruction errors, on a log scale."""
    return _load_score_evidence(spark, data_dir).error_histogram()


ERROR_HISTOGRAM_SQL = _score_histogram_sql("log_error")


def error_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error histogram's edges and heights from p95 up, flagging edges from p99 up."""
    return _load_score_evidence(spark, data_dir).error_tail()


ERROR_TAIL_SQL = f"""
WITH bins AS ({ERROR_HISTOGRAM_SQL}), usable AS ({_USABLE})
SELECT *, edge >= (SELECT quantile_cont(log_error, 0.99) FROM usable) AS past_p99
FROM (
    SELECT bin_no AS edge_no, bin_low AS edge,
        (n_scores + lag(n_scores, 1, n_scores) OVER (ORDER BY bin_no)) / 2 AS height
    FROM bins
    UNION ALL SELECT 60, bin_high, n_scores FROM bins WHERE bin_no = 59)
WHERE edge >= (SELECT quantile_cont(log_error, 0.95) FROM usable)
"""


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten most anomalous customers by external score, for review."""
    return anomaly_jobs.export_top_anomalies(
        _read_external_scores(spark, data_dir),
        customer_measures(spark, data_dir),
        OutputFolder.of_job(spark, "top_anomalies"),
    )


TOP_ANOMALIES_SQL = f"""
SELECT anomaly_rank, customerid, if_score, ae_mse, spend_sum, tx_count, basket_size_mean,
    recency_days
FROM ({_RANKED}) WHERE anomaly_rank <= 10
"""


def anomaly_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customers' cumulative share of total spend, by descending external anomaly score."""
    deduplicated_scores = anomalies.standing_scores(
        _read_external_scores(spark, data_dir)
    )
    return anomalies.anomaly_cumulative_spend(
        deduplicated_scores, customer_totals(spark, data_dir)
    )


ANOMALY_CUMULATIVE_SPEND_SQL = f"""
SELECT customerid, anomaly_rank, if_score, spend_sum,
    anomaly_rank / count(*) OVER () AS customer_share,
    sum(spend_sum) OVER (ORDER BY anomaly_rank) / nullif(sum(spend_sum) OVER (), 0) AS spend_share
FROM ({_RANKED})
"""


def anomalies_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and spend of customers flagged by both scores, per segment."""
    return anomalies.anomalies_by_segment(
        anomaly_flags(spark, data_dir),
        customer_totals(spark, data_dir),
        customer_groups(spark, data_dir),
    )


ANOMALIES_BY_SEGMENT_SQL = f"""
SELECT scheme, label, count(*) AS n_customers, count(flagged) AS n_scored,
    count(*) FILTER (flagged) AS n_flagged, n_flagged / nullif(n_scored, 0) AS flagged_share,
    coalesce(sum(spend_sum) FILTER (flagged), 0) AS flagged_spend
FROM ({SEGMENT_MEMBERS_SQL})
LEFT JOIN (
    SELECT customerid, bool_or(agree) AS flagged FROM ({ANOMALY_FLAGS_SQL}) GROUP BY customerid
) USING (customerid)
GROUP BY scheme, label
"""
