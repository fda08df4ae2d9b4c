"""Queries for purchase sequences and the training samples derived from them."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import sampling, sequences
from ledgerlens.operators.sequences import WINDOW_KEY
from ledgerlens.queries.cleaning import (
    CLEAN_TRANSACTIONS_SQL,
    clean_transactions,
    strip_whitespace_sql,
)

SAMPLE_SIZE = 20_000


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's SKUs, numbered in purchase order."""
    return sequences.purchase_sequences(clean_transactions(spark, data_dir))


PURCHASE_SEQUENCES_SQL = f"""
SELECT customer_id AS customerid,
    row_number() OVER (PARTITION BY customer_id ORDER BY invoice_ts, line_seq) AS pos,
    coalesce({strip_whitespace_sql("stock_code")}, 'nan') AS sku
FROM ({CLEAN_TRANSACTIONS_SQL})
"""


def sku_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign token IDs to frequent SKUs in descending order of frequency."""
    return sequences.sku_vocabulary(clean_transactions(spark, data_dir)).frame


SKU_VOCABULARY_SQL = f"""
SELECT sku,
    (row_number() OVER (ORDER BY count(*) DESC, min([customerid, pos])) + 1)::INT AS token_id,
    count(*) AS n_lines
FROM ({PURCHASE_SEQUENCES_SQL})
GROUP BY sku
HAVING n_lines >= 5
QUALIFY token_id <= 2001
"""


def encoded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode purchase sequences as token IDs, mapping rare SKUs to one out-of-vocabulary ID."""
    lines_df = clean_transactions(spark, data_dir)
    return sequences.encoded_sequences(lines_df, sequences.sku_vocabulary(lines_df))


ENCODED_SEQUENCES_SQL = f"""
SELECT customerid, pos, coalesce(token_id, 1) AS token_id
FROM ({PURCHASE_SEQUENCES_SQL}) LEFT JOIN ({SKU_VOCABULARY_SQL}) USING (sku)
"""

_PADDED = "list_concat(list_resize([0], 50, 0), tokens)[-50:] AS context"


def next_token_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next-SKU training samples, pairing each target with up to 50 preceding purchases."""
    with sequences.spool_purchases(clean_transactions(spark, data_dir)) as lines_df:
        return sequences.training_windows(
            lines_df, sequences.sku_vocabulary(lines_df)
        ).expand()


NEXT_TOKEN_WINDOWS_SQL = f"""
SELECT customerid, pos, {_PADDED}, token_id AS target
FROM (
    SELECT *, list(token_id) OVER (
        PARTITION BY customerid ORDER BY pos ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS tokens
    FROM ({ENCODED_SEQUENCES_SQL}))
WHERE pos >= 3
"""


def last_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest 50 purchases as token IDs."""
    lines_df = clean_transactions(spark, data_dir)
    return sequences.last_windows(lines_df, sequences.sku_vocabulary(lines_df))


LAST_WINDOWS_SQL = f"""
SELECT customerid, len(tokens) AS n_tokens, {_PADDED}
FROM (
    SELECT customerid, list(token_id ORDER BY pos) AS tokens
    FROM ({ENCODED_SEQUENCES_SQL}) GROUP BY customerid)
"""


def cap_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample at most 20,000 training windows to limit training cost."""
    return sampling.sample_at_most(
        next_token_windows(spark, data_dir), WINDOW_KEY, SAMPLE_SIZE
    )


def shuffled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign exactly 80% of the windows to training and the rest to validation."""
    return sampling.train_validation_split(
        next_token_windows(spark, data_dir), WINDOW_KEY
    ).drop("context")
