"""Purchase sequences, the SKU vocabulary, and sliding windows for the sequence model.

A customer's lines are ordered by ``invoice_ts`` and then ``line_seq``, which may be of any
sortable type. A full sequence never has to fit in a single row or task.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
)

from ledgerlens.errors import NotEnoughDataError
from ledgerlens.functions.arrays import pad_left
from ledgerlens.functions.text import normalize_text
from ledgerlens.operators.ordering import running_totals
from ledgerlens.operators.sampling import sample_at_most
from ledgerlens.scratch import Materialized, Spool, broadcast_if_small, materialize
from ledgerlens.session import rows_per_task
from ledgerlens.settings import SequenceSettings

PADDING = 0
UNKNOWN = 1
FIRST_TOKEN = 2

WINDOW_KEY = ("customerid", "pos")
RUN_KEY = ("customerid", "first_pos")

# A window needs two purchases before its target.
_FIRST_TARGET = 3
_RUN_LENGTH = 256
_ORDER = ("invoice_ts", "line_seq")


def purchases(lines: DataFrame) -> DataFrame:
    """Select ``customerid``, the two sort columns and the trimmed ``sku`` from clean lines."""
    return lines.select(
        col("customer_id").alias("customerid"),
        *_ORDER,
        normalize_text(col("stock_code")).alias("sku"),
    )


def spool_purchases(lines: DataFrame) -> Spool:
    """Spool the four columns that sequences need, to avoid repeated scans of the ledger."""
    return Spool(lines.select("customer_id", *_ORDER, "stock_code"))


def _find_skewed_customers(lines: DataFrame) -> Materialized:
    """Find the customers with more lines than a single task should sort."""
    line_counts = lines.groupBy(col("customer_id").alias("customerid")).count()
    skewed_customers = line_counts.filter(
        col("count") > rows_per_task(lines.sparkSession)
    )
    return materialize(skewed_customers, n_lines=F.sum("count"))


def _add_positions(
    purchases_df: DataFrame, skewed_customers: Materialized
) -> list[DataFrame]:
    """Add ``pos``, returning separate DataFrames for non-skewed and any skewed customers."""
    pos = (
        row_number()
        .over(Window.partitionBy("customerid").orderBy(*_ORDER))
        .cast("bigint")
    )
    if skewed_customers.n_rows == 0:
        return [purchases_df.withColumn("pos", pos)]
    non_skewed = purchases_df.join(
        broadcast_if_small(skewed_customers), "customerid", "left_anti"
    )
    skewed = purchases_df.join(
        broadcast_if_small(skewed_customers), "customerid", "left_semi"
    )
    skewed_ranked = running_totals(
        skewed, _ORDER, by=["customerid"], n_rows=skewed_customers.stats["n_lines"]
    )
    return [
        non_skewed.withColumn("pos", pos),
        skewed_ranked.withColumnRenamed("position", "pos"),
    ]


def purchase_sequences(lines: DataFrame) -> DataFrame:
    """Return each line's ``sku`` and its 1-based position ``pos`` in the customer's sequence."""
    parts = _add_positions(purchases(lines), _find_skewed_customers(lines))
    return reduce(
        DataFrame.union, [part.select("customerid", "pos", "sku") for part in parts]
    )


def sku_vocabulary(
    lines: DataFrame, settings: SequenceSettings = SequenceSettings()
) -> Materialized:
    """Return ``sku``, ``token_id`` and ``n_lines`` for the frequent SKUs, most frequent first.

    Ties are broken by first occurrence when the sequences are read in customer order. Each SKU's
    count and lowest customer id come from a hash aggregate. Line order is compared only when both
    tie, and only for that customer's lines.
    """
    purchases_df = purchases(lines)
    tie_window = Window.partitionBy("n_lines", "customerid")
    sku_stats = materialize(
        purchases_df.groupBy("sku")
        .agg(count("*").alias("n_lines"), F.min("customerid").alias("customerid"))
        .filter(col("n_lines") >= settings.min_count)
        .withColumn("is_tied", count("*").over(tie_window) > 1),
        n_tied=count_if("is_tied"),
    )
    tied_skus = Materialized(
        sku_stats.frame.filter("is_tied"), sku_stats.stats["n_tied"], {}
    )
    first_seen = (
        purchases_df.filter(lit(tied_skus.n_rows > 0))
        .join(broadcast_if_small(tied_skus), ["sku", "customerid"], "left_semi")
        .groupBy("sku")
        .agg(F.min(struct(*_ORDER)).alias("first_seen"))
    )
    sort_keys = [desc("n_lines"), "customerid", "first_seen"]
    token_id = row_number().over(Window.orderBy(*sort_keys)) + (FIRST_TOKEN - 1)
    return materialize(
        sku_stats.frame.join(first_seen, "sku", "left")
        .orderBy(*sort_keys)
        .limit(settings.max_vocabulary)
        .select("sku", token_id.alias("token_id"), "n_lines")
    )


def _encode_purchases(purchases_df: DataFrame, vocabulary: Materialized) -> DataFrame:
    joined = purchases_df.join(broadcast_if_small(vocabulary), "sku", "left")
    return joined.select(
        "customerid", *_ORDER, coalesce("token_id", lit(UNKNOWN)).alias("token_id")
    )


def encoded_sequences(lines: DataFrame, vocabulary: Materialized) -> DataFrame:
    """Return ``purchase_sequences`` as token ids. Out-of-vocabulary SKUs map to ``UNKNOWN``."""
    parts = _add_positions(
        _encode_purchases(purchases(lines), vocabulary), _find_skewed_customers(lines)
    )
    return reduce(
        DataFrame.union,
        [part.select("customerid", "pos", "token_id") for part in parts],
    )


@dataclass(frozen=True)
class TrainingWindows:
    """Compactly stored sliding windows: a target purchase and the ``length`` purchases before it.

    Adjacent windows overlap in all but one token, so they are shuffled and stored in chunks
    (``runs``). Each chunk holds the context of its first target, followed by up to 256 consecutive
    targets of one customer. Chunks are expanded into windows only at the point of use.
    """

    runs: DataFrame
    n_windows: int
    length: int

    def expand(self, chunks: DataFrame | None = None) -> DataFrame:
        """Explode chunks (all by default) into windows: ``customerid, pos, context, target``."""
        chunks = self.runs if chunks is None else chunks
        return chunks.selectExpr(
            "*", "explode(sequence(0, n_windows - 1)) AS i"
        ).selectExpr(
            "customerid",
            "first_pos + i AS pos",
            f"slice(tokens, i + 1, {self.length}) AS context",
            f"tokens[i + {self.length}] AS target",
        )

    def sample(self, size: int, seed: int) -> "TrainingWindows":
        """Randomly sample up to ``size`` windows, storing each as its own chunk."""
        sampled = materialize(
            sample_at_most(self.expand(), WINDOW_KEY, size, seed).selectExpr(
                "customerid",
                "pos AS first_pos",
                "1 AS n_windows",
                "concat(context, array(target)) AS tokens",
            )
        )
        return TrainingWindows(sampled.frame, sampled.n_rows, self.length)


def training_windows(
    lines: DataFrame, vocabulary: Materialized, length: int = 50
) -> TrainingWindows:
    """Build training samples for the next-SKU model. Raise if no customer has three purchases."""
    parts = _add_positions(
        _encode_purchases(purchases(lines), vocabulary), _find_skewed_customers(lines)
    )
    # Chunk before the union so non-skewed customers reuse the window function's partitioning.
    chunks = reduce(
        DataFrame.union, [_split_into_chunks(part, length) for part in parts]
    )
    materialized = materialize(chunks, n_windows=F.sum("n_windows"))
    if materialized.n_rows == 0:
        raise NotEnoughDataError(
            f"No training windows: no customer has {_FIRST_TARGET} purchases"
        )
    return TrainingWindows(materialized.frame, materialized.stats["n_windows"], length)


def _split_into_chunks(tokens: DataFrame, length: int) -> DataFrame:
    # A token near the end of a chunk is also context for the next chunk.
    chunk_ids_sql = (
        f"sequence((pos - 1) DIV {_RUN_LENGTH}, (pos - 1 + {length}) DIV {_RUN_LENGTH})"
    )
    first_pos = greatest(col("run") * _RUN_LENGTH + 1, lit(_FIRST_TARGET))
    n_windows = (col("last_pos") - first_pos + 1).cast("int")
    return (
        tokens.withColumn("run", explode(expr(chunk_ids_sql)))
        .groupBy("customerid", "run")
        .agg(
            F.max("pos").alias("last_pos"),
            sort_array(collect_list(struct("pos", "token_id"))).alias("items"),
        )
        .filter(n_windows > 0)
        .select(
            "customerid",
            first_pos.alias("first_pos"),
            n_windows.alias("n_windows"),
            pad_left(col("items.token_id"), n_windows + length, PADDING).alias(
                "tokens"
            ),
        )
    )


def get_latest_purchases(
    lines: DataFrame, length: int, vocabulary: Materialized | None = None
) -> DataFrame:
    """Return each customer's ``n_lines`` and last ``length`` purchases (``latest``), oldest first.

    Each purchase is a struct of the sort columns and the ``sku``, or its ``token_id`` if a
    vocabulary is given. Spark applies the rank limit before the shuffle, so each task shuffles at
    most ``length`` lines per customer.
    """
    purchases_df = purchases(lines)
    recency_rank = row_number().over(
        Window.partitionBy("customerid").orderBy(*map(desc, _ORDER))
    )
    recent = purchases_df.withColumn("age", recency_rank).filter(col("age") <= length)
    item_col = "sku"
    if vocabulary is not None:
        recent = _encode_purchases(recent, vocabulary)
        item_col = "token_id"
    latest = sort_array(collect_list(struct(*_ORDER, item_col))).alias("latest")
    line_counts = purchases_df.groupBy("customerid").agg(count("*").alias("n_lines"))
    return line_counts.join(recent.groupBy("customerid").agg(latest), "customerid")


def last_windows(
    lines: DataFrame, vocabulary: Materialized, length: int = 50
) -> DataFrame:
    """Return each customer's total ``n_tokens`` and latest tokens as a left-padded ``context``."""
    return get_latest_purchases(lines, length, vocabulary).select(
        "customerid",
        col("n_lines").alias("n_tokens"),
        pad_left(col("latest.token_id"), length, PADDING).alias("context"),
    )
