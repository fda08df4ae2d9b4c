"""Incrementally update per-customer tables from a stream of invoice lines.

Each micro-batch reads and writes only the affected customers. Late data is never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, sort_array, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.arrays import take_last
from ledgerlens.operators.cleaning import clean_lines
from ledgerlens.operators.features import TOTALS, aggregate_by_invoice, roll_up
from ledgerlens.operators.sequences import get_latest_purchases
from ledgerlens.scratch import materialize
from ledgerlens.session import run_concurrently
from ledgerlens.sources.outputs import OutputFolder
from ledgerlens.sources.versions import VersionedTable
from ledgerlens.streaming.feeds import Feed
from ledgerlens.streaming.touched import BatchKeyRanges

_INVOICE_KEYS = ["invoice_no", "customerid"]


def _customer_table(outputs: OutputFolder, name: str) -> VersionedTable:
    return VersionedTable(
        outputs.subfolder(name), key="customerid", sorted_by="customerid"
    )


def _read_sales_stream(
    feed: Feed, outputs: OutputFolder, *extra_columns: str
) -> DataFrame:
    """Stream only the required columns, since Spark does not prune them across ``foreachBatch``."""
    lines = clean_lines(feed.table(outputs.spark, "invoice_lines"))
    return lines.select("customer_id", "invoice_ts", "stock_code", *extra_columns)


def totals_table(outputs: OutputFolder) -> VersionedTable:
    return _customer_table(outputs, "live_customer_totals")


def invoices_table(outputs: OutputFolder) -> VersionedTable:
    return VersionedTable(outputs.subfolder("live_invoices"), sorted_by="invoice_no")


def maintain_customer_totals(feed: Feed, outputs: OutputFolder) -> StreamingQuery:
    """Maintain each customer's invoice count, spend, units and latest purchase time.

    An exact distinct count requires tracking every invoice. Invoices are deduplicated and stored
    sorted by number, so a batch of recent invoices only scans a narrow key range.
    """
    totals = totals_table(outputs)
    invoices = invoices_table(outputs)

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        batch_sums = materialize(aggregate_by_invoice(lines)).frame
        new_invoices = batch_sums.select(*_INVOICE_KEYS)
        partial_sums = batch_sums
        if totals.latest_version(before=batch_id) is not None:
            invoice_ranges, customer_ranges = run_concurrently(
                spark, [partial(BatchKeyRanges, batch_sums, c) for c in _INVOICE_KEYS]
            )
            existing_invoices = invoice_ranges.rows_of(invoices.read(before=batch_id))
            new_invoices = new_invoices.join(
                existing_invoices, _INVOICE_KEYS, "left_anti"
            )
            existing_totals = customer_ranges.rows_of(totals.read(before=batch_id))
            partial_sums = batch_sums.unionByName(
                existing_totals, allowMissingColumns=True
            )
        invoice_counts = invoices.add(batch_id, new_invoices).withColumn(
            "tx_count", lit(1)
        )
        partial_sums = partial_sums.unionByName(
            invoice_counts, allowMissingColumns=True
        )
        totals.add(batch_id, roll_up(partial_sums, ["customerid"], F.sum("tx_count")))

    sales = _read_sales_stream(feed, outputs, "invoice_no", "quantity", "line_total")
    return feed.start(sales, "append", totals.folder, upsert_batch)


def read_live_totals(outputs: OutputFolder) -> DataFrame:
    """Return the current totals for each customer."""
    return totals_table(outputs).read().select("customerid", *TOTALS)


def recent_purchases_table(outputs: OutputFolder) -> VersionedTable:
    return _customer_table(outputs, "live_recent_purchases")


def maintain_recent_skus(
    feed: Feed, outputs: OutputFolder, length: int = 50
) -> StreamingQuery:
    """Maintain each customer's latest purchases, keeping timestamps to order late data."""
    table = recent_purchases_table(outputs)

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        updates = materialize(get_latest_purchases(lines, length)).frame
        if table.latest_version(before=batch_id) is not None:
            existing = BatchKeyRanges(updates, "customerid").rows_of(
                table.read(before=batch_id)
            )
            existing = existing.selectExpr(
                "customerid", "n_lines AS n_earlier", "latest AS earlier"
            )
            merged_purchases = sort_array(
                coalesce(concat("earlier", "latest"), "latest")
            )
            updates = updates.join(existing, "customerid", "left").select(
                "customerid",
                (col("n_lines") + zeroifnull("n_earlier")).alias("n_lines"),
                take_last(merged_purchases, length).alias("latest"),
            )
        table.add(batch_id, updates)

    return feed.start(
        _read_sales_stream(feed, outputs, "line_seq"),
        "append",
        table.folder,
        upsert_batch,
    )


def read_recent_skus(outputs: OutputFolder) -> DataFrame:
    """Return each customer's total ``n_lines`` and their ``recent_skus``, oldest first."""
    purchases = recent_purchases_table(outputs).read()
    return purchases.select(
        "customerid", "n_lines", col("latest.sku").alias("recent_skus")
    )
