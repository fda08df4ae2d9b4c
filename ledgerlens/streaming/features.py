"""Incrementally update customer features from a stream of new and corrected invoice lines.

The ledger is aggregated once by customer, invoice and timestamp. Each batch appends partial sums
for its lines, plus retractions (negated sums) for the lines they replace. Totals for the affected
customers are then recomputed from these sums rather than from raw lines. The ledger is sorted by
line and the sums by customer, so a batch scans only the relevant key ranges of each. Recency and
ranks depend on all customers, so they are recomputed from the per-customer aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.cleaning import clean_lines
from ledgerlens.operators.features import (
    features_from_aggregates,
    aggregate_by_invoice,
    roll_up,
)
from ledgerlens.plans.ledger import with_null_batch_no, filter_newer_updates
from ledgerlens.scratch import materialize
from ledgerlens.session import run_concurrently
from ledgerlens.sources.outputs import OutputFolder
from ledgerlens.sources.versions import VersionedTable
from ledgerlens.streaming.feeds import Feed
from ledgerlens.streaming.touched import BatchKeyRanges

_SALE_KEYS = ("invoice_no", "last_date")
_ADDITIVE_COLUMNS = ("n_lines", "n_items", "exact_spend", "item_qty_sum")
_LINE_FIELDS = (
    "line_seq",
    "batch_no",
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
)


class LiveFeatures:
    """Maintains the ``features`` table, its own copy of the ledger and intermediate aggregates."""

    def __init__(self, outputs: OutputFolder, favor_recent: bool = False):
        self._folder = outputs.subfolder("live_features")
        self._favor_recent = favor_recent
        subfolder = self._folder.subfolder
        self._ledger = VersionedTable(
            subfolder("ledger"), key="line_seq", sorted_by="line_seq"
        )
        self._invoices = VersionedTable(
            subfolder("invoice_sums"),
            sorted_by="customerid",
            condense=_merge_invoice_sums,
        )
        self._customers = VersionedTable(subfolder("customer_sums"), key="customerid")
        self.features = VersionedTable(subfolder("customer_features"))

    def initialize(self, lines: DataFrame) -> None:
        """Write the initial ledger and its features. Does nothing if already initialized."""
        if self.features.latest_version() is None:
            _, sums = run_concurrently(
                self._folder.spark,
                [
                    lambda: self._ledger.add(
                        0, with_null_batch_no(lines).select(*_LINE_FIELDS)
                    ),
                    lambda: self._invoices.add(0, _aggregate_by_invoice(lines)),
                ],
            )
            self._publish(0, _aggregate_by_customer(sums))

    def maintain(self, feed: Feed) -> StreamingQuery:
        """Start a streaming query that refreshes the features after each batch of line updates."""
        updates = feed.table(self._folder.spark, "line_updates").select(*_LINE_FIELDS)
        return feed.start(updates, "append", self._folder, self._apply)

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        existing = BatchKeyRanges(updates, "line_seq").rows_of(
            self._ledger.read(before=version)
        )
        existing = materialize(existing).frame
        upserted = self._ledger.add(version, filter_newer_updates(updates, existing))
        replaced = existing.join(upserted, "line_seq", "left_semi")
        retractions = _aggregate_by_invoice(replaced).withColumns(
            {name: -col(name) for name in _ADDITIVE_COLUMNS}
        )
        deltas = self._invoices.add(
            version, _aggregate_by_invoice(upserted).union(retractions)
        )

        sums = BatchKeyRanges(deltas, "customerid").rows_of(
            self._invoices.read(before=version + 1)
        )
        active_keys = {
            name: expr(f"if(n_lines > 0, {name}, NULL)") for name in _SALE_KEYS
        }
        self._publish(
            version,
            _aggregate_by_customer(_merge_invoice_sums(sums).withColumns(active_keys)),
        )

    def _publish(self, version: int, customer_updates: DataFrame) -> None:
        """Upsert customer aggregates and rebuild the features.

        Customers with no remaining lines stay in the aggregates with an invoice count of zero.
        """
        self._customers.add(version, customer_updates)
        active_customers = self._customers.read(before=version + 1).filter(
            "tx_count > 0"
        )
        self.features.replace(
            version, features_from_aggregates(active_customers, self._favor_recent)
        )


def _aggregate_by_invoice(lines: DataFrame) -> DataFrame:
    return aggregate_by_invoice(clean_lines(lines), "invoice_ts").drop("invoice_ts")


def _merge_invoice_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("customerid", *_SALE_KEYS).agg(
        *[F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS]
    )


def _aggregate_by_customer(sums: DataFrame) -> DataFrame:
    return roll_up(sums, ["customerid"], count_distinct("invoice_no"))
