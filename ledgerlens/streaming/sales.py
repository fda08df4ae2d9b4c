"""Incrementally update sales counts from a stream of invoice lines.

There is no watermark, so late data always updates its day's count. The state holds one count
per day or SKU, so it does not grow with the number of lines.
"""

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.cleaning import clean_lines
from ledgerlens.operators.sales import (
    TOP_SKUS,
    fill_calendar,
    lines_per_day,
    rank_skus,
    sku_counts,
)
from ledgerlens.sources.outputs import OutputFolder
from ledgerlens.sources.versions import VersionedTable
from ledgerlens.streaming.feeds import Feed


def daily_counts_table(outputs: OutputFolder) -> VersionedTable:
    return VersionedTable(outputs.subfolder("live_daily_line_counts"))


def maintain_daily_counts(feed: Feed, outputs: OutputFolder) -> StreamingQuery:
    """Maintain line counts per calendar day, filling in missing dates."""
    daily_counts = lines_per_day(
        clean_lines(feed.table(outputs.spark, "invoice_lines"))
    )
    return feed.start_aggregation(
        daily_counts, daily_counts_table(outputs), fill_calendar
    )


def top_skus_table(outputs: OutputFolder) -> VersionedTable:
    return VersionedTable(outputs.subfolder("live_top_skus"))


def maintain_top_skus(
    feed: Feed, outputs: OutputFolder, n: int = TOP_SKUS
) -> StreamingQuery:
    """Maintain the ``n`` most frequent SKUs.

    All SKUs are counted, so one that enters the top ``n`` later still has an exact count.
    """
    counts = sku_counts(clean_lines(feed.table(outputs.spark, "invoice_lines")))
    return feed.start_aggregation(
        counts, top_skus_table(outputs), partial(rank_skus, n=n)
    )
