"""Incrementally ingest CSV exports into the clean lines table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.plans.exports import (
    CLEAN_LINES,
    clean_export_lines,
    log_refusals,
    rejects,
)
from ledgerlens.session import run_concurrently, create_local_df
from ledgerlens.sources.deliveries import Export, list_exports
from ledgerlens.sources.exports import parse_exports
from ledgerlens.sources.outputs import OutputFolder
from ledgerlens.sources.versions import VersionedTable
from ledgerlens.streaming.feeds import Feed

PROCESSED_EXPORTS = "taken_exports"


def ingested_table(outputs: OutputFolder, name: str = CLEAN_LINES) -> VersionedTable:
    """Return an ingestion table by name, e.g. clean lines (default), rejected files or records."""
    return VersionedTable(outputs.subfolder(f"live_{name}"))


def maintain_clean_lines(feed: Feed, outputs: OutputFolder) -> StreamingQuery:
    """Ingest each new export exactly once. Rejected exports are reported without failing the query.

    The file stream only acts as a trigger. Each batch lists the folder for unprocessed exports, so
    multipart exports are read in full, and hidden files, which the stream ignores, are reported
    with the next batch.
    """
    spark = outputs.spark
    processed = ingested_table(outputs, PROCESSED_EXPORTS)
    tables: dict[str, VersionedTable] = {}

    def claim_exports(batch_id: int) -> list[Export]:
        """Select and record the batch's exports up front, so a retry processes the same ones."""
        available = {export.name: export for export in list_exports(spark, feed.folder)}
        pending = create_local_df(spark, zip(available), "file_name string").coalesce(1)
        if processed.latest_version(before=batch_id) is not None:
            pending = pending.join(
                processed.read(before=batch_id), "file_name", "left_anti"
            )
        if feed.max_files_per_batch:
            names = sorted(name for (name,) in pending.collect())
            deferred = set(
                [name for name in names if available[name].files][
                    feed.max_files_per_batch :
                ]
            )
            pending = create_local_df(
                spark, zip(set(names) - deferred), "file_name string"
            )
        return [
            available[name] for (name,) in processed.add(batch_id, pending).collect()
        ]

    def ingest_batch(_batch_df: DataFrame, batch_id: int) -> None:
        with parse_exports(spark, claim_exports(batch_id)) as exports:
            log_refusals(exports)
            results = rejects(exports) | {CLEAN_LINES: clean_export_lines(exports)}
            writes = [
                partial(
                    tables.setdefault(name, ingested_table(outputs, name)).add,
                    batch_id,
                    df,
                )
                for name, df in results.items()
            ]
            run_concurrently(spark, writes)

    file_stream = feed.reader(spark).text(feed.folder)
    return feed.start(
        file_stream, "append", ingested_table(outputs).folder, ingest_batch
    )
