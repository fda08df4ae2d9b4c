"""Jobs on the typed ledger: auditing rejected lines and upserting updates."""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import col, count_if, desc, lit, row_number

from ledgerlens.operators.cleaning import KEPT, OUTCOMES, with_outcome
from ledgerlens.session import scans_split_into, create_local_df, task_count
from ledgerlens.sources.outputs import OutputFolder
from ledgerlens.sources.versions import VersionedTable

QUARANTINE = "quarantine"
LEDGER = "ledger"

_MIN_BUCKETS = 8


def audit_cleaning(lines: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Quarantine the lines that cleaning removes, counting every outcome in the same scan."""
    observation = Observation()
    counts = [count_if(col("outcome") == name).alias(name) for name in OUTCOMES]
    classified = with_outcome(lines).observe(observation, *counts)
    outputs.write_table(QUARANTINE, classified.filter(col("outcome") != KEPT))
    return create_local_df(
        outputs.spark, observation.get.items(), "outcome string, n_lines bigint"
    )


def with_null_batch_no(lines: DataFrame) -> DataFrame:
    """Add a null ``batch_no`` to the lines, so that any update supersedes them."""
    value_cols = [name for name in lines.columns if name != "line_seq"]
    return lines.select(
        "line_seq", lit(None).cast("int").alias("batch_no"), *value_cols
    )


def ledger_table(outputs: OutputFolder) -> VersionedTable:
    return VersionedTable(outputs.subfolder(LEDGER), key="line_seq")


def store_ledger(lines: DataFrame, outputs: OutputFolder) -> VersionedTable:
    """Write ``lines`` as the initial ledger, unless one already exists.

    A large ledger is bucketed once here to avoid a shuffle on every merge. Each task sorts a whole
    bucket, both here and in every merge, so buckets are sized to the per-task row limit.
    """
    ledger = ledger_table(outputs)
    if ledger.latest_version() is not None:
        return ledger
    n_tasks = task_count(outputs.spark, lines.count())
    if n_tasks >= _MIN_BUCKETS:
        ledger.use_buckets(n_tasks)
    with scans_split_into(outputs.spark, n_tasks):
        ledger.replace(0, with_null_batch_no(lines))
    return ledger


def filter_newer_updates(updates: DataFrame, current_lines: DataFrame) -> DataFrame:
    """Return each line's latest update if it is new or supersedes the row in ``current_lines``."""
    # Any update supersedes a line from the initial load, so the scan can skip those lines.
    updated_lines = current_lines.filter("batch_no IS NOT NULL")
    applied_batches = updated_lines.selectExpr("line_seq", "batch_no AS applied_no")
    dedup_window = Window.partitionBy("line_seq").orderBy(desc("batch_no"))
    newer_updates = (
        updates.withColumn("age", row_number().over(dedup_window))
        .filter("age = 1")
        .join(applied_batches, "line_seq", "left")
        .filter("applied_no IS NULL OR batch_no > applied_no")
    )
    return newer_updates.select(*current_lines.columns)


def apply_updates(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the initially loaded ``lines`` without persisting the result."""
    base_lines = with_null_batch_no(lines)
    return filter_newer_updates(updates, base_lines).unionByName(
        base_lines.join(updates, "line_seq", "left_anti")
    )


def upsert_line_updates(
    lines: DataFrame, updates: DataFrame, outputs: OutputFolder
) -> DataFrame:
    """Upsert new, late and corrected lines into the stored ledger, and return the merged table.

    Only changed lines are written. The upsert is idempotent and tolerates out-of-order updates.
    """
    ledger = store_ledger(lines, outputs)
    ledger.add(
        ledger.latest_version() + 1, filter_newer_updates(updates, ledger.read())
    )
    return ledger.read()
