"""Test ledger scan counts and sort operations in query plans."""

import pytest

from ledgerlens.operators import sequences
from ledgerlens.queries import cleaning, sales
from ledgerlens.queries.sequences import next_token_windows
from ledgerlens.scratch import materialize
from ledgerlens.session import ROWS_PER_TASK
from ledgerlens.sources.tables import read_table
from tests.helpers import physical_plan


@pytest.mark.parametrize(
    ("query", "n_scans"),
    [(cleaning.cleaning_audit, 1), (next_token_windows, 1), (sales.context_report, 2)],
)
def test_ledger_scan_count(spark, small_data, monkeypatch, set_options, query, n_scans):
    lines_df = read_table(spark, small_data, "invoice_lines")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    set_options({ROWS_PER_TASK: "300"})
    monkeypatch.setattr(
        cleaning,
        "read_table",
        lambda *_: lines_df.mapInArrow(count_rows, lines_df.schema),
    )
    query(spark, small_data).write.format("noop").mode("append").save()
    assert rows_read.value == n_scans * lines_df.count()


def test_vocabulary_sorts_only_lines_needed_for_tie_breaking(
    spark, small_data, monkeypatch
):
    plans = []

    def materialize_spy(df, **aggregates):
        plans.append(physical_plan(df))
        return materialize(df, **aggregates)

    monkeypatch.setattr(sequences, "materialize", materialize_spy)
    sequences.sku_vocabulary(cleaning.clean_transactions(spark, small_data))
    count_plan, tie_break_plan = plans
    assert "SortAggregate" not in count_plan
    assert (
        "BroadcastHashJoin"
        in tie_break_plan.rpartition("SortAggregate")[2].partition("FileScan")[0]
    )
