"""Fault tolerance tests: task retries and loss of cached data must not change results."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from ledgerlens.operators.sequences import purchase_sequences
from ledgerlens.queries.cleaning import clean_transactions
from ledgerlens.scratch import Spool, materialize, get_checkpoint_dir
from tests.helpers import collect_rows


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


def get_persisted_rdds(spark) -> list:
    return list(spark.sparkContext._jsc.getPersistentRDDs().values())


def test_materialize_stats_exclude_failed_attempts(spark):
    materialized = materialize(
        fail_first_attempt(spark.range(50_000, numPartitions=2)), total=F.sum("id")
    )
    assert (materialized.n_rows, materialized.stats) == (
        50_000,
        {"total": sum(range(50_000))},
    )


def test_partitioned_sequence_positions_are_stable_across_retries(
    spark, small_data, as_if_huge
):
    lines_df = clean_transactions(spark, small_data)
    assert collect_rows(
        purchase_sequences(fail_first_attempt(lines_df))
    ) == collect_rows(purchase_sequences(lines_df))


def test_spool_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    first = Spool(spark.range(3))
    second = Spool(spark.range(5))
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in first.frame.inputFiles()
    )
    first.release()
    assert second.frame.count() == 5
