"""Row numbers, running sums and ranks over groups of any size.

A window function sorts each group in a single task. These operators count their input first and
range-partition it if a group is too large for one task. Each partition is processed
independently, then offset by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerlens.scratch import Materialized, broadcast_if_small, materialize
from ledgerlens.session import task_count

_MAX_SALTS = 1024


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    amount: Column | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    If ``amount`` is given, also add its inclusive ``running_sum`` and its group total,
    ``group_sum``. ``order`` must have no ties, and the ``by`` columns must not contain nulls.
    Pass ``n_rows``, if known, to skip the checkpoint used to count the rows.
    """
    input_df = df.withColumn("_amount", lit(0) if amount is None else amount)
    if n_rows is None:
        materialized = materialize(input_df)
        input_df = materialized.frame
        n_partitions = _required_partitions(materialized, by)
    else:
        n_partitions = task_count(df.sparkSession, n_rows)
    if n_partitions == 1:
        with_totals = _running_totals_by_group(input_df, order, by)
    else:
        with_totals = _running_totals_by_partition(input_df, order, by, n_partitions)
    sum_columns = [] if amount is None else ["running_sum", "group_sum"]
    return with_totals.select(*df.columns, "position", "group_size", *sum_columns)


def _required_partitions(table: Materialized, by: Sequence[str]) -> int:
    """Return the number of range partitions for ``table``, or 1 if each group fits in a task."""
    spark = table.frame.sparkSession
    n_partitions = task_count(spark, table.n_rows)
    if n_partitions > 1 and by:
        (max_group_size,) = table.frame.groupBy(*by).count().agg(F.max("count")).first()
        if task_count(spark, max_group_size) == 1:
            return 1
    return n_partitions


def _running_totals_by_group(
    df: DataFrame, order: Sequence, by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": count("*").over(running_window),
            "group_size": count("*").over(group_window),
            "running_sum": F.sum("_amount").over(running_window),
            "group_sum": F.sum("_amount").over(group_window),
        }
    )


def _running_totals_by_partition(
    df: DataFrame, order: Sequence, by: Sequence[str], n_partitions: int
) -> DataFrame:
    # Range boundaries are sampled. Checkpoint so that both of the following passes see the same
    # boundaries and row ids.
    partitioned = materialize(
        df.repartitionByRange(n_partitions, *by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    ).frame

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(
            F.min("_row").alias("first"),
            count("*").alias("n"),
            F.sum("_amount").alias("sum"),
        )
        .select(
            *by,
            "_slice",
            (zeroifnull(F.sum("n").over(preceding_window)) - F.col("first") + 1).alias(
                "_shift"
            ),
            zeroifnull(F.sum("sum").over(preceding_window)).alias("_carried"),
            F.sum("n").over(group_window).alias("group_size"),
            F.sum("sum").over(group_window).alias("group_sum"),
        )
    )

    running_window = Window.partitionBy(*by, "_slice").orderBy("_row")
    return partitioned.join(
        broadcast_if_small(materialize(offsets)), [*by, "_slice"]
    ).withColumns(
        {
            "position": F.col("_row") + F.col("_shift"),
            "running_sum": F.col("_carried") + F.sum("_amount").over(running_window),
        }
    )


def percentile_ranks(
    table: Materialized, ranks: Mapping[str, str], key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a percentile rank (ascending rank / group size) for each ``name: column`` in ``ranks``.

    Ranks start at 1 and ties get their average rank, so 10, 20, 20, 40 give 0.25, 0.625,
    0.625, 1. ``key`` must be unique within each group. Ranked columns must not contain nulls.
    """
    df = table.frame
    n_partitions = _required_partitions(table, by)
    if n_partitions == 1:
        return df.withColumns(
            {name: _window_rank(col, by) for name, col in ranks.items()}
        )

    # Rank all measures in one pass, each in its own struct field because their types differ. To
    # handle skew, frequent values are counted before the shuffle and their ranks are attached
    # with a salted join.
    def to_struct(measure: str) -> Column:
        fields = [
            when(lit(name == measure), F.col(ranks[name])).alias(name) for name in ranks
        ]
        return struct(lit(measure).alias("_measure"), struct(*fields).alias("_value"))

    salt = pmod(xxhash64(key), lit(min(n_partitions, _MAX_SALTS)))
    unpivoted = df.select(
        *by, key, salt.alias("_salt"), inline(array(*map(to_struct, ranks)))
    )
    value_ranks = _value_ranks(unpivoted, [*by, "_measure"], len(ranks) * table.n_rows)
    aggs = [
        F.max(when(F.col("_measure") == name, F.col("_rank"))).alias(name)
        for name in ranks
    ]
    pivoted = (
        unpivoted.join(value_ranks, [*by, "_measure", "_value", "_salt"])
        .groupBy(*by, key)
        .agg(*aggs)
    )
    return df.join(pivoted, [*by, key]).select(*df.columns, *ranks)


def _window_rank(column: str, by: Sequence[str]) -> Column:
    window = Window.partitionBy(*by).orderBy(column)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_rank = rank().over(window)
    max_rank = count("*").over(window)
    return (min_rank + max_rank) / 2 / count("*").over(group_window)


def _value_ranks(salted: DataFrame, by: Sequence[str], max_rows: int) -> DataFrame:
    """Return the ``_rank`` of each distinct ``_value``, with one row per salt it occurs with."""
    value_counts = salted.groupBy(*by, "_value").agg(
        count("*").alias("ties"), collect_set("_salt").alias("salts")
    )
    average_rank = F.col("running_sum") - (F.col("ties") - 1) / 2
    return running_totals(
        value_counts, ["_value"], by, F.col("ties"), n_rows=max_rows
    ).select(
        *by,
        "_value",
        explode("salts").alias("_salt"),
        (average_rank / F.col("group_sum")).alias("_rank"),
    )
