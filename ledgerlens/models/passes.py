"""One pass of an iterative algorithm: summarize each partition, then tree-reduce the summaries."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

Summary = TypeVar("Summary")

_FAN_IN = 32
# Up to this total size, collecting the summaries is cheaper than merging them in another stage.
_MAX_COLLECT_BYTES = 1 << 18
_SUMMARY_SCHEMA = StructType().add("part", "long").add("summary", "binary")


def reduce_partitions(
    df: DataFrame,
    n_partitions: int,
    summarize: Callable[[int, Iterator[pa.RecordBatch]], Summary | None],
    merge: Callable[[Summary, Summary], Summary],
    summary_bytes: int = _MAX_COLLECT_BYTES,
) -> Summary | None:
    """Apply ``summarize(partition_id, batches)`` to each partition and merge the non-None results.

    Summary size depends on the model, not the data. Executors tree-reduce the summaries, so no
    process receives more than 32. Merging follows partition order, so sums are bitwise reproducible.
    The driver collects a single summary unless ``summary_bytes`` indicates that they are small.
    """
    fan_in = _FAN_IN
    max_collected = min(fan_in, max(1, _MAX_COLLECT_BYTES // summary_bytes))

    def serialize_summary(partition_id: int, summary: Summary) -> pa.RecordBatch:
        return pa.record_batch(
            {"part": [partition_id], "summary": [pickle.dumps(summary)]}
        )

    def merge_rows(rows: Iterable[tuple[int, bytes]]) -> Summary:
        return reduce(merge, (pickle.loads(summary) for _, summary in sorted(rows)))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        summary = summarize(partition_id, batches)
        if summary is not None:
            yield serialize_summary(partition_id, summary)

    def merge_group(group: pa.Table) -> pa.Table:
        rows = zip(group["part"].to_pylist(), group["summary"].to_pylist())
        return pa.table(serialize_summary(group["parent"][0].as_py(), merge_rows(rows)))

    summaries = df.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
    while n_partitions > max_collected:
        n_partitions = math.ceil(n_partitions / fan_in)
        summaries = (
            summaries.withColumn("parent", floor(col("part") / fan_in))
            .repartition(n_partitions, "parent")
            .groupBy("parent")
            .applyInArrow(merge_group, _SUMMARY_SCHEMA)
        )
    rows = summaries.collect()
    return merge_rows(rows) if rows else None


def sum_summaries(left: Summary | None, right: Summary | None) -> Summary | None:
    """Add two summaries elementwise. They must be identically nested lists of numbers and arrays."""
    if left is None or right is None:
        return right if left is None else left
    if isinstance(left, (list, tuple)):
        return [sum_summaries(a, b) for a, b in zip(left, right, strict=True)]
    return left + right
