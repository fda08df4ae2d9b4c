"""SparkSession configuration and parallelism helpers."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_TASK = "spark.ledgerlens.rowsPerTask"
BROADCAST_ROWS = "spark.ledgerlens.broadcastRows"

_DEFAULT_ROWS_PER_TASK = 250_000
_DEFAULT_BROADCAST_ROWS = 200_000
_MAX_TASKS = 50_000
_MIN_SPLITS = "spark.sql.files.minPartitionNum"

_RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative training submits hundreds of short jobs. These three reduce per-job overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended config. ``spark-submit`` sets ``master`` if omitted."""
    builder = SparkSession.builder.appName("ledgerlens").config(
        map=_RECOMMENDED_CONFIG | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the row threshold above which a sort is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS, str(_DEFAULT_BROADCAST_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, n_rows: int, min_rows: int | None = None) -> int:
    """Return the number of tasks to use for ``n_rows`` rows.

    For compute-heavy work, set ``min_rows`` to the smallest row count that justifies a separate
    task. The work is then distributed across all cores once there are enough rows.
    """
    n_tasks = math.ceil(n_rows / rows_per_task(spark))
    if min_rows is not None:
        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = max(n_tasks, min(n_cores, math.ceil(n_rows / min_rows)))
    return min(max(n_tasks, 1), _MAX_TASKS)


@contextmanager
def scans_split_into(spark: SparkSession, n_tasks: int) -> Iterator[None]:
    """Temporarily scan files in at least ``n_tasks`` partitions, unless a minimum is already set.

    Spark sizes splits by their compressed bytes, but a wide shuffle buffers the uncompressed rows.
    """
    if (
        spark.conf.get(_MIN_SPLITS, None)
        or n_tasks <= spark.sparkContext.defaultParallelism
    ):
        yield
        return
    spark.conf.set(_MIN_SPLITS, str(n_tasks))
    try:
        yield
    finally:
        spark.conf.unset(_MIN_SPLITS)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], Any]]) -> list:
    """Run the Spark jobs of independent steps concurrently and return results in input order."""
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [future.result() for future in futures]
