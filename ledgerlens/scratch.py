"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from ledgerlens.errors import MissingInputError
from ledgerlens.session import broadcast_rows
from ledgerlens.sources.paths import StoragePath


class Materialized(NamedTuple):
    """A checkpointed DataFrame with its row count and the metrics observed while writing it."""

    frame: DataFrame
    n_rows: int
    stats: dict[str, Any]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, or a temporary one if unset in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise MissingInputError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgerlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, /, **aggregates: Column) -> Materialized:
    """Checkpoint ``frame`` to truncate its lineage, computing ``aggregates`` in the same pass."""
    get_checkpoint_dir(frame.sparkSession)
    observation = Observation()
    metrics = [column.alias(name) for name, column in aggregates.items()]
    checkpointed_df = frame.observe(
        observation, count("*").alias("_rows"), *metrics
    ).checkpoint()
    stats = observation.get
    return Materialized(checkpointed_df, stats.pop("_rows"), stats)


def broadcast_if_small(table: Materialized) -> DataFrame:
    """Return the table's DataFrame, with a broadcast hint if it is within the row threshold."""
    if table.n_rows <= broadcast_rows(table.frame.sparkSession):
        return broadcast(table.frame)
    return table.frame


class Spool:
    """A DataFrame staged as temporary Parquet, so later passes can read only what they need.

    Each spool creates its own directory, which is deleted on ``release`` or application exit.
    As a context manager, it returns ``frame`` on entry and calls ``release`` on exit.
    """

    def __init__(self, frame: DataFrame, partition_by: str | None = None):
        spark = frame.sparkSession
        spool_dir = new_scratch_path(spark, "spool")
        frame.write.parquet(spool_dir, partitionBy=partition_by)
        self._folder = StoragePath(spark, spool_dir)
        self._folder.file_system.deleteOnExit(self._folder.path)
        self.frame = spark.read.schema(frame.schema).parquet(spool_dir)

    def __enter__(self) -> DataFrame:
        return self.frame

    def __exit__(self, *_) -> None:
        self.release()

    def release(self) -> None:
        """Delete the temporary files. ``frame`` cannot be read afterwards."""
        self._folder.file_system.delete(self._folder.path, True)
        self._folder.file_system.cancelDeleteOnExit(self._folder.path)
