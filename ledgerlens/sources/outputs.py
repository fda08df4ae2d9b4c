"""Read and write named datasets in a job's output folder."""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.scratch import new_scratch_path
from ledgerlens.session import run_concurrently
from ledgerlens.sources.paths import StoragePath

OUTPUT_ROOT = "spark.ledgerlens.outputRoot"
REPLACED = "_replaced"
INCOMING = "_incoming"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """An output folder with one subfolder of Parquet or CSV part files per dataset.

    Writes are staged and replace an existing dataset only once complete, so a failed write leaves
    the previous version in place. Replaced data is never deleted; it is archived under
    ``_replaced`` and left to the owner's retention policy.
    """

    spark: SparkSession
    location: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "OutputFolder":
        """Return a new, empty output folder in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    @classmethod
    def of_job(cls, spark: SparkSession, job: str) -> "OutputFolder":
        """Return the job's folder under ``spark.ledgerlens.outputRoot`` and log its location.

        Reruns replace its outputs. If the option is unset, each run gets a new scratch folder.
        """
        if root := spark.conf.get(OUTPUT_ROOT, None):
            outputs = cls(spark, root).subfolder(job)
            logger.info("%s writes to %s", job, outputs.location)
        else:
            outputs = cls.fresh(spark, job)
            logger.warning(
                "%s is not set, so %s writes to %s", OUTPUT_ROOT, job, outputs.location
            )
        return outputs

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"

    def subfolder(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether ``name`` was fully written, based on its ``_SUCCESS`` marker."""
        return StoragePath(self.spark, self.path(f"{name}/_SUCCESS")).exists()

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        self._swap_in(name, df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return them by name."""
        writes = [partial(self.write_table, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV with a header and return the written rows."""
        self._swap_in(name, partial(df.write.csv, header=True, escape='"'))
        return self.read_csv(name, df.schema)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.csv(
            self.path(name), schema=schema, header=True, escape='"'
        )

    def set_aside(self, name: str) -> None:
        """Archive any existing version of ``name`` under ``_replaced``."""
        current_path = StoragePath(self.spark, self.path(name))
        if current_path.exists():
            current_path.move_to(self.path(f"{REPLACED}/{name}/{uuid.uuid4().hex}"))

    def _swap_in(self, name: str, write: Callable[[str], None]) -> None:
        staging_path = self.path(f"{INCOMING}/{uuid.uuid4().hex}")
        write(staging_path)
        self.set_aside(name)
        StoragePath(self.spark, staging_path).move_to(self.path(name))
