"""Read a landing folder as a Structured Streaming file source."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ledgerlens.sources.outputs import OutputFolder
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.sources.versions import VersionedTable


@dataclass(frozen=True)
class Feed:
    """A streaming file source with its rate limit and trigger interval.

    Files must appear atomically, by a rename or an upload. Without an ``interval`` such as
    ``"5 minutes"``, the query processes the available files and stops, which suits scheduled jobs.
    """

    folder: str
    max_files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.option("recursiveFileLookup", True)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        # By default, Spark ignores files more than a week older than the newest one.
        return reader.option("maxFileAge", "36500d")

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Stream incoming Parquet files using the schema of table ``name``."""
        return self.reader(spark).schema(SCHEMAS[name]).parquet(self.folder)

    def start(
        self,
        stream_df: DataFrame,
        output_mode: str,
        target: OutputFolder,
        on_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Start a query that calls ``on_batch`` per micro-batch and checkpoints under ``target``.

        After a failure, Spark replays the same batch with the same batch ID.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", target.path("_progress"))
            .trigger(**trigger)
            .foreachBatch(on_batch)
            .start()
        )

    def start_aggregation(
        self,
        aggregates: DataFrame,
        table: VersionedTable,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Stream ``transform(aggregates)`` to ``table``: upsert if it has a key, else overwrite."""
        output_mode, write = (
            ("update", table.add) if table.key else ("complete", table.replace)
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.latest_version() == batch_id:
                # Already written, but Spark only commits a batch's state if it is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                write(batch_id, transform(batch_df))

        return self.start(aggregates, output_mode, table.folder, write_batch)
