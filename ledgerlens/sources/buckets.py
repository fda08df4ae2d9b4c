"""Read and write Parquet folders bucketed by a key, so joins on that key do not shuffle them.

Spark keeps bucketing metadata in the catalog, so the folder is temporarily registered as an
external table to write it or plan its scan. Dropping that table leaves the data files intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.paths import StoragePath


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"ledgerlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write one sorted file per bucket."""
    spark = df.sparkSession
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=StoragePath(spark, path).qualified()
        )


def read_bucketed(
    spark: SparkSession, path: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a table written by ``write_bucketed``. The key and bucket count must match the write."""
    location = (
        StoragePath(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({spark.read.parquet(path).schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)
