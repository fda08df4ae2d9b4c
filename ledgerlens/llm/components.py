"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from ledgerlens.llm.documents import materialize_lookup
from ledgerlens.scratch import Spool


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two integer columns. The number of iterations is logarithmic in component size.
    They use only min aggregations and joins, so no task collects a high-degree node's neighbours.
    """
    endpoints = [edges[name] for name in edges.columns]
    directed = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    spool = Spool(directed.filter("node != root").distinct())
    while not _has_converged(spool.frame):
        previous_spool = spool
        spool = Spool(_small_star(_large_star(spool.frame)))
        previous_spool.release()
    return spool.frame


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize_lookup(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(_min_neighbours(edges).toDF("root", "least"), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(source.alias("node"), col("least").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root points to another node."""
    nodes_and_roots = edges.select("node").union(edges.select("root").distinct())
    return nodes_and_roots.groupBy("node").count().filter("count > 1").isEmpty()
