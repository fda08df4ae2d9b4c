"""Detect cliques of near-duplicates using an overlap bound instead of pairwise comparisons.

A group's core is the set of shingles found in a majority of its nodes. Two sets containing a and b
of the c core shingles share at least a + b - c. The threshold test on this bound decomposes into a
sum of one term per set, so all sets with a non-negative term are linked to each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
    struct,
)

from ledgerlens.llm.documents import materialize_lookup
from ledgerlens.scratch import broadcast_if_small, materialize


def find_cliques(
    sets: DataFrame, large_blocks: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return ``node``, ``clique`` (minimum node id) and ``n_links`` (row count of other members).

    ``large_blocks`` has one row per node and ``block``, with the block's ``n_nodes``. A node can
    only belong to the clique of its largest block. Cost is linear in these nodes' shingle count.
    """
    largest_block = F.max(struct("n_nodes", "block"))["block"].alias("home")
    assignments = materialize(large_blocks.groupBy("node").agg(largest_block))
    members = sets.join(broadcast_if_small(assignments), "node")
    core_overlap = size(array_intersect("shingles", "core")).cast("long")
    overlap_bound = 2 * core_overlap - size("core")
    clique_members = materialize(
        members.join(_compute_core_sets(members, assignments.frame), "home")
        .filter(
            (100 + threshold_percent) * overlap_bound
            >= 2 * threshold_percent * col("size")
        )
        .select("node", "home", "copies")
    ).frame
    totals = clique_members.groupBy("home").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("rows")
    )
    n_links = (col("rows") - col("copies")).alias("n_links")
    return clique_members.join(materialize_lookup(totals), "home").select(
        "node", "clique", n_links
    )


def _compute_core_sets(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each ``home`` block's ``core``, which is smaller than twice its average set size."""
    cores = materialize(
        members.select("home", explode("shingles").alias("shingle"))
        .groupBy("home", "shingle")
        .agg(count("*").alias("n_holders"))
        .join(
            materialize_lookup(
                assignments.groupBy("home").agg(count("*").alias("n_nodes"))
            ),
            "home",
        )
        .filter("2 * n_holders > n_nodes")
        .groupBy("home")
        .agg(collect_list("shingle").alias("core")),
        n_shingles=F.sum(size("core")),
    )
    return broadcast_if_small(cores._replace(n_rows=cores.stats["n_shingles"] or 0))
