"""Search the blocks of a similarity join by partitioning them into tiles of bounded size.

``sets`` has one row per ``node``, with its ``shingles``, shingle count ``size`` and ``copies``.
``places`` holds the block assignments: one row per node and ``block``, with the node's ``size``
and a sorted array of all its ``blocks``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from ledgerlens.errors import AnalysisError
from ledgerlens.llm.arrays import from_list_array
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.divide_skip import InvertedIndex
from ledgerlens.llm.documents import checkpoint_and_free_shuffles, materialize_lookup
from ledgerlens.llm.jaccard_cliques import find_cliques
from ledgerlens.scratch import materialize
from ledgerlens.session import shuffle_partitions

_TILE_PAIR = ["block", "low_tile", "high_tile"]


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings: shingle ``width`` in words and minimum Jaccard ``percent``.

    ``tile_shingles`` limits memory use per task and does not affect the result.
    """

    width: int = 5
    percent: int = 80
    tile_shingles: int = 250_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise AnalysisError(f"No join is defined by {self}")

    def overlap(self, n_shingles: np.ndarray) -> np.ndarray:
        """Return T, the minimum number of shingles a set of this size shares with any match."""
        return (n_shingles * self.percent + 99) // 100


def all_links(sets: DataFrame, places: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``node``, a connected ``partner`` and partial ``n_links`` counts to sum per node.

    Link counts within a clique are derived from its size, so its members are only compared with
    nodes outside it.
    """
    tiles = _assign_initial_tiles(places, settings)
    large_blocks = tiles.filter("n_open > 1")
    if large_blocks.isEmpty():
        return _search(sets, tiles, array("tile"), settings)
    cliques = find_cliques(sets, large_blocks, settings.percent)
    cross_edges = _find_cross_component_edges(
        sets, places, cliques.select("node", "clique"), settings
    )
    return cross_edges.unionByName(cliques.withColumnRenamed("clique", "partner"))


def spanning_links(
    sets: DataFrame, places: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return edges that span the same connected components as ``all_links``.

    Runs in linear time on a large group of near-duplicates. Each tile is first compared with itself
    and its neighbours in a binary tree, which connects such a group. Each block's largest component
    is then marked ``settled``, and only the remaining nodes are compared with the whole block.
    """
    tiles = _assign_initial_tiles(places, settings)
    neighbours_sql = "array_distinct(array(tile, tile DIV 2, 2 * tile, 2 * tile + 1))"
    edges = _search(
        sets,
        tiles,
        expr(f"filter({neighbours_sql}, other -> other < n_open)"),
        settings,
    )
    pending = tiles.filter("n_open > 2").select(*places.columns)
    if pending.isEmpty():
        return edges
    roots = connected_components(edges.select("node", "partner"))
    return edges.union(_find_cross_component_edges(sets, pending, roots, settings))


def _find_cross_component_edges(
    sets: DataFrame, places: DataFrame, components: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find edges between components, skipping comparisons within each block's largest component.

    ``components`` maps nodes to their component's representative. Unlisted nodes are singletons.
    """
    members = places.join(components.toDF("node", "team"), "node", "left")
    members = materialize(members.withColumn("team", coalesce("team", "node"))).frame
    largest = F.max(struct("count", "team"))["team"].alias("largest")
    component_sizes = members.groupBy("block", "team").count().filter("count > 1")
    with_largest = members.join(
        materialize_lookup(component_sizes.groupBy("block").agg(largest)),
        "block",
        "left",
    )
    tiles = _assign_tiles(
        with_largest.withColumn("settled", expr("team <=> largest")), settings
    )
    other_tiles = expr("sequence(0, n_open - 1 + if(settled, 0, n_settled))")
    return _search(sets, tiles, other_tiles, settings)


def _assign_initial_tiles(places: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign tiles before any links are known, treating each node as its own component."""
    return _assign_tiles(
        places.withColumns({"team": col("node"), "settled": lit(False)}), settings
    )


def _assign_tiles(places: DataFrame, settings: JoinSettings) -> DataFrame:
    """Hash-partition each block into ``n_open`` tiles, plus ``n_settled`` for ``settled`` nodes."""

    def count_tiles(condition: Column) -> Column:
        n_shingles = F.sum(when(condition, col("size")).otherwise(0))
        return least(ceil(n_shingles / settings.tile_shingles), count_if(condition))

    blocks = places.groupBy("block").agg(
        count_tiles(~col("settled")).alias("n_open"),
        count_tiles(col("settled")).alias("n_settled"),
        count("*").alias("n_nodes"),
    )
    tile_sql = (
        "if(settled, n_open, 0) + pmod(xxhash64(node), if(settled, n_settled, n_open))"
    )
    active_blocks = materialize_lookup(blocks.filter("n_nodes > 1 AND n_open > 0"))
    return places.join(active_blocks, "block").withColumn("tile", expr(tile_sql))


def _search(
    sets: DataFrame, tiles: DataFrame, others: Column, settings: JoinSettings
) -> DataFrame:
    """Pair each tile with the tiles of its block listed in ``others`` and search each pair."""

    def search_tile_pair(key: tuple, members: pa.Table) -> pa.Table:
        block, low_tile, high_tile = (part.as_py() for part in key)
        members = members.sort_by([("tile", "ascending"), ("node", "ascending")])
        n_indexed = int(
            np.searchsorted(members["tile"].to_numpy(), low_tile, side="right")
        )
        first_query = 0 if low_tile == high_tile else n_indexed
        n_links, root_indices = _find_tile_edges(
            members, block, n_indexed, first_query, settings
        )
        nodes = members["node"]
        edges = pa.table(
            {"node": nodes, "partner": nodes.take(root_indices), "n_links": n_links}
        )
        return edges.filter(n_links > 0)

    pair_assignments = tiles.withColumn("other", explode(others)).select(
        "node",
        "team",
        "blocks",
        "tile",
        "block",
        least("tile", "other").alias("low_tile"),
        greatest("tile", "other").alias("high_tile"),
    )
    # Set the partition count explicitly, or Spark would coalesce by byte size into too few tasks.
    return checkpoint_and_free_shuffles(
        sets.join(pair_assignments, "node")
        .repartition(shuffle_partitions(sets.sparkSession), *_TILE_PAIR)
        .groupBy(*_TILE_PAIR)
        .applyInArrow(search_tile_pair, "node long, partner long, n_links long")
    ).frame


def _find_tile_edges(
    members: pa.Table,
    block: int,
    n_indexed: int,
    first_query: int,
    settings: JoinSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's link count and the lowest member index in its connected component.

    The first ``n_indexed`` members are indexed, and each member from ``first_query`` onward queries
    the indexed members that precede it. To avoid double counting, nodes that share several blocks
    are linked only in the one with the lowest id. Links within the same ``team`` (known component)
    are excluded.
    """
    n_links = np.zeros(len(members), np.int64)
    component = np.arange(len(members))
    if not n_indexed:
        return n_links, component
    copies, sizes, known_component = (
        members[name].to_numpy() for name in ("copies", "size", "team")
    )
    shingles, offsets = from_list_array(members["shingles"])
    blocks, block_offsets = from_list_array(members["blocks"])
    shingle_index = InvertedIndex(
        shingles[: offsets[n_indexed]], offsets[: n_indexed + 1]
    )
    block_index = InvertedIndex(
        blocks[: block_offsets[n_indexed]], block_offsets[: n_indexed + 1]
    )
    percent = settings.percent
    min_size = sizes[:n_indexed].min()
    min_overlap = np.maximum(
        settings.overlap(sizes), -(-percent * (sizes + min_size) // (100 + percent))
    )
    for query in range(first_query, len(members)):
        search_end = min(query, n_indexed)
        query_shingles = shingles[offsets[query] : offsets[query + 1]]
        candidates, overlap = shingle_index.search(
            query_shingles, min_overlap[query], search_end
        )
        matches = candidates[
            100 * overlap >= percent * (sizes[query] + sizes[candidates] - overlap)
        ]
        matches = matches[known_component[matches] != known_component[query]]
        query_blocks = blocks[block_offsets[query] : block_offsets[query + 1]]
        if len(matches) and query_blocks[0] < block:
            in_earlier_block, _ = block_index.search(
                query_blocks[query_blocks < block], 1, search_end
            )
            matches = np.setdiff1d(matches, in_earlier_block, assume_unique=True)
        if len(matches):
            n_links[query] += copies[matches].sum()
            n_links[matches] += copies[query]
            merge_mask = np.zeros(len(members), bool)
            merge_mask[component[matches]] = merge_mask[component[query]] = True
            component[merge_mask[component]] = merge_mask.argmax()
    return n_links, component
