"""Exact Jaccard similarity self-join on word shingles, implemented as a T-occurrence search.

A document with n shingles can only match one that appears in at least T = ceil(0.8 n) of its
posting lists. Spark generates the candidate blocks, and DivideSkip finds the matches within them:

1. Collapse documents with identical shingle sets into one node.
2. Apply a prefix filter: compute posting list lengths for the lowest 30% of each node's shingle
   hashes. Most nodes have too many unique shingles to reach T and are pruned.
3. Compute posting list lengths for all shingles of the remaining nodes. Skip each node's T - 1
   longest lists. Any match must appear in one of the others, so for each of those the node is
   assigned to the block keyed by the list's first node.
4. Search each block, splitting large ones into tile pairs. Tasks return a link count and one
   spanning edge per node, never the pairs, and the edges are merged into connected components.
   Near-duplicates in a large block are not compared if an overlap bound proves they form a clique.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from ledgerlens.llm.arrays import sizes_to_offsets, to_list_array, rolling_hashes
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.documents import (
    ROW_KEY,
    checkpoint_and_free_shuffles,
    apply_dedup_decisions,
    materialize_lookup,
    map_slices,
    prefilter_by_id,
    repartition_if_small,
    texts_by_key,
)
from ledgerlens.llm.jaccard_tiles import JoinSettings, all_links, spanning_links
from ledgerlens.llm.words import WHITESPACE_SPLIT_TABLE, split_words
from ledgerlens.scratch import Materialized, broadcast_if_small, materialize

# A set's probe prefix is long enough to contain 1/8 of the overlap required for a match.
_PROBE_DIVISOR = 8


def jaccard_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Words are split on ASCII whitespace, ignoring ASCII case. A text shorter than the shingle width
    forms a single shingle. Null texts and texts without words have no shingles and match nothing.
    ``component_id`` is the minimum id in the connected component, and is null only if all its ids
    are null. ``n_links`` is the number of other rows that a row matches, including duplicate rows.

    The similarity threshold is inclusive. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    groups = _find_duplicate_groups(docs, settings, all_links)
    return groups.select("row_key.doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one copy of the row with the minimum id in each component.

    Link counts are not needed, so documents already known to be connected are not compared.
    """
    return apply_dedup_decisions(
        docs, _find_duplicate_groups(docs, settings, spanning_links)
    )


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    shingles = rolling_hashes(words.hashes, width)
    sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start < width:
            sets.append(
                rolling_hashes(words.hashes[start:end], end - start).view(np.int64)
            )
        else:
            hashes = np.sort(shingles[start : end - width + 1].view(np.int64))
            is_duplicate = hashes[1:] == hashes[:-1]
            sets.append(
                hashes[np.append(True, ~is_duplicate)] if is_duplicate.any() else hashes
            )
    return sets


def _find_duplicate_groups(
    docs: DataFrame, settings: JoinSettings, find_edges: Callable
) -> DataFrame:
    texts = texts_by_key(docs)
    with checkpoint_and_free_shuffles(_build_sketches(texts, settings)) as sketches:
        rows = _with_nodes(sketches)
        with checkpoint_and_free_shuffles(
            _build_candidate_sets(texts, _find_candidates(rows), settings)
        ) as sets:
            edges = find_edges(sets, _assign_blocks(sets, settings), settings)
        link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        linked_nodes = link_counts.join(
            connected_components(edges.select("node", "partner")), "node", "left"
        )
        members = materialize(
            rows.join(materialize_lookup(linked_nodes), "node", "left").select(
                "row_key",
                "n_shingles",
                coalesce("root", "node").alias("root"),
                (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
            )
        ).frame
    canonical_key = min_by(
        "row_key", struct(isnull("row_key.doc_id"), "row_key")
    ).alias("leader")
    canonical_keys = materialize_lookup(
        members.filter("n_links > 0").groupBy("root").agg(canonical_key)
    )
    return (
        members.join(canonical_keys, "root", "left")
        .withColumn("leader", coalesce("leader", "row_key"))
        .withColumns(
            {"component_id": col("leader.doc_id"), "kept": expr("row_key = leader")}
        )
    )


def _build_sketches(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each row's shingle count, set digest, probe prefix and limit on unique probe hashes.

    The k-th lowest shingle shared by two matching sets is among the n - T + k lowest of each set.
    """

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"].to_pylist(), settings.width)
        sizes = np.array([len(hashes) for hashes in sets])
        min_overlap = settings.overlap(sizes)
        probe_sizes = sizes - min_overlap + -(-min_overlap // _PROBE_DIVISOR)
        probes = np.concatenate([hashes[:n] for hashes, n in zip(sets, probe_sizes)])
        return {
            "row_key": batch["row_key"],
            "n_shingles": sizes,
            "digest": [
                hashlib.sha256(hashes).digest()[:16] if len(hashes) else None
                for hashes in sets
            ],
            "probe": to_list_array(probes, sizes_to_offsets(probe_sizes)),
            "max_alone": probe_sizes
            - -(-settings.overlap(min_overlap) // _PROBE_DIVISOR),
        }

    schema = (
        f"{ROW_KEY}, n_shingles long, digest binary, probe array<long>, max_alone long"
    )
    sketches = map_slices(repartition_if_small(texts), sketch_batch, schema)
    return sketches.withColumn("row_no", monotonically_increasing_id())


def _with_nodes(sketches: DataFrame) -> DataFrame:
    """Add ``node`` and ``copies``: the minimum ``row_no`` and count of rows with the same set."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("row_no").alias("node"), count("*").alias("copies")
    )
    duplicates = materialize_lookup(
        digest_groups.filter("digest IS NOT NULL AND copies > 1")
    )
    return sketches.join(duplicates, "digest", "left").withColumns(
        {"node": coalesce("node", "row_no"), "copies": coalesce("copies", lit(1))}
    )


def _find_candidates(sketches: DataFrame) -> Materialized:
    """Return the nodes whose probe prefix overlaps other probes enough to allow a match."""
    nodes = sketches.filter("node = row_no AND n_shingles > 0")
    singleton_counts = (
        nodes.select("node", explode("probe").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("length"))
        .filter("length = 1")
        .groupBy("node")
        .agg(count("*").alias("n_alone"))
    )
    eligible_nodes = nodes.join(singleton_counts, "node", "left").filter(
        "coalesce(n_alone, 0) <= max_alone"
    )
    with checkpoint_and_free_shuffles(
        eligible_nodes.select("row_key", "node", "copies")
    ) as candidates:
        return materialize(candidates)


def _build_candidate_sets(
    texts: DataFrame, candidates: Materialized, settings: JoinSettings
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"].to_pylist(), settings.width)
        sizes = [len(hashes) for hashes in sets]
        shingles = to_list_array(np.concatenate(sets), sizes_to_offsets(sizes))
        return {
            "node": batch["node"],
            "copies": batch["copies"],
            "size": sizes,
            "shingles": shingles,
        }

    prefiltered = prefilter_by_id(texts, candidates, "row_key.doc_id").suspects
    candidate_texts = (
        prefiltered.join(broadcast_if_small(candidates), "row_key")
        .drop("row_key")
        .distinct()
    )
    return map_slices(
        candidate_texts,
        shingle_batch,
        "node long, copies long, size long, shingles array<long>",
    )


def _assign_blocks(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per node and ``block`` of its short posting lists, with all its ``blocks``."""
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    length = count("*").alias("length")
    block = F.min("node").alias("block")
    longest_first = Window.partitionBy("node").orderBy(desc("length"), desc("block"))
    with checkpoint_and_free_shuffles(
        postings.groupBy("shingle").agg(length, block).filter("length > 1")
    ) as posting_stats:
        blocks = materialize(
            postings.join(posting_stats, "shingle")
            .groupBy("node", "size", "length", "block")
            .count()
            .withColumn("n_as_long", F.sum("count").over(longest_first))
            .filter(100 * col("n_as_long") >= settings.percent * col("size"))
            .groupBy("node", "size")
            .agg(sort_array(collect_set("block")).alias("blocks"))
        )
    return blocks.frame.withColumn("block", explode("blocks"))
