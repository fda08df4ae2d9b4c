"""Exact substring deduplication based on sorting the suffixes of the whole corpus.

A substring of ``min_bytes`` is duplicated when adjacent suffix array entries share a prefix of that
length. The full suffix array is never built. Suffixes are bucketed by content (``suffix_buckets``),
and the buckets are sorted blockwise with a difference cover (``suffix_sorting``):

1. Count suffix runs per bucket without shuffling text. An anchor seen once has no duplicates.
2. Count the remaining runs by digest. A run whose digest repeats is duplicated in full.
3. For buckets containing a unique run, extract each distinct run's text from one document.
4. Split oversized buckets using longer anchors, sort the buckets, and record matching suffixes.
5. Map the duplicate runs and matching ranges back to their documents and merge them into spans.

The amount of text extracted, split and sorted therefore does not grow with the duplicate count.
Whole runs are compared by cryptographic digest; all other strings are compared byte for byte.
"""

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from ledgerlens.llm.arrays import sizes_to_offsets, concat_ranges
from ledgerlens.llm.documents import (
    ROW_KEY,
    checkpoint_and_free_shuffles,
    map_slices,
    prefilter_by_id,
    slice_batches,
    repartition_if_small,
    texts_by_key,
)
from ledgerlens.llm.suffix_buckets import anchor_lengths, split_into_runs
from ledgerlens.llm.suffix_sorting import SuffixSorter
from ledgerlens.scratch import Materialized, Spool, broadcast_if_small, materialize
from ledgerlens.session import shuffle_partitions

_RUNS = f"{ROW_KEY}, start long, anchor long, recurs boolean, text binary"
_BLOCK_BYTES = 1 << 17
_DIGEST_BYTES = 16


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, bucket_runs: int = 4000
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` from each document.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per input row.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs at another
    position, in the same or another document. All occurrences are removed, including the first.
    ``spans`` are the maximal removed ranges, as UTF-8 byte offsets ``start`` and ``end``, so
    ``kept`` may contain partial characters. Nothing is removed from null, empty or shorter texts.
    Repeated rows count as duplicates of each other.

    ``bucket_runs`` is the number of distinct runs above which a bucket is split. It limits task
    memory and does not affect the result.

    Rows with a null id are processed normally. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.
    """

    def remove_spans(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        spans = [doc_spans or [] for doc_spans in batch["spans"].to_pylist()]
        cleaned = []
        for text, doc_spans in zip(texts, spans):
            offsets = [
                0,
                *(offset for span in doc_spans for offset in span.values()),
                len(text),
            ]
            cleaned.append(
                b"".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
        doc_id = batch["row_key"].field("doc_id")
        return {
            "doc_id": doc_id,
            "n_bytes": list(map(len, texts)),
            "spans": spans,
            "kept": cleaned,
        }

    texts = texts_by_key(docs)
    duplicate_spans = _find_duplicate_spans(texts, min_bytes, bucket_runs)
    candidates, non_candidates = prefilter_by_id(
        texts, duplicate_spans, "row_key.doc_id"
    )
    texts_with_spans = candidates.join(
        broadcast_if_small(duplicate_spans), "row_key", "left"
    )
    texts_with_spans = texts_with_spans.unionByName(
        non_candidates, allowMissingColumns=True
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_slices(texts_with_spans, remove_spans, schema, 4 << 20)


def _find_duplicate_spans(
    texts: DataFrame, depth: int, bucket_runs: int
) -> Materialized:
    """Return sorted ``spans`` per ``row_key`` with duplicates. ``n_rows`` holds the span count."""
    location = F.min(struct("row_key", "start", "size", "recurs")).alias("place")
    copy_count = count("*").alias("copies")
    with (
        _find_shared_anchor_runs(texts, depth) as shared_runs,
        checkpoint_and_free_shuffles(
            shared_runs.groupBy("anchor", "digest").agg(copy_count, location)
        ) as distinct_runs,
    ):
        duplicate_runs = shared_runs.join(
            distinct_runs.filter("copies > 1"), "digest", "left_semi"
        ).select(
            "row_key", "start", (col("start") + col("size") + depth - 1).alias("end")
        )
        runs, spools = _split_crowded(
            _runs_to_sort(texts, distinct_runs, depth), depth, bucket_runs
        )
        runs = runs.withColumn("digest", unhex(sha2("text", 256)))
        repeated_ranges = runs.join(
            _find_repeated_ranges(runs, depth), "digest"
        ).select(
            "row_key",
            (col("start") + col("first")).alias("start"),
            (col("start") + col("last") + depth).alias("end"),
        )
        spans = materialize(
            _merge_spans(duplicate_runs.union(repeated_ranges)),
            n_spans=F.sum(F.size("spans")),
        )
    for spool in spools:
        spool.release()
    return spans._replace(n_rows=spans.stats["n_spans"] or 0)


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into ``spans`` for each ``row_key``."""
    window = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span_no", count_if("after_gap").over(window))
        .groupBy("row_key", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("row_key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _find_shared_anchor_runs(texts: DataFrame, depth: int) -> Spool:
    """Return the location and ``digest`` of each run whose anchor repeats in the corpus."""

    def compute_runs(batch: pa.RecordBatch) -> dict:
        runs = split_into_runs(
            batch["text"].to_pylist(), depth, anchor_lengths(depth)[0]
        )
        run_texts = _pieces(batch, runs.text_no, runs.start, runs.size + depth - 1)
        digests = [
            blake2b(run_text, digest_size=_DIGEST_BYTES).digest()
            for run_text in run_texts
        ]
        return runs._asdict() | {
            "row_key": batch["row_key"].take(runs.text_no),
            "digest": digests,
        }

    schema = (
        f"{ROW_KEY}, start long, size long, anchor long, digest binary, recurs boolean"
    )
    occurrences = F.sum(1 + col("recurs").cast("int")).alias("n")
    with (
        checkpoint_and_free_shuffles(
            map_slices(repartition_if_small(texts), compute_runs, schema, 4 << 20)
        ) as all_runs,
        checkpoint_and_free_shuffles(
            all_runs.groupBy("anchor").agg(occurrences).filter("n > 1")
        ) as shared_anchors,
    ):
        return checkpoint_and_free_shuffles(
            all_runs.join(shared_anchors, "anchor", "left_semi")
        )


def _runs_to_sort(texts: DataFrame, distinct_runs: DataFrame, depth: int) -> Spool:
    """Return the distinct runs, with their text, from buckets where some run occurs only once."""

    def extract_runs(batch: pa.RecordBatch) -> dict:
        text_idx = batch["runs"].value_parent_indices()
        start, size, anchor, recurs = batch["runs"].flatten().flatten()
        run_texts = _pieces(
            batch, text_idx.to_numpy(), start.to_numpy(), size.to_numpy() + depth - 1
        )
        location = {"row_key": batch["row_key"].take(text_idx), "start": start}
        return location | {"anchor": anchor, "recurs": recurs, "text": run_texts}

    run = struct("start", "size", "anchor", "recurs")
    runs_by_doc = checkpoint_and_free_shuffles(
        distinct_runs.join(
            distinct_runs.filter("copies = 1").select("anchor"), "anchor", "left_semi"
        )
        .select("anchor", "place.*")
        .groupBy("row_key")
        .agg(sort_array(collect_list(run)).alias("runs"))
    )
    with runs_by_doc as runs:
        materialized_runs = Materialized(runs, runs.count(), {})
        candidates = prefilter_by_id(
            texts, materialized_runs, "row_key.doc_id"
        ).suspects
        return checkpoint_and_free_shuffles(
            map_slices(candidates.join(runs, "row_key"), extract_runs, _RUNS)
        )


def _split_crowded(
    runs: Spool, depth: int, bucket_runs: int
) -> tuple[DataFrame, list[Spool]]:
    """Split buckets with over ``bucket_runs`` distinct runs. Return all runs and their spools.

    Skew arises at the boundaries of a common passage, where the documents diverge. Each longer
    anchor separates most of those suffixes; the longest leaves one distinct string per bucket.
    """
    finalized_dfs, spools = [], [runs]
    for anchor_length in anchor_lengths(depth)[1:]:
        current = spools[-1].frame
        sizes = current.groupBy("anchor").agg(
            count_distinct(xxhash64("text")).alias("n")
        )
        oversized = materialize(sizes.filter(col("n") > bucket_runs).select("anchor"))
        if not oversized.n_rows:
            break
        finalized_dfs.append(
            current.join(broadcast_if_small(oversized), "anchor", "left_anti")
        )
        to_split = current.join(broadcast_if_small(oversized), "anchor", "left_semi")
        spools.append(
            checkpoint_and_free_shuffles(_resplit_runs(to_split, depth, anchor_length))
        )
    return reduce(DataFrame.unionByName, finalized_dfs, spools[-1].frame), spools


def _resplit_runs(runs: DataFrame, depth: int, anchor_length: int) -> DataFrame:
    def resplit_batch(batch: pa.RecordBatch) -> dict:
        subruns = split_into_runs(batch["text"].to_pylist(), depth, anchor_length)
        return {
            "row_key": batch["row_key"].take(subruns.text_no),
            "start": batch["start"].to_numpy()[subruns.text_no] + subruns.start,
            "anchor": subruns.anchor,
            "recurs": subruns.recurs,
            "text": _pieces(
                batch, subruns.text_no, subruns.start, subruns.size + depth - 1
            ),
        }

    # Similar runs compress so well that size-based partitioning would give them to only a few tasks.
    repartitioned = runs.repartition(
        shuffle_partitions(runs.sparkSession), "row_key", "start"
    )
    return map_slices(repartitioned, resplit_batch, _RUNS)


def _pieces(batch: pa.RecordBatch, text_idx, start, n_bytes) -> list[bytes]:
    texts = batch["text"].to_pylist()
    ranges = zip(text_idx.tolist(), start.tolist(), (start + n_bytes).tolist())
    return [texts[idx][begin:end] for idx, begin, end in ranges]


def _find_repeated_ranges(runs: DataFrame, depth: int) -> DataFrame:
    """Return the ``first`` and ``last`` offset of each repeated suffix range, by run ``digest``."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_bucket(batches):
            texts = block["text"].to_pylist()
            offsets = sizes_to_offsets([len(text) for text in texts])
            copy_counts = (
                block["count"]
                .to_numpy()
                .clip(max=2)
                .astype(np.int8)
                .repeat(np.diff(offsets))
            )
            suffixes = concat_ranges(offsets[:-1], np.diff(offsets) - depth + 1)
            is_repeated = np.zeros(offsets[-1], bool)
            for order, tie_offsets in SuffixSorter(
                b"".join(texts), depth
            ).sorted_blocks(suffixes):
                occurrences = np.diff(sizes_to_offsets(copy_counts[order])[tie_offsets])
                is_repeated[order] = (occurrences > 1).repeat(np.diff(tie_offsets))
            is_continuation = is_repeated & np.roll(is_repeated, 1)
            is_continuation[offsets[:-1]] = False
            first = np.flatnonzero(is_repeated & ~is_continuation)
            last = np.flatnonzero(is_repeated & ~np.roll(is_continuation, -1))
            run_idx = np.searchsorted(offsets, first, side="right") - 1
            digest = block["digest"].take(run_idx)
            run_start = offsets[run_idx]
            yield pa.record_batch(
                {"digest": digest, "first": first - run_start, "last": last - run_start}
            )

    # After splitting, most runs of near-duplicates are alone in their bucket and cannot match.
    occurrences = F.sum(col("count") + col("recurs").cast("int"))
    # Set the partition count explicitly, or Spark would coalesce by size into too few tasks.
    return (
        runs.groupBy("anchor", "digest", "text")
        .agg(count("*").alias("count"), bool_or("recurs").alias("recurs"))
        .repartition(shuffle_partitions(runs.sparkSession), "anchor")
        .withColumn("n", occurrences.over(Window.partitionBy("anchor")))
        .filter("n > 1")
        .sortWithinPartitions("anchor")
        .mapInArrow(sort_buckets, "digest binary, first long, last long")
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted runs into small batches without splitting any bucket."""
    pending: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, _BLOCK_BYTES):
        anchors = batch["anchor"].to_numpy()
        last_bucket_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_bucket_start or (
            pending and pending[-1]["anchor"][-1].as_py() != anchors[0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_bucket_start)])
            pending = []
        pending.append(batch.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)
