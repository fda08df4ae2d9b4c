"""Benchmark decontamination using spaced seeds.

A document overlaps a benchmark item if they share a window of words, allowing for a few
substitutions. A seed is the hash of a window under a fixed mask that ignores some positions. The
masks are chosen so that at least one ignores all the substitutions, wherever they are, so using the
seed as a join key gives no false negatives. Each candidate match is then verified word by word.

Document seeds are prefiltered with a Bloom filter of the benchmark seeds, so only the hashed
windows of likely matches reach the join, never the text. Benchmark windows are deduplicated before
the join and verification, and each match is then expanded to all occurrences of its window.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lag,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from ledgerlens.errors import AnalysisError
from ledgerlens.functions.draws import mix64
from ledgerlens.llm.arrays import offsets_to_row_indices, to_list_array
from ledgerlens.llm.bitsets import collect_bitset, slot_column, slots
from ledgerlens.llm.documents import (
    ROW_KEY,
    materialize_lookup,
    map_slices,
    repartition_if_small,
    text_bytes,
    texts_by_key,
    exclude_rows,
)
from ledgerlens.llm.words import HashedWords, split_alphanumeric_words
from ledgerlens.scratch import Materialized, broadcast_if_small, materialize

_FILTER_PROBES = 4
_FILTER_BITS_PER_SEED = 64
_MAX_SLOT_BITS = 29

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OverlapRule:
    """Defines a match as ``window`` consecutive words of which at most ``substitutions`` differ.

    Case and punctuation are ignored. An item shorter than the window must match in full: with at
    most one substitution if it has at least ``min_words`` words, otherwise exactly. Warnings report
    the number of items below ``min_words``, which may match by chance, and of items with no words.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self):
        if not (
            0 <= self.substitutions <= self.window - 2
            and 0 < self.min_words <= self.window
        ):
            raise AnalysisError(f"No seeds can find the overlaps of {self}")

    def tolerance(self, size: int) -> int:
        """Return the substitutions allowed in a window, or shorter item, of ``size`` words."""
        if size == self.window:
            return self.substitutions
        return min(self.substitutions, 1) if size >= max(self.min_words, 2) else 0

    def masks(self, size: int | None = None) -> list[list[int]]:
        """Return the positions each mask selects in a window, or shorter item, of ``size`` words.

        Positions are assigned round-robin to ``tolerance(size) + 2`` groups. At least two groups
        then contain no substitutions, and there is one mask for every pair of groups.
        """
        size = size or self.window
        n_groups = self.tolerance(size) + 2
        return [
            [position for position in range(size) if position % n_groups in group_pair]
            for group_pair in combinations(range(n_groups), 2)
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the maximal overlaps between documents and benchmark items.

    The output columns are ``doc_id``, ``item_id``, ``doc_word``, ``item_word`` and ``n_words``.

    ``benchmark`` has an integer ``item_id`` and ``text``. Word offsets are zero-based. A window
    repeated in the benchmark matches at every occurrence, so a document that quotes a shared
    instruction overlaps every item containing it. Overlaps of duplicate rows are reported once.
    """
    overlaps = _merge_adjacent_windows(_find_item_matches(docs, benchmark, rule))
    return overlaps.select(
        "row_key.doc_id", "item_id", "doc_word", "item_word", "n_words"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return a contamination flag and overlap statistics for each row of ``docs``.

    The output columns are ``doc_id``, ``contaminated``, ``n_overlaps``, ``overlap_words`` and
    ``item_id``. The last two describe the longest overlap, with ties broken by smallest item id,
    and are 0 and null for clean rows. Null or empty texts on either side never match, and neither
    does an empty benchmark.

    Texts are never truncated. Duplicate rows and rows with null ids each get an output row, other
    columns are ignored, and empty input returns no rows.
    """
    longest_first = struct(-col("n_words"), "item_id")
    overlap_stats = (
        _merge_adjacent_windows(_find_item_matches(docs, benchmark, rule))
        .groupBy("row_key")
        .agg(
            count("*").alias("n_overlaps"),
            F.max("n_words").alias("overlap_words"),
            min_by("item_id", longest_first).alias("item_id"),
        )
    )
    rows = texts_by_key(docs).select("row_key").join(overlap_stats, "row_key", "left")
    return rows.select(
        "row_key.doc_id",
        col("n_overlaps").isNotNull().alias("contaminated"),
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("n_overlaps", "overlap_words")
        ],
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows of ``docs`` that overlap a benchmark item, evaluating each on its own text."""
    seeds = _benchmark_seeds(benchmark, rule)
    sizes = _window_sizes(benchmark, rule)
    return exclude_rows(docs, _find_matching_windows(docs, seeds, sizes, rule))


def _find_item_matches(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return one row per verified document window and matching benchmark item position."""
    seeds = materialize(_benchmark_seeds(benchmark, rule)).frame
    occurrences = materialize_lookup(
        seeds.select("window_id", "item_id", "item_word").distinct()
    )
    matches = _find_matching_windows(docs, seeds, _window_sizes(benchmark, rule), rule)
    # Materialize so Spark can split skewed join partitions when many documents match one window.
    return (
        materialize(matches.distinct())
        .frame.join(occurrences, "window_id")
        .drop("window_id")
    )


def _find_matching_windows(
    docs: DataFrame, seeds: DataFrame, sizes: list[int], rule: OverlapRule
) -> DataFrame:
    """Return document positions matching a distinct benchmark window, one row per shared seed."""
    masks = [mask for size in sizes for mask in rule.masks(size)]
    item_seeds = materialize(
        seeds.select("seed", "window_id", "item_window").distinct()
    )
    candidates = _document_seeds(docs, item_seeds, masks, rule.window).join(
        broadcast_if_small(item_seeds), "seed"
    )
    size = F.size("item_window")
    n_mismatches = sum(
        when(get("item_window", pos) != get("doc_window", pos), 1).otherwise(0)
        for pos in range(rule.window)
    )
    max_mismatches = get(lit([rule.tolerance(n) for n in range(rule.window + 1)]), size)
    matches = candidates.filter(
        (F.size("doc_window") >= size) & (n_mismatches <= max_mismatches)
    )
    return matches.select("row_key", "doc_word", "window_id", size.alias("size"))


def _merge_adjacent_windows(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows with the same document, item and alignment."""
    partition_cols = ["row_key", "item_id", "shift"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("doc_word")
    end = col("doc_word") + col("size")
    return (
        matches.withColumn("shift", col("doc_word") - col("item_word"))
        .withColumn("after_gap", col("doc_word") > lag(end).over(window_spec))
        .withColumn("overlap_no", count_if("after_gap").over(window_spec))
        .groupBy(*partition_cols, "overlap_no")
        .agg(
            F.min("doc_word").alias("doc_word"),
            F.min("item_word").alias("item_word"),
            (F.max(end) - F.min("doc_word")).alias("n_words"),
        )
    )


def _window_sizes(benchmark: DataFrame, rule: OverlapRule) -> list[int]:
    """Return the window sizes to search, logging warnings for short or empty items."""

    def compute_sizes(batch: pa.RecordBatch) -> dict:
        return {
            "size": np.minimum(
                split_alphanumeric_words(batch["text"].to_pylist()).counts, rule.window
            )
        }

    texts = benchmark.select(text_bytes(benchmark).alias("text"))
    size_counts = dict(
        map_slices(texts, compute_sizes, "size long").groupBy("size").count().collect()
    )
    if n_empty := size_counts.pop(0, 0):
        log.warning(
            "Benchmark items too short to search, as they have no word: %d", n_empty
        )
    if n_short := sum(n for size, n in size_counts.items() if size < rule.min_words):
        message = (
            "Benchmark items of fewer than %d words, which may match by chance: %d"
        )
        log.warning(message, rule.min_words, n_short)
    return sorted(size_counts) or [rule.window]


def _benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compute the seeds of every benchmark window. Identical windows share a ``window_id``."""

    def compute_item_seeds(batch: pa.RecordBatch) -> dict:
        words = split_alphanumeric_words(batch["text"].to_pylist())
        item_indices = offsets_to_row_indices(words.bounds)
        sizes = np.minimum(words.counts, rule.window)[item_indices]
        window_fits = (
            words.bounds[item_indices + 1] - np.arange(len(item_indices)) >= sizes
        )
        masks, starts_by_mask = [], []
        for size in np.union1d(sizes, [rule.window]).tolist():
            masks += rule.masks(size)
            starts_by_mask += [np.flatnonzero(window_fits & (sizes == size))] * (
                len(masks) - len(starts_by_mask)
            )
        seeds = [
            seeds[starts]
            for seeds, starts in zip(
                _compute_seeds(words, masks, rule.window), starts_by_mask
            )
        ]
        starts = np.concatenate(starts_by_mask)
        return {
            "item_id": batch["item_id"].take(item_indices[starts]),
            "item_word": starts - words.bounds[item_indices[starts]],
            "seed": np.concatenate(seeds).view(np.int64),
            "item_window": _extract_windows(words, starts, rule.window),
        }

    item_id = benchmark["item_id"].cast("long")
    items = benchmark.select(
        item_id.alias("item_id"), text_bytes(benchmark).alias("text")
    )
    schema = "item_id long, item_word long, seed long, item_window array<long>"
    item_seeds = map_slices(items, compute_item_seeds, schema, 1 << 17)
    return item_seeds.withColumn("window_id", xxhash64("item_window"))


def _document_seeds(
    docs: DataFrame, item_seeds: Materialized, masks: list[list[int]], window_size: int
) -> DataFrame:
    """Return document seeds that pass a Bloom filter (at most 64 MB) of the benchmark seeds."""
    slot_bits = min(
        ((item_seeds.n_rows + 1) * _FILTER_BITS_PER_SEED).bit_length(), _MAX_SLOT_BITS
    )
    bit = explode(slot_column(col("seed"), _FILTER_PROBES, slot_bits))
    bloom = collect_bitset(item_seeds.frame.select(bit.alias("bit")), 1 << slot_bits)

    def is_bit_set(seeds: np.ndarray, probe: int) -> np.ndarray:
        slot = slots(seeds, probe, slot_bits)
        return ((bloom.take(slot >> 3) >> (slot.astype(np.uint8) & 7)) & 1).view(bool)

    def compute_doc_seeds(batch: pa.RecordBatch) -> dict:
        words = split_alphanumeric_words(batch["text"].to_pylist())
        starts_by_mask, candidate_seeds = [], []
        for seeds in _compute_seeds(words, masks, window_size):
            starts = np.flatnonzero(is_bit_set(seeds, 0))
            for probe in range(1, _FILTER_PROBES):
                starts = starts[is_bit_set(seeds[starts], probe)]
            starts_by_mask.append(starts)
            candidate_seeds.append(seeds[starts])
        starts = np.concatenate(starts_by_mask)
        doc_indices = words.text_of(starts)
        return {
            "row_key": batch["row_key"].take(doc_indices),
            "doc_word": starts - words.bounds[doc_indices],
            "seed": np.concatenate(candidate_seeds).view(np.int64),
            "doc_window": _extract_windows(words, starts, window_size),
        }

    schema = f"{ROW_KEY}, doc_word long, seed long, doc_window array<long>"
    return map_slices(
        repartition_if_small(texts_by_key(docs)), compute_doc_seeds, schema, 1 << 18
    )


def _compute_seeds(
    words: HashedWords, masks: list[list[int]], window_size: int
) -> Iterator[np.ndarray]:
    """Yield one array per mask, containing the seed of the window starting at each word."""
    padded = np.concatenate([words.hashes, np.zeros(window_size, np.uint64)])
    factors = mix64(np.arange(window_size, dtype=np.uint64)) | 1
    terms = [
        padded[pos : pos - window_size] * factors[pos] for pos in range(window_size)
    ]
    for mask in masks:
        yield sum(terms[pos] for pos in mask)


def _extract_windows(
    words: HashedWords, starts: np.ndarray, window_size: int
) -> pa.ListArray:
    """Return the window of word hashes at each start offset, truncated at the end of its text."""
    positions = starts[:, None] + np.arange(window_size)
    in_bounds = positions < words.bounds[words.text_of(starts) + 1, None]
    offsets = np.concatenate([[0], in_bounds.sum(axis=1).cumsum()])
    return to_list_array(words.hashes[positions[in_bounds]].view(np.int64), offsets)
