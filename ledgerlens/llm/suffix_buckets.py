"""Bucket suffixes so that those with the same first ``depth`` bytes share a bucket.

A suffix's bucket key is its anchor (minimizer): the minimum hash of the fixed-length substrings in
its first ``depth`` bytes. Adjacent suffixes usually share an anchor, so they are shuffled together
as one run of text, which costs a few bytes per suffix instead of ``depth`` bytes.
"""

from typing import NamedTuple

import numpy as np

from ledgerlens.llm.arrays import (
    sliding_byte_view,
    sizes_to_offsets,
    rolling_hashes,
    rolling_min,
)

_STRIDE = 1 << 15
_MAX_RUN_LENGTH = 1 << 11


class SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes that belong to the same text and bucket.

    ``recurs`` is true if the anchor occurs again within the run, a necessary condition for the run
    to contain an internal repeat. A run spans ``size + depth - 1`` bytes.
    """

    text_no: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def anchor_lengths(depth: int) -> list[int]:
    """Return increasing anchor lengths, ending at ``depth``. Longer anchors give finer buckets."""
    lengths = [max(depth * 8 // 25, 1)]
    while lengths[-1] < depth:
        lengths.append(depth - (depth - lengths[-1]) // 7)
    return lengths


def split_into_runs(texts: list[bytes], depth: int, anchor_length: int) -> SuffixRuns:
    """Assign every suffix of at least ``depth`` bytes in ``texts`` to exactly one run."""
    data = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    suffix_ends = np.maximum(text_offsets[1:] - depth + 1, text_offsets[:-1])
    split_points = np.sort(np.concatenate([text_offsets, suffix_ends]))
    chunks = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    for offset in range(0, len(data) - depth + 1, _STRIDE):
        hashes = _substring_hashes(
            data[offset : offset + _STRIDE + depth - 1], anchor_length
        )
        anchors = rolling_min(hashes, depth - anchor_length + 1)
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        first, last = np.searchsorted(split_points, [offset, offset + len(anchors)])
        is_run_start[split_points[first:last] - offset] = True
        window_starts = np.arange(0, len(anchors), _MAX_RUN_LENGTH // 2)
        is_run_start[
            window_starts[~np.logical_or.reduceat(is_run_start, window_starts)]
        ] = True
        starts = np.flatnonzero(is_run_start)
        is_repeat = (hashes[depth - anchor_length :] == anchors) & ~is_run_start
        chunks.append(
            (
                offset + starts,
                anchors[starts],
                np.logical_or.reduceat(is_repeat, starts),
            )
        )
    starts, anchors, recurs = map(np.concatenate, zip(*chunks))
    sizes = np.diff(starts, append=len(data) - depth + 1)
    text_idx = np.searchsorted(text_offsets, starts, side="right") - 1
    runs = SuffixRuns(
        text_idx, starts - text_offsets[text_idx], sizes, anchors.view(np.int64), recurs
    )
    return SuffixRuns(*(column[starts < suffix_ends[text_idx]] for column in runs))


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    return rolling_hashes(
        sliding_byte_view(data, f"<u{width}").astype(np.uint64), length, width
    )
