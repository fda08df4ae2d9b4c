"""Blockwise suffix sorting with a difference cover (Kärkkäinen 2007).

For any two positions, some shift smaller than the period moves both into the cover sample. Once the
sampled suffixes are ranked, two suffixes that match in their first period can be ordered with one
rank comparison, regardless of their common prefix length. Only the sample (9 of every 64 positions)
is ranked over the whole text; all other suffixes are sorted one block at a time.
"""

from collections.abc import Iterator

import numpy as np

from ledgerlens.llm.arrays import sliding_byte_view, offsets_to_row_indices, run_offsets

# A minimum-size set of residues modulo 64 whose pairwise differences cover every residue.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_SAMPLED_AFTER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFT = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts suffixes of ``text`` by their first ``depth`` bytes. Each must be at least that long."""

    def __init__(self, text: bytes, depth: int):
        n_periods = max(depth - PERIOD + 1, 0) // PERIOD
        padded = text + bytes((n_periods + 3) * PERIOD)
        self._leads = sliding_byte_view(padded, f"S{min(depth, 8)}")
        self._heads = sliding_byte_view(padded, f"S{min(depth, PERIOD)}")
        self._tails = sliding_byte_view(padded, f"S{depth - n_periods * PERIOD}")[
            n_periods * PERIOD :
        ]
        self._sample_ranks = _rank_sample(padded, n_periods)

    def sorted_blocks(
        self, suffixes: np.ndarray, block_size: int = 1 << 16
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield consecutive blocks of the suffix array, each with the offsets of its tie groups."""
        prefixes = self._leads[suffixes]
        splitters = np.sort(prefixes[:: max(block_size // 16, 1)])[16::16]
        block_ids = np.searchsorted(splitters, prefixes)
        for block_id in range(len(splitters) + 1):
            yield self._sort_block(suffixes[block_ids == block_id])

    def _sort_block(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first period, then run a vectorized quicksort over all tie groups at once."""
        prefix_order, group_ids = _sort_strings(self._heads, suffixes)
        order = suffixes[prefix_order]
        offsets = run_offsets(group_ids)
        rank = offsets[group_ids]
        unsorted = np.flatnonzero(np.diff(offsets)[group_ids] > 1)
        while len(unsorted):
            offsets = run_offsets(rank[unsorted])
            group_ids = offsets_to_row_indices(offsets)
            members = order[unsorted]
            cmp = self._compare(
                members, members[(offsets[:-1] + offsets[1:]) // 2][group_ids]
            )
            partition_ids = 3 * group_ids + cmp
            permutation = np.argsort(partition_ids, kind="stable")
            offsets = run_offsets(partition_ids[permutation])
            group_ids = offsets_to_row_indices(offsets)
            order[unsorted], rank[unsorted] = (
                members[permutation],
                unsorted[offsets[group_ids]],
            )
            unsorted = unsorted[
                (cmp[permutation] != 0) & (np.diff(offsets)[group_ids] > 1)
            ]
        return order, run_offsets(rank)

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that match in their first period, returning -1, 0 or 1."""
        shift = _SHIFT[left % PERIOD, right % PERIOD]
        cmp = np.sign(
            self._sample_rank(left + shift) - self._sample_rank(right + shift)
        )
        tied = np.flatnonzero((cmp == 0) & (left != right))
        left_tail = self._tails[left[tied]]
        right_tail = self._tails[right[tied]]
        cmp[tied] = (left_tail > right_tail).astype(np.int8) - (left_tail < right_tail)
        return cmp

    def _sample_rank(self, positions: np.ndarray) -> np.ndarray:
        return self._sample_ranks[positions // PERIOD, _COVER_INDEX[positions % PERIOD]]


def _rank_sample(text: bytes, n_periods: int) -> np.ndarray:
    """Rank the sampled suffixes by their first ``n_periods`` periods using prefix doubling.

    The result has one row per period of the text and one column per member of the cover.
    """
    sample = np.arange(0, len(text) - 2 * PERIOD, PERIOD)[:, None] + np.array(
        DIFFERENCE_COVER
    )
    ranks = np.zeros(sample.size, np.int64)
    if n_periods:
        order, dense_ranks = _sort_strings(
            sliding_byte_view(text, f"S{PERIOD}"), sample.ravel()
        )
        ranks[order] = dense_ranks
    ranked_periods = 1
    while ranked_periods < n_periods:
        step = min(ranked_periods, n_periods - ranked_periods)
        shift = step * len(DIFFERENCE_COVER)
        ranks = np.unique(
            ranks[:-shift] * sample.size + ranks[shift:], return_inverse=True
        )[1]
        ranked_periods += step
    return ranks.reshape(-1, len(DIFFERENCE_COVER))


def _sort_strings(
    strings: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the argsort of ``strings[positions]`` and the dense ranks in sorted order."""
    keys = strings[positions]
    order = np.argsort(keys)
    return order, offsets_to_row_indices(run_offsets(keys[order]))
