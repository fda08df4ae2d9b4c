"""T-occurrence search over posting lists using DivideSkip (Li, Lu and Lu 2008).

A query returns the sets that occur in at least T of its posting lists. All but the L longest lists
are merged with a heap, skipping sets that cannot occur T - L times. The L longest lists are then
probed by binary search for the remaining candidates only. Each list entry is a bitmap over a page
of sets, so one heap step or probe handles up to 256 near-duplicates at once.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from ledgerlens.llm.arrays import offsets_to_row_indices, find_sorted_indices

# The cost of a probe relative to that of merging, as fitted in the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Posting lists over token sets, where set ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, page_size: int = 256):
        n_sets = len(offsets) - 1
        self._page_size = min(page_size, n_sets // 8 * 8 + 8)
        self._n_pages = n_sets // self._page_size + 1
        self._tokens, list_ids, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        page, bit = np.divmod(offsets_to_row_indices(offsets), self._page_size)
        self._entries, entry = np.unique(
            list_ids * self._n_pages + page, return_inverse=True
        )
        self._bitmaps = np.zeros(
            (len(self._entries) + 1, self._page_size // 8), np.uint8
        )
        np.bitwise_or.at(
            self._bitmaps, (entry, bit // 8), (128 >> bit % 8).astype(np.uint8)
        )
        self._starts = np.searchsorted(
            self._entries, np.arange(len(self._tokens) + 1) * self._n_pages
        )
        self._pages = (self._entries % self._n_pages).tolist()

    def search(
        self, query: np.ndarray, min_overlap: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of sets with at least ``min_overlap`` query tokens.

        Only sets with an id below ``id_limit`` are considered.
        """
        list_ids = find_sorted_indices(self._tokens, query)
        list_ids = list_ids[list_ids >= 0]
        matched_ids = [np.zeros(0, np.int64)]
        overlaps = [np.zeros(0, np.int64)]
        if len(list_ids) >= min_overlap and id_limit:
            list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
            optimal_n_long = min_overlap / (
                _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
            )
            n_long = min(int(optimal_n_long), min_overlap - 1)
            long_list_keys = list_ids[:n_long] * self._n_pages
            last_page = (id_limit - 1) // self._page_size
            for page, entries in self._merge_skip(
                list_ids[n_long:], min_overlap - n_long, last_page
            ):
                page_start = page * self._page_size
                short_counts = self._occurrences(entries)[: id_limit - page_start]
                candidates = np.flatnonzero(short_counts >= min_overlap - n_long)
                if len(candidates):
                    long_counts = self._occurrences(
                        find_sorted_indices(self._entries, long_list_keys + page)
                    )
                    total = short_counts[candidates] + long_counts[candidates]
                    matched_ids.append(page_start + candidates[total >= min_overlap])
                    overlaps.append(total[total >= min_overlap])
        return np.concatenate(matched_ids), np.concatenate(overlaps)

    def _occurrences(self, entries) -> np.ndarray:
        """Count the entries that contain each set of a page. Entry -1 is an empty bitmap."""
        return np.unpackbits(self._bitmaps[entries], axis=1).sum(axis=0, dtype=np.int32)

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, last_page: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield ``(page, entries)`` for each page found in at least ``min_count`` of the lists."""
        pages = self._pages
        cursors = zip(
            self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist()
        )
        heap = [(pages[entry], entry, end) for entry, end in cursors]
        heapq.heapify(heap)
        while len(heap) >= min_count and (page := heap[0][0]) <= last_page:
            popped = []
            while heap and heap[0][0] == page:
                popped.append(heapq.heappop(heap))
            if len(popped) >= min_count:
                yield page, [entry for _, entry, _ in popped]
                next_page = page + 1
            else:
                popped += [
                    heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))
                ]
                next_page = heap[0][0]
            for _, entry, end in popped:
                entry = bisect_left(pages, next_page, entry, end)
                if entry < end:
                    heapq.heappush(heap, (pages[entry], entry, end))
