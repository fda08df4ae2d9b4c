"""NumPy hashing and ragged array helpers for executor-side kernels.

A ragged array is a flat array of values plus ``offsets``: row i is ``offsets[i]:offsets[i + 1]``.
"""

import numpy as np
import pyarrow as pa

from ledgerlens.functions.draws import mix64


def rolling_hashes(values: np.ndarray, window_size: int, span: int = 1) -> np.ndarray:
    """Hash each window of ``window_size`` positions, where each value covers ``span`` positions."""
    while span < window_size:
        step = min(span, window_size - span)
        values = mix64(values[:-step]) + values[step:]
        span += step
    return mix64(values)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def sliding_byte_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a view whose element i is the ``dtype`` value starting at byte i."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray((count,), dtype, data, strides=(1,))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal consecutive values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or -1 if not found."""
    if not len(sorted_array):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list column. Null lists count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(), sizes_to_offsets(sizes)
