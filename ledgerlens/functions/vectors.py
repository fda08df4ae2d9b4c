"""Executor-side conversions between Arrow list columns and NumPy matrices."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_CACHE_LINE_BYTES = 64
# Up to this many multiplications, OpenBLAS uses both operands directly instead of copying them.
_DIRECT_MATMUL_LIMIT = 1_000_000


class Workspace:
    """A pool of SIMD-aligned buffers that a task reuses across batches.

    Large temporary arrays are returned to the operating system when freed, and mapping the memory
    again can take as long as the computation itself.
    """

    def __init__(self):
        self._buffers: dict[str, np.ndarray] = {}

    def array(self, name: str, shape: tuple[int, ...], dtype=float) -> np.ndarray:
        """Return an uninitialized array, reusing the buffer for ``name`` if it is large enough."""
        n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
        if name not in self._buffers or len(self._buffers[name]) < n_bytes:
            padded = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
            self._buffers[name] = padded[-padded.ctypes.data % _CACHE_LINE_BYTES :]
        return np.ndarray(shape, dtype, self._buffers[name])

    def copy(self, name: str, values: np.ndarray) -> np.ndarray:
        out = self.array(name, values.shape, values.dtype)
        out[...] = values
        return out

    def zeros(self, name: str, shape: tuple[int, ...], dtype=float) -> np.ndarray:
        out = self.array(name, shape, dtype)
        out.fill(0)
        return out


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy vector to an Arrow numeric array, or a matrix to a list array."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def times(
    rows: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``rows @ matrix`` so that identical rows give identical results in any batch.

    BLAS rounds differently for single-row input, so a single row is duplicated first. ``out`` is an
    optional buffer with the result's shape and is not always used.
    """
    if len(rows) > 1:
        return np.matmul(rows, matrix, out=out)
    return (np.repeat(rows, 2, axis=0) @ matrix)[..., :1, :]


def matmul_into(out: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` for narrow matrices, in balanced row blocks to avoid BLAS copies."""
    n_rows = left.shape[-2]
    block_rows = max(1, _DIRECT_MATMUL_LIMIT // (right.shape[-2] * right.shape[-1]))
    if n_rows <= block_rows or block_rows < right.shape[-1] // 2:
        return np.matmul(left, right, out=out)
    for rows in chunk_slices(
        n_rows, math.ceil(n_rows / math.ceil(n_rows / block_rows))
    ):
        np.matmul(left[..., rows, :], right, out=out[..., rows, :])
    return out


def chunk_slices(n_rows: int, chunk_size: int) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def map_vectors(
    df: DataFrame,
    column: str,
    kernel: Callable[[np.ndarray], Sequence[np.ndarray]],
    result_schema: str,
    keep_input: bool = False,
    chunk_rows: int = 256,
) -> DataFrame:
    """Apply ``kernel`` to a vector column as a matrix and append the ``result_schema`` columns.

    The vector column is dropped unless ``keep_input`` is set. The kernel runs on chunks small
    enough for its working set to stay in the CPU cache.
    """
    passthrough_fields = [
        field for field in df.schema if keep_input or field.name != column
    ]
    schema = StructType(passthrough_fields + StructType.fromDDL(result_schema).fields)
    names = schema.names
    passthrough_names = [field.name for field in passthrough_fields]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch[column])
            chunk_results = [
                kernel(matrix[rows]) for rows in chunk_slices(len(matrix), chunk_rows)
            ]
            results = [to_arrow(np.concatenate(parts)) for parts in zip(*chunk_results)]
            yield pa.record_batch(
                batch.select(passthrough_names).columns + results, names=names
            )

    return df.mapInArrow(map_batches, schema)
