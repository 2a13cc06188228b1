"""Ragged arrays for use within a task: variable-length rows stored as flat values and row bounds.

Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``. This matches Arrow's layout, so conversion does
not need to copy the values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Ragged = tuple[np.ndarray, np.ndarray]
Batches = Iterable[pa.RecordBatch]


def chunk_batches(
    batches: Batches, column: str, n_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with at most ``n_bytes`` of ``column`` plus one row, to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, end in pairwise(
            run_bounds(bounds_from_lengths(sizes)[:-1] // n_bytes)
        ):
            yield batch.slice(start, end - start)
        _release_freed_memory()


def _release_freed_memory() -> None:
    """Release unused memory, since a reused worker's allocators would retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all ``keys`` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = bounds_from_lengths(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def take_rows(values: np.ndarray, bounds: np.ndarray, indices: np.ndarray) -> Ragged:
    """Return the rows at ``indices``, in the given order."""
    starts = bounds[indices]
    lengths = bounds[indices + 1] - starts
    return values[concat_ranges(starts, lengths)], bounds_from_lengths(lengths)


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: str = "u1") -> Ragged:
    """View a string or binary column as a ragged array of ``dtype``. Nulls are not supported."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array. The inverse of ``from_binary``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
