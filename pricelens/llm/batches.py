"""Convert between Arrow batches and flat NumPy arrays inside a task.

Variable-length rows are stored as one array of values plus offsets (``bounds``): row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task processes this much text at a time, which limits its memory use.
CHUNK_BYTES = 4 << 20
# Added to each row's text size, so that empty texts also count towards the chunk size.
_ROW_OVERHEAD_BYTES = 64


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``CHUNK_BYTES`` of ``text``. No text is ever split."""
    buffered, bytes_left = [], CHUNK_BYTES
    for batch in batches:
        offsets = lengths_to_bounds(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + bytes_left), len(batch)
            )
            buffered.append(batch.slice(start, stop - start))
            bytes_left -= offsets[stop] - offsets[start]
            start = stop
            if bytes_left <= 0:
                yield pa.concat_batches(buffered)
                buffered, bytes_left = [], CHUNK_BYTES
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the exact sum of each row of integers or booleans."""
    return np.diff(lengths_to_bounds(values)[bounds])


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, ...]:
    """Return the values and bounds of a string or binary column, which must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each row's values as binary, which Spark transfers much faster than array elements."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
