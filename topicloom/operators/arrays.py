"""NumPy and Arrow array helpers for code that runs inside Spark tasks.

Ragged data is stored flat, as consecutive *runs* of elements with an array of their ``lengths``.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate number of elements processed per chunk. Bounds the memory used by intermediate results.
CHUNK_ELEMENTS = 32_768


def run_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def starts_of(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each run."""
    return run_offsets(lengths)[:-1]


def chunk_runs(lengths: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Group whole runs into chunks of about ``CHUNK_ELEMENTS`` elements, yielding (run slice, element slice) pairs."""
    offsets = run_offsets(lengths)
    bounds = [
        *np.flatnonzero(np.diff(offsets[:-1] // CHUNK_ELEMENTS, prepend=-1)),
        len(lengths),
    ]
    for start, end in pairwise(bounds):
        yield slice(start, end), slice(offsets[start], offsets[end])


def split_to_lists(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Split flat values into one list per run."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(lengths), pa.int32()), values)


def split_to_binary(rows: np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Pack each run of rows into one binary value. Spark copies binary values in bulk, but lists element by element."""
    data = np.ascontiguousarray(rows)
    row_bytes = data.itemsize * int(np.prod(data.shape[1:]))
    offsets = pa.array(run_offsets(lengths) * row_bytes, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(data)]
    )


def concat_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the binary values of a column into one flat array."""
    values = column.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data[start:end], dtype)


def matrix_to_byte_planes(matrix: np.ndarray) -> bytes:
    """Byte-shuffle doubles: all first bytes, then all second bytes, and so on. Grouped exponents compress well."""
    return (
        np.ascontiguousarray(matrix, np.float64)
        .reshape(-1, 1)
        .view(np.uint8)
        .T.copy()
        .tobytes()
    )


def byte_planes_to_matrix(planes: bytes, width: int) -> np.ndarray:
    """Losslessly decode the output of ``matrix_to_byte_planes`` into a matrix with ``width`` columns."""
    return (
        np.column_stack(np.frombuffer(planes, np.uint8).reshape(8, -1))
        .view(np.float64)
        .reshape(-1, width)
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert each row of a matrix to a list."""
    n_rows, width = matrix.shape
    return split_to_lists(matrix.ravel(), np.full(n_rows, width))


def lists_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Stack lists of ``width`` numbers as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sum_rows_by(index: np.ndarray, matrix: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows of a matrix into ``size`` output rows, grouped by ``index`` (scatter-add)."""
    return np.column_stack([np.bincount(index, column, size) for column in matrix.T])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the output function of the SplitMix64 generator (Steele et al., OOPSLA 2014)."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)
