"""Utilities for splitting and regrouping Arrow batches to keep per-task memory usage bounded."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from topicloom.llm.ragged import find_runs, slices_by_weight, expand_ranges
from topicloom.operators.arrays import split_to_binary

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 19

BATCH_BYTES = 1_000_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 16


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the Arrow batch size of the DataFrame's session at ``BATCH_BYTES``, unless a limit is already configured.

    Spark keeps several off-heap copies of each batch and Python keeps another, and neither releases that memory
    promptly. The default batch size uses hundreds of megabytes per core.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    return df


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a text column into row slices of about ``max_bytes``. Individual texts are never split."""
    return slices_by_weight(byte_lengths(texts) + _ROW_BYTES, max_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def buffer_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer the chunks from ``split_text_batches`` into lists of about ``target_bytes``.

    Useful for steps such as partial aggregation, whose output shrinks when they process more input at once.
    """
    chunks, buffered_bytes = [], 0
    for chunk in split_text_batches(batches):
        chunks.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= target_bytes:
            yield chunks
            chunks, buffered_bytes = [], 0
    if chunks:
        yield chunks


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to small chunks of texts. It must return one result per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return arrow_udf(apply_in_chunks, return_type)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their start offsets plus the end offset. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy the given byte ranges into an Arrow binary array."""
    return split_to_binary(data[expand_ranges(starts, lengths)], lengths)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def column_to_numpy(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Convert a column to a NumPy array. The column must not contain nulls."""
    return batch[name].to_numpy(zero_copy_only=False)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no group spans two batches. The input must be sorted by ``keys``."""
    pending = []
    for batch in batches:
        group_starts, _ = find_runs(*(column_to_numpy(batch, key) for key in keys))
        if len(group_starts) > 1:
            yield pa.concat_batches([*pending, batch[: group_starts[-1]]])
            pending = []
        if len(group_starts):
            pending.append(batch[group_starts[-1] :])
    if pending:
        yield pa.concat_batches(pending)
