"""Text spans as Arrow columns: lists of half-open UTF-8 byte ranges ``(start, end)``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.llm.batches import flatten_bytes
from topicloom.operators.arrays import split_to_binary, split_to_lists

SPANS_TYPE = "array<struct<start: long, end: long>>"


def group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, text_starts: np.ndarray
) -> pa.ListArray:
    """Convert sorted ranges in the concatenated texts to one list of spans per text."""
    row_indices = np.searchsorted(text_starts, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - text_starts[row_indices], ends - text_starts[row_indices]],
        ["start", "end"],
    )
    return split_to_lists(spans, np.bincount(row_indices, minlength=len(text_starts)))


def flatten_spans(
    spans: pa.ListArray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to ranges in the concatenated texts. Null lists are treated as empty."""
    base_offsets = text_starts[pc.list_parent_indices(spans).to_numpy()]
    starts, ends = (
        column.to_numpy() + base_offsets for column in spans.flatten().flatten()
    )
    return starts, ends


def remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Return the bytes of each text with its spans removed. Spans must be sorted and disjoint."""
    data, offsets = flatten_bytes(texts)
    starts, ends = flatten_spans(spans, offsets)
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    n_removed = np.bincount(
        pc.list_parent_indices(spans).to_numpy(), ends - starts, len(texts)
    ).astype(np.int64)
    return split_to_binary(data[keep_mask], np.diff(offsets) - n_removed)
