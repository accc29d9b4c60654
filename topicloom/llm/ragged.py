"""Executor-side NumPy helpers for ragged arrays, stored as consecutive runs of elements in a flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from topicloom.operators.arrays import starts_of


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.arange(lengths.sum()) + np.repeat(starts - starts_of(lengths), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total weight, excluding the last row, is less than ``limit``."""
    starts, _ = find_runs(starts_of(weights) // limit)
    for start, stop in pairwise([*starts.tolist(), len(weights)]):
        yield slice(start, stop)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    If key and position fit into 64 bits together, sorting the packed values is several times faster than ``argsort``.
    """
    position_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64)
    packed <<= position_bits
    packed |= np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    packed.sort()
    packed &= (1 << position_bits) - 1
    return packed.view(np.int64)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges, and return the result in ascending order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.r_[True, has_gap]], ends[np.r_[has_gap, True]]


def merge_within_runs(
    starts: np.ndarray, ends: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ranges like ``merge_ranges``, but keep those that only touch at a run boundary separate."""
    padding = np.searchsorted(run_starts, starts, "right")
    starts, ends = merge_ranges(starts + padding, ends + padding)
    padding = np.searchsorted(
        run_starts + np.arange(1, len(run_starts) + 1), starts, "right"
    )
    return starts - padding, ends - padding
