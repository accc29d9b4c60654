"""Digit extraction and sort passes for radix sorting suffixes by their first ``length`` bytes.

Those bytes are the suffix's *window*. A window's leading digit is its minimizer (Roberts et al., Bioinformatics
2004): the smallest hash among its k-mers, where k is a third of ``length``. Equal windows get the same digit, digits
are evenly distributed for any alphabet, and adjacent windows usually share a digit, so a whole *run* of them can be
shuffled as one record. The remaining digits are the window's raw bytes, eight at a time.
"""

from typing import NamedTuple

import numpy as np

from topicloom.llm.batches import uint64_windows
from topicloom.llm.ragged import run_start_mask, find_runs

# Number of windows per chunk when computing leading digits, sized so the hashes fit in the CPU cache.
_CHUNK_WINDOWS = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowRuns(NamedTuple):
    """Runs of consecutive windows sharing a leading ``digit``, each with ``n_sources`` distinct minimizer positions."""

    first: np.ndarray
    n_windows: np.ndarray
    digit: np.ndarray
    n_sources: np.ndarray


def split_window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> WindowRuns:
    """Group the windows fully contained in each text ``data[offsets[i] : offsets[i + 1]]`` into runs."""
    chunk_runs = [WindowRuns(*np.empty((4, 0), np.int64))]
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_WINDOWS):
        hashes, minimizer_positions = _compute_minimizers(
            data[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1], length
        )
        ends = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets,
                        [
                            chunk_start + 1,
                            chunk_start + len(minimizer_positions) + length,
                        ],
                    )
                )
            ]
            - chunk_start
        )
        boundaries = np.concatenate(
            [
                np.flatnonzero(run_start_mask(minimizer_positions)),
                ends,
                ends - length + 1,
            ]
        )
        starts = np.unique(
            boundaries[(boundaries >= 0) & (boundaries < len(minimizer_positions))]
        )
        sizes = np.diff(starts, append=len(minimizer_positions))
        digits = hashes[minimizer_positions[starts]].view(np.int64)
        text_ends = offsets[np.searchsorted(offsets, chunk_start + starts, "right")]
        in_bounds = chunk_start + starts + length <= text_ends
        run_starts, n_sources = find_runs(digits[in_bounds], text_ends[in_bounds])
        n_windows = np.add.reduceat(sizes[in_bounds], run_starts)
        chunk_runs.append(
            WindowRuns(
                chunk_start + starts[in_bounds][run_starts],
                n_windows,
                digits[in_bounds][run_starts],
                n_sources,
            )
        )
    return WindowRuns(*map(np.concatenate, zip(*chunk_runs)))


def _compute_minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all k-mer hashes (k is a third of ``length``) and the position of each window's leftmost minimizer."""
    kmer_size = max(length // 3, 1)
    covered = min(kmer_size, 8)
    hashes = (
        uint64_windows(data)[: len(data) - covered + 1] & (1 << 8 * covered) - 1
    ) * _ODD_MULTIPLIER
    while step := min(covered, kmer_size - covered):
        hashes ^= hashes >> 32
        hashes = (hashes[:-step] * 3 + hashes[step:]) * _ODD_MULTIPLIER
        covered = covered + step

    position_bits = (_CHUNK_WINDOWS + length).bit_length()
    minima = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while step := min(covered, length - kmer_size + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return hashes, (minima & (1 << position_bits) - 1).view(np.int64)


def unique_window_mask(
    data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the unique windows among those at ``starts``.

    ``group_ids`` must be ascending, with equal windows in the same group. Each pass reads the next eight bytes of
    the windows that are still tied and sorts the groups in which they differ. Singleton groups are excluded from
    later passes; windows still tied after the last pass are duplicates.
    """
    digits_at = uint64_windows(data).byteswap()
    is_unique = np.ones(len(starts), bool)
    tied = np.arange(len(starts))
    is_group_start = run_start_mask(group_ids)
    for depth in range(0, length, 8):
        digits = digits_at[starts[tied] + depth] >> 8 * max(depth + 8 - length, 0)
        if len(splits := np.flatnonzero(run_start_mask(digits) & ~is_group_start)):
            group_ids = np.cumsum(is_group_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[splits]] = True
            to_sort = np.flatnonzero(needs_sort[group_ids])
            order = to_sort[np.lexsort([digits[to_sort], group_ids[to_sort]])]
            tied[to_sort], digits[to_sort] = tied[order], digits[order]
            is_group_start |= run_start_mask(digits)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[is_tied]
        is_group_start = is_group_start[is_tied]
    is_unique[tied] = False
    return is_unique
