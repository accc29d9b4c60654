"""Word shingle sets for batches of texts, with each shingle stored as a 64-bit fingerprint."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicloom.llm.ragged import run_start_mask, run_ids, expand_ranges
from topicloom.llm.words import combine_hashes, find_words
from topicloom.operators.arrays import run_offsets, starts_of


class ShingleSets(NamedTuple):
    """A ragged array of sorted, distinct ``shingles`` per text, with the length of each set in ``sizes``."""

    shingles: np.ndarray
    sizes: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-shingle values within each set, modulo 2^64."""
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)]
        )
        return np.diff(prefix_sums[run_offsets(self.sizes)]).view(np.int64)

    def keys(self) -> np.ndarray:
        """Return one fingerprint per set."""
        return self.totals(self.shingles)

    def marks(self) -> np.ndarray:
        """Truncate the shingles to their upper 32 bits, preserving the sort order within each set."""
        return (self.shingles >> 32).astype(np.uint32)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles. Shorter texts get one shingle, or none if they have no words."""
    words = find_words(texts)
    # Zero padding between texts completes the single shingle of a text with fewer than ``width`` words.
    padded_lengths = words.counts + width - 1
    padded = np.zeros(padded_lengths.sum() + width, np.uint64)
    padded[expand_ranges(starts_of(padded_lengths), words.counts)] = (
        words.fingerprints()
    )
    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = combine_hashes(hashes, padded[offset : offset - width])

    n_shingles = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    shingles = hashes[expand_ranges(starts_of(padded_lengths), n_shingles)]
    row_indices = run_ids(n_shingles)
    for start, end in pairwise(run_offsets(n_shingles).tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(row_indices, shingles)
    return ShingleSets(
        shingles[distinct_mask],
        np.bincount(row_indices[distinct_mask], minlength=len(texts)),
    )
