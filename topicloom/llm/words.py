"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicloom.llm.batches import uint64_windows, flatten_bytes
from topicloom.llm.ragged import run_ids, expand_ranges
from topicloom.operators.arrays import splitmix64, split_to_binary, starts_of

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each word byte in a character class. The class must exclude the space."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    return splitmix64(first * _ODD_MULTIPLIER + second)


class Words(NamedTuple):
    """The words of a batch of texts, in order, as byte ranges in ``data`` (each text followed by a space)."""

    data: np.ndarray
    in_word: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return run_ids(self.counts)

    def spellings(self) -> pa.Array:
        """Return the words as a binary column."""
        return split_to_binary(self.data[self.in_word], self.lengths)

    def beginnings(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word as a little-endian integer."""
        return (
            uint64_windows(self.data)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, size)]
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = combine_hashes(self.lengths.view(np.uint64), self.beginnings(8))
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * expand_ranges(1, n_tail_blocks)
        tail_blocks = uint64_windows(self.data)[self.starts[word_indices] + offsets]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_indices] - offsets, 8)
        ]
        hashes[long_words] = np.add.reduceat(
            combine_hashes(hashes[word_indices] + offsets.view(np.uint64), tail_blocks),
            starts_of(n_tail_blocks),
        )
        return hashes


def find_words(
    texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = True
) -> Words:
    """Tokenize each text into maximal runs of ``word_bytes``, optionally lowercasing A-Z. Nulls yield no words."""
    flat, offsets = flatten_bytes(texts)
    joined = np.insert(flat, offsets[1:], ord(" ")).tobytes()
    offsets = offsets + np.arange(len(offsets))
    in_word = np.frombuffer(joined.translate(word_bytes), bool)
    bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = bounds[::2].copy()
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    return Words(
        data,
        in_word,
        offsets[:-1],
        starts,
        bounds[1::2] - starts,
        np.diff(np.searchsorted(starts, offsets)),
    )
