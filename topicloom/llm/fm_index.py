"""An FM-index (Ferragina and Manzini, JACM 2005) over the symbols of one shard, with batched pattern search."""

import numpy as np

from topicloom.llm.ragged import run_start_mask, stable_argsort
from topicloom.operators.arrays import run_offsets


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: (len(bits) + 7) // 8] = np.packbits(
            bits, bitorder="little"
        )
        self._ones_before = run_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        lower_bits = (
            self._words[positions >> 6]
            & (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        )
        return self._ones_before[positions >> 6] + np.bitwise_count(lower_bits)

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions through a stable sort of this vector, into the zero or one partition selected by ``bits``."""
        n_ones = self.rank(positions)
        return np.where(bits, self.n_zeros + n_ones, positions - n_ones)


class WaveletTree:
    """A wavelet tree for rank queries over a symbol sequence, with one bit vector per level (Claude et al., IS 2015)."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = {}
        for bit in reversed(range((n_symbols - 1).bit_length())):
            is_set = symbols & (1 << bit) != 0
            self._levels[bit] = BitVector(is_set)
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(n_symbols, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must occur in the sequence."""
        for bit, level in self._levels.items():
            positions = level.descend(positions, symbols >> bit & 1)
        return positions - self._leaf_starts[symbols]

    def get_with_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for level in self._levels.values():
            bits = level.get(positions)
            symbols = 2 * symbols + bits
            positions = level.descend(positions, bits)
        return symbols, positions - self._leaf_starts[symbols]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be the only 0."""
    order = stable_argsort(symbols)
    ranks = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys = symbols[order]
    prefix_len = 1
    while len(tied):
        is_run_start = run_start_mask(keys)
        ranks[order[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        suffixes = order[tied]
        keys = ranks[suffixes] * len(symbols) + ranks[suffixes + prefix_len]
        key_order = stable_argsort(keys)
        order[tied], keys, prefix_len = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_len,
        )
    return order


class FMIndex:
    """A text's Burrows-Wheeler transform in a wavelet tree, plus a suffix array sampled every ``sample_step`` symbols.

    The text must contain every symbol from 1 to its maximum and end with a unique 0 sentinel.
    """

    def __init__(self, symbols: np.ndarray, sample_step: int = 8):
        suffixes = suffix_array(symbols)
        counts = np.bincount(symbols)
        self._first_rows = run_offsets(counts)
        self._transform = WaveletTree(symbols[suffixes - 1], len(counts))
        is_sampled = suffixes % sample_step == 0
        self._sampled_rows = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each pattern ``symbols[end - length : end]``; return its first row and count."""
        bounds = np.repeat([[0], [self._first_rows[-1]]], len(ends), axis=1)
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (bounds[0, active] < bounds[1, active])
            ]
            symbol = symbols[ends[active] - step]
            bounds[:, active] = self._first_rows[symbol] + self._transform.rank(
                symbol, bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled = self._sampled_rows.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled_rows.rank(rows[is_sampled])] + n_steps
            )
            symbols, ranks = self._transform.get_with_rank(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            n_steps = n_steps + 1
        return positions
