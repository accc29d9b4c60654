"""Executor-side numerical routines for a hashed maximum-entropy language model (Mikolov et al., ASRU 2011).

The softmax over the vocabulary is factored through two levels of classes (Goodman, ICASSP 2001):

    P(word | history) = P(class | history) * P(group | class, history) * P(word | group)

Each of the most frequent words forms a singleton group. All other words are grouped by prefix, and within such
a group a word's only feature is its identity, whose optimal weight is its count. The first two factors are
softmaxes whose logits are the groups' unigram log-probabilities plus one row of weights for each feature of
the history. Features are hashed into a table whose size is fixed before training, so collisions are possible.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from topicloom.llm.ragged import expand_ranges
from topicloom.llm.words import combine_hashes, find_words
from topicloom.operators.arrays import run_offsets, splitmix64

# The number of classes, and of groups per class. At this size a row of weights fills one cache line.
FAN_OUT = 16
N_GROUPS = FAN_OUT * FAN_OUT
N_SINGLETON_WORDS = N_GROUPS // 2
N_SPELLING_GROUPS = N_GROUPS - N_SINGLETON_WORDS

# The look-back distances of the words in each feature: the bigram and trigram contexts, and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_SPELLING_BYTES = 3
_END_OF_TEXT = 1
_ROW = np.dtype((np.void, 4 * FAN_OUT))
_TOKENS_PER_STEP = 1_024
_CELLS = np.arange(len(FEATURES) * _TOKENS_PER_STEP * FAN_OUT).reshape(-1, FAN_OUT)


class Tokens(NamedTuple):
    """Word fingerprints for a batch of texts, with an end-of-text token after each text."""

    words: np.ndarray
    spelling_groups: np.ndarray
    counts: np.ndarray

    def features(self) -> np.ndarray:
        """Hash each feature of each token's history. Positions before the start of a text are zero-padded."""
        positions = expand_ranges(0, self.counts)
        hashes = np.repeat(
            np.arange(1, len(FEATURES) + 1, dtype=np.uint64)[:, None],
            len(positions),
            axis=1,
        )
        for row, distances in zip(hashes, FEATURES):
            for distance in distances:
                row[:] = combine_hashes(
                    row,
                    np.roll(self.words, distance).view(np.uint64)
                    * (positions >= distance),
                )
        return hashes


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase A to Z and split on ASCII whitespace. A null text yields only the end-of-text token."""
    words = find_words(texts)
    ends = run_offsets(words.counts)[1:]
    groups = (splitmix64(words.beginnings(_SPELLING_BYTES)) % N_SPELLING_GROUPS).astype(
        np.int32
    )
    fingerprints = np.insert(words.fingerprints().view(np.int64), ends, _END_OF_TEXT)
    return Tokens(fingerprints, np.insert(groups, ends, 0), words.counts + 1)


@dataclass(frozen=True)
class GroupPredictor:
    """Two-level hierarchical softmax that predicts a token's group from its history."""

    solo_words: pd.Index
    group_masses: np.ndarray
    weights: np.ndarray

    def __reduce__(self) -> tuple:
        """Pickle with compressed weights, since Spark keeps each job's copy on disk on every node that uses it."""
        compressed = pa.compress(pa.py_buffer(self.weights), "zstd", asbytes=True)
        return _unpack_predictor, (
            self.solo_words,
            self.group_masses,
            compressed,
            self.weights.nbytes,
        )

    def groups_of(self, tokens: Tokens) -> np.ndarray:
        """Return each token's group id. Its class id is the group id floor-divided by ``FAN_OUT``."""
        ranks = self.solo_words.get_indexer(tokens.words)
        return np.where(ranks >= 0, N_SPELLING_GROUPS + ranks, tokens.spelling_groups)

    def log_probabilities(self, tokens: Tokens, groups: np.ndarray) -> np.ndarray:
        """Return the natural logarithm of P(group | history) for each token."""
        log_probs = np.zeros(len(groups))
        for batch, _rows, probabilities, targets in self._softmaxes(tokens, groups):
            log_probs[batch] += np.log(probabilities[np.arange(len(targets)), targets])
        return log_probs

    def learn(self, tokens: Tokens, learning_rate: float) -> None:
        """Take one gradient descent step per mini-batch of tokens, updating ``weights`` in place.

        Each row is updated with the mean gradient of the tokens in the batch that use it. Summing the gradients
        would overshoot for frequent features.
        """
        weight_table = self.weights.view(_ROW).ravel()
        for _batch, rows, errors, targets in self._softmaxes(
            tokens, self.groups_of(tokens)
        ):
            errors[np.arange(len(targets)), targets] -= 1
            rows, updates = _mean_gradients_by_row(
                rows, np.float32(learning_rate) * errors
            )
            weight_table.put(
                rows,
                np.subtract(self.weights.take(rows, axis=0), updates, out=updates).view(
                    _ROW
                ),
            )

    def _softmaxes(self, tokens: Tokens, groups: np.ndarray) -> Iterator[tuple]:
        """Yield the token slice, weight row indices, probabilities and targets for each mini-batch and level."""
        masses = self.group_masses.reshape(FAN_OUT, FAN_OUT)
        priors = np.vstack([masses, masses.sum(axis=1)])
        priors = (priors / priors.sum(axis=1, keepdims=True).clip(min=1)).astype(
            np.float32
        )
        classes, group_offsets = np.divmod(groups, FAN_OUT)
        features = (tokens.features() % (len(self.weights) - FAN_OUT)).view(np.int64)
        ones = np.ones(FAN_OUT, np.float32)
        for start in range(0, len(groups), _TOKENS_PER_STEP):
            batch = slice(start, start + _TOKENS_PER_STEP)
            for node, targets in (FAN_OUT, classes[batch]), (
                classes[batch],
                group_offsets[batch],
            ):
                rows = features[:, batch] + node
                logits = self.weights.take(rows, axis=0).sum(axis=0)
                unnormalized = np.exp(logits.clip(-25, 25)) * priors.take(node, axis=0)
                yield batch, rows, unnormalized / (unnormalized @ ones)[
                    :, None
                ], targets


def _unpack_predictor(
    solo_words: pd.Index, group_masses: np.ndarray, packed: bytes, n_bytes: int
) -> GroupPredictor:
    weights = np.frombuffer(pa.decompress(packed, n_bytes, "zstd"), np.float32)
    return GroupPredictor(solo_words, group_masses, weights.reshape(-1, FAN_OUT))


def _mean_gradients_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct weight row indices across all features and tokens, and the mean gradient for each."""
    codes, unique_rows = pd.factorize(rows.ravel())
    # Most rows occur once, and copying a row's first gradient is much faster than adding it.
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    sums = gradients.take(np.flatnonzero(is_first), axis=0, mode="wrap")
    duplicates = np.flatnonzero(~is_first)
    flat_indices = _CELLS.take(codes[duplicates], axis=0)
    np.add.at(
        sums.ravel(),
        flat_indices.ravel(),
        gradients.take(duplicates, axis=0, mode="wrap").ravel(),
    )
    sums /= np.bincount(codes).astype(np.float32)[:, None]
    return unique_rows, sums
