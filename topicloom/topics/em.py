"""Expectation-maximisation (EM) steps for one task's document blocks; ``training`` runs them on all tasks.

Every step distributes each term occurrence across topics in proportion to the product of a document factor
and a term factor, then sums the expected counts by document and by term. The steps differ only in the factors.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from topicloom.operators.arrays import (
    chunk_runs,
    run_offsets,
    splitmix64,
    starts_of,
    sum_rows_by,
)
from topicloom.topics.blocks import Block
from topicloom.topics.messages import (
    BLOCK_TERMS,
    DOCUMENTS,
    SHARED_TERMS,
    SUMS,
    SUPPLIED,
    KeyedRecord,
    build_inbox,
    make_record,
    pop_owned_term_sums,
)
from topicloom.topics.shards import OWNERS, TermIndex

# Random initialisation perturbs document factors strongly and term factors only slightly. A document's terms then
# favour the same topics, so topics separate within a few iterations, while a single document can still be split.
_TERM_TILT = 0.3


class ModelVariant(NamedTuple):
    """Parameters for one of the models fitted together: its matrix columns, priors minus 1, and seed."""

    columns: slice
    doc_smoothing: float
    term_smoothing: float
    seed: int

    @property
    def n_topics(self) -> int:
        """The number of topics, one per matrix column."""
        return self.columns.stop - self.columns.start


class _EStepResult(NamedTuple):
    by_document: np.ndarray
    by_term: np.ndarray
    log_likelihood: float


class _TaskReader:
    """Reader for a task's records, which end with its shared terms and blocks. Blocks are read one at a time."""

    def __init__(self, number: int, records: Iterable[KeyedRecord], width: int):
        self._number = number
        self._records = iter(records)
        self._width = width
        self.inbox = build_inbox(self._read_up_to_blocks())
        supplied = self.inbox.pop(SUPPLIED, {}).values()
        self._supplied_rows = TermIndex(
            np.concatenate(
                [np.empty(0, np.int64), *(record.ids() for record in supplied)]
            )
        )
        self._supplied = np.vstack(
            [*(record.matrix(width) for record in supplied), np.zeros(width)]
        )
        self.has_supplied = len(self._supplied) > 1

    def _read_up_to_blocks(self) -> Iterator[KeyedRecord]:
        for task, fields in self._records:
            if fields[0] == OWNERS:
                _, self._shared_ids, owners, lengths = fields
                offsets = run_offsets(lengths)
                self._owned_rows = dict(
                    zip(
                        owners.tolist(),
                        map(slice, offsets[:-1], offsets[1:]),
                        strict=True,
                    )
                )
                return
            yield task, fields

    def supplied(self, block: Block) -> np.ndarray:
        """Look up the supplied weights for each term in a block, returning zeros for missing terms."""
        return self._supplied[self._supplied_rows.of(block.term_ids)]

    def take_sums(self) -> np.ndarray:
        """Pop the corpus-wide counts of shared terms from the inbox, with a final placeholder row for other terms."""
        sums = np.zeros((len(self._shared_ids) + 1, self._width))
        for owner, rows in self._owned_rows.items():
            if owner == self._number:
                _, sums[rows] = pop_owned_term_sums(owner, self.inbox, self._width)
            else:
                sums[rows] = self.inbox[SUMS].pop(owner).matrix(self._width)
        return sums

    def count(
        self,
        e_step: Callable[
            [Block, np.ndarray], tuple[list[_EStepResult], list[list[float]]]
        ],
    ) -> Iterator[KeyedRecord]:
        """Yield updated counts. ``e_step`` returns a block's per-model results and its log-likelihood history."""
        shared_counts = np.zeros((len(self._shared_ids), self._width))
        for _, (_, fields, rows) in self._records:
            block, is_shared = Block(*fields), rows >= 0
            results, history = e_step(block, rows)
            doc_counts = np.hstack([result.by_document for result in results])
            term_counts = np.hstack([result.by_term for result in results])
            shared_counts[rows[is_shared]] += term_counts[is_shared]
            yield self._number, make_record(
                DOCUMENTS, block.number, None, doc_counts, history
            )
            yield self._number, make_record(
                BLOCK_TERMS,
                block.number,
                block.term_ids[~is_shared],
                term_counts[~is_shared],
            )
        for owner, rows in self._owned_rows.items():
            yield self._number, make_record(
                SHARED_TERMS, owner, self._shared_ids[rows], shared_counts[rows]
            )


def start_at_random(
    number: int, records: Iterable[KeyedRecord], variants: Sequence[ModelVariant]
) -> Iterator[KeyedRecord]:
    """Yield a task's random initial counts, determined only by the seeds, document keys and term ids."""

    def initialize_block(block: Block, variant: ModelVariant) -> _EStepResult:
        doc_factors = _sample_exponential(block.doc_hashes, variant)
        return _run_e_step(
            block,
            doc_factors,
            _sample_exponential(block.term_ids, variant) ** _TERM_TILT,
        )

    reader = _TaskReader(number, records, variants[-1].columns.stop)
    return reader.count(
        lambda block, _: (
            [initialize_block(block, variant) for variant in variants],
            [],
        )
    )


def start_from_weights(
    number: int, records: Iterable[KeyedRecord], width: int
) -> Iterator[KeyedRecord]:
    """Yield a task's initial counts, distributing each occurrence in proportion to its term's supplied weights."""
    reader = _TaskReader(number, records, width)

    def initialize_block(block: Block) -> _EStepResult:
        weights = reader.supplied(block)
        return _run_e_step(
            block,
            np.ones((len(block.doc_hashes), width)),
            weights / weights.max(axis=1, keepdims=True),
        )

    return reader.count(lambda block, _: ([initialize_block(block)], []))


def update(
    number: int, records: Iterable[KeyedRecord], variants: Sequence[ModelVariant]
) -> Iterator[KeyedRecord]:
    """Run one EM iteration on a task's blocks and record the log-likelihood of the input counts.

    This is the MAP update of Asuncion et al., "On Smoothing and Inference for Topic Models" (UAI 2009).
    """
    width = variants[-1].columns.stop
    reader = _TaskReader(number, records, width)
    sums = reader.take_sums()

    def update_block(
        block: Block, rows: np.ndarray
    ) -> tuple[list[_EStepResult], list[list[float]]]:
        doc_record = reader.inbox[DOCUMENTS].pop(block.number)
        all_term_counts = sums.take(rows, axis=0)
        all_term_counts[rows < 0] = (
            reader.inbox[BLOCK_TERMS].pop(block.number).matrix(width)
        )
        if reader.has_supplied:
            all_term_counts += reader.supplied(block)
        results, doc_counts = [], doc_record.matrix(width)
        for variant in variants:
            mixtures = doc_counts[:, variant.columns] + variant.doc_smoothing
            mixtures /= mixtures.sum(axis=1, keepdims=True)
            term_counts = all_term_counts[:, variant.columns]
            totals = (
                term_counts[block.doc_total_rows]
                + variant.term_smoothing * block.doc_vocab_sizes[:, None]
            )
            results.append(
                _run_e_step(
                    block, mixtures / totals, term_counts + variant.term_smoothing
                )
            )
        return results, [
            *doc_record.log_likelihoods,
            [result.log_likelihood for result in results],
        ]

    return reader.count(update_block)


def _run_e_step(
    block: Block, doc_factors: np.ndarray, term_factors: np.ndarray
) -> _EStepResult:
    """Distribute each occurrence across topics in proportion to the product of its document and term factors."""
    factors_by_topic = np.ascontiguousarray(doc_factors.T)
    doc_counts = np.zeros_like(factors_by_topic)
    term_counts = np.empty(term_factors.shape)
    log_likelihood = 0.0
    for terms, cells in chunk_runs(block.term_lengths):
        doc_indices = block.cell_docs[cells].astype(np.intp)
        counts = block.cell_counts[cells]
        lengths = block.term_lengths[terms]
        expected_counts = np.repeat(term_factors[terms].T, lengths, axis=1)
        expected_counts *= factors_by_topic.take(doc_indices, axis=1)
        probabilities = expected_counts.sum(axis=0)
        expected_counts *= counts / probabilities

        term_counts[terms] = np.add.reduceat(
            expected_counts, starts_of(lengths), axis=1
        ).T
        for topic_doc_counts, topic_expected_counts in zip(
            doc_counts, expected_counts, strict=True
        ):
            np.add.at(topic_doc_counts, doc_indices, topic_expected_counts)
        log_likelihood += float((counts * np.log(probabilities)).sum())

    total_rows, doc_groups = np.unique(block.doc_total_rows, return_inverse=True)
    term_counts[total_rows] = sum_rows_by(doc_groups, doc_counts.T, len(total_rows))
    return _EStepResult(doc_counts.T, term_counts, log_likelihood)


def _sample_exponential(keys: np.ndarray, variant: ModelVariant) -> np.ndarray:
    """Draw one exponential sample per key and topic; normalising a row gives a uniform Dirichlet sample."""
    streams = splitmix64(
        splitmix64(np.array([variant.seed]))
        + np.arange(variant.n_topics, dtype=np.uint64)
    )
    bits = splitmix64(splitmix64(keys)[:, None] ^ streams)
    uniform = ((bits >> 12) + 0.5) / 2.0**52
    return -np.log(uniform)
