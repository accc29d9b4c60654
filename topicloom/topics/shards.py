"""Pre- and post-training steps that hash-partition data by term id, so each term is handled by one shard.

Before training, shards find terms that occur in multiple blocks, assign their owners, and look up terms in
supplied tables. After training, they aggregate the topic matrix.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from topicloom.operators.arrays import (
    concat_binary,
    lists_to_matrix,
    matrix_to_lists,
    matrix_to_byte_planes,
    byte_planes_to_matrix,
    splitmix64,
    sum_rows_by,
)
from topicloom.topics.blocks import FIRST_TERM_ID, FIRST_TOTAL_ID, Block
from topicloom.topics.messages import SUPPLIED, KeyedRecord, make_record

# A task's static input: the ids and owners of its shared terms, then each block with its indices into those terms.
OWNERS = "owners"
BLOCK = "block"

SCHEMA = "shard int, term_ids binary, counts binary"


def list_terms(
    task: int, blocks: Iterable[KeyedRecord], n_shards: int
) -> Iterator[KeyedRecord]:
    """Yield a task's distinct term ids and the number of its blocks containing each, keyed by shard."""
    if block_term_ids := [Block(*block).term_ids for _, (_, block) in blocks]:
        term_ids, n_blocks = np.unique(
            np.concatenate(block_term_ids), return_counts=True
        )
        for shard, rows in _group_indices_by_address(
            _get_shard_ids(term_ids, n_shards)
        ):
            yield shard, (task, term_ids[rows], n_blocks[rows])


def choose_owners(lists: Iterable[KeyedRecord]) -> Iterator[KeyedRecord]:
    """Assign each term in multiple blocks an owner among its tasks, and yield the assignments keyed by task."""
    term_lists = sorted((term_list for _, term_list in lists), key=itemgetter(0))
    if not term_lists:
        return
    senders, ids, n_blocks = zip(*term_lists, strict=True)
    term_ids = np.concatenate(ids)
    tasks = np.repeat(senders, list(map(len, ids)))
    order = np.argsort(term_ids, kind="stable")
    term_ids, tasks = term_ids[order], tasks[order]

    unique_ids, starts, n_tasks = np.unique(
        term_ids, return_index=True, return_counts=True
    )
    owner_offsets = (
        splitmix64(splitmix64(unique_ids)) % n_tasks.astype(np.uint64)
    ).astype(np.intp)
    owners = np.repeat(tasks[starts + owner_offsets], n_tasks)
    shared_rows = np.flatnonzero(
        np.repeat(np.add.reduceat(np.concatenate(n_blocks)[order], starts) > 1, n_tasks)
    )
    for task, rows in _group_indices_by_address(tasks[shared_rows]):
        yield task, (OWNERS, term_ids[shared_rows[rows]], owners[shared_rows[rows]])


def arrange(task: int, inputs: Iterable[KeyedRecord]) -> Iterator[KeyedRecord]:
    """Sort a task's shared terms by owner and id, and map each block's terms to those rows (-1 if not shared)."""
    blocks = []
    ids = [np.empty(0, np.int64)]
    owners = [np.empty(0, np.int64)]
    for _, (kind, *payload) in inputs:
        if kind == BLOCK:
            blocks.append(Block(*payload[0]))
        else:
            ids.append(payload[0])
            owners.append(payload[1])
    ids = np.concatenate(ids)
    owners = np.concatenate(owners)
    order = np.lexsort([ids, owners])
    yield task, (OWNERS, ids[order], *np.unique(owners, return_counts=True))
    term_index = TermIndex(ids[order])
    for block in sorted(blocks, key=lambda block: block.number):
        yield task, (
            BLOCK,
            tuple(block),
            term_index.of(block.term_ids).astype(np.int32),
        )


class TermIndex:
    """Maps term ids to their positions in an array of distinct ids."""

    def __init__(self, term_ids: np.ndarray):
        order = np.argsort(term_ids)
        self._ids = np.append(term_ids[order], np.iinfo(np.int64).max)
        self._rows = np.append(order, -1)

    def of(self, term_ids: np.ndarray) -> np.ndarray:
        """Return each term's position in the original array, or -1 if it is missing."""
        positions = np.searchsorted(self._ids, term_ids)
        return np.where(self._ids[positions] == term_ids, self._rows[positions], -1)


def from_table(
    rows: Iterator[pa.RecordBatch], width: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Split ``(term_id, topic_weights)`` rows by shard, as the first group's term counts and topic totals."""
    for batch in rows:
        weights = lists_to_matrix(batch["topic_weights"], width)
        term_ids = np.append(batch["term_id"].to_numpy(), FIRST_TOTAL_ID)
        shards, ids, counts = zip(
            *_split_by_shard(
                term_ids, np.vstack([weights, weights.sum(axis=0)]), n_shards
            ),
            strict=True,
        )
        yield pa.record_batch(
            {"shard": pa.array(shards, pa.int32()), "term_ids": ids, "counts": counts}
        )


def from_counts(
    kept: tuple[bytes, bytes], width: int, columns: slice, n_shards: int
) -> Iterator[tuple]:
    """Split a record's ``(term_ids, counts)`` by shard, keeping only the selected count columns."""
    term_ids, counts = kept
    return _split_by_shard(
        np.frombuffer(term_ids, np.int64),
        byte_planes_to_matrix(counts, width)[:, columns],
        n_shards,
    )


def look_up(
    shard: int, inputs: Iterable[KeyedRecord], width: int
) -> Iterator[KeyedRecord]:
    """Look up each task's terms in a supplied table and yield the matching rows, keyed by task."""
    requests = []
    id_buffer = bytearray()
    count_buffer = bytearray()
    for _, (sender, term_ids, values) in inputs:
        if sender == SUPPLIED:
            id_buffer += term_ids
            count_buffer += byte_planes_to_matrix(values, width).tobytes()
        else:
            requests.append((sender, term_ids))
    supplied_ids, sums = _sum_by_term(
        np.frombuffer(id_buffer, np.int64),
        np.frombuffer(count_buffer).reshape(-1, width),
    )
    for task, term_ids in requests:
        _, rows, _ = np.intersect1d(
            supplied_ids, term_ids, assume_unique=True, return_indices=True
        )
        yield task, make_record(SUPPLIED, shard, supplied_ids[rows], sums[rows])


def list_term_counts(inbox: pa.Table) -> pa.Table:
    """Sum a shard's counts by term and return them as ``(term_id, topic_weights)``."""
    received_ids = concat_binary(inbox["term_ids"], np.int64)
    counts = np.concatenate(
        [byte_planes_to_matrix(planes.as_py(), 1) for planes in inbox["counts"]]
    )
    term_ids, sums = _sum_by_term(received_ids, counts.reshape(len(received_ids), -1))
    n_totals = np.searchsorted(term_ids, FIRST_TERM_ID)
    return pa.table(
        {
            "term_id": term_ids[n_totals:],
            "topic_weights": matrix_to_lists(sums[n_totals:]),
        }
    )


def _get_shard_ids(term_ids: np.ndarray, n_shards: int) -> np.ndarray:
    return (splitmix64(term_ids) % np.uint64(n_shards)).astype(np.int32)


def _group_indices_by_address(
    addresses: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct address with the indices where it occurs, in ascending order."""
    order = np.argsort(addresses, kind="stable")
    unique_addresses, starts = np.unique(addresses[order], return_index=True)
    return zip(
        unique_addresses.tolist(),
        (order[start:end] for start, end in pairwise([*starts, len(order)])),
        strict=True,
    )


def _split_by_shard(
    term_ids: np.ndarray, counts: np.ndarray, n_shards: int
) -> Iterator[tuple[int, bytes, bytes]]:
    for shard, rows in _group_indices_by_address(_get_shard_ids(term_ids, n_shards)):
        yield shard, term_ids[rows].tobytes(), matrix_to_byte_planes(counts[rows])


def _sum_by_term(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct term ids and their summed counts. Summation order depends on row values, not input order."""
    order = np.argsort(counts.view(np.uint64) @ splitmix64(np.arange(counts.shape[1])))
    unique_ids, group_indices = np.unique(ids[order], return_inverse=True)
    return unique_ids, sum_rows_by(group_indices, counts[order], len(unique_ids))
