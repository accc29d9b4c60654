"""Records that store expected counts during training, and the subset that is shuffled between tasks.

Each task stores the counts of its own documents and terms. Only terms shared by multiple tasks are shuffled:

* one of those tasks is the term's *owner*, and the others send it their partial counts;
* the owner sends each of them the corpus-wide sums of the same terms, in the same order.

Each ``Record`` is keyed by its destination task.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from topicloom.operators.arrays import (
    matrix_to_lists,
    matrix_to_byte_planes,
    byte_planes_to_matrix,
)
from topicloom.sources.filesystem import for_tasks

# Record kinds stored by a task. The address is the block number for the first two and the owner task for the third.
DOCUMENTS = "documents"
BLOCK_TERMS = "block terms"
SHARED_TERMS = "shared terms"

# Record kinds received by a task: partial counts, sums, and rows of a supplied table. The address is the sender.
PARTIAL_COUNTS = "parts"
SUMS = "sums"
SUPPLIED = "supplied"

SCHEMA = "task int, kind string, address int, term_ids binary, counts binary, log_likelihoods array<array<double>>"

KeyedRecord = tuple[int, tuple]


class Record(NamedTuple):
    """A slice of a count matrix, with one column per topic and one row per document or term.

    ``log_likelihoods`` has one entry per completed iteration, holding the documents' log-likelihood under each model.
    """

    kind: str
    address: int
    term_ids: bytes | None
    counts: bytes
    log_likelihoods: list[list[float]] | None

    def ids(self) -> np.ndarray:
        """Return an array view of the term ids."""
        return np.frombuffer(self.term_ids, np.int64)

    def matrix(self, width: int) -> np.ndarray:
        """Decode the counts into a new matrix."""
        return byte_planes_to_matrix(self.counts, width)


# A task's records, indexed by kind and address.
Inbox = dict[str, dict[int, Record]]


def make_record(
    kind: str,
    address: int,
    term_ids: np.ndarray | None,
    counts: np.ndarray,
    log_likelihoods: list[list[float]] | None = None,
) -> tuple:
    """Build a ``Record`` as a plain tuple, because executors unpickle data without this package's classes."""
    id_bytes = None if term_ids is None else term_ids.tobytes()
    return kind, int(address), id_bytes, matrix_to_byte_planes(counts), log_likelihoods


def read_saved(
    task: int, _: Iterable, files: Mapping[int, Sequence[str]]
) -> Iterator[KeyedRecord]:
    """Yield records from a task's checkpoint files, one at a time."""
    for fs, path in map(for_tasks, files.get(task, ())):
        with pq.ParquetFile(path, filesystem=fs, pre_buffer=False) as parquet_file:
            for batch in parquet_file.iter_batches(batch_size=1, use_threads=False):
                yield batch["task"][0].as_py(), tuple(
                    batch[name][0].as_py() for name in Record._fields
                )


def keep_histories(kept: Iterable[KeyedRecord]) -> Iterator[KeyedRecord]:
    """Extract each block's log-likelihood history from a task's records."""
    for task, (kind, address, _, _, log_likelihoods) in kept:
        if kind == DOCUMENTS:
            yield task, (kind, address, None, None, log_likelihoods)


def send_parts(kept: Iterable[KeyedRecord]) -> Iterator[KeyedRecord]:
    """Yield partial counts for terms owned by other tasks, keyed by owner."""
    for task, (kind, owner, *payload) in kept:
        if kind == SHARED_TERMS and owner != task:
            yield owner, (PARTIAL_COUNTS, task, *payload)


def send_sums(
    task: int, records: Iterable[KeyedRecord], width: int
) -> Iterator[KeyedRecord]:
    """Aggregate partial counts and yield the sums for each sender's terms, keyed by sender."""
    inbox = build_inbox(
        pair for pair in records if pair[1][0] in (PARTIAL_COUNTS, SHARED_TERMS)
    )
    if inbox[PARTIAL_COUNTS]:
        ids_by_sender = {
            sender: record.ids() for sender, record in inbox[PARTIAL_COUNTS].items()
        }
        term_ids, sums = pop_owned_term_sums(task, inbox, width)
        for sender, ids in ids_by_sender.items():
            yield sender, make_record(
                SUMS, task, None, sums.take(np.searchsorted(term_ids, ids), axis=0)
            )


def build_inbox(records: Iterable[KeyedRecord]) -> Inbox:
    """Index a task's records by kind and address, skipping its partial counts for terms owned by other tasks."""
    inbox = defaultdict(dict)
    for task, fields in records:
        record = Record(*fields)
        if record.kind != SHARED_TERMS or record.address == task:
            inbox[record.kind][record.address] = record
    return inbox


def pop_owned_term_sums(
    task: int, inbox: Inbox, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pop the counts for a task's owned terms from its inbox and return their ids and sums.

    Partial counts are added in sender order so that the sums are exactly reproducible.
    """
    local_record = inbox[SHARED_TERMS].pop(task)
    term_ids = local_record.ids()
    sums = local_record.matrix(width)
    for _, record in sorted(inbox.pop(PARTIAL_COUNTS, {}).items()):
        sums[np.searchsorted(term_ids, record.ids())] += record.matrix(width)
    return term_ids, sums


def list_document_counts(packed: pa.Table, own: pa.Table) -> pa.Table:
    """Return a block's document counts as ``(key, topic_weights)``."""
    keys = pc.list_flatten(packed["keys"])
    counts = byte_planes_to_matrix(own["counts"][0].as_py(), 1).reshape(len(keys), -1)
    return pa.table({"key": keys, "topic_weights": matrix_to_lists(counts)})
