"""Apply change streams with late and duplicate events as if each event arrived exactly once and in order.

Each micro-batch reads only the buckets containing its keys and writes only the rows it changes.
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from topicloom.operators import changes, upserts, writes
from topicloom.operators.history import (
    snapshot_to_history,
    get_current_rows,
    still_relevant,
)
from topicloom.operators.joins import materialize_distinct_keys, prefilter_by_keys
from topicloom.sources.contents import APPEND, REMOVED, REPLACE
from topicloom.sources.layers import LayeredTable, choose_bucket_count
from topicloom.sources.workspace import materialize
from topicloom.streaming.job import StreamJob, empty_like


class DocumentUpserts(StreamJob):
    """Upserts partial JSON writes into the document table ``name``, initialized from ``initial_df``."""

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        initial_df: DataFrame,
        form: writes.WriteFormat,
        name: str = "store_docs",
    ):
        super().__init__(stream, folder)
        self._form = form
        documents = upserts.with_merge_metadata(initial_df)
        self._schema = documents.schema.toNullable()
        self._store = LayeredTable(
            f"{self.folder}/{name}",
            documents,
            REPLACE,
            form.keys,
            choose_bucket_count(initial_df),
        )
        empty_rejects = empty_like(stream).select(
            form.seq, *form.keys, form.payload, lit("").alias("reason")
        )
        self._refused = LayeredTable(f"{self.folder}/refused", empty_rejects)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        form, store = self._form, self._store
        validated = writes.validate_writes(batch_df, form)
        self._refused.add(writes.rejected_writes(validated), batch_id)
        net_changes = upserts.compute_net_changes(self._schema, validated, form)
        keys, has_few_keys = materialize_distinct_keys(
            net_changes, form.keys, stored_once=True
        )
        # A small key set is pushed down to the scan. A large one would need a join, which the merge does anyway.
        existing = (
            materialize(store.read(batch_id, keys))
            if has_few_keys
            else store.read_buckets(batch_id, keys)
        )
        # That join can also carry over the documents the initial write must copy, but it doesn't match null keys.
        if not has_few_keys and store.is_unwritten() and not _has_null(keys):
            store.start_with(
                upserts.merge_writes(existing, validated, form, net=net_changes),
                batch_id,
            )
        else:
            candidates = existing if has_few_keys else prefilter_by_keys(existing, keys)
            store.add(
                upserts.merge_writes(
                    candidates, validated, form, only_written=True, net=net_changes
                ),
                batch_id,
                keys,
            )

    def result(self) -> DataFrame:
        return self._store.read()

    def refused(self) -> DataFrame:
        """Return the deduplicated rejected writes with their rejection reasons."""
        return self._refused.read().distinct()


class TableChanges(StreamJob):
    """Applies CDC inserts, updates and deletes to the keyed table ``name``, initialized from ``initial_df``.

    A late delete can make a previously rejected insert valid, so a row cannot be derived from its latest
    state alone. The job keeps a history of the initial rows and all changes that can still affect the
    result, and replays it for the keys in each micro-batch.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        initial_df: DataFrame,
        form: changes.ChangeFormat,
        name: str = "job_tasks",
    ):
        super().__init__(stream, folder)
        self._schema, self._form = initial_df.schema, form
        keys = [form.key]
        n_buckets = choose_bucket_count(initial_df)
        empty_changes = changes.bind_changes(
            empty_like(stream), initial_df.schema, form
        )
        initial_history = snapshot_to_history(initial_df, empty_changes, form)
        prune = partial(still_relevant, form=form)
        self._history = LayeredTable(
            f"{self.folder}/history", initial_history, APPEND, keys, n_buckets, prune
        )
        self._set_aside = LayeredTable(
            f"{self.folder}/set_aside", empty_changes.withColumn("reason", lit(""))
        )
        self._table = LayeredTable(
            f"{self.folder}/{name}", initial_df, REPLACE, keys, n_buckets
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        form = self._form
        validated = changes.check_changes(
            materialize(changes.bind_changes(batch_df, self._schema, form)), form
        )
        self._set_aside.add(validated.set_aside, batch_id)
        self._history.add(validated.accepted, batch_id)
        history = self._history.read(
            before=batch_id + 1,
            keys=materialize_distinct_keys(validated.accepted, [form.key]).rows,
        )
        self._table.add(
            get_current_rows(history, form).withColumn(REMOVED, ~col("is_live")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def set_aside(self) -> DataFrame:
        """Return the deduplicated changes quarantined for a missing key or unknown operation, with their reasons."""
        return self._set_aside.read().dropDuplicates([self._form.seq])


def _has_null(keys: DataFrame) -> bool:
    return not keys.filter(
        reduce(or_, (col(name).isNull() for name in keys.columns))
    ).isEmpty()
