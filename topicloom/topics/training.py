"""Latent Dirichlet allocation fitted by expectation-maximisation, with fully distributed counts.

Documents are split into blocks of bounded size, which are packed once and assigned to tasks. Each task's
document and term counts stay cached in its partition. An iteration shuffles only the terms shared by
multiple tasks: their partial counts are sent to an owner task, which returns the sums.
A term is shuffled once per task regardless of its frequency, so frequent terms cause no skew. The topic
matrix is never collected or broadcast, so the vocabulary size needs no limit.

Iterations run on RDDs because a DataFrame loses its partitioning information after each Python step.

Counts are checkpointed every few iterations to truncate the lineage and let an interrupted fit resume.
Each task reads back the file it wrote, so checkpointing does not shuffle the counts.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, posexplode, size, xxhash64
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from topicloom.session import copy_session, get_shuffle_partition_count
from topicloom.sources import filesystem
from topicloom.sources.filesystem import ManagedFolder
from topicloom.sources.versions import VersionedTable
from topicloom.sources.workspace import fresh_folder, materialize
from topicloom.topics import messages, shards
from topicloom.topics.blocks import LARGE_ROW_PARQUET_OPTIONS, Block, write_blocks
from topicloom.topics.corpus import Corpus
from topicloom.topics.em import (
    ModelVariant,
    start_at_random,
    start_from_weights,
    update,
)
from topicloom.topics.settings import LdaSettings

SAVE_INTERVAL = 10

# Checkpoint format version. Checkpoints written in any other format are ignored.
_PROGRESS_FORMAT = 3

# Blocks and counts are stored as a few large rows, so limit how many a task loads at once.
_READ_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "spark.sql.files.maxPartitionBytes": "32m",
}


class EmptyVocabularyError(ValueError):
    """Raised when the documents contain no vocabulary terms to fit a model on."""


class _SuppliedWeights(NamedTuple):
    """Supplied term weights: all ``rows`` keyed by shard, and the matching records sent to the ``tasks``."""

    rows: DataFrame
    tasks: RDD


class _FitLayout:
    """State that is fixed across iterations: stored blocks, model variants, and routing of counts between tasks."""

    def __init__(
        self,
        corpus: Corpus,
        settings: Sequence[LdaSettings],
        folder: str,
        n_blocks: int | None,
    ):
        self.spark = corpus.documents.sparkSession
        self.settings = settings
        self.progress = VersionedTable(self.spark, f"{folder}/counts")
        end_offsets = list(accumulate(model.n_topics for model in settings))
        self.width = end_offsets[-1]
        self.variants = [
            ModelVariant(
                slice(end - model.n_topics, end),
                model.doc_prior - 1,
                model.term_prior - 1,
                model.seed,
            )
            for model, end in zip(settings, end_offsets, strict=True)
        ]
        self.blocks = write_blocks(corpus, f"{folder}/blocks", self.width, n_blocks)
        self._reader = copy_session(self.spark, _READ_SETTINGS)
        self._tasks_can_read: bool | None = None

        task_by_block = {
            block: task
            for task, block_ids in enumerate(self.blocks.tasks)
            for block in block_ids
        }
        packed_rows = self.blocks.matrices(self._reader).rdd
        blocks = self._to_tasks(
            packed_rows.map(
                lambda row: (
                    task_by_block[row.block],
                    (shards.BLOCK, tuple(Block.unpack(row))),
                )
            )
        )
        term_lists = blocks.mapPartitionsWithIndex(
            partial(shards.list_terms, n_shards=self.blocks.n_shards)
        )
        self._term_lists = _partition_by_key(term_lists, self.blocks.n_shards)
        owners = self._to_tasks(self._term_lists.mapPartitions(shards.choose_owners))
        self._matrices = _map_preserving_partitioning(shards.arrange, owners, blocks)

    @contextmanager
    def cached_blocks(self) -> Iterator[None]:
        """Cache each task's blocks for the duration of the context. Lost blocks are re-read."""
        self._matrices.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            # Populate the cache eagerly; filling it on first read would need a second Python worker per core.
            self._matrices.count()
            yield
        finally:
            self._matrices.unpersist()

    def as_table(self, counts: RDD) -> DataFrame:
        """Convert a counts RDD to a DataFrame with the checkpoint schema."""
        rows = counts.map(lambda pair: (pair[0], *pair[1]))
        return self.spark.createDataFrame(rows, messages.SCHEMA, verifySchema=False)

    def read_table(self, path: str) -> DataFrame:
        """Read checkpointed counts as a DataFrame."""
        return self.spark.read.schema(messages.SCHEMA).parquet(path)

    def read_counts(self, path: str) -> RDD:
        """Read each task's checkpoint directly, falling back to a shuffle if only Spark can access the storage."""
        folder = filesystem.qualify_path(self.spark, path)
        files = {}
        for name in filesystem.list_names(self.spark, path):
            if part_match := re.match(r"part-(\d+)-", name):
                files.setdefault(int(part_match[1]), []).append(f"{folder}/{name}")
        if self._tasks_can_read is None:
            self._tasks_can_read = 0 in files and filesystem.tasks_can_read(
                self.spark, files[0][0]
            )
        if self._tasks_can_read:
            tasks = self._to_tasks(self.spark.sparkContext.parallelize([], 1))
            return tasks.mapPartitionsWithIndex(
                partial(messages.read_saved, files=files), preservesPartitioning=True
            )
        rows = self._reader.read.schema(messages.SCHEMA).parquet(path).rdd
        return self._to_tasks(rows.map(lambda row: (row[0], tuple(row)[1:])))

    def supply(self, term_weights: DataFrame) -> _SuppliedWeights:
        """Send each task the ``(term_id, topic_weights)`` rows that match its terms."""
        shard_batches = partial(
            shards.from_table, width=self.width, n_shards=self.blocks.n_shards
        )
        rows = materialize(
            term_weights.select("term_id", "topic_weights").mapInArrow(
                shard_batches, shards.SCHEMA
            )
        )
        sharded_weights = _partition_by_key(
            rows.rdd.map(lambda row: (row.shard, (messages.SUPPLIED, *row[1:]))),
            self.blocks.n_shards,
        )
        matched_weights = _map_copartitioned(
            partial(shards.look_up, width=self.width), sharded_weights, self._term_lists
        )
        return _SuppliedWeights(rows, self._to_tasks(matched_weights))

    def first_counts(self, start_weights: DataFrame | None) -> RDD:
        """Return the initial counts (iteration 0)."""
        if start_weights is None:
            return _map_preserving_partitioning(
                partial(start_at_random, variants=self.variants), self._matrices
            )
        weights = self.supply(start_weights).tasks
        return _map_preserving_partitioning(
            partial(start_from_weights, width=self.width), weights, self._matrices
        )

    def send_parts(self, counts: RDD) -> RDD:
        """Shuffle the partial counts of shared terms to their owner tasks."""
        return self._to_tasks(counts.mapPartitions(messages.send_parts))

    def next_counts(
        self, counts: RDD, partial_counts: RDD, earlier_counts: _SuppliedWeights | None
    ) -> RDD:
        """Return the next iteration's counts, given the current counts and their shuffled ``partial_counts``."""
        sums = self._to_tasks(
            _map_copartitioned(
                partial(messages.send_sums, width=self.width), partial_counts, counts
            )
        )
        supplied = [] if earlier_counts is None else [earlier_counts.tasks]
        return _map_preserving_partitioning(
            partial(update, variants=self.variants),
            *supplied,
            partial_counts,
            sums,
            counts,
            self._matrices,
        )

    def write_after(
        self,
        iterations: int,
        counts: RDD,
        earlier_counts: _SuppliedWeights | None,
        path: str,
    ) -> None:
        """Run the given number of iterations and write the counts. At most two iterations are cached at a time."""
        cached_rdds = []
        try:
            for _ in range(iterations):
                cached_rdds.append(counts.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                partial_counts = self.send_parts(counts)
                # Reading any shuffle partition runs the whole map stage, which populates the cache.
                counts.context.runJob(
                    partial_counts, lambda records: [sum(1 for _ in records)], [0]
                )
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                counts = self.next_counts(counts, partial_counts, earlier_counts)
            self.as_table(counts).write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
                path
            )
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()

    def _to_tasks(self, records: RDD) -> RDD:
        return _partition_by_key(records, len(self.blocks.tasks))


def _partition_by_key(records: RDD, n_partitions: int) -> RDD:
    """Shuffle a pair RDD, using each key as the target partition id."""
    partitioned = records.partitionBy(n_partitions)
    # Both serializers read the same pickle batches. A mismatch would make union reserialise in another Python worker.
    partitioned._jrdd_deserializer = records.context.serializer
    return partitioned


def _map_copartitioned(func: Callable, *rdds: RDD, stays: bool = False) -> RDD:
    """Apply ``func`` to each partition's records from all RDDs, in order. Co-partitioned RDDs need no shuffle."""
    return (
        rdds[0]
        .context.union(rdds)
        .mapPartitionsWithIndex(func, preservesPartitioning=stays)
    )


def _map_preserving_partitioning(func: Callable, *rdds: RDD) -> RDD:
    """Call ``_map_copartitioned`` with a function that preserves partitioning."""
    return _map_copartitioned(func, *rdds, stays=True)


def _group_round_robin(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Group rows by block or shard id, partitioning the groups round-robin; hashing so few keys would cause skew."""
    return df.repartitionById(
        min(n_groups, get_shuffle_partition_count(df.sparkSession)), id_col
    ).groupBy(id_col)


@dataclass(frozen=True)
class Training:
    """Training state: the expected counts of one or more models of a corpus after ``iteration`` iterations."""

    iteration: int
    _layout: _FitLayout
    _counts: RDD
    _earlier_counts: _SuppliedWeights | None
    _path: str | None = None
    _saved: ManagedFolder | None = None

    @classmethod
    def start(
        cls,
        corpus: Corpus,
        *settings: LdaSettings,
        start_weights: DataFrame | None = None,
        earlier_counts: DataFrame | None = None,
        folder: str | None = None,
        n_blocks: int | None = None,
    ) -> "Training":
        """Initialise one model per entry in ``settings``; the models share every pass over the corpus.

        Initialisation is random unless ``start_weights`` provides the initial topic proportions for
        every term. ``earlier_counts`` are added to the corpus's term counts in every iteration,
        to continue training a model fitted on other documents. Both are DataFrames of
        ``(term_id, topic_weights)`` and require a corpus with a single group.

        If ``folder`` is set, checkpoints are written there, and a later fit with identical input resumes from them.
        """
        if corpus.n_tokens == 0:
            raise EmptyVocabularyError(
                "The vocabulary is empty: no term is left after tokenising and dropping stop words or common terms."
            )
        if folder is None:
            folder = fresh_folder(corpus.documents.sparkSession, "fit")
        else:
            corpus = replace(corpus, documents=materialize(corpus.documents))
            folder = f"{folder}/{_fingerprint(settings, corpus.documents, start_weights, earlier_counts)}"
        layout = _FitLayout(corpus, settings, folder, n_blocks)
        supplied_counts = (
            None if earlier_counts is None else layout.supply(earlier_counts)
        )
        if (checkpoint := layout.progress.latest()) is not None:
            return cls(
                checkpoint.number,
                layout,
                layout.read_counts(checkpoint.path),
                supplied_counts,
                checkpoint.path,
            )
        return cls(0, layout, layout.first_counts(start_weights), supplied_counts)

    @property
    def settings(self) -> Sequence[LdaSettings]:
        """The settings of each model being fitted; ``model_index`` in other methods indexes this sequence."""
        return self._layout.settings

    def run_to(self, iteration: int) -> "Training":
        """Train up to the given iteration with periodic checkpoints. Only the returned state is valid afterwards."""
        with self._layout.cached_blocks():
            return self._run_to(iteration)

    def run_until_settled(
        self, min_iterations: int, max_iterations: int, tolerance: float
    ) -> tuple["Training", list[float]]:
        """Train until the relative change in the first model's log-likelihood is below ``tolerance``.

        Convergence checks run from ``min_iterations`` to ``max_iterations``. Also returns the log-likelihood history.
        An iteration's log-likelihood is only known once the next has run, so one lookahead iteration is cached.
        The lookahead state is checkpointed only after confirming that no earlier iteration has converged.
        """
        with self._layout.cached_blocks():
            checkpoint = state = next_state = self._run_to(min_iterations)._cached()
            try:
                while True:
                    next_state = state._following()._cached()
                    history = [
                        row.log_likelihood
                        for row in sorted(next_state._past_log_likelihoods().collect())
                    ]
                    if len(history) > 1 and (
                        abs(history[-1] - history[-2]) < tolerance * abs(history[-2])
                        or state.iteration >= max_iterations
                    ):
                        return (
                            checkpoint
                            if state is checkpoint
                            else checkpoint._superseded_by(state._write_after(0))
                        ), history
                    state._counts.unpersist()
                    state = next_state
                    if state.iteration - checkpoint.iteration == SAVE_INTERVAL:
                        checkpoint = state = checkpoint._superseded_by(
                            next_state._write_after(0)
                        )._cached()
                        next_state._counts.unpersist()
            finally:
                state._counts.unpersist()
                next_state._counts.unpersist()

    def log_likelihoods(self, model_index: int = 0) -> DataFrame:
        """Return ``(iteration, log_likelihood)`` for the training documents, up to and including this iteration."""
        with self._layout.cached_blocks():
            return materialize(self._following()._past_log_likelihoods(model_index))

    def term_counts(self, model_index: int = 0) -> DataFrame:
        """Return ``(term_id, topic_weights)``: each term's expected count per topic."""
        layout = self._layout
        n_shards = self._layout.blocks.n_shards
        counts_df = (
            self._rows()
            .filter(col("kind") != messages.DOCUMENTS)
            .select("term_ids", "counts")
        )
        if self._earlier_counts is not None:
            counts_df = counts_df.unionByName(self._earlier_counts.rows.drop("shard"))
        columns = layout.variants[model_index].columns
        sharded_rdd = counts_df.rdd.flatMap(
            partial(
                shards.from_counts,
                width=layout.width,
                columns=columns,
                n_shards=n_shards,
            )
        )
        sharded_df = layout.spark.createDataFrame(
            sharded_rdd, shards.SCHEMA, verifySchema=False
        )
        schema = (
            StructType()
            .add("term_id", LongType())
            .add("topic_weights", ArrayType(DoubleType()))
        )
        return _group_round_robin(sharded_df, "shard", n_shards).applyInArrow(
            shards.list_term_counts, schema
        )

    def document_counts(self, model_index: int = 0) -> DataFrame:
        """Return the keys and ``topic_weights`` of every document that contains a vocabulary term."""
        blocks = self._layout.blocks
        variant = self._layout.variants[model_index]
        keys_df = blocks.keys(self._layout.spark)
        counts_df = (
            self._rows()
            .filter(col("kind") == messages.DOCUMENTS)
            .select("address", "counts")
        )
        key_type = keys_df.schema["keys"].dataType.elementType
        schema = (
            StructType()
            .add("key", key_type)
            .add("topic_weights", ArrayType(DoubleType()))
        )
        cogrouped = _group_round_robin(keys_df, "block", blocks.count).cogroup(
            _group_round_robin(counts_df, "address", blocks.count)
        )
        weights = F.slice(
            "topic_weights", variant.columns.start + 1, variant.n_topics
        ).alias("topic_weights")
        return cogrouped.applyInArrow(messages.list_document_counts, schema).select(
            "key.*", weights
        )

    def count_documents(self) -> int:
        """Count the documents that contain a vocabulary term."""
        return (
            self._layout.blocks.keys(self._layout.spark)
            .agg(F.sum(size("keys")))
            .first()[0]
        )

    def _rows(self) -> DataFrame:
        return (
            self._layout.as_table(self._counts)
            if self._path is None
            else self._layout.read_table(self._path)
        )

    def _run_to(self, iteration: int) -> "Training":
        state = self
        while state.iteration < iteration:
            state = state._superseded_by(
                state._write_after(min(SAVE_INTERVAL, iteration - state.iteration))
            )
        return state

    def _following(self) -> "Training":
        """Return the next iteration's state lazily, without computing or checkpointing it."""
        layout = self._layout
        earlier_counts = self._earlier_counts
        counts = layout.next_counts(
            self._counts, layout.send_parts(self._counts), earlier_counts
        )
        return Training(self.iteration + 1, layout, counts, earlier_counts)

    def _cached(self) -> "Training":
        self._counts.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def _write_after(self, iterations: int) -> "Training":
        """Run additional iterations and write the resulting counts as an uncommitted checkpoint."""
        layout = self._layout
        end_iteration = self.iteration + iterations
        folder = layout.progress.begin(end_iteration)
        layout.write_after(iterations, self._counts, self._earlier_counts, folder.path)
        return Training(
            end_iteration,
            layout,
            layout.read_counts(folder.path),
            self._earlier_counts,
            folder.path,
            folder,
        )

    def _superseded_by(self, new_state: "Training") -> "Training":
        """Commit the checkpoint of ``new_state`` and delete the one written by this state, if any."""
        self._layout.progress.finish(new_state._saved)
        if self._saved is not None:
            self._saved.discard()
        return new_state

    def _past_log_likelihoods(self, model_index: int = 0) -> DataFrame:
        """Sum the log-likelihoods across blocks for each previous iteration."""
        histories = self._layout.as_table(
            self._counts.mapPartitions(messages.keep_histories)
        )
        exploded_df = histories.select(
            posexplode("log_likelihoods").alias("iteration", "by_model")
        )
        return exploded_df.groupBy("iteration").agg(
            F.sum(col("by_model")[model_index]).alias("log_likelihood")
        )


def _fingerprint(settings: Sequence[LdaSettings], *tables: DataFrame | None) -> str:
    """Hash a fit's settings and table contents into an identifier that is independent of row order."""
    checksums = [
        None if table is None else table.agg(bit_xor(xxhash64("*"))).first()[0]
        for table in tables
    ]
    return hashlib.sha256(
        repr((_PROGRESS_FORMAT, settings, checksums)).encode()
    ).hexdigest()[:16]
