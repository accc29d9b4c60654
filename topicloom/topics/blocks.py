"""Pack a corpus for training into size-bounded blocks of documents, stored as one row per block.

Documents that share a rare term, their *anchor*, are co-located in one block so that the term need not be shuffled
in every iteration. A corpus without anchors is split into blocks within its existing partitions.

A document group's topic totals are treated as the counts of one extra term, so they need no separate
aggregation step. These *total terms* use IDs from the bottom of the int64 range.
"""

import heapq
import json
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, length, size, struct, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from topicloom.operators.arrays import splitmix64, split_to_lists
from topicloom.session import get_shuffle_partition_count
from topicloom.sources import filesystem
from topicloom.sources.versions import VersionedTable
from topicloom.topics.corpus import Corpus

# A block ends with the document that brings it to this many tokens. Above BLOCK_TOPICS topics, blocks shrink to keep
# memory use constant. A document is never split, but needs only one cell per distinct term.
BLOCK_TOKENS = 500_000
BLOCK_TOPICS = 40

# A corpus that would leave cores idle gets smaller blocks, down to this size, below which task overhead dominates.
MIN_BLOCK_TOKENS = 80_000

# Approximate memory limit per training task, as a number of counts or the equivalent in block data.
TASK_COUNTS = 48_000_000

# Approximate maximum number of counts aggregated by one shard.
SHARD_COUNTS = 1_000_000

# Rows are few and large, so Parquet has to check its page and row group sizes after each one.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}

FIRST_TOTAL_ID = np.iinfo(np.int64).min
FIRST_TERM_ID = FIRST_TOTAL_ID + 2**48

# Number of block IDs reserved per packing task. It is prime so that IDs spread evenly modulo any task count.
_BLOCK_NUMBERS = 32_749

# Approximate maximum blocks per packing task when repartitioning by anchor, so that the sort fits in memory.
_BLOCKS_PER_PACKING_TASK = 16

# Size of each block's k-minimum-values sketch, which estimates distinct terms across any set of blocks to about 6%.
_SKETCH_SIZE = 256

_DESCRIPTION_FILE = "_blocks.json"

_ARRAY_TYPES = {
    "doc_hashes": np.int64,
    "doc_total_rows": np.int32,
    "doc_vocab_sizes": np.float64,
    "term_ids": np.int64,
    "term_lengths": np.int32,
    "cell_docs": np.int32,
    "cell_counts": np.float64,
}


class Block(NamedTuple):
    """A sparse term-document matrix, with terms sorted by ID and cells stored in term-major order.

    ``doc_total_rows`` maps each document to the index of its group's total term in ``term_ids``.
    """

    number: int
    doc_hashes: np.ndarray
    doc_total_rows: np.ndarray
    doc_vocab_sizes: np.ndarray
    term_ids: np.ndarray
    term_lengths: np.ndarray
    cell_docs: np.ndarray
    cell_counts: np.ndarray

    @classmethod
    def unpack(cls, packed: Row) -> "Block":
        """Deserialize a packed row, downcasting the cell arrays to the smallest lossless dtypes."""
        arrays = {
            name: np.frombuffer(packed[name], dtype)
            for name, dtype in _ARRAY_TYPES.items()
        }
        return cls(
            packed["block"],
            **arrays
            | {
                name: _downcast_if_lossless(arrays[name])
                for name in ("cell_docs", "cell_counts")
            },
        )


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    downcast = values.astype(np.min_scalar_type(int(values.max())))
    return downcast if np.array_equal(downcast, values) else values


def _pack_partition(
    batches: Iterator[pa.RecordBatch], block_tokens: float
) -> Iterator[pa.RecordBatch]:
    """Split a partition's count vectors into blocks and pack them, keeping one block in memory at a time."""
    first_block_id = TaskContext.get().partitionId() * _BLOCK_NUMBERS
    for offset, (_, chunks) in enumerate(
        groupby(_split_at_block_boundaries(batches, block_tokens), itemgetter(0))
    ):
        if offset == _BLOCK_NUMBERS:
            raise ValueError(
                f"One task holds over {_BLOCK_NUMBERS} blocks. Raise spark.sql.shuffle.partitions."
            )
        yield _pack_block(
            first_block_id + offset, pa.Table.from_batches(chunk for _, chunk in chunks)
        )


def _split_at_block_boundaries(
    batches: Iterable[pa.RecordBatch], block_tokens: float
) -> Iterator[tuple[float, pa.RecordBatch]]:
    """Yield ``(block index, batch slice)`` pairs, bucketing documents by token offset in steps of ``block_tokens``."""
    tokens_seen = 0.0
    for batch in batches:
        doc_lengths = np.bincount(
            pc.list_parent_indices(batch["counts"]),
            batch["counts"].flatten(),
            len(batch),
        )
        token_offsets = tokens_seen + np.cumsum(doc_lengths) - doc_lengths
        block_indices, starts, lengths = np.unique(
            token_offsets // block_tokens, return_index=True, return_counts=True
        )
        yield from zip(block_indices, map(batch.slice, starts, lengths), strict=True)
        tokens_seen += doc_lengths.sum()


def _pack_block(block_id: int, documents: pa.Table) -> pa.RecordBatch:
    """Serialize a block's non-empty count vectors into a single row."""
    groups, first_docs, doc_groups = np.unique(
        documents["group_no"], return_index=True, return_inverse=True
    )

    # Add a zero-count cell for each total term so that every term has at least one cell.
    cell_terms = np.concatenate(
        [FIRST_TOTAL_ID + groups, pc.list_flatten(documents["term_ids"])]
    )
    cell_docs = np.concatenate(
        [first_docs, pc.list_parent_indices(documents["term_ids"])]
    )
    cell_counts = np.concatenate(
        [np.zeros(len(groups)), pc.list_flatten(documents["counts"])]
    )

    term_ids, cell_rows = np.unique(cell_terms, return_inverse=True)
    sort_order = np.argsort(cell_rows * len(documents) + cell_docs)

    arrays = {
        "doc_hashes": documents["doc_hash"].to_numpy(),
        "doc_total_rows": cell_rows[doc_groups],
        "doc_vocab_sizes": documents["vocab_size"].to_numpy(),
        "term_ids": term_ids,
        "term_lengths": np.bincount(cell_rows),
        "cell_docs": cell_docs[sort_order],
        "cell_counts": cell_counts[sort_order],
    }
    packed = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_TYPES.items()
    }
    keys = split_to_lists(documents["key"].combine_chunks(), [len(documents)])
    sketch = [np.sort(splitmix64(term_ids))[:_SKETCH_SIZE].tobytes()]
    return pa.record_batch(
        {
            "block": pa.array([block_id], pa.int32()),
            "keys": keys,
            "sketch": sketch,
            **packed,
        }
    )


class Blocks(NamedTuple):
    """Metadata for persisted blocks, including the term shard count and the block IDs assigned to each task.

    ``count`` is the target block count. The actual count can be higher, as each packing task ends with a partial block.
    """

    path: str
    schema: StructType
    count: int
    n_shards: int
    tasks: list[list[int]]

    def matrices(self, spark: SparkSession) -> DataFrame:
        """Read each block's sparse matrix."""
        return spark.read.schema(self.schema).parquet(self.path).drop("keys", "sketch")

    def keys(self, spark: SparkSession) -> DataFrame:
        """Read each block's document keys, in matrix order."""
        return spark.read.schema(self.schema).parquet(self.path).select("block", "keys")


def write_blocks(
    corpus: Corpus, path: str, n_topics: int, n_blocks: int | None = None
) -> Blocks:
    """Write the corpus's non-empty documents as blocks under ``path``, or reuse previously committed blocks."""
    spark = corpus.documents.sparkSession
    doc_hash = xxhash64(*corpus.keys)
    has_anchors = "_anchor" in corpus.documents.columns
    documents = corpus.documents.filter(size("term_ids") > 0).select(
        doc_hash.alias("doc_hash"),
        (xxhash64(coalesce("_anchor", doc_hash)) if has_anchors else doc_hash).alias(
            "place"
        ),
        struct(*corpus.keys).alias("key"),
        "group_no",
        "vocab_size",
        "term_ids",
        "counts",
    )
    schema = (
        StructType()
        .add("block", IntegerType())
        .add("keys", ArrayType(documents.schema["key"].dataType))
    )
    for name in ("sketch", *_ARRAY_TYPES):
        schema.add(name, BinaryType())

    table = VersionedTable(spark, path)
    if (existing_version := table.latest()) is not None:
        metadata = json.loads(
            filesystem.read_text(spark, f"{existing_version.path}/{_DESCRIPTION_FILE}")
        )
        return Blocks(existing_version.path, schema, **metadata)

    count = n_blocks or _choose_block_count(spark, corpus.n_tokens, n_topics)
    pack = partial(_pack_partition, block_tokens=corpus.n_tokens / count)
    if has_anchors:
        # The shuffle also separates counting from packing; a single stage would need two Python workers per core.
        documents = documents.repartition(
            min(
                count,
                max(
                    get_shuffle_partition_count(spark),
                    count // _BLOCKS_PER_PACKING_TASK,
                ),
            ),
            "place",
        )
    with table.new_version() as folder:
        # Sorting makes blocks deterministic across task retries and concentrates each group's terms in few blocks.
        packed = documents.sortWithinPartitions(
            "group_no", "place", "doc_hash"
        ).mapInArrow(pack, schema)
        packed.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(folder.path)
        shapes = _collect_block_stats(spark.read.schema(schema).parquet(folder.path))
        n_shards = _choose_shard_count(
            spark, corpus, n_topics, sum(shape.n_terms for shape in shapes)
        )
        metadata = {
            "count": count,
            "n_shards": n_shards,
            "tasks": _assign_blocks_to_tasks(spark, shapes, n_topics, count),
        }
        filesystem.write_text(
            spark, f"{folder.path}/{_DESCRIPTION_FILE}", json.dumps(metadata)
        )
    return Blocks(folder.path, schema, **metadata)


def _choose_block_count(spark: SparkSession, n_tokens: int, n_topics: int) -> int:
    """Choose a block count that bounds block size and is a multiple of the number of cores worth using."""
    min_blocks = n_tokens / (BLOCK_TOKENS * min(BLOCK_TOPICS / n_topics, 1))
    n_cores = max(
        min(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_tokens / MIN_BLOCK_TOKENS),
        ),
        2,
    )
    return n_cores * math.ceil(min_blocks / n_cores)


def _collect_block_stats(packed: DataFrame) -> list[Row]:
    """Collect each block's document, term and cell counts, along with its term sketch."""
    source_cols = {
        "n_docs": "doc_total_rows",
        "n_terms": "term_lengths",
        "n_cells": "cell_docs",
    }
    size_cols = (
        (length(column) / np.dtype(_ARRAY_TYPES[column]).itemsize)
        .cast("long")
        .alias(name)
        for name, column in source_cols.items()
    )
    return packed.select("block", "sketch", *size_cols).collect()


def _assign_blocks_to_tasks(
    spark: SparkSession, shapes: list[Row], n_topics: int, n_full_blocks: int
) -> list[list[int]]:
    """Balance blocks across one task per core, or a multiple of that if a task would exceed the memory limit.

    Each extra task shuffles its shared terms in every iteration, so tasks are added only when memory requires it.
    """
    n_tasks = n_cores = min(spark.sparkContext.defaultParallelism, n_full_blocks)
    while True:
        tasks = _balance_blocks(shapes, min(n_tasks, len(shapes)))
        memory_ratio = (
            max(_estimate_peak_memory(task, n_topics) for task in tasks) / TASK_COUNTS
        )
        if memory_ratio <= 1 or n_tasks >= len(shapes):
            return [[shape.block for shape in task] for task in tasks]
        n_tasks = n_cores * math.ceil(n_tasks * memory_ratio / n_cores)


def _balance_blocks(shapes: list[Row], n_tasks: int) -> list[list[Row]]:
    tasks = [[] for _ in range(n_tasks)]
    load_heap = [(0, task_id) for task_id in range(n_tasks)]
    for shape in sorted(shapes, key=lambda shape: (-shape.n_cells, shape.block)):
        load, task_id = load_heap[0]
        tasks[task_id].append(shape)
        heapq.heapreplace(load_heap, (load + shape.n_cells, task_id))
    return tasks


def _estimate_peak_memory(shapes: list[Row], n_topics: int) -> float:
    """Estimate a task's peak memory use, in units of 8-byte counts.

    During setup, a task holds all its blocks in memory. An iteration reads them one at a time and holds the document
    counts plus the old and new counts of each distinct term, regardless of how many blocks contain that term.
    """
    hashes = np.unique(
        np.frombuffer(b"".join(shape.sketch for shape in shapes), np.uint64)
    )[:_SKETCH_SIZE]
    n_terms = (
        len(hashes)
        if len(hashes) < _SKETCH_SIZE
        else (_SKETCH_SIZE - 1) * 2**64 / int(hashes[-1])
    )
    setup_memory = sum(
        shape.n_cells / 2 + 1.5 * shape.n_terms + 2.5 * shape.n_docs for shape in shapes
    )
    return max(
        setup_memory, n_topics * (sum(shape.n_docs for shape in shapes) + 2 * n_terms)
    )


def _choose_shard_count(
    spark: SparkSession, corpus: Corpus, n_topics: int, n_block_terms: int
) -> int:
    """Choose enough shards to bound each shard's input, adding more only if a large matrix would leave cores idle."""
    target_cores = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_topics * corpus.n_terms / MIN_BLOCK_TOKENS),
    )
    return max(math.ceil(n_topics * n_block_terms / SHARD_COUNTS), target_cores)
