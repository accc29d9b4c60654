"""Dictionary encoding of tokenized documents, for term counts and joins to a vocabulary of any size.

Joining every occurrence to a vocabulary shuffles more bytes than the original text, and frequent
terms cause skew. Instead, each scan task splits its documents into evenly sized chunks and replaces
their terms with chunk-local codes. Only a chunk's distinct terms are then counted or joined, so a
term takes one row per chunk regardless of its frequency, and the text is tokenized only once.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from topicloom.operators.arrays import split_to_lists
from topicloom.session import get_shuffle_partition_count
from topicloom.sources.workspace import fresh_folder, materialize

# Target chunk size, roughly 700,000 occurrences. A chunk ends with the document that reaches this threshold.
CHUNK_BYTES = 8 * 2**20

# Number of chunk ids reserved per scan task. Prime, so that the ids spread out modulo any partition count.
_MAX_CHUNKS = 2**31 - 1

# Documents and terms are written as rows of one table, so that a retried task replaces both together.
_ENCODED_COLUMNS = (
    StructType()
    .add("_chunk", LongType())
    .add("_codes", ArrayType(IntegerType()))
    .add("_code", IntegerType())
    .add("term", StringType())
    .add("term_count", LongType())
)


class Occurrences(NamedTuple):
    """The occurrences of vocabulary terms in ``n_docs`` documents, in text order.

    ``doc_of`` holds the document index of each occurrence, and ``term_of`` holds its vocabulary index.
    """

    n_docs: int
    doc_of: np.ndarray
    term_of: np.ndarray

    @classmethod
    def find(cls, documents: pa.ListArray, vocabulary: pa.Array) -> "Occurrences":
        """Look up the elements of each list in ``vocabulary``, dropping those without a match."""
        term_indices = pc.index_in(documents.flatten(), vocabulary)
        doc_indices = pc.list_parent_indices(documents).filter(term_indices.is_valid())
        return cls(
            len(documents), doc_indices.to_numpy(), term_indices.drop_null().to_numpy()
        )


# Takes a chunk's occurrences and one vocabulary value per matched term, and returns one struct per document.
Summary = Callable[[Occurrences, pa.Array], pa.StructArray]


@dataclass(frozen=True)
class EncodedDocuments:
    """Materialized, dictionary-encoded documents and their term dictionaries, as returned by ``encode``.

    ``by`` lists optional non-null grouping columns. Each group has its own vocabulary.
    """

    by: Sequence[str]
    _documents: DataFrame
    _terms: DataFrame

    @property
    def columns(self) -> list[str]:
        """The document column names, excluding the encoded terms."""
        return self.without_terms().columns

    def without_terms(self) -> DataFrame:
        """Return the documents without their encoded terms."""
        return self._documents.drop("_chunk", "_codes")

    def split(self, keys: DataFrame) -> tuple["EncodedDocuments", "EncodedDocuments"]:
        """Split into documents matching the materialized ``keys`` and the rest, each with their own term counts."""
        matched = materialize(self._documents.join(keys, keys.columns, "left_semi"))
        matched_counts = (
            matched.select("_chunk", explode("_codes").alias("_code"))
            .groupBy("_chunk", "_code")
            .count()
        )
        terms = materialize(
            self._terms.join(matched_counts, ["_chunk", "_code"], "left").fillna(
                {"count": 0}
            )
        )

        def build_subset(documents: DataFrame, count: Column) -> EncodedDocuments:
            subset_terms = (
                terms.withColumn("term_count", count)
                .where("term_count > 0")
                .drop("count")
            )
            return replace(
                self,
                _documents=documents.select(*self._documents.columns),
                _terms=subset_terms,
            )

        unmatched = self._documents.join(keys, keys.columns, "left_anti")
        return build_subset(matched, col("count")), build_subset(
            unmatched, col("term_count") - col("count")
        )

    def term_counts(self) -> DataFrame:
        """Count the occurrences of each group's terms as ``term_count``."""
        return self._terms.groupBy(*self.by, "term").agg(
            F.sum("term_count").alias("term_count")
        )

    def summarise(
        self,
        vocabulary: DataFrame,
        value_col: str,
        summary_fn: Summary,
        fields: StructType,
    ) -> DataFrame:
        """Return each document's ``columns`` plus the ``fields`` that ``summary_fn`` computes from its matched terms.

        ``vocabulary`` has one row per ``term`` and includes ``value_col``. If it also has the ``by`` columns,
        they are added to the join keys; otherwise all groups share the same vocabulary.
        """
        join_keys = [*(name for name in self.by if name in vocabulary.columns), "term"]
        entries = self._terms.join(
            vocabulary.select(*join_keys, value_col), join_keys
        ).select("_chunk", "_code", value_col)
        columns = self.columns
        schema = StructType([*self.without_terms().schema, *fields])
        arrow_schema = to_arrow_schema(schema)

        def summarise_chunk(documents: pa.Table, chunk_vocab: pa.Table) -> pa.Table:
            # Sort so that floating-point sums are deterministic.
            chunk_vocab = chunk_vocab.sort_by("_code")
            occurrences = Occurrences.find(
                documents["_codes"].combine_chunks(),
                chunk_vocab["_code"].combine_chunks(),
            )
            summaries = summary_fn(occurrences, chunk_vocab[value_col].combine_chunks())
            return pa.table(
                [*documents.select(columns).columns, *summaries.flatten()],
                schema=arrow_schema,
            )

        return (
            _group_by_chunk(self._documents)
            .cogroup(_group_by_chunk(entries))
            .applyInArrow(summarise_chunk, schema)
        )


def encode(
    documents: DataFrame, by: Sequence[str] = (), chunk_bytes: int = CHUNK_BYTES
) -> EncodedDocuments:
    """Dictionary-encode and write documents with a non-null ``terms`` array, in one pass without a shuffle."""
    passthrough_schema = documents.drop("terms").schema.toNullable()
    schema = StructType([*passthrough_schema, *_ENCODED_COLUMNS])
    arrow_schema = to_arrow_schema(schema)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_chunk_id = TaskContext.get().partitionId() * _MAX_CHUNKS
        for chunk_id, chunk in enumerate(
            _iter_chunks(batches, chunk_bytes), first_chunk_id
        ):
            for table in _encode_chunk(chunk, by):
                with_chunk_id = table.append_column(
                    "_chunk", pa.repeat(chunk_id, len(table))
                )
                yield from _pad_to_schema(with_chunk_id, arrow_schema).to_batches()

    path = fresh_folder(documents.sparkSession, "encoded")
    documents.mapInArrow(encode_partition, schema).write.parquet(path)

    def read_encoded(condition: Column, *columns: str) -> DataFrame:
        return (
            documents.sparkSession.read.schema(schema)
            .parquet(path)
            .where(condition)
            .select("_chunk", *columns)
        )

    is_term = col("_code").isNotNull()
    return EncodedDocuments(
        by,
        read_encoded(~is_term, *passthrough_schema.names, "_codes"),
        read_encoded(is_term, "_code", *by, "term", "term_count"),
    )


def _group_by_chunk(rows: DataFrame) -> GroupedData:
    """Group rows by chunk, assigning chunks to partitions round-robin. Hashing so few keys would cause skew."""
    n_partitions = get_shuffle_partition_count(rows.sparkSession)
    assigned = rows.withColumn("_task", (col("_chunk") % n_partitions).cast("int"))
    return assigned.repartitionById(n_partitions, "_task").groupBy("_task", "_chunk")


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(_first_rows(batch, chunk_bytes - buffered_bytes))
            buffered_bytes += buffer[-1].nbytes
            batch = batch.slice(len(buffer[-1]))
            if buffered_bytes >= chunk_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _first_rows(batch: pa.RecordBatch, n_bytes: int) -> pa.RecordBatch:
    """Return the shortest prefix of at least ``n_bytes``, or the whole batch if it is smaller."""
    return batch.slice(
        0,
        bisect_left(
            range(len(batch)), n_bytes, lo=1, key=lambda n: batch.slice(0, n).nbytes
        ),
    )


def _encode_chunk(chunk: pa.Table, by: Sequence[str]) -> tuple[pa.Table, pa.Table]:
    """Return the chunk's documents with ``_codes``, and a dictionary with one row per distinct group and term."""
    term_lists = chunk["terms"].combine_chunks()
    occurrences = term_lists.flatten()
    doc_indices = pc.list_parent_indices(term_lists).to_numpy()
    codes = _factorize(occurrences)
    for name in by:
        group_codes = _factorize(chunk[name].combine_chunks())[doc_indices]
        codes = _factorize(
            pa.array(group_codes.astype(np.int64) * len(occurrences) + codes)
        )

    counts = np.bincount(codes)
    position_by_code = np.empty(len(counts), np.int64)
    position_by_code[codes] = np.arange(len(codes))
    terms = {
        "_code": np.arange(len(counts)),
        "term": occurrences.take(position_by_code),
        "term_count": counts,
    }
    groups = {name: chunk[name].take(doc_indices[position_by_code]) for name in by}
    code_lists = split_to_lists(codes, np.bincount(doc_indices, minlength=len(chunk)))
    return chunk.drop_columns("terms").append_column("_codes", code_lists), pa.table(
        terms | groups
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as consecutive integer codes starting at 0, with equal values sharing a code."""
    return values.dictionary_encode().indices.to_numpy()


def _pad_to_schema(table: pa.Table, schema: pa.Schema) -> pa.Table:
    present = set(table.column_names)
    columns = [
        table[field.name] if field.name in present else pa.nulls(len(table), field.type)
        for field in schema
    ]
    return pa.table(columns, schema=schema)
