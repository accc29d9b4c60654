"""Term-id representations of documents: sequences, sparse count vectors and a dense document-term matrix.

A vocabulary is a materialized table in which ``term`` and ``term_id`` are each unique. Out-of-vocabulary terms
are dropped; a document with no in-vocabulary terms is retained with empty arrays.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    from_json,
    lit,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from topicloom.operators.arrays import split_to_lists
from topicloom.operators.encoding import EncodedDocuments, Occurrences
from topicloom.operators.joins import lookup_join, map_list_elements

_VECTOR = (
    StructType()
    .add("term_ids", ArrayType(LongType()))
    .add("counts", ArrayType(LongType()))
)

# Maximum corpus frequency of an anchor term. This also bounds the number of documents that share an anchor.
MAX_ANCHOR_COUNT = 200


def encode_term_sequences(
    documents: DataFrame, keys: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Encode each document as ``term_ids`` in text order, counting dropped out-of-vocabulary tokens in ``n_unknown``."""
    sized_df = documents.select(*keys, "terms").withColumn(
        "n_terms", size("terms").cast("long")
    )
    encoded_df = map_list_elements(
        sized_df, "terms", vocabulary.select("term", "term_id"), "term_ids"
    )
    return encoded_df.select(
        *keys, "term_ids", (col("n_terms") - size("term_ids")).alias("n_unknown")
    )


def count_vectors(documents: EncodedDocuments, vocabulary: DataFrame) -> DataFrame:
    """Return a sparse count vector per document: distinct ``term_ids`` in ascending order and their ``counts``."""
    return documents.summarise(vocabulary, "term_id", _build_count_vectors, _VECTOR)


def _build_count_vectors(found: Occurrences, term_ids: pa.Array) -> pa.StructArray:
    sorted_ids, term_to_column = np.unique(term_ids, return_inverse=True)
    n_columns = max(len(sorted_ids), 1)
    flat_indices, counts = np.unique(
        found.doc_of * n_columns + term_to_column[found.term_of], return_counts=True
    )
    doc_indices, column_indices = np.divmod(flat_indices, n_columns)
    lengths = np.bincount(doc_indices, minlength=found.n_docs)
    list_arrays = [
        split_to_lists(sorted_ids[column_indices], lengths),
        split_to_lists(counts, lengths),
    ]
    return pa.StructArray.from_arrays(list_arrays, _VECTOR.names)


def anchored_count_vectors(
    documents: EncodedDocuments, vocabulary: DataFrame
) -> DataFrame:
    """Return ``count_vectors`` plus ``_anchor``, the id of the rarest term shared with another document.

    The anchor is null if no shared term is within ``MAX_ANCHOR_COUNT``. ``vocabulary`` must include
    ``term_count`` computed over these documents.
    """
    entries_df = vocabulary.withColumn("_entry", struct("term_id", "term_count"))
    return documents.summarise(
        entries_df,
        "_entry",
        _build_anchored_vectors,
        StructType([*_VECTOR]).add("_anchor", LongType()),
    )


def _build_anchored_vectors(
    found: Occurrences, entries: pa.StructArray
) -> pa.StructArray:
    term_ids, counts = _build_count_vectors(found, entries.field("term_id")).flatten()
    sorted_entries = entries.take(
        np.lexsort([entries.field("term_id"), entries.field("term_count")])
    )
    ranks = pc.index_in(term_ids.flatten(), sorted_entries.field("term_id")).to_numpy()
    corpus_counts = sorted_entries.field("term_count").to_numpy()[ranks]
    is_candidate = (corpus_counts > counts.flatten().to_numpy()) & (
        corpus_counts <= MAX_ANCHOR_COUNT
    )
    min_ranks = np.full(found.n_docs, len(entries), ranks.dtype)
    np.minimum.at(
        min_ranks,
        pc.list_parent_indices(term_ids).to_numpy()[is_candidate],
        ranks[is_candidate],
    )
    anchors = sorted_entries.field("term_id").take(
        pa.array(min_ranks, mask=min_ranks == len(entries))
    )
    return pa.StructArray.from_arrays(
        [term_ids, counts, anchors], [*_VECTOR.names, "_anchor"]
    )


def merged_count_vectors(
    df: DataFrame, keys: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Return count vectors, treating all rows with the same ``keys`` as one document.

    Counts are aggregated before ``collect_list``, so vector length is bounded by the vocabulary size.
    """
    tokens_df = df.select(*keys, explode_outer("terms").alias("term"))
    encoded_df = lookup_join(
        tokens_df, vocabulary.select("term", "term_id"), ["term"], "left"
    )
    counts_df = encoded_df.groupBy(*keys, "term_id").agg(count("*").alias("n"))
    in_vocab_entry = when(col("term_id").isNotNull(), struct("term_id", "n"))
    vectors_df = counts_df.groupBy(*keys).agg(
        sort_array(collect_list(in_vocab_entry)).alias("_cells")
    )
    return vectors_df.select(
        *keys, col("_cells.term_id").alias("term_ids"), col("_cells.n").alias("counts")
    )


def dense_cells(
    vectors_df: DataFrame, keys: Sequence[str], vocab_size: int
) -> DataFrame:
    """Return a ``(keys, term_id, n)`` row for every document and id below ``vocab_size``, including zero counts."""
    zeros = array_repeat(lit(0).cast("long"), vocab_size)
    sparse_df = vectors_df.select(
        *keys, map_from_arrays("term_ids", "counts").alias("_counts")
    )
    exploded_df = sparse_df.select("*", posexplode(zeros).alias("term_id", "_zero"))
    term_id = col("term_id").cast("long")
    return exploded_df.select(
        *keys, term_id, coalesce(try_element_at("_counts", term_id), "_zero").alias("n")
    )


def with_ml_vectors(
    vectors_df: DataFrame, vocab_size: int, output_col: str = "features"
) -> DataFrame:
    """Add the count vectors as a column of sparse ``pyspark.ml`` vectors for use with MLlib estimators.

    Spark has no built-in function to construct a sparse vector, but ``from_json`` can parse its serialized form.
    """
    vector_struct = struct(
        lit(0).alias("type"),
        lit(vocab_size).alias("size"),
        col("term_ids").alias("indices"),
        col("counts").alias("values"),
    )
    parsed = from_json(
        to_json(struct(vector_struct.alias(output_col))),
        StructType().add(output_col, VectorUDT()),
    )
    return vectors_df.withColumn(output_col, parsed[output_col])
