"""Build a training corpus from tokenised documents: a vocabulary and one count vector per document."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from topicloom.operators import vocabulary as vocab
from topicloom.operators.encoding import EncodedDocuments
from topicloom.operators.joins import lookup_join
from topicloom.operators.vectors import (
    anchored_count_vectors,
    count_vectors,
    merged_count_vectors,
)
from topicloom.sources.workspace import materialize


@dataclass(frozen=True)
class Corpus:
    """Input data for model training.

    ``documents`` contains the ``keys``, the distinct ``term_ids`` and their ``counts``. Documents with the
    same ``group_no`` share one model over ``vocab_size`` terms, and term IDs are disjoint between groups.
    ``n_terms`` is the number of terms across all groups, and ``n_tokens`` is their total occurrence count.
    If an ``_anchor`` column is present, training co-locates documents with the same anchor.
    """

    documents: DataFrame
    keys: Sequence[str]
    vocabulary: DataFrame
    n_terms: int
    n_tokens: int


def build_corpus_without_common_terms(
    documents: EncodedDocuments, n_common: int = vocab.COMMON_TERMS
) -> Corpus:
    """Build a corpus that excludes the ``n_common`` most frequent terms."""
    vocabulary = vocab.drop_common_terms(documents.term_counts(), n_common)
    return _build_single_group_corpus(
        anchored_count_vectors(documents, vocabulary), documents.columns, vocabulary
    )


def build_corpus_from_frequent_terms(
    df: DataFrame, keys: Sequence[str], vocab_size: int
) -> Corpus:
    """Build a corpus from the ``vocab_size`` most frequent terms, merging rows with equal keys into one document."""
    vocabulary = materialize(
        vocab.most_frequent_terms(vocab.count_terms(df), vocab_size)
    )
    return _build_single_group_corpus(
        merged_count_vectors(df, keys, vocabulary), keys, vocabulary
    )


def build_corpus_from_known_terms(
    documents: EncodedDocuments, known_terms: DataFrame, vocab_size: int | None = None
) -> Corpus:
    """Build a corpus from the terms of a saved vocabulary that occur in the documents, preserving their IDs.

    Pass ``vocab_size`` if the model also covers known terms that are absent from these documents.
    """
    vocabulary = materialize(
        known_terms.select("term_id", "term").join(documents.term_counts(), "term")
    )
    return _build_single_group_corpus(
        anchored_count_vectors(documents, vocabulary),
        documents.columns,
        vocabulary,
        vocab_size,
    )


def _build_single_group_corpus(
    vectors: DataFrame,
    keys: Sequence[str],
    vocabulary: DataFrame,
    vocab_size: int | None = None,
) -> Corpus:
    n_terms, n_tokens = vocabulary.agg(count("*"), F.sum("term_count")).first()
    group_metadata = {
        "group_no": lit(0).cast("long"),
        "vocab_size": lit(vocab_size or n_terms).cast("long"),
    }
    return Corpus(
        vectors.withColumns(group_metadata), keys, vocabulary, n_terms, n_tokens or 0
    )


def build_grouped_corpus(
    documents: EncodedDocuments, min_vocab_size: int, n_common: int = vocab.COMMON_TERMS
) -> tuple[Corpus, DataFrame]:
    """Build a corpus with a separate vocabulary per group, skipping groups with fewer than ``min_vocab_size`` terms.

    Also returns one summary row per group, with ``n_docs``, ``vocab_size`` and a ``skipped`` flag.
    """
    group_cols = list(documents.by)
    vocabulary = vocab.drop_common_terms(documents.term_counts(), n_common, group_cols)
    vocab_stats = vocabulary.groupBy(*group_cols).agg(
        F.min("term_id").alias("group_no"),
        count("*").alias("vocab_size"),
        F.sum("term_count").alias("n_tokens"),
    )
    doc_counts = (
        documents.without_terms().groupBy(*group_cols).agg(count("*").alias("n_docs"))
    )
    group_stats = doc_counts.join(vocab_stats, group_cols, "left").fillna(
        {"vocab_size": 0}
    )
    groups = materialize(
        group_stats.withColumn("skipped", col("vocab_size") < min_vocab_size)
    )

    eligible_groups = groups.filter(~col("skipped"))
    vectors = lookup_join(
        count_vectors(documents, vocabulary),
        eligible_groups.select(*group_cols, "group_no", "vocab_size"),
        group_cols,
    )
    n_terms, n_tokens = eligible_groups.agg(
        zeroifnull(F.sum("vocab_size")), zeroifnull(F.sum("n_tokens"))
    ).first()
    return Corpus(
        vectors, documents.columns, vocabulary, n_terms, n_tokens
    ), groups.drop("group_no", "n_tokens")
