"""Term counting and vocabulary selection.

Each document is a row with a ``terms`` array. Terms are always sorted by descending count, with ties
broken by code point, so a vocabulary is deterministic regardless of input partitioning.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    lit,
    posexplode_outer,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from topicloom.operators.joins import lookup_join
from topicloom.operators.ranking import number_rows, number_within_groups, top_per_group
from topicloom.sources.workspace import materialize

# Number of most frequent terms to treat as corpus-specific stop words.
COMMON_TERMS = 300


def by_frequency() -> list[Column]:
    """Return the sort order for terms: count descending, then term ascending."""
    return [desc("term_count"), asc("term")]


def count_terms(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each term as ``term_count``."""
    tokens_df = documents.select(*by, explode_outer("terms").alias("term")).filter(
        col("term").isNotNull()
    )
    return tokens_df.groupBy(*by, "term").agg(count("*").alias("term_count"))


def count_terms_and_documents(
    documents: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``term_count`` and ``doc_count`` for each term, treating every row as a document.

    Each row's distinct terms are appended to its tokens, so both counts are aggregated
    map-side and no (document, term) pairs are shuffled.
    """
    tokens_and_distinct_terms = concat("terms", array_distinct("terms"))
    combined_df = documents.select(
        *by, F.size("terms").alias("_length"), tokens_and_distinct_terms.alias("terms")
    )
    exploded_df = combined_df.select(
        *by, "_length", posexplode_outer("terms").alias("_position", "term")
    )
    is_occurrence = col("_position") < col("_length")
    return (
        exploded_df.filter(col("term").isNotNull())
        .groupBy(*by, "term")
        .agg(
            count_if(is_occurrence).alias("term_count"),
            count_if(~is_occurrence).alias("doc_count"),
        )
    )


def count_document_terms(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-document term frequency as ``n``, treating rows with the same ``keys`` as one document."""
    return count_terms(df, keys).withColumnRenamed("term_count", "n")


def rank_terms(
    counts_df: DataFrame, output_col: str = "rank", start: int = 1
) -> DataFrame:
    """Rank all terms by descending frequency."""
    return number_rows(counts_df, by_frequency(), output_col, start).rows


def index_terms(
    counts_df: DataFrame, n_common: int = COMMON_TERMS, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``term_id`` that is null for the ``n_common`` most frequent terms and zero-based for the rest.

    With ``by``, common terms are determined per group, and ids are globally unique but not contiguous.
    """
    if by:
        numbered_df = number_rows(counts_df, [*by, *by_frequency()], "term_id").rows
        ranked_df = number_within_groups(numbered_df, by, "term_id", "_place")
        in_vocab = col("_place") >= n_common
    else:
        ranked_df = rank_terms(counts_df, "term_id", start=-n_common)
        in_vocab = col("term_id") >= 0
    return ranked_df.select(
        when(in_vocab, col("term_id")).alias("term_id"), *counts_df.columns
    )


def drop_common_terms(
    counts_df: DataFrame, n_common: int = COMMON_TERMS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the vocabulary of terms that ``index_terms`` assigns a non-null id."""
    return index_terms(counts_df, n_common, by).filter(col("term_id").isNotNull())


def most_frequent_terms(counts_df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most frequent terms with a zero-based ``term_id``."""
    ranked_df = top_per_group(counts_df, [], by_frequency(), size, "term_id")
    return ranked_df.withColumn("term_id", col("term_id").cast("long") - 1)


def min_doc_count(min_doc_freq: float, n_docs: int) -> int:
    """Convert a minimum document frequency to a count, treating values below 1 as an exact fraction of ``n_docs``."""
    return math.ceil(
        Fraction(str(min_doc_freq)) * n_docs if min_doc_freq < 1 else min_doc_freq
    )


def extend_vocabulary(
    vocabulary: DataFrame, counts_df: DataFrame, n_common: int = COMMON_TERMS
) -> DataFrame:
    """Append a corpus's new terms after a saved vocabulary's highest id, excluding the corpus's common terms."""
    counts_df = materialize(counts_df)
    max_id = vocabulary.agg(F.max("term_id")).first()[0]
    oov_df = _exclude_common_terms(counts_df, counts_df, n_common).join(
        vocabulary, "term", "left_anti"
    )
    new_df = rank_terms(oov_df, "term_id", start=0 if max_id is None else max_id + 1)
    existing_df = (
        vocabulary.select("term_id", "term")
        .join(counts_df, "term", "left")
        .fillna({"term_count": 0})
    )
    extended_df = existing_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    return extended_df.select("term_id", "term", "term_count", "is_new")


def top_terms_per_group(
    documents: DataFrame, group_col: str, size: int = 10, n_common: int = COMMON_TERMS
) -> DataFrame:
    """Rank the most frequent terms in each non-null group, excluding corpus-wide common terms."""
    counts_df = materialize(count_terms_and_documents(documents, [group_col]))
    totals_df = counts_df.groupBy("term").agg(F.sum("term_count").alias("term_count"))
    candidates_df = _exclude_common_terms(
        counts_df.filter(col(group_col).isNotNull()), totals_df, n_common
    )
    return top_per_group(candidates_df, [group_col], by_frequency(), size)


def _exclude_common_terms(
    df: DataFrame, totals_df: DataFrame, n_common: int
) -> DataFrame:
    common_terms_df = totals_df.orderBy(*by_frequency()).limit(n_common).select("term")
    return df.join(broadcast(common_terms_df), "term", "left_anti")


def vocabulary_coverage(
    documents: DataFrame, keys: Sequence[str], group_col: str, vocabulary: DataFrame
) -> DataFrame:
    """Compute a vocabulary's token and document coverage for each group, including the null group.

    A single pass aggregates in-vocabulary tokens by document and out-of-vocabulary tokens by term.
    Each document is counted by its first token or, if empty, by the null row from ``posexplode_outer``.
    """
    tokens_df = documents.select(
        group_col, *keys, posexplode_outer("terms").alias("position", "term")
    )
    encoded_df = lookup_join(
        tokens_df, vocabulary.select("term", "term_id"), ["term"], "left"
    )
    in_vocab = col("term_id").isNotNull()
    doc_key = when(in_vocab, struct(*keys))
    new_term = when(~in_vocab, col("term"))
    counts_df = encoded_df.groupBy(
        group_col, doc_key.alias("document"), new_term.alias("new_term")
    ).agg(
        count("term").alias("n"),
        count_if(zeroifnull("position") == 0).alias("n_starts"),
    )
    summary_df = counts_df.groupBy(group_col).agg(
        F.sum("n_starts").alias("n_docs"),
        (F.sum("n_starts") - count("document")).alias("n_unscorable"),
        F.sum("n").alias("n_tokens"),
        F.sum(when(col("document").isNotNull(), col("n")).otherwise(0)).alias(
            "n_known"
        ),
        count("new_term").alias("n_new_terms"),
    )
    return summary_df.withColumn("coverage", try_divide("n_known", "n_tokens"))
