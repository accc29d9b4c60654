"""Approximate jobs that accept a bounded error to run in a single pass without shuffling the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, when

from topicloom.operators import sketches
from topicloom.operators.buckets import OUTER_SIZE
from topicloom.operators.vocabulary import COMMON_TERMS
from topicloom.plans.inputs import CorpusSource, tokenize_corpus, read_store


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms, overall and per source, to size a model before fitting it."""
    sizes_df = sketches.approx_distinct_terms(
        tokenize_corpus(spark, data_dir, "source_id"), "source_id"
    )
    return sizes_df.select(
        when(col("source_id").isNull(), "all").otherwise("source").alias("scope"), "*"
    )


def approx_common_terms(
    spark: SparkSession,
    source: CorpusSource,
    *,
    size: int = COMMON_TERMS,
    error_share: float = 1 / 20_000,
) -> DataFrame:
    """Estimate corpus-specific stop words. Each count's error is at most ``error_share`` of the total token count."""
    tokens_df = tokenize_corpus(spark, source).select(
        explode_outer("terms").alias("term")
    )
    common_terms_df = sketches.approx_frequent_values(
        tokens_df, "term", size, error_share
    )
    return common_terms_df.select(
        "rank", "term", "est_count", col("n_rows").alias("n_tokens")
    )


def approx_terms_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    field: str = "author",
    size: int = OUTER_SIZE,
    error_share: float = 1 / 5_000,
) -> DataFrame:
    """Estimate the most frequent values of ``field`` per index, with an error bound for each count."""
    top_values_df = sketches.approx_frequent_values(
        read_store(spark, data_dir), field, size, error_share, ["index_name"]
    )
    return top_values_df.select(
        "index_name",
        "rank",
        field,
        "est_count",
        "max_error",
        col("n_rows").alias("n_docs"),
    )


def approx_scan_windows(
    spark: SparkSession, data_dir: str, *, key: str = "serial_no", n_windows: int = 16
) -> DataFrame:
    """Estimate key boundaries that split each index into similarly sized scan ranges, even with sparse or duplicate keys."""
    return sketches.approx_quantile_boundaries(
        read_store(spark, data_dir), key, n_windows, ["index_name"]
    )
