"""Jobs that search, scan and aggregate the document store."""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc_nulls_last, lit
from pyspark.sql.types import DataType

from topicloom.functions.predicates import Query
from topicloom.functions.text import count_word
from topicloom.operators import buckets, saved_searches, scans, statistics
from topicloom.operators.ranking import make_ids_consecutive, number_within_groups
from topicloom.plans.inputs import (
    DOCUMENT_KEYS,
    PUBLISHED_QUERY,
    SEARCHABLE_FIELDS,
    POPULAR_QUERY,
    read_store,
)
from topicloom.plans.outputs import JobOutputs
from topicloom.sources.tables import read_table

TERM_FILTERS = {"category": "science", "tags": "urgent", "meta.region": "north"}

RANGE_FILTERS = {
    "view_count": (1000, 5000),
    "serial_no": (2**53 + 1, 2**54),
    "ratings": (4, 5),
    "created_at": (datetime(2024, 3, 1), datetime(2024, 4, 1)),
}

URGENT_HIGH_RATING_QUERY = {
    "term": {"status": "published", "tags": "urgent"},
    "range": {"view_count": (0, 5000), "ratings": (8, 10)},
}

LOW_VIEWS_ENGLISH_QUERY = {"term": {"lang": "en"}, "range": {"view_count": (0, 99)}}


def _filter_each(
    documents: DataFrame, kind: str, clauses: Mapping[str, Any]
) -> DataFrame:
    queries = {field: {kind: {field: operand}} for field, operand in clauses.items()}
    return scans.search_each(documents, queries, "field").select(
        "field", *DOCUMENT_KEYS
    )


def term_filter(
    spark: SparkSession, data_dir: str, *, values: Mapping[str, Any] = TERM_FILTERS
) -> DataFrame:
    """Apply a separate term filter for each field and return the matching document keys."""
    return _filter_each(read_store(spark, data_dir), "term", values)


def range_filter(
    spark: SparkSession, data_dir: str, *, bounds: Mapping[str, tuple] = RANGE_FILTERS
) -> DataFrame:
    """Apply a separate range filter for each field and return the matching document keys."""
    return _filter_each(read_store(spark, data_dir), "range", bounds)


def bool_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Query = URGENT_HIGH_RATING_QUERY,
    fields: Sequence[str] = ("author", "view_count"),
) -> DataFrame:
    """Return the keys and requested fields of documents that match all clauses of a query."""
    return scans.project_fields(
        scans.search(read_store(spark, data_dir), query), [*DOCUMENT_KEYS, *fields]
    )


def token_filter(
    spark: SparkSession, data_dir: str, *, word: str = "velmora"
) -> DataFrame:
    """Return the documents whose body contains ``word``, with its occurrence count."""
    word_counts = read_store(spark, data_dir).select(
        *DOCUMENT_KEYS, "author", count_word("body", word).alias("n_hits")
    )
    return word_counts.filter(col("n_hits") > 0)


def search_with_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    index: str = "articles",
    query: Query = POPULAR_QUERY,
    bucket_fields: Sequence[str] = ("author", "category"),
) -> DataFrame:
    """Run a search and return the match count, the first ten hits by ID and nested buckets in one DataFrame."""
    documents = read_store(spark, data_dir).filter(col("index_name") == index)
    response = buckets.execute_search(documents, query, bucket_fields, "doc_id")
    return buckets.flatten_response(response, bucket_fields, "doc_id")


def bucket_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Query = PUBLISHED_QUERY,
    bucket_fields: Sequence[str] = ("category", "meta.region"),
    statistics_field: str = "ratings",
) -> DataFrame:
    """Count query matches in nested buckets and compute statistics for a numeric field per top-level bucket.

    Returns one row per leaf bucket. Columns are named after the last segment of the field path: bucketing by
    ``meta.region`` produces ``region`` and ``region_count``; statistics on ``ratings`` produce ``min_ratings``,
    ``max_ratings`` and ``mean_ratings``.
    """
    matches = scans.search(read_store(spark, data_dir), query)
    levels = buckets.build_bucket_levels(matches, bucket_fields)
    members = buckets.explode_bucket_members(matches, bucket_fields[0], levels[0])
    stats = statistics.extended_stats(members, [statistics_field], ["value_0"])

    *bucket_names, stats_name = (
        field.partition(":")[0].rpartition(".")[2]
        for field in [*bucket_fields, statistics_field]
    )
    columns = []
    for depth, name in enumerate(bucket_names):
        columns += [
            col(f"value_{depth}").alias(name),
            col(f"count_{depth}").alias(f"{name}_count"),
        ]
    for metric in ("min_value", "max_value", "mean"):
        columns.append(
            col(metric).alias(f"{metric.removesuffix('_value')}_{stats_name}")
        )
    return buckets.leaf_buckets(levels).join(stats, "value_0", "left").select(*columns)


def key_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Query = PUBLISHED_QUERY,
    key: str = "serial_no",
    fields: Sequence[str] = ("author", "score", "headline"),
    window: int = scans.KEY_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the requested fields of matching documents to ``scan``, partitioned by index and sorted by key.

    Returns the rows read back from the export, with each match's key window and its ``position`` within its index.
    """
    ordered = scans.scan_in_key_order(
        read_store(spark, data_dir), query, fields, "index_name", key, "doc_id", window
    )
    # Partition by a copy of the column, because an empty-string partition value would be read back as null.
    export_rows = ordered.withColumn("index", col("index_name")).sortWithinPartitions(
        "index", "scan_no"
    )
    exported = JobOutputs(spark, output_dir).publish(
        "scan", export_rows, partition_by=["index"]
    )
    numbered = make_ids_consecutive(exported.drop("index"), "scan_no").rows
    with_position = number_within_groups(
        numbered, ["index_name"], "scan_no", "position"
    ).drop("scan_no")
    return scans.project_fields(
        with_position, [*DOCUMENT_KEYS, key, "window_no", "position", *fields]
    )


def filtered_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Query = LOW_VIEWS_ENGLISH_QUERY,
    fields: Sequence[str] = ("category", "tags", "body", "headline"),
    output_dir: str | None = None,
) -> DataFrame:
    """Export the requested fields of all matches to ``scan``, unsorted, and the match count to ``summary``."""
    outputs = JobOutputs(spark, output_dir)
    exported = outputs.publish(
        "scan", bool_filter(spark, data_dir, query=query, fields=fields)
    )
    outputs.publish("summary", exported.agg(count("*").alias("n_matches")))
    return exported


def page_results(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Query = PUBLISHED_QUERY,
    page_nos: Sequence[int] | None = None,
    page_size: int = scans.PAGE_SIZE,
) -> DataFrame:
    """Paginate matching documents, newest first. Returns the first, middle and last pages by default."""
    matches = scans.search(read_store(spark, data_dir), query).select(
        *DOCUMENT_KEYS, "created_at"
    )
    paginator = scans.Paginator(
        matches, [desc_nulls_last("created_at"), *DOCUMENT_KEYS], page_size
    )
    rows = paginator.select(
        {0, paginator.n_pages // 2, paginator.n_pages - 1}
        if page_nos is None
        else page_nos
    )
    return rows.select(
        "position",
        "page_no",
        *matches.columns,
        lit(paginator.total).cast("long").alias("total"),
    )


def views_per_score(document: Mapping[str, Any]) -> float:
    """Divide a document's view count by its score. Raises if either is missing, or the score is zero or non-finite."""
    if not math.isfinite(document["score"]):
        raise ValueError("The score is not finite.")
    return document["view_count"] / document["score"]


def apply_to_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    function: scans.RowFunction = views_per_score,
    result_type: str = "double",
    query: Query = PUBLISHED_QUERY,
    fields: Sequence[str] = ("view_count", "score"),
) -> DataFrame:
    """Apply a Python function to the requested fields of each match, recording errors without failing the job."""
    store = read_store(spark, data_dir)
    return scans.apply_to_rows(
        store, function, DataType.fromDDL(result_type), query, fields, DOCUMENT_KEYS
    )


def terms_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = ("author", "category", "tags"),
) -> DataFrame:
    """Return the top 100 values by document count for each index and field."""
    ranked = buckets.top_values(read_store(spark, data_dir), fields, by=["index_name"])
    return ranked.select("index_name", "field", "rank", "value", "doc_count")


def nested_terms_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents in nested buckets of the top sources, categories and tags, with one row per leaf bucket."""
    leaves = buckets.leaf_buckets(
        buckets.build_bucket_levels(
            read_store(spark, data_dir), ["source_id", "category", "tags"]
        )
    )
    levels = leaves.select(
        *(f"{prefix}_{depth}" for depth in range(3) for prefix in ("value", "count"))
    )
    return levels.toDF(
        "source_id", "source_count", "category", "category_count", "tag", "tag_count"
    )


def count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches in a single scan of the store and return the validity and match count of each."""
    searches = read_table(spark, data_dir, "saved_searches")
    return saved_searches.count_matches(
        searches, read_store(spark, data_dir), SEARCHABLE_FIELDS
    )


def saved_search_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nested terms aggregations defined by the saved searches."""
    searches = read_table(spark, data_dir, "saved_searches")
    return saved_searches.bucket_matches(
        searches, read_store(spark, data_dir), SEARCHABLE_FIELDS
    )


def min_max_long(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = ("serial_no", "view_count", "score"),
) -> DataFrame:
    """Return the minimum and maximum of numeric fields per index as exact integers."""
    return statistics.min_max_long(read_store(spark, data_dir), fields, ["index_name"])


def min_max_double(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = ("score", "view_count", "ratings"),
) -> DataFrame:
    """Return the minimum and maximum of numeric fields per index as doubles."""
    return statistics.min_max_double(
        read_store(spark, data_dir), fields, ["index_name"]
    )


def extended_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = ("score", "view_count", "ratings"),
) -> DataFrame:
    """Summarise numeric fields per index: count, min, max, mean, sums, variance and two-sigma bounds."""
    return statistics.extended_stats(
        read_store(spark, data_dir), fields, ["index_name"]
    )
