"""Jobs that update the document store or convert its documents to and from JSON."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, struct, when

from topicloom.functions.predicates import Query
from topicloom.operators import records, upserts, writes
from topicloom.operators.buckets import OUTER_SIZE
from topicloom.operators.joins import lookup_join
from topicloom.operators.ranking import top_per_group
from topicloom.plans.inputs import (
    DOCUMENT_KEYS,
    DOCUMENT_PATCH_FORMAT,
    DOCUMENT_WRITE_FORMAT,
    read_store,
)
from topicloom.plans.outputs import JobOutputs
from topicloom.plans.search import bucket_statistics
from topicloom.sources.search_server import (
    DEFAULT_LIMITS,
    BulkLimits,
    Transport,
    send_documents,
)
from topicloom.sources.tables import read_table, repartition_for_parallelism

JSON_FIELDS = ("serial_no", "author", "score", "tags", "ratings", "meta", "body")

ARCHIVED = "archived"

EARLY_AUDITS_QUERY = {
    "term": {"index_name": "articles", "lang": "en"},
    "range": {"audit.round": (1, 3)},
}

# Maximum number of tasks sending to a search server concurrently, regardless of cluster size.
MAX_SENDERS = 256


def _load_validated_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return writes.validate_writes(
        repartition_for_parallelism(read_table(spark, data_dir, "doc_upserts")),
        DOCUMENT_WRITE_FORMAT,
    )


def _write_merged_store(
    spark: SparkSession,
    data_dir: str,
    log: str,
    form: writes.WriteFormat,
    output_dir: str | None,
) -> str:
    """Merge a write log into ``store_docs``, save rejected writes to ``refused`` and return the output directory."""
    outputs = JobOutputs(spark, output_dir)
    validated_writes = writes.validate_writes(
        repartition_for_parallelism(read_table(spark, data_dir, log)), form
    )
    outputs.publish("refused", writes.rejected_writes(validated_writes))
    outputs.publish(
        "store_docs",
        upserts.merge_writes(read_store(spark, data_dir), validated_writes, form),
    )
    return outputs.folder


def typed_fields(store: DataFrame) -> DataFrame:
    """Select the document keys and the fields that are type-checked on write, flattening ``meta`` into columns."""
    top_level_fields = ("status", "category", "view_count", "score", "tags")
    return store.select(*DOCUMENT_KEYS, *top_level_fields, "meta.region", "meta.editor")


def upsert_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert partial writes into the store. Saves the full store to ``store_docs`` and rejects to ``refused``."""
    merged_dir = _write_merged_store(
        spark, data_dir, "doc_upserts", DOCUMENT_WRITE_FORMAT, output_dir
    )
    return typed_fields(read_store(spark, merged_dir))


def upsert_nested_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the arbitrarily nested patches in ``doc_patches`` and return the merged documents.

    Saves the full store to ``store_docs`` and rejected writes to ``refused``. Only payloads that are not JSON
    objects are rejected. ``added_json`` contains the document's top-level fields that have no column of their own.
    """
    store = read_store(
        spark,
        _write_merged_store(
            spark, data_dir, "doc_patches", DOCUMENT_PATCH_FORMAT, output_dir
        ),
    )
    stored_fields = (
        "source_id",
        "serial_no",
        "author",
        "lang",
        "ratings",
        "body",
        "meta.region",
        "meta.editor",
    )
    return store.select(
        *DOCUMENT_KEYS, *stored_fields, upserts.added_json(store).alias("added_json")
    )


def search_after_upserts(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Query = EARLY_AUDITS_QUERY,
    bucket_fields: Sequence[str] = ("author", "geo.place.city:string"),
    statistics_field: str = "metrics.reads",
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the ``doc_patches`` log, then run ``bucket_statistics`` on the updated store.

    Query clauses, bucket fields and the statistics field can refer to existing fields or fields added by the writes.
    """
    merged_dir = _write_merged_store(
        spark, data_dir, "doc_patches", DOCUMENT_PATCH_FORMAT, output_dir
    )
    return bucket_statistics(
        spark,
        merged_dir,
        query=query,
        bucket_fields=bucket_fields,
        statistics_field=statistics_field,
    )


def upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each write creates a document, updates one or is rejected, along with its delivery count."""
    return writes.get_write_outcomes(
        read_store(spark, data_dir),
        _load_validated_writes(spark, data_dir),
        DOCUMENT_WRITE_FORMAT,
    )


def refresh_buckets_after_upserts(
    spark: SparkSession,
    data_dir: str,
    *,
    counts: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count documents by index and category before and after the upserts, and write the ``counts`` output.

    To avoid recounting the store, pass its precomputed ``doc_count`` by ``index_name`` and ``category`` as ``counts``.
    """
    store = read_store(spark, data_dir)
    validated_writes = _load_validated_writes(spark, data_dir)
    if counts is None:
        counts = store.groupBy("index_name", "category").agg(
            count("*").alias("doc_count")
        )
    refreshed = upserts.refresh_counts(
        counts, store, validated_writes, DOCUMENT_WRITE_FORMAT, "index_name", "category"
    )
    return JobOutputs(spark, output_dir).publish("counts", refreshed)


def added_field_buckets(
    spark: SparkSession, data_dir: str, *, size: int = OUTER_SIZE
) -> DataFrame:
    """Rank the values of each field added to an index by upserts, by document count after the merge.

    These fields have no column, so ``terms_buckets`` cannot aggregate them. Values are returned as JSON strings.
    """
    merged = upserts.merge_writes(
        read_store(spark, data_dir),
        _load_validated_writes(spark, data_dir),
        DOCUMENT_WRITE_FORMAT,
    )
    values = upserts.explode_added_fields(merged, ["index_name"])
    counts = values.groupBy(*values.columns).agg(count("*").alias("doc_count"))
    ranked = top_per_group(
        counts, ["index_name", "path"], [desc("doc_count"), "value"], size
    )
    return ranked.select("index_name", "path", "rank", "value", "doc_count")


def publish_to_search_server(
    spark: SparkSession,
    data_dir: str,
    *,
    endpoint: str | Transport,
    limits: BulkLimits = DEFAULT_LIMITS,
    max_senders: int = MAX_SENDERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Send the log of partial writes to a search server's bulk ``endpoint`` (a URL or a transport).

    Writes are merged per document, so each takes effect once and in order, even if requests are retried.
    Rejected writes are saved to ``refused`` and not sent. Server responses are saved to ``receipts``.
    """
    outputs = JobOutputs(spark, output_dir)
    validated_writes = _load_validated_writes(spark, data_dir)
    outputs.publish("refused", writes.rejected_writes(validated_writes))
    documents = writes.build_partial_documents(
        validated_writes, DOCUMENT_WRITE_FORMAT
    ).coalesce(max_senders)
    return outputs.publish(
        "receipts", send_documents(documents, *DOCUMENT_KEYS, endpoint, limits)
    )


def enrich_store_from_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``store_docs`` enriched with ``source_name``, archiving documents from retired sources."""
    store = read_store(spark, data_dir)
    if "source_name" not in store.columns:
        store = store.withColumn("source_name", lit(None).cast("string"))
    sources = read_table(spark, data_dir, "data_sources").withColumn(
        "_source", struct("source_name", "retired")
    )
    joined = lookup_join(
        store, sources.select("source_id", "_source"), ["source_id"], "left"
    )

    source = col("_source")
    is_archived = col("status").eqNullSafe(ARCHIVED)
    column_updates = {
        "source_name": when(source.isNotNull(), source["source_name"]).otherwise(
            col("source_name")
        ),
        "status": when(source["retired"], ARCHIVED).otherwise(col("status")),
        "status_changed": source["retired"].eqNullSafe(True) & ~is_archived,
    }
    enriched = joined.withColumns(column_updates).select(
        *store.columns, "status_changed"
    )
    published = JobOutputs(spark, output_dir).publish(
        "store_docs", enriched, report_columns=["status_changed"]
    )
    return published.select(
        *DOCUMENT_KEYS, "source_id", "source_name", "status", "status_changed"
    )


def field_types(
    spark: SparkSession, data_dir: str, *, index: str | None = None
) -> DataFrame:
    """Infer field names and types from the write log for one or all indexes. An unknown index returns no rows."""
    write_log = read_table(spark, data_dir, "doc_upserts")
    filtered_log = (
        write_log if index is None else write_log.filter(col("index_name") == index)
    )
    return records.discover_fields(filtered_log, "index_name", "seq", "payload")


def stored_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each index's stored fields with their types and the number of documents in which they are populated."""
    return records.list_stored_fields(read_store(spark, data_dir), "index_name")


def index_exists(spark: SparkSession, data_dir: str, index: str) -> bool:
    """Return whether the index has stored documents or pending writes."""
    tables = (
        read_table(spark, data_dir, name) for name in ("doc_upserts", "store_docs")
    )
    return any(
        records.collection_exists(table, "index_name", index) for table in tables
    )


def rows_to_json(
    spark: SparkSession, data_dir: str, *, fields: Sequence[str] = JSON_FIELDS
) -> DataFrame:
    """Serialise the requested fields of each stored document to JSON that round-trips losslessly."""
    documents = records.with_json_document(
        read_store(spark, data_dir), fields, "doc_json"
    )
    return documents.select(*DOCUMENT_KEYS, "doc_json")


def extract_json_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``stats.bytes`` and ``stats.ratio`` from the schemaless JSON in each document's ``extra`` column."""
    extras = repartition_for_parallelism(
        read_store(spark, data_dir).select(*DOCUMENT_KEYS, "extra"), *DOCUMENT_KEYS
    )
    long_paths = {"n_bytes": ("stats", "bytes")}
    double_paths = {"ratio": ("stats", "ratio")}
    extracted = records.with_json_numbers(extras, "extra", long_paths, double_paths)
    return extracted.select(*DOCUMENT_KEYS, "is_object", "n_bytes", "ratio")
