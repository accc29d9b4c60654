"""Streaming jobs that consume Parquet files from an ``inbox`` directory.

Each job processes all available files, stops, and returns its cumulative result. Rerunning with the same
``output_dir`` resumes from where it stopped. For continuously running jobs, see ``topicloom.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from topicloom.functions.numbers import finite_or_null
from topicloom.operators.buckets import INNER_SIZE
from topicloom.operators.ranking import top_per_group
from topicloom.operators.saved_searches import SearchMatcher
from topicloom.operators.statistics import summary_aggregates
from topicloom.operators.tokenizer import LETTER_TERMS
from topicloom.operators.vocabulary import count_terms_and_documents, index_terms
from topicloom.plans.inputs import (
    DOCUMENT_KEYS,
    DOCUMENT_WRITE_FORMAT,
    SEARCHABLE_FIELDS,
    TASK_CHANGE_FORMAT,
    read_store,
)
from topicloom.plans.outputs import JobOutputs
from topicloom.plans.store import typed_fields
from topicloom.plans.tasks import TASK_COLUMNS
from topicloom.sources.models import load_model
from topicloom.sources.tables import read_table
from topicloom.streaming.changes import DocumentUpserts, TableChanges
from topicloom.streaming.job import read_parquet_stream
from topicloom.streaming.tables import AppendJob, RunningAggregates, RunningTotals
from topicloom.streaming.topics import TopicLearner
from topicloom.topics.inference import Scorer, with_main_topic

FILES_PER_BATCH = 1_000

CORPUS_FILES_SCHEMA = (
    "path string, source_id bigint, modified_at timestamp_ntz, text string"
)

STORE_DOCS_SCHEMA = """
    doc_id bigint, index_name string, source_id bigint, serial_no bigint, author string, category string,
    status string, lang string, tags array<string>, view_count bigint, score double, ratings array<int>,
    meta struct<region: string, editor: string>, created_at timestamp_ntz, body string, extra string
"""

DOC_UPSERTS_SCHEMA = "seq bigint, index_name string, doc_id bigint, sent_at timestamp_ntz, payload string"

TASK_CHANGES_SCHEMA = """
    change_seq bigint, op string, task_id bigint, set_cols array<string>, source_id bigint, kind string,
    task_state string, priority int, task_cost double, params struct<topics: int, labels: array<string>>,
    resume_data binary, issued_at timestamp_ntz
"""


def stream_vocabulary(
    spark: SparkSession,
    inbox: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update term and document counts, and assign IDs to all but the most common terms."""
    tokenized = LETTER_TERMS.apply(
        read_parquet_stream(spark, inbox, CORPUS_FILES_SCHEMA, files_per_batch).select(
            "text"
        ),
        "text",
    )
    counts = RunningTotals(
        tokenized,
        JobOutputs(spark, output_dir).folder,
        ["term"],
        count_terms_and_documents,
    ).catch_up()
    return index_terms(counts).select("term", "term_count", "doc_count", "term_id")


def stream_infer_topics(
    spark: SparkSession,
    inbox: str,
    *,
    model_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Infer the dominant topic of each incoming file using a saved model."""
    model = load_model(spark, model_dir)
    scorer = Scorer(model)
    files = read_parquet_stream(
        spark, inbox, CORPUS_FILES_SCHEMA, files_per_batch
    ).select("path", "text")

    def infer_main_topics(batch: DataFrame) -> DataFrame:
        return with_main_topic(scorer.score(model.tokenizer.apply(batch, "text")))

    return AppendJob(
        files, JobOutputs(spark, output_dir).folder, infer_main_topics
    ).catch_up()


def stream_topic_model(
    spark: SparkSession,
    inbox: str,
    *,
    data_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a new ten-topic model on incoming files using the saved vocabulary, and return each topic's top terms."""
    files = read_parquet_stream(spark, inbox, CORPUS_FILES_SCHEMA, files_per_batch)
    vocabulary = read_table(spark, data_dir, "model_vocab")
    job = TopicLearner(
        files, JobOutputs(spark, output_dir).folder, "path", "text", vocabulary
    )
    return job.catch_up().select("topic", "rank", "term_id", "term", "weight", "n_docs")


def stream_upsert_documents(
    spark: SparkSession,
    inbox: str,
    *,
    data_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert a stream of partial writes into the document store loaded from ``data_dir``."""
    writes = read_parquet_stream(spark, inbox, DOC_UPSERTS_SCHEMA, files_per_batch)
    store = read_store(spark, data_dir)
    return typed_fields(
        DocumentUpserts(
            writes, JobOutputs(spark, output_dir).folder, store, DOCUMENT_WRITE_FORMAT
        ).catch_up()
    )


def stream_table_changes(
    spark: SparkSession,
    inbox: str,
    *,
    data_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply a stream of inserts, updates and deletes to the task table loaded from ``data_dir``."""
    change_log = read_parquet_stream(spark, inbox, TASK_CHANGES_SCHEMA, files_per_batch)
    tasks = read_table(spark, data_dir, "job_tasks")
    return (
        TableChanges(
            change_log, JobOutputs(spark, output_dir).folder, tasks, TASK_CHANGE_FORMAT
        )
        .catch_up()
        .select(*TASK_COLUMNS)
    )


def stream_search_matches(
    spark: SparkSession,
    inbox: str,
    *,
    data_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Match incoming documents against the saved searches in ``data_dir``, emitting each match exactly once."""
    matcher = SearchMatcher(
        read_table(spark, data_dir, "saved_searches").drop("bucket_fields"),
        SEARCHABLE_FIELDS,
    )
    input_stream = read_parquet_stream(spark, inbox, STORE_DOCS_SCHEMA, files_per_batch)
    documents = input_stream.select(
        *DOCUMENT_KEYS, *SEARCHABLE_FIELDS.terms, *SEARCHABLE_FIELDS.ranges
    )

    def match_batch(batch: DataFrame) -> DataFrame:
        return matcher.match(batch).select("search_id", *DOCUMENT_KEYS)

    return AppendJob(
        documents, JobOutputs(spark, output_dir).folder, match_batch
    ).catch_up()


def stream_daily_buckets(
    spark: SparkSession,
    inbox: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the top categories per index and day. Late-arriving documents count towards their creation date."""
    documents = read_parquet_stream(spark, inbox, STORE_DOCS_SCHEMA, files_per_batch)
    daily_categories = documents.select(
        "index_name", col("created_at").cast("date").alias("created_day"), "category"
    ).dropna()
    doc_count = count("*").alias("doc_count")
    counts = RunningAggregates(
        daily_categories,
        JobOutputs(spark, output_dir).folder,
        daily_categories.columns,
        [doc_count],
    ).catch_up()
    ranked = top_per_group(
        counts,
        ["index_name", "created_day"],
        [desc("doc_count"), "category"],
        INNER_SIZE,
    )
    return ranked.select("index_name", "created_day", "rank", "category", "doc_count")


def stream_extended_stats(
    spark: SparkSession,
    inbox: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain running statistics of finite scores per source, rounding the mean to nine decimal places."""
    documents = read_parquet_stream(spark, inbox, STORE_DOCS_SCHEMA, files_per_batch)
    aggregates = [
        count("*").alias("n_docs"),
        *summary_aggregates(finite_or_null(col("score"))),
    ]
    summary = RunningAggregates(
        documents, JobOutputs(spark, output_dir).folder, ["source_id"], aggregates
    ).catch_up()
    mean = F.round("mean", 9).alias("mean")
    return summary.select(
        "source_id",
        "n_docs",
        "n",
        "min_value",
        "max_value",
        mean,
        "sum_of_squares",
        "variance",
    )
