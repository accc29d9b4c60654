"""Streams give the batch result although rows come shuffled and repeated, and the job is stopped on the way."""

import inspect
import random
from functools import partial
from itertools import count
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, udf

from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_jobs,
    read_output_table,
    run_jobs_concurrently,
    read_table_rows,
    collect_tuples,
)
from topicloom.plans import (
    search,
    search_sql,
    store_sql,
    streams,
    streams_sql,
    tasks_sql,
)
from topicloom.plans.inputs import DOCUMENT_WRITE_FORMAT, TASK_CHANGE_FORMAT
from topicloom.sources import filesystem, layers, workspace
from topicloom.sources.models import load_model
from topicloom.sources.tables import read_table
from topicloom.sources.workspace import get_checkpoint_dir
from topicloom.streaming.changes import DocumentUpserts, TableChanges
from topicloom.streaming.job import StreamJob, read_parquet_stream

N_FILES = 4

INPUT_TABLES = {
    streams.stream_topic_model: "corpus_files",
    streams.stream_infer_topics: "corpus_files",
    streams.stream_vocabulary: "corpus_files",
    streams.stream_upsert_documents: "doc_upserts",
    streams.stream_table_changes: "task_changes",
    streams.stream_search_matches: "store_docs",
    streams.stream_daily_buckets: "store_docs",
    streams.stream_extended_stats: "store_docs",
}

SQL = {
    streams.stream_upsert_documents: store_sql.MERGED_DOCUMENTS,
    streams.stream_table_changes: tasks_sql.TASKS_AFTER_KEYED_CHANGES,
    streams.stream_search_matches: search_sql.SAVED_SEARCH_MATCHES,
    streams.stream_vocabulary: streams_sql.RUNNING_VOCABULARY,
    streams.stream_daily_buckets: streams_sql.DAILY_BUCKETS,
    streams.stream_extended_stats: streams_sql.SCORE_STATS_BY_SOURCE,
}

OUTPUT_TABLES = {
    streams.stream_upsert_documents: "store_docs",
    streams.stream_table_changes: "job_tasks",
    streams.stream_search_matches: "rows",
    streams.stream_infer_topics: "rows",
    streams.stream_vocabulary: "totals",
    streams.stream_extended_stats: "aggregates",
}


class Consumed(NamedTuple):
    result: DataFrame
    inbox: str
    output_dir: str


def run_stream_with_restart(spark, job, data_dir: str, folder: Path) -> Consumed:
    """Feed a table to a job in four batches: two before it is stopped, and two more before it is resumed."""
    table = pq.read_table(f"{data_dir}/{INPUT_TABLES[job]}.parquet")
    order = random.Random(3).sample(range(len(table)), len(table))
    inbox = folder / "inbox"
    output_dir = str(folder / "out")
    inbox.mkdir()
    folders = dict.fromkeys(
        {"data_dir", "model_dir"} & inspect.signature(job).parameters.keys(), data_dir
    )
    resume = partial(
        job, spark, str(inbox), files_per_batch=1, output_dir=output_dir, **folders
    )
    for number in range(N_FILES):
        pq.write_table(table.take(order[number::N_FILES]), inbox / f"{number}.parquet")
        if number == 1:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                resume()
    return Consumed(resume(), str(inbox), output_dir)


@pytest.fixture(scope="module")
def runs(request, spark, odd_dir, small_dir, tmp_path_factory):
    """Run the jobs so that each one's second batch is written but not committed, and so comes twice."""
    start, stopped = StreamJob.start, set()

    def start_and_fail_once(job, **trigger):
        process = job.process

        def failing(batch, batch_no):
            process(batch, batch_no)
            assert batch_no == 0, "stopped on purpose"

        if job.folder not in stopped:
            stopped.add(job.folder)
            job.process = failing
        return start(job, **trigger)

    def run(job):
        data_dir = small_dir if job is streams.stream_topic_model else odd_dir
        return run_stream_with_restart(
            spark, job, data_dir, tmp_path_factory.mktemp(job.__name__)
        )

    # PySpark prepares its calls from the JVM on the first stream, and cannot do so in several threads at once.
    streams.stream_vocabulary(spark, str(tmp_path_factory.mktemp("no_files")))
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(layers, "MAX_LAYERS", 1)
        patched.setattr(layers, "BUCKET_ROWS", 40)
        patched.setattr(StreamJob, "start", start_and_fail_once)
        return run_jobs_concurrently(request, run)


@pytest.fixture
def consumed(runs, job) -> Consumed:
    return runs[job].result()


@parametrize_jobs(streams.stream_topic_model)
def test_a_learned_model_counts_every_occurrence_once_and_finds_topics(
    spark, consumed, small_dir
):
    rows = consumed.result.collect()
    known = {row["term"] for row in read_table_rows(small_dir, "model_vocab")}
    texts = [row["text"] for row in read_table_rows(small_dir, "corpus_files")]
    documents = [
        [term for term in brute_force.terms(text) if term in known] for text in texts
    ]
    assert len(rows) == 100 and {row.n_docs for row in rows} == {
        sum(map(bool, documents))
    }
    assert brute_force.overlap_ratio(rows, documents) >= 1.5

    saved = load_model(spark, f"{consumed.output_dir}/model", with_unseen_terms=True)
    learned = {row.term: sum(row.topic_weights) for row in saved.terms.collect()}
    assert learned == pytest.approx(
        dict.fromkeys(known, 0) | brute_force.vocabulary(documents, n_common=0)
    )


@parametrize_jobs(*SQL)
def test_against_sql(consumed, odd_dir, job):
    assert_matches_sql(consumed.result, SQL[job], odd_dir)


@parametrize_jobs(*OUTPUT_TABLES)
def test_the_written_table_is_read_whole_from_its_path(spark, consumed, job):
    written = read_output_table(spark, Path(consumed.output_dir), OUTPUT_TABLES[job])
    columns = [name for name in consumed.result.columns if name in written.columns]
    assert_same_rows(
        written.select(*columns),
        collect_tuples(consumed.result.select(*columns)),
        tolerance=1e-6,
    )


@parametrize_jobs(streams.stream_upsert_documents)
def test_refused_writes_are_set_aside_once(spark, consumed, odd_dir):
    stream = read_parquet_stream(spark, consumed.inbox, streams.DOC_UPSERTS_SCHEMA, 1)
    reopened = DocumentUpserts(
        stream,
        consumed.output_dir,
        read_table(spark, odd_dir, "store_docs"),
        DOCUMENT_WRITE_FORMAT,
    )
    writes = {
        row["seq"]: brute_force.parse_json_object(row["payload"], float)
        for row in read_table_rows(odd_dir, "doc_upserts")
    }
    refused = [
        (seq,) for seq, write in writes.items() if not brute_force.is_accepted(write)
    ]
    assert_same_rows(reopened.refused().select("seq"), refused)


@parametrize_jobs(streams.stream_table_changes)
def test_unusable_changes_are_set_aside_once(spark, consumed, odd_dir):
    stream = read_parquet_stream(spark, consumed.inbox, streams.TASK_CHANGES_SCHEMA, 1)
    reopened = TableChanges(
        stream,
        consumed.output_dir,
        read_table(spark, odd_dir, "job_tasks"),
        TASK_CHANGE_FORMAT,
    )
    log = read_table_rows(odd_dir, "task_changes")
    known = ("insert", "update", "delete")
    unusable = {
        (row["change_seq"],)
        for row in log
        if row["task_id"] is None or row["op"] not in known
    }
    assert_same_rows(reopened.set_aside().select("change_seq"), list(unusable))


def test_a_batch_of_one_write_touches_one_bucket_and_leaves_nothing_behind(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "BUCKET_ROWS", 100)
    inbox = str(tmp_path / "inbox")
    before = filesystem.list_names(spark, get_checkpoint_dir(spark))
    for seq, payload in (2, '{"author":"NEW","geo":{"y":2}}'), (
        1,
        '{"author":"late","geo":{"x":1}}',
    ):
        write = spark.createDataFrame(
            [(seq, "notes", 5, None, payload)], streams.DOC_UPSERTS_SCHEMA
        )
        write.coalesce(1).write.mode("append").parquet(inbox)
        streams.stream_upsert_documents(
            spark, inbox, data_dir=odd_dir, output_dir=str(tmp_path)
        )
    assert [
        len(list(version.glob("key_bucket=*")))
        for version in sorted(tmp_path.glob("store_docs/*"))
    ] == [7, 1]
    assert set(filesystem.list_names(spark, get_checkpoint_dir(spark))) <= set(before)
    found = search.bool_filter(
        spark,
        str(tmp_path),
        query={"term": {"geo.x": 1, "geo.y": 2}},
        fields=["author"],
    )
    assert collect_tuples(found) == [("notes", 5, "NEW")]


def test_a_large_first_batch_reads_the_documents_once(
    spark, odd_dir, tmp_path, no_broadcast
):
    n_read = spark.sparkContext.accumulator(0)
    counted = udf(lambda body: n_read.add(1) or body, "string")
    store = read_table(spark, odd_dir, "store_docs")
    log = read_table(spark, odd_dir, "doc_upserts")
    DocumentUpserts(
        log,
        str(tmp_path),
        store.withColumn("body", counted("body")),
        DOCUMENT_WRITE_FORMAT,
    ).process(log, 0)
    assert n_read.value == store.count()


def test_a_large_batch_keeps_no_intermediate_copy_of_documents(
    spark, odd_dir, tmp_path, monkeypatch, no_broadcast
):
    store = read_table(spark, odd_dir, "store_docs")
    log = read_table(spark, odd_dir, "doc_upserts")
    job = DocumentUpserts(log, str(tmp_path / "out"), store, DOCUMENT_WRITE_FORMAT)
    numbers = count()
    monkeypatch.setattr(
        workspace, "fresh_folder", lambda *_: str(tmp_path / f"result{next(numbers)}")
    )
    with workspace.short_lived_results(spark):
        for number in range(2):
            job.process(log.filter(col("seq") % 2 == number), number)
    stored = [pq.read_schema(file).names for file in tmp_path.glob("result*/*.parquet")]
    assert stored and not any("body" in columns for columns in stored)


@pytest.mark.parametrize("first_id", [None, 4])
def test_null_keys_repeated_ids_and_empty_batches(
    spark, tmp_path, each_join_strategy, first_id
):
    # Made-up documents and writes, some of them broken on purpose.
    documents = [("a", doc_id, "old") for doc_id in (None, 1, 1, 2, 2, 3, 3)]
    store = spark.createDataFrame(
        documents, "index_name string, doc_id bigint, status string"
    )
    store = store.unionByName(
        spark.createDataFrame([], DOCUMENT_WRITE_FORMAT.typed_fields),
        allowMissingColumns=True,
    )
    writes = [
        (1, first_id, '{"status":"x"}'),
        (2, 1, '{"status":"y"}'),
        (3, 3, None),
        (11, 2, '{"status":null}'),
    ]
    log = spark.createDataFrame(
        [(seq, "a", key, None, text) for seq, key, text in writes * 2],
        streams.DOC_UPSERTS_SCHEMA,
    )
    job = DocumentUpserts(log, str(tmp_path), store, DOCUMENT_WRITE_FORMAT)
    for number in range(3):
        job.process(log.filter(f"seq DIV 10 = {number}"), number)
    untouched = [(3, "old", True)] * 2 + [(None, "old", True)] * (first_id is not None)
    assert_same_rows(
        job.result().selectExpr(
            "doc_id", "status", "field_seqs IS NULL AND added_fields IS NULL"
        ),
        [
            (first_id, "x", False),
            (1, "y", False),
            (1, "y", False),
            (2, None, False),
            *untouched,
        ],
    )


def test_an_empty_inbox_leaves_the_table_as_it_was(spark, odd_dir, tmp_path):
    assert streams.stream_vocabulary(spark, str(tmp_path)).isEmpty()
    unchanged = streams.stream_table_changes(spark, str(tmp_path), data_dir=odd_dir)
    assert unchanged.count() == len(read_table_rows(odd_dir, "job_tasks"))
