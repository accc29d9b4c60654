"""Tests for shuffle volume and per-task memory usage during training."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, rand, size

from tests.helpers import physical_plan
from topicloom.operators import arrays, encoding
from topicloom.sources import filesystem
from topicloom.sources.versions import VersionedTable
from topicloom.topics import blocks
from topicloom.topics.corpus import (
    Corpus,
    build_corpus_from_known_terms,
    build_corpus_without_common_terms,
)
from topicloom.topics.settings import LdaSettings
from topicloom.topics.training import Training

MODEL = LdaSettings(n_topics=20)
ROW_BYTES = 8 * MODEL.n_topics


def make_corpus_df(spark, n_docs, term_ids_expr, n_terms):
    """Build a corpus whose term IDs come from a SQL expression over the document ``id``, each with a count of 1."""
    documents = spark.range(0, n_docs, numPartitions=2).selectExpr(
        "id",
        "0L AS group_no",
        f"{n_terms}L AS vocab_size",
        f"{term_ids_expr} AS term_ids",
    )
    vectors = documents.withColumn("counts", expr("array_repeat(1L, size(term_ids))"))
    n_tokens = vectors.agg(F.sum(size("counts"))).first()[0]
    return Corpus(
        vectors, ["id"], spark.range(n_terms).toDF("term_id"), n_terms, n_tokens
    )


def measure_shuffle_bytes(spark, action):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    action()
    return sum(
        file.stat().st_size
        for file in list_shuffle_files() - existing_files
        if file.exists()
    )


def test_task_local_terms_are_not_shuffled(spark):
    training = Training.start(
        make_corpus_df(spark, 100, "sequence(100 * id, 100 * id + 99)", 10_000), MODEL
    )
    assert (
        measure_shuffle_bytes(spark, lambda: training.run_to(2))
        < 10_000 * ROW_BYTES / 2
    )


def test_large_batches_are_split_at_chunk_size():
    batch = pa.record_batch({"id": np.arange(1_050)})
    chunks = list(encoding._iter_chunks([batch, batch], chunk_bytes=800))
    assert list(map(len, chunks)) == [100] * 21
    assert pa.concat_tables(chunks) == pa.Table.from_batches([batch, batch])


def test_reading_one_model_does_not_shuffle_other_models(spark):
    corpus = make_corpus_df(spark, 100, "sequence(100 * id, 100 * id + 99)", 10_000)
    counts = Training.start(
        corpus, MODEL, LdaSettings(MODEL.n_topics, seed=1)
    ).term_counts(1)
    assert measure_shuffle_bytes(spark, counts.collect) < 1.5 * 10_000 * ROW_BYTES


def test_average_shard_size_is_under_ten_megabytes(spark, tmp_path):
    corpus = make_corpus_df(spark, 400, "sequence(1000 * id, 1000 * id + 999)", 400_000)
    assert (
        400_000
        * ROW_BYTES
        / blocks.write_blocks(corpus, str(tmp_path), MODEL.n_topics).n_shards
        < 10e6
    )


def test_training_to_convergence_shuffles_counts_only_on_save_and_leaves_none_cached(
    spark,
):
    training = Training.start(make_corpus_df(spark, 5_000, "array(id)", 5_000), MODEL)
    cached_before = set(spark._jsc.getPersistentRDDs())
    assert (
        measure_shuffle_bytes(
            spark, lambda: training.run_until_settled(2, 9, tolerance=1.0)
        )
        < 2 * 10_000 * ROW_BYTES
    )
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before


def test_terms_are_shuffled_once_per_task_not_per_block(spark):
    training = Training.start(
        make_corpus_df(spark, 100, "sequence(0L, 999L)", 1_000), MODEL, n_blocks=100
    )
    assert (
        measure_shuffle_bytes(spark, lambda: training.run_to(1))
        < 25 * 1_000 * ROW_BYTES
    )


def test_oversized_tasks_are_split_without_changing_log_likelihoods(spark, monkeypatch):
    corpus = make_corpus_df(spark, 200, "sequence(id, id + 9)", 209)
    weights = corpus.vocabulary.withColumn(
        "topic_weights", expr("array(1d + term_id % 3, 2d)")
    )

    def fit():
        training = Training.start(
            corpus, LdaSettings(2), start_weights=weights, n_blocks=8
        )
        return len(training._layout.blocks.tasks), sorted(
            training.run_to(1).log_likelihoods().collect()
        )

    n_tasks, log_likelihoods = fit()
    monkeypatch.setattr(blocks, "TASK_COUNTS", 500)
    n_split_tasks, split_log_likelihoods = fit()
    assert (n_tasks, n_split_tasks) == (4, 8)
    np.testing.assert_allclose(split_log_likelihoods, log_likelihoods, rtol=1e-12)


def test_per_document_counts_are_not_shuffled(spark):
    training = Training.start(
        make_corpus_df(spark, 10_000, "array(id % 7, 7 + id % 3)", 10), MODEL
    )
    assert (
        measure_shuffle_bytes(spark, lambda: training.run_to(2))
        < 10_000 * ROW_BYTES / 2
    )


def test_prior_counts_are_shuffled_once_across_iterations(spark):
    corpus = make_corpus_df(spark, 10, "array(id)", 10_000)
    prior_counts = corpus.vocabulary.withColumn(
        "topic_weights", array(*map(rand, range(0, 2_000, 100)))
    )
    training = Training.start(corpus, MODEL, earlier_counts=prior_counts)
    assert (
        measure_shuffle_bytes(spark, lambda: training.run_to(3))
        < 1.5 * 10_000 * ROW_BYTES
    )


def test_training_resumes_without_shuffling_saved_counts(spark):
    training = Training.start(
        make_corpus_df(spark, 100, "sequence(100 * id, 100 * id + 99)", 10_000), MODEL
    ).run_to(1)
    assert (
        measure_shuffle_bytes(spark, lambda: training.run_to(2))
        < 10_000 * ROW_BYTES / 10
    )


def test_counts_match_when_tasks_cannot_read_storage_directly(spark, monkeypatch):
    def fit():
        training = Training.start(
            make_corpus_df(spark, 50, "sequence(id, id + 9)", 59), MODEL
        )
        return sorted(training.run_to(1).run_to(2).term_counts().collect())

    direct_read_counts = fit()
    monkeypatch.setattr(
        filesystem,
        "tasks_can_read",
        lambda *_: filesystem._can_open("unknown://store/file"),
    )
    assert fit() == direct_read_counts


def test_byte_plane_round_trip_is_lossless():
    counts = np.array([[0.0, 5e-324, 1 / 3], [1e300, 0.1, 7.0]])
    for matrix in (counts, counts.T, counts[:, 1:], counts[:0]):
        restored = arrays.byte_planes_to_matrix(
            arrays.matrix_to_byte_planes(matrix), matrix.shape[1]
        )
        np.testing.assert_array_equal(restored, matrix, strict=True)


def test_training_to_convergence_writes_counts_only_at_save_interval_and_final_iteration(
    spark, monkeypatch
):
    training = Training.start(
        make_corpus_df(spark, 50, "sequence(id, id + 9)", 59), MODEL
    )
    versions, begin = [], VersionedTable.begin
    monkeypatch.setattr(
        VersionedTable,
        "begin",
        lambda table, number: versions.append(number) or begin(table, number),
    )
    monkeypatch.setattr("topicloom.topics.training.SAVE_INTERVAL", 3)
    trained, history = training.run_until_settled(1, 5, tolerance=0.0)
    assert (trained.iteration, len(history), versions) == (5, 6, [1, 4, 5])


def test_term_shared_across_blocks_counts_once_towards_task_size(
    spark, tmp_path, monkeypatch
):
    def count_tasks(dir_name, term_ids_expr, n_terms):
        corpus = make_corpus_df(spark, 100, term_ids_expr, n_terms)
        return len(
            blocks.write_blocks(
                corpus, str(tmp_path / dir_name), MODEL.n_topics, n_blocks=100
            ).tasks
        )

    monkeypatch.setattr(blocks, "TASK_COUNTS", 100_000)
    assert count_tasks("alike", "sequence(0L, 999L)", 1_000) == 4
    assert count_tasks("apart", "sequence(1000 * id, 1000 * id + 999)", 100_000) >= 40


def test_documents_sharing_rare_terms_are_colocated(spark):
    terms_expr = "transform(sequence(0, 19), at -> concat(id % 500, '-', at)) AS terms"
    documents = encoding.encode(
        spark.range(0, 1_000, numPartitions=2).selectExpr("id", terms_expr)
    )
    training = Training.start(
        build_corpus_without_common_terms(documents, n_common=0), MODEL
    ).run_to(1)
    assert (
        measure_shuffle_bytes(spark, lambda: training.run_to(2))
        < 10_000 * ROW_BYTES / 10
    )


def test_anchors_exclude_frequent_and_single_document_terms(spark):
    texts = [
        ["all", "pair", "trio", "own", "own"],
        ["all", "pair", "trio"],
        ["all", "trio"],
        [],
        *[["all"]] * 300,
    ]
    documents = encoding.encode(
        spark.createDataFrame(enumerate(texts), "id bigint, terms array<string>")
    )
    corpus = build_corpus_without_common_terms(documents, n_common=0)
    anchors = corpus.documents.join(corpus.vocabulary, col("_anchor") == col("term_id"))
    assert dict(anchors.select("id", "term").collect()) == {
        0: "pair",
        1: "pair",
        2: "trio",
    }


def test_known_terms_are_counted_and_packed_with_one_python_worker_per_core(
    spark, tmp_path, monkeypatch
):
    documents = encoding.encode(
        spark.range(100).selectExpr("id", "array(string(id % 7)) AS terms")
    )
    corpus = build_corpus_from_known_terms(
        documents, spark.range(5).selectExpr("id AS term_id", "string(id) AS term")
    )
    df_class, plans = type(corpus.documents), []
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or get_writer(df)),
    )
    blocks.write_blocks(corpus, str(tmp_path), MODEL.n_topics)
    assert re.findall(r"\w+InArrow|Exchange", plans[0])[:3] == [
        "MapInArrow",
        "Exchange",
        "FlatMapCoGroupsInArrow",
    ]
