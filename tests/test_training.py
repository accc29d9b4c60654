"""Tests for distributed LDA training, including comparison with a reference implementation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests import brute_force
from tests.helpers import assert_same_rows, lose_executor_data, collect_tuples
from topicloom.operators.encoding import encode
from topicloom.operators.vectors import with_ml_vectors
from topicloom.sources.versions import VersionedTable
from topicloom.topics import blocks
from topicloom.topics import corpus as corpora
from topicloom.topics.model import TopicModel, fit_model
from topicloom.topics.settings import LdaSettings
from topicloom.topics.training import EmptyVocabularyError, Training

FRUIT = ["apple", "banana", "cherry", "grape", "lemon"]
MOTOR = ["engine", "piston", "clutch", "brake", "wheel"]

# Two topics in documents of varying length, plus an empty document and a very long one to add skew.
DOCUMENTS = [
    (MOTOR if i % 2 else FRUIT)[: 2 + i % 4] * (1 + i) + ["both"] for i in range(16)
]
DOCUMENTS += [[], FRUIT * 300 + MOTOR]

TWO_TOPICS = LdaSettings(n_topics=2)


def make_documents_df(spark, documents):
    return spark.createDataFrame(enumerate(documents), "id bigint, terms array<string>")


@pytest.fixture(scope="module")
def corpus(spark):
    return corpora.build_corpus_without_common_terms(
        encode(make_documents_df(spark, DOCUMENTS)), n_common=0
    )


def assert_same_counts(actual, expected):
    actual, expected = dict(collect_tuples(actual)), (
        expected if isinstance(expected, dict) else dict(collect_tuples(expected))
    )
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), rtol=1e-9
    )


@pytest.mark.parametrize("n_blocks", [1, 3, 40])
def test_matches_reference_em_for_any_block_count(spark, corpus, n_blocks):
    term_ids = dict(collect_tuples(corpus.vocabulary.select("term", "term_id")))
    initial_weights = {
        term: [1.0 + len(term), 3.0, 1.0 + term_id]
        for term, term_id in term_ids.items()
    }
    weight_rows = [(term_ids[term], row) for term, row in initial_weights.items()]
    weights_df = spark.createDataFrame(
        weight_rows, "term_id bigint, topic_weights array<double>"
    )
    training = Training.start(
        corpus, LdaSettings(3, 2.5, 1.3), start_weights=weights_df, n_blocks=n_blocks
    ).run_to(3)

    doc_counts, term_counts, log_likelihoods = brute_force.fit_em(
        DOCUMENTS, initial_weights, 3, 2.5, 1.3
    )
    assert_same_counts(
        training.term_counts(),
        {term_ids[term]: row for term, row in term_counts.items()},
    )
    assert_same_counts(
        training.document_counts(),
        {doc_id: row for doc_id, row in enumerate(doc_counts) if DOCUMENTS[doc_id]},
    )
    assert_same_rows(training.log_likelihoods(), list(enumerate(log_likelihoods)))


def test_seed_is_reproducible_across_block_counts_and_multi_model_training(corpus):
    single_model = Training.start(corpus, TWO_TOPICS, n_blocks=2).run_to(2)
    multi_model = Training.start(
        corpus, LdaSettings(5), TWO_TOPICS, LdaSettings(2, seed=1), n_blocks=7
    ).run_to(2)
    assert_same_counts(multi_model.term_counts(1), single_model.term_counts())
    with pytest.raises(AssertionError):
        assert_same_counts(multi_model.term_counts(2), single_model.term_counts())


def test_groups_are_trained_independently(spark):
    def fit_with_other_group(other_documents):
        docs_by_group = {"a": DOCUMENTS, "b": other_documents}
        rows = [
            (name, doc_id, terms)
            for name in docs_by_group
            for doc_id, terms in enumerate(docs_by_group[name])
        ]
        documents_df = spark.createDataFrame(
            [*rows, ("c", 0, ["lone"])], "name string, id bigint, terms array<string>"
        )
        grouped_corpus, groups_df = corpora.build_grouped_corpus(
            encode(documents_df, by=["name"]), min_vocab_size=2, n_common=0
        )
        assert collect_tuples(
            groups_df.filter("skipped").select("name", "n_docs", "vocab_size")
        ) == [("c", 1, 1)]
        return (
            fit_model(grouped_corpus, TWO_TOPICS, 2)
            .terms.filter("name = 'a'")
            .select("term", "topic_weights")
        )

    assert_same_counts(
        fit_with_other_group([FRUIT, MOTOR * 50]),
        fit_with_other_group([["apple", "other"]] * 30),
    )


def test_training_resumes_and_retains_only_latest_checkpoint(spark, corpus, tmp_path):
    Training.start(corpus, TWO_TOPICS, folder=str(tmp_path), n_blocks=3).run_to(
        1
    ).run_to(2)
    [checkpoint_path] = tmp_path.glob("*/counts")
    assert [
        version.number
        for version in VersionedTable(spark, str(checkpoint_path)).versions()
    ] == [2]
    resumed = Training.start(corpus, TWO_TOPICS, folder=str(tmp_path))
    assert resumed.iteration == 2
    assert_same_counts(
        resumed.run_to(4).term_counts(),
        Training.start(corpus, TWO_TOPICS).run_to(4).term_counts(),
    )


def test_ignores_checkpoint_from_different_corpus_or_settings(spark, corpus, tmp_path):
    Training.start(corpus, TWO_TOPICS, folder=str(tmp_path)).run_to(1)
    other_corpus = corpora.build_corpus_without_common_terms(
        encode(make_documents_df(spark, DOCUMENTS[::-1])), n_common=0
    )
    assert Training.start(other_corpus, TWO_TOPICS, folder=str(tmp_path)).iteration == 0
    assert (
        Training.start(corpus, LdaSettings(n_topics=3), folder=str(tmp_path)).iteration
        == 0
    )


@pytest.mark.parametrize(("tolerance", "limit"), [(1e-3, 50), (1e-30, 4), (1.0, 50)])
def test_stops_at_convergence_or_iteration_limit(corpus, tolerance, limit):
    training, history = Training.start(corpus, TWO_TOPICS).run_until_settled(
        2, limit, tolerance
    )
    converged_iterations = [
        i
        for i in range(2, len(history))
        if abs(history[i] / history[i - 1] - 1) < tolerance
    ]
    assert training.iteration == len(history) - 1 == min([*converged_iterations, limit])
    assert_same_rows(training.log_likelihoods(), list(enumerate(history)))


def test_training_interrupted_after_lookahead_converges_at_same_iteration(
    corpus, tmp_path, monkeypatch
):
    def train_to_convergence():
        return Training.start(
            corpus, TWO_TOPICS, folder=str(tmp_path)
        ).run_until_settled(2, 50, tolerance=1.0)

    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(Training, "_past_log_likelihoods", lambda _: 1 / 0)
        train_to_convergence()
    assert train_to_convergence()[0].iteration == 2


def test_empty_vocabulary_raises_descriptive_error(spark):
    with pytest.raises(EmptyVocabularyError, match="vocabulary is empty"):
        Training.start(
            corpora.build_corpus_without_common_terms(
                encode(make_documents_df(spark, DOCUMENTS))
            ),
            TWO_TOPICS,
        )


@pytest.mark.parametrize(
    "arguments", [{"n_topics": 0}, {"doc_prior": 1.0}, {"term_prior": 0.5}]
)
def test_rejects_invalid_settings(arguments):
    with pytest.raises(ValueError):
        LdaSettings(**arguments)


def test_prior_counts_are_preserved_and_guide_topic_assignment(spark, corpus):
    prior_weights = when(col("term").isin(FRUIT), lit([0.0, 5000.0])).otherwise(
        lit([5000.0, 0.0])
    )
    training = Training.start(
        corpus,
        TWO_TOPICS,
        earlier_counts=corpus.vocabulary.withColumn("topic_weights", prior_weights),
    )
    for row in TopicModel.of(training.run_to(4), corpus).terms.collect():
        assert sum(row.topic_weights) == pytest.approx(5000 + row.term_count)
        assert row.topic_weights[row.term in FRUIT] > 5000 + 0.99 * row.term_count


def test_training_recovers_from_executor_loss_between_checkpoints(
    spark, corpus, monkeypatch
):
    expected_df = Training.start(corpus, TWO_TOPICS).run_to(3).term_counts()
    original_begin = VersionedTable.begin

    def begin_after_executor_loss(*args):
        lose_executor_data(spark)
        return original_begin(*args)

    monkeypatch.setattr("topicloom.topics.training.SAVE_INTERVAL", 1)
    monkeypatch.setattr(VersionedTable, "begin", begin_after_executor_loss)
    assert_same_counts(
        Training.start(corpus, TWO_TOPICS).run_to(3).term_counts(), expected_df
    )


@pytest.mark.parametrize(
    ("n_topics", "n_blocks"),
    [(2, 4), (blocks.BLOCK_TOPICS, 4), (3 * blocks.BLOCK_TOPICS, 10)],
)
def test_block_size_is_bounded_and_shrinks_for_many_topics(
    corpus, tmp_path, monkeypatch, n_topics, n_blocks
):
    monkeypatch.setattr(blocks, "BLOCK_TOKENS", corpus.n_tokens / 3)
    assert blocks.write_blocks(corpus, str(tmp_path), n_topics).count == n_blocks


def test_blocks_respect_partition_boundaries_and_target_size(spark, corpus, tmp_path):
    vectors_df = spark.range(0, 90, numPartitions=3).selectExpr(
        "id",
        "0L AS group_no",
        "2L AS vocab_size",
        "array(0L, 1L) AS term_ids",
        "array(4L, 6L) AS counts",
    )
    written_blocks = blocks.write_blocks(
        replace(corpus, documents=vectors_df, n_tokens=900),
        str(tmp_path),
        2,
        n_blocks=5,
    )
    doc_ids_per_block = [
        [key.id for key in keys]
        for _, keys in collect_tuples(written_blocks.keys(spark))
    ]
    assert sorted(
        doc_id for doc_ids in doc_ids_per_block for doc_id in doc_ids
    ) == list(range(90))
    assert sorted(map(len, doc_ids_per_block)) == [12] * 3 + [18] * 3
    assert all(
        len({doc_id // 30 for doc_id in doc_ids}) == 1 for doc_ids in doc_ids_per_block
    )


def test_shard_count_depends_on_model_size_not_block_count(
    corpus, tmp_path, monkeypatch
):
    assert (
        blocks.write_blocks(corpus, str(tmp_path), n_topics=2, n_blocks=1_024).n_shards
        == 1
    )
    single_shard_df = (
        Training.start(corpus, TWO_TOPICS, n_blocks=2).run_to(2).term_counts()
    )
    monkeypatch.setattr(blocks, "SHARD_COUNTS", 8)
    assert_same_counts(
        Training.start(corpus, TWO_TOPICS, n_blocks=2).run_to(2).term_counts(),
        single_shard_df,
    )
