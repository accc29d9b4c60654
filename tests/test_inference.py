"""Tests comparing saved-model inference, broadcast or joined, with a reference fixed-point implementation."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, read_output_table, read_table_rows
from topicloom.plans import saved_model
from topicloom.sources.models import save_model
from topicloom.topics.model import TopicModel


def load_reference_model(data_dir):
    return brute_force.Model.from_tables(
        read_table_rows(data_dir, "model_vocab"),
        read_table_rows(data_dir, "model_terms"),
    )


def test_mixtures_trends_and_perplexity(spark, data_dir, each_join_strategy):
    model = load_reference_model(data_dir)
    weights = []
    by_month = defaultdict(list)
    by_source = defaultdict(float)
    for file in read_table_rows(data_dir, "corpus_files"):
        tokens = model.known(file["text"])
        mixture = model.mixture(tokens)
        weights += [
            (file["path"], topic, len(tokens), weight)
            for topic, weight in enumerate(mixture)
        ]
        if tokens:
            by_source[file["source_id"]] += np.array(
                [len(tokens), model.log_likelihood(mixture, tokens)]
            )
        if tokens and file["modified_at"]:
            by_month[file["modified_at"].date().replace(day=1)].append(mixture)
    trend = [
        (month, topic, len(mixtures), mean)
        for month, mixtures in by_month.items()
        for topic, mean in enumerate(np.mean(mixtures, axis=0))
    ]
    perplexities = [
        (source, int(n), math.exp(-total / n))
        for source, (n, total) in by_source.items()
    ]

    assert_same_rows(saved_model.infer_topics(spark, data_dir), weights, tolerance=1e-6)
    assert_same_rows(
        saved_model.topic_trend_by_month(spark, data_dir), trend, tolerance=1e-6
    )
    assert_same_rows(
        saved_model.saved_model_perplexity(spark, data_dir),
        perplexities,
        tolerance=1e-6,
    )


def test_empty_model_returns_zero_tokens_and_weights(
    spark, odd_dir, empty_dir, each_join_strategy
):
    rows = saved_model.infer_topics(spark, odd_dir, model_dir=empty_dir).collect()
    assert len(rows) == 10 * len(read_table_rows(odd_dir, "corpus_files"))
    assert {(row.n_tokens, row.weight) for row in rows} == {(0, 0.0)}


def test_tagging_preserves_documents_and_overwrites_existing_tags(
    spark, odd_dir, tmp_path
):
    model = load_reference_model(odd_dir)
    documents = read_table_rows(odd_dir, "store_docs")
    tagged_rows = saved_model.tag_documents_with_topics(
        spark, odd_dir, output_dir=str(tmp_path)
    ).collect()
    by_key = {(row.index_name, row.doc_id): row for row in tagged_rows}
    assert len(tagged_rows) == len(documents)
    for document in documents:
        row, tokens = by_key[document["index_name"], document["doc_id"]], model.known(
            document["body"]
        )
        assert (row.status, row.n_tokens) == (document["status"], len(tokens))
        if tokens:
            mixture = model.mixture(tokens)
            assert [row.topic_weight, mixture[row.topic]] == pytest.approx(
                [mixture.max()] * 2
            )
        else:
            assert row.topic is None and row.topic_weight is None

    output_df = read_output_table(spark, tmp_path, "store_docs")
    assert output_df.columns == [*documents[0], "n_tokens", "topic", "topic_weight"]
    assert_same_rows(
        saved_model.tag_documents_with_topics(spark, str(tmp_path), model_dir=odd_dir),
        tagged_rows,
    )


def test_known_words_are_assigned_their_most_probable_topic(spark, data_dir, empty_dir):
    model = load_reference_model(data_dir)
    expected = {}
    for file in read_table_rows(data_dir, "corpus_files"):
        if tokens := model.known(file["text"]):
            expected |= {
                (file["path"], term): (tokens.count(term), row)
                for term, row in model.shares(tokens).items()
            }
    term_ids = {
        row["term"]: row["term_id"] for row in read_table_rows(data_dir, "model_vocab")
    }
    for (
        path,
        term_id,
        term,
        count,
        topic,
        probability,
    ) in saved_model.assign_word_topics(spark, data_dir).collect():
        expected_count, probabilities = expected.pop((path, term))
        assert (term_id, count) == (term_ids[term], expected_count)
        assert [probability, probabilities[topic]] == pytest.approx(
            [probabilities.max()] * 2, rel=1e-5
        )
    assert not expected
    assert saved_model.assign_word_topics(
        spark, data_dir, model_dir=empty_dir
    ).isEmpty()


def test_zero_weight_terms_are_not_scored(spark, odd_dir, tmp_path):
    rows = [(0, "spark", [2.0] * 10), (1, "data", [0.0] * 10)]
    terms_df = spark.createDataFrame(
        rows, "term_id long, term string, topic_weights array<double>"
    )
    save_model(TopicModel(terms_df), str(tmp_path))
    [row] = saved_model.saved_model_perplexity(
        spark, odd_dir, model_dir=str(tmp_path)
    ).collect()
    assert (row.n_tokens, row.perplexity) == (2, pytest.approx(1))
