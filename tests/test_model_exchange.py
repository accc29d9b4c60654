"""Tests for exporting a model's top terms to the document store and a search server."""

import json

from tests.helpers import assert_same_rows, read_table_rows, collect_tuples
from topicloom.plans import saved_model, search
from topicloom.sources.models import save_model
from topicloom.topics.model import TopicModel
from topicloom.topics.settings import LdaSettings


def test_exported_topics_are_added_to_store_and_searchable(spark, odd_dir, tmp_path):
    documents = read_table_rows(odd_dir, "store_docs")
    existing_rows = [
        (row["index_name"], row["doc_id"], row["status"], None, None, None)
        for row in documents
    ]
    topic_rows = [
        ("topic", row.record_id, None, *row[1:])
        for row in saved_model.export_topics(spark, odd_dir).collect()
    ]
    assert_same_rows(
        saved_model.export_topics_to_store(spark, odd_dir, output_dir=str(tmp_path)),
        existing_rows + topic_rows,
    )

    third_topic_df = search.term_filter(spark, str(tmp_path), values={"Topic": 3})
    assert sorted(row.doc_id for row in third_topic_df.collect()) == list(range(20, 30))
    counts_df = search.terms_buckets(
        spark, str(tmp_path), fields=["Topic:long"]
    ).select("value", "doc_count")
    assert dict(collect_tuples(counts_df)) == dict.fromkeys(range(1, 11), 10)


def test_export_preserves_arbitrary_terms_and_replaces_previous_export(
    spark, odd_dir, tmp_path
):
    def record_request(body: bytes) -> dict:
        (tmp_path / f"{hash(body)}.ndjson").write_bytes(body)
        return {"items": [{"index": {"status": 201}} for _ in body.splitlines()[::2]]}

    rows = [
        (0, "status", [4.0]),
        (1, "topic", [2.0]),
        (2, "Topic", [1.0]),
        (3, 'a/"b', [1.0]),
    ]
    base_dir = str(tmp_path)
    terms_df = spark.createDataFrame(
        rows, "term_id long, term string, topic_weights array<double>"
    )
    save_model(TopicModel(terms_df, LdaSettings(n_topics=1)), f"{base_dir}/model")
    saved_model.export_topics_to_store(spark, odd_dir, output_dir=base_dir)
    reexported_df = saved_model.export_topics_to_store(
        spark, base_dir, model_dir=f"{base_dir}/model", endpoint=record_request
    )
    expected = [
        ("topic", term_id, None, 1, term, count / 8) for term_id, term, [count] in rows
    ]
    assert_same_rows(reexported_df.filter("index_name = 'topic'"), expected)

    lines = [
        json.loads(line)
        for request in tmp_path.glob("*.ndjson")
        for line in request.read_bytes().splitlines()
    ]
    assert lines[:2] == [
        {"index": {"_index": "topic", "_id": "0"}},
        {"Topic": 1, "status": 0.5},
    ]
