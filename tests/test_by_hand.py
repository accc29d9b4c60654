"""Tests with small inputs and hand-computed results for jobs that are otherwise checked only against SQL."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows
from tests.odd_tables import WORDS
from topicloom.plans import saved_model, search, store, text


def weights(fill_value: float, first: float, second: float) -> list[float]:
    return [first, second] + [fill_value] * 8


def rows(column_names: str, *values: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in values]


ENGLISH_FILTER = [{"kind": "term", "field": "lang", "value": "en"}]

TABLES = {
    "model_vocab": rows("term_id term", (0, "sail"), (1, "soil"), (2, "seal")),
    "model_terms": rows(
        "term_id topic_weights",
        (0, weights(3, 3, 1)),
        (1, weights(2, 2, 2)),
        (2, weights(1, 1, 3)),
    ),
    "model_docs": rows(
        "doc_no source_id topic_weights",
        (1, 7, weights(0, 90, 30)),
        (2, 7, weights(0, 60, 0)),
        (3, 8, weights(0, 25, 75)),
    ),
    "data_sources": rows("source_id source_name", (7, "wire")),
    "corpus_files": rows(
        "path source_id text",
        ("a", 7, "sail soil sail"),
        ("b", 7, "sail kelp kelp reef"),
        ("c", 8, "sail seal"),
    ),
    "store_docs": rows(
        "index_name doc_id source_id lang author tags body",
        ("x", 1, 7, "en", "ann", ["p", "q", "p"], "kelp kelp reef"),
        ("x", 2, 7, "en", "ann", ["q"], "kelp"),
        ("x", 3, 8, "en", "bo", None, " ".join(WORDS[:300] * 4)),
        ("x", 4, 8, "de", "bo", ["p"], None),
    ),
    "saved_searches": rows(
        "search_id index_name clauses bucket_fields",
        (5, "x", ENGLISH_FILTER, ["author", "tags"]),
    ),
    "doc_upserts": rows(
        "seq index_name doc_id payload",
        *[
            (1, "x", 9, '{"status":1}'),
            (2, "x", 9, "{}"),
            (2, "x", 9, "{}"),
            (3, "x", 9, "{}"),
            (4, "x", 1, "{"),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(empty_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    for name, records in TABLES.items():
        schema = pq.read_schema(f"{empty_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_topic_coherence(spark, folder):
    # Top terms: topic 0 has sail (3 files) and soil (co-occurs in 1); topic 1 has seal (1 file) and soil (co-occurs in 0).
    actual_df = saved_model.topic_coherence(spark, folder, size=2).filter("topic < 2")
    assert_same_rows(
        actual_df, [(0, 2, 1, math.log(2 / 3)), (1, 2, 1, math.log(1 / 1))]
    )
    assert saved_model.topic_coherence(spark, folder, size=100).first()[1:3] == (3, 3)


def test_vocabulary_coverage(spark, folder):
    assert_same_rows(
        text.vocabulary_coverage(spark, folder),
        [(7, 2, 0, 7, 4, 2, 4 / 7), (8, 1, 0, 2, 2, 0, 1.0)],
    )


def test_saved_search_buckets(spark, folder):
    expected = [
        (5, "1", "ann", 2),
        (5, "1.1", "q", 2),
        (5, "1.2", "p", 1),
        (5, "2", "bo", 1),
    ]
    assert_same_rows(search.saved_search_buckets(spark, folder), expected)


def test_top_documents_per_topic(spark, folder):
    actual_df = saved_model.top_documents_per_topic(spark, folder, size=2).filter(
        "topic < 2"
    )
    expected = [
        (0, 1, 2, 1.0, 60.0),
        (0, 2, 1, 0.75, 120.0),
        (1, 1, 3, 0.75, 100.0),
        (1, 2, 1, 0.25, 120.0),
    ]
    assert_same_rows(actual_df, expected)


def test_topic_buckets_by_source(spark, folder):
    expected = [(7, 0, "wire", 2, 2, 0.875), (8, 1, None, 1, 1, 0.75)]
    assert_same_rows(saved_model.topic_buckets_by_source(spark, folder), expected)


def test_model_topic_counts(spark, folder):
    expected = [
        ("term", 1, 3, 0, 6.0, 0.1, 1),
        ("document", 1, 3, 0, 105.0, 105 / 280, 1),
    ]
    assert_same_rows(
        saved_model.model_topic_counts(spark, folder).filter("topic = 1"), expected
    )


def test_top_terms_per_source(spark, folder):
    assert_same_rows(
        text.top_terms_per_source(spark, folder),
        [(7, 1, "kelp", 3, 2), (7, 2, "reef", 1, 1)],
    )


def test_upsert_outcomes(spark, folder):
    expected = [
        (1, "mistyped", 1),
        (2, "created", 2),
        (3, "updated", 1),
        (4, "malformed", 1),
    ]
    assert_same_rows(
        store.upsert_outcomes(spark, folder).select("seq", "outcome", "n_sent"),
        expected,
    )
