"""Test that encoded documents produce the same term counts and vectors regardless of chunk size."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, struct

from tests.helpers import assert_same_rows, session_setting, collect_tuples
from topicloom.operators.encoding import CHUNK_BYTES, encode
from topicloom.operators.vectors import count_vectors

DOCUMENTS = [
    ("a", 1, ["sail", "soil", "sail", "𠀀"]),
    ("a", 2, []),
    ("a", 3, []),
    ("b", 1, ["soil", "other", ""]),
    ("", 1, ["sail"] * 500),
    ("b", 2, ["other"]),
    ("a", 4, ["sail", "soil", "sail", "𠀀"]),
]


@pytest.fixture(params=[1, CHUNK_BYTES], ids=["a chunk per row", "a chunk per task"])
def encoded(spark, request):
    def encode_by(*group_cols):
        docs_df = spark.createDataFrame(
            DOCUMENTS, "name string, id int, terms array<string>"
        ).coalesce(2)
        with session_setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"
        ):
            return encode(docs_df, group_cols, chunk_bytes=request.param)

    return encode_by


def count_vector(terms, term_ids):
    counts = Counter(term_ids[term] for term in terms if term in term_ids)
    return sorted(counts), [counts[term_id] for term_id in sorted(counts)]


def test_counts_and_vectors(spark, encoded):
    documents = encoded()
    counts = Counter(term for _, _, terms in DOCUMENTS for term in terms)
    assert_same_rows(documents.term_counts(), list(counts.items()))

    term_ids = {"soil": -7, "sail": 2**40, "": 3, "absent": 4}
    vocab_df = spark.createDataFrame(term_ids.items(), "term string, term_id bigint")
    expected = [
        (name, doc_id, *count_vector(terms, term_ids))
        for name, doc_id, terms in DOCUMENTS
    ]
    assert_same_rows(count_vectors(documents, vocab_df), expected)


def test_counts_and_vocabularies_are_scoped_per_group(spark, encoded):
    documents = encoded("name")
    counts = Counter((name, term) for name, _, terms in DOCUMENTS for term in terms)
    assert_same_rows(
        documents.term_counts(), [(*key, count) for key, count in counts.items()]
    )

    term_ids = {"a": {"soil": 1, "sail": 0}, "b": {"soil": 5}, "": {}}
    vocab_rows = [
        (name, *entry) for name in term_ids for entry in term_ids[name].items()
    ]
    vocab_df = spark.createDataFrame(
        vocab_rows, "name string, term string, term_id bigint"
    )
    expected = [
        (name, doc_id, *count_vector(terms, term_ids[name]))
        for name, doc_id, terms in DOCUMENTS
    ]
    assert_same_rows(count_vectors(documents, vocab_df), expected)


def test_preserves_passthrough_columns_of_any_type(spark):
    schema = "at timestamp, day timestamp_ntz, tags array<string>, meta struct<n: int>, more map<string, double>"
    timestamp = datetime(2024, 3, 1, 1, 2, 3, 4)
    rows = [(timestamp, timestamp, ["x", None], (None,), {"k": 0.5}), (None,) * 5]
    passthrough_df = spark.createDataFrame(rows, schema).withColumn(
        "fixed", struct(lit(1).alias("n"))
    )
    vocab_df = spark.createDataFrame([("sail", 0)], "term string, term_id bigint")
    vectors_df = count_vectors(
        encode(passthrough_df.withColumn("terms", lit(["sail"]))), vocab_df
    )
    assert_same_rows(
        vectors_df, [(*row, [0], [1]) for row in collect_tuples(passthrough_df)]
    )


def test_term_counts_are_scoped_per_split(spark, encoded):
    matched, unmatched = encoded().split(spark.createDataFrame([(1,), (99,)], "id int"))
    for subset, is_matched in (matched, True), (unmatched, False):
        expected_docs = [
            document for document in DOCUMENTS if (document[1] == 1) == is_matched
        ]
        assert_same_rows(
            subset.without_terms(), [document[:2] for document in expected_docs]
        )
        assert dict(collect_tuples(subset.term_counts())) == Counter(
            term for _, _, terms in expected_docs for term in terms
        )
