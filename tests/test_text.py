"""Unit tests for tokenizers, stop words, vocabularies, count vectors and label indexing."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import (
    CountVectorizerModel,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
)
from pyspark.sql.functions import lit

from tests import brute_force
from tests.helpers import assert_same_rows, collect_tuples
from tests.odd_tables import TEXTS
from topicloom.functions import text
from topicloom.operators import labels, vectors, vocabulary
from topicloom.operators.encoding import encode
from topicloom.operators.tokenizer import (
    WORDS,
    Tokenizer,
    english_stop_words,
    remove_stop_words,
)
from topicloom.plans.text import decode_labels


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aaabBÖßİя𠀀1_,. \t\n\x0b\x85\xa0́", max_size=40),
        min_size=20,
        max_size=40,
    )
)
def test_tokenizers_match_reference_implementations(spark, texts):
    df = spark.createDataFrame([(value,) for value in texts + TEXTS], "text string")
    stepwise_col = text.filter_alphabetic(
        text.filter_by_length(text.whitespace_tokens("text"))
    )
    columns = [
        text.alphabetic_terms("text"),
        stepwise_col,
        text.word_tokens("text"),
        text.count_word("text", "AB"),
    ]
    for value, terms, stepwise_terms, words, n_matches in collect_tuples(
        df.select("text", *columns)
    ):
        assert terms == stepwise_terms == brute_force.terms(value)
        assert words == re.findall("[a-z0-9_]+", (value or "").lower())
        assert n_matches == words.count("ab")


def test_lower_case_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    lowercase_df = spark.createDataFrame([("TITLE É",)], "text string").select(
        text.lower_case("text")
    )
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert collect_tuples(lowercase_df) == [("title é",)]
    finally:
        locale.setDefault(original_locale)


def test_rejects_invalid_arguments():
    with pytest.raises(ValueError, match="rule"):
        Tokenizer("sentences")
    with pytest.raises(ValueError, match="single token"):
        text.count_word("text", "two words")


def test_word_tokenizer_matches_mllib(spark):
    df = spark.createDataFrame(
        [(1, "Café_1 größe don't"), (2, "I wish we could,sail,Home")],
        "id int, text string",
    )
    tokenized_df = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=r"\W"
    ).transform(df)
    expected_df = (
        StopWordsRemover(inputCol="words", outputCol="terms")
        .transform(tokenized_df)
        .select("id", "terms")
    )
    assert_same_rows(
        Tokenizer(WORDS, stop_words=english_stop_words(spark)).apply(df, "text"),
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize("max_inline", [10, 1])
def test_inline_and_join_based_stop_word_removal_match(spark, max_inline):
    duplicate_rows = [(1, ["z", "the", "a", "z"])] * 2
    df = spark.createDataFrame(
        [*duplicate_rows, (2, ["of", None]), (3, []), (4, None)],
        "id int, t array<string>",
    )
    stop_words_df = spark.createDataFrame(
        [("THE",), ("the",), ("Of",), (None,)], "word string"
    )
    expected = [(1, ["z", "a", "z"]), (1, ["z", "a", "z"]), (2, []), (3, []), (4, None)]
    assert_same_rows(remove_stop_words(df, "t", stop_words_df, max_inline), expected)


@pytest.mark.parametrize("partitions", [1, 5])
def test_ties_at_common_term_cutoff_are_broken_by_code_point(spark, partitions):
    documents_df = spark.createDataFrame(
        [([term],) for term in ["top", "top", "𠀀", "Ｚ", "b", "B"]],
        "terms array<string>",
    )
    vocab_df = vocabulary.drop_common_terms(
        vocabulary.count_terms(documents_df.repartition(partitions)), n_common=2
    )
    assert_same_rows(vocab_df, [(0, "b", 1), (1, "Ｚ", 1), (2, "𠀀", 1)])


@pytest.mark.parametrize(
    ("minimum", "n_docs", "count"),
    [(0, 50, 0), (0.07, 100, 7), (0.01, 101, 2), (1, 50, 1), (5, 2, 5)],
)
def test_minimum_document_frequency(minimum, n_docs, count):
    assert vocabulary.min_doc_count(minimum, n_docs) == count


def test_extend_vocabulary_is_idempotent(spark):
    vocab_df = spark.createDataFrame(
        [(7, "old"), (2, "common")], "term_id bigint, term string"
    )
    term_counts = {"common": 9, "usual": 8, "new": 1, "newer": 3}
    counts_df = spark.createDataFrame(
        term_counts.items(), "term string, term_count bigint"
    )
    extended_df = vocabulary.extend_vocabulary(vocab_df, counts_df, n_common=2)
    expected = [
        (2, "common", 9, False),
        (7, "old", 0, False),
        (8, "newer", 3, True),
        (9, "new", 1, True),
    ]
    assert_same_rows(extended_df, expected)
    rerun_df = vocabulary.extend_vocabulary(extended_df, counts_df, n_common=2)
    assert_same_rows(
        rerun_df, collect_tuples(extended_df.withColumn("is_new", lit(False)))
    )


def test_sparse_vectors_match_mllib(spark):
    terms = ["sail", "soil", "seal"]
    documents_df = spark.createDataFrame(
        [(1, ["seal", "sail", "other", "seal"]), (2, [])], "id int, terms array<string>"
    )
    vocab_df = spark.createDataFrame(enumerate(terms), "term_id bigint, term string")
    expected_df = CountVectorizerModel.from_vocabulary(
        terms, "terms", "features"
    ).transform(documents_df)
    actual_df = vectors.with_ml_vectors(
        vectors.count_vectors(encode(documents_df), vocab_df), len(terms)
    )
    assert_same_rows(
        actual_df.select("id", "features"),
        collect_tuples(expected_df.select("id", "features")),
    )


def test_label_indices_match_mllib_and_round_trip(spark):
    df = spark.createDataFrame(
        [(value,) for value in ["b", "a", "c", "c", "", None]], "value string"
    )
    indexed = labels.index_labels(df, "value", "index")
    expected_labels = StringIndexer(inputCol="value", outputCol="index").fit(df).labels
    assert [
        row.label for row in indexed.labels.orderBy("label_index").collect()
    ] == expected_labels
    assert all(
        row.value == row.decoded
        for row in labels.decode_labels(indexed, "index", "decoded").collect()
    )


def test_saved_index_arrays_decode_without_source_column(
    spark, tmp_path, each_join_strategy
):
    df = spark.createDataFrame(
        [(1, ["b", "a", "b"]), (1, ["b", "a", "b"]), (2, [])],
        "id int, tokens array<string>",
    )
    indexed = labels.index_labels(df, "tokens", "indices")
    indexed._replace(rows=indexed.rows.drop("tokens")).save(str(tmp_path))
    assert_same_rows(
        decode_labels(spark, str(tmp_path)),
        [(1, [0, 1, 0], ["b", "a", "b"])] * 2 + [(2, [], [])],
    )
