"""Check source targets against hand-computed water-filling, and sampled copies against those targets."""

from collections import Counter, defaultdict

import pytest

from tests.helpers import assert_same_rows, physical_plan, collect_tuples
from tests.llm.samples import EDGE_CASE_DOCUMENTS, with_clashing_columns, split_words
from topicloom.llm.mixing import Recipe, allocate_copies, mix_documents

# "B" sorts before "a" in code point order. The sources have 3,000, 12,000, 600, 0, 6,000 and 3,000 words.
DOCUMENTS_PER_SOURCE = {"B": 100, "a": 400, "b": 20, "empty": 0, "é": 200, None: 100}
SOURCES = [
    source for source, count in DOCUMENTS_PER_SOURCE.items() for _ in range(count)
]
ROWS = [
    (i, "word " * (15 + i % 4 * 10), source) for i, source in enumerate(SOURCES)
] + [(-1, None, "empty")]


def make_documents_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )


def test_redistributes_excess_from_capped_sources_by_weight(spark, each_join_strategy):
    allocation_df = allocate_copies(make_documents_df(spark, ROWS))
    assert "Python" not in physical_plan(allocation_df)
    rows_by_source = defaultdict(list)
    for row in allocation_df.collect():
        rows_by_source[row.source].append(row)
    targets = {
        "B": 6_000,
        "a": 11_850,
        "b": 1_200,
        "empty": 0,
        "é": 11_850,
        None: 6_000,
    }
    assert {
        source: rows[0].target for source, rows in rows_by_source.items()
    } == pytest.approx(targets)
    for source, rows in rows_by_source.items():
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 45 / 2
        assert max(row.copies for row in rows) <= min(
            2, min(row.copies for row in rows) + 1
        )


def test_mix_replicates_full_rows_and_is_deterministic_per_seed(spark):
    rows = ROWS + [(doc_id, text, "odd") for doc_id, text in EDGE_CASE_DOCUMENTS]
    docs_df = make_documents_df(spark, rows)
    allocation = allocate_copies(docs_df).collect()
    assert_same_rows(
        [(row.doc_id, row.size) for row in allocation],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    mixed_df = mix_documents(docs_df.repartition(7))
    assert mixed_df.columns == docs_df.columns
    expected = Counter(row.doc_id for row in allocation for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    assert (
        Counter(row.doc_id for row in mix_documents(docs_df, Recipe(seed=1)).collect())
        != expected
    )


def test_explicit_weights_with_budget_exceeding_epoch_caps(spark):
    allocation_df = allocate_copies(
        make_documents_df(spark, ROWS),
        Recipe({"b": 1, None: 5}, budget=9, max_epochs=2.5),
    )
    words_by_source = dict(allocation_df.groupBy("source").sum("taken").collect())
    assert words_by_source == pytest.approx(
        dict.fromkeys(DOCUMENTS_PER_SOURCE, 0) | {"b": 1_500, None: 7_500}, abs=45 / 2
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(allocate_copies(make_documents_df(spark, []))) == []
