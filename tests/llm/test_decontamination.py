"""Test the FM-index and benchmark contamination detection against brute-force scans."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, physical_plan, collect_tuples
from tests.llm.brute_force import contamination
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, random_text
from topicloom.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from topicloom.llm.fm_index import FMIndex, suffix_array
from topicloom.sources.workspace import get_checkpoint_dir

SYMBOLS = st.integers(1, 5)
ITEMS = [
    (9, random_text(1, 30)),
    (10, f"{random_text(1, 15)} {random_text(2, 15)}"),
    (11, "Short, ITEM!"),
    (11, "Short, ITEM!"),
    (12, "?!"),
    (13, None),
    (None, random_text(3, 14)),
    (14, " ".join(random_text(-7, 120_000).split()[-20:])),
]
ROWS = [
    (1, f"{random_text(50, 20)} {random_text(1, 30)} {random_text(51, 20)}"),
    (2, random_text(1, 12)),
    (3, " ".join(random_text(1, 30).split()[12:])),
    (4, f"short-item {random_text(52, 38)}"),
    (5, f"{random_text(52, 39)} SHORT_item"),
    (6, "short item short item, and short"),
    (7, f"item {random_text(3, 14)}"),
    *EDGE_CASE_DOCUMENTS,
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None)
@given(
    st.lists(SYMBOLS, max_size=200),
    st.lists(st.lists(SYMBOLS, min_size=1, max_size=4), min_size=1),
)
def test_fm_index_locates_all_occurrences(text, phrases):
    text = [*text, 1, 2, 3, 4, 5, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    index = FMIndex(np.array(text))
    lengths = np.array([len(phrase) for phrase in phrases])
    for phrase, first, count in zip(
        phrases, *index.search(np.concatenate(phrases), lengths.cumsum(), lengths)
    ):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(shard_bytes=500, block_bytes=300)]
)
def test_matches_brute_force_across_shard_and_block_sizes(spark, rule):
    results = find_contamination(
        documents(spark, ROWS), make_benchmark_df(spark, ITEMS), rule
    ).collect()
    assert_same_rows([row[:5] for row in results], contamination(ROWS, ITEMS))
    by_id = {row.doc_id: row for row in results}
    assert by_id[6][5:] == ([(0, 21)], ", and short")
    assert by_id[1].clean_text == f"{random_text(50, 20)}  {random_text(51, 20)}"
    assert (by_id[2].clean_text, by_id[-1].clean_text) == (random_text(1, 12), None)


def test_drops_only_contaminated_rows_in_one_pass_without_shuffle(spark):
    docs = documents(spark, ROWS)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, ITEMS))
    assert_same_rows(
        clean_df, [row for row in collect_tuples(docs) if row[0] not in (1, 3, 4, 6, 7)]
    )
    assert "Exchange" not in physical_plan(clean_df)
    assert physical_plan(clean_df).count(") ArrowEvalPython") == 1


def test_multi_block_benchmark_leaves_one_corpus_checkpoint(spark):
    rows = ROWS[:7]
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_paths = set(checkpoint_dir.iterdir())
    result_df = find_contamination(
        documents(spark, rows),
        make_benchmark_df(spark, ITEMS),
        ContaminationRule(block_bytes=150),
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert_same_rows(
        [row[:5] for row in result_df.collect()], contamination(rows, ITEMS)
    )


def test_empty_tables(spark):
    assert (
        collect_tuples(
            find_contamination(documents(spark, []), make_benchmark_df(spark, ITEMS))
        )
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]), make_benchmark_df(spark, [])
    )
    assert collect_tuples(result_df) == [
        (1, 2, 0, [], False, [], "a b"),
        (2, 0, 0, [], False, [], None),
    ]
