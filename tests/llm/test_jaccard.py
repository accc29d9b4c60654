"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.brute_force import jaccard_groups
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    VOCABULARY,
    documents,
    apply_random_edits,
    random_text,
)
from topicloom.llm import jaccard, neighbourhoods
from topicloom.llm.jaccard import (
    JaccardSpace,
    drop_near_duplicates,
    link_similar_documents,
)


def make_corpus() -> list[tuple]:
    """Build a corpus with several duplication patterns.

    It includes exact duplicates, a loose and a tight near-duplicate cluster, a chain of overlapping documents,
    documents with a shared passage, and pairs near the similarity threshold.
    """
    chain_words = random_text(1, 400).split()
    distinct_words = sorted(set(VOCABULARY))
    texts = [
        *[random_text(2, 50)] * 30,
        *(
            apply_random_edits(random_text(3, 150), seed, seed % 5)
            for seed in range(120)
        ),
        *(f"{random_text(5, 300)} ending{i}" for i in range(25)),
        *(" ".join(chain_words[start : start + 80]) for start in range(0, 300, 4)),
        *(
            f"{random_text(4, 60)} {random_text(100 + seed, seed)}"
            for seed in range(40)
        ),
        *(" ".join(distinct_words[:size]) for size in (34, 44)),
        *(" ".join(distinct_words[100 : 100 + size]) for size in (34, 45)),
        *(random_text(200 + seed, seed) for seed in range(30)),
    ]
    return list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))


def test_links_and_components_match_brute_force_with_edge_cases(spark):
    rows = make_corpus() + EDGE_CASE_DOCUMENTS
    assert_same_rows(
        link_similar_documents(documents(spark, rows)), jaccard_groups(rows)
    )


def test_matches_brute_force_with_small_blocks_salting_and_deep_recursion(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 20)
    for name, value in {
        "POSTINGS_PER_BUCKET": 5_000,
        "SAMPLE_ONE_IN": 3,
        "HOT_COPIES": 5,
        "MAX_HOT": 100,
    }.items():
        monkeypatch.setattr(neighbourhoods, name, value)
    result_df = link_similar_documents(
        documents(spark, make_corpus()),
        shingle_words=3,
        threshold=0.6,
        n_pivots=3,
        leaf_size=4,
    )
    assert_same_rows(result_df, jaccard_groups(make_corpus(), width=3, percent=60))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=3, max_size=25),
    st.sampled_from([50, 75, 90]),
)
def test_home_cell_contains_all_similar_sets(sets, percent):
    batch = pa.record_batch(
        {
            "difference": [sorted(values) for values in sets],
            "n_shingles": [len(values) for values in sets],
        }
    )
    rows, cells, home_mask, core_mask = JaccardSpace(Fraction(percent, 100)).split(
        batch, batch[:3]
    )
    assert sorted(rows[home_mask]) == list(range(len(sets)))
    for row, cell, is_home, is_core in zip(rows, cells, home_mask, core_mask):
        query = sets[row]
        neighbours = {
            i
            for i, other in enumerate(sets)
            if 100 * len(query & other) >= percent * len(query | other)
        }
        assert not is_home or neighbours <= set(rows[cells == cell])
        assert not is_core or neighbours >= set(rows[(cells == cell) & core_mask])


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (3, random_text(1, 99)),
        (2, apply_random_edits(random_text(1, 99), 0, 1)),
        (5, "a"),
        (5, "a"),
        (5, "b"),
    ]
    rows += [(6, None), (7, None), (None, "a")]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(link_similar_documents(documents(spark, []))) == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        link_similar_documents(documents(spark, []), threshold=0)
