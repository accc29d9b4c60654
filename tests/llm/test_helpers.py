"""Test utilities shared by several operators, including tokenization, batching and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import session_setting
from tests.llm.brute_force import components
from tests.llm.samples import split_words
from topicloom.llm import sieve
from topicloom.llm.batches import align_batches_to_groups
from topicloom.llm.components import connected_components
from topicloom.llm.links import intersection_sizes
from topicloom.llm.ragged import merge_ranges, stable_argsort
from topicloom.llm.storage import ScratchStorage
from topicloom.llm.words import find_words
from topicloom.sources import filesystem
from topicloom.sources.workspace import get_checkpoint_dir


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb \t\n\x00é ", max_size=40)))
def test_find_words_matches_regex_without_fingerprint_collisions(texts):
    words = find_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    tokens = [word.decode() for word in words.spellings().to_pylist()]
    assert tokens == [word for text in expected for word in text]
    assert words.counts.tolist() == [len(text) for text in expected]
    assert (
        len(set(zip(tokens, words.fingerprints())))
        == len(set(tokens))
        == len(set(words.fingerprints()))
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_ranges_preserve_coverage_without_overlap_or_adjacency(ranges):
    starts, sizes = np.array(ranges, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_ranges(starts, starts + sizes)
    covered = {pos for start, size in ranges for pos in range(start, start + size)}
    assert [
        pos for span in zip(merged_starts, merged_ends) for pos in range(*span)
    ] == sorted(covered)
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@pytest.mark.parametrize("largest", [9, 2**62])
def test_argsort_is_stable_for_small_and_large_keys(largest):
    keys = np.random.default_rng(0).choice([0, 5, largest], 1_000)
    assert stable_argsort(keys).tolist() == sorted(range(1_000), key=keys.__getitem__)


@settings(deadline=None)
@given(*[st.lists(st.sets(st.integers(-5, 5)), min_size=1)] * 2)
def test_intersection_sizes(left, right):
    arrays = (
        pa.array([list(values) for values in side], pa.list_(pa.int64()))
        for side in (left, right)
    )
    assert intersection_sizes(*arrays).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_groups_are_not_split_across_batches():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1], [1, 2], [2], [2], [3, 4], [4])
    ]
    assert [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, ["key"])
    ] == [[1, 1, 1], [2, 2, 2, 3], [4, 4]]


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 900) for leaf in range(500, 800)),
        (7, 7),
        (1_000, 1_001),
        (1_001, 1_000),
    ]
    expected = {node: root for node, root in components(edges).items() if node != root}
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ), ScratchStorage(spark) as scratch:
        assert (
            dict(
                connected_components(
                    spark.createDataFrame(edges, "a long, b long"), scratch
                ).collect()
            )
            == expected
        )


def test_scratch_tables_are_cleaned_up_on_error(spark):
    existing_names = filesystem.list_names(spark, get_checkpoint_dir(spark))
    with pytest.raises(KeyError), ScratchStorage(spark) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        raise KeyError
    assert set(filesystem.list_names(spark, get_checkpoint_dir(spark))) <= set(
        existing_names
    )


@pytest.mark.parametrize("max_pages", [1, 100])
def test_semi_and_anti_joins_are_exact_even_with_saturated_bitmap(
    spark, monkeypatch, no_broadcast, max_pages
):
    monkeypatch.setattr(sieve, "MAX_PAGES", max_pages)
    df = spark.range(90_000).selectExpr("int(nullif(id, 3)) AS id", "id AS key")
    keys_df = spark.range(0, 90_000, 3)
    matched_df = sieve.semi_join_keys(df, keys_df)
    unmatched_df = sieve.anti_join_keys(df, keys_df)
    assert matched_df.selectExpr("count(*)", "count_if(id % 3 = 0)").first() == (
        29_999,
        29_999,
    )
    assert unmatched_df.selectExpr("count(*)", "count_if(id % 3 = 0)").first() == (
        60_001,
        0,
    )
