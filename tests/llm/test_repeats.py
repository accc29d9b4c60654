"""Check exact substring deduplication against a brute-force count of every window."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.brute_force import without_repeats
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    random_text,
)
from topicloom.llm.repeats import remove_repeats
from topicloom.llm.suffix_radix import split_window_runs, unique_window_mask


def make_corpus() -> list[tuple]:
    letters = "".join(random.Random(0).choices("abcdefgh", k=900))
    texts = [
        *(apply_random_edits(random_text(1, 200), seed, 4) for seed in range(25)),
        *(
            f"{random_text(10 + seed, 30)} {random_text(2, 40)} {random_text(50 + seed, 30)}"
            for seed in range(25)
        ),
        f"{random_text(3, 40)} {random_text(4, 9)} {random_text(3, 40)}",
        *(
            f"{delimiter}{letters[:200]}{delimiter}{letters[300:499]}{delimiter}"
            for delimiter in "12"
        ),
        letters[500:900],
        letters[500:600],
        letters[600:750],
        "ab" * 100,
        "cd" * 101,
        "e" * 201,
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize("group_windows", [1_000_000, 300])
def test_remove_repeats_matches_brute_force_including_edge_cases(spark, group_windows):
    rows = make_corpus() + EDGE_CASE_DOCUMENTS
    assert_same_rows(
        remove_repeats(documents(spark, rows), group_windows=group_windows),
        without_repeats(rows, 200),
    )


@pytest.mark.parametrize("length", [1, 13])
def test_short_repeats_in_a_small_alphabet(spark, length, no_broadcast):
    rows = [
        (seed, "".join(random.Random(seed).choices("aé", k=seed)) + "xyz"[seed:])
        for seed in range(60)
    ]
    assert_same_rows(
        remove_repeats(documents(spark, rows), length=length),
        without_repeats(rows, length),
    )


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=60)), st.integers(1, 30))
def test_radix_bucketing_covers_all_windows_and_identifies_unique_ones(texts, length):
    joined = "".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(joined.encode(), np.uint8)
    runs = split_window_runs(data, offsets, length)
    digits = {
        start: digit
        for first, size, digit, _ in zip(*runs)
        for start in range(first, first + size)
    }
    assert list(digits) == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - length + 1)
    ]
    starts = np.array(sorted(digits, key=digits.get), np.int64)
    counts = Counter(joined[start : start + length] for start in starts)
    is_unique = unique_window_mask(
        data, starts, np.array(sorted(digits.values())), length
    )
    assert is_unique.tolist() == [
        counts[joined[start : start + length]] == 1 for start in starts
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(remove_repeats(documents(spark, []))) == []
