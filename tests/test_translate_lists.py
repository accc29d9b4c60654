"""Tests for mapping array elements through a lookup table that is too large to broadcast."""

from datetime import datetime

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, size, when

from tests.helpers import assert_same_rows, physical_plan, collect_tuples
from topicloom.operators import joins


@pytest.fixture
def dictionary(spark, no_broadcast):
    return spark.createDataFrame(
        [(1, "a"), (2, ""), (3, None), (None, "z")], "code bigint, label string"
    )


@pytest.mark.parametrize("chunk_bytes", [1, joins.CHUNK_BYTES])
def test_handles_nulls_unmatched_elements_and_duplicate_rows_without_collect_list(
    spark, dictionary, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(joins, "CHUNK_BYTES", chunk_bytes)
    expected = [(1, [2, 1, None, 3, 9, 2], ["", "a", ""])] * 2 + [
        (1, [9], []),
        (None, [], []),
        (2, None, None),
    ]
    df = spark.createDataFrame(
        [row[:2] for row in expected], "id bigint, codes array<int>"
    )
    mapped_df = joins.map_list_elements(df, "codes", dictionary, "labels")
    assert_same_rows(mapped_df, expected)
    assert "collect_list" not in physical_plan(mapped_df)


def test_empty_input_returns_no_rows(spark, dictionary):
    df = spark.createDataFrame([], "codes array<bigint>")
    assert (
        collect_tuples(joins.map_list_elements(df, "codes", dictionary, "codes")) == []
    )


def test_preserves_types_and_values_of_other_columns(spark, dictionary):
    other_values = (
        datetime(2020, 4, 5, 12, 30),
        {"k": 1},
        (1, "x"),
        Vectors.dense(1.0, 2.0),
    )
    df = spark.createDataFrame(
        [([1], *other_values), ([2], None, None, None, None)],
        ["codes", "at", "map", "pair", "v"],
    )
    mapped_df = joins.map_list_elements(df, "codes", dictionary, "codes")
    assert mapped_df.drop("codes").schema == df.drop("codes").schema
    assert_same_rows(
        mapped_df, [(["a"], *other_values), ([""], None, None, None, None)]
    )


def test_consecutive_large_rows_do_not_exceed_chunk_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "CHUNK_BYTES", 8_000)
    df = spark.range(2_000).select(
        array_repeat("id", when(col("id") < 50, 400).otherwise(1)).alias("codes")
    )
    chunks = (
        joins._with_chunk_keys(df)
        .groupBy(*joins._CHUNK_KEYS)
        .agg(F.sum(size("codes")).alias("n"))
        .collect()
    )
    assert max(chunk.n for chunk in chunks) * 8 <= 8_000 and len(chunks) < 100
