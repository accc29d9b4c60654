"""Tests for query clauses, scans, pagination, bucket aggregations and row functions on small datasets."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc_nulls_last
from pyspark.sql.types import ArrayType, DoubleType, StringType

from tests.helpers import (
    assert_same_rows,
    read_output_table,
    session_setting,
    read_table_rows,
    collect_tuples,
)
from topicloom.operators import buckets, scans, statistics
from topicloom.plans import search

ROWS = [
    (1, "a", "x", 10, -2.7, [1, 9]),
    (2, "a", "x", 20, 1.5, [5]),
    (3, "a", "y", 30, 2.7, []),
    (4, "b", None, 20, None, None),
    (5, "b", None, 40, 0.0, [None, 4]),
    (6, "c", "x", 20, 1.0, []),
    (7, "c", "y", None, 1.0, []),
    (8, None, "x", 50, 2.0, []),
]


@pytest.fixture
def documents(spark):
    return spark.createDataFrame(
        ROWS,
        "id bigint, cat string, sub string, n bigint, score double, marks array<int>",
    )


@pytest.mark.parametrize(
    ("query", "ids"),
    [
        ({}, range(1, 9)),
        ({"range": {"n": (20, 30)}}, [2, 3, 4, 6]),
        ({"range": {"n": (20, 30)}, "term": {"cat": "a"}}, [2, 3]),
        ({"range": {"marks": (4, 5)}}, [2, 5]),
        ({"term": {"marks": 9}}, [1]),
        ({"range": {"n": (30, 20)}}, []),
        ({"range": {"n": (None, 20)}}, []),
        ({"term": {"cat": None}}, []),
        ({"term": {"cat": 5}}, []),
        ({"term": {"CAT": "a"}}, []),
        ({"term": {"cat.inner": "a"}}, []),
    ],
)
def test_queries(documents, query, ids):
    assert sorted(row.id for row in scans.search(documents, query).collect()) == list(
        ids
    )


def test_invalid_requests_are_rejected(spark, odd_dir):
    with pytest.raises(ValueError, match="clause kind 'prefix'"):
        search.search_with_buckets(spark, odd_dir, query={"prefix": {"author": "a"}})
    with pytest.raises(ValueError, match="at least one field"):
        search.search_with_buckets(spark, odd_dir, bucket_fields=[])


@pytest.mark.parametrize("fields", [["tags"], ["source_id", "meta.region", "tags"]])
def test_search_supports_arbitrary_bucket_fields(spark, odd_dir, fields):
    rows = search.search_with_buckets(
        spark, odd_dir, index="notes", query={}, bucket_fields=fields
    ).collect()
    assert {row.section for row in rows} == {
        "total",
        "hit",
        *["outer", "inner", "inner2"][: len(fields)],
    }
    assert [row.doc_count for row in rows if row.section == "total"] == [100]


def test_parent_bucket_count_includes_truncated_and_null_children(documents):
    leaves = buckets.leaf_buckets(
        buckets.build_bucket_levels(
            documents, ["cat", "sub"], outer_size=2, inner_size=1
        )
    )
    assert_same_rows(leaves, [("a", 3, 1, "x", 2, 1), ("b", 2, 2, None, None, None)])


def test_ungrouped_statistics(documents):
    assert_same_rows(
        statistics.min_max_long(documents, ["score", "marks"]),
        [("score", -2, 2), ("marks", 1, 9)],
    )
    stats = statistics.extended_stats(documents, ["score"]).first()
    assert (stats.n, stats.total, stats.sum_of_squares, stats.std_dev) == pytest.approx(
        (7, 5.5, 22.83, 1.626063)
    )


def test_pagination_returns_all_rows_in_sort_order(documents):
    paginator = scans.Paginator(documents, [desc_nulls_last("n"), "id"], size=3)
    assert (paginator.total, paginator.n_pages) == (8, 3)
    ids_by_page = [
        [row.id for row in paginator.select([page]).orderBy("position").collect()]
        for page in range(4)
    ]
    assert ids_by_page == [[8, 5, 3], [2, 4, 6], [1, 7], []]


def test_first_document_and_projection(documents):
    assert collect_tuples(
        scans.project_fields(
            scans.get_first_document(documents, "id"), ["n", "absent", "id", "n"]
        )
    ) == [(10, 1)]
    assert scans.get_first_document(documents.limit(0), "id").isEmpty()


def test_key_range_scan_writes_sorted_files_and_is_idempotent(spark, odd_dir, tmp_path):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        first_run_rows = collect_tuples(
            search.key_range_scan(spark, odd_dir, output_dir=str(tmp_path))
        )
    files_by_partition = [
        sorted(directory.glob("*.parquet"))
        for directory in tmp_path.glob("scan/*/index=*")
    ]
    assert len(files_by_partition) == 5 and max(map(len, files_by_partition)) > 1
    for files in files_by_partition:
        keys = [
            (row["serial_no"], row["doc_id"])
            for file in files
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sorted(keys)
    assert_same_rows(
        search.key_range_scan(spark, odd_dir, output_dir=str(tmp_path)), first_run_rows
    )


def test_row_failures_are_isolated(spark, data_dir):
    expected = []
    for row in (
        row
        for row in read_table_rows(data_dir, "store_docs")
        if row["status"] == "published"
    ):
        failed = (
            row["view_count"] is None
            or not row["score"]
            or not math.isfinite(row["score"])
        )
        result = None if failed else row["view_count"] / row["score"]
        expected.append((row["index_name"], row["doc_id"], result, failed, failed))
    assert_same_rows(
        [
            (*row[:4], bool(row.error))
            for row in search.apply_to_rows(spark, data_dir).collect()
        ],
        expected,
    )


@pytest.mark.parametrize(
    ("fields", "seen"), [(["sub", "absent", "n"], ["n", "sub"]), (["absent"], [])]
)
def test_row_function_receives_only_requested_fields(documents, fields, seen):
    result_df = scans.apply_to_rows(
        documents, sorted, ArrayType(StringType()), {"term": {"id": 4}}, fields, ["id"]
    )
    assert collect_tuples(result_df) == [(4, seen, False, None)]


def test_wrong_return_type_fails_only_affected_rows(documents):
    result_df = scans.apply_to_rows(
        documents,
        lambda row: row["score"] or "none",
        DoubleType(),
        {},
        ["score"],
        ["id"],
    )
    assert sorted(row.id for row in result_df.filter("failed").collect()) == [4, 5]


def test_filtered_scan_preserves_nested_fields_and_writes_match_count(
    spark, odd_dir, tmp_path
):
    exported_df = search.filtered_scan(
        spark, odd_dir, query={}, fields=["meta.region"], output_dir=str(tmp_path)
    )
    stored_rows = read_table_rows(odd_dir, "store_docs")
    expected = [
        (row["index_name"], row["doc_id"], (row["meta"] or {}).get("region"))
        for row in stored_rows
    ]
    assert_same_rows(exported_df, expected)
    assert collect_tuples(read_output_table(spark, tmp_path, "summary")) == [
        (len(stored_rows),)
    ]
