"""Tests that estimates stay within their stated error bounds, even when the input exceeds sketch capacity."""

from collections import Counter, defaultdict

from pyspark.sql.functions import array, col, explode, floor, lit, map_from_arrays, when

from tests import brute_force
from tests.helpers import physical_plan, read_table_rows, collect_tuples
from topicloom.operators import sketches
from topicloom.plans import estimates


def assert_frequent_items(
    rows, column: str, exact_counts: Counter, top_n: int, error_bound: float
):
    ranked_rows = sorted(rows, key=lambda row: (-row.est_count, row[column]))
    top_values = {row[column] for row in rows}
    assert [row.rank for row in ranked_rows] == list(
        range(1, min(top_n, len(exact_counts)) + 1)
    ) and len(top_values) == len(rows)
    for row in rows:
        assert row[column] in exact_counts
        assert (
            abs(row.est_count - exact_counts[row[column]])
            <= getattr(row, "max_error", error_bound)
            <= error_bound
        )
    assert (
        max(
            (exact_counts[value] for value in exact_counts.keys() - top_values),
            default=0,
        )
        <= min(map(exact_counts.get, top_values)) + 2 * error_bound
    )


def test_vocabulary_size(spark, data_dir):
    occurrences = defaultdict(list)
    for row in read_table_rows(data_dir, "corpus_files"):
        occurrences["all", None] += brute_force.terms(row["text"])
        occurrences["source", row["source_id"]] += brute_force.terms(row["text"])
    occurrences.pop(("source", None), None)
    for scope, source_id, n_tokens, n_terms in collect_tuples(
        estimates.approx_vocabulary_size(spark, data_dir)
    ):
        terms = occurrences.pop((scope, source_id))
        assert n_tokens == len(terms)
        assert abs(n_terms - len(set(terms))) <= 0.05 * len(set(terms))
    assert not occurrences


def test_common_terms(spark, data_dir):
    exact_counts = Counter(
        term
        for row in read_table_rows(data_dir, "corpus_files")
        for term in brute_force.terms(row["text"])
    )
    rows = estimates.approx_common_terms(spark, data_dir).collect()
    assert {row.n_tokens for row in rows} == {exact_counts.total()}
    assert_frequent_items(
        rows, "term", exact_counts, 300, exact_counts.total() / 20_000
    )


def test_frequent_authors(spark, data_dir):
    documents = read_table_rows(data_dir, "store_docs")
    rows = estimates.approx_terms_buckets(spark, data_dir).collect()
    for index in {row["index_name"] for row in documents}:
        exact_counts = Counter(
            row["author"]
            for row in documents
            if row["index_name"] == index and row["author"] is not None
        )
        index_rows = [row for row in rows if row.index_name == index]
        assert {row.n_docs for row in index_rows} == {exact_counts.total()}
        assert_frequent_items(
            index_rows, "author", exact_counts, 100, exact_counts.total() / 5_000
        )


def test_sketch_overflow_with_skewed_and_uniform_distributions(spark):
    distributions = {"skewed": floor(100_000 / (col("id") + 1)), "flat": col("id")}
    distributions["long tail"] = when(
        col("id") % 3 == 0, distributions["skewed"]
    ).otherwise(-col("id"))
    value_map = map_from_arrays(
        lit(list(distributions)), array(*distributions.values())
    )
    df = spark.range(100_000, numPartitions=8).select(explode(value_map))
    grouped_rows = sketches.approx_frequent_values(
        df, "value", 10, 0.01, ["key"]
    ).collect()
    for name in distributions:
        group_df = df.filter(col("key") == name)
        exact_counts = Counter(dict(collect_tuples(group_df.groupBy("value").count())))
        assert_frequent_items(
            [row for row in grouped_rows if row.key == name],
            "value",
            exact_counts,
            10,
            1000,
        )
        assert_frequent_items(
            sketches.approx_frequent_values(group_df, "value", 10, 0.01).collect(),
            "value",
            exact_counts,
            10,
            1000,
        )


def test_scan_windows(spark, data_dir):
    keys = defaultdict(list)
    for row in read_table_rows(data_dir, "store_docs"):
        if row["serial_no"] is not None:
            keys[row["index_name"]].append(row["serial_no"])
    rows = collect_tuples(estimates.approx_scan_windows(spark, data_dir))
    assert sorted(row[:2] for row in rows) == [
        (index, window_no) for index in sorted(keys) for window_no in range(1, 16)
    ]
    for index, window_no, boundary, n_keys in rows:
        assert n_keys == len(keys[index]) and boundary in keys[index]
        assert (
            sum(key < boundary for key in keys[index])
            <= (window_no / 16 + 0.005) * n_keys
        )
        assert (
            sum(key <= boundary for key in keys[index])
            >= (window_no / 16 - 0.005) * n_keys
        )


def test_empty_tables(spark, empty_dir):
    assert collect_tuples(estimates.approx_vocabulary_size(spark, empty_dir)) == [
        ("all", None, 0, 0)
    ]
    for job in (
        estimates.approx_common_terms,
        estimates.approx_terms_buckets,
        estimates.approx_scan_windows,
    ):
        assert job(spark, empty_dir).isEmpty()


def test_top_n_is_padded_from_uniform_tail_without_shuffling_by_value(spark):
    plan = physical_plan(
        sketches.approx_frequent_values(spark.range(100_000), "id", 10, 0.01)
    )
    grouping_key_lines = [line for line in plan.splitlines() if line.startswith("Keys")]
    assert grouping_key_lines and not any("id#" in line for line in grouping_key_lines)
