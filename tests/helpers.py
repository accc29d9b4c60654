"""Test helpers for reading tables without Spark and comparing rows."""

import io
import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests import brute_force
from topicloom.sources.versions import VersionedTable


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def read_output_table(spark, output_dir: Path, name: str) -> DataFrame:
    """Read a table from a job's output directory."""
    return VersionedTable(spark, str(output_dir / name)).read()


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def session_setting(spark, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | list, expected: list, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order. Rows must be distinguishable by their non-float values."""

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    rows = collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(sort_rows(rows), sort_rows(expected)):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"


def load_corpus(data_dir: str) -> list[list[str]]:
    """Return the terms of each corpus file, with files sorted by path."""
    files = sorted(
        read_table_rows(data_dir, "corpus_files"), key=lambda row: row["path"]
    )
    return [brute_force.terms(row["text"]) for row in files]


def assert_ranked(
    rows: list, n_topics: int, n_terms: int, tiebreaker: str = "term"
) -> None:
    """Assert that each topic has ``n_terms`` terms with positive weights, ranked by descending weight."""
    for topic in range(n_topics):
        topic_rows = sorted(
            (row for row in rows if row.topic == topic),
            key=lambda row: (-row.weight, row[tiebreaker]),
        )
        assert [row.rank for row in topic_rows] == list(range(1, n_terms + 1))
        assert all(row.weight > 0 for row in topic_rows)


def connect_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names and rows as a DuckDB query over ``data_dir``."""
    with connect_tables(data_dir) as connection:
        expected = connection.sql(sql)
        assert (
            df.columns == expected.columns
        ), f"{df.columns} instead of {expected.columns}"
        assert_same_rows(df, expected.fetchall())


def lose_executor_data(spark) -> None:
    """Simulate executor loss by discarding all shuffle output and cached blocks."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


def run_jobs_concurrently(request, run_job: Callable) -> dict[Callable, Future]:
    """Call ``run_job`` in a thread pool for the ``job`` of each selected test using the fixture, and wait for all.

    Jobs on small tables mostly wait on Spark, so running several concurrently takes little longer than running one.
    """
    tests_in_scope = (
        test for test in request.session.items if request.node in test.listchain()
    )
    jobs = dict.fromkeys(
        test.callspec.params["job"]
        for test in tests_in_scope
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


def parametrize_jobs(*jobs: Callable):
    """Parametrize a test's ``job`` argument over the given jobs."""
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)
