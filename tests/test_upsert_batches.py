"""Tests for the read, materialization and shuffle behaviour of document upsert batches."""

from itertools import count

import pyarrow.parquet as pq

from tests.helpers import (
    assert_same_rows,
    physical_plan,
    session_setting,
    collect_tuples,
)
from topicloom.operators.joins import prefilter_by_keys
from topicloom.plans.inputs import DOCUMENT_WRITE_FORMAT
from topicloom.plans.streams import DOC_UPSERTS_SCHEMA
from topicloom.sources import workspace
from topicloom.streaming.changes import DocumentUpserts

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(10_000).selectExpr("'a' AS name", "nullif(id DIV 2, 0) AS number")
    matches_df = df.filter("number IS NULL OR number % 25 = 0")
    with session_setting(spark, BROADCAST_LIMIT, "2k"):
        candidates_df = prefilter_by_keys(df, matches_df.distinct())
        assert (
            matches_df.exceptAll(candidates_df).count() == 0
            and candidates_df.count() < 1_000
        )
        assert "SortMergeJoin" not in physical_plan(candidates_df)
        assert ("a", 25) in collect_tuples(
            prefilter_by_keys(df, spark.sql("SELECT 'a' AS name, 25 AS number"))
        )


def test_large_batches_with_edge_cases_merge_without_materializing_keys(
    spark, tmp_path, monkeypatch
):
    # Synthetic documents and upserts, some intentionally invalid.
    documents = [("a", doc_id, "old", "kept") for doc_id in (None, 1, 1, 2, 2, 3, 3)]
    store_df = spark.createDataFrame(
        documents, "index_name string, doc_id bigint, status string, category string"
    )
    store_df = store_df.unionByName(
        spark.createDataFrame([], DOCUMENT_WRITE_FORMAT.typed_fields),
        allowMissingColumns=True,
    )
    upserts = [
        (seq, "a", doc_id, None, '{"status":"new"}')
        for seq, doc_id in [(1, 1), (2, 4), (11, 2), (12, None), (13, 5)]
    ]
    upserts_df = spark.createDataFrame(
        [*upserts, *upserts, (14, "a", 3, None, None)], DOC_UPSERTS_SCHEMA
    )
    job = DocumentUpserts(
        upserts_df, str(tmp_path / "out"), store_df, DOCUMENT_WRITE_FORMAT
    )
    dir_counter = count()
    monkeypatch.setattr(
        workspace,
        "fresh_folder",
        lambda *_: str(tmp_path / f"result{next(dir_counter)}"),
    )
    with session_setting(spark, BROADCAST_LIMIT, "30"), workspace.short_lived_results(
        spark
    ):
        for batch_id in range(2):
            job.process(upserts_df.filter(f"seq DIV 10 = {batch_id}"), batch_id)
    inserted_rows = [(doc_id, "new", None) for doc_id in (None, 4, 5)]
    assert_same_rows(
        job.result().select("doc_id", "status", "category"),
        [(1, "new", "kept"), (3, "old", "kept")] * 2
        + [(2, "new", "kept"), *inserted_rows],
    )
    materialized_columns = [
        pq.read_schema(file).names for file in tmp_path.glob("result*/*.parquet")
    ]
    assert (
        materialized_columns
        and list(DOCUMENT_WRITE_FORMAT.keys) not in materialized_columns
    )
