"""Scalability tests: partition balance under skew, broadcast size checks, and efficient query plans."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    lag,
    lit,
    rank,
    repeat,
    row_number,
    struct,
    when,
)

from tests.helpers import (
    assert_same_rows,
    lose_executor_data,
    physical_plan,
    session_setting,
    collect_tuples,
)
from topicloom.operators import buckets, joins, ranking
from topicloom.operators.saved_searches import SearchMatcher
from topicloom.plans import saved_model, search, store, text
from topicloom.plans.inputs import SEARCHABLE_FIELDS
from topicloom.sources.tables import read_table, repartition_for_parallelism

N_ROWS = 6_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the keys are 0 and a third null, with 16 shuffle partitions and AQE off."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.shuffle.partitions", "16"),
    ):
        yield spark.range(N_ROWS, numPartitions=64).withColumn("key", key)


def max_partition_fraction(df) -> float:
    return max(df.rdd.glom().map(len).collect()) / N_ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_lookup_join_is_correct_and_balances_hot_and_null_keys(
    spark, skewed, no_broadcast, how
):
    lookup_df = spark.range(0, N_ROWS, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, collect_tuples(skewed.join(lookup_df, "key", how)))
    assert max_partition_fraction(joined_df) < 0.2


def test_row_numbering_splits_hot_key_across_partitions(skewed):
    numbered_df, total = ranking.number_rows(skewed, ["key", "id"], "number", start=1)
    assert total == N_ROWS and max_partition_fraction(numbered_df) < 0.2
    assert_same_rows(
        numbered_df,
        collect_tuples(
            skewed.withColumn("number", row_number().over(Window.orderBy("key", "id")))
        ),
    )


def test_lag_crosses_partition_boundaries(skewed):
    df = skewed.dropna()
    expected_df = df.select(
        "key", "id", lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        ranking.with_lag(df, ["key"], "id", "id", "previous"),
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize(
    ("n_rows", "at_most"), [(N_ROWS, N_ROWS // 10), (12, 24), (0, 0)]
)
def test_top_n_candidates_are_bounded_and_include_all_top_rows_and_ties(
    spark, n_rows, at_most
):
    df = spark.range(n_rows).selectExpr(
        "id", "posexplode(array(hash(id), id DIV 25)) AS (list, score)"
    )
    candidates = set(
        ranking.prefilter_top_candidates(df, "list", "id", col("score"), 10).collect()
    )
    ranked_df = df.withColumn(
        "rank", rank().over(Window.partitionBy("list").orderBy(desc("score")))
    )
    assert set(ranked_df.filter("rank <= 10").drop("rank").collect()) <= candidates
    assert len(candidates) <= at_most


def test_broadcast_decision_uses_measured_bytes(spark):
    def make_small_df(column):
        return spark.range(10).select(column)

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "2KB"):
        assert joins.fits_broadcast(make_small_df(lit("short")))
        assert not joins.fits_broadcast(make_small_df(repeat(lit("x"), 500)))
        assert not joins.fits_broadcast(
            make_small_df(array_repeat(struct(lit(0.5)), 50))
        )


def test_predicates_and_projection_are_pushed_down(spark, tiny_dir):
    plan = physical_plan(search.bool_filter(spark, tiny_dir))
    assert (
        "EqualTo(status,published)" in plan
        and "LessThanOrEqual(view_count,5000)" in plan
    )
    assert "body" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        search.terms_buckets,
        saved_model.top_documents_per_topic,
        saved_model.describe_topics,
    ],
)
def test_top_n_applies_partial_limit_before_shuffle(spark, tiny_dir, job):
    limits = [
        line
        for line in physical_plan(job(spark, tiny_dir)).splitlines()
        if "row_number()" in line
    ]
    assert any(line.endswith("Partial") for line in limits)


@pytest.mark.parametrize(
    "job",
    [
        search.term_filter,
        search.count_matches,
        search.extended_stats,
        store.extract_json_numbers,
        store.field_types,
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_unused_columns(spark, tiny_dir, job):
    plan = physical_plan(job(spark, tiny_dir))
    assert not any(
        keyword in plan
        for keyword in ("Python", "CartesianProduct", "NestedLoop", "body")
    )


@pytest.mark.parametrize(
    "job",
    [
        text.corpus_tokens,
        text.encode_terms,
        text.vocabulary_coverage,
        saved_model.infer_topics,
    ],
)
def test_text_is_tokenized_once(spark, tiny_dir, job):
    assert physical_plan(job(spark, tiny_dir)).count("regexp_extract_all") == 1


def test_saved_search_matching_uses_equi_join_and_prunes_columns(spark, tiny_dir):
    matcher = SearchMatcher(
        read_table(spark, tiny_dir, "saved_searches"), SEARCHABLE_FIELDS
    )
    plan = physical_plan(
        matcher.match(read_table(spark, tiny_dir, "store_docs")).select(
            "search_id", "doc_id"
        )
    )
    assert not any(
        keyword in plan
        for keyword in (
            "Python",
            "CartesianProduct",
            "NestedLoop",
            "hashpartitioning",
            "body",
        )
    )


def test_single_row_group_file_is_repartitioned_across_cores(spark, tmp_path):
    spark.range(N_ROWS, numPartitions=1).write.parquet(str(tmp_path / "rows.parquet"))
    with session_setting(spark, "spark.sql.files.openCostInBytes", "100"):
        df = read_table(spark, str(tmp_path), "rows")
        assert (
            df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
            and max_partition_fraction(df) == 1
        )
        assert max_partition_fraction(repartition_for_parallelism(df)) < 0.3


def test_row_numbers_are_stable_after_executor_loss(spark, skewed):
    numbered_df = ranking.number_rows(
        skewed.repartition(7), ["key", "id"], "number"
    ).rows
    rows_before = collect_tuples(numbered_df)
    lose_executor_data(spark)
    assert collect_tuples(numbered_df) == rows_before


def test_joining_small_change_set_does_not_shuffle_target(spark, tiny_dir):
    target_df = read_table(spark, tiny_dir, "job_tasks")
    changes_df = spark.createDataFrame(
        [(-1, "new"), (target_df.first().task_id, "changed")],
        "task_id bigint, note string",
    )
    joined_df = joins.join_changes(target_df, changes_df, ["task_id"])
    assert "hashpartitioning" not in physical_plan(joined_df)
    assert_same_rows(
        joined_df, collect_tuples(target_df.join(changes_df, "task_id", "full"))
    )


def test_large_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = ranking.top_per_group(
        spark.range(N_ROWS).selectExpr("id", "id % 2 AS parity"),
        ["parity"],
        ["id"],
        2_000,
    )
    assert any(
        "row_number()" in line and line.endswith("Partial")
        for line in physical_plan(top_df).splitlines()
    )
    assert top_df.count() == 4_000


def test_encoding_with_small_vocabulary_avoids_shuffle(spark, tiny_dir, tmp_path):
    read_table(spark, tiny_dir, "corpus_files").repartition(8).write.parquet(
        str(tmp_path / "corpus_files.parquet")
    )
    assert "Exchange" not in physical_plan(
        text.encode_terms(spark, [str(tmp_path), tiny_dir])
    )


def test_topic_trend_filters_null_timestamps_at_scan(spark, tiny_dir):
    assert "IsNotNull(modified_at)" in physical_plan(
        saved_model.topic_trend_by_month(spark, tiny_dir)
    )


def test_nested_aggregation_materializes_only_top_buckets(spark, tiny_dir, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        buckets, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    buckets.build_bucket_levels(
        read_table(spark, tiny_dir, "store_docs"), ["author", "tags"], outer_size=5
    )
    assert [df.count() for df in materialized_dfs] == [5]
