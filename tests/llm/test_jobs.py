"""Test the LLM jobs and the corpus pipeline end to end on tables in a data directory."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, regexp_replace
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    lose_executor_data,
    read_table_rows,
    collect_tuples,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_token_store import tokenizer_file
from topicloom.llm import queries, queries_sql
from topicloom.llm.main_text import extract_main_text, learn_weights
from topicloom.sources.tables import read_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def read_id_value_pairs(data_dir: str, table: str = "documents") -> list[tuple]:
    return [tuple(row.values())[:2] for row in read_table_rows(data_dir, table)]


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_jaccard_join(spark, small_dir):
    assert_matches_sql(
        queries.jaccard_join(spark, small_dir), queries_sql.SIMILAR_DOCUMENTS, small_dir
    )


def test_language_model_scores(spark, small_dir):
    scores_df = queries.language_model_scores(spark, small_dir)
    assert_matches_sql(scores_df.drop("score"), queries_sql.UNIGRAM_SCORES, small_dir)
    assert (
        scores_df.filter("held_out")
        .agg(avg(expr("int(score > base_score)")))
        .first()[0]
        > 0.9
    )


def test_repeated_passages(spark, tiny_dir):
    results = brute_force.without_repeats(read_id_value_pairs(tiny_dir), 200)
    expected = [
        (doc_id, size, size - len(cleaned), len(spans), sha256(cleaned))
        for doc_id, size, spans, cleaned in results
    ]
    assert_same_rows(queries.repeated_passages(spark, tiny_dir), expected)


def test_benchmark_contamination(spark, small_dir):
    results = brute_force.contamination(
        read_id_value_pairs(small_dir), read_id_value_pairs(small_dir, "benchmark")
    )
    expected = [
        (*row[:3], len(row[3]), sha256(",".join(row[3]).encode()), row[4])
        for row in results
    ]
    assert_same_rows(queries.benchmark_contamination(spark, small_dir), expected)


def test_token_ids(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    offset = 0
    for doc_id, text in sorted(read_id_value_pairs(tiny_dir)):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.token_ids(spark, tiny_dir), expected)


def test_document_languages(spark, small_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(small_dir, "documents")
    }
    held_out = queries.document_languages(spark, small_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98


def test_source_mix(spark, small_dir):
    agg_exprs = (
        F.sum("size").alias("size"),
        F.sum("taken").alias("taken"),
        F.max("size").alias("longest"),
    )
    sources = (
        queries.source_mix(spark, small_dir)
        .groupBy("source", "source_size", "target")
        .agg(*agg_exprs)
        .collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(row.size for row in sources)
    )
    assert all(
        row.size == row.source_size and abs(row.taken - row.target) <= row.longest / 2
        for row in sources
    )


def test_embedding_duplicates(spark, tiny_dir):
    assert_matches_sql(
        queries.embedding_duplicates(spark, tiny_dir),
        queries_sql.SIMILAR_VECTORS,
        tiny_dir,
    )


def test_toxicity_scores(spark, small_dir):
    labelled_df = queries.toxicity_scores(spark, small_dir).join(
        read_table(spark, small_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_tuples(labelled_df.filter("held_out").select("toxic", "predicted"))
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 30 * confusion_matrix[0, 1]


def test_page_texts_with_and_without_article_tags(spark, small_dir):
    baseline_df = queries.page_texts(spark, small_dir)
    assert not any(
        "©" in row.text or "track(" in row.text or not row.text
        for row in baseline_df.collect()
    )
    pages_df = read_table(spark, small_dir, "pages")
    untagged_df = pages_df.filter("page_id % 2 = 1").withColumn(
        "html", regexp_replace("html", "article>", "div>")
    )
    extracted = collect_tuples(
        extract_main_text(
            untagged_df, learn_weights(pages_df.filter("page_id % 2 = 0"))
        )
    )
    assert len(set(extracted) & set(collect_tuples(baseline_df))) >= 0.98 * len(
        extracted
    )


def write_input_tables(spark, data_dir, rows, toxic_ids, benchmark_items) -> str:
    docs = [
        (doc_id, text, None, None if i % 3 == 0 else f"s{i % 3}", None)
        for i, (doc_id, text) in enumerate(rows)
    ]
    with_clashing_columns(spark.createDataFrame(docs, DOCUMENTS_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in rows[:200]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output_after_executor_loss(spark, tmp_path):
    # "snarkish" is a synthetic toxic term used for this test.
    toxic_ids = set(range(0, 300, 7))
    rows = [
        (doc_id, random_text(20_000 + doc_id, 80) + " snarkish" * (doc_id in toxic_ids))
        for doc_id in range(300)
    ]
    rows += [
        (400, rows[1][1]),
        (401, apply_random_edits(rows[2][1], 0, 1)),
        (402, f"{random_text(1, 50)} {random_text(2, 20)}"),
    ]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        rows + EDGE_CASE_DOCUMENTS,
        toxic_ids,
        [(1, random_text(2, 20))],
    )

    docs = read_table(spark, data_dir, "documents")
    columns = docs.columns
    counts = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        result_df = stage(spark, docs, data_dir)
        lose_executor_data(spark)
        result_df.write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        counts.append(Counter(row.doc_id for row in docs.collect()))

    assert [set(before - after) for before, after in zip(counts, counts[1:4])] == [
        toxic_ids,
        {400, 401, -4, -9},
        {402},
    ]
    assert counts[3] != counts[4] <= counts[3] + counts[3]
    assert counts[5] == counts[4]


def test_pipeline_deletes_each_checkpoint_after_writing_the_next(
    spark, tmp_path, monkeypatch
):
    input_files = []

    def drop_first(spark, docs, sf_dir):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        assert not any(file.exists() for file in input_files[1:-1])
        return docs.filter(col("doc_id") >= len(input_files))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_first", drop_first)] * 4)
    result_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, list(enumerate("abcdef")), set(), [])
    )
    assert [file.exists() for file in input_files] == [True, False, False, False]
    assert sorted(row.doc_id for row in result_df.collect()) == [4, 5]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], set(), [])
    )
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
