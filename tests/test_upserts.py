"""Tests that compare partial upserts with a reference that applies the writes sequentially."""

import json
from collections import Counter

from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    read_output_table,
    read_table_rows,
    collect_tuples,
)
from topicloom.functions import added_fields, json_text
from topicloom.operators import scans, statistics, upserts
from topicloom.operators.writes import WriteFormat, validate_writes, rejected_writes
from topicloom.plans import search, store
from topicloom.plans.inputs import DOCUMENT_WRITE_FORMAT
from topicloom.sources.tables import read_table


def normalize_document(document: dict) -> dict:
    """Normalise a document for comparison: drop key and null fields, and make NaN scores compare equal."""
    return {
        name: (
            normalize_document(value)
            if name == "meta"
            else repr(float(value)) if name == "score" else value
        )
        for name, value in document.items()
        if value is not None and name not in DOCUMENT_WRITE_FORMAT.keys
    }


def collect_documents(merged_df) -> dict:
    documents = {}
    added_json = added_fields.leaves_to_json(
        added_fields.leaf_entries(col("added_fields"))
    )
    for row in (
        merged_df.drop("field_seqs").withColumn("added_fields", added_json).collect()
    ):
        fields = row.asDict(recursive=True)
        brute_force.deep_merge(fields, json.loads(fields.pop("added_fields") or "{}"))
        documents[row.index_name, row.doc_id] = normalize_document(fields)
    return documents


def flatten_leaves(value, path: str = "") -> list[tuple]:
    if not isinstance(value, dict) or not value:
        return [(path, value)]
    children = (
        (name.replace("~", "~0").replace("/", "~1"), child)
        for name, child in value.items()
    )
    return [
        leaf
        for segment, child in children
        for leaf in flatten_leaves(child, f"{path}/{segment}")
    ]


def patched_documents(data_dir) -> dict:
    stored_rows = read_table_rows(data_dir, "store_docs")
    patches = read_table_rows(data_dir, "doc_patches")
    return brute_force.apply_upserts(
        stored_rows, patches, accepts=lambda write: write is not None
    )


def expected_documents(data_dir) -> dict:
    merged = brute_force.apply_upserts(
        read_table_rows(data_dir, "store_docs"),
        read_table_rows(data_dir, "doc_upserts"),
    )
    return {key: normalize_document(document) for key, document in merged.items()}


def test_upsert_writes_all_fields_and_rejection_reasons(spark, data_dir, tmp_path):
    store.upsert_documents(spark, data_dir, output_dir=str(tmp_path))
    assert collect_documents(
        read_output_table(spark, tmp_path, "store_docs")
    ) == expected_documents(data_dir)
    writes = {
        row["seq"]: brute_force.parse_json_object(row["payload"], float)
        for row in read_table_rows(data_dir, "doc_upserts")
    }
    rejected = {
        seq: write
        for seq, write in writes.items()
        if not brute_force.is_accepted(write)
    }
    reasons = [
        (seq, "malformed" if write is None else "mistyped")
        for seq, write in rejected.items()
    ]
    assert_same_rows(
        read_output_table(spark, tmp_path, "refused").select("seq", "reason"), reasons
    )


def test_merge_handles_out_of_order_and_duplicate_writes(spark, odd_dir):
    merged_df = read_table(spark, odd_dir, "store_docs")
    writes_df = validate_writes(
        read_table(spark, odd_dir, "doc_upserts"), DOCUMENT_WRITE_FORMAT
    )
    for batch_filter in (
        col("seq") > 2500,
        col("seq") < 1000,
        col("seq").between(500, 3000),
    ):
        merged_df = upserts.merge_writes(
            merged_df, writes_df.filter(batch_filter), DOCUMENT_WRITE_FORMAT
        ).checkpoint()
    assert collect_documents(merged_df) == expected_documents(odd_dir)


def test_merge_supports_arbitrary_nested_schemas(spark):
    fields_ddl = "live boolean, place struct<name: string, at: struct<x: int, path: array<array<double>>>>"
    write_format = WriteFormat(["id"], "n", "body", StructType.fromDDL(fields_ddl))
    stored_df = spark.createDataFrame(
        [(key, False, ("old", (1, [[0.5]]))) for key in (1, 2, 3)],
        f"id int, {fields_ddl}",
    )
    writes = [
        (1, 1, '{"live":true,"place":{"at":{"x":2},"floor":3}}'),
        (1, 2, '{"place":{"at":{"x":4294967296}}}'),
        (2, 3, '{"place":{"floor":1},"note":{"a":[1.0]}}'),
        (2, 4, '{"place":null}'),
        (2, 5, '{"place":{"at":{"path":[[1,2],null]}}}'),
        (3, 6, '{"live":"true"}'),
    ]
    validated_df = validate_writes(
        spark.createDataFrame(writes, "id int, n bigint, body string"), write_format
    )
    merged_df = upserts.merge_writes(stored_df, validated_df, write_format)
    assert collect_tuples(merged_df.drop("field_seqs").orderBy("id")) == [
        (1, True, ("old", (2, [[0.5]])), {"/place/floor": (1, "3", 1)}),
        (2, False, (None, (None, [[1.0, 2.0], None])), {"/note/a": (3, "[1.0]", 3)}),
        (3, False, ("old", (1, [[0.5]])), None),
    ]


def test_published_documents_match_full_log_replay(spark, odd_dir):
    def fake_endpoint(body: bytes) -> dict:
        return {"items": [{"update": {"status": 200}} for _ in body.splitlines()[::2]]}

    server_docs = {
        (row["index_name"], row["doc_id"]): row
        for row in read_table_rows(odd_dir, "store_docs")
    }
    results = store.publish_to_search_server(
        spark, odd_dir, endpoint=fake_endpoint
    ).collect()
    assert {(result.status, result.error) for result in results} == {(200, None)}
    for result in results * 2:
        server_doc = server_docs.setdefault((result.index_name, result.doc_id), {})
        brute_force.deep_merge(server_doc, json.loads(result.reset or "{}"))
        brute_force.deep_merge(server_doc, json.loads(result.document))
    assert {
        key: normalize_document(document) for key, document in server_docs.items()
    } == expected_documents(odd_dir)


def test_enrichment_is_idempotent(spark, odd_dir, tmp_path):
    first_df = store.enrich_store_from_table(spark, odd_dir, output_dir=str(tmp_path))
    output_df = read_output_table(spark, tmp_path, "store_docs")
    assert output_df.columns == [
        *read_table(spark, odd_dir, "store_docs").columns,
        "source_name",
    ]
    second_df = store.enrich_store_from_table(spark, [str(tmp_path), odd_dir])
    assert_same_rows(
        second_df, collect_tuples(first_df.withColumn("status_changed", lit(False)))
    )


def test_refresh_counts_ignores_stale_writes(spark, odd_dir):
    def count_by_category(documents_df):
        return (
            documents_df.dropna(subset="category")
            .groupBy("index_name", "category")
            .count()
        )

    writes_df = validate_writes(
        read_table(spark, odd_dir, "doc_upserts"), DOCUMENT_WRITE_FORMAT
    )
    original_df = read_table(spark, odd_dir, "store_docs")
    updated_df = upserts.merge_writes(
        original_df, writes_df.filter("seq > 2000"), DOCUMENT_WRITE_FORMAT
    ).checkpoint()
    counts_df = count_by_category(updated_df).withColumnRenamed("count", "doc_count")
    late_df = writes_df.filter("seq <= 2000")
    refreshed_df = upserts.refresh_counts(
        counts_df, updated_df, late_df, DOCUMENT_WRITE_FORMAT, "index_name", "category"
    )
    expected_df = count_by_category(
        upserts.merge_writes(original_df, writes_df, DOCUMENT_WRITE_FORMAT)
    )
    assert_same_rows(
        refreshed_df.filter("count_after > 0").drop("count_before"),
        collect_tuples(expected_df),
    )


def test_added_field_values_are_counted_once_per_document(spark, data_dir):
    expected = Counter()
    for (index, _), document in expected_documents(data_dir).items():
        for path, value in flatten_leaves(document) if document else []:
            elements = value if isinstance(value, list) else [value]
            expected.update(
                {
                    (index, path, repr(element))
                    for element in elements
                    if element is not None
                }
            )
    schema_paths = {
        f"/{name}"
        for name in [
            *read_table_rows(data_dir, "store_docs")[0],
            "meta/region",
            "meta/editor",
        ]
    }

    rows = store.added_field_buckets(spark, data_dir).collect()
    actual = [
        (row.index_name, row.path, repr(json.loads(row.value)), row.doc_count)
        for row in rows
    ]
    assert_same_rows(
        actual,
        [
            (*key, count)
            for key, count in expected.items()
            if key[1] not in schema_paths
        ],
    )
    for field in {row[:2] for row in rows}:
        ranked = sorted(
            (row for row in rows if row[:2] == field),
            key=lambda row: (-row.doc_count, row.value),
        )
        assert [row.rank for row in ranked] == list(range(1, len(ranked) + 1))


def test_added_fields_can_be_projected_as_typed_columns(spark):
    write_format = WriteFormat(["id"], "n", "body", StructType.fromDDL("live boolean"))
    writes = [
        (1, 1, '{"a/b":9007199254740993,"seen":["x",null]}'),
        (2, 2, '{"a/b":"7","seen":[1]}'),
        (3, 3, "{}"),
    ]
    validated_df = validate_writes(
        spark.createDataFrame(writes, "id int, n bigint, body string"), write_format
    )
    merged_df = upserts.merge_writes(
        spark.createDataFrame([(4, True)], "id int, live boolean"),
        validated_df,
        write_format,
    )
    projected_df = scans.project_fields(
        merged_df, ["id", "a/b:long", "seen:string", "seen"]
    )
    assert_same_rows(
        projected_df,
        [
            (1, [2**53 + 1], ["x"], ["x"]),
            (2, [], [], ["1"]),
            (3, [], [], []),
            (4, [], [], []),
        ],
    )
    assert collect_tuples(statistics.min_max_long(merged_df, ["a/b"])) == [
        ("a/b", 2**53 + 1, 2**53 + 1)
    ]
    assert [
        scans.search(merged_df, {"term": {"a/b": value}}).count()
        for value in (2**53, 2**53 + 1, 7)
    ] == [0, 1, 0]


def test_precomputed_counts_are_refreshed_incrementally(spark, odd_dir):
    baseline_df = store.refresh_buckets_after_upserts(spark, odd_dir)
    offset_df = baseline_df.withColumns(
        {name: col(name) + 1000 for name in ("count_before", "count_after")}
    )
    counts_df = offset_df.select(
        "index_name", "category", col("count_before").alias("doc_count")
    )
    assert_same_rows(
        store.refresh_buckets_after_upserts(spark, odd_dir, counts=counts_df),
        collect_tuples(offset_df),
    )


def test_upsert_merges_nested_objects_and_overwrites_existing_columns(spark, data_dir):
    expected = patched_documents(data_dir)
    columns = read_table_rows(data_dir, "store_docs")[0].keys()
    for row in store.upsert_nested_documents(spark, data_dir).collect():
        document = expected.pop(row[:2])
        flattened = {**document, **(document.get("meta") or {})}
        assert list(row[2:-1]) == [flattened.get(name) for name in row.__fields__[2:-1]]
        expected_added = {
            name: value for name, value in document.items() if name not in columns
        }
        assert json.loads(row.added_json or "null") == (expected_added or None)
    assert not expected


def test_merge_handles_out_of_order_and_duplicate_nested_writes(spark, odd_dir):
    merged_df = read_table(spark, odd_dir, "store_docs")
    writes_df = validate_writes(
        read_table(spark, odd_dir, "doc_patches"), DOCUMENT_WRITE_FORMAT
    )
    for batch_filter in (col("seq") % 2 == 0, col("seq") % 4 != 0):
        merged_df = upserts.merge_writes(
            merged_df, writes_df.filter(batch_filter), DOCUMENT_WRITE_FORMAT
        ).checkpoint()
    assert collect_documents(merged_df) == {
        key: normalize_document(document)
        for key, document in patched_documents(odd_dir).items()
    }


def test_search_after_upsert_reflects_overwritten_and_added_fields(
    spark, data_dir, tmp_path
):
    def get_values(document: dict, name: str, *types: type) -> list:
        return [
            value
            for value in brute_force.values_at(document, name.split("."))
            if type(value) in types
        ]

    def top_n(counts: Counter, size: int) -> list[tuple]:
        return sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:size]

    documents = patched_documents(data_dir)
    articles = [
        doc
        for (index, _), doc in documents.items()
        if (index, doc.get("lang")) == ("articles", "en")
    ]
    hits = [
        doc
        for doc in articles
        if any(1 <= value <= 3 for value in get_values(doc, "audit.round", int, float))
    ]
    expected = []
    for author, count in top_n(
        Counter(name for doc in hits for name in get_values(doc, "author", str)), 100
    ):
        author_docs = [doc for doc in hits if doc.get("author") == author]
        reads = [
            float(value)
            for doc in author_docs
            for value in get_values(doc, "metrics.reads", int, float)
        ]
        read_stats = (
            (min(reads), max(reads), sum(reads) / len(reads)) if reads else (None,) * 3
        )
        cities = top_n(
            Counter(
                city
                for doc in author_docs
                for city in set(get_values(doc, "geo.place.city", str))
            ),
            10,
        )
        expected += [
            (author, count, *city, *read_stats) for city in cities or [(None, None)]
        ]
    assert expected
    assert_same_rows(
        store.search_after_upserts(spark, data_dir, output_dir=str(tmp_path)), expected
    )

    round_two_df = search.bool_filter(
        spark, str(tmp_path), query={"term": {"audit.round": 2}}, fields=["meta.region"]
    )
    matching = {
        key: doc
        for key, doc in documents.items()
        if 2 in get_values(doc, "audit.round", int, float)
    }
    assert_same_rows(
        round_two_df,
        [
            (*key, (doc.get("meta") or {}).get("region"))
            for key, doc in matching.items()
        ],
    )


def test_type_mismatch_nulls_unvalidated_column_and_keeps_value_in_added_fields(spark):
    write_format = WriteFormat(["id"], "n", "body", StructType.fromDDL("live boolean"))
    writes = [
        (1, 1, '{"name":5}'),
        (2, 2, '{"name":{"first":"A"}}'),
        (2, 3, '{"name":"new"}'),
    ]
    validated_df = validate_writes(
        spark.createDataFrame(writes, "id int, n bigint, body string"), write_format
    )
    stored_df = spark.createDataFrame(
        [(1, True, "old"), (2, True, "old")], "id int, live boolean, name string"
    )
    merged_df = upserts.merge_writes(stored_df, validated_df, write_format).select(
        "name", "added_fields"
    )
    assert_same_rows(merged_df, [(None, {"/name": (1, "5", 1)}), ("new", {})])


def test_json_exceeding_parser_limits_is_rejected_as_oversized(spark):
    def make_payloads(excess: int) -> list[str]:
        depth = json_text.MAX_DEPTH + excess - 1
        return [
            json.dumps({"n" * (json_text.MAX_NAME_LENGTH + excess): 1}),
            f'{{"a":{"[" * depth}{"]" * depth}}}',
        ]

    truncated = '{"a":"' + "[" * 60_000
    writes_df = spark.createDataFrame(
        enumerate([*make_payloads(0), *make_payloads(1), truncated]),
        "n bigint, body string",
    )
    rejected_df = rejected_writes(
        validate_writes(writes_df, WriteFormat([], "n", "body", StructType()))
    )
    assert_same_rows(
        rejected_df.select("n", "reason"),
        [(2, "oversized"), (3, "oversized"), (4, "malformed")],
    )
