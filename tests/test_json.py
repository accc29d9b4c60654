"""Tests for JSON parsing and serialization, using Python's parser as the reference."""

import json
import math
import random
from collections import defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import brute_force
from tests.helpers import assert_same_rows, read_table_rows, collect_tuples
from tests.odd_tables import EXTRAS, PAYLOADS
from topicloom.functions import json_text
from topicloom.operators import records
from topicloom.plans import store

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(), inner, max_size=3),
    max_leaves=6,
)


def test_parse_object_accepts_only_complete_valid_objects(spark):
    # Fuzz valid and invalid JSON by randomly deleting and inserting characters.
    rng = random.Random(1)
    texts = [
        '{"a":1},{"end":""}]} x',
        '{"a":1}{"b":2}',
        '{"a":"\\q}',
        "{1:2}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
    ]
    for original in filter(None, (PAYLOADS + EXTRAS) * 200):
        offset = rng.randrange(len(original) + 1)
        noise = "".join(rng.choices('{}[]",:\\|-+.eE019 \nnt', k=rng.randint(0, 2)))
        texts.append(original[:offset] + noise + original[offset + rng.randint(0, 2) :])
    df = spark.createDataFrame([(text,) for text in set(texts)], "text string")
    for text, is_valid in collect_tuples(
        df.select("text", json_text.parse_object("text").isNotNull())
    ):
        assert is_valid == (
            brute_force.parse_json_object(text, float) is not None
        ), text


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(json_values, min_size=20, max_size=30), st.booleans())
def test_round_trip_preserves_types_and_values(spark, values, ascii_only):
    texts = [(json.dumps({"v": value}, ensure_ascii=ascii_only),) for value in values]
    value_col = json_text.get_member(json_text.parse_object("text"), "v")
    df = spark.createDataFrame(texts, "text string")
    parsed_df = df.select(
        "text", json_text.value_type(value_col), json_text.tagged_to_json(value_col)
    )
    for text, json_type, serialized in collect_tuples(parsed_df):
        original = brute_force.parse_json_object(text)["v"]
        assert (json_type, json.loads(serialized, parse_float=Decimal)) == (
            brute_force.json_type(original),
            original,
        )


def test_integer_part_is_exact(spark):
    literals = [
        f"{sign}{digits}{exponent}"
        for sign in ("", "-")
        for digits in (
            "0",
            "0.0",
            "0.00123",
            "7",
            "12.99",
            str(2**63 - 1),
            "922337203685477580.89",
            str(10**50),
        )
        for exponent in ("", "e0", "E+1", "e-1", "e3", "e18", "e-45", "e400")
    ]
    df = spark.createDataFrame([(literal,) for literal in literals], "literal string")
    for literal, actual in collect_tuples(
        df.select("literal", json_text.integer_part(col("literal")))
    ):
        exact = int(Decimal(literal))
        assert actual == (exact if -(2**63) <= exact < 2**63 else None), literal


def test_extract_json_numbers(spark, data_dir):
    def get_numeric_stat(document, name):
        stats = (document or {}).get("stats")
        value = stats.get(name) if isinstance(stats, dict) else None
        return value if type(value) in (int, Decimal) else None

    expected = []
    for row in read_table_rows(data_dir, "store_docs"):
        document = brute_force.parse_json_object(row["extra"])
        size = get_numeric_stat(document, "bytes")
        ratio = get_numeric_stat(document, "ratio")
        n_bytes = (
            int(size) if size is not None and -(2**63) - 1 < size < 2**63 else None
        )
        ratio_double = None if ratio is None else float(ratio)
        expected.append(
            (
                row["index_name"],
                row["doc_id"],
                document is not None,
                n_bytes,
                ratio_double,
            )
        )
    assert_same_rows(store.extract_json_numbers(spark, data_dir), expected, tolerance=0)


def test_rows_to_json_round_trip(spark, data_dir):
    json_by_key = {
        (index, doc_id): text
        for index, doc_id, text in collect_tuples(store.rows_to_json(spark, data_dir))
    }
    for row in read_table_rows(data_dir, "store_docs"):
        if row["score"] is not None and not math.isfinite(row["score"]):
            row["score"] = None
        document = brute_force.parse_json_object(
            json_by_key.pop((row["index_name"], row["doc_id"])), float
        )
        assert document == {name: row[name] for name in store.JSON_FIELDS}
    assert not json_by_key


def test_nested_non_finite_numbers_serialize_as_null(spark):
    row = ([1.0, math.nan], {"k": math.inf}, (-math.inf, "x"), None)
    schema = "a array<double>, m map<string, float>, s struct<d: double, t: string>, n struct<d: double>"
    df = spark.createDataFrame([row], schema)
    document = json.loads(
        records.with_json_document(df, df.columns, "json").first().json
    )
    assert document == {
        "a": [1.0, None],
        "m": {"k": None},
        "s": {"d": None, "t": "x"},
        "n": None,
    }


def test_field_types(spark, data_dir):
    writes_by_field = defaultdict(list)
    for seq, row in sorted(
        {row["seq"]: row for row in read_table_rows(data_dir, "doc_upserts")}.items()
    ):
        for name, value in (
            brute_force.parse_json_object(row["payload"]) or {}
        ).items():
            if json_type := brute_force.json_type(value):
                writes_by_field[row["index_name"], name].append((json_type, seq))
    expected = [
        (
            *key,
            *writes[0],
            len(writes),
            sum(json_type != writes[0][0] for json_type, _ in writes),
        )
        for key, writes in writes_by_field.items()
    ]
    assert_same_rows(store.field_types(spark, data_dir), expected)


def test_stored_field_types(spark, data_dir):
    non_null_counts = defaultdict(int)
    for row in read_table_rows(data_dir, "store_docs"):
        index = row.pop("index_name")
        for name in (name for name, value in row.items() if value is not None):
            non_null_counts[index, name] += 1
    types = dict(spark.read.parquet(f"{data_dir}/store_docs.parquet").dtypes)
    assert_same_rows(
        store.stored_field_types(spark, data_dir),
        [(*key, types[key[1]], n) for key, n in non_null_counts.items()],
    )


def test_missing_index_has_no_fields(spark, odd_dir):
    assert store.index_exists(spark, odd_dir, "notes") and store.index_exists(
        spark, odd_dir, "new"
    )
    assert not store.index_exists(spark, odd_dir, "NOTES")
    assert store.field_types(spark, odd_dir, index="NOTES").isEmpty()
