"""Export a model's top terms to downstream systems: one record per topic and term, with the term as a field name."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_append,
    array_remove,
    btrim,
    coalesce,
    col,
    count,
    create_map,
    format_string,
    get,
    lit,
    map_entries,
    map_keys,
    split,
    when,
)

from topicloom.functions.json_text import json_value, pointer_name, pointer_step
from topicloom.sources.versions import VersionedTable

_TOPIC_FIELD = "Topic"


def _record_id() -> Column:
    return col("topic") * count("*").over(Window.partitionBy("topic")) + col("rank") - 1


def export_top_terms(top_terms: DataFrame, path: str) -> None:
    """Replace the export under ``path`` with one JSON line per topic and top term.

    Each line has the form ``{"id": 0, "record": {"Topic": 1, "<term>": 0.01}}``. IDs are zero-based and ordered
    by topic and rank. Topic numbers are one-based, as downstream consumers expect.
    """
    values = (_record_id(), col("topic") + 1, json_value(col("term")), "weight")
    line = format_string('{"id":%s,"record":{"Topic":%s,%s:%s}}', *values)
    with VersionedTable(top_terms.sparkSession, path).new_version() as folder:
        top_terms.select(line).write.text(folder.path)


def read_exported_terms(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export as ``(record_id, topic_no, term, weight)``."""
    records = spark.read.schema("id bigint, record map<string, double>").json(
        VersionedTable(spark, path).current_path()
    )
    entries = map_entries("record")
    return records.select(
        col("id").alias("record_id"),
        entries[0]["value"].cast("int").alias("topic_no"),
        entries[1]["key"].alias("term"),
        entries[1]["value"].alias("weight"),
    )


def build_topic_records(top_terms: DataFrame) -> DataFrame:
    """Build the ``export_top_terms`` records as ``doc_id`` and ``fields``, a map from JSON pointers to JSON values.

    If the term is literally ``Topic``, the field names collide and that field holds ``[topic number, weight]``.
    """
    topic_no = col("topic") + 1
    weight = col("weight")
    topic_pointer = lit(f"/{_TOPIC_FIELD}")
    separate = create_map(
        topic_pointer,
        topic_no.cast("string"),
        pointer_step(col("term")),
        weight.cast("string"),
    )
    combined = create_map(topic_pointer, format_string("[%s,%s]", topic_no, weight))
    fields = when(col("term") == _TOPIC_FIELD, combined).otherwise(separate)
    return top_terms.select(_record_id().alias("doc_id"), fields.alias("fields"))


def parse_record_fields(fields: Column) -> list[Column]:
    """Parse the ``fields`` map from ``build_topic_records`` into ``topic_no``, ``term`` and ``weight``."""
    topic_values = split(btrim(fields[f"/{_TOPIC_FIELD}"], lit("[]")), ",")
    term_key = get(
        array_append(
            array_remove(map_keys(fields), f"/{_TOPIC_FIELD}"), f"/{_TOPIC_FIELD}"
        ),
        0,
    )
    weight = coalesce(get(topic_values, 1), fields[term_key]).cast("double")
    return [
        topic_values[0].cast("int").alias("topic_no"),
        pointer_name(term_key).alias("term"),
        weight.alias("weight"),
    ]
