"""JSON serialization, value extraction and schema discovery for documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    inline,
    lit,
    min_by,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from topicloom.functions import json_text
from topicloom.functions.numbers import is_finite


def with_json_document(
    df: DataFrame, fields: Sequence[str], output_col: str
) -> DataFrame:
    """Add a column with ``fields`` serialized as a JSON object. Nulls and non-finite numbers are written as null."""
    values = [
        _nullify_non_finite(col(field), df.schema[field].dataType).alias(field)
        for field in fields
    ]
    return df.withColumn(output_col, json_text.to_json_text(struct(*values)))


def _nullify_non_finite(value: Column, data_type: DataType) -> Column:
    if not _contains_floats(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _nullify_non_finite(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, element: _nullify_non_finite(element, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        nested_cols = [
            _nullify_non_finite(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*nested_cols))
    return when(is_finite(value), value)


def _contains_floats(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_floats(field.dataType) for field in data_type)
    if isinstance(data_type, (ArrayType, MapType)):
        return _contains_floats(
            data_type.elementType
            if isinstance(data_type, ArrayType)
            else data_type.valueType
        )
    return isinstance(data_type, (DoubleType, FloatType))


def with_json_numbers(
    df: DataFrame,
    json_col: str,
    long_paths: Mapping[str, Sequence[str]],
    double_paths: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Extract numeric columns from a JSON string column by key path, and add an ``is_object`` flag.

    Longs are truncated toward zero without precision loss. A value is null if the text is not a valid JSON
    object, the member is missing or non-numeric, or a long overflows 64 bits.
    """
    parsed_df = df.withColumn("_members", json_text.parse_object(json_col))

    def extract_value(path: Sequence[str]) -> Column:
        members = col("_members")
        for key in path[:-1]:
            members = json_text.parse_nested_object(json_text.get_member(members, key))
        return json_text.get_member(members, path[-1])

    values_df = parsed_df.withColumns(
        {
            name: extract_value(path)
            for name, path in {**long_paths, **double_paths}.items()
        }
    )
    literals_df = values_df.withColumns(
        {
            name: json_text.number_literal(col(name))
            for name in [*long_paths, *double_paths]
        }
    )
    output_cols = {
        "is_object": col("_members").isNotNull(),
        **{name: json_text.integer_part(col(name)) for name in long_paths},
        **{name: col(name).cast("double") for name in double_paths},
    }
    return literals_df.withColumns(output_cols).drop("_members")


def discover_fields(
    writes_df: DataFrame, collection_col: str, seq_col: str, payload_col: str
) -> DataFrame:
    """Infer each collection's top-level fields from a log of JSON writes, counting duplicate writes once.

    As with dynamic mapping in a search index, the first write with a typed value determines ``field_type``.
    ``n_writes`` counts the writes with a typed value and ``n_conflicts`` counts those with a different type.
    """
    deduplicated_df = writes_df.select(collection_col, seq_col, payload_col).distinct()
    members_df = deduplicated_df.select(
        collection_col, seq_col, explode_outer(json_text.parse_object(payload_col))
    )
    fields_df = members_df.select(
        collection_col,
        seq_col,
        json_text.string_value(col("key")).alias("field"),
        json_text.value_type(col("value")).alias("type"),
    )
    type_counts_df = fields_df.groupBy(collection_col, "field", "type").agg(
        F.min(seq_col).alias("seq"), count("type").alias("n")
    )
    return (
        type_counts_df.filter(col("n") > 0)
        .groupBy(collection_col, "field")
        .agg(
            min_by("type", "seq").alias("field_type"),
            F.min("seq").alias("first_seq"),
            F.sum("n").alias("n_writes"),
            (F.sum("n") - min_by("n", "seq")).alias("n_conflicts"),
        )
    )


def list_stored_fields(df: DataFrame, collection_col: str) -> DataFrame:
    """List each collection's populated columns with their ``field_type`` and non-null count ``n_docs``."""
    field_stats = [
        struct(
            lit(field.name), lit(field.dataType.simpleString()), count(df[field.name])
        )
        for field in df.schema
        if field.name != collection_col
    ]
    stats_df = df.groupBy(collection_col).agg(array(*field_stats).alias("fields"))
    return stats_df.select(
        collection_col, inline("fields").alias("field", "field_type", "n_docs")
    ).filter("n_docs > 0")


def collection_exists(df: DataFrame, collection_col: str, collection_name: str) -> bool:
    """Return whether any row belongs to the given collection."""
    return not df.filter(col(collection_col) == collection_name).isEmpty()
