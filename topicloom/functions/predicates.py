"""Translate search clauses into boolean column expressions.

A query is a mapping such as ``{"term": {"status": "published"}, "range": {"view_count": (100, 5000)}}``.
A document matches if it satisfies every clause. An array satisfies a clause if any element does; null
and missing fields never match. Field names are case-sensitive, and dot notation accesses struct fields.

In a store with merged writes, a name that is not in the schema refers to an added field. Its values may be of any
JSON type: clauses use values of the operand's type, statistics use numbers, and buckets use all scalars as strings. A
suffix, as in ``geo.place.city:string``, overrides this with a type from ``ADDED_TYPES``.
"""

from collections.abc import Mapping
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    exists,
    lit,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from topicloom.functions import added_fields, json_text

Query = Mapping[str, Mapping[str, Any]]

ADDED_TYPES = {
    "string": StringType(),
    "long": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}

# Represents every 64-bit integer exactly, and also supports fractional values.
EXACT_NUMBER = DecimalType(38, 18)

_OPERAND_TYPES = {
    bool: BooleanType(),
    int: EXACT_NUMBER,
    float: DoubleType(),
    datetime: TimestampNTZType(),
}


class Field(NamedTuple):
    """The column expression and data type of a resolved document field."""

    column: Column
    kind: DataType


def field_type(schema: StructType, field: str) -> DataType | None:
    """Return the type of a possibly nested field, or ``None`` if there is no such field."""
    data_type = schema
    for name in field.split("."):
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return None
        data_type = data_type[name].dataType
    return data_type


def find_field(
    schema: StructType, name: str, target_type: DataType | None = None
) -> Field | None:
    """Resolve a schema field, falling back to an added field as an array of ``target_type`` (strings by default)."""
    path, _, suffix = name.rpartition(":")
    if path and suffix in ADDED_TYPES:
        name, target_type = path, ADDED_TYPES[suffix]
    if (data_type := field_type(schema, name)) is not None:
        return Field(col(name), data_type)
    if added_fields.COLUMN not in schema.names:
        return None
    values = added_fields.values_at(col(added_fields.COLUMN), name.split("."))
    convert = (
        json_text.scalar_text
        if target_type is None
        else lambda value: json_text.cast_tagged(value, target_type)
    )
    return Field(
        array_compact(transform(values, convert)),
        ArrayType(target_type or StringType()),
    )


def field_values(schema: StructType, name: str) -> Column:
    """Return a field's values as an array, wrapping a non-array value in a single-element array."""
    column, data_type = find_field(schema, name) or (col(name), None)
    return column if isinstance(data_type, ArrayType) else array(column)


def equals(schema: StructType, name: str, value: Any) -> Column:
    """Build an exact-match predicate, with no trimming or case folding."""
    field = find_field(schema, name, _OPERAND_TYPES.get(type(value), StringType()))
    if field is None or value is None:
        return lit(False)
    if isinstance(field.kind, ArrayType):
        return array_contains(
            field.column, _typed_literal(value, field.kind.elementType)
        )
    return field.column == _typed_literal(value, field.kind)


def within(schema: StructType, name: str, bounds: tuple[Any, Any]) -> Column:
    """Build an inclusive range predicate. For arrays, the same element must satisfy both bounds."""
    field = find_field(schema, name, _OPERAND_TYPES.get(type(bounds[0]), StringType()))
    if field is None:
        return lit(False)
    column = field.column
    is_array = isinstance(field.kind, ArrayType)
    low, high = (
        _typed_literal(bound, field.kind.elementType if is_array else field.kind)
        for bound in bounds
    )
    return (
        exists(column, lambda element: element.between(low, high))
        if is_array
        else column.between(low, high)
    )


_CLAUSE_KINDS = {"term": equals, "range": within}


def build_predicate(schema: StructType, query: Query) -> Column:
    """Combine all clauses of a query with AND; an empty query matches everything."""
    condition = lit(True)
    for clause_kind, clauses in query.items():
        if clause_kind not in _CLAUSE_KINDS:
            raise ValueError(
                f"Unknown clause kind {clause_kind!r}; use 'term' or 'range'."
            )
        for field, operand in clauses.items():
            condition &= _CLAUSE_KINDS[clause_kind](schema, field, operand)
    return condition


def _typed_literal(value: Any, data_type: DataType) -> Column:
    """Build a literal that is compatible with the field's data type."""
    if isinstance(data_type, StringType):
        # With a numeric literal, Spark would implicitly cast the column instead and fail on non-numeric strings.
        return lit(value).cast(data_type)
    if isinstance(value, datetime) and isinstance(data_type, TimestampNTZType):
        # ``lit`` would interpret a naive datetime in the driver's local time zone.
        return lit(value.isoformat()).cast(data_type)
    return lit(value)
