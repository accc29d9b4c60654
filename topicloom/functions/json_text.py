"""Strict, lossless JSON parsing and serialisation helpers.

``from_json`` alone cannot distinguish ``5`` from ``"5"`` in a value of unknown type, converts numbers via
doubles, and ignores trailing content after the first value. So before parsing, strings and numbers are *tagged*:
the number ``1e3`` becomes the string ``"1e3|"``, and the string ``"abc"`` becomes ``"|abc"``. A tagged
value's first character identifies its JSON type, and a number keeps its original digits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    exists,
    forall,
    from_json,
    get,
    length,
    lit,
    ltrim,
    map_contains_key,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    split,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# RFC 8259 token patterns: string content (without the quotes) and numbers.
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_LONG_DIGITS = 19
_TIME_TYPES = (DateType, TimestampNTZType, TimestampType)

# The limits of Spark's JSON parser, minus the overhead of tagging and wrapping.
MAX_STRING_LENGTH = 20_000_000 - 1
MAX_NAME_LENGTH = 50_000 - 1
MAX_DEPTH = 1_000 - 2


def parse_object(text: Column | str) -> Column:
    """Parse a JSON object into a map of tagged keys and values; null unless the input is exactly one object.

    The input is wrapped in an array, followed by a sentinel object. The sentinel has an untagged key, which
    the input cannot forge, so finding it as the second element proves that there is no trailing content.
    """
    # An unterminated string consumes the remaining input. A number used as a key is not tagged, so it stays invalid.
    tagged = regexp_replace(
        text,
        rf'(?s)"({_STRING_CONTENT_PATTERN})"?|({_NUMBER_PATTERN})(?!\s*+:)',
        '"$2|$1"',
    )
    wrapped = concat(lit('{"items":['), tagged, lit(',{"end":""}]}'))
    parsed = from_json(
        wrapped,
        "items array<map<string, string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(result: Column) -> Column:
        items = result["items"]
        return when(
            result["corrupt"].isNull() & map_contains_key(get(items, 1), "end"),
            get(items, 0),
        )

    return transform(array(parsed), unwrap_if_valid)[0]


def exceeds_limits(text: Column) -> Column:
    """Check whether text, valid JSON or not, exceeds the parser's string length, key length or nesting limit."""

    def is_too_long(token: Column) -> Column:
        return length(token) > when(token.endswith(":"), MAX_NAME_LENGTH + 3).otherwise(
            MAX_STRING_LENGTH + 2
        )

    def update_depth(depth: Column, bracket: Column) -> Column:
        return when((depth > MAX_DEPTH) | bracket.isin("[", "{"), depth + 1).otherwise(
            depth - 1
        )

    strings = regexp_extract_all(
        text, lit(rf'(?s)"{_STRING_CONTENT_PATTERN}"?(?:\s*+:)?'), 0
    )
    brackets = split(
        regexp_replace(text, rf'(?s)"{_STRING_CONTENT_PATTERN}"?|[^"\[\]{{}}]++', ""),
        "",
    )
    return exists(strings, is_too_long) | (
        aggregate(brackets, lit(0), update_depth) > MAX_DEPTH
    )


def parse_tagged_value(text: Column) -> Column:
    """Parse a single JSON value into its tagged form; the inverse of ``tagged_to_json``."""
    return get_member(parse_object(concat(lit('{"value":'), text, lit("}"))), "value")


def parse_nested_object(tagged: Column) -> Column:
    """Parse a tagged value into a map of its members; null if it is not an object."""
    return when(tagged.startswith("{"), from_json(tagged, "map<string, string>"))


def get_member(members: Column, name: str) -> Column:
    """Return the tagged value for a case-sensitive key; null if it is missing or null."""
    return members[f"|{name}"]


def has_member(members: Column, name: str) -> Column:
    """Check whether the key is present, even if its value is null."""
    return map_contains_key(members, f"|{name}")


def string_value(tagged: Column) -> Column:
    """Return the content of a tagged string or key; null for other types."""
    return when(tagged.startswith("|"), substr(tagged, lit(2)))


def number_literal(tagged: Column) -> Column:
    """Return the original literal of a tagged number; null for other types."""
    return when(tagged.rlike(r"\A[-\d]"), substring_index(tagged, "|", 1))


def scalar_text(tagged: Column) -> Column:
    """Return the content of a tagged string, or the original literal of a number or boolean; null for other types."""
    return coalesce(
        string_value(tagged),
        number_literal(tagged),
        when(tagged.isin("true", "false"), tagged),
    )


def integer_part(literal: Column) -> Column:
    """Truncate a number literal toward zero, shifting the decimal point to avoid rounding; null on 64-bit overflow."""
    mantissa = regexp_extract(literal, r"[\d.]+", 0)
    digits = ltrim(replace(mantissa, lit(".")), lit("0"))
    exponent = coalesce(
        regexp_extract(literal, r"[eE](.+)", 1).try_cast("double"), lit(0.0)
    )
    width = length(digits) - length(regexp_extract(literal, r"\.(\d+)", 1)) + exponent
    sign = when(literal.startswith("-"), "-").otherwise("")
    return (
        when(literal.rlike(r"\A-?\d+\z"), literal.try_cast("long"))
        .when((digits == "") | (width <= 0), 0)
        .when(
            width <= _LONG_DIGITS,
            concat(sign, rpad(digits, width.cast("int"), "0")).try_cast("long"),
        )
    )


def tagged_to_json(tagged: Column) -> Column:
    """Convert a tagged value back to JSON text."""
    nested = regexp_replace(
        tagged, rf'(")\|({_STRING_CONTENT_PATTERN}")|"([^"|]++)\|"', "$1$2$3"
    )
    quoted = when(tagged.startswith("|"), json_value(string_value(tagged)))
    return coalesce(quoted, number_literal(tagged), nested, lit("null"))


def value_type(tagged: Column) -> Column:
    """Infer a value's search index field type: text, boolean, object, long or float.

    An array takes the type of its first typed element. Nulls and empty arrays have no type and return null.
    """
    first_element = when(
        tagged.startswith("["),
        regexp_extract(tagged, r'\A(?:[\[\],\s]|null)*+"?([^"]*+)', 1),
    )
    sample = coalesce(first_element, tagged)
    return (
        when(sample.startswith("|"), "text")
        .when(sample.startswith("{"), "object")
        .when(sample.rlike(r"\A-?\d++\|"), "long")
        .when(sample.rlike(r"\A[-\d]"), "float")
        .when(sample != "", "boolean")
    )


def is_supported_type(data_type: DataType) -> bool:
    """Check whether JSON values can be read into a column of this type."""
    if isinstance(data_type, StructType):
        return all(is_supported_type(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_supported_type(data_type.elementType) and not isinstance(
            data_type.elementType, StructType
        )
    return isinstance(data_type, (StringType, NumericType, BooleanType, *_TIME_TYPES))


def conforms_to_type(tagged: Column, data_type: DataType) -> Column:
    """Check whether a tagged value is null or matches the given Spark type without coercion. Never returns null."""
    if isinstance(data_type, StructType):
        conforms = tagged.startswith("{")
        for field in data_type:
            conforms &= conforms_to_type(
                get_member(parse_nested_object(tagged), field.name), field.dataType
            )
    elif isinstance(data_type, ArrayType):
        conforms = tagged.startswith("[") & forall(
            _array_elements(tagged),
            lambda element: conforms_to_type(element, data_type.elementType),
        )
    else:
        conforms = cast_tagged(tagged, data_type).isNotNull()
    return tagged.isNull() | conforms


def cast_tagged(tagged: Column, data_type: DataType) -> Column:
    """Cast a tagged scalar or array to the given Spark type; scalars of another type become null."""
    if isinstance(data_type, StringType):
        return string_value(tagged)
    if isinstance(data_type, NumericType):
        return number_literal(tagged).try_cast(data_type)
    if isinstance(data_type, _TIME_TYPES):
        return string_value(tagged).try_cast(data_type)
    if isinstance(data_type, BooleanType):
        return when(tagged.isin("true", "false"), tagged == "true")
    if isinstance(data_type, ArrayType):
        return transform(
            _array_elements(tagged),
            lambda element: cast_tagged(element, data_type.elementType),
        )
    raise TypeError(f"JSON values cannot be read as {data_type.simpleString()}.")


def as_list(tagged: Column) -> Column:
    """Return the tagged elements of an array, or wrap any other value in a single-element array."""
    return when(tagged.startswith("["), _array_elements(tagged)).otherwise(
        array(tagged)
    )


def _array_elements(tagged: Column) -> Column:
    return from_json(tagged, "array<string>")


def pointer_step(name: Column) -> Column:
    """Escape a member name as a JSON pointer segment (RFC 6901), including the leading slash."""
    return concat(
        lit("/"), replace(replace(name, lit("~"), lit("~0")), lit("/"), lit("~1"))
    )


def pointer_name(pointer: Column) -> Column:
    """Return the unescaped last segment of a JSON pointer."""
    last_segment = substring_index(pointer, "/", -1)
    return replace(replace(last_segment, lit("~1"), lit("/")), lit("~0"), lit("~"))


def to_json_text(value: Column | str) -> Column:
    """Serialise a struct, map or array to JSON, keeping null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def json_value(value: Column) -> Column:
    """Serialise any value to JSON, including scalars and null."""
    array_json = to_json_text(array(value))
    return regexp_extract(array_json, r"(?s)\A\[(.*)\]\z", 1)
