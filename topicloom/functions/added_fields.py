"""Expressions for document fields outside the table schema, stored so that objects can be deep-merged.

Added fields are a map from JSON pointers, such as ``/geo/place/city``, to entries. An entry holds the ``seq`` and JSON
``value`` of the latest write of a leaf (a non-object or an empty object) at that path. ``replaced`` is the ``seq`` of
the latest non-object write, and acts as a tombstone for all older descendant entries, regardless of arrival order.
An entry that still has descendants has become an object again, so only its ``replaced`` is meaningful.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_repeat,
    array_union,
    arrays_overlap,
    call_function,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    greatest,
    length,
    lit,
    map_entries,
    map_filter,
    map_keys,
    map_zip_with,
    max_by,
    regexp_count,
    repeat,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from topicloom.functions import json_text

COLUMN = "added_fields"
TYPE = "map<string, struct<seq: bigint, value: string, replaced: bigint>>"

EMPTY_OBJECT = "{}"

_LEAVES_TYPE = "array<struct<path: string, value: string>>"


def make_leaf(path: Column, value: Column) -> Column:
    """Build a struct of a JSON pointer and its value."""
    return struct(path.alias("path"), value.alias("value"))


def member_entries(path: Column, members: Column) -> Column:
    """Return the ``path`` and tagged ``value`` of each member of the object at a JSON pointer."""

    def to_entry(member: Column) -> Column:
        return make_leaf(
            concat(path, json_text.pointer_step(json_text.string_value(member["key"]))),
            member["value"],
        )

    return transform(map_entries(members), to_entry)


def flatten_members(members: Column) -> Column:
    """Recursively flatten the non-empty objects in a ``member_entries`` array into their leaves."""

    def is_branch(member: Column) -> Column:
        return member["value"].startswith("{") & (member["value"] != EMPTY_OBJECT)

    def get_children(member: Column) -> Column:
        return member_entries(
            member["path"], json_text.parse_nested_object(member["value"])
        )

    return _flatten_nested(
        members.cast(_LEAVES_TYPE),
        is_branch,
        get_children,
        lambda entries: entries["value"],
    )


def aggregate_entry(value: Column, seq: Column) -> Column:
    """Aggregate the tagged values written to one path into a single entry."""
    replaced_seq = F.max(when(~value.eqNullSafe(EMPTY_OBJECT), seq))
    return _make_entry(
        F.max(seq), json_text.tagged_to_json(max_by(value, seq)), replaced_seq
    )


def merge_entries(old: Column, new: Column) -> Column:
    """Merge two maps of entries, keeping the latest write per path. Either map may be null."""

    def merge_entry(_path: Column, left: Column, right: Column) -> Column:
        # Structs compare field by field, so entries are ordered by sequence number first.
        latest = greatest(left, right)
        return _make_entry(
            latest["seq"],
            latest["value"],
            greatest(left["replaced"], right["replaced"]),
        )

    return coalesce(map_zip_with(old, new, merge_entry), old, new)


def drop_superseded(fields: Column) -> Column:
    """Drop entries with an ancestor that was later overwritten by a non-object value."""

    def filter_entries(entries: Column) -> Column:
        def is_superseded(path: Column, entry: Column) -> Column:
            return exists(
                _ancestor_paths(path),
                lambda ancestor: entries[ancestor]["replaced"] > entry["seq"],
            )

        return map_filter(
            entries, lambda path, entry: ~is_superseded(path, entry).eqNullSafe(True)
        )

    return _evaluate_once(fields, filter_entries)


def leaf_entries(fields: Column) -> Column:
    """Return the ``path`` and JSON ``value`` of each entry that has no descendants."""

    def exclude_paths(object_paths: Column) -> Column:
        return map_entries(
            map_filter(fields, lambda path, _: ~array_contains(object_paths, path))
        )

    return transform(
        _evaluate_once(_object_paths(fields), exclude_paths),
        lambda entry: make_leaf(entry["key"], entry["value"]["value"]),
    )


def recreated_object_paths(fields: Column) -> Column:
    """Return the paths of objects that were overwritten by a non-object value and then recreated."""
    empty_paths = map_keys(
        map_filter(fields, lambda _, entry: entry["value"] == EMPTY_OBJECT)
    )
    return F.filter(
        array_union(_object_paths(fields), empty_paths),
        lambda path: fields[path]["replaced"].isNotNull(),
    )


def outermost_paths(paths: Column) -> Column:
    """Return the paths that have no ancestor in ``paths``."""
    return _evaluate_once(
        paths,
        lambda all_paths: F.filter(
            all_paths, lambda path: ~arrays_overlap(_ancestor_paths(path), all_paths)
        ),
    )


def leaves_to_json(leaves: Column) -> Column:
    """Serialise leaves as a nested JSON object, or null if there are none. No leaf may be an ancestor of another."""

    def split_path(leaf: Column) -> Column:
        names = transform(
            split(substr(leaf["path"], lit(2)), "/"), json_text.pointer_name
        )
        return struct(
            transform(names, json_text.json_value).alias("names"),
            leaf["value"].alias("value"),
        )

    def append_leaf(acc: Column, leaf: Column) -> Column:
        prev_names, names = acc["names"], leaf["names"]
        n_shared = (
            array_position(
                zip_with(prev_names, names, lambda a, b: a.eqNullSafe(b)), False
            ).cast("int")
            - 1
        )
        closing = when(
            size(prev_names) > 0,
            concat(repeat(lit("}"), size(prev_names) - 1 - n_shared), lit(",")),
        )
        opening = array_join(F.slice(names, n_shared + 1, size(names)), ":{")
        text = concat_ws("", acc["value"], closing, opening, lit(":"), leaf["value"])
        return struct(names.alias("names"), text.alias("value"))

    def close_braces(acc: Column) -> Column:
        depth = size(acc["names"])
        return when(depth > 0, concat(acc["value"], repeat(lit("}"), depth)))

    initial = struct(array(), lit("{")).cast(
        "struct<names: array<string>, value: string>"
    )
    return aggregate(
        sort_array(transform(leaves, split_path)), initial, append_leaf, close_braces
    )


def values_at(fields: Column, names: Sequence[str]) -> Column:
    """Return the tagged values at the path given by ``names``, flattening arrays at every level."""
    values = array().cast("array<string>")
    pointer = lit("")
    for name in names:
        pointer = concat(pointer, json_text.pointer_step(lit(name)))
        leaf_value = when(
            ~_has_descendants(fields, pointer),
            json_text.parse_tagged_value(fields[pointer]["value"]),
        )
        matches = array_append(_get_members(values, name), leaf_value)
        values = _flatten_nested(
            matches,
            lambda value: value.startswith("["),
            json_text.as_list,
            lambda texts: texts,
        )
    return array_compact(values)


def _get_members(values: Column, name: str) -> Column:
    return transform(
        values,
        lambda value: json_text.get_member(json_text.parse_nested_object(value), name),
    )


def _has_descendants(fields: Column, pointer: Column) -> Column:
    return exists(
        map_keys(fields), lambda path: path.startswith(concat(pointer, lit("/")))
    )


def _make_entry(seq: Column, value: Column, replaced_seq: Column) -> Column:
    return struct(
        seq.alias("seq"), value.alias("value"), replaced_seq.alias("replaced")
    )


def _ancestor_paths(path: Column) -> Column:
    tail_segments = F.slice(split(path, "/"), 3, length(path))
    return transform(
        tail_segments,
        lambda _, depth: call_function("substring_index", path, lit("/"), depth + 2),
    )


def _object_paths(fields: Column) -> Column:
    return array_distinct(flatten(transform(map_keys(fields), _ancestor_paths)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, which may reference it repeatedly or inside a loop."""
    return transform(array(value), lambda computed: func(computed))[0]


def _flatten_nested(
    items: Column, is_nested: Callable, get_children: Callable, get_texts: Callable
) -> Column:
    """Repeatedly replace nested items with their children. The opening bracket count bounds the iterations."""

    def flatten_level(acc: Column, _iteration: Column) -> Column:
        expanded = transform(
            acc,
            lambda item: when(is_nested(item), get_children(item)).otherwise(
                array(item)
            ),
        )
        return when(exists(acc, is_nested), flatten(expanded)).otherwise(acc)

    def flatten_all_levels(initial: Column) -> Column:
        n_brackets = regexp_count(array_join(get_texts(initial), ""), lit(r"[\[{]"))
        return aggregate(array_repeat(lit(0), n_brackets), initial, flatten_level)

    return _evaluate_once(items, flatten_all_levels)
