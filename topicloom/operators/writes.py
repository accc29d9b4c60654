"""Validation and per-document compaction of a log of partial JSON writes.

A write updates only the fields it contains. Objects are merged recursively; any other value, including an array
or an explicit null, overwrites the old one. *Typed* fields map to store columns; all others are *added* fields,
stored as described in ``added_fields``. A type mismatch on a typed field rejects the entire write unless the
field is *lenient*, in which case its column is set to null and the value is stored as an added field.
Fields at any depth are identified by JSON pointers, such as ``/meta/region``.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline_outer,
    lit,
    map_filter,
    map_from_entries,
    map_zip_with,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from topicloom.functions import added_fields, json_text
from topicloom.functions.patches import latest, patch
from topicloom.sources.workspace import materialize

# Rejection reasons.
MALFORMED = "malformed"
MISTYPED = "mistyped"
OVERSIZED = "oversized"

# Path suffix identifying the patch for writes that set an entire struct to null.
_CLEARED = "/"


@dataclass(frozen=True)
class WriteFormat:
    """Column names of a write log and the schema of the store's typed fields."""

    keys: Sequence[str]
    seq: str
    payload: str
    typed_fields: StructType
    lenient: Sequence[str] = ()

    def with_columns(self, columns: StructType) -> "WriteFormat":
        """Return a copy that includes each additional JSON-compatible column as a lenient typed field."""
        existing_names = {*self.keys, *self.typed_fields.names}
        new_fields = [
            field
            for field in columns
            if field.name not in existing_names
            and json_text.is_supported_type(field.dataType)
        ]
        lenient_names = [*self.lenient, *(field.name for field in new_fields)]
        return replace(
            self,
            typed_fields=StructType([*self.typed_fields, *new_fields]),
            lenient=lenient_names,
        )


def validate_writes(log_df: DataFrame, form: WriteFormat) -> DataFrame:
    """Parse and validate the log once, during the scan, and materialize the result for downstream use.

    ``reason`` is null for an accepted write, ``MALFORMED`` if the payload is not a JSON object, ``OVERSIZED`` if it
    exceeds the parser's limits, and ``MISTYPED`` if a non-lenient typed field has the wrong type. Duplicates are
    retained because writes are idempotent.
    """
    members = col("members")
    strict_fields = (
        field for field in form.typed_fields if field.name not in form.lenient
    )
    type_checks = (
        json_text.conforms_to_type(
            json_text.get_member(members, field.name), field.dataType
        )
        for field in strict_fields
    )
    parse_error = when(
        json_text.exceeds_limits(col(form.payload)), OVERSIZED
    ).otherwise(MALFORMED)
    reason = when(members.isNull(), parse_error).when(
        ~reduce(and_, type_checks, lit(True)), MISTYPED
    )
    parsed_df = log_df.select(
        form.seq,
        *form.keys,
        form.payload,
        json_text.parse_object(form.payload).alias("members"),
    )
    rejected_payload = when(col("reason").isNotNull(), col(form.payload))
    return materialize(
        parsed_df.withColumn("reason", reason).withColumn(
            form.payload, rejected_payload
        )
    )


def accepted_writes(validated_df: DataFrame) -> DataFrame:
    """Return the writes that passed validation, with their parsed ``members``."""
    return validated_df.filter(col("reason").isNull())


def rejected_writes(validated_df: DataFrame) -> DataFrame:
    """Return the deduplicated rejected writes, with their payload and rejection reason."""
    return validated_df.filter(col("reason").isNotNull()).drop("members").distinct()


def get_write_outcomes(
    store_df: DataFrame, validated_df: DataFrame, form: WriteFormat
) -> DataFrame:
    """Return ``n_sent`` and ``outcome`` (``created``, ``updated`` or the rejection reason) for each distinct write."""
    deduplicated_df = validated_df.groupBy(form.seq, *form.keys, "reason").agg(
        count("*").alias("n_sent")
    )
    first_writes_df = (
        accepted_writes(validated_df)
        .groupBy(*form.keys)
        .agg(F.min(form.seq).alias(form.seq))
    )
    inserts_df = first_writes_df.join(store_df, list(form.keys), "left_anti").select(
        form.seq, lit("created").alias("outcome")
    )
    outcome = coalesce("reason", "outcome", lit("updated")).alias("outcome")
    return deduplicated_df.join(inserts_df, form.seq, "left").select(
        form.seq, *form.keys, outcome, "n_sent"
    )


class _Object(NamedTuple):
    """The root payload or a nested typed struct, with its path, schema and the changes a write makes to it."""

    path: str
    kind: StructType
    members: Column
    is_cleared: Column
    lenient: Sequence[str] = ()

    def with_inner_objects(self) -> Iterator["_Object"]:
        """Yield this object and, recursively, all nested typed structs."""
        yield self
        for field in self.kind:
            if isinstance(field.dataType, StructType):
                value = self._fitting_value(field)
                is_cleared = self.is_cleared | (
                    json_text.has_member(self.members, field.name) & value.isNull()
                )
                members = json_text.parse_nested_object(value)
                child = _Object(
                    f"{self.path}/{field.name}", field.dataType, members, is_cleared
                )
                yield from child.with_inner_objects()

    def typed_patches(self, seq_col: str) -> Iterator[tuple[str, Column]]:
        """Yield ``(path, patch)`` for each typed field. A struct's patch records only whether it is non-null."""
        if self.path:
            yield self.path + _CLEARED, patch(self.is_cleared, seq_col, lit(True))
        for field in self.kind:
            value = self._fitting_value(field)
            is_struct = isinstance(field.dataType, StructType)
            patch_value = (
                value.isNotNull()
                if is_struct
                else json_text.cast_tagged(value, field.dataType)
            )
            is_set = self.is_cleared | json_text.has_member(self.members, field.name)
            yield f"{self.path}/{field.name}", patch(is_set, seq_col, patch_value)

    def added_members(self) -> Column:
        """Return the ``path`` and tagged ``value`` of members that cannot be stored in a typed column."""

        def is_added(tagged_name: Column, value: Column) -> Column:
            name = json_text.string_value(tagged_name)
            type_mismatches = (
                (name == key)
                & ~json_text.conforms_to_type(value, self.kind[key].dataType)
                for key in self.lenient
            )
            return reduce(or_, type_mismatches, ~name.isin(self.kind.names))

        return coalesce(
            added_fields.member_entries(
                lit(self.path), map_filter(self.members, is_added)
            ),
            array(),
        )

    def _fitting_value(self, field: StructField) -> Column:
        value = json_text.get_member(self.members, field.name)
        return (
            when(json_text.conforms_to_type(value, field.dataType), value)
            if field.name in self.lenient
            else value
        )


def compact_writes(validated_df: DataFrame, form: WriteFormat) -> DataFrame:
    """Compact validated writes into one row per document, keeping the latest patch for each field.

    ``typed`` is a struct of patches keyed by path, ``added`` a map of entries, and ``last_seq`` the latest sequence
    number. Added fields are pre-aggregated by leaf path, so each appears once per document however often it is written.
    """
    accepted_df = accepted_writes(validated_df)
    objects = list(
        _Object(
            "", form.typed_fields, col("members"), lit(False), form.lenient
        ).with_inner_objects()
    )

    patches = dict(entry for obj in objects for entry in obj.typed_patches(form.seq))
    patch_struct = struct(
        *(field_patch.alias(path) for path, field_patch in patches.items())
    )
    typed_df = accepted_df.select(*form.keys, form.seq, patch_struct.alias("typed"))

    leaves = added_fields.flatten_members(
        concat(*(obj.added_members() for obj in objects))
    )
    leaves_df = accepted_df.select(*form.keys, form.seq, inline_outer(leaves)).filter(
        col("path").isNotNull()
    )
    entry = added_fields.aggregate_entry(col("value"), col(form.seq))
    added_df = (
        leaves_df.groupBy(*form.keys, "path")
        .agg(struct("path", entry).alias("added"))
        .drop("path")
    )

    return (
        typed_df.unionByName(added_df, allowMissingColumns=True)
        .groupBy(*form.keys)
        .agg(
            struct(*(latest(col("typed")[path]).alias(path) for path in patches)).alias(
                "typed"
            ),
            map_from_entries(collect_list("added")).alias("added"),
            F.max(form.seq).alias("last_seq"),
        )
    )


def typed_patches(compacted_df: DataFrame) -> dict[str, Column]:
    """Return the typed-field patches from the output of ``compact_writes``, keyed by path."""
    return {
        path: col("typed")[path] for path in compacted_df.schema["typed"].dataType.names
    }


def drop_superseded_entries(added: Column, seq_by_path: Mapping[str, Column]) -> Column:
    """Drop added entries superseded by a later write to an added or typed field.

    ``seq_by_path`` maps each path in ``typed_patches`` to the sequence number of its patch.
    """
    # Writing to a struct preserves its other members. Only nulling it, or writing a non-struct column, fully overwrites.
    overwrite_seqs = {
        path.removesuffix(_CLEARED): seq
        for path, seq in seq_by_path.items()
        if path + _CLEARED not in seq_by_path
    }

    def is_current(path: Column, entry: Column) -> Column:
        entry_path = concat(path, lit("/"))
        overwrite_checks = (
            (entry["seq"] < seq) & entry_path.startswith(f"{field}/")
            for field, seq in overwrite_seqs.items()
        )
        return ~reduce(or_, overwrite_checks, lit(False)).eqNullSafe(True)

    return added_fields.drop_superseded(map_filter(added, is_current))


def build_partial_documents(validated_df: DataFrame, form: WriteFormat) -> DataFrame:
    """Merge each document's validated writes, up to ``last_seq``, into an equivalent partial JSON update.

    The update is returned as ``document``. A single write cannot both clear and repopulate an object, so when the
    log does that, ``reset`` sets those objects to null and must be applied first. Otherwise ``reset`` is null.
    """
    compacted_df = compact_writes(validated_df, form)
    patches = typed_patches(compacted_df)
    added = col("added")

    def iter_typed_entries(
        schema: StructType, parent_path: str, parent_exists: Column
    ) -> Iterator[Column]:
        for field in schema:
            path = f"{parent_path}/{field.name}"
            field_patch = patches[f"{parent_path}/{field.name}"]
            if isinstance(field.dataType, StructType):
                yield from iter_typed_entries(
                    field.dataType, path, field_patch["value"]
                )
                text = when(field_patch["value"], added_fields.EMPTY_OBJECT).otherwise(
                    "null"
                )
                overwrite_seq = patches[path + _CLEARED]["seq"]
            else:
                text = json_text.json_value(field_patch["value"])
                overwrite_seq = field_patch["seq"]
            yield when(
                parent_exists & field_patch.isNotNull(),
                struct(lit(path), struct(field_patch["seq"], text, overwrite_seq)),
            )

    typed_entries = map_from_entries(
        array_compact(array(*iter_typed_entries(form.typed_fields, "", lit(True))))
    )
    added_entries = drop_superseded_entries(
        added, {path: field_patch["seq"] for path, field_patch in patches.items()}
    )
    merged = map_zip_with(
        added_entries,
        typed_entries.cast(added_fields.TYPE),
        lambda _, left, right: coalesce(left, right),
    )
    merged_df = compacted_df.withColumn("added", merged)
    recreated_paths = added_fields.outermost_paths(
        added_fields.recreated_object_paths(added)
    )
    reset = added_fields.leaves_to_json(
        transform(
            recreated_paths, lambda path: added_fields.make_leaf(path, lit("null"))
        )
    )
    document = coalesce(
        added_fields.leaves_to_json(added_fields.leaf_entries(added)),
        lit(added_fields.EMPTY_OBJECT),
    )
    return merged_df.select(
        *form.keys, "last_seq", reset.alias("reset"), document.alias("document")
    )
