"""Upserts of validated writes into a document store. See the ``writes`` module for write semantics.

The merged store has two metadata columns. ``added_fields`` holds the latest state of each field without its
own column, so new fields never change the schema. ``field_seqs`` holds the latest sequence number of each
typed field. Together they make merges idempotent and independent of write order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode_outer,
    greatest,
    inline,
    lit,
    map_from_arrays,
    max_by,
    struct,
    substring_index,
    transform_values,
    when,
)
from pyspark.sql.types import StructField, StructType

from topicloom.functions import added_fields, json_text
from topicloom.functions.patches import patched
from topicloom.operators.joins import join_changes
from topicloom.operators.writes import (
    WriteFormat,
    accepted_writes,
    compact_writes,
    drop_superseded_entries,
    typed_patches,
)
from topicloom.sources.workspace import materialize

_METADATA_COLUMNS = {
    added_fields.COLUMN: added_fields.TYPE,
    "field_seqs": "map<string, bigint>",
}


def with_merge_metadata(store_df: DataFrame) -> DataFrame:
    """Add null ``added_fields`` and ``field_seqs`` columns if the store does not have them yet."""
    missing_cols = {
        name: data_type
        for name, data_type in _METADATA_COLUMNS.items()
        if name not in store_df.columns
    }
    return store_df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in missing_cols.items()}
    )


def compute_net_changes(
    columns: StructType, validated_df: DataFrame, form: WriteFormat
) -> DataFrame:
    """Compact validated writes into one materialized row per written document, using the store schema ``columns``."""
    return materialize(
        compact_writes(validated_df, form.with_columns(columns)).drop("last_seq")
    )


def merge_writes(
    store_df: DataFrame,
    validated_df: DataFrame,
    form: WriteFormat,
    only_written: bool = False,
    net: DataFrame | None = None,
) -> DataFrame:
    """Upsert validated writes and return the full store. Writes may update any column or insert new documents.

    With ``only_written``, documents with no accepted write are excluded. Pass ``net`` to reuse an existing
    result of ``compute_net_changes``.
    """
    net = (
        compute_net_changes(store_df.schema, validated_df, form) if net is None else net
    )
    form = form.with_columns(store_df.schema)
    patches = typed_patches(net)
    latest_seqs = {
        path: greatest(col("field_seqs")[path], patch["seq"])
        for path, patch in patches.items()
    }

    def merge_field(old_value: Column, field: StructField, parent_path: str) -> Column:
        path = f"{parent_path}/{field.name}"
        effective_patch = when(patches[path]["seq"] == latest_seqs[path], patches[path])
        if not isinstance(field.dataType, StructType):
            return patched(old_value, effective_patch)
        nested_cols = [
            merge_field(old_value[child.name], child, path).alias(child.name)
            for child in field.dataType
        ]
        return when(
            patched(old_value.isNotNull(), effective_patch), struct(*nested_cols)
        )

    new_seqs = map_from_arrays(lit(list(latest_seqs)), array(*latest_seqs.values()))
    merged_cols = {
        **{
            field.name: merge_field(col(field.name), field, "")
            for field in form.typed_fields
        },
        added_fields.COLUMN: drop_superseded_entries(
            added_fields.merge_entries(col(added_fields.COLUMN), col("added")),
            latest_seqs,
        ),
        "field_seqs": when(col("typed").isNotNull(), new_seqs).otherwise(
            col("field_seqs")
        ),
    }
    target_df = with_merge_metadata(store_df)
    return (
        join_changes(target_df, net, form.keys, only_written)
        .withColumns(merged_cols)
        .select(*target_df.columns)
    )


def added_json(store_df: DataFrame) -> Column:
    """Serialize the top-level fields outside a merged store's schema as a JSON object, or null if there are none."""
    column_paths = [
        f"/{name}" for name in store_df.columns if name not in _METADATA_COLUMNS
    ]
    leaves = added_fields.leaf_entries(col(added_fields.COLUMN))
    return added_fields.leaves_to_json(
        F.filter(
            leaves,
            lambda leaf: ~substring_index(leaf["path"], "/", 2).isin(column_paths),
        )
    )


def replace_collection(
    store_df: DataFrame,
    collection_col: str,
    collection_name: str,
    documents_df: DataFrame,
) -> DataFrame:
    """Return the store with all documents in the given collection replaced by ``documents_df``.

    ``documents_df`` has the remaining key columns and ``fields``, a map from JSON pointers to non-object JSON values.
    These are all stored as added fields, so they may share a name with an existing column of any type.
    """
    entries = transform_values(
        "fields", lambda _, value: struct(lit(-(2**63)), value, lit(None))
    )
    replacement_df = documents_df.withColumns(
        {
            collection_col: lit(collection_name),
            added_fields.COLUMN: entries.cast(added_fields.TYPE),
        }
    )
    unchanged_df = with_merge_metadata(store_df).filter(
        ~col(collection_col).eqNullSafe(collection_name)
    )
    return unchanged_df.unionByName(
        replacement_df.drop("fields"), allowMissingColumns=True
    )


def explode_added_fields(store_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Explode a merged store's added fields into one row per non-null value.

    Returns the field's ``path`` and its ``value`` as JSON text. Arrays yield one row per distinct element.
    """
    fields_df = store_df.select(
        *id_cols, inline(added_fields.leaf_entries(col(added_fields.COLUMN)))
    )
    parsed_df = fields_df.withColumn(
        "value", json_text.parse_tagged_value(col("value"))
    )
    value = col("value")
    exploded_df = parsed_df.withColumn(
        "value", explode_outer(array_distinct(json_text.as_list(value)))
    )
    return exploded_df.filter(value.isNotNull()).select(
        *id_cols, "path", json_text.tagged_to_json(value).alias("value")
    )


def refresh_counts(
    counts_df: DataFrame,
    store_df: DataFrame,
    validated_df: DataFrame,
    form: WriteFormat,
    collection_col: str,
    field: str,
) -> DataFrame:
    """Incrementally update ``doc_count`` per collection and typed field value, without merging the store.

    Each document whose field is written decrements its old value's count and increments the new one's. Returns
    ``count_before`` and ``count_after`` for every non-null value present before or after the writes.
    """
    members = col("members")
    value = json_text.cast_tagged(
        json_text.get_member(members, field), form.typed_fields[field].dataType
    )
    field_writes_df = accepted_writes(validated_df).filter(
        json_text.has_member(members, field)
    )
    latest_df = field_writes_df.groupBy(*form.keys).agg(
        max_by(value, form.seq).alias("_new"), F.max(form.seq).alias("_seq")
    )

    current_df = with_merge_metadata(store_df).select(
        *form.keys, col(field).alias("_old"), "field_seqs"
    )
    is_stale = (col("_seq") < col("field_seqs")[f"/{field}"]).eqNullSafe(True)
    updates_df = latest_df.join(current_df, list(form.keys), "left").filter(~is_stale)
    deltas = array(
        struct(col("_old").alias(field), lit(-1).alias("change")),
        struct(col("_new").alias(field), lit(1).alias("change")),
    )
    return (
        counts_df.unionByName(
            updates_df.select(collection_col, inline(deltas)), allowMissingColumns=True
        )
        .dropna(subset=field)
        .fillna({"doc_count": 0, "change": 0})
        .groupBy(collection_col, field)
        .agg(
            F.sum("doc_count").alias("count_before"),
            (F.sum("doc_count") + F.sum("change")).alias("count_after"),
        )
    )
