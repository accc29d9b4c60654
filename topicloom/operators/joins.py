"""Joins between a large, possibly skewed DataFrame and a table of unknown size."""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from topicloom.operators.arrays import run_offsets
from topicloom.operators.encoding import CHUNK_BYTES, Occurrences
from topicloom.session import get_broadcast_threshold, get_shuffle_partition_count
from topicloom.sources.workspace import materialize

# Hot keys are salted into splits, sized so that this many splits equal an average join task.
_SPLITS_PER_TASK = 4

_WORD_BYTES = 8

_CHUNK_KEYS = ["_width", "_block"]


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table and return whether its estimated uncompressed size is within ``get_broadcast_threshold``."""
    threshold = get_broadcast_threshold(table.sparkSession)
    if threshold < 0:
        return False
    return (
        table.agg(F.sum(_estimate_bytes(struct("*"), table.schema))).first()[0] or 0
    ) <= threshold


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        n_bytes = octet_length(value)
    elif isinstance(kind, ArrayType):
        n_bytes = aggregate(
            value,
            lit(0),
            lambda acc, element: acc + _estimate_bytes(element, kind.elementType),
        )
    elif isinstance(kind, StructType):
        n_bytes = reduce(
            add, (_estimate_bytes(value[field.name], field.dataType) for field in kind)
        )
    elif isinstance(kind, MapType):
        n_bytes = octet_length(to_json(value))
    else:
        return lit(_WORD_BYTES)
    return zeroifnull(n_bytes) + _WORD_BYTES


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` with a skew-resistant inner, left, semi or anti join.

    ``table`` is broadcast if its measured size is within the threshold. Otherwise the keys of ``rows`` are counted
    and both sides are shuffled, with each hot key salted in proportion to its row count.
    ``table`` is read more than once, so it should be materialized or cheap to compute.
    """
    on = list(on)
    if fits_broadcast(table):
        return rows.join(broadcast(table), on, how)

    hot_keys = broadcast(_salts_per_key(rows, on))
    n_salts = coalesce("_salts", lit(1))
    # Derive the salt from the partition id, not the row position, so it is deterministic across task retries.
    # Null keys never match, so their rows can take any salt without replicating rows of the lookup table.
    has_null = reduce(or_, (col(name).isNull() for name in on))
    salt = when(has_null, spark_partition_id()).otherwise(
        spark_partition_id() % n_salts
    )
    salted = rows.join(hot_keys, on, "left").withColumn("_salt", salt)
    replicated = table.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _salts_per_key(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys that exceed one split, with their ``_salts`` count. There are fewer such keys than splits."""
    counts = materialize(
        rows.dropna(subset=on).groupBy(*on).agg(count("*").alias("_rows"))
    )
    n_splits = _SPLITS_PER_TASK * get_shuffle_partition_count(rows.sparkSession)
    rows_per_split = max((counts.agg(F.sum("_rows")).first()[0] or 0) / n_splits, 1)
    n_salts = ceil(col("_rows") / rows_per_split)
    return materialize(counts.where(n_salts > 1).select(*on, n_salts.alias("_salts")))


def map_list_elements(
    rows: DataFrame, input_col: str, mapping: DataFrame, output_col: str
) -> DataFrame:
    """Map the list elements of ``input_col`` through a lookup table to ``output_col``, keeping order and duplicates.

    The first column of ``mapping`` holds unique elements and the second their replacements. Elements that are
    null, unmatched or mapped to null are dropped, and a null list stays null. If its measured size is within the
    threshold, ``mapping`` is broadcast and lists are mapped without a shuffle. Otherwise rows are split into
    chunks and only each chunk's distinct elements are joined, so the lists are shuffled intact.
    """
    source_col, target_col = mapping.columns
    list_type = ArrayType(mapping.schema[target_col].dataType)
    if fits_broadcast(mapping):
        broadcast_mapping = rows.sparkSession.sparkContext.broadcast(
            mapping.dropna().toArrow()
        )

        @arrow_udf(list_type)
        def translate(lists: pa.Array) -> pa.Array:
            return _replace_elements(
                lists,
                broadcast_mapping.value[source_col],
                broadcast_mapping.value[target_col],
            )

        return rows.withColumn(output_col, translate(input_col))

    chunked = _with_chunk_keys(rows)
    elements = materialize(
        chunked.select(*_CHUNK_KEYS, explode(input_col).alias(source_col)).distinct()
    )
    entries = lookup_join(elements, mapping.dropna(), [source_col]).select(
        *_CHUNK_KEYS, source_col, target_col
    )
    # Rename the columns to avoid ambiguous self-join references, since both sides derive from the same table.
    entries = entries.toDF("width", "block", "element", "replacement").groupBy(
        "width", "block"
    )
    schema = rows.withColumn(output_col, lit(None).cast(list_type)).schema
    arrow_schema = to_arrow_schema(schema)

    def translate_chunk(chunk: pa.Table, chunk_mapping: pa.Table) -> pa.Table:
        lists = _replace_elements(
            chunk[input_col].combine_chunks(),
            chunk_mapping["element"],
            chunk_mapping["replacement"],
        )
        return pa.table(
            [lists if name == output_col else chunk[name] for name in schema.names],
            schema=arrow_schema,
        )

    return (
        chunked.groupBy(*_CHUNK_KEYS)
        .cogroup(entries)
        .applyInArrow(translate_chunk, schema)
    )


def _replace_elements(
    lists: pa.ListArray, elements: pa.ChunkedArray, replacements: pa.ChunkedArray
) -> pa.ListArray:
    matches = Occurrences.find(lists, elements.combine_chunks())
    offsets = pa.array(
        run_offsets(np.bincount(matches.doc_of, minlength=len(lists))), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets,
        replacements.take(matches.term_of).combine_chunks(),
        mask=lists.is_null(),
    )


def _with_chunk_keys(rows: DataFrame) -> DataFrame:
    """Materialize rows and add chunk keys. Each chunk holds at most ``CHUNK_BYTES`` or a single row.

    A chunk groups nearby rows whose sizes round up to the same power of two, so large rows cannot overflow it.
    """
    width = F.pow(lit(2), ceil(log2(_estimate_bytes(struct("*"), rows.schema))))
    keyed = with_row_ids(rows.withColumn("_width", width.cast("long")), "_row")
    return keyed.withColumn(
        "_block", expr(f"_row DIV greatest({CHUNK_BYTES} DIV _width, 1)")
    ).drop("_row")


def with_row_ids(rows: DataFrame, id_col: str) -> DataFrame:
    """Add a surrogate key and materialize the rows so that the ids stay stable if a task is recomputed."""
    return materialize(rows.withColumn(id_col, monotonically_increasing_id()))


class StoredKeys(NamedTuple):
    """A materialized table of distinct keys, and whether it is small enough to broadcast."""

    rows: DataFrame
    are_few: bool


def materialize_distinct_keys(
    rows: DataFrame, keys: Sequence[Column | str], stored_once: bool = False
) -> StoredKeys:
    """Materialize a batch's distinct keys for filtering a large table, with a broadcast hint if they are small enough.

    Set ``stored_once`` if the batch is already materialized with one row per key, to read the keys directly from it.
    """
    distinct_keys = (
        rows.select(*keys)
        if stored_once
        else materialize(rows.select(*keys).distinct())
    )
    can_broadcast = fits_broadcast(distinct_keys)
    return StoredKeys(
        broadcast(distinct_keys) if can_broadcast else distinct_keys, can_broadcast
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep every row matching the materialized ``keys``, plus some false positives, without shuffling the rows.

    Key hashes are broadcast as a bitmap sized to ``get_broadcast_threshold``. More keys only add false positives.
    """
    n_words = get_broadcast_threshold(rows.sparkSession) // (3 * _WORD_BYTES)
    # Equal values of different types may hash differently.
    if n_words <= 0 or rows.select(*keys.columns).dtypes != keys.dtypes:
        return rows
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(n_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(broadcast(bitmap), is_set, "left_semi")


def join_changes(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    only_changed: bool = False,
) -> DataFrame:
    """Return the full outer join of a table and its materialized changes. Both must have unique keys.

    A native full outer join always shuffles the table. If their measured size is within the threshold, the changes
    are broadcast instead, and new keys are found by an anti join against the matches from a second, key-only scan.
    With ``only_changed``, rows without a change are excluded and both sides are read once.
    """
    keys = list(keys)
    if only_changed:
        # Without the hint, Spark would decide to broadcast the table based on its compressed file size.
        return table.hint("merge").join(changes, keys, "right")
    if not fits_broadcast(changes):
        return table.join(changes, keys, "full")
    changed_keys = table.select(*keys).join(
        broadcast(changes.select(*keys)), keys, "left_semi"
    )
    new_rows = changes.join(changed_keys, keys, "left_anti")
    return table.join(broadcast(changes), keys, "left").unionByName(
        new_rows, allowMissingColumns=True
    )
