"""Document queries: filtering, key-ordered scans, pagination and row-wise function application."""

import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    col,
    explode,
    explode_outer,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructType

from topicloom.functions.predicates import Query, find_field, build_predicate
from topicloom.operators.joins import lookup_join
from topicloom.operators.ranking import number_rows, sort_in_ranges
from topicloom.sources.workspace import materialize

KEY_WINDOW = 10_000
PAGE_SIZE = 1_000

# Receives one document's requested fields as a dict keyed by field name.
RowFunction = Callable[[dict[str, Any]], Any]


def search(df: DataFrame, query: Query) -> DataFrame:
    """Return the documents that match the query. Clauses on plain fields are pushed down to the scan."""
    return df.where(build_predicate(df.schema, query))


def search_each(
    df: DataFrame, queries: Mapping[str, Query], label_col: str
) -> DataFrame:
    """Run several queries in one scan, returning one row per document and matching query, labeled in ``label_col``."""
    conditions = {
        label: build_predicate(df.schema, query) for label, query in queries.items()
    }
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    matches_df = df.where(reduce(or_, conditions.values(), lit(False)))
    return matches_df.withColumn(label_col, explode(labels)).where(
        col(label_col).isNotNull()
    )


def project_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select the given fields, including nested and added fields, ignoring duplicate and missing names."""
    return df.select(*_resolve_existing_fields(df, fields))


def _resolve_existing_fields(df: DataFrame, fields: Sequence[str]) -> list[Column]:
    resolved_fields = {name: find_field(df.schema, name) for name in fields}
    return [
        field.column.alias(name)
        for name, field in resolved_fields.items()
        if field is not None
    ]


def unpivot_lists(
    df: DataFrame, id_cols: Sequence[str], array_cols: Mapping[str, Column]
) -> DataFrame:
    """Unpivot arrays into one (``field``, ``value``) row per element. An empty array yields one null value."""
    entries = (
        struct(lit(field).alias("field"), values.alias("value"))
        for field, values in array_cols.items()
    )
    return df.select(*id_cols, inline(array(*entries))).withColumn(
        "value", explode_outer("value")
    )


def get_first_document(df: DataFrame, key_col: str) -> DataFrame:
    """Return the document with the minimum key, using a key-only scan followed by a pushed-down filter."""
    return df.where(col(key_col) == lit(df.agg(F.min(key_col)).first()[0]))


def scan_in_key_order(
    df: DataFrame,
    query: Query,
    fields: Sequence[str],
    collection_col: str,
    key_col: str,
    id_col: str,
    window_size: int = KEY_WINDOW,
) -> DataFrame:
    """Sort each collection's matches by an integer key and then by document ID, excluding null keys.

    ``window_no`` indexes windows of ``window_size`` keys, starting at the collection's minimum key before filtering.
    ``scan_no`` is the ID assigned by ``sort_in_ranges``. The result is range-partitioned in sort order,
    so a large collection or a skewed key can span multiple partitions.
    """
    min_keys_df = materialize(
        df.groupBy(collection_col).agg(F.min(key_col).alias("_lowest"))
    )
    matches_df = project_fields(
        search(df, query).where(col(key_col).isNotNull()),
        [collection_col, id_col, key_col, *fields],
    )
    # Cast to decimal because the difference between two 64-bit keys can overflow a long.
    key_offset = col(key_col).cast("decimal(20, 0)") - col("_lowest")
    windowed_df = lookup_join(matches_df, min_keys_df, [collection_col]).withColumn(
        "window_no", _integer_divide(key_offset, window_size)
    )
    return sort_in_ranges(
        windowed_df.drop("_lowest"), [collection_col, key_col, id_col], "scan_no"
    )


class Paginator:
    """Paginate a sorted result. Rows are numbered once, so deep pages cost no more than the first."""

    def __init__(
        self, rows: DataFrame, order_by: Sequence[Column | str], size: int = PAGE_SIZE
    ):
        numbered_df, self.total = number_rows(rows, order_by, "position")
        self.n_pages = math.ceil(self.total / size)
        self._rows = numbered_df.withColumn(
            "page_no", _integer_divide(col("position"), size)
        )

    def select(self, page_numbers: Collection[int]) -> DataFrame:
        """Return the rows on the given pages with their zero-based ``position`` and ``page_no``."""
        return self._rows.where(col("page_no").isin(list(page_numbers)))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def apply_to_rows(
    df: DataFrame,
    func: RowFunction,
    result_type: DataType,
    query: Query,
    fields: Sequence[str],
    key_cols: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each matching document, passing the requested fields as a dict.

    Returns ``key_cols``, ``result``, ``failed`` and ``error``. If the function raises or returns a value
    incompatible with ``result_type``, only that row fails. Row order is not guaranteed, and task retries
    call the function again, so its side effects must be idempotent.
    """
    outcome_schema = StructType().add("result", result_type).add("error", StringType())
    arrow_type = to_arrow_type(outcome_schema)
    input_cols = _resolve_existing_fields(df, fields)
    has_fields = bool(input_cols)

    @arrow_udf(outcome_schema)
    def apply_to_batch(rows: pa.Array) -> pa.Array:
        return _to_arrow(
            (_try_apply(func, row if has_fields else {}) for row in rows.to_pylist()),
            arrow_type,
        )

    # Arrow cannot transfer an empty struct. Marking the UDF nondeterministic stops the optimizer duplicating calls.
    outcome = apply_to_batch.asNondeterministic()(struct(*(input_cols or key_cols)))
    outcomes_df = search(df, query).select(*key_cols, outcome.alias("_outcome"))
    failed = col("_outcome.error").isNotNull().alias("failed")
    return outcomes_df.select(*key_cols, "_outcome.result", failed, "_outcome.error")


def _try_apply(func: RowFunction, row: dict[str, Any]) -> dict[str, Any]:
    try:
        return {"result": func(row)}
    except Exception as exc:
        return _error_outcome(exc)


def _error_outcome(exc: Exception) -> dict[str, Any]:
    return {"error": f"{type(exc).__name__}: {exc}"}


def _to_arrow(outcomes: Iterable[dict[str, Any]], arrow_type: pa.DataType) -> pa.Array:
    """Convert outcomes to an Arrow array, bisecting the batch on failure to isolate results of the wrong type."""
    batch = list(outcomes)
    try:
        return pa.array(batch, arrow_type)
    except (pa.ArrowException, OverflowError, TypeError, ValueError) as exc:
        if len(batch) == 1:
            return pa.array([_error_outcome(exc)], arrow_type)
    midpoint = len(batch) // 2
    return pa.concat_arrays(
        [
            _to_arrow(batch[:midpoint], arrow_type),
            _to_arrow(batch[midpoint:], arrow_type),
        ]
    )
