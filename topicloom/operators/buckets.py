"""Bucket aggregations with exact document counts for the most frequent field values, nested to any depth.

Buckets are ranked from 1 by descending count, then by value. Nulls are not bucketed, and a
document counts once for each distinct element of a list. A bucket's count includes the documents
whose inner value is null or falls outside the size limit.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    desc,
    explode_outer,
    lit,
    zeroifnull,
)

from topicloom.functions.predicates import Query, field_values
from topicloom.operators.joins import lookup_join
from topicloom.operators.ranking import top_per_group
from topicloom.operators.scans import project_fields, search, unpivot_lists
from topicloom.sources.workspace import materialize

# Default limits on top-level buckets, sub-buckets per parent, and search hits.
OUTER_SIZE = 100
INNER_SIZE = 10
N_HITS = 10


def _distinct_values(documents: DataFrame, field: str) -> Column:
    return array_distinct(field_values(documents.schema, field))


def top_values(
    documents: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
    size: int = OUTER_SIZE,
) -> DataFrame:
    """Rank the values of same-typed fields in one scan, returning ``field``, ``value``, ``doc_count`` and ``rank``."""
    values = unpivot_lists(
        documents, by, {field: _distinct_values(documents, field) for field in fields}
    )
    counts = (
        values.dropna(subset="value")
        .groupBy(*by, "field", "value")
        .agg(count("*").alias("doc_count"))
    )
    return top_per_group(counts, [*by, "field"], [desc("doc_count"), "value"], size)


def build_bucket_levels(
    documents: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
    outer_size: int = OUTER_SIZE,
    inner_size: int = INNER_SIZE,
) -> list[DataFrame]:
    """Return the top buckets of each level, outermost first, grouped by the non-null ``by`` columns.

    Level ``i`` has ``value_j``, ``count_j`` and ``rank_j`` for itself and every ancestor level ``j``.
    Each level scans the fields up to its depth once. It filters out documents outside the top parent buckets
    before exploding its own field, and shuffles only partial counts.
    """
    if not fields:
        raise ValueError("Name at least one field to count documents by.")
    value_arrays = [
        _distinct_values(documents, field).alias(f"value_{depth}")
        for depth, field in enumerate(fields)
    ]
    members = documents.select(*by, *value_arrays)

    levels = []
    parent_keys = list(by)
    parent_columns = list(by)
    for depth in range(len(fields)):
        value_col = f"value_{depth}"
        count_col = f"count_{depth}"
        rank_col = f"rank_{depth}"
        members = members.withColumn(value_col, explode_outer(value_col)).filter(
            col(value_col).isNotNull()
        )
        counts = members.groupBy(*parent_columns, value_col).agg(
            count("*").alias(count_col)
        )
        top_buckets = top_per_group(
            counts,
            parent_keys,
            [desc(count_col), value_col],
            inner_size if depth else outer_size,
            rank_col,
        )
        if depth + 1 < len(fields):
            top_buckets = materialize(top_buckets)
            parent_keys = [*parent_keys, value_col]
            parent_columns = top_buckets.columns
            members = lookup_join(
                members,
                top_buckets.select(*parent_keys, count_col, rank_col),
                parent_keys,
            )
        levels.append(top_buckets)
    return levels


def explode_bucket_members(
    documents: DataFrame, field: str, outer_buckets: DataFrame
) -> DataFrame:
    """Return one row per document and matching top-level bucket, with the bucket's value in ``value_0``."""
    exploded = documents.withColumn(
        "value_0", explode_outer(_distinct_values(documents, field))
    )
    return lookup_join(
        exploded, outer_buckets.select("value_0"), ["value_0"], "left_semi"
    )


def leaf_buckets(levels: Sequence[DataFrame]) -> DataFrame:
    """Return one row per leaf bucket, including its ancestors' columns. Columns of deeper levels are null."""
    return reduce(lambda outer, inner: outer.join(inner, outer.columns, "left"), levels)


def bucket_tree(levels: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Return one row per bucket at any depth, with its own ``value`` and ``doc_count``.

    ``rank_path`` is the dot-separated path of ranks from the outermost level down, e.g. ``3.1``.
    """
    buckets = [
        level.select(
            *by,
            concat_ws(".", *(f"rank_{i}" for i in range(depth + 1))).alias("rank_path"),
            col(f"value_{depth}").alias("value"),
            col(f"count_{depth}").alias("doc_count"),
        )
        for depth, level in enumerate(levels)
    ]
    return reduce(DataFrame.unionByName, buckets)


class SearchResponse(NamedTuple):
    """Search results: a single-row total ``doc_count``, the ranked top hits, and the ``build_bucket_levels`` output."""

    total: DataFrame
    hits: DataFrame
    levels: list[DataFrame]


def execute_search(
    documents: DataFrame,
    query: Query,
    bucket_fields: Sequence[str],
    doc_id: str,
    n_hits: int = N_HITS,
) -> SearchResponse:
    """Return a query's match count, its lowest-id hits with their bucket fields, and buckets over all matches."""
    matches = search(documents, query)
    return SearchResponse(
        total=matches.agg(count("*").alias("doc_count")),
        hits=top_per_group(
            project_fields(matches, [doc_id, *bucket_fields]), [], [doc_id], n_hits
        ),
        levels=build_bucket_levels(matches, bucket_fields),
    )


def flatten_response(
    response: SearchResponse, bucket_fields: Sequence[str], doc_id: str
) -> DataFrame:
    """Flatten a response into one DataFrame, with a rank column per level and the bucket fields cast to strings.

    ``section`` is ``total`` for the match count, ``hit`` for the hits, ``outer`` for the buckets of the
    first field, and ``inner``, ``inner2`` and so on for nested buckets. Ranks that do not apply to a row are 0.
    """
    depths = range(len(bucket_fields))
    sections = [
        {0: "outer", 1: "inner"}.get(depth, f"inner{depth}") for depth in depths
    ]
    string_cols = {
        f"value_{depth}": col(f"`{field}`").cast("string")
        for depth, field in enumerate(bucket_fields)
    }
    parts = {
        "total": response.total,
        "hit": response.hits.withColumns(string_cols).select(
            doc_id, col("rank").alias("rank_0"), *string_cols
        ),
    }
    for depth, level in enumerate(response.levels):
        values = {
            name: col(name).cast("string")
            for name in string_cols
            if name in level.columns
        }
        parts[sections[depth]] = level.withColumns(values).withColumnRenamed(
            f"count_{depth}", "doc_count"
        )

    labelled = (
        part.withColumn("section", lit(section)) for section, part in parts.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    ).select(
        "section",
        *(
            zeroifnull(f"rank_{depth}").alias(f"{sections[depth]}_rank")
            for depth in depths
        ),
        doc_id,
        *(col(f"value_{depth}").alias(bucket_fields[depth]) for depth in depths),
        "doc_count",
    )
