"""Row numbering and top-k ranking that avoid sorting an entire table or group in a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from topicloom.operators.joins import lookup_join
from topicloom.sources.workspace import materialize

# monotonically_increasing_id stores the row index in these lower bits and the partition ID in the upper bits.
_ROW_BITS = 33

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


class NumberedRows(NamedTuple):
    """Materialized rows with consecutive row numbers, and the total row count."""

    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> NumberedRows:
    """Assign consecutive row numbers from ``start``. ``order_by`` must uniquely identify each row."""
    return make_ids_consecutive(
        materialize(sort_in_ranges(df, order_by, output_col)), output_col, start
    )


def sort_in_ranges(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Range-partition and sort the rows, then add a monotonically increasing ID with gaps between partitions.

    Partition boundaries are sampled, so materialize the result before relying on the IDs.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(output_col, monotonically_increasing_id())


def make_ids_consecutive(
    materialized_df: DataFrame, id_col: str, start: int = 0
) -> NumberedRows:
    """Make the materialized IDs from ``sort_in_ranges`` consecutive, collecting only one count per partition."""
    partition_id = shiftright(id_col, _ROW_BITS).cast("int")
    row_index = col(id_col).bitwiseAND((1 << _ROW_BITS) - 1)
    row_counts = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
            initial=start,
        )
    )
    offset = _lookup_literal(offsets, "bigint", partition_id)
    return NumberedRows(
        materialized_df.withColumn(id_col, offset + row_index), sum(row_counts.values())
    )


def number_within_groups(
    df: DataFrame, group_cols: Sequence[str], row_number_col: str, output_col: str
) -> DataFrame:
    """Add a zero-based index per group to rows numbered with the non-null ``group_cols`` as leading sort keys."""
    offsets_df = materialize(
        df.groupBy(*group_cols).agg(F.min(row_number_col).alias(output_col))
    )
    return lookup_join(df, offsets_df, group_cols).withColumn(
        output_col, col(row_number_col) - col(output_col)
    )


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each group, like ``lag``, but split large groups across tasks."""
    numbered_df = number_rows(df, [*group_cols, order_by], "_place").rows
    lagged_df = numbered_df.select(
        *group_cols,
        (col("_place") + 1).alias("_place"),
        col(value_col).alias(output_col),
    )
    return numbered_df.join(lagged_df, ["_place", *group_cols], "left").drop("_place")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1, or the global top ``k`` if ``group_cols`` is empty.

    Spark limits each task to ``k`` rows per group before the shuffle, so no task receives a large group in full.
    With ``group_cols``, this only applies up to a threshold, so the session setting is raised to ``k`` if needed.
    """
    conf = df.sparkSession.conf
    if group_cols and int(conf.get(_WINDOW_GROUP_LIMIT_SETTING)) < k:
        conf.set(_WINDOW_GROUP_LIMIT_SETTING, k)
    candidates_df = df if group_cols else df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return candidates_df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def prefilter_top_candidates(
    df: DataFrame, group_col: str, key_col: str, score: Column, k: int
) -> DataFrame:
    """Prune most of the rows that cannot be among the top ``k`` scores of their group.

    This saves ``top_per_group`` from sorting every row. Each group is hashed by key into ``k`` buckets.
    At least ``k`` rows reach the smallest bucket maximum, so no row below it can be in the top ``k``. This
    threshold is collected per group, so groups must be few and numbered from 0, like topic IDs.
    """
    buckets_df = df.groupBy(group_col, pmod(xxhash64(key_col), max(k, 1))).agg(
        F.max(score).alias("best")
    )
    thresholds = dict(
        buckets_df.groupBy(group_col)
        .agg(when(count("best") == k, F.min("best")))
        .collect()
    )
    threshold = _lookup_literal(
        [thresholds.get(i) for i in range(max(thresholds, default=0) + 1)],
        "double",
        col(group_col),
    )
    return df.filter(threshold.isNull() | (score >= threshold))


def _lookup_literal(values: list, element_type: str, index: Column) -> Column:
    """Index into a list embedded in the plan as one JSON literal; ``lit`` would make a JVM call per element."""
    return get(from_json(lit(json.dumps(values)), f"array<{element_type}>"), index)
