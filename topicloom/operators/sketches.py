"""Approximate aggregations with known error bounds, based on fixed-size mergeable sketches.

Each task sketches its own rows and only the sketches are shuffled, regardless of cardinality.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode_outer,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from topicloom.operators.joins import lookup_join
from topicloom.operators.ranking import top_per_group
from topicloom.sources.workspace import materialize

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
_HLL_BITS = 14

# A frequent-items sketch with M slots has a maximum error of 3.5 / M of the row count and a load factor of 3/4.
_ERROR_PER_SLOT = 3.5
_LOAD_FACTOR = 0.75

# An overflowed sketch has seen at least 1.5 * k distinct values; this many bins per rank limits hash collisions.
_BINS_PER_PLACE = 64

# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096


def approx_distinct_terms(df: DataFrame, group_col: str) -> DataFrame:
    """Count ``n_tokens`` and estimate ``n_terms`` per non-null group, plus a grand total row with a null group."""
    terms_df = df.select(group_col, explode_outer("terms").alias("term"))
    sketch = hll_sketch_agg("term", _HLL_BITS).alias("sketch")
    sketches_df = materialize(
        terms_df.groupBy(group_col).agg(count("term").alias("n_tokens"), sketch)
    )
    total_df = sketches_df.agg(
        zeroifnull(F.sum("n_tokens")).alias("n_tokens"),
        hll_union_agg("sketch").alias("sketch"),
    )
    rollup_df = sketches_df.filter(col(group_col).isNotNull()).unionByName(
        total_df, allowMissingColumns=True
    )
    return rollup_df.select(
        group_col, "n_tokens", hll_sketch_estimate("sketch").alias("n_terms")
    )


def approx_frequent_values(
    df: DataFrame,
    value_col: str,
    k: int,
    relative_error: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Estimate the ``k`` most frequent non-null values per group. ``group_cols`` must be non-null.

    ``n_rows`` is the exact number of values in the group. ``est_count`` is accurate to within ``max_error``,
    which is at most ``relative_error * n_rows``. The sketch reports only values frequent enough to exceed its
    error. Any other value occurs at most ``2 * max_error`` times, so short results are padded with arbitrary ones.
    """
    n_slots = 2 ** math.ceil(math.log2(max(_ERROR_PER_SLOT / relative_error, 2 * k)))
    max_tracked = int(n_slots * _LOAD_FACTOR)
    group_keys = list(group_cols) or ["_all"]
    values_df = (
        df.withColumn("_all", lit(0))
        .select(*group_keys, value_col)
        .filter(col(value_col).isNotNull())
    )
    top_k = call_function("approx_top_k", col(value_col), lit(k), lit(max_tracked))
    n_rows = count("*")
    max_error = when(
        n_rows > max_tracked, floor(n_rows * (_ERROR_PER_SLOT / n_slots))
    ).otherwise(0)
    aggregates = (
        n_rows.alias("n_rows"),
        max_error.alias("max_error"),
        top_k.alias("top"),
    )
    sketches_df = materialize(values_df.groupBy(*group_keys).agg(*aggregates))
    frequent_df = sketches_df.select(
        *group_keys, inline("top").alias(value_col, "est_count")
    )

    underfilled_df = sketches_df.filter(
        (size("top") < k) & (col("max_error") > 0)
    ).select(*group_keys, "max_error")
    padding_df = _one_value_per_bin(
        lookup_join(values_df, underfilled_df, group_keys),
        group_keys,
        value_col,
        _BINS_PER_PLACE * k,
    )
    counts_df = frequent_df.unionByName(
        padding_df.join(frequent_df, [*group_keys, value_col], "left_anti")
    )
    estimates_df = counts_df.join(sketches_df.drop("top"), group_keys).select(
        *group_cols, "n_rows", "max_error", value_col, "est_count"
    )
    return top_per_group(estimates_df, group_cols, [desc("est_count"), value_col], k)


def _one_value_per_bin(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n_bins: int
) -> DataFrame:
    """Hash values into ``n_bins`` bins and return each bin's minimum, whose count is bounded by the bin's row count."""
    bins = df.groupBy(*group_cols, pmod(xxhash64(value_col), lit(n_bins)))
    estimate = least(count("*"), F.min("max_error"))
    return bins.agg(
        F.min(value_col).alias(value_col), estimate.alias("est_count")
    ).select(*group_cols, value_col, "est_count")


def approx_quantile_boundaries(
    df: DataFrame, key_col: str, n_windows: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Estimate the quantiles that split each group's non-null integer keys into windows of roughly equal size.

    Returns a one-based ``border_no``, ``border`` and ``n_keys``. Each boundary is an actual key with full
    64-bit precision, which ``percentile_approx`` would lose by converting it to a double.
    """
    non_null_df = df.filter(col(key_col).isNotNull())
    sketch = kll_sketch_agg_bigint(key_col, _QUANTILE_SKETCH_SIZE).alias("sketch")
    sketches_df = non_null_df.groupBy(*group_cols).agg(
        count("*").alias("n_keys"), sketch
    )
    boundaries = kll_sketch_get_quantile_bigint(
        "sketch", lit([i / n_windows for i in range(1, n_windows)])
    )
    boundaries_df = sketches_df.select(
        *group_cols, posexplode(boundaries).alias("border_no", "border"), "n_keys"
    )
    return boundaries_df.withColumn("border_no", col("border_no") + 1)
