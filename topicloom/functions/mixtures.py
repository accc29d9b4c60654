"""Expressions over arrays that hold one weight per topic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_position,
    coalesce,
    get,
    lit,
    size,
)

from topicloom.functions.numbers import is_finite


def are_valid_counts(weights: Column, n_topics: int) -> Column:
    """Check whether there is exactly one finite, non-negative weight per topic. Never returns null."""
    has_null = array_contains(weights, -1.0).isNull()
    in_range = (array_min(weights) >= 0) & is_finite(array_max(weights))
    return coalesce((size(weights) == n_topics) & in_range & ~has_null, lit(False))


def are_positive_counts(weights: Column, n_topics: int) -> Column:
    """Check whether the weights are valid, strictly positive counts, as inference requires for each term."""
    return are_valid_counts(weights, n_topics) & (array_min(weights) > 0)


def is_valid_mixture(weights: Column, n_topics: int) -> Column:
    """Check whether the weights are valid counts with a positive sum, so they can be normalised to sum to 1."""
    return are_valid_counts(weights, n_topics) & (array_max(weights) > 0)


def total_weight(weights: Column, n_topics: int) -> Column:
    """Sum the weights in topic order, using an expression that supports codegen."""
    return sum((get(weights, topic) for topic in range(1, n_topics)), get(weights, 0))


def dominant_topic(weights: Column) -> Column:
    """Return the 0-based index of the largest weight; ties resolve to the lowest index."""
    return (array_position(weights, array_max(weights)) - 1).cast("int")


def weakest_topic(weights: Column) -> Column:
    """Return the 0-based index of the smallest weight; ties resolve to the lowest index."""
    return (array_position(weights, array_min(weights)) - 1).cast("int")


def dominant_and_weakest_topics(
    weights: Column, total: Column | float = 1.0
) -> list[Column]:
    """Return the dominant and weakest topics with their weights divided by ``total``; nulls for null weights."""
    return [
        dominant_topic(weights).alias("dominant_topic"),
        (array_max(weights) / total).alias("dominant_weight"),
        weakest_topic(weights).alias("weakest_topic"),
        (array_min(weights) / total).alias("weakest_weight"),
    ]
