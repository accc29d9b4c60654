"""Numeric expressions that guard against infinity, NaN and overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_LONG_RANGE = 2.0**63


def is_finite(value: Column) -> Column:
    """Check whether a floating-point value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Cast a number to double; null if it is not finite."""
    number = value.cast("double")
    return when(is_finite(number), number)


def truncate_to_long(value: Column) -> Column:
    """Truncate a floating-point value toward zero; null if the result does not fit in a 64-bit integer."""
    return when((value >= -_LONG_RANGE) & (value < _LONG_RANGE), value.try_cast("long"))
