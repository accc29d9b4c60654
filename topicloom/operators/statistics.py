"""Summary statistics for numeric fields, with one row per group and ``field``.

Each array element counts as a value. Null and non-finite values are ignored; a field with no valid values
still gets a row, with null statistics. All fields are aggregated in one scan and one shuffle of partial aggregates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, sqrt, transform, var_pop, when
from pyspark.sql.types import ArrayType, DataType, DecimalType, DoubleType, IntegralType

from topicloom.functions.numbers import finite_or_null, truncate_to_long
from topicloom.functions.predicates import EXACT_NUMBER, find_field
from topicloom.operators.scans import unpivot_lists

SIGMAS = 2


def _unpivot_values(
    df: DataFrame,
    fields: Sequence[str],
    group_cols: Sequence[str],
    convert: Callable[[Column, DataType], Column],
    added_field_type: DataType = DoubleType(),
) -> DataFrame:
    def to_numeric_array(name: str) -> Column:
        column, data_type = find_field(df.schema, name, added_field_type) or (
            col(name),
            None,
        )
        if isinstance(data_type, ArrayType):
            return transform(
                column, lambda element: convert(element, data_type.elementType)
            )
        return array(convert(column, data_type))

    return unpivot_lists(
        df, group_cols, {field: to_numeric_array(field) for field in fields}
    )


def _as_long(value: Column, kind: DataType) -> Column:
    return (
        value.try_cast("long")
        if isinstance(kind, (IntegralType, DecimalType))
        else truncate_to_long(value)
    )


def _as_double(value: Column, _: DataType) -> Column:
    return finite_or_null(value)


def _min_max_aggregates(value: Column | str) -> list[Column]:
    return [F.min(value).alias("min_value"), F.max(value).alias("max_value")]


def min_max_long(
    df: DataFrame, fields: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each field's min and max as exact longs, truncated toward zero. Out-of-range values are ignored."""
    return (
        _unpivot_values(df, fields, group_cols, _as_long, EXACT_NUMBER)
        .groupBy(*group_cols, "field")
        .agg(*_min_max_aggregates("value"))
    )


def min_max_double(
    df: DataFrame, fields: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each field's min and max as doubles."""
    return (
        _unpivot_values(df, fields, group_cols, _as_double)
        .groupBy(*group_cols, "field")
        .agg(*_min_max_aggregates("value"))
    )


def summary_aggregates(value: Column) -> list[Column]:
    """Return aggregates for a double column: count, min, max, mean, sum, sum of squares and population variance."""
    # Floating-point error from merging partial means can yield a nonzero variance for identical values.
    variance = when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))
    return [
        count(value).alias("n"),
        *_min_max_aggregates(value),
        avg(value).alias("mean"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("sum_of_squares"),
        variance.alias("variance"),
    ]


def extended_stats(
    df: DataFrame,
    fields: Sequence[str],
    group_cols: Sequence[str] = (),
    sigmas: float = SIGMAS,
) -> DataFrame:
    """Return each field's ``summary_aggregates``, standard deviation, and bounds at ``mean +/- sigmas * std_dev``."""
    summary_df = (
        _unpivot_values(df, fields, group_cols, _as_double)
        .groupBy(*group_cols, "field")
        .agg(*summary_aggregates(col("value")))
    )
    std_dev = sqrt("variance")
    return summary_df.withColumns(
        {
            "std_dev": std_dev,
            "lower_bound": col("mean") - sigmas * std_dev,
            "upper_bound": col("mean") + sigmas * std_dev,
        }
    )
