"""Bounded sampling for model fitting, independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod


def sample_by_hash(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Sample ``size`` rows, or all rows if there are fewer, using the 64-bit row hash ``hash_col``.

    A map-side filter first reduces the input to a small multiple of ``size``. With a plain top-k, every task would
    send its own top ``size`` rows to a single task.
    """
    modulus = max(df.count() // (2 * size + 100), 1)
    return df.filter(pmod(hash_col, lit(modulus)) == 0).orderBy(hash_col).limit(size)
