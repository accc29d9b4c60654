"""Semi and anti joins with a bitmap prefilter, to avoid shuffling long texts that cannot match.

Join keys are hashed into a broadcast bitmap of bounded size. A row whose bit is unset cannot match any key, so only
the remaining rows enter the exact join. Saturating the bitmap only raises the false positive rate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    floor,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    substr,
    xxhash64,
)

from topicloom.operators.joins import lookup_join

# Bits allocated per key. The bitmap is split into pages sized for Spark's bitmap functions and capped at 64 MB.
BITS_PER_KEY = 64
MAX_PAGES = 1 << 14

_PAGE_BITS = 1 << 15


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys``, a materialized single-column table."""
    return lookup_join(
        _flag_candidate_matches(rows, keys).filter("suspect"),
        keys.toDF("key"),
        ["key"],
        "left_semi",
    ).select("row.*")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, a materialized single-column table."""
    flagged = _flag_candidate_matches(rows, keys)
    false_positives = lookup_join(
        flagged.filter("suspect"), keys.toDF("key"), ["key"], "left_anti"
    )
    return flagged.filter("NOT suspect").unionByName(false_positives).select("row.*")


def _flag_candidate_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each row as a ``row`` struct with its join ``key`` and a ``suspect`` flag for possible matches."""
    [key_name] = keys.columns
    n_pages = min(keys.count() * BITS_PER_KEY // _PAGE_BITS + 1, MAX_PAGES)
    bit_position = pmod(xxhash64("key"), lit(n_pages * _PAGE_BITS))
    page = floor(bit_position / _PAGE_BITS).alias("page")
    bit = (bit_position % _PAGE_BITS).cast("int")
    pages = keys.toDF("key").groupBy(page).agg(bitmap_construct_agg(bit).alias("bits"))

    keyed = rows.select(
        col(key_name).cast(keys.schema[key_name].dataType).alias("key"),
        struct("*").alias("row"),
    )
    byte = conv(F.hex(substr("bits", shiftright(bit, 3) + 1, lit(1))), 16, 10).cast(
        "int"
    )
    with_bitmap = keyed.select("*", page).join(broadcast(pages), "page", "left")
    return with_bitmap.select(
        "key", "row", getbit(byte, bit % 8).eqNullSafe(1).alias("suspect")
    )
