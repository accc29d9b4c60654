"""Mix sources to target weights by capped water-filling, using only built-in DataFrame functions.

There is no limit on the number of sources: their table stays distributed, and only totals reach the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from topicloom.llm.storage import ScratchStorage, store
from topicloom.operators.joins import lookup_join
from topicloom.operators.ranking import number_rows

# Passes and bits per pass of the radix search over sampling hashes. Limits window partitions to 4,096 rows.
_DRAW_STEPS = 3
_STEP_BITS = 12


@dataclass(frozen=True)
class Recipe:
    """Configuration for how much to sample from each source.

    ``weights`` is either a mapping from source name to weight, which excludes unlisted sources, or a sequence
    cycled over the sources in code point order, nulls last. The mix targets ``budget`` times the word count of
    the corpus, with each source capped at ``max_epochs`` times its own word count.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_epochs: float = 2
    seed: int = 0


def count_words(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def allocate_copies(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """Compute the number of copies of each document in the mix.

    Every document gets one copy per whole epoch of its source's target. To fill the remainder, documents get one
    extra copy in seeded random order while that brings the total closer, so a source misses its target by at
    most half a document. Sampling depends on ``doc_id`` and the seed, never on the partitioning.

    Returns one row per input row with ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target``
    (the source's target word count), ``copies`` and ``taken`` (``size`` times ``copies``). A null text has size 0,
    and null is treated as a regular source. A source without words gets no copies. Rows of a source with the same
    ``doc_id``, including null, count separately but get the same number of copies. If the budget exceeds the caps,
    every weighted source contributes its cap. Other columns are ignored, and empty input produces an empty result.
    """
    doc_sizes = store(_document_sizes(docs))
    planned = lookup_join(
        doc_sizes, _build_sampling_plan(doc_sizes, recipe), ["source_key"]
    ).withColumn("copies", _copy_count("doc_id", recipe.seed))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return planned.select(
        "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
    )


def mix_documents(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """Replicate each row by the copy count that ``allocate_copies`` assigns it, preserving all columns."""
    with ScratchStorage(docs.sparkSession) as scratch:
        plan = _build_sampling_plan(scratch.store(_document_sizes(docs)), recipe)
    planned = lookup_join(
        docs.select(_source_key(), struct("*").alias("row")), plan, ["source_key"]
    )
    exploded_copies = explode(
        array_repeat(lit(0), _copy_count("row.doc_id", recipe.seed).cast("int"))
    )
    return planned.select("row", exploded_copies).select("row.*")


def _source_key() -> Column:
    """Encode the source as a non-null join key that sorts the null source last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
        "source_key"
    )


def _document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", "source", _source_key(), count_words("text").alias("size")
    )


def _sampling_hash(id_col: str, seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), id_col), 64 - _DRAW_STEPS * _STEP_BITS
    )


def _copy_count(id_col: str, seed: int) -> Column:
    return col("whole_epochs") + (_sampling_hash(id_col, seed) < col("cutoff")).cast(
        "long"
    )


def _build_sampling_plan(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each source's ``target``, ``whole_epochs`` and the hash cutoff below which documents get an extra copy."""
    with ScratchStorage(doc_sizes.sparkSession) as scratch:
        sources = doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        targets = water_fill(
            scratch.store(_with_weights(sources, recipe.weights)),
            recipe.budget,
            recipe.max_epochs,
        )
        targets = targets.select("source_key", "source_size", "target")
        targets = targets.withColumn(
            "whole_epochs", zeroifnull(floor(try_divide("target", "source_size")))
        )
        remainders = targets.select(
            "source_key", expr("target - whole_epochs * source_size AS wanted")
        )
        doc_hashes = doc_sizes.select(
            "source_key", "size", _sampling_hash("doc_id", recipe.seed).alias("draw")
        )
        cutoffs = _find_cutoffs(doc_hashes, remainders.filter("wanted > 0"), scratch)
        return store(targets.join(cutoffs, "source_key", "left").fillna({"cutoff": 0}))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_index = (col("place") % len(weights)).cast("int")
    numbered = number_rows(sources, ["source_key"], "place").rows
    return numbered.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), weight_index)
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column to ``sources``, which must be materialized and have ``source_size`` and ``weight``.

    Each target is the source's weight times a common level, up to its cap. Each iteration clamps the sources that
    have reached their cap and raises the level to redistribute the excess, until no more sources are capped.
    """
    cap = max_epochs * col("source_size").cast("double")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = level * weight >= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, level * weight))
        level = next_level


def _find_cutoffs(
    doc_hashes: DataFrame, remainders: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Use a radix search to find the hash at which each source's cumulative word count reaches ``wanted``."""
    search_state = remainders.withColumn("prefix", lit(0).cast("long"))
    window = Window.partitionBy("source_key").orderBy("prefix")
    for step in reversed(range(_DRAW_STEPS)):
        hash_prefix = shiftright("draw", step * _STEP_BITS)
        candidates = lookup_join(
            doc_hashes,
            search_state.select("source_key", "wanted", "prefix"),
            ["source_key"],
        )
        candidates = candidates.filter(
            shiftright(hash_prefix, _STEP_BITS) == col("prefix")
        )
        bins = candidates.groupBy(
            "source_key", "wanted", hash_prefix.alias("prefix")
        ).agg(F.sum("size").alias("size"))
        bins = bins.withColumn(
            "wanted", col("wanted") - (F.sum("size").over(window) - col("size"))
        )
        search_state = scratch.store(bins.filter("wanted > 0 AND wanted <= size"))
    return search_state.select(
        "source_key",
        (col("prefix") + expr("2 * wanted >= size").cast("long")).alias("cutoff"),
    )
