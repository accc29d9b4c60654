"""Near-duplicate detection for embeddings, partitioned into spherical k-means cells (Abbas et al., 2023).

The search also probes every cell whose boundary is within the threshold angle of a vector, so no pair is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    mode,
    pmod,
    size,
    when,
    xxhash64,
)

from topicloom.llm.links import collapse_duplicates, compare_in_tiles, assign_components
from topicloom.llm.spherical_kmeans import (
    iter_candidate_cells,
    fit_centroids,
    to_unit_vectors,
)
from topicloom.llm.storage import ScratchStorage, store
from topicloom.operators.arrays import split_to_lists
from topicloom.operators.joins import lookup_join

_CONTENT_KEY = ["digest", "checksum"]
_DISTRICT_PAIR_KEY = ["space", "first_district", "second_district"]


@dataclass(frozen=True)
class CellIndex:
    """Configuration for partitioning vectors into k-means cells.

    One centroid is used per ``vectors_per_cell`` distinct vectors, up to ``max_centroid_values`` values across all
    centroids. The cap bounds the broadcast size, and larger cells only require more blocks. Centroids are fitted on
    about ``sample_per_cell`` vectors each. Tasks multiply blocks of about ``block_vectors`` vectors, and each label's
    cells are grouped into buckets (*districts*) of about that size. These settings affect performance, not results.
    """

    vectors_per_cell: int = 256
    max_centroid_values: int = 1 << 23
    sample_per_cell: int = 64
    n_iterations: int = 4
    block_vectors: int = 1_024


def link_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.93, index: CellIndex = CellIndex()
) -> DataFrame:
    """Link vectors with the same ``label`` whose double-precision cosine similarity is at least ``threshold``.

    The result matches an all-pairs comparison. Cells reduce the work to the extent that the vectors are clustered.
    Within one cluster, or for a label spread uniformly over many dimensions, the cost is quadratic in the number
    of distinct vectors.

    Each input row (``vec_id``, ``embedding``, ``label``) produces one row with ``vec_id``, ``n_links`` (number of
    other rows linked directly), ``component_id`` (the smallest ``vec_id`` in its connected component) and ``kept``
    (whether the row has that ID). A row has no links if its ID, label or vector is null, or if the vector is empty,
    all zeros or contains a null or non-finite value. Rows with a null ID are kept. Vectors of different dimensions
    are never linked, and repeated rows are treated like any other duplicates. Other columns are ignored, and empty
    input produces an empty result.
    """
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_normalizable = is_finite & exists(vector, lambda value: value != 0)
    is_valid = col("vec_id").isNotNull() & col("label").isNotNull() & is_normalizable
    hashes = [
        when(is_valid, xxhash64(lit(name), "label", vector)).alias(name)
        for name in _CONTENT_KEY
    ]
    space = xxhash64("label", size(vector)).alias("space")
    hashed_df = embeddings.select(
        col("vec_id").cast("long").alias("id"), *hashes, space, vector.alias("vector")
    )

    def are_similar(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        dim = len(left["vector"][0])
        return (
            to_unit_vectors(left["vector"], dim)
            @ to_unit_vectors(right["vector"], dim).T
            >= threshold
        )

    with ScratchStorage(embeddings.sparkSession) as scratch:
        agg_exprs = (first(name).alias(name) for name in ("space", "vector"))
        nodes = scratch.store(
            collapse_duplicates(
                hashed_df.dropna(subset="digest"), _CONTENT_KEY, *agg_exprs
            )
        )
        candidates = _assign_district_pairs(nodes, threshold, index, scratch)
        matches = compare_in_tiles(
            candidates,
            _DISTRICT_PAIR_KEY,
            lit(1 / index.block_vectors),
            are_similar,
            scratch,
        )
        labelled = assign_components(
            hashed_df.select("id", *_CONTENT_KEY), _CONTENT_KEY, nodes, matches, scratch
        )
        return store(
            labelled.selectExpr(
                "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
            )
        )


def _assign_district_pairs(
    nodes: DataFrame, threshold: float, index: CellIndex, scratch: ScratchStorage
) -> DataFrame:
    """Replicate each vector for every pairing of its home district with a district that may contain a match.

    Similar vectors have each other's cells as candidates, so both are assigned to the same district pair. Vectors
    from the same district are compared only in that district's self-pair.
    """
    n_vectors, dim = nodes.agg(
        count("*"), coalesce(mode(size("vector"), True), lit(1))
    ).first()
    n_cells = (
        min(n_vectors // index.vectors_per_cell, index.max_centroid_values // dim) + 1
    )
    sample_modulus = max(n_vectors // (n_cells * index.sample_per_cell), 1)
    sample = scratch.store(
        nodes.filter(pmod("digest", lit(sample_modulus)) == 0).select("vector")
    )
    centroids = fit_centroids(sample, n_cells, dim, index.n_iterations)

    @arrow_udf("home long, reached array<long>")
    def assign_districts(vectors: pa.Array, n_districts: pa.Array) -> pa.Array:
        chunks = []
        for rows, home_cells, is_candidate in iter_candidate_cells(
            to_unit_vectors(vectors, dim), centroids, threshold
        ):
            counts, (vector_indices, cells) = n_districts[rows].to_numpy(), np.nonzero(
                is_candidate
            )
            district_mask = np.zeros_like(is_candidate)
            district_mask[vector_indices, cells % counts[vector_indices]] = True
            district_ids = split_to_lists(
                np.flatnonzero(district_mask) % len(centroids),
                district_mask.sum(axis=1),
            )
            chunks.append(
                pa.StructArray.from_arrays(
                    [home_cells % counts, district_ids], ["home", "reached"]
                )
            )
        return pa.concat_arrays(chunks)

    # Truncating vectors to the centroid dimension changes their angles, so longer vectors stay in a single district.
    n_districts = ceil(count("*") / index.block_vectors).alias("n_districts")
    district_counts = (
        nodes.filter(size("vector") <= dim).groupBy("space").agg(n_districts)
    )
    with_counts = lookup_join(
        nodes,
        scratch.store(district_counts.filter("n_districts > 1")),
        ["space"],
        "left",
    )
    districts = assign_districts("vector", coalesce("n_districts", lit(1))).alias(
        "districts"
    )
    assigned = scratch.store(
        with_counts.select("space", "node", "copies", "vector", districts)
    )
    home = col("districts.home")
    other = col("other")
    return assigned.withColumn("other", explode("districts.reached")).select(
        "space",
        least(home, other).alias("first_district"),
        greatest(home, other).alias("second_district"),
        "node",
        "copies",
        "vector",
        array_remove(array(home), other).alias("earlier"),
        lit(True).alias("at_home"),
        lit(False).alias("in_core"),
    )
