"""Spherical k-means (Dhillon and Modha, Machine Learning 2001), using unit centroids and cosine similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode, xxhash64

from topicloom.llm.batches import column_to_numpy
from topicloom.llm.ragged import run_ids, expand_ranges
from topicloom.llm.sampling import sample_by_hash
from topicloom.operators.arrays import matrix_to_lists, sum_rows_by

_MAX_PRODUCT_ELEMENTS = 1 << 22
_ROUNDING_TOLERANCE = 1e-6


def to_unit_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack finite vectors, truncated or zero-padded to ``width``, and L2-normalize the nonzero rows."""
    lengths = vectors.value_lengths().to_numpy()
    positions = expand_ranges(0, lengths)
    matrix = np.zeros((len(vectors), width))
    matrix[run_ids(lengths)[positions < width], positions[positions < width]] = (
        vectors.flatten().to_numpy()[positions < width]
    )
    return _normalize_rows(matrix)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=0.5)


def find_nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's ``k`` nearest centroids, sorted by index."""
    k = min(k, len(centroids))
    chunk_size = max(_MAX_PRODUCT_ELEMENTS // len(centroids), 1)
    cells = np.empty((len(unit_vectors), k), np.int64)
    for start in range(0, len(unit_vectors), chunk_size):
        cosines = (
            unit_vectors[start : start + chunk_size].astype(np.float32) @ centroids.T
        )
        cells[start : start + chunk_size] = np.argpartition(cosines, -k, axis=1)[:, -k:]
    return np.sort(cells, axis=1)


def iter_candidate_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, min_cosine: float
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield row slices with each row's assigned cell and a mask of cells that may contain a ``min_cosine`` match.

    Every other cell lies entirely beyond the bisecting hyperplane between its centroid and the assigned centroid.
    A cell is pruned if the row's angle to that hyperplane exceeds the angle corresponding to ``min_cosine``.
    """
    centroids, chunk_size = centroids.astype(np.float64), max(
        _MAX_PRODUCT_ELEMENTS // len(centroids), 1
    )
    sq_norms = (centroids**2).sum(axis=1)
    max_sine = np.sqrt(1 - np.clip(min_cosine, 0, 1) ** 2)
    for start in range(0, len(unit_vectors), chunk_size):
        rows = slice(start, start + chunk_size)
        cosines = unit_vectors[rows] @ centroids.T
        nearest = cosines.argmax(axis=1)
        distances = np.sqrt(
            (
                sq_norms[nearest, None]
                + sq_norms
                - 2 * centroids[nearest] @ centroids.T
            ).clip(min=0)
        )
        yield rows, nearest, cosines.max(
            axis=1, keepdims=True
        ) - cosines <= max_sine * distances + _ROUNDING_TOLERANCE


def fit_centroids(
    sample: DataFrame, n_cells: int, width: int, n_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on the materialized ``vector`` column, using sampled vectors as initial centroids."""
    seeds = (
        sample_by_hash(sample, xxhash64("vector"), n_cells)
        .toArrow()["vector"]
        .combine_chunks()
    )
    centroids = to_unit_vectors(seeds, width).astype(np.float32)

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape)
        for batch in batches:
            unit_vectors = to_unit_vectors(batch["vector"], width)
            sums += sum_rows_by(
                find_nearest_cells(unit_vectors, centroids, 1)[:, 0],
                unit_vectors,
                len(centroids),
            )
        cells = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch({"cell": cells, "sums": matrix_to_lists(sums[cells])})

    for _ in range(n_iterations if len(centroids) else 0):
        partial_sums = sample.mapInArrow(
            sum_by_cell, "cell long, sums array<double>"
        ).select("cell", posexplode("sums"))
        totals = (
            partial_sums.groupBy("cell", "pos").agg(F.sum("col").alias("sum")).toArrow()
        )
        centroids[column_to_numpy(totals, "cell"), column_to_numpy(totals, "pos")] = (
            column_to_numpy(totals, "sum")
        )
        centroids = _normalize_rows(centroids)
    return centroids
