"""Test embedding deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.brute_force import label_components
from tests.llm.samples import with_clashing_columns
from topicloom.llm.embedding_dedup import CellIndex, link_similar_vectors


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "index", [CellIndex(), CellIndex(vectors_per_cell=30, block_vectors=25)]
)
def test_components_and_link_counts_match_brute_force(spark, index):
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.normal(size=(60, 32)))[
        np.r_[rng.integers(0, 60, 300), np.zeros(200, int)]
    ]
    vectors = l2_normalize(centroids + rng.normal(0, 0.045, centroids.shape))
    vectors[-40:], labels, ids = (
        vectors[-1],
        rng.integers(0, 2, 500),
        rng.permutation(500).tolist(),
    )
    pairs = np.argwhere(
        np.triu((vectors @ vectors.T >= 0.93) & (labels == labels[:, None]), 1)
    ).tolist()
    expected = [
        (vec_id, n, root, vec_id == root)
        for vec_id, (root, n) in zip(ids, label_components(ids, pairs))
    ]
    rows = list(zip(ids, (3 * vectors).tolist(), labels.tolist()))
    assert_same_rows(
        link_similar_vectors(make_embeddings_df(spark, rows), index=index), expected
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(4_000, 64)))
    noise = rng.normal(size=(4_000, 64))
    orthogonal = l2_normalize(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    cosines = np.repeat([0.930001, 0.929999], [3_000, 1_000])[:, None]
    vectors = np.vstack(
        [base_vectors, cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    rows = [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    duplicates_df = link_similar_vectors(
        make_embeddings_df(spark, rows), index=CellIndex(vectors_per_cell=16)
    ).filter("NOT kept")
    links = collect_tuples(duplicates_df.select("component_id", "vec_id"))
    assert set(links) <= {(i, i + 4_000) for i in range(3_000)}
    assert len(links) >= 0.99 * 3_000


def test_near_duplicate_cluster_spanning_many_cells_keeps_all_links(spark):
    vectors = 1 + np.random.default_rng(2).normal(0, 0.05, (1_500, 64))
    rows = [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    result_df = link_similar_vectors(
        make_embeddings_df(spark, rows),
        index=CellIndex(vectors_per_cell=16, block_vectors=200),
    )
    assert_same_rows(result_df, [(i, 1_499, 0, i == 0) for i in range(1_500)])


@pytest.mark.parametrize("threshold", [0.93, -0.2])
def test_finds_all_links_across_cell_boundaries_with_mixed_dimensions(spark, threshold):
    rng, vectors, expected = np.random.default_rng(3), [], []
    for shape in (500, 3), (200, 2), (300, 5):
        unit_vectors = l2_normalize(rng.normal(size=shape))
        vectors += unit_vectors.tolist()
        expected += (
            (unit_vectors @ unit_vectors.T >= threshold).sum(axis=1) - 1
        ).tolist()
    embeddings_df = make_embeddings_df(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors)]
    )
    result_df = link_similar_vectors(
        embeddings_df, threshold, CellIndex(vectors_per_cell=8, block_vectors=25)
    )
    assert_same_rows(result_df.select("vec_id", "n_links"), list(enumerate(expected)))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 0),
        (23, [1.0, 0.0], 1),
    ]
    rows += [(None, [1.0, 0.0], 0)]
    duplicates = [(30, [1e300, 0.0], 0), (31, [1e-300, 0.0], 0), (31, [1e-300, 0.0], 0)]
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 2, 30, row[0] == 30) for row in duplicates
    ]
    assert_same_rows(
        link_similar_vectors(make_embeddings_df(spark, rows + duplicates)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(link_similar_vectors(make_embeddings_df(spark, []))) == []
