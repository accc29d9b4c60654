"""Connected components by alternating small-star and large-star steps (Kiveris et al., SoCC 2014)."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, lit

from topicloom.llm.batches import column_to_numpy
from topicloom.llm.storage import ScratchStorage
from topicloom.operators.joins import lookup_join

_BATCHES_PER_CONTRACTION = 100


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in the connected component of each node ``0 .. n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def connected_components(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node ID in its component.

    ``edges`` must have two non-null long columns and should be materialized. Each task first contracts its edges
    locally. Later iterations use partial aggregation and salted joins to handle skew from high-degree nodes.
    """
    edge_cols = edges.columns
    links = edges.select(
        greatest(*edge_cols).alias("node"), least(*edge_cols).alias("root")
    ).filter("node != root")
    links = scratch.store(
        links.repartitionByRange("root", "node").mapInArrow(
            _contract_edges, "node long, root long"
        )
    )
    while not _is_star_forest(links):
        links = scratch.store(
            _large_star(scratch.store(_small_star(links, scratch)), scratch)
        )
    return links


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.concat_batches(batch_group)
        nodes, indices = np.unique(
            [column_to_numpy(edges, "node"), column_to_numpy(edges, "root")],
            return_inverse=True,
        )
        roots = nodes[find_component_roots(len(nodes), *indices.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node", lit(1).alias("leaf")).union(
        edges.select("root", lit(0))
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("leaf").alias("leaf"), count("*").alias("degree")
    )
    return node_stats.filter("leaf = 1 AND degree > 1").count() == 0


def _find_parents(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    return scratch.store(edges.groupBy("node").agg(F.min("root").alias("parent")))


def _small_star(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    parents = _find_parents(edges, scratch)
    rewired_edges = (
        lookup_join(edges, parents, ["node"])
        .filter("root != parent")
        .select("root", "parent")
    )
    return parents.union(rewired_edges).toDF("node", "root")


def _large_star(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    with_parents = lookup_join(
        edges, _find_parents(edges, scratch).toDF("root", "parent"), ["root"], "left"
    )
    return with_parents.select(
        "node", coalesce("parent", "root").alias("root")
    ).distinct()
