"""Tiled pairwise comparison and connected component labelling, shared by the two similarity operators.

Exact duplicates are collapsed into one *node*, with the row count in ``copies``. Each task aggregates its links
into *link summaries*: one row per linked node with its ``n_links`` and a ``root`` in the same component. This
avoids writing out individual pairs.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from topicloom.llm.batches import column_to_numpy, align_batches_to_groups
from topicloom.llm.components import connected_components, find_component_roots
from topicloom.llm.ragged import find_runs, run_ids
from topicloom.llm.storage import ScratchStorage
from topicloom.operators.joins import lookup_join

Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]

_MATRIX_CELLS = 1 << 21


def collapse_duplicates(
    df: DataFrame, content_key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Create one node per ``content_key`` with the minimum ``id``. Materialize the result for stable node IDs."""
    nodes = df.groupBy(*content_key).agg(
        F.min("id").alias("id"), count("*").alias("copies"), *extra_aggs
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of every left-right pair by multiplying incidence matrices in chunks."""
    sets = pa.concat_arrays([left, right])
    elements = sets.flatten().to_numpy()
    order = np.argsort(elements)
    _, element_counts = find_runs(elements[order])
    rows = run_ids(sets.value_lengths().to_numpy())[order]
    left_counts = np.bincount(
        run_ids(element_counts)[rows < len(left)], minlength=len(element_counts)
    )
    on_both_sides = (left_counts > 0) & (left_counts < element_counts)
    rows = rows[np.repeat(on_both_sides, element_counts)]
    columns = run_ids(element_counts[on_both_sides])

    sizes = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(on_both_sides.sum())
    chunk_width = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_columns, chunk_width):
        entries = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        chunk = np.zeros((len(sets), min(chunk_width, n_columns - start)), np.float32)
        chunk[rows[entries], columns[entries] - start] = 1
        sizes += (chunk[: len(left)] @ chunk[len(left) :].T).astype(np.int64)
    return sizes


def compare_in_tiles(
    members: DataFrame,
    cell_key: Sequence[str],
    load: Column,
    are_linked: Comparison,
    scratch: ScratchStorage,
) -> DataFrame:
    """Compare members pairwise within each cell and return the link summaries.

    Each cell is hashed into blocks with a total ``load`` of about 1. A task holds one tile (a pair of blocks) at a
    time, so cells can be any size. Materialize ``members`` with ``node``, ``copies``, the ``are_linked`` inputs and:

    - ``at_home``: whether the member's links are counted in this cell; if false, it is a replica used for matching;
    - ``earlier``: a list of keys; pairs that share a key are compared elsewhere and skipped here;
    - ``in_core``: core members of a cell are known to be linked, so comparisons between them are skipped.
    """
    # Core links are counted without enumerating pairs, so exclude members that may have been compared elsewhere.
    in_core = col("in_core") & (F.size("earlier") == 0)
    load = least(load, lit(1.0))
    layouts = members.groupBy(*cell_key).agg(
        ceil(F.sum(when(in_core, 0).otherwise(load))).alias("rim_blocks"),
        ceil(F.sum(when(in_core, load).otherwise(0))).alias("core_blocks"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        F.min(when(in_core, col("node"))).alias("core_root"),
    )
    layouts = scratch.store(layouts.filter("rim_blocks > 1 OR core_blocks > 0"))
    with_layout = lookup_join(members, layouts, cell_key, "left").fillna(
        {"rim_blocks": 1, "core_blocks": 0}
    )
    core_links = when(col("at_home"), col("core_copies") - col("copies")).otherwise(0)
    core_summaries = with_layout.filter(in_core).select("node", core_links, "core_root")

    non_core_blocks = col("rim_blocks")
    core_blocks = col("core_blocks")
    node_hash = xxhash64("node")
    block = when(in_core, non_core_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, non_core_blocks)
    )
    n_paired_blocks = when(in_core, non_core_blocks).otherwise(
        non_core_blocks + core_blocks
    )
    paired_block = explode(
        when(n_paired_blocks > 0, sequence(lit(0), n_paired_blocks - 1))
    )
    replicated = with_layout.select(
        *members.columns, block.alias("block"), paired_block.alias("partner")
    )
    replicated = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    tile_key = [*cell_key, "low", "high"]

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, tile_key):
            tiles = zip(*find_runs(*(column_to_numpy(batch, key) for key in tile_key)))
            if results := [
                _compare_tile(batch.slice(start, size), are_linked)
                for start, size in tiles
                if size > 1
            ]:
                yield pa.record_batch(
                    list(np.hstack(results)), names=["node", "n_links", "root"]
                )

    tiled = replicated.repartition(*tile_key).sortWithinPartitions(*tile_key, "block")
    return tiled.mapInArrow(
        compare_batches, "node long, n_links long, root long"
    ).union(core_summaries)


def _compare_tile(tile: pa.RecordBatch, are_linked: Comparison) -> np.ndarray:
    blocks, nodes, copies = (
        column_to_numpy(tile, name) for name in ("block", "node", "copies")
    )
    left_end = np.searchsorted(blocks, tile["low"][0].as_py(), "right")
    right_start = np.searchsorted(blocks, tile["high"][0].as_py())
    left, right = tile[:left_end], tile[right_start:]
    if not len(left) or not len(right):
        return np.empty((3, 0), np.int64)
    adjacency = are_linked(left, right) & (
        intersection_sizes(left["earlier"], right["earlier"]) == 0
    )
    src, dst = np.nonzero(adjacency if right_start else np.triu(adjacency, 1))
    dst = dst + right_start
    n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    roots = nodes[find_component_roots(len(tile), src, dst)]
    return np.stack(
        [nodes, n_links.astype(np.int64) * column_to_numpy(tile, "at_home"), roots]
    )[:, n_links > 0]


def assign_components(
    df: DataFrame,
    content_key: Sequence[str],
    nodes: DataFrame,
    link_summaries: DataFrame,
    scratch: ScratchStorage,
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` (the component's minimum ``id``). Rows without a node are singletons."""
    link_summaries = scratch.store(link_summaries)
    roots = connected_components(link_summaries.select("node", "root"), scratch)
    link_counts = link_summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = (zeroifnull("n_links") + col("copies") - 1).alias("n_links")
    node_stats = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
    node_stats = node_stats.select(
        *content_key, "id", coalesce("root", "node").alias("root"), n_links
    )
    linked_nodes = scratch.store(node_stats.filter("n_links > 0"))
    component_ids = scratch.store(
        linked_nodes.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    labels = scratch.store(
        lookup_join(linked_nodes, component_ids, ["root"]).drop("root", "id")
    )
    defaults = {
        "n_links": zeroifnull("n_links"),
        "component_id": coalesce("component_id", "id"),
    }
    return lookup_join(df, labels, content_key, "left").withColumns(defaults)
