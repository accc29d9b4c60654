"""Exact similarity self-join on Jaccard distance (a metric) using recursive Voronoi partitioning.

The algorithm follows Jacox and Samet (TODS 2008) and Das Sarma et al. (VLDB 2014). Pivots partition a region into
cells. Each set is assigned to one *home* cell and replicated to every cell that, by the triangle inequality,
could be the home cell of a match. A set's home cell therefore contains all its matches, so cells can be
processed independently. Each cell is split recursively until it is small enough or stops shrinking.

Within a cell, a set is delta-encoded as its size and ``difference``, its symmetric difference with the pivot.
This preserves the symmetric difference between any two sets, and near-duplicates of the pivot store only their edits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from topicloom.llm.batches import (
    limit_arrow_batch_size,
    column_to_numpy,
    split_text_batches,
)
from topicloom.llm.links import (
    collapse_duplicates,
    compare_in_tiles,
    intersection_sizes,
    assign_components,
)
from topicloom.llm.neighbourhoods import find_neighbourhoods
from topicloom.llm.ragged import run_start_mask, find_runs, run_ids
from topicloom.llm.shingles import build_shingle_sets
from topicloom.llm.sieve import semi_join_keys, anti_join_keys
from topicloom.llm.storage import ScratchStorage, store
from topicloom.operators.arrays import splitmix64, split_to_lists
from topicloom.operators.joins import lookup_join
from topicloom.operators.ranking import top_per_group

# Approximate block size limits, in sets and in shingles. A task holds two blocks in memory at a time.
BLOCK_SETS = 1_024
BLOCK_SHINGLES = 1_000_000

# Stop splitting a cell that retains more than this fraction of its parent region.
_STALLED_SPLIT_RATIO = 0.75

_CONTENT_KEY = ["set_key", "checksum"]
_REGION_KEY = ["anchor", "path"]


@dataclass(frozen=True)
class JaccardSpace:
    """Jaccard metric space over shingle sets for a given similarity ``threshold``."""

    threshold: Fraction

    @property
    def reach(self) -> float:
        """Maximum distance between linked sets, padded so that rounding errors cannot drop a match."""
        return float(1 - self.threshold) + 1e-9

    @property
    def cell_radius(self) -> float:
        """Radius of a pivot's cell. Keeps the replication window below 1, the distance between disjoint sets."""
        return float(self.threshold) * 2 / 3

    def are_linked(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        """Check every left-right pair against the threshold using exact integer arithmetic."""
        intersection, union = _intersection_and_union_sizes(left, right)
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def split(
        self, sets: pa.RecordBatch, pivots: pa.RecordBatch
    ) -> tuple[np.ndarray, ...]:
        """Assign sets to cells and return the row, cell, ``at_home`` and ``in_core`` of each assignment.

        The last cell is the home cell for sets outside the radius of every pivot. A cell's core contains the sets
        within ``reach / 2`` of its pivot, so any two of them are linked.
        """
        intersection, union = _intersection_and_union_sizes(sets, pivots)
        distances = 1 - intersection / union
        min_dist = distances.min(axis=1, keepdims=True)
        home_cells = np.where(
            min_dist[:, 0] <= self.cell_radius,
            distances.argmin(axis=1),
            distances.shape[1],
        )
        in_window = distances <= np.minimum(
            min_dist + 2 * self.reach, self.cell_radius + self.reach
        )
        rows, cells = np.nonzero(
            np.hstack([in_window, min_dist >= self.cell_radius - self.reach])
        )
        core_cutoff = (1 + self.threshold) / 2
        in_core = np.pad(
            intersection * core_cutoff.denominator >= union * core_cutoff.numerator,
            [(0, 0), (0, 1)],
        )
        return rows, cells, cells == home_cells[rows], in_core[rows, cells]

    def spread_out(self, pivots: pa.RecordBatch) -> pa.RecordBatch:
        """Drop pivots that fall inside an earlier pivot's cell, since they would produce redundant cells."""
        intersection, union = _intersection_and_union_sizes(pivots, pivots)
        return pivots.filter(
            ~np.tril(1 - intersection / union <= self.cell_radius, -1).any(axis=1)
        )


def _intersection_and_union_sizes(
    left: pa.RecordBatch, right: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every left-right pair of sets."""
    lengths = (side["difference"].value_lengths().to_numpy() for side in (left, right))
    n_differing = np.add.outer(*lengths) - 2 * intersection_sizes(
        left["difference"], right["difference"]
    )
    n_common = (
        np.add.outer(
            column_to_numpy(left, "n_shingles"), column_to_numpy(right, "n_shingles")
        )
        - n_differing
    ) // 2
    return n_common, n_common + n_differing


def _symmetric_differences(left: pa.ListArray, right: pa.ListArray) -> pa.ListArray:
    """Return the row-wise symmetric difference of two arrays of sets, treating nulls as empty sets."""
    rows = np.concatenate([pc.list_parent_indices(side) for side in (left, right)])
    elements = np.concatenate([left.flatten(), right.flatten()])
    order = np.lexsort([elements, rows])
    starts, counts = find_runs(rows[order], elements[order])
    unmatched_indices = order[starts[counts == 1]]
    return split_to_lists(
        elements[unmatched_indices],
        np.bincount(rows[unmatched_indices], minlength=len(left)),
    )


def link_similar_documents(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    n_pivots: int = 16,
    leaf_size: int = 16,
) -> DataFrame:
    """Link all documents whose sets of word shingles have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, A-Z is lowercased, and shingles are compared as 64-bit fingerprints.
    Regions with more than ``leaf_size`` sets are partitioned using up to ``n_pivots`` pivots; neither setting
    affects the result. Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the
    minimum ``doc_id`` in its connected component) and ``n_links`` (the number of other rows directly linked to it).

    Text that is null or has no words has no shingles or links. Duplicate rows are linked like any other identical
    texts, and rows that share only a ``doc_id`` are separate documents. A row with a null ``doc_id`` has no links
    and a null ``component_id``. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    space = JaccardSpace(Fraction(threshold).limit_denominator(1_000_000))
    texts = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long").alias("id"), "text"
    )
    texts_with_id = texts.filter("id IS NOT NULL")
    with ScratchStorage(docs.sparkSession) as scratch:
        rows = scratch.store(
            _fingerprint_sets(texts, shingle_words, with_shingles=False)
        )
        max_missing = expr(
            f"n_shingles * {(1 - space.threshold).numerator} DIV {(1 - space.threshold).denominator}"
        )
        size_aggs = F.min("n_shingles").alias("n_shingles"), F.min(
            col("n_marks") - max_missing
        ).alias("n_needed")
        nodes = scratch.store(
            collapse_duplicates(
                rows.filter("id IS NOT NULL AND n_shingles > 0"),
                _CONTENT_KEY,
                *size_aggs,
            )
        )
        candidates = scratch.store(
            find_neighbourhoods(texts_with_id, nodes, shingle_words).join(nodes, "node")
        )
        assignments = scratch.store(_initial_assignments(candidates, scratch))
        members = scratch.store(
            _initial_members(texts_with_id, assignments, shingle_words)
        )
        leaves = _partition_recursively(members, space, n_pivots, leaf_size, scratch)
        link_summaries = compare_in_tiles(
            leaves, _REGION_KEY, _block_load(), space.are_linked, scratch
        )
        rows = rows.withColumn("set_key", when(col("id").isNotNull(), col("set_key")))
        labelled = assign_components(rows, _CONTENT_KEY, nodes, link_summaries, scratch)
        return store(
            labelled.select(
                col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
            )
        )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Deduplicate documents, keeping the full row with the minimum ``doc_id`` in each connected component.

    Unlinked documents are kept, including those with no text or ``doc_id``. Rows that share a retained ``doc_id``
    are deduplicated by text. ``settings`` are passed to ``link_similar_documents``.
    """
    groups = (
        link_similar_documents(docs, **settings)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_stats = groups.agg(
        F.max(expr("doc_id = component_id")).alias("kept"), count("*").alias("n_rows")
    )
    duplicate_ids = store(id_stats.filter("NOT kept OR n_rows > 1"))
    duplicate_groups = semi_join_keys(
        docs, duplicate_ids.filter("kept").select("doc_id")
    ).groupBy("doc_id", "text")
    deduplicated = duplicate_groups.agg(
        min_by(struct("*"), to_json(struct("*"))).alias("row")
    ).select("row.*")
    return anti_join_keys(docs, duplicate_ids.select("doc_id")).union(deduplicated)


def _block_load() -> Column:
    return greatest(lit(1 / BLOCK_SETS), col("n_shingles") / BLOCK_SHINGLES)


def _fingerprint_sets(texts: DataFrame, width: int, with_shingles: bool) -> DataFrame:
    """Compute a fingerprint (two 64-bit sums) and size statistics for each text's shingle set."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "set_key": sets.keys(),
                    "checksum": sets.totals(splitmix64(sets.shingles)),
                    "n_shingles": sets.sizes,
                    "n_marks": sets.totals(
                        run_start_mask(run_ids(sets.sizes), sets.marks())
                    ),
                    **(
                        {
                            "shingles": split_to_lists(
                                sets.shingles.view(np.int64), sets.sizes
                            )
                        }
                        if with_shingles
                        else {}
                    ),
                }
            )

    schema = "id long, set_key long, checksum long, n_shingles long, n_marks long"
    return texts.mapInArrow(
        fingerprint_batches,
        f"{schema}, shingles array<long>" if with_shingles else schema,
    )


def _initial_assignments(candidates: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Explode candidates into one row per neighbourhood, listing the preceding anchors in ``earlier``.

    A pair is compared only in the first neighbourhood it shares. A neighbourhood is therefore pruned if it has
    a single member, or if all its members share a different first neighbourhood.
    """
    assignments = candidates.select("*", posexplode("anchors").alias("place", "anchor"))
    first_anchor = col("anchors")[0]
    has_new_pair = (count("*") > 1) & (
        (F.min(first_anchor) < F.max(first_anchor)) | (F.max("place") == 0)
    )
    active_anchors = (
        assignments.groupBy("anchor")
        .agg(has_new_pair.alias("useful"))
        .filter("useful")
        .select("anchor")
    )
    filtered = lookup_join(
        assignments, scratch.store(active_anchors), ["anchor"], "left_semi"
    )
    return filtered.select(
        "anchor",
        *_CONTENT_KEY,
        "id",
        "node",
        "copies",
        F.slice("anchors", 1, "place").alias("earlier"),
    )


def _initial_members(texts: DataFrame, assignments: DataFrame, width: int) -> DataFrame:
    """Join each assignment to its shingle set. With no pivot yet, ``difference`` is the full set."""
    sets = _fingerprint_sets(
        semi_join_keys(texts, assignments.select("id")), width, with_shingles=True
    )
    sets = sets.select(
        *_CONTENT_KEY, "n_shingles", col("shingles").alias("difference")
    ).dropDuplicates(_CONTENT_KEY)
    defaults = {"path": lit(""), "at_home": lit(True), "in_core": lit(False)}
    return (
        assignments.join(sets, _CONTENT_KEY)
        .drop(*_CONTENT_KEY, "id")
        .withColumns(defaults)
    )


def _partition_recursively(
    members: DataFrame,
    space: JaccardSpace,
    n_pivots: int,
    leaf_size: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Partition regions level by level and return the leaf cells' members, skipping cells with only replicas."""
    members = members.withColumn("parent_size", lit(None).cast("long"))
    leaves = []
    while True:
        size = count("*")
        has_shrunk = coalesce(
            size <= _STALLED_SPLIT_RATIO * F.min("parent_size"), lit(True)
        )
        regions = members.groupBy(*_REGION_KEY).agg(
            size.alias("size"),
            ceil(F.sum(_block_load())).alias("n_slices"),
            F.max("at_home").alias("inhabited"),
            ((size > leaf_size) & has_shrunk).alias("divisible"),
        )
        non_leaves = scratch.store(regions.filter("divisible OR NOT inhabited"))
        leaves.append(
            lookup_join(
                members, non_leaves.select(*_REGION_KEY), _REGION_KEY, "left_anti"
            )
        )
        splittable = non_leaves.filter("inhabited").select(
            *_REGION_KEY, "size", "n_slices"
        )
        if splittable.count() == 0:
            return reduce(DataFrame.unionByName, leaves).drop("parent_size")
        members = scratch.store(
            _partition_regions(
                lookup_join(members, splittable, _REGION_KEY), space, n_pivots
            )
        )


def _partition_regions(
    members: DataFrame, space: JaccardSpace, n_pivots: int
) -> DataFrame:
    """Split each region once. To handle any region size, hash it into slices and replicate the pivots to each."""
    sampled = top_per_group(
        members, _REGION_KEY, [xxhash64("path", "difference"), "node"], n_pivots
    )
    slice_ids = explode(sequence(lit(0), col("n_slices") - 1))
    # Rename the columns to avoid ambiguous references, since both sides of the cogroup derive from one DataFrame.
    pivots = sampled.select(
        *_REGION_KEY, slice_ids, "rank", struct("n_shingles", "difference")
    )
    pivots = pivots.toDF("of", "within", "part", "rank", "pivot").groupBy(
        "of", "within", "part"
    )
    sliced = members.withColumns(
        {"slice": pmod(xxhash64("node"), "n_slices"), "parent_size": col("size")}
    )
    sliced = sliced.drop("size", "n_slices")

    def assign_cells(member_rows: pa.Table, pivot_rows: pa.Table) -> pa.Table:
        sets = pa.concat_batches(member_rows.to_batches())
        centres = space.spread_out(
            pa.RecordBatch.from_struct_array(
                pivot_rows.sort_by("rank")["pivot"].combine_chunks()
            )
        )
        rows, cells, at_home, in_core = space.split(sets, centres)
        assigned = sets.take(rows)
        pivot_diffs = centres["difference"].take(
            pa.array(cells, mask=cells == len(centres))
        )
        updates = {
            "path": pc.binary_join_element_wise(
                assigned["path"], pa.array(cells).cast(pa.string()), "/"
            ),
            "difference": _symmetric_differences(assigned["difference"], pivot_diffs),
            "at_home": at_home & column_to_numpy(assigned, "at_home"),
            "in_core": in_core,
        }
        return pa.table(
            {name: updates.get(name, assigned[name]) for name in assigned.column_names}
        )

    cogrouped = sliced.groupBy(*_REGION_KEY, "slice").cogroup(pivots)
    return cogrouped.applyInArrow(assign_cells, sliced.schema.toNullable()).drop(
        "slice"
    )
