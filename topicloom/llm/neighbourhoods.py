"""Blocking for the Jaccard join: overlapping neighbourhoods such that every similar pair shares at least one.

Unrelated texts are all at distance 1 from one another, so pivots sampled from the whole corpus partition them no
better than chance, and every window would contain every text. Pivots are only effective among texts that share
shingles, and this module finds those groups.

Shingles are ordered globally: by the number of sets containing them, binned in powers of two, then by *anchor*,
the smallest key among those sets. If two sets have similarity ``t``, each has at least ``t`` times its size in
shingles from their first common one onwards (prefix filtering, Chaudhuri et al., ICDE 2006). So a set is assigned
to the neighbourhood of each anchor from which that many of its shingles remain. Any ordering is exact as long as
all sets use the same one, so truncated shingle hashes (*marks*) and sampled counts do not affect correctness.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64

from topicloom.llm.batches import buffer_chunks, column_to_numpy, split_text_batches
from topicloom.llm.ragged import run_start_mask, find_runs, stable_argsort
from topicloom.llm.shingles import build_shingle_sets
from topicloom.operators.arrays import (
    concat_binary,
    run_offsets,
    split_to_binary,
    split_to_lists,
)

POSTINGS_PER_BUCKET = 3_000_000

# Skew handling: shingles that are frequent in the sample are salted, and heavily duplicated sets are shuffled once.
SAMPLE_ONE_IN = 1_000
HOT_SAMPLE_COUNT = 8
HOT_COPIES = 100
# Both hot-key lists are shipped to every task, so each is limited to this many of the most frequent keys.
MAX_HOT = 500_000

_SENDER_DTYPE = np.dtype([("set_key", "<i8"), ("n_marks", "<u4")])
_COUNT_DTYPE = np.dtype(
    [("set_key", "<i8"), ("level", "u1"), ("anchor", "<i8"), ("count", "<u4")]
)
_HOT_LEVEL = 255
_SCATTER_BYTES = 4 << 20


def find_neighbourhoods(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Return ``node`` and its ``anchors`` in ascending order for every set that may be similar to a different set.

    ``texts`` has non-null ``id`` and ``text``. ``nodes`` is materialized and has each distinct set's ``node``, ``id``,
    ``copies``, ``set_key``, ``n_shingles`` and ``n_needed`` (how many truncated hashes a similar set must share).
    """
    n_buckets = (
        nodes.agg(F.sum("n_shingles")).first()[0] or 0
    ) // POSTINGS_PER_BUCKET + 1
    sender_ids = _collect_hot_keys(nodes.select("set_key", "id", "copies"), HOT_COPIES)
    counter = _SharedShingleCounter(
        width,
        n_buckets,
        _collect_hot_keys(_count_sampled_shingles(texts, width), HOT_SAMPLE_COUNT),
        sender_ids,
    )
    buckets = texts.mapInArrow(
        counter.scatter, "bucket long, records binary, marks binary"
    ).groupBy("bucket")
    shared_counts = buckets.applyInArrow(
        lambda bucket: counter.tally(bucket), "bucket long, records binary"
    )
    min_overlaps = nodes.select(
        pmod("set_key", lit(n_buckets)).alias("bucket"), "set_key", "node", "n_needed"
    )
    cogrouped = min_overlaps.groupBy("bucket").cogroup(shared_counts.groupBy("bucket"))
    return cogrouped.applyInArrow(_choose_anchors, "node long, anchors array<long>")


def _count_sampled_shingles(texts: DataFrame, width: int) -> DataFrame:
    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "mark": sets.marks().astype(np.int64),
                    "set_key": sets.keys().repeat(sets.sizes),
                }
            )

    sample = texts.where(pmod(xxhash64("id"), lit(SAMPLE_ONE_IN)) == 0)
    postings = sample.mapInArrow(emit_postings, "mark long, set_key long")
    return postings.groupBy("mark").agg(
        F.min("set_key").alias("anchor"), count("*").alias("count")
    )


def _collect_hot_keys(counts: DataFrame, min_count: int) -> pd.Series:
    """Collect the top ``MAX_HOT`` (key, value, count) rows with count >= ``min_count``, as values indexed by key."""
    key_col, value_col, count_col = counts.columns
    table = (
        counts.where(col(count_col) >= min_count)
        .orderBy(desc(count_col), key_col)
        .limit(MAX_HOT)
        .toArrow()
    )
    values_by_key = pd.Series(
        column_to_numpy(table, value_col), column_to_numpy(table, key_col)
    )
    return values_by_key[~values_by_key.index.duplicated()]


@dataclass(frozen=True)
class _SharedShingleCounter:
    """Map and reduce steps that count each set's shared shingles by frequency level and anchor."""

    width: int
    n_buckets: int
    hot_anchors: pd.Series
    senders: pd.Series

    def scatter(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition the truncated hashes into buckets by each shingle's low bits, or by set key for hot shingles."""
        for chunks in buffer_chunks(batches, _SCATTER_BYTES):
            hashes, set_keys, partition_keys = map(
                np.concatenate, zip(*map(self._postings, chunks))
            )
            is_hot = self.hot_anchors.index.get_indexer(hashes.astype(np.int64)) >= 0
            buckets = np.where(is_hot, set_keys, partition_keys) % self.n_buckets
            order = stable_argsort(buckets)
            buckets = buckets[order]
            set_keys = set_keys[order]
            starts, n_hashes = find_runs(buckets, set_keys)
            senders = _pack_buckets(
                _SENDER_DTYPE, [set_keys[starts], n_hashes], buckets[starts]
            )
            yield senders.append_column(
                "marks", split_to_binary(hashes[order], find_runs(buckets)[1])
            )

    def _postings(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sets = build_shingle_sets(batch["text"], self.width)
        ids = column_to_numpy(batch, "id")
        keys, sender_ids = sets.keys(), ids.copy()
        hot_idx = self.senders.index.get_indexer(keys)
        sender_ids[hot_idx >= 0] = self.senders.to_numpy()[hot_idx[hot_idx >= 0]]
        is_sender = (sender_ids == ids) & ~pd.MultiIndex.from_arrays(
            [keys, ids]
        ).duplicated()
        emit_mask = np.repeat(is_sender, sets.sizes)
        return (
            sets.marks()[emit_mask],
            keys.repeat(sets.sizes)[emit_mask],
            sets.shingles[emit_mask].astype(np.uint32),
        )

    def tally(self, bucket: pa.Table) -> pa.Table:
        """Count the shared shingle hashes in one bucket by set, frequency level and anchor."""
        senders = concat_binary(bucket["records"], _SENDER_DTYPE)
        hashes = concat_binary(bucket["marks"], np.uint32)
        order = stable_argsort(hashes)
        hashes = hashes[order]
        is_first = run_start_mask(hashes)
        is_candidate = ~(is_first & np.append(is_first[1:], True))
        is_candidate |= (
            pd.Series(hashes, copy=False)
            .isin(self.hot_anchors.index.astype(np.uint32))
            .to_numpy()
        )
        sender_idx = (
            np.searchsorted(
                run_offsets(senders["n_marks"]), order[is_candidate], "right"
            )
            - 1
        )
        hashes = hashes[is_candidate]
        set_keys = senders["set_key"][sender_idx]
        order = np.lexsort([set_keys, hashes])
        order = order[run_start_mask(hashes[order], set_keys[order])]
        hashes, set_keys = hashes[order], set_keys[order]

        starts, n_sets = find_runs(hashes)
        levels = np.log2(n_sets).astype(np.uint8)
        anchors = set_keys[starts]
        hot_idx = self.hot_anchors.index.get_indexer(hashes[starts].astype(np.int64))
        levels[hot_idx >= 0], anchors[hot_idx >= 0] = (
            _HOT_LEVEL,
            self.hot_anchors.to_numpy()[hot_idx[hot_idx >= 0]],
        )
        postings = pa.table(
            [set_keys, levels.repeat(n_sets), anchors.repeat(n_sets)],
            _COUNT_DTYPE.names[:3],
        )
        grouped = postings.filter(levels.repeat(n_sets) > 0).group_by(
            postings.column_names, use_threads=False
        )
        columns = [
            column.to_numpy()
            for column in grouped.aggregate([([], "count_all")]).columns
        ]
        return pa.table(
            _pack_buckets(_COUNT_DTYPE, columns, columns[0] % self.n_buckets)
        )


def _pack_buckets(
    dtype: np.dtype, columns: list[np.ndarray], buckets: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one row per bucket, since Spark shuffles a binary value far faster than a row per record."""
    order = stable_argsort(buckets)
    starts, sizes = find_runs(buckets[order])
    records = np.empty(len(order), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column[order]
    return pa.record_batch(
        {"bucket": buckets[order[starts]], "records": split_to_binary(records, sizes)}
    )


def _choose_anchors(needs: pa.Table, packed: pa.Table) -> pa.Table:
    shared_counts = pd.DataFrame(concat_binary(packed["records"], _COUNT_DTYPE))
    shared_counts = shared_counts.groupby(
        ["set_key", "level", "anchor"], as_index=False
    ).sum()[::-1]
    shared_counts["remaining"] = shared_counts.groupby("set_key")["count"].cumsum()
    candidates = shared_counts.merge(needs.to_pandas(), on="set_key")
    candidates = candidates.loc[
        candidates["remaining"] >= candidates["n_needed"], ["node", "anchor"]
    ].drop_duplicates()
    nodes, anchors = candidates.sort_values(["node", "anchor"]).to_numpy(np.int64).T
    starts, sizes = find_runs(nodes)
    return pa.table({"node": nodes[starts], "anchors": split_to_lists(anchors, sizes)})
