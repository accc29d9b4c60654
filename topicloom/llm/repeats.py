"""Exact substring deduplication (Lee et al., ACL 2022) using a depth-limited radix sort.

A full suffix array sorts entire suffixes, but finding repeats of ``length`` bytes only requires sorting to that
depth. The sort starts at the most significant digit (see ``suffix_radix``), and a window is resolved as unique (the
``settled`` column) once it is the only member of its group. Windows still unresolved at the end are duplicates.

1. Spark groups all windows by leading digit. This resolves most windows without shuffling any text.
2. The bytes of unresolved windows are shuffled by that digit, and tasks run the remaining passes on the raw bytes.
3. Groups too large for one task are split in an extra Spark pass that uses the whole window as the digit.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    struct,
    xxhash64,
)

from topicloom.llm.batches import (
    byte_lengths,
    extract_byte_ranges,
    flatten_bytes,
    limit_arrow_batch_size,
    column_to_numpy,
    split_text_batches,
    align_batches_to_groups,
)
from topicloom.llm.ragged import (
    find_runs,
    merge_ranges,
    merge_within_runs,
    run_ids,
    slices_by_weight,
    expand_ranges,
)
from topicloom.llm.spans import (
    SPANS_TYPE,
    flatten_spans,
    remove_spans,
    group_spans_by_text,
)
from topicloom.llm.storage import ScratchStorage, store
from topicloom.llm.suffix_radix import split_window_runs, unique_window_mask
from topicloom.operators.arrays import run_offsets
from topicloom.operators.joins import lookup_join

# Composite document key. Rows that match on both columns are duplicates and get the same result.
_DOCUMENT_KEY = ["id", "digest"]
_RANGES_SCHEMA = "id long, digest int, start long, end long"
_WINDOWS_PER_CHUNK = 1 << 16


def remove_repeats(
    docs: DataFrame, *, length: int = 200, group_windows: int = 1_000_000
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including those that overlap or share a document. Matches never cross document
    boundaries. ``group_windows`` caps the windows a task sorts per leading digit and does not affect the result.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges) and
    ``kept`` (the remaining bytes; binary, since a span may end mid-character). Null text is treated as empty.
    Null or duplicate ``doc_id`` values are passed through, and duplicate rows count as repeats. Other columns are
    ignored, and empty input produces an empty result.
    """
    if length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    text = coalesce("text", lit(""))
    key_cols = coalesce(col("doc_id").cast("long"), xxhash64(text)).alias("id"), F.hash(
        text
    ).alias("digest")
    texts = limit_arrow_batch_size(docs).select(
        "doc_id", *key_cols, text.cast("binary").alias("text")
    )
    with ScratchStorage(docs.sparkSession) as scratch:
        unique_or_skewed = scratch.store(_first_pass(texts, length, group_windows))
        first_pass_unique = scratch.store(
            _group_ranges_by_document(unique_or_skewed.filter("crowded IS NULL"))
        )
        skewed_digits = unique_or_skewed.filter("crowded IS NOT NULL").select(
            col("crowded").alias("digit")
        )

        pending = texts.join(first_pass_unique, _DOCUMENT_KEY, "left")
        runs = scratch.store(
            pending.mapInArrow(
                partial(_extract_unresolved_runs, length),
                f"{_RANGES_SCHEMA}, digit long, text binary",
            )
        )
        groups = (
            lookup_join(runs, skewed_digits, ["digit"], "left_anti")
            .repartition("digit")
            .sortWithinPartitions("digit")
        )
        unique_from_sort = groups.mapInArrow(
            partial(_sort_groups, length), _RANGES_SCHEMA
        )
        unique_from_skewed = _split_repeated_windows(
            lookup_join(runs, skewed_digits, ["digit"], "left_semi"), length
        )

        all_unique = first_pass_unique.union(
            _group_ranges_by_document(unique_from_sort.unionByName(unique_from_skewed))
        )
        unique_ranges = store(
            all_unique.groupBy(*_DOCUMENT_KEY).agg(
                flatten(collect_list("settled")).alias("settled")
            )
        )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, spans {SPANS_TYPE}, kept binary"
    return texts.join(unique_ranges, _DOCUMENT_KEY, "left").mapInArrow(
        partial(_remove_repeated_spans, length), schema
    )


def _group_ranges_by_document(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct("start", "end")).alias("settled")
    )


def _first_pass(texts: DataFrame, length: int, group_windows: int) -> DataFrame:
    """Return window ranges whose leading digit has a single source position, plus skewed digits (``crowded``)."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            runs = split_window_runs(data, offsets, length)
            ranges = _to_range_columns(batch, offsets, runs.first, runs.n_windows)
            yield pa.record_batch(
                {**ranges, "digit": runs.digit, "n_sources": runs.n_sources}
            )

    runs = texts.select(*_DOCUMENT_KEY, "text").mapInArrow(
        extract_runs, f"{_RANGES_SCHEMA}, digit long, n_sources long"
    )
    position_aggs = [F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "start")]
    count_aggs = expr("sum(n_sources) = 1 AS alone"), expr("sum(end - start) AS size")
    groups = runs.groupBy("digit").agg(*count_aggs, *position_aggs)
    unique_or_skewed = groups.filter(col("alone") | (col("size") > group_windows))
    return unique_or_skewed.selectExpr(
        *_DOCUMENT_KEY,
        "start",
        "start + size AS end",
        "if(alone, NULL, digit) AS crowded",
    )


def _to_range_columns(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    flat_starts: np.ndarray,
    sizes: np.ndarray,
) -> dict:
    """Convert ranges in the batch's concatenated texts to ``_RANGES_SCHEMA`` columns."""
    row_indices = np.searchsorted(offsets, flat_starts, "right") - 1
    starts = flat_starts - offsets[row_indices]
    return {
        **{name: batch[name].take(row_indices) for name in _DOCUMENT_KEY},
        "start": starts,
        "end": starts + sizes,
    }


def _unresolved_ranges(
    batch: pa.RecordBatch, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of start positions of unresolved windows in the concatenated texts."""
    starts, ends = flatten_spans(batch["settled"], offsets)
    tail_starts = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    starts, ends = merge_ranges(
        np.r_[0, starts, tail_starts], np.r_[0, ends, offsets[1:]]
    )
    return ends[:-1], starts[1:]


def _extract_unresolved_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        for starts, sizes in _chunk_ranges(
            *_unresolved_ranges(batch, offsets, length), length
        ):
            positions = expand_ranges(starts, sizes)
            runs = split_window_runs(data[positions], run_offsets(sizes), length)
            run_starts = positions[runs.first]
            texts = extract_byte_ranges(
                data, positions[runs.first], runs.n_windows + length - 1
            )
            ranges = _to_range_columns(batch, offsets, run_starts, runs.n_windows)
            yield pa.record_batch({**ranges, "digit": runs.digit, "text": texts})


def _chunk_ranges(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte offsets and sizes covered by window ranges in bounded chunks, splitting long ranges."""
    n_chunks = (ends - starts - 1) // _WINDOWS_PER_CHUNK + 1
    starts = starts.repeat(n_chunks) + _WINDOWS_PER_CHUNK * expand_ranges(0, n_chunks)
    sizes = np.minimum(ends.repeat(n_chunks) - starts, _WINDOWS_PER_CHUNK) + length - 1
    for chunk in slices_by_weight(sizes, _WINDOWS_PER_CHUNK):
        yield starts[chunk], sizes[chunk]


def _sort_groups(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, ["digit"]):
        # Deduplicate identical runs. They cannot be unique, and one copy is enough to detect matches in other runs.
        text_codes = batch["text"].dictionary_encode().indices.to_numpy()
        _, first_indices, n_copies = np.unique(
            text_codes, return_index=True, return_counts=True
        )
        runs = batch.take(first_indices)
        group_starts, n_runs = find_runs(column_to_numpy(runs, "digit"))
        group_windows = np.add.reduceat(
            byte_lengths(runs["text"]) - length + 1, group_starts
        )
        for groups in slices_by_weight(group_windows, _WINDOWS_PER_CHUNK):
            rows = slice(
                group_starts[groups.start],
                group_starts[groups.start] + n_runs[groups].sum(),
            )
            yield _find_unique_windows(
                runs[rows], run_ids(n_runs[groups]), n_copies[rows] == 1, length
            )


def _find_unique_windows(
    runs: pa.RecordBatch, group_ids: np.ndarray, is_unique_run: np.ndarray, length: int
) -> pa.RecordBatch:
    """Sort the windows of complete groups and return the ranges of unique windows."""
    data, offsets = flatten_bytes(runs["text"])
    n_windows = np.where(
        np.isin(group_ids, group_ids[is_unique_run]), np.diff(offsets) - length + 1, 0
    )
    starts = expand_ranges(offsets[:-1], n_windows)
    run_indices = run_ids(n_windows)
    unique_indices = np.flatnonzero(
        unique_window_mask(data, starts, group_ids[run_indices], length)
        & is_unique_run[run_indices]
    )
    range_starts, sizes = find_runs(
        unique_indices - np.arange(len(unique_indices)), run_indices[unique_indices]
    )
    ranges = _to_range_columns(
        runs, offsets, starts[unique_indices[range_starts]], sizes
    )
    base_offsets = column_to_numpy(runs, "start")[
        run_indices[unique_indices[range_starts]]
    ]
    return pa.record_batch(
        ranges
        | {"start": ranges["start"] + base_offsets, "end": ranges["end"] + base_offsets}
    )


def _split_repeated_windows(runs: DataFrame, length: int) -> DataFrame:
    """Find unique windows by grouping identical runs, then identical windows. Both steps use partial aggregation."""
    position_aggs = [F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "start")]
    distinct_runs = runs.groupBy("text").agg(count("*").alias("copies"), *position_aggs)
    exploded = distinct_runs.withColumn(
        "shift", explode(sequence(lit(0), F.length("text") - length))
    )
    window = col("text").substr(col("shift") + 1, lit(length))
    windows = exploded.withColumn("start", col("start") + col("shift")).groupBy(window)
    unique_windows = windows.agg(
        F.sum("copies").alias("copies"), *position_aggs
    ).filter("copies = 1")
    return unique_windows.selectExpr(*_DOCUMENT_KEY, "start", "start + 1 AS end")


def _remove_repeated_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        offsets = run_offsets(byte_lengths(batch["text"]))
        starts, ends = _unresolved_ranges(batch, offsets, length)
        spans = group_spans_by_text(
            *merge_within_runs(starts, ends + length - 1, offsets[:-1]), offsets[:-1]
        )
        deduplicated = remove_spans(batch["text"], spans)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": spans,
                "kept": deduplicated,
            }
        )
