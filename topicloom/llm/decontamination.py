"""Benchmark contamination detection for training data, using one FM-index per corpus shard.

The corpus is never shuffled. Each task builds a word-level index for one shard at a time, searches it for all
benchmark windows (word n-grams), and locates the matches.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from topicloom.llm.batches import limit_arrow_batch_size, text_slices
from topicloom.llm.fm_index import FMIndex
from topicloom.llm.ragged import merge_within_runs, run_ids, expand_ranges
from topicloom.llm.spans import (
    SPANS_TYPE,
    flatten_spans,
    remove_spans,
    group_spans_by_text,
)
from topicloom.llm.storage import RollingCheckpoint
from topicloom.llm.words import ALPHANUMERIC, Words, find_words
from topicloom.operators.arrays import (
    run_offsets,
    split_to_binary,
    split_to_lists,
    starts_of,
)

_HITS_TYPE = f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>, remainder string"
# Index symbols 0 and 1 are sentinels that terminate the shard and each text, so matches cannot span texts.
_END_OF_SHARD, _END_OF_TEXT, _FIRST_WORD = 0, 1, 2


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds and memory limits for contamination detection.

    A *window* is an n-gram of ``window_words`` words from a benchmark item, or the whole item if it is shorter.
    A document is contaminated if matching windows cover at least ``percent`` percent of its words. A benchmark
    larger than ``block_bytes`` is sent to the tasks in blocks of about that size, with one corpus pass per block;
    only the latest pass is kept on disk. A shard holds at most ``shard_bytes`` of text and never spans Arrow batches.
    """

    window_words: int = 13
    percent: int = 5
    shard_bytes: int = 2 << 20
    block_bytes: int = 4 << 20

    def is_met(self, hits: Column) -> Column:
        """Return a boolean column indicating whether a document's hits meet the contamination threshold."""
        return (hits["n_hit"] > 0) & (
            100 * hits["n_hit"] >= self.percent * hits["n_words"]
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Find all occurrences of windows from ``benchmark`` (``item_id``, ``text``) in the documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each input row,
    including duplicates, produces one row with ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match),
    ``item_ids`` (distinct strings, sorted ascending), ``contaminated``, ``spans`` (byte ranges of the maximal
    runs of matched words) and ``clean_text`` (the text with those spans removed).

    A null text has no words and stays null, and an item without words produces no windows. An item with a null
    ID can match but is omitted from ``item_ids``. Other columns are ignored. An empty benchmark matches nothing,
    and empty input produces an empty result.
    """
    hits_df = _with_hits(docs.select("doc_id", "text"), benchmark, rule)
    return hits_df.select(
        "row.doc_id",
        "hits.n_words",
        "hits.n_hit",
        "hits.item_ids",
        rule.is_met(col("hits")).alias("contaminated"),
        "hits.spans",
        coalesce("hits.remainder", "row.text").alias("clean_text"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, returning the rest unchanged with all their columns."""
    return (
        _with_hits(docs, benchmark, rule)
        .filter(~rule.is_met(col("hits")))
        .select("row.*")
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in a ``hits`` struct."""
    null_hits = lit(None).cast(f"struct<{_HITS_TYPE}>")
    df = limit_arrow_batch_size(docs).select(
        struct("*").alias("row"), null_hits.alias("hits")
    )
    checkpoint = RollingCheckpoint()
    for block_id, items in enumerate(_benchmark_blocks(benchmark, rule.block_bytes)):
        search_udf = _make_search_udf(
            _BenchmarkWindows(items, rule.window_words), rule.shard_bytes
        )
        df = (checkpoint.store(df) if block_id else df).withColumn(
            "hits", search_udf("row.text", "hits")
        )
    return df


def _benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_blocks = n_bytes // block_bytes + 1
    for block_id in range(n_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()


class _BenchmarkWindows:
    """Distinct benchmark windows, stored as ranges over the items' concatenated words and mapped to their items."""

    def __init__(self, items: pa.Table, width: int):
        words = find_words(items["text"].combine_chunks(), ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()

        n_windows = np.where(
            words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
        )
        starts = expand_ranges(starts_of(words.counts), n_windows)
        lengths = words.counts.clip(max=width).repeat(n_windows)
        window_ids = (
            split_to_binary(self.words[expand_ranges(starts, lengths)], lengths)
            .dictionary_encode()
            .indices
        )
        order = np.argsort(window_ids.to_numpy())
        self._n_items = np.bincount(window_ids.to_numpy())
        self._items = run_ids(n_windows)[order]
        self._item_ids = items["item_id"].combine_chunks()
        unique_indices = order[starts_of(self._n_items)]
        self.ends = (starts + lengths)[unique_indices]
        self.lengths = lengths[unique_indices]

    def items_by_text(self, rows: np.ndarray, window_ids: np.ndarray) -> pa.Table:
        """Map (text row, window ID) pairs to a table of ``row`` and ``item_id``."""
        rows, window_ids = np.divmod(
            np.unique(rows * len(self.ends) + window_ids), max(len(self.ends), 1)
        )
        item_indices = self._items[
            expand_ranges(
                starts_of(self._n_items)[window_ids], self._n_items[window_ids]
            )
        ]
        return pa.table(
            {
                "row": rows.repeat(self._n_items[window_ids]),
                "item_id": self._item_ids.take(item_indices),
            }
        )


def _make_search_udf(
    windows: _BenchmarkWindows, shard_bytes: int
) -> Callable[[str, str], Column]:
    @arrow_udf(_HITS_TYPE)
    def search_shards(texts: pa.Array, prev_hits: pa.Array) -> pa.Array:
        shards = text_slices(texts, shard_bytes)
        return pa.concat_arrays(
            [_search_shard(windows, texts[shard], prev_hits[shard]) for shard in shards]
        )

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return search_shards.asNondeterministic()


def _search_shard(
    windows: _BenchmarkWindows, texts: pa.Array, prev_hits: pa.StructArray
) -> pa.StructArray:
    """Search a shard for the windows and merge the matches with the hits from previous benchmark blocks."""
    words = find_words(texts, ALPHANUMERIC)
    word_rows = words.rows()
    match_starts, window_ids = _find_occurrences(windows, words)

    prev_ranges = np.searchsorted(
        words.starts,
        flatten_spans(pc.struct_field(prev_hits, "spans"), words.text_starts),
    )
    hit_ranges = np.hstack(
        [prev_ranges, [match_starts, match_starts + windows.lengths[window_ids]]]
    )
    starts, ends = merge_within_runs(*hit_ranges, starts_of(words.counts))
    n_hit = np.bincount(word_rows[starts], ends - starts, len(texts)).astype(np.int64)
    spans = group_spans_by_text(
        words.starts[starts],
        (words.starts + words.lengths)[ends - 1],
        words.text_starts,
    )
    remainder = pc.if_else(n_hit > 0, remove_spans(texts, spans), None).view(
        pa.string()
    )

    prev_item_ids = pc.struct_field(prev_hits, "item_ids")
    prev_pairs = pa.table(
        {
            "row": pc.list_parent_indices(prev_item_ids),
            "item_id": prev_item_ids.flatten(),
        }
    )
    pairs = pa.concat_tables(
        [prev_pairs, windows.items_by_text(word_rows[match_starts], window_ids)]
    ).drop_null()
    pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
    pairs = pairs.sort_by([("row", "ascending"), ("item_id", "ascending")])
    item_ids = split_to_lists(
        pairs["item_id"].combine_chunks(),
        np.bincount(pairs["row"], minlength=len(texts)),
    )
    columns = {
        "n_words": words.counts,
        "n_hit": n_hit,
        "spans": spans,
        "item_ids": item_ids,
        "remainder": remainder,
    }
    return pa.record_batch(columns).to_struct_array()


def _find_occurrences(
    windows: _BenchmarkWindows, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Build an FM-index for a shard and return the starting word index and window ID of each match."""
    encoded = words.spellings().dictionary_encode()
    text_ends = run_offsets(words.counts)[1:]
    symbols = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, text_ends, _END_OF_TEXT
    )
    index = FMIndex(np.append(symbols, np.int32(_END_OF_SHARD)))

    word_ids = (
        pc.index_in(windows.vocabulary, encoded.dictionary)
        .fill_null(-1)
        .to_numpy()[windows.words]
    )
    n_missing = run_offsets(word_ids < 0)
    candidates = np.flatnonzero(
        n_missing[windows.ends] == n_missing[windows.ends - windows.lengths]
    )
    first_rows, counts = index.search(
        word_ids + _FIRST_WORD, windows.ends[candidates], windows.lengths[candidates]
    )
    positions = index.locate(expand_ranges(first_rows, counts))
    n_separators = np.searchsorted(text_ends + np.arange(len(text_ends)), positions)
    return positions - n_separators, candidates.repeat(counts)
