"""Language identification using words with character n-gram backoff (Jauhiainen et al., VarDial 2016).

A word seen in any language is scored by its log relative frequency in each language. An out-of-vocabulary (OOV)
word backs off to character n-grams and gets the mean score of its longest known n-grams. Features missing from a
language get a default frequency lower than any observed one. The language with the highest total score is predicted.

No training features are pruned. Frequent features are sent to every task, and rare ones are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log10,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from topicloom.llm.batches import (
    extract_byte_ranges,
    flatten_bytes,
    buffer_chunks,
    limit_arrow_batch_size,
    column_to_numpy,
    make_text_udf,
    split_text_batches,
)
from topicloom.llm.ragged import find_runs, run_ids, expand_ranges
from topicloom.llm.storage import ScratchStorage, store
from topicloom.llm.words import Words, byte_class, combine_hashes, find_words
from topicloom.operators.arrays import (
    lists_to_matrix,
    matrix_to_lists,
    split_to_lists,
    starts_of,
)
from topicloom.operators.joins import lookup_join

UNDETERMINED = "und"

_LETTERS = byte_class(rb"[A-Za-z\x80-\xFF]")
_WHOLE_WORD = 0
_COUNTING_BYTES = 8 << 20
# Lower bound on the largest language's feature total. Unknown features get a relative frequency of 0.1 / that total.
_MIN_TOTAL = 500_000
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class FeatureIndex:
    """Inverted index that maps each hash in ``features`` to a contiguous range of (language, gain) entries.

    A gain is the log10 ratio of the feature's relative frequency to the default frequency for unknown features.
    ``languages`` is sorted by descending training document count, so ties resolve to the more frequent language.
    """

    languages: list[str]
    max_gram: int
    features: pd.Index
    first_entries: np.ndarray
    n_entries: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        words = _letter_words(texts)
        totals, oov_words, rows = self.word_totals(words)
        for size in range(self.max_gram, 0, -1):
            word_indices, ngrams = _character_ngrams(oov_words, size)
            feature_ids = self.features.get_indexer(ngrams)
            word_indices = word_indices[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            n_known = np.bincount(word_indices, minlength=len(oov_words))
            totals += self._gains(
                rows[word_indices], feature_ids, 1 / n_known[word_indices], len(texts)
            )
            oov_words = oov_words.filter(n_known == 0)
            rows = rows[n_known == 0]
        return _build_predictions(
            self.languages, totals, words.counts, _has_letter(texts)
        )

    def word_totals(self, words: Words) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return per-text gain totals for indexed words, plus the unmatched words and their row indices."""
        rows = words.rows()
        indices = self.features.get_indexer(words.fingerprints().view(np.int64))
        totals = self._gains(
            rows[indices >= 0],
            indices[indices >= 0],
            np.ones((indices >= 0).sum()),
            len(words.counts),
        )
        unmatched = extract_byte_ranges(
            words.data, words.starts[indices < 0], words.lengths[indices < 0]
        ).view(pa.string())
        return totals, unmatched, rows[indices < 0]

    def _gains(
        self,
        rows: np.ndarray,
        feature_ids: np.ndarray,
        weights: np.ndarray,
        n_rows: int,
    ) -> np.ndarray:
        counts = self.n_entries[feature_ids]
        n_languages = len(self.languages)
        entries = expand_ranges(self.first_entries[feature_ids], counts)
        flat_indices = (
            np.repeat(rows * n_languages, counts) + self.entry_languages[entries]
        )
        sums = np.bincount(
            flat_indices,
            weights.repeat(counts) * self.entry_gains[entries],
            n_rows * n_languages,
        )
        return sums.astype(float).reshape(n_rows, n_languages)


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted language profiles.

    ``table`` maps every ``feature`` to its ``entries``, an array of (``language``, ``gain``) structs. ``frequent``
    is a size-limited in-memory subset sent to every task. ``n_rare`` is the number of features it omits.
    """

    table: DataFrame
    frequent: FeatureIndex
    n_rare: int


def fit_language_profiles(
    docs: DataFrame,
    *,
    max_gram: int = 5,
    min_frequency: float = 2e-6,
    max_languages: int = 2_000,
    max_entries: int = 20_000_000,
) -> LanguageProfiles:
    """Fit language profiles from the word and character n-gram counts of documents labelled with ``lang``.

    Words are lowercased runs of Unicode letters and marks. All features are kept. Those whose relative frequency
    within their feature type reaches ``min_frequency`` in any language are also sent to every task; this does not
    affect the model. Raises ``ValueError`` for more than ``max_languages`` labels or ``max_entries`` entries to send.
    Rows with a null ``lang`` or text add no features, duplicate rows are each counted, and other columns are ignored.
    """
    labelled = limit_arrow_batch_size(docs).where(col("lang").isNotNull())
    labelled = labelled.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages + 1)
    )
    languages = [row.lang for row in doc_counts.collect()]
    if len(languages) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages if that is right."
        )

    with ScratchStorage(docs.sparkSession) as scratch:
        batch_counts = labelled.mapInArrow(
            partial(_count_words, languages), "language int, text string, count long"
        )
        words = scratch.store(
            batch_counts.groupBy("language", "text").agg(F.sum("count").alias("count"))
        )
        schema = "language int, feature long, count long, size int"
        batch_counts = words.mapInArrow(partial(_count_features, max_gram), schema)
        features = scratch.store(
            batch_counts.groupBy("language", "size", "feature").agg(
                F.sum("count").alias("count")
            )
        )
        totals = features.groupBy("language", "size").agg(F.sum("count").alias("total"))
        max_total = greatest(
            F.max("total").over(Window.partitionBy("size")), lit(_MIN_TOTAL)
        )
        features = features.join(
            broadcast(totals.withColumn("largest", max_total)), ["language", "size"]
        )
        frequency = col("count") / col("total")
        entry = struct(
            "language", (log10(frequency * col("largest")) + 1).alias("gain")
        )
        is_frequent = (F.max(frequency) >= min_frequency).alias("is_frequent")
        table = store(
            features.groupBy("feature").agg(
                collect_list(entry).alias("entries"), is_frequent
            )
        )
        frequent_entries = table.where("is_frequent").select(
            "feature", inline("entries")
        )
        if frequent_entries.count() > max_entries:
            raise ValueError(
                f"The profiles have more than {max_entries} entries; raise min_frequency or max_entries."
            )
        entries = frequent_entries.toArrow().sort_by(
            [("feature", "ascending"), ("language", "ascending")]
        )
    offsets, counts = find_runs(column_to_numpy(entries, "feature"))
    index = pd.Index(column_to_numpy(entries, "feature")[offsets])
    entry_languages = column_to_numpy(entries, "language")
    gains = column_to_numpy(entries, "gain")
    frequent = FeatureIndex(
        languages, max_gram, index, offsets, counts, entry_languages, gains
    )
    return LanguageProfiles(
        table.drop("is_frequent"), frequent, table.count() - len(index)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Classify each row by its text and return ``doc_id``, ``lang_pred`` and a confidence ``score`` from 0 to 1.

    Predicts ``und`` with score 0 if the text is null or has no letters, or if the profiles have no languages. Null
    and duplicate IDs are passed through, other columns are ignored, and empty input produces an empty result.
    """
    if not profiles.frequent.languages:
        return docs.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    texts = limit_arrow_batch_size(docs).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    if profiles.n_rare:
        return _identify_with_join(texts, profiles)
    prediction = make_text_udf(profiles.frequent.classify, _PREDICTION_SCHEMA)("text")
    return texts.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def _identify_with_join(texts: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Score frequent words map-side, then join the full feature table to add the gains of the remaining words."""
    frequent = profiles.frequent
    languages = profiles.frequent.languages

    def score_frequent_words(batch: pa.Array) -> pa.StructArray:
        words = _letter_words(batch)
        totals, unmatched, rows = frequent.word_totals(words)
        unmatched = split_to_lists(unmatched, np.bincount(rows, minlength=len(batch)))
        columns = [matrix_to_lists(totals), words.counts, _has_letter(batch), unmatched]
        return pa.StructArray.from_arrays(
            columns, ["totals", "n_words", "has_letter", "others"]
        )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(
        totals: pa.Array, n_words: pa.Array, has_letter: pa.Array
    ) -> pa.Array:
        return _build_predictions(
            languages,
            lists_to_matrix(totals, len(languages)),
            n_words.to_numpy(),
            has_letter,
        )

    def add_rare_gains(total: Column, language: Column) -> Column:
        return total + zeroifnull(try_element_at("gains", language))

    schema = (
        "totals array<double>, n_words long, has_letter boolean, others array<string>"
    )
    with ScratchStorage(texts.sparkSession) as scratch:
        subtotals = texts.select(
            "doc_id", make_text_udf(score_frequent_words, schema)("text").alias("begun")
        )
        subtotals = scratch.store(
            subtotals.select(
                "doc_id", "begun.*", monotonically_increasing_id().alias("row")
            )
        )
        rare_words = subtotals.select(
            "row", explode("others").alias("text")
        ).withColumn("word", xxhash64("text"))
        word_scores = _word_entries(
            scratch.store(rare_words.select("word", "text").distinct()),
            profiles,
            scratch,
        )
        gains = lookup_join(rare_words.drop("text"), word_scores, ["word"]).select(
            "row", inline("entries")
        )
        gain_map = map_from_entries(collect_list(struct("language", "gain"))).alias(
            "gains"
        )
        gains = (
            gains.groupBy("row", "language")
            .agg(F.sum("gain").alias("gain"))
            .groupBy("row")
            .agg(gain_map)
        )
        prediction = predict_language(
            transform("totals", add_rare_gains), "n_words", "has_letter"
        ).alias("guess")
        return store(
            subtotals.join(gains, "row", "left")
            .select("doc_id", prediction)
            .select("doc_id", "guess.*")
        )


def _word_entries(
    words: DataFrame, profiles: LanguageProfiles, scratch: ScratchStorage
) -> DataFrame:
    """Look up ``entries`` for distinct words, falling back to the mean gains of their longest known n-grams."""
    fingerprint = make_text_udf(
        lambda texts: pa.array(find_words(texts).fingerprints().view(np.int64)), "long"
    )
    words = scratch.store(
        words.withColumn("feature", fingerprint("text")).join(
            profiles.table, "feature", "left"
        )
    )
    oov_words = words.where("entries IS NULL").select("word", "text")
    ngrams = oov_words.mapInArrow(
        partial(_backoff_ngrams, profiles.frequent), "word long, size int, feature long"
    )
    matches = lookup_join(scratch.store(ngrams), profiles.table, ["feature"])
    word_window = Window.partitionBy("word")
    matches = matches.withColumn("longest", F.max("size").over(word_window)).where(
        "size = longest"
    )
    matches = matches.withColumn("n_known", count("*").over(word_window)).select(
        "word", "n_known", inline("entries")
    )
    mean_gains = matches.groupBy("word", "language").agg(
        F.sum(col("gain") / col("n_known")).alias("gain")
    )
    backoff_entries = mean_gains.groupBy("word").agg(
        collect_list(struct("language", "gain")).alias("entries")
    )
    return scratch.store(
        words.where("entries IS NOT NULL")
        .select("word", "entries")
        .union(backoff_entries)
    )


def _backoff_ngrams(
    frequent: FeatureIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word's n-grams, longest first. Backoff never goes below the first size with a frequent n-gram."""
    for words in split_text_batches(batches):
        for size in range(frequent.max_gram, 0, -1):
            word_indices, ngrams = _character_ngrams(words["text"], size)
            sizes = np.full(len(ngrams), size, np.int32)
            yield pa.record_batch(
                {
                    "word": words["word"].take(word_indices),
                    "size": sizes,
                    "feature": ngrams,
                }
            )
            n_known = np.bincount(
                word_indices[frequent.features.get_indexer(ngrams) >= 0],
                minlength=len(words),
            )
            words = words.filter(n_known == 0)


def _build_predictions(
    languages: list[str], totals: np.ndarray, n_words: np.ndarray, has_letter: pa.Array
) -> pa.StructArray:
    # Words in a text are strongly correlated, so divide the log odds by the square root of the word count.
    odds = 10 ** (
        (totals - totals.max(axis=1, keepdims=True))
        / np.sqrt(n_words.clip(min=1))[:, None]
    )
    language = pc.if_else(
        has_letter, pa.array(languages).take(totals.argmax(axis=1)), UNDETERMINED
    )
    score = pc.if_else(has_letter, 1 / odds.sum(axis=1), 0.0)
    return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\p{L}").fill_null(False)


def _letter_words(texts: pa.Array) -> Words:
    """Tokenize lowercased text bytewise, after replacing non-ASCII characters except letters and marks with spaces."""
    return find_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}]", " "
        ),
        _LETTERS,
    )


def _character_ngrams(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each n-gram. Words are padded with a space at both ends if ``size > 1``."""
    padded = pc.binary_join_element_wise("", words, "", " " if size > 1 else "")
    lengths = pc.utf8_length(padded).to_numpy()
    code_points = np.frombuffer(
        flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    ngram_counts = np.maximum(lengths - size + 1, 0)
    starts = expand_ranges(starts_of(lengths), ngram_counts)
    hashes = np.full(len(starts), size, np.uint64) << 32
    for offset in range(size):
        hashes = combine_hashes(hashes, code_points[starts + offset])
    return run_ids(ngram_counts), hashes.view(np.int64)


def _count_words(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in map(pa.concat_batches, buffer_chunks(batches, _COUNTING_BYTES)):
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        for language in np.unique(labels):
            chunks = split_text_batches([batch.filter(labels == language)])
            tokens = (
                _letter_words(chunk["text"]).spellings().view(pa.string())
                for chunk in chunks
            )
            words, counts = pa.chunked_array(tokens).value_counts().flatten()
            yield pa.record_batch(
                {
                    "language": language.repeat(len(words)),
                    "text": words,
                    "count": counts,
                }
            )


def _count_features(
    max_gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate word counts into whole-word and n-gram feature counts."""
    for words in split_text_batches(batches):
        for size in range(max_gram + 1):
            if size == _WHOLE_WORD:
                word_indices = np.arange(len(words))
                hashes = find_words(words["text"]).fingerprints().view(np.int64)
            else:
                word_indices, hashes = _character_ngrams(words["text"], size)
            features = pa.table(
                words.select(["language", "count"]).take(word_indices)
            ).append_column("feature", [hashes])
            counts = features.group_by(
                ["language", "feature"], use_threads=False
            ).aggregate([("count", "sum")])
            counts = counts.append_column(
                "size", [np.full(len(counts), size, np.int32)]
            )
            yield from counts.rename_columns({"count_sum": "count"}).to_batches()
