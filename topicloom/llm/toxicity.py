"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns term interactions, such as an insult combined with the mention
of a group, where neither need be toxic alone. Terms are the words of the full text and their prefixes, which
generalize to inflected forms missing from the training data. Each term yields two features: presence, and high term
frequency (*dense*), which distinguishes an abusive rant from a long article that mentions the word once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from topicloom.llm.batches import (
    limit_arrow_batch_size,
    column_to_numpy,
    make_text_udf,
    split_text_batches,
)
from topicloom.llm.factorization import FactorizationMachine, fit_factorization_machine
from topicloom.llm.ragged import find_runs, expand_ranges
from topicloom.llm.sampling import sample_by_hash
from topicloom.llm.storage import ScratchStorage
from topicloom.llm.words import ALPHANUMERIC, find_words
from topicloom.operators.arrays import splitmix64, split_to_lists

STEM_BYTES = (4, 5, 6, 7)

# A term is dense in a text if it occurs at least twice and accounts for at least this fraction of the words.
DENSE_SHARE = 0.01

# Approximately the largest G statistic expected by chance among a million terms.
G_STATISTIC_THRESHOLD = 25


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine over the feature hashes in ``terms``. The lowest bit flags a dense feature."""

    terms: pd.Index
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored as having no known terms."""
        return make_text_udf(self._probabilities, "double")(text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.machine.probabilities(
                *_extract_features(texts, self.terms), len(texts)
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    n_factors: int = 4,
    penalty: float = 0.1,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents labelled in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Up to ``max_examples`` documents are sampled by a hash of ``doc_id``. Spark counts all their terms and selects
    the ``max_terms`` most associated with the label. The model is then fitted on the driver, on at most
    ``max_examples`` times ``max_terms`` values. A larger ``penalty`` produces a sparser model.

    Rows with a null id or label are ignored, and null text is treated as empty. Duplicate ids count once, as toxic
    if any of their labels is toxic. With no training examples, every text scores 0.1. Other columns are ignored.
    """
    doc_labels = (
        labels.select("doc_id", col("toxic").cast("int")).dropna().groupBy("doc_id")
    )
    doc_labels = doc_labels.agg(F.max(col("toxic") > 0).alias("toxic")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    with ScratchStorage(docs.sparkSession) as scratch:
        sampled = sample_by_hash(
            scratch.store(doc_labels), xxhash64(lit(seed), "doc_id"), max_examples
        )
        texts = (
            limit_arrow_batch_size(docs)
            .select("doc_id", "text")
            .join(broadcast(scratch.store(sampled)), "doc_id")
        )
        examples = scratch.store(
            texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        top_terms = (
            _compute_g_statistics(examples)
            .orderBy(desc("evidence"), "term")
            .limit(max_terms)
            .toArrow()
        )
        terms = pd.Index(column_to_numpy(top_terms, "term"))

        def extract_feature_lists(texts: pa.Array) -> pa.Array:
            rows, features = _extract_features(texts, terms)
            return split_to_lists(
                features.astype(np.int32), np.bincount(rows, minlength=len(texts))
            )

        features = make_text_udf(extract_feature_lists, "array<int>")("text").alias(
            "features"
        )
        table = examples.select("doc_id", "toxic", features).toArrow().sort_by("doc_id")
    feature_lists = table["features"].combine_chunks()
    train_data = (
        feature_lists.flatten().to_numpy(),
        feature_lists.value_lengths().to_numpy(),
        column_to_numpy(table, "toxic"),
    )
    # Adaptive lasso (Zou, JASA 2006): a term with a chance-level G statistic receives the full penalty.
    penalties = penalty * np.square(
        G_STATISTIC_THRESHOLD
        / column_to_numpy(top_terms, "evidence").clip(max=2 * G_STATISTIC_THRESHOLD)
    )
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            *train_data, penalties, n_factors=n_factors, seed=seed
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (``score >= threshold`` as 0 or 1) per row, including nulls."""
    scored = limit_arrow_batch_size(docs).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return limit_arrow_batch_size(docs).where(model.score("text") < threshold)


def _hash_features(
    texts: pa.Array, vocabulary: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature in each text, optionally limited to terms in ``vocabulary``."""
    words = find_words(texts, ALPHANUMERIC)
    word_rows = words.rows()
    prefixes = words.beginnings(max(STEM_BYTES))
    rows, hashes = [word_rows], [words.fingerprints()]
    for size in STEM_BYTES:
        long_enough = np.flatnonzero(words.lengths >= size)
        rows.append(word_rows[long_enough])
        hashes.append(splitmix64(prefixes[long_enough] & (1 << 8 * size) - 1))
    rows = np.concatenate(rows)
    hashes = np.concatenate(hashes).view(np.int64) & ~1

    codes, terms = (
        pd.factorize(hashes)
        if vocabulary is None
        else (vocabulary.get_indexer(hashes), vocabulary.to_numpy())
    )
    pairs = np.sort((rows << 32 | codes)[codes >= 0])
    run_starts, counts = find_runs(pairs)
    rows = pairs[run_starts] >> 32
    hashes = terms[pairs[run_starts] & (1 << 32) - 1]
    n_features = 1 + (counts >= np.maximum(2, DENSE_SHARE * words.counts[rows]))
    return rows.repeat(n_features), hashes.repeat(n_features) | expand_ranges(
        0, n_features
    )


def _extract_features(
    texts: pa.Array, terms: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    rows, hashes = _hash_features(texts, pd.Index(terms.to_numpy() & ~1).unique())
    features = terms.get_indexer(hashes)
    return rows[features >= 0], features[features >= 0]


def _compute_g_statistics(examples: DataFrame) -> DataFrame:
    """Compute each term's ``evidence``: the G statistic for association between its presence and the label."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            rows, hashes = _hash_features(batch["text"])
            codes, terms = pd.factorize(hashes)
            toxic_counts = np.bincount(
                codes[column_to_numpy(batch, "toxic")[rows]], minlength=len(terms)
            )
            yield pa.record_batch(
                {"term": terms, "n": np.bincount(codes), "n_toxic": toxic_counts}
            )

    def log_likelihood(n_toxic: Column, n: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / n)).otherwise(0.0)
            for count in (n_toxic, n - n_toxic)
        )

    total_toxic, total = map(lit, examples.agg(count_if("toxic"), F.count("*")).first())
    n_toxic, n = F.sum("n_toxic"), F.sum("n")
    split_log_likelihood = log_likelihood(n_toxic, n) + log_likelihood(
        total_toxic - n_toxic, total - n
    )
    counts = (
        examples.select("toxic", "text")
        .mapInArrow(count_features, "term long, n long, n_toxic long")
        .groupBy("term")
    )
    return counts.agg(
        (2 * (split_log_likelihood - log_likelihood(total_toxic, total))).alias(
            "evidence"
        )
    ).where("evidence > 1")
