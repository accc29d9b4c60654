"""Train a maximum-entropy language model on a corpus and score texts with it. See ``maxent`` for the model.

The vocabulary is built from all training texts and kept as a distributed table. Weights are trained with
iterative parameter mixing (McDonald et al., NAACL 2010): in each round, gradient descent runs on every shard of
that round's texts, starting from the current weights, and Spark averages the weight updates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from topicloom.llm.batches import (
    buffer_chunks,
    limit_arrow_batch_size,
    column_to_numpy,
    split_text_batches,
)
from topicloom.llm.maxent import (
    FAN_OUT,
    FEATURES,
    N_GROUPS,
    N_SINGLETON_WORDS,
    N_SPELLING_GROUPS,
    GroupPredictor,
    tokenize,
)
from topicloom.llm.ragged import run_ids
from topicloom.llm.storage import ScratchStorage, store
from topicloom.operators.arrays import (
    concat_binary,
    split_to_binary,
    split_to_lists,
    starts_of,
)
from topicloom.operators.joins import lookup_join

_COUNTING_BYTES = 8 << 20
_ROWS_PER_BLOCK = 1_024
_ROWS_PER_TOKEN = 2 * len(FEATURES)
# Frequent words need a relative frequency of at least 1 / _MAX_CANDIDATES, which caps the number of words to rank.
_MAX_CANDIDATES = 10_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    ``vocabulary`` contains every training ``word`` with its ``count``. ``frequent_counts`` is a size-limited
    in-memory subset sent to every task, so only rare words require a join.
    """

    vocabulary: DataFrame
    frequent_counts: pd.Series
    n_tokens: int
    n_words: int
    predictor: GroupPredictor


def fit_language_model(
    docs: DataFrame,
    *,
    table_bits: int | None = None,
    max_table_bits: int = 20,
    n_rounds: int = 2,
    shard_tokens: int = 5_000_000,
    learning_rate: float = 0.1,
    n_frequent: int = 300_000,
) -> LanguageModel:
    """Train for one epoch on the untruncated texts, dividing them among ``n_rounds`` rounds.

    The weight table has ``2 ** table_bits`` rows of 64 bytes, with a minimum of 1,024 rows. By default it is sized
    for the training token count and capped at ``2 ** max_table_bits`` rows, since every task holds a few copies.
    Beyond the cap, hash collisions between contexts increase. ``n_frequent`` limits the number of word counts sent
    to tasks and does not affect the model.

    A hash of ``doc_id`` and text determines each text's round, shard and sort order, so the model does not depend
    on the input partitioning. Null text is treated as empty, duplicate rows are each counted, and other columns are
    ignored. With empty input, all words are out of vocabulary.
    """
    texts = limit_arrow_batch_size(docs).select(
        xxhash64("doc_id", "text").alias("draw"), "text"
    )
    counts = texts.select("text").mapInArrow(
        _count_words, "word long, spelling_group int, count long"
    )
    vocabulary = store(
        counts.groupBy("word", "spelling_group").agg(F.sum("count").alias("count"))
    )
    totals = vocabulary.groupBy("spelling_group").agg(
        F.sum("count").alias("tokens"), count("*").alias("words")
    )
    totals = totals.toArrow().to_pandas()
    n_tokens = int(totals["tokens"].sum())
    n_words = int(totals["words"].sum())
    frequent = _most_frequent(vocabulary, n_tokens, max(n_frequent, N_SINGLETON_WORDS))
    if table_bits is None:
        table_bits = min(
            (max(_ROWS_PER_TOKEN * n_tokens, _ROWS_PER_BLOCK) - 1).bit_length(),
            max_table_bits,
        )

    # Apply add-one smoothing, reserving one count per spelling group for out-of-vocabulary words.
    singleton_words = frequent[:N_SINGLETON_WORDS]
    masses = np.zeros(N_GROUPS)
    masses[:N_SPELLING_GROUPS] = 1
    masses[totals["spelling_group"]] += totals["tokens"] + totals["words"]
    masses -= np.bincount(
        singleton_words["spelling_group"], singleton_words["count"] + 1, N_GROUPS
    )
    masses[N_SPELLING_GROUPS : N_SPELLING_GROUPS + len(singleton_words)] = (
        singleton_words["count"] + 1
    )
    predictor = GroupPredictor(
        pd.Index(singleton_words["word"]),
        masses,
        np.zeros((1 << table_bits, FAN_OUT), np.float32),
    )

    n_shards = n_tokens // (n_rounds * shard_tokens) + 1
    for round_index in range(n_rounds):
        sharded = texts.withColumn("shard", pmod("draw", lit(n_rounds * n_shards)))
        rates = learning_rate * (1 - round_index / n_rounds), learning_rate * (
            1 - (round_index + 1) / n_rounds
        )
        update = _average_shard_updates(
            sharded.where(col("shard") % n_rounds == round_index), predictor, *rates
        )
        predictor = replace(predictor, weights=predictor.weights + update)
    return LanguageModel(
        vocabulary, frequent.set_index("word")["count"], n_tokens, n_words, predictor
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for buffered in buffer_chunks(batches, _COUNTING_BYTES):
        words, groups, _ = map(
            np.concatenate, zip(*(tokenize(batch["text"]) for batch in buffered))
        )
        codes, unique_words = pd.factorize(words)
        spelling_groups = np.empty(len(unique_words), np.int32)
        spelling_groups[codes] = groups
        yield pa.record_batch(
            {
                "word": unique_words,
                "spelling_group": spelling_groups,
                "count": np.bincount(codes),
            }
        )


def _most_frequent(vocabulary: DataFrame, n_tokens: int, limit: int) -> pd.DataFrame:
    candidates = vocabulary.where(col("count") >= n_tokens / _MAX_CANDIDATES)
    return candidates.orderBy(desc("count"), "word").limit(limit).toArrow().to_pandas()


def _average_shard_updates(
    shards: DataFrame, initial: GroupPredictor, start_lr: float, end_lr: float
) -> np.ndarray:
    """Train on each shard from the same initial weights and return the token-weighted mean of the updates."""

    def train_shard(shard: pa.Table) -> pa.Table:
        predictor = replace(initial, weights=initial.weights.copy())
        batches = list(
            split_text_batches(
                shard.sort_by("draw").combine_chunks().to_batches(), 1 << 17
            )
        )
        n_tokens = 0
        for step, batch in enumerate(batches):
            tokens = tokenize(batch["text"])
            predictor.learn(
                tokens, start_lr + (end_lr - start_lr) * (step + 0.5) / len(batches)
            )
            n_tokens += len(tokens.words)
        blocks = np.arange(len(initial.weights) // _ROWS_PER_BLOCK)
        update = np.subtract(
            predictor.weights, initial.weights, out=predictor.weights
        ).astype(np.float16)
        update = split_to_binary(update, np.full(len(blocks), _ROWS_PER_BLOCK))
        return pa.table(
            {
                "block": blocks,
                "tokens": np.full(len(blocks), n_tokens),
                "change": update,
            }
        )

    def average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_tokens = 0, 0
        for batch in batches:
            updates = concat_binary(
                pa.chunked_array([batch["change"]]), np.float16
            ).reshape(len(batch), -1)
            for update, token_count in zip(updates, column_to_numpy(batch, "tokens")):
                weighted_sum = weighted_sum + token_count * update.astype(np.float64)
                n_tokens = n_tokens + token_count
        mean = (weighted_sum / n_tokens).astype(np.float16)
        yield pa.record_batch({"block": batch["block"][:1], "change": [mean.tobytes()]})

    updates = shards.groupBy("shard").applyInArrow(
        train_shard, "block long, tokens long, change binary"
    )
    mean = updates.groupBy("block").applyInArrow(
        average_updates, "block long, change binary"
    )
    # Materializing the mean immediately frees the shuffle data for the texts and updates.
    with ScratchStorage(shards.sparkSession) as scratch:
        mean = scratch.store(mean).toArrow().sort_by("block")
    return (
        concat_binary(mean["change"], np.float16).reshape(-1, FAN_OUT)
        if len(mean)
        else np.zeros_like(initial.weights)
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each full text's log10 probability under the model and under its add-one unigram baseline.

    Returns one row per input row with ``doc_id``, ``n_tokens`` (words plus the end token), ``n_known`` (tokens seen
    in training), ``base_score`` and ``score``. Null text is treated as empty, null and duplicate IDs are passed
    through, other columns are ignored, and empty input produces an empty result.
    """
    predictor = model.predictor
    frequent = model.frequent_counts

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(np.log10(frequent.to_numpy() + 1), 0)
        log_masses = np.log(predictor.group_masses.clip(min=1))
        for batch in split_text_batches(batches):
            tokens = tokenize(batch["text"])
            groups = predictor.groups_of(tokens)
            ranks = frequent.index.get_indexer(tokens.words)
            log_ratios = (
                predictor.log_probabilities(tokens, groups) - log_masses[groups]
            ) / np.log(10)
            n_rare = np.bincount(
                run_ids(tokens.counts)[ranks < 0], minlength=len(batch)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.counts,
                    "log_counts": np.add.reduceat(
                        log_counts[ranks], starts_of(tokens.counts)
                    ),
                    "log_shares": np.add.reduceat(log_ratios, starts_of(tokens.counts)),
                    "rare_words": split_to_lists(tokens.words[ranks < 0], n_rare),
                }
            )

    texts = limit_arrow_batch_size(docs).select(col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_tokens long, log_counts double, log_shares double, rare_words array<long>"
    with ScratchStorage(docs.sparkSession) as scratch:
        subtotals = scratch.store(
            texts.mapInArrow(score_batches, schema).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        rare_words = subtotals.select("row", explode("rare_words").alias("word"))
        rare_stats = lookup_join(
            rare_words, model.vocabulary.select("word", "count"), ["word"]
        ).groupBy("row")
        rare_stats = rare_stats.agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
        log_counts = col("log_counts") + zeroifnull("log_rare")
        return store(
            subtotals.join(rare_stats, "row", "left").select(
                "doc_id",
                "n_tokens",
                (col("n_tokens") - size("rare_words") + zeroifnull("n_rare")).alias(
                    "n_known"
                ),
                (
                    log_counts
                    - col("n_tokens") * math.log10(model.n_tokens + model.n_words + 1)
                ).alias("base_score"),
                (log_counts + col("log_shares")).alias("score"),
            )
        )
