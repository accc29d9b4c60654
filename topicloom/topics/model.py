"""A DataFrame-backed topic model and views of its topic matrix."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from topicloom.operators.joins import lookup_join
from topicloom.operators.ranking import prefilter_top_candidates, top_per_group
from topicloom.operators.tokenizer import LETTER_TERMS, Tokenizer
from topicloom.sources.workspace import materialize
from topicloom.topics.corpus import Corpus
from topicloom.topics.settings import DEFAULT_SETTINGS, LdaSettings
from topicloom.topics.training import Training

TERMS_PER_TOPIC = 10


@dataclass(frozen=True)
class TopicModel:
    """A model's expected counts, with the settings and tokeniser used to fit it.

    ``terms`` has ``term_id``, ``term`` and ``topic_weights``, one unnormalised count per topic.
    ``documents``, if available, has the keys and ``topic_weights`` of the training documents; a model
    trained on a stream stores only the document count, ``n_documents``.
    """

    terms: DataFrame
    settings: LdaSettings = DEFAULT_SETTINGS
    tokenizer: Tokenizer = LETTER_TERMS
    documents: DataFrame | None = None
    n_documents: int | None = None

    @classmethod
    def of(
        cls,
        training: Training,
        corpus: Corpus,
        model_index: int = 0,
        tokenizer: Tokenizer = LETTER_TERMS,
    ) -> "TopicModel":
        """Build one model from a training run, joining its term counts to the vocabulary and materialising them."""
        terms = materialize(
            corpus.vocabulary.join(training.term_counts(model_index), "term_id")
        )
        return cls(
            terms,
            training.settings[model_index],
            tokenizer,
            training.document_counts(model_index),
        )

    def smoothed(self) -> "TopicModel":
        """Add the term prior's pseudo-count to every weight, so that no term has zero probability in a topic."""
        pseudo_count = self.settings.term_prior - 1
        weights = transform("topic_weights", lambda weight: weight + pseudo_count)
        return replace(self, terms=self.terms.withColumn("topic_weights", weights))

    def matrix(self) -> DataFrame:
        """Return the topic matrix in long format: one row per term and ``topic``, with its ``expected_count``."""
        return _explode_topic_counts(self.terms)

    @cached_property
    def topic_totals(self) -> list[float]:
        """Each topic's expected counts, summed over the whole vocabulary."""
        return self.terms.agg(self._sums()).first()[0]

    def top_terms(
        self,
        n_terms: int = TERMS_PER_TOPIC,
        order_by: Sequence[Column | str] | None = None,
        group_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Rank each topic's top terms by weight, breaking ties by ``term_id``. ``order_by`` overrides this ordering.

        ``weight`` is the term's ``expected_count`` divided by ``topic_total``, the topic's sum across the
        whole vocabulary. ``group_cols`` identifies the group when each group has its own model.
        """
        if group_cols:
            totals = materialize(
                self.terms.groupBy(*group_cols).agg(self._sums().alias("_totals"))
            )
            candidates = _normalize_topic_counts(
                lookup_join(self.terms, totals, group_cols)
            )
        else:
            term_weights = _normalize_topic_counts(
                self.terms.withColumn("_totals", lit(self.topic_totals))
            )
            candidates = prefilter_top_candidates(
                term_weights, "topic", "term_id", col("weight"), n_terms
            )
        return top_per_group(
            candidates,
            [*group_cols, "topic"],
            order_by or [desc("weight"), "term_id"],
            n_terms,
        )

    def _sums(self) -> Column:
        sums = (
            F.sum(col("topic_weights")[topic])
            for topic in range(self.settings.n_topics)
        )
        return array(*map(zeroifnull, sums))


def _explode_topic_counts(terms: DataFrame) -> DataFrame:
    return terms.select(
        "*", posexplode("topic_weights").alias("topic", "expected_count")
    ).drop("topic_weights")


def _normalize_topic_counts(terms: DataFrame) -> DataFrame:
    with_totals = (
        _explode_topic_counts(terms)
        .withColumn("topic_total", get("_totals", "topic"))
        .drop("_totals")
    )
    return with_totals.withColumn("weight", try_divide("expected_count", "topic_total"))


def collect_ranked_terms() -> Column:
    """Aggregate ``top_terms`` rows into an array of terms ordered by rank."""
    return sort_array(collect_list(struct("rank", "term")))["term"]


def fit_model(
    corpus: Corpus,
    settings: LdaSettings,
    iterations: int,
    tokenizer: Tokenizer = LETTER_TERMS,
) -> TopicModel:
    """Fit a single model with random initialisation."""
    return TopicModel.of(
        Training.start(corpus, settings).run_to(iterations), corpus, tokenizer=tokenizer
    )
