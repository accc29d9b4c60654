"""Incremental topic model training on a stream of documents."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, lit

from topicloom.operators.encoding import encode
from topicloom.operators.tokenizer import LETTER_TERMS, Tokenizer
from topicloom.sources.filesystem import ManagedFolder
from topicloom.sources.models import load_model, save_model
from topicloom.sources.versions import VersionedTable
from topicloom.streaming.job import StreamJob
from topicloom.topics.corpus import build_corpus_from_known_terms
from topicloom.topics.model import TopicModel
from topicloom.topics.settings import DEFAULT_SETTINGS, LdaSettings
from topicloom.topics.training import Training

ITERATIONS_PER_BATCH = 10

# Number of its own saved models that a running job retains, since readers may still be using an older one.
MAX_RETAINED_MODELS = 8


class TopicLearner(StreamJob):
    """Trains a fixed-vocabulary topic model on a stream of documents, saving it after each micro-batch.

    Each batch is fitted with the term counts of all earlier batches as its prior, as in Broderick et al.,
    "Streaming Variational Bayes" (NIPS 2013). Documents are weighted equally and read only once.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        key: str,
        text: str,
        vocabulary: DataFrame,
        settings: LdaSettings = DEFAULT_SETTINGS,
        tokenizer: Tokenizer = LETTER_TERMS,
        iterations: int = ITERATIONS_PER_BATCH,
    ):
        super().__init__(stream.select(key, text), folder)
        self._text, self._iterations = text, iterations
        self._vocabulary = vocabulary.select("term_id", "term")
        self._vocab_size = vocabulary.count()
        zero_counts = self._vocabulary.withColumn(
            "topic_weights", array_repeat(lit(0.0), settings.n_topics)
        )
        self._blank = TopicModel(zero_counts, settings, tokenizer, n_documents=0)
        self._models = VersionedTable(stream.sparkSession, f"{self.folder}/model")
        self._saved: list[ManagedFolder] = []

    def model(self, before: int | None = None) -> TopicModel:
        """Load the model trained on batches with IDs below ``before``, or on all batches by default."""
        version = self._models.latest(before)
        return (
            self._blank
            if version is None
            else load_model(self._models.spark, version.path, with_unseen_terms=True)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        model = self.model(before=batch_id)
        documents = encode(model.tokenizer.apply(batch_df, self._text))
        corpus = build_corpus_from_known_terms(
            documents, self._vocabulary, self._vocab_size
        )
        if corpus.n_tokens:
            training = Training.start(
                corpus, model.settings, earlier_counts=model.terms
            ).run_to(self._iterations)
            counts = self._vocabulary.join(training.term_counts(), "term_id")
            model = replace(
                model,
                terms=counts,
                n_documents=model.n_documents + training.count_documents(),
            )
        self._saved.append(save_model(model, self._models.path, batch_id))
        if len(self._saved) > MAX_RETAINED_MODELS:
            self._saved.pop(0).discard()

    def result(self) -> DataFrame:
        """Return each topic's most probable terms with ``n_docs``, the number of training documents."""
        model = self.model()
        return (
            model.smoothed()
            .top_terms()
            .withColumn("n_docs", lit(model.n_documents).cast("long"))
        )
