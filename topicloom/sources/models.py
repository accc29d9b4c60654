"""Save and load topic models.

A model directory contains the Parquet tables ``model_vocab`` (term_id, term) and ``model_terms`` (term_id,
topic_weights). It may also contain ``model_docs``, ``stop_words`` and ``model_settings.json``. If the
settings file is missing, the default settings and tokenizer apply.
"""

import json
from dataclasses import asdict

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from topicloom.functions.mixtures import (
    are_valid_counts,
    are_positive_counts,
    total_weight,
)
from topicloom.operators.tokenizer import LETTER_TERMS, Tokenizer
from topicloom.sources import filesystem
from topicloom.sources.filesystem import ManagedFolder
from topicloom.sources.tables import DataFolders, read_table, table_exists, table_path
from topicloom.sources.versions import VersionedTable
from topicloom.topics.model import TopicModel
from topicloom.topics.settings import LdaSettings

_SETTINGS_FILE = "model_settings.json"


def save_model(
    model: TopicModel, path: str, version: int | None = None
) -> ManagedFolder:
    """Save the model's tables and metadata as the latest version under ``path``."""
    spark = model.terms.sparkSession
    tokenizer = model.tokenizer
    tables = {
        "model_vocab": model.terms.select("term_id", "term").dropna(),
        "model_terms": model.terms.select("term_id", "topic_weights"),
        "model_docs": model.documents,
        "stop_words": tokenizer.stop_words,
    }
    metadata = {
        "lda": asdict(model.settings),
        "tokenizer": {"rule": tokenizer.rule, "min_length": tokenizer.min_length},
        "has_stop_words": tokenizer.stop_words is not None,
        "n_documents": model.n_documents,
    }
    with VersionedTable(spark, path).new_version(version) as folder:
        for name, df in tables.items():
            if df is not None:
                df.write.parquet(table_path(folder.path, name))
        filesystem.write_text(
            spark, f"{folder.path}/{_SETTINGS_FILE}", json.dumps(metadata)
        )
    return folder


class SavedModel:
    """Reader for a model directory at ``path``, or for the latest version that ``save_model`` wrote under it."""

    def __init__(self, spark: SparkSession, path: DataFolders):
        self._spark = spark
        folders = [path] if isinstance(path, str) else path
        model_folders = (
            folder for folder in folders if table_exists(spark, folder, "model_terms")
        )
        self._folder = (
            next(model_folders, None)
            or VersionedTable(spark, folders[0]).current_path()
        )
        settings_path = f"{self._folder}/{_SETTINGS_FILE}"
        has_settings = filesystem.exists(spark, settings_path)
        self._noted = (
            json.loads(filesystem.read_text(spark, settings_path))
            if has_settings
            else {}
        )
        self.settings = LdaSettings(**self._noted.get("lda", {}))

    def table(self, name: str) -> DataFrame:
        """Read a raw table from the model directory."""
        return read_table(self._spark, self._folder, name)

    def load(
        self, with_documents: bool = False, with_unseen_terms: bool = False
    ) -> TopicModel:
        """Load the model, keeping only terms whose weights are all positive and finite.

        ``with_unseen_terms`` also keeps terms with zero weights, for which a model still in training has no counts
        yet. Such a model must not be used for scoring, since it assigns those terms zero probability.
        """
        stop_words = (
            self.table("stop_words") if self._noted.get("has_stop_words") else None
        )
        weights = col("topic_weights")
        n_topics = self.settings.n_topics
        is_valid = (
            are_valid_counts(weights, n_topics)
            if with_unseen_terms
            else are_positive_counts(weights, n_topics)
        )
        return TopicModel(
            terms=self.table("model_vocab").join(
                self.table("model_terms").filter(is_valid), "term_id"
            ),
            settings=self.settings,
            tokenizer=Tokenizer(
                **self._noted.get("tokenizer", {}), stop_words=stop_words
            ),
            documents=self.table("model_docs") if with_documents else None,
            n_documents=self._noted.get("n_documents"),
        )

    def nodes(self, doc_key: str) -> DataFrame:
        """Return the saved counts and their ``total`` by ``kind`` (term or document), ``node_id`` and ``term``."""
        term_weights = self.table("model_terms").join(
            self.table("model_vocab"), "term_id", "left"
        )
        terms = term_weights.select(
            lit("term").alias("kind"),
            col("term_id").alias("node_id"),
            "term",
            "topic_weights",
        )
        documents = self.table("model_docs").select(
            lit("document"), doc_key, lit(None), "topic_weights"
        )
        return terms.union(documents).withColumn(
            "total", total_weight(col("topic_weights"), self.settings.n_topics)
        )


def load_model(
    spark: SparkSession,
    path: str,
    with_documents: bool = False,
    with_unseen_terms: bool = False,
) -> TopicModel:
    """Load the model under ``path``; see ``SavedModel``."""
    return SavedModel(spark, path).load(with_documents, with_unseen_terms)


def import_mllib_model(
    path: str, vocabulary: DataFrame, tokenizer: Tokenizer = LETTER_TERMS
) -> TopicModel:
    """Import a ``DistributedLDAModel`` saved by either MLlib API, without loading it into a single JVM.

    MLlib does not store term strings, so ``vocabulary`` must map each vector index (``term_id``) to its ``term``;
    unmatched indices keep their counts. MLlib numbers documents from 0 upwards and terms from -1 downwards.
    """
    spark = vocabulary.sparkSession
    folder = (
        f"{path}/oldModel" if filesystem.exists(spark, f"{path}/oldModel") else path
    )
    metadata = spark.read.json(f"{folder}/metadata").first()
    counts = spark.read.parquet(f"{folder}/data/topicCounts")
    nodes = counts.select("id", vector_to_array("topicWeights").alias("topic_weights"))
    terms = nodes.filter(col("id") < 0).select(
        (-1 - col("id")).alias("term_id"), "topic_weights"
    )
    documents = nodes.filter(col("id") >= 0).withColumnRenamed("id", "doc_no")
    settings = LdaSettings(
        metadata.k, metadata.docConcentration[0], metadata.topicConcentration
    )
    return TopicModel(
        terms.join(vocabulary, "term_id", "left"), settings, tokenizer, documents
    )
