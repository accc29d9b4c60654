"""Pipeline that converts raw documents into a token store for language model training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. Each output is checkpointed as Parquet in shared storage, so losing an executor only recomputes
part of one stage. A checkpoint is deleted once the next one is complete, so at most two exist at a time.
"""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from topicloom.llm.decontamination import drop_contaminated
from topicloom.llm.jaccard import drop_near_duplicates
from topicloom.llm.mixing import mix_documents
from topicloom.llm.queries import write_and_verify_tokens
from topicloom.llm.storage import RollingCheckpoint, store
from topicloom.llm.toxicity import drop_toxic, fit_toxicity
from topicloom.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size. Repeated documents keep their ``doc_id``."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store, then read it back and return each document's offset and checksum."""
    return write_and_verify_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with closing(RollingCheckpoint()) as checkpoint:
        for stage in upstream_stages:
            docs = checkpoint.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
