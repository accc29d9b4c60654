"""Jobs that use a saved model without refitting. Where optional, ``model_dir`` defaults to the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    map_entries,
    posexplode,
    transform,
    transform_values,
    trunc,
    when,
)

from topicloom.functions import added_fields
from topicloom.operators.encoding import encode
from topicloom.operators.upserts import replace_collection
from topicloom.plans.inputs import (
    DOCUMENT_KEYS,
    CorpusSource,
    tokenize_corpus,
    read_corpus,
    read_store,
)
from topicloom.plans.outputs import JobOutputs
from topicloom.sources.exports import (
    export_top_terms,
    read_exported_terms,
    parse_record_fields,
    build_topic_records,
)
from topicloom.sources.models import (
    SavedModel,
    import_mllib_model,
    load_model,
    save_model,
)
from topicloom.sources.search_server import Transport, send_documents
from topicloom.sources.tables import read_table, repartition_for_parallelism
from topicloom.sources.workspace import materialize
from topicloom.topics import archive, quality
from topicloom.topics.inference import (
    Scorer,
    mean_mixtures,
    with_main_topic,
    word_topics,
)
from topicloom.topics.model import TERMS_PER_TOPIC, TopicModel


def _get_top_terms(model: TopicModel, size: int) -> DataFrame:
    return model.top_terms(size, [desc("expected_count"), "term_id"])


def describe_topics(
    spark: SparkSession, model_dir: str, *, size: int = TERMS_PER_TOPIC
) -> DataFrame:
    """Return each topic's top terms with their expected counts and normalized weights."""
    top_terms_df = _get_top_terms(load_model(spark, model_dir), size)
    return top_terms_df.select(
        "topic", "rank", "term_id", "term", "expected_count", "weight"
    )


def export_topics(
    spark: SparkSession,
    model_dir: str,
    *,
    size: int = TERMS_PER_TOPIC,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each topic's top terms to ``export`` as JSON records and read them back."""
    path = JobOutputs(spark, output_dir).path("export")
    export_top_terms(_get_top_terms(load_model(spark, model_dir), size), path)
    return read_exported_terms(spark, path)


def export_topics_to_store(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    index: str = "topic",
    size: int = TERMS_PER_TOPIC,
    endpoint: str | Transport | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``store_docs``, replacing all documents in ``index`` with each topic's top terms.

    Documents have the form ``{"Topic": 1, "<term>": 0.01}``, so searches can filter and count by ``Topic``. If
    ``endpoint`` is set, the records are also sent to a search server and its ``receipts`` are written. Returns all
    documents in the updated store, with ``topic_no``, ``term`` and ``weight`` populated for the exported ones.
    """
    outputs = JobOutputs(spark, output_dir)
    records_df = materialize(
        build_topic_records(
            _get_top_terms(load_model(spark, model_dir or data_dir), size)
        )
    )
    outputs.publish(
        "store_docs",
        replace_collection(
            read_store(spark, data_dir), "index_name", index, records_df
        ),
    )
    if endpoint is not None:
        leaves = transform(
            map_entries("fields"),
            lambda field: added_fields.make_leaf(field["key"], field["value"]),
        )
        documents_df = records_df.withColumns(
            {"index_name": lit(index), "document": added_fields.leaves_to_json(leaves)}
        )
        outputs.publish(
            "receipts",
            send_documents(
                documents_df.drop("fields"), *DOCUMENT_KEYS, endpoint, whole=True
            ),
        )

    fields = transform_values(added_fields.COLUMN, lambda _, entry: entry["value"])
    exported_cols = parse_record_fields(when(col("index_name") == index, fields))
    return read_store(spark, outputs.folder).select(
        *DOCUMENT_KEYS, "status", *exported_cols
    )


def import_saved_model(
    spark: SparkSession,
    foreign_dir: str,
    *,
    vocabulary: DataFrame | str,
    output_dir: str | None = None,
) -> DataFrame:
    """Import an MLlib model, save it as ``model`` for use by other jobs, and return the saved contents.

    ``vocabulary`` is a DataFrame of ``term_id`` and ``term``, or its Parquet path. The number of topics and the priors
    are read from ``foreign_dir``, which is not modified.
    """
    path = JobOutputs(spark, output_dir).path("model")
    vocabulary_df = (
        spark.read.parquet(vocabulary) if isinstance(vocabulary, str) else vocabulary
    )
    save_model(
        import_mllib_model(foreign_dir, vocabulary_df.select("term_id", "term")), path
    )
    model = SavedModel(spark, path)
    priors = {
        "doc_prior": model.settings.doc_prior,
        "term_prior": model.settings.term_prior,
    }
    return model.nodes("doc_no").withColumns(
        {name: lit(float(prior)) for name, prior in priors.items()}
    )


def model_topic_counts(spark: SparkSession, model_dir: str) -> DataFrame:
    """Validate the stored term-topic and document-topic counts and return each topic's size in both tables."""
    model = SavedModel(spark, model_dir)
    term_sizes_df, doc_sizes_df = (
        archive.compute_topic_sizes(model.table(table), model.settings.n_topics).select(
            lit(kind).alias("kind"), "*"
        )
        for kind, table in (("term", "model_terms"), ("document", "model_docs"))
    )
    return term_sizes_df.union(doc_sizes_df)


def dominant_and_weakest_topic(
    spark: SparkSession, model_dir: str, *, key: str = "doc_no"
) -> DataFrame:
    """Return the highest- and lowest-weighted topic for each archived document."""
    model = SavedModel(spark, model_dir)
    return archive.get_dominant_and_weakest_topics(
        model.table("model_docs"), [key], model.settings.n_topics
    )


def top_documents_per_topic(
    spark: SparkSession, model_dir: str, *, key: str = "doc_no", size: int = 10
) -> DataFrame:
    """Return the archived documents with the highest weight for each topic."""
    model = SavedModel(spark, model_dir)
    top_docs_df = archive.rank_documents_by_topic(
        model.table("model_docs"), key, model.settings.n_topics, size
    )
    return top_docs_df.select("topic", "rank", key, "weight", "doc_total")


def topic_buckets_by_source(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, size: int = 100
) -> DataFrame:
    """Aggregate archived documents by source and dominant topic for the largest sources, including source names."""
    model = SavedModel(spark, model_dir or data_dir)
    buckets_df = archive.aggregate_by_dominant_topic(
        model.table("model_docs"), "source_id", model.settings.n_topics, size
    )
    enriched_df = buckets_df.join(
        read_table(spark, data_dir, "data_sources"), "source_id", "left"
    )
    source_count = col("group_count").alias("source_count")
    return enriched_df.select(
        "source_id", "topic", "source_name", source_count, "doc_count", "mean_weight"
    )


def topic_coherence(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    size: int = TERMS_PER_TOPIC,
) -> DataFrame:
    """Compute each topic's coherence from the co-occurrence of its top terms in the corpus."""
    model = load_model(spark, model_dir or data_dir)
    tokenized_df = tokenize_corpus(spark, data_dir, tokenizer=model.tokenizer)
    return quality.coherence(
        _get_top_terms(model, size),
        tokenized_df,
        ["path"],
        model.settings.n_topics,
        size,
    )


def _score_files(
    spark: SparkSession, files: CorpusSource, model_dir: str, *columns: str
) -> DataFrame:
    model = load_model(spark, model_dir)
    return Scorer(model).score(
        tokenize_corpus(spark, files, *columns, tokenizer=model.tokenizer)
    )


def infer_topics(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Infer topic weights for each file. All weights are 0 for a file with no in-vocabulary terms."""
    scored_df = _score_files(spark, data_dir, model_dir or data_dir)
    weights_df = scored_df.select("*", posexplode("mixture").alias("topic", "weight"))
    return weights_df.select("path", "topic", "n_tokens", "weight")


def assign_word_topics(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Explain each file's topic mixture by assigning every in-vocabulary term its most likely topic in that file."""
    model = load_model(spark, model_dir or data_dir)
    return word_topics(
        encode(tokenize_corpus(spark, data_dir, tokenizer=model.tokenizer)), model
    )


def topic_trend_by_month(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute each topic's mean weight by file modification month."""
    files_df = read_corpus(spark, data_dir).filter(col("modified_at").isNotNull())
    scored_df = _score_files(spark, files_df, model_dir or data_dir, "modified_at")
    month_start = trunc(col("modified_at").cast("date"), "month")
    return mean_mixtures(
        scored_df.withColumn("month_start", month_start), ["month_start"]
    )


def saved_model_perplexity(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the model's perplexity on each source's files; lower is better."""
    perplexity_df = quality.perplexity(
        _score_files(spark, data_dir, model_dir or data_dir, "source_id"), ["source_id"]
    )
    return perplexity_df.filter(col("n_scored") > 0).withColumnRenamed(
        "n_scored", "n_tokens"
    )


def tag_documents_with_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``store_docs`` with each document's dominant topic, overwriting any existing topic assignments."""
    model = load_model(spark, model_dir or data_dir)
    store_df = repartition_for_parallelism(
        read_store(spark, data_dir).drop("n_tokens", "topic", "topic_weight"),
        *DOCUMENT_KEYS,
    )
    scored_df = Scorer(model).score(
        model.tokenizer.apply(store_df.withColumn("_text", col("body")), "_text")
    )
    tagged_df = JobOutputs(spark, output_dir).publish(
        "store_docs", with_main_topic(scored_df)
    )
    return tagged_df.select(
        *DOCUMENT_KEYS, "status", "n_tokens", "topic", "topic_weight"
    )
