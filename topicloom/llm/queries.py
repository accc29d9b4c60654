"""Jobs that run each training-data operator over the full tables in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2, size

from topicloom.llm.decontamination import find_contamination
from topicloom.llm.embedding_dedup import link_similar_vectors
from topicloom.llm.jaccard import link_similar_documents
from topicloom.llm.language_id import fit_language_profiles, identify_languages
from topicloom.llm.language_model import fit_language_model, score_texts
from topicloom.llm.main_text import extract_main_text, learn_weights
from topicloom.llm.mixing import allocate_copies
from topicloom.llm.repeats import remove_repeats
from topicloom.llm.token_store import write_token_store
from topicloom.llm.toxicity import fit_toxicity, score_toxicity
from topicloom.sources.tables import read_table
from topicloom.sources.workspace import fresh_folder

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2
HELD_OUT_FOLD = 2


def held_out(n_folds: int) -> Column:
    """Flag the documents held out from training: one of ``n_folds`` folds, by the CRC-32 of the id as a string."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return link_similar_documents(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a maximum-entropy model and its unigram baseline, trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out(7)))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, model)
    return scores.select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 200-byte substrings, and report each document's removal counts and resulting checksum."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_file: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read it back and report each document's offset and checksum."""
    return write_and_verify_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_file
    )


def write_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write a token store, then read it back and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    By default the output is a new directory in the shared folder, and the tokenizer is loaded from ``$TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    store = write_token_store(
        docs,
        output_dir or fresh_folder(docs.sparkSession, "tokens"),
        tokenizer_file,
        END_ID,
    )
    return store.read(packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using word and character n-gram profiles fitted on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    profiles = fit_language_profiles(docs.filter(~held_out(4)))
    return identify_languages(docs, profiles).select(
        "doc_id", held_out(4), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's copy count for a mix of 150% of the corpus size, with at most two epochs per source."""
    allocation = allocate_copies(read_table(spark, data_dir, "documents"))
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label and a cosine similarity of at least 0.93, keeping one per cluster."""
    return link_similar_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on three of four folds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(4))
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out(4), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, using weights learned from pages that declare an article element."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_weights(pages))
