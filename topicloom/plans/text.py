"""Jobs that turn text into tokens, vocabularies and vectors."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, length, lit

from topicloom.functions.text import (
    filter_alphabetic,
    filter_by_length,
    whitespace_tokens,
    word_tokens,
)
from topicloom.operators import labels, vectors, vocabulary
from topicloom.operators.encoding import encode
from topicloom.operators.joins import lookup_join
from topicloom.operators.ranking import number_rows
from topicloom.operators.tokenizer import remove_stop_words
from topicloom.operators.vocabulary import COMMON_TERMS
from topicloom.plans.inputs import (
    DOCUMENT_KEYS,
    CorpusSource,
    SentenceSource,
    tokenize_corpus,
    read_corpus,
    read_store,
    tokenize_sentences,
    tokenize_table,
)
from topicloom.plans.outputs import JobOutputs
from topicloom.sources.tables import read_table, repartition_for_parallelism
from topicloom.sources.text_files import read_text_files
from topicloom.sources.workspace import materialize

SENTENCE_VOCAB_SIZE = 20

# Setting name -> (vocabulary size, minimum document frequency). A minimum below 1 is a fraction of the documents.
VOCABULARY_SETTINGS = {
    "default": (SENTENCE_VOCAB_SIZE, 0),
    "by_count": (5000, 5),
    "by_share": (5000, 0.01),
}


def whole_text_files(
    spark: SparkSession, location: str, *, skip_hidden: bool = False
) -> DataFrame:
    """Read a file, directory tree or glob into a DataFrame with one document per file."""
    return read_text_files(spark, location, skip_hidden)


def assign_doc_ids(spark: SparkSession, source: CorpusSource) -> DataFrame:
    """Assign zero-based document IDs in path order, with a first-row flag and the text length in code points."""
    lengths = read_corpus(spark, source).select(
        "path", length("text").cast("long").alias("n_chars")
    )
    # Materialize first: the sort samples its input, which would otherwise read every file twice.
    numbered = number_rows(materialize(lengths), ["path"], "doc_id").rows
    return numbered.select(
        "path", "doc_id", (col("doc_id") == 0).alias("is_first"), "n_chars"
    )


def corpus_tokens(spark: SparkSession, source: CorpusSource) -> DataFrame:
    """Return each file's terms, with token counts before and after the length filter."""
    files = repartition_for_parallelism(
        read_corpus(spark, source).select("path", "text"), "path"
    )
    tokenized = files.withColumn("tokens", whitespace_tokens("text")).withColumn(
        "long", filter_by_length("tokens")
    )
    return tokenized.select(
        "path",
        F.size("tokens").cast("long").alias("n_split"),
        F.size("long").cast("long").alias("n_long"),
        filter_alphabetic("long").alias("terms"),
    )


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each sentence on non-word characters and return its tokens with and without stop words."""
    sentences = read_table(spark, data_dir, "sentence_rows")
    stop_words = read_table(spark, data_dir, "stop_words")
    words = repartition_for_parallelism(sentences).select(
        "id", word_tokens("sentence").alias("words")
    )
    return remove_stop_words(
        words.withColumn("filtered", col("words")), "filtered", stop_words
    )


def rank_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all terms in the ``documents`` table by frequency, including each term's document frequency."""
    documents = tokenize_table(
        read_table(spark, data_dir, "documents"), ["doc_id"], "text"
    )
    return vocabulary.rank_terms(vocabulary.count_terms_and_documents(documents))


def corpus_vocabulary(
    spark: SparkSession, source: CorpusSource, *, n_common: int = COMMON_TERMS
) -> DataFrame:
    """Drop the corpus's most frequent terms as stop words and assign IDs to the rest."""
    return vocabulary.drop_common_terms(
        vocabulary.count_terms(tokenize_corpus(spark, source)), n_common
    )


def top_n_vocabulary(
    spark: SparkSession,
    source: SentenceSource,
    *,
    settings: Mapping[str, tuple[int, float]] = VOCABULARY_SETTINGS
) -> DataFrame:
    """For each setting, select the most frequent sentence tokens that meet the minimum document frequency."""
    sentences, _ = tokenize_sentences(spark, source)
    doc_terms = vocabulary.count_document_terms(sentences, ["id"])
    counts = materialize(
        doc_terms.groupBy("term").agg(
            F.sum("n").alias("term_count"), count("*").alias("doc_count")
        )
    )
    n_docs = sentences.select("id").distinct().count()

    def build_vocabulary(name: str, size: int, min_doc_freq: float) -> DataFrame:
        eligible = counts.filter(
            col("doc_count") >= vocabulary.min_doc_count(min_doc_freq, n_docs)
        )
        top_terms = vocabulary.most_frequent_terms(eligible, size)
        return top_terms.select(lit(name).alias("setting"), "term_id", *counts.columns)

    return reduce(
        DataFrame.union,
        (build_vocabulary(name, *setting) for name, setting in settings.items()),
    )


def count_vectors(
    spark: SparkSession, source: CorpusSource, *, n_common: int = COMMON_TERMS
) -> DataFrame:
    """Convert each file to a sparse vector of term counts over the corpus vocabulary."""
    encoded_corpus = encode(tokenize_corpus(spark, source))
    terms = vocabulary.drop_common_terms(encoded_corpus.term_counts(), n_common)
    vocab_size = lit(terms.count()).cast("long").alias("vocab_size")
    return vectors.count_vectors(encoded_corpus, terms).select(
        "path", vocab_size, "term_ids", "counts"
    )


def doc_term_counts(
    spark: SparkSession, source: CorpusSource, *, n_common: int = COMMON_TERMS
) -> DataFrame:
    """Return the non-zero entries of the corpus's document-term matrix in long format, for use in SQL tools."""
    entries = inline(arrays_zip("term_ids", "counts")).alias("term_id", "n")
    return count_vectors(spark, source, n_common=n_common).select("path", entries)


def dense_term_matrix(
    spark: SparkSession,
    source: SentenceSource,
    *,
    vocab_size: int = SENTENCE_VOCAB_SIZE
) -> DataFrame:
    """Return every entry of the sentences' document-term count matrix, including zeros."""
    sentences, _ = tokenize_sentences(spark, source)
    terms = materialize(
        vocabulary.most_frequent_terms(vocabulary.count_terms(sentences), vocab_size)
    )
    entries = vectors.dense_cells(
        vectors.merged_count_vectors(sentences, ["id"], terms), ["id"], vocab_size
    )
    return lookup_join(entries, terms, ["term_id"]).select("id", "term_id", "term", "n")


def encode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each file as a sequence of term IDs from the saved vocabulary and count out-of-vocabulary terms."""
    return vectors.encode_term_sequences(
        tokenize_corpus(spark, data_dir),
        ["path"],
        read_table(spark, data_dir, "model_vocab"),
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved vocabulary's coverage of each source, to help decide whether to refit the model."""
    files = tokenize_corpus(spark, data_dir, "source_id")
    return vocabulary.vocabulary_coverage(
        files, ["path"], "source_id", read_table(spark, data_dir, "model_vocab")
    )


def extend_vocabulary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add new corpus terms to the saved vocabulary, preserving existing IDs, and write it as ``vocabulary``."""
    counts = vocabulary.count_terms(tokenize_corpus(spark, data_dir))
    extended = vocabulary.extend_vocabulary(
        read_table(spark, data_dir, "model_vocab"), counts
    )
    return JobOutputs(spark, output_dir).publish("vocabulary", extended)


def top_terms_per_source(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Return the most frequent terms per source, excluding the most common terms across the store."""
    documents = tokenize_table(
        read_store(spark, data_dir), [*DOCUMENT_KEYS, "source_id"], "body"
    )
    ranked = vocabulary.top_terms_per_group(documents, "source_id", size)
    return ranked.select("source_id", "rank", "term", "term_count", "doc_count")


def index_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "author",
    output_dir: str | None = None
) -> DataFrame:
    """Index a string column of the store by descending frequency and write the rows and labels as ``indexed``."""
    path = JobOutputs(spark, output_dir).path("indexed")
    documents = read_store(spark, data_dir).select(*DOCUMENT_KEYS, column)
    labels.index_labels(documents, column, "label_index").save(path)
    return labels.Indexed.load(spark, path).rows


def decode_labels(
    spark: SparkSession, indexed_dir: str, *, column: str = "indices"
) -> DataFrame:
    """Map saved indices back to strings, using only the labels saved with them."""
    return labels.decode_labels(
        labels.Indexed.load(spark, indexed_dir), column, "labels"
    )
