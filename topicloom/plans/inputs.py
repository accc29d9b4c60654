"""Input readers and schema definitions shared by the jobs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from topicloom.operators.changes import ChangeFormat
from topicloom.operators.saved_searches import SearchableFields
from topicloom.operators.tokenizer import (
    LETTER_TERMS,
    WORDS,
    Tokenizer,
    english_stop_words,
)
from topicloom.operators.writes import WriteFormat
from topicloom.sources.tables import (
    read_table,
    repartition_for_parallelism,
    table_exists,
)
from topicloom.sources.text_files import read_text_files

DOCUMENT_KEYS = ("index_name", "doc_id")

DOCUMENT_WRITE_FORMAT = WriteFormat(
    keys=DOCUMENT_KEYS,
    seq="seq",
    payload="payload",
    typed_fields=StructType()
    .add("status", StringType())
    .add("category", StringType())
    .add("view_count", LongType())
    .add("score", DoubleType())
    .add("tags", ArrayType(StringType()))
    .add("meta", StructType().add("region", StringType()).add("editor", StringType())),
)

# The same format with every typed field lenient, so type mismatches never reject a write.
DOCUMENT_PATCH_FORMAT = replace(
    DOCUMENT_WRITE_FORMAT, lenient=DOCUMENT_WRITE_FORMAT.typed_fields.names
)

SEARCHABLE_FIELDS = SearchableFields(
    collection="index_name",
    terms=("author", "tags", "category", "status", "lang"),
    ranges=("serial_no", "view_count", "ratings"),
    lists=("tags", "ratings"),
)

PUBLISHED_QUERY = {"term": {"status": "published"}}
POPULAR_QUERY = {**PUBLISHED_QUERY, "range": {"view_count": (100, 5000)}}

TASK_CHANGE_FORMAT = ChangeFormat(
    key="task_id", seq="change_seq", on_insert={"created_at": "issued_at"}
)

# A (path, text) DataFrame, a data directory with a corpus_files table, or a text file, directory or glob.
CorpusSource = DataFrame | str

# An (id, sentence) DataFrame or sequence of tuples, or a data directory with sentence_rows and stop_words tables.
SentenceSource = DataFrame | Sequence[tuple[int, str | None]] | str


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents of all indexes from ``store_docs``."""
    return read_table(spark, data_dir, "store_docs")


def read_corpus(spark: SparkSession, source: CorpusSource) -> DataFrame:
    """Read the corpus as a DataFrame with one row per file, treating each file as a document."""
    if isinstance(source, DataFrame):
        return source
    if table_exists(spark, source, "corpus_files"):
        return read_table(spark, source, "corpus_files")
    return read_text_files(spark, source)


def tokenize_table(
    df: DataFrame,
    columns: Sequence[str],
    text_col: str,
    tokenizer: Tokenizer = LETTER_TERMS,
) -> DataFrame:
    """Tokenize ``text_col`` into ``terms``, keeping ``columns``, which together uniquely identify a row."""
    return tokenizer.apply(
        repartition_for_parallelism(df.select(*columns, text_col), *columns), text_col
    )


def tokenize_corpus(
    spark: SparkSession,
    source: CorpusSource,
    *columns: str,
    tokenizer: Tokenizer = LETTER_TERMS
) -> DataFrame:
    """Tokenize each file and return its ``path``, any additional ``columns`` and its ``terms``."""
    return tokenize_table(
        read_corpus(spark, source), ["path", *columns], "text", tokenizer
    )


def tokenize_sentences(
    spark: SparkSession, source: SentenceSource
) -> tuple[DataFrame, Tokenizer]:
    """Return each sentence's ``id`` and ``terms``, along with the tokenizer. Defaults to Spark's English stop words."""
    if isinstance(source, str):
        df = read_table(spark, source, "sentence_rows")
        stop_words = read_table(spark, source, "stop_words")
    else:
        df = (
            source
            if isinstance(source, DataFrame)
            else spark.createDataFrame(source, "id bigint, sentence string")
        )
        stop_words = english_stop_words(spark)
    tokenizer = Tokenizer(WORDS, stop_words=stop_words)
    return (
        tokenizer.apply(
            repartition_for_parallelism(df.select("id", "sentence")), "sentence"
        ),
        tokenizer,
    )
