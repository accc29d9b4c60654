"""Tokenization settings, grouped so that they can be saved with a model."""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from topicloom.functions.text import (
    MIN_TERM_LENGTH,
    alphabetic_terms,
    lower_case,
    remove_words,
    word_tokens,
)
from topicloom.operators.joins import map_list_elements
from topicloom.sources.workspace import materialize

LETTERS = "letters"
WORDS = "words"

# Stop word lists up to this size are inlined in the query plan; larger lists use a join.
MAX_INLINE_STOP_WORDS = 5_000


@dataclass(frozen=True)
class Tokenizer:
    """A tokenization rule with an optional DataFrame of stop words.

    ``LETTERS`` splits on whitespace and keeps tokens of ``min_length`` or more Unicode letters.
    ``WORDS`` extracts every run of a-z, 0-9 and underscore.
    """

    rule: str = LETTERS
    min_length: int = MIN_TERM_LENGTH
    stop_words: DataFrame | None = None

    def __post_init__(self):
        if self.rule not in (LETTERS, WORDS):
            raise ValueError(
                f"Unknown tokeniser rule {self.rule!r}; use {LETTERS!r} or {WORDS!r}."
            )

    def apply(self, df: DataFrame, text_col: str) -> DataFrame:
        """Tokenize ``text_col`` and replace it with a ``terms`` array column."""
        tokens = (
            alphabetic_terms(text_col, self.min_length)
            if self.rule == LETTERS
            else word_tokens(text_col)
        )
        tokenized_df = df.select(
            *(name for name in df.columns if name != text_col), tokens.alias("terms")
        )
        return (
            tokenized_df
            if self.stop_words is None
            else remove_stop_words(tokenized_df, "terms", self.stop_words)
        )


# Tokenizer for all jobs on files and stored documents, and the default for saved models that do not specify one.
LETTER_TERMS = Tokenizer(LETTERS)


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words as a DataFrame with a ``word`` column."""
    return spark.createDataFrame(
        [(word,) for word in StopWordsRemover.loadDefaultStopWords("english")],
        "word string",
    )


def remove_stop_words(
    df: DataFrame,
    tokens_col: str,
    stop_words_df: DataFrame,
    max_inline: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Remove stop words from an array of lowercase tokens, ignoring case and duplicates in ``stop_words_df.word``.

    Null tokens are also removed, and a null array stays null.
    """
    normalized_df = stop_words_df.select(lower_case("word").alias("word")).dropna()
    inline_words = [row.word for row in normalized_df.take(max_inline + 1)]
    if len(inline_words) <= max_inline:
        return df.withColumn(tokens_col, remove_words(tokens_col, set(inline_words)))
    allowed_df = materialize(
        df.select(explode(tokens_col).alias("word"))
        .distinct()
        .join(normalized_df, "word", "left_anti")
    )
    return map_list_elements(
        df, tokens_col, allowed_df.withColumn("kept", col("word")), tokens_col
    )
