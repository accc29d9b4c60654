"""Tokenisers. Each preserves token order and duplicates, and returns an empty array for null input."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
)

MIN_TERM_LENGTH = 4


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules; plain ``lower`` would depend on each executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(coalesce(lower_case(text), lit("")), lit(pattern), 0)


def whitespace_tokens(text: Column | str) -> Column:
    """Lowercase the text and split on ASCII whitespace. Non-breaking and other Unicode spaces are not delimiters."""
    return _extract_matches(text, r"\S+")


def word_tokens(text: Column | str) -> Column:
    """Extract runs of a-z, 0-9 and underscore from the lowercased text."""
    return _extract_matches(text, r"\w+")


def filter_by_length(tokens: Column | str, min_length: int = MIN_TERM_LENGTH) -> Column:
    """Keep the tokens of at least ``min_length`` code points."""
    return F.filter(tokens, lambda token: length(token) >= min_length)


def filter_alphabetic(tokens: Column | str) -> Column:
    """Keep the tokens made only of Unicode letters: ``spark,`` is dropped, not trimmed."""
    return F.filter(tokens, lambda token: token.rlike(r"\A\p{L}++\z"))


def alphabetic_terms(text: Column | str, min_length: int = MIN_TERM_LENGTH) -> Column:
    """Compute ``filter_alphabetic(filter_by_length(whitespace_tokens(text)))`` in one pass that supports codegen."""
    return _extract_matches(text, rf"(?<!\S)\p{{L}}{{{max(min_length, 1)},}}+(?!\S)")


def remove_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Drop null tokens and tokens in ``stop_words``, which should be a short list."""
    return F.filter(
        tokens, lambda token: token.isNotNull() & ~token.isin(sorted(stop_words))
    )


def count_word(text: Column | str, word: str) -> Column:
    """Count case-insensitive occurrences of ``word`` in ``word_tokens(text)`` without building the full token array."""
    token = word.lower()
    if not re.fullmatch(r"\w+", token, re.ASCII):
        raise ValueError(f"{word!r} is not a single token of a-z, 0-9 and underscore.")
    return size(_extract_matches(text, rf"{token}(?<!\w{token})(?!\w)")).cast("long")
