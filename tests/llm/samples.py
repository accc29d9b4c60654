"""Synthetic test documents and edge-case rows that every operator must handle."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

VOCABULARY = [
    "".join(random.Random(seed).choices("abcdefghéß語", k=2 + seed % 11))
    for seed in range(3_000)
]

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_NAMES = (
    "id row node root hits score size copies count digest kept spans start weight target draw shard n_links "
    "component_id source_key verdict features toxic article cell vector"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "One"),
    (-5, "oNE\n"),
    (-6, "Größe ÄÖ 語 \U0001f600 \x00 é   <|endoftext|> it's 1234"),
    (-7, random_text(-7, 120_000)),
    (-8, "x" * 70_000),
    (-9, random_text(9_009, 60)),
    (-9, random_text(9_009, 60)),
    (-10, random_text(9_010, 60)),
    (-10, random_text(9_011, 60)),
    (None, random_text(9_009, 60)),
    (None, None),
    (2**63 - 1, random_text(9_012, 60)),
]


def documents(spark, rows: list[tuple]) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})
