"""Helpers for generating small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, added to their input to test for name collisions.
CONFLICTING_COLUMN_NAMES = [
    "count",
    "key",
    "start",
    "line",
    "least",
    "row",
    "id",
    "_salt",
    "class_id",
    "toxic",
    "document",
    "a.b",
]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text with skewed word frequencies and some non-ASCII characters."""
    word_ids = [int(vocab_size ** rng.random()) for _ in range(num_words)]
    return " ".join(
        "".join("aenßtöirsé"[int(digit)] for digit in str(word_id)) + "w"
        for word_id in word_ids
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: dict[int, str | None], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of the texts in random order, with edge cases that must not affect any result.

    It includes a row with a null id, a duplicate row, a duplicate id with null text, and extra columns.
    """
    rows = list(texts.items())
    rows += (
        [(None, text) for _, text in rows[:1]]
        + rows[:1]
        + [(doc_id, None) for doc_id, _ in rows[1:2]]
    )
    random.Random(0).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        num_partitions
    )
    return df.withColumns({name: lit(7) for name in CONFLICTING_COLUMN_NAMES})
