"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df, create_session_with_conf
from tideway.llm.core.frames import BROADCAST_THRESHOLD_KEY

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "x",
    "É é\xa0ß 語 😀",
    "\x00 \x1c \u2028",
    "a" * 300,
]


def generate_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate a string of random words, some containing non-ASCII characters."""
    rng = random.Random(seed)
    return " ".join(number_to_word(rng.randrange(vocabulary)) for _ in range(num_words))


def number_to_word(number: int) -> str:
    return str(number).translate(str.maketrans("0123456789", "aebdiknorñ"))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return the text with random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"new{seed}x{edit_index}"
        words[position : position + 1] = rng.choice(
            [[new_word], [new_word, words[position]], []]
        )
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with doc_id numbered from 0."""
    return create_df(spark, enumerate(texts), DOCUMENT_SCHEMA).repartition(3)


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts sorted by doc_id, nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in collect_sorted_by_id(df.select("doc_id", name))]


def create_no_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session with size-based broadcast joins disabled."""
    conf = {BROADCAST_THRESHOLD_KEY: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    return create_session_with_conf(spark, conf)
