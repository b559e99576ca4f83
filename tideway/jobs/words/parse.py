"""Tokenize lines of text into words and bigrams."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, inline

from tideway.functions import text
from tideway.functions.clock import SECOND

# Lines are timestamped at ingestion, so they are rarely out of order.
WATERMARK = 10 * SECOND

Tokenizer = Callable[[Column], Column]


def explode_words(lines: DataFrame, tokenizer: Tokenizer = text.words) -> DataFrame:
    """Return one row per ``word``, with its ``line_time``."""
    return lines.select("line_time", explode(tokenizer(col("line_text"))).alias("word"))


def explode_bigrams(lines: DataFrame) -> DataFrame:
    """Return one row per bigram in a line: ``line_time``, ``first_word`` and ``second_word``."""
    tokenized_df = lines.select(
        "line_time", text.words(col("line_text")).alias("words")
    )
    return tokenized_df.select("line_time", inline(text.word_bigrams(col("words"))))
