"""Text tokenization. Space is the only delimiter; case and punctuation are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    arrays_zip,
    greatest,
    lit,
    rtrim,
    split,
    when,
)


def split_at_spaces(line: Column) -> Column:
    """Split on single spaces, keeping leading and inner empty tokens but dropping trailing ones.

    An empty line yields one empty token; a line of only spaces yields none.
    """
    trimmed = rtrim(line)
    only_spaces = (trimmed == "") & (line != "")
    return when(only_spaces, array().cast("array<string>")).otherwise(
        split(trimmed, " ")
    )


def words(line: Column) -> Column:
    """Split on spaces and drop empty tokens."""
    return array_remove(split(line, " "), "")


def word_bigrams(tokens: Column) -> Column:
    """Return pairs of adjacent words as structs of ``first_word`` and ``second_word``."""
    num_bigrams = greatest(array_size(tokens) - 1, lit(0))
    zipped = arrays_zip(
        F.slice(tokens, 1, num_bigrams), F.slice(tokens, 2, num_bigrams)
    )
    return zipped.cast("array<struct<first_word: string, second_word: string>>")
