from itertools import pairwise, product

from pyspark.sql.functions import col

from tests.support import create_df
from tideway.functions import text

SHORT_LINES = [
    "".join(line) for size in range(5) for line in product("a \t", repeat=size)
]


def apply_to_lines(spark, column_fn, lines):
    df = create_df(spark, [(line,) for line in lines], "line string")
    return dict(df.select("line", column_fn(col("line"))).collect())


def test_split_keeps_leading_and_inner_empty_tokens(spark):
    expected = {
        "a b  ": ["a", "b"],
        " a": ["", "a"],
        "": [""],
        "  ": [],
        "a  b": ["a", "", "b"],
        "a\u00a0b\t": ["a\u00a0b\t"],
        None: None,
    }
    assert apply_to_lines(spark, text.split_at_spaces, expected) == expected


def test_words_drops_empty_tokens(spark):
    expected = {line: list(filter(None, line.split(" "))) for line in SHORT_LINES}
    assert apply_to_lines(spark, text.words, SHORT_LINES) == expected


def test_word_bigrams_overlap(spark):
    lines = ["", "a", "a a", "a b  c a"]
    actual = apply_to_lines(
        spark, lambda line: text.word_bigrams(text.words(line)), lines
    )
    assert actual == {line: list(pairwise(line.split())) for line in lines}
