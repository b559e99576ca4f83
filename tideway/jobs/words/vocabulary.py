"""Vocabulary statistics for the text stream: size, growth, heavy hitters and TextRank."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    inline,
    lit,
    when,
)

from tideway.functions import text
from tideway.functions.clock import DAY, HOUR, MINUTE, time_bucket_index, slot_start
from tideway.functions.sketches import distinct_sketch, frequent_items
from tideway.jobs.words.parse import explode_bigrams, explode_words
from tideway.operators.centrality import page_rank
from tideway.operators.sequences import Sequences
from tideway.operators.windows import TimeWindows, aggregate_windows
from tideway.streaming.job import ZERO_INTERVAL, Job, Trigger
from tideway.streaming.sinks import write_to_change_log

VOCABULARY_SIZE_WINDOWS = TimeWindows(10 * MINUTE, 5 * MINUTE)


def start_vocabulary_size(
    lines: DataFrame,
    folder: str,
    trigger: Trigger = ZERO_INTERVAL,
    windows: TimeWindows = VOCABULARY_SIZE_WINDOWS,
    watermark: timedelta | None = None,
) -> Job:
    """Track the number of ``words`` and the approximate ``distinct_words`` per window.

    The state for each window is one fixed-size HyperLogLog sketch.
    """
    sizes = aggregate_windows(
        explode_words(lines),
        "line_time",
        windows,
        [],
        watermark,
        words=count("*"),
        distinct_words=hll_sketch_estimate(distinct_sketch("word")),
    )
    return write_to_change_log(sizes, folder, trigger, ["window_start"])


def start_vocabulary_growth(
    lines: DataFrame, folder: str, trigger: Trigger = ZERO_INTERVAL
) -> Job:
    """Count first-seen ``new_words`` and cumulative ``known_words`` for each minute with words.

    The state holds one row per word, with the minute it first occurred, plus one null-word row
    per minute so that minutes with no new words are also reported.
    """
    words = col("words")
    occurrences = (
        lines.select(
            slot_start("line_time", MINUTE).alias("minute"),
            text.words(col("line_text")).alias("words"),
        )
        .filter(array_size(words) > 0)
        .select("minute", explode(concat(words, array(lit(None)))).alias("word"))
    )
    first_uses = occurrences.groupBy(
        "word", when(col("word").isNull(), col("minute")).alias("active_minute")
    ).agg(F.min("minute").alias("minute_start"))
    return write_to_change_log(
        first_uses, folder, trigger, ["word", "active_minute"]
    ).shown_as(_compute_vocabulary_growth)


def find_heavy_hitters(
    lines: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find words that make up at least ``min_support`` of each hour's ``total_words``.

    Each count ``estimate`` comes from a fixed-size hourly sketch whose error, as a fraction of the
    total, is less than half the ``tolerance``. There are therefore no false negatives, and no
    returned word is more than ``tolerance`` below ``min_support``.
    """
    candidates = frequent_items(
        "word", math.ceil(1 / (min_support - tolerance)), tolerance / 2
    )
    return (
        explode_words(lines)
        .groupBy(slot_start("line_time", HOUR).alias("hour_start"))
        .agg(count("*").alias("total_words"), candidates.alias("candidates"))
        .select(
            "hour_start", inline("candidates").alias("word", "estimate"), "total_words"
        )
        .filter(col("estimate") >= col("total_words") * (min_support - tolerance / 2))
        .select("hour_start", "word", "total_words", "estimate")
    )


def compute_textrank(lines: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each word's ``links`` to adjacent words and its TextRank ``score``.

    See Mihalcea and Tarau, 2004.
    """
    edges = explode_bigrams(lines).select("first_word", "second_word")
    return page_rank(edges, iterations).withColumnRenamed("node", "word")


def _compute_vocabulary_growth(first_uses: DataFrame) -> DataFrame:
    per_minute = first_uses.groupBy("minute_start").agg(
        count("word").alias("new_words")
    )
    by_minute = Sequences([], ["minute_start"], time_bucket_index("minute_start", DAY))
    return by_minute.sum_before(per_minute, known_before="new_words").select(
        "minute_start",
        "new_words",
        expr("known_before + new_words").alias("known_words"),
    )
