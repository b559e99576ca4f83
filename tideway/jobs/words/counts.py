"""Streaming word and bigram counts over time windows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer

from tideway.functions import text
from tideway.functions.clock import MINUTE, SECOND
from tideway.jobs.words.parse import (
    WATERMARK,
    Tokenizer,
    explode_bigrams,
    explode_words,
)
from tideway.operators.windows import TimeWindows, count_in_windows
from tideway.streaming.counts import PARTITION_INTERVAL, start_window_counts
from tideway.streaming.job import ZERO_INTERVAL, Job, Trigger
from tideway.streaming.leaderboard import start_leaderboard
from tideway.streaming.sinks import write_to_change_log
from tideway.streaming.surges import SurgeRule, start_surge_alerts

CONSOLE_ROWS = 25
TREND_RULE = SurgeRule(period=5 * MINUTE, lookback=1, min_count=10, factor=3)


def start_word_counts(
    lines: DataFrame,
    folder: str,
    window_seconds: int,
    slide_seconds: int | None = None,
    *,
    trigger: Trigger = ZERO_INTERVAL,
    mode: str = "complete",
    watermark: timedelta | None = None,
    split: Tokenizer = text.split_at_spaces,
    print_rows: int = CONSOLE_ROWS,
    section: timedelta = PARTITION_INTERVAL,
) -> Job:
    """Count words per ``line_time`` window, using tumbling windows if no slide is given.

    The default output mode retains and rewrites all counts indefinitely. For a long-running stream,
    use another mode supported by ``start_window_counts`` and set a ``watermark``.
    """
    slide = None if slide_seconds is None else slide_seconds * SECOND
    windows = TimeWindows(window_seconds * SECOND, slide)
    return start_window_counts(
        explode_words(lines, split),
        "line_time",
        "word",
        windows,
        folder,
        trigger,
        mode=mode,
        watermark=watermark,
        print_rows=print_rows,
        section=section,
    )


def start_word_totals(
    lines: DataFrame,
    folder: str,
    window_seconds: int = 10,
    trigger: Trigger = ZERO_INTERVAL,
) -> Job:
    """Write windowed counts of non-empty words, summed on read into a total ``count`` per word.

    Closed windows are evicted, so the state never has to hold the whole vocabulary.
    """
    windowed_job = start_word_counts(
        lines,
        folder,
        window_seconds,
        trigger=trigger,
        mode="update",
        watermark=WATERMARK,
        split=text.words,
        print_rows=0,
    )
    return windowed_job.shown_as(
        lambda df: df.groupBy("word").agg(F.sum("count").alias("count"))
    )


def start_pair_counts(
    lines: DataFrame,
    folder: str,
    trigger: Trigger = ZERO_INTERVAL,
    window: timedelta = 10 * MINUTE,
    min_count: int = 2,
    watermark: timedelta | None = None,
) -> Job:
    """Count the bigrams that occur at least ``min_count`` times in a window."""
    bigram_cols = ["first_word", "second_word"]
    counts = count_in_windows(
        explode_bigrams(lines), "line_time", TimeWindows(window), bigram_cols, watermark
    )
    frequent_bigrams = counts.filter(col("count") >= min_count).drop("window_end")
    return write_to_change_log(
        frequent_bigrams, folder, trigger, ["window_start", *bigram_cols]
    )


def start_top_words(
    lines: DataFrame,
    folder: str,
    trigger: Trigger = ZERO_INTERVAL,
    places: int = 25,
    watermark: timedelta | None = None,
) -> Job:
    """Track the most frequent words in each minute."""
    words = explode_words(lines)
    counts = count_in_windows(
        words, "line_time", TimeWindows(MINUTE), ["word"], watermark
    )
    return start_leaderboard(counts, "word", places, folder, trigger).shown_as(
        lambda top_words: top_words.withColumnRenamed("window_start", "minute_start")
    )


def start_trending_words(
    lines: DataFrame,
    folder: str,
    trigger: Trigger = ZERO_INTERVAL,
    rule: SurgeRule = TREND_RULE,
) -> Job:
    """Detect words whose count spikes from one window to the next."""
    # Keep lines without words as a null word, since one may mark the start of the stream.
    word = explode_outer(text.words(col("line_text")))
    words = lines.select("line_time", word.alias("word"))
    alerts_job = start_surge_alerts(words, "line_time", "word", rule, folder, trigger)
    return alerts_job.shown_as(
        lambda alerts: alerts.withColumnRenamed("period_start", "window_start")
    )
