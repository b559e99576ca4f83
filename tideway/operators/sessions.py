"""Sessionization by key, based on an inactivity gap.

Spark's session windows can't emit open sessions without retaining all state indefinitely. This
module first reduces rows to spans, using a regular windowed aggregation that streams in update
mode, and then merges the spans into sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, unix_micros, when

from tideway.functions.clock import to_micros
from tideway.operators.windows import TimeWindows, aggregate_windows


def activity_spans(
    df: DataFrame,
    key_col: str,
    time_col: str,
    max_gap: timedelta,
    watermark: timedelta | None = None,
) -> DataFrame:
    """Return ``first_time``, ``last_time`` and ``count`` per key and window of length ``max_gap``.

    A span can't contain a gap longer than ``max_gap``, so every session consists of whole spans.
    """
    return aggregate_windows(
        df,
        time_col,
        TimeWindows(max_gap),
        [key_col],
        watermark,
        first_time=F.min(time_col),
        last_time=F.max(time_col),
        count=count("*"),
    ).drop("window_end")


def sessionize_spans(
    spans_df: DataFrame, key_col: str, max_gap: timedelta
) -> DataFrame:
    """Merge spans into sessions with the same aggregates, splitting on gaps above ``max_gap``.

    A key's span count is bounded by elapsed time regardless of traffic, so one task can sort them.
    """
    key_window = Window.partitionBy(key_col).orderBy("first_time")
    gap = unix_micros("first_time") - unix_micros(lag("last_time").over(key_window))
    return (
        spans_df.withColumn(
            "_session", count(when(gap > to_micros(max_gap), 1)).over(key_window)
        )
        .groupBy(key_col, "_session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("count").alias("count"),
        )
        .drop("_session")
    )
