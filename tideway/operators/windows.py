"""Event-time window aggregations for batch and streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, window

from tideway.functions.clock import to_interval_string


@dataclass(frozen=True)
class TimeWindows:
    """Epoch-aligned windows with an inclusive start and an exclusive end.

    A new window starts every ``slide``. If ``slide`` is None, the windows are tumbling.
    """

    size: timedelta
    slide: timedelta | None = None

    def __post_init__(self) -> None:
        if min(self.size, self.step) <= timedelta(0):
            raise ValueError("window and slide must be longer than zero")
        if self.step > self.size:
            raise ValueError(
                f"the slide ({self.step}) is longer than the window ({self.size})"
            )

    @property
    def step(self) -> timedelta:
        return self.size if self.slide is None else self.slide

    def of(self, time_col: str) -> Column:
        return window(
            time_col, to_interval_string(self.size), to_interval_string(self.step)
        )


def with_watermark(df: DataFrame, time_col: str, delay: timedelta | None) -> DataFrame:
    """Apply a watermark of ``delay``. No-op for batch DataFrames or if ``delay`` is None."""
    if delay is None or not df.isStreaming:
        return df
    return df.withWatermark(time_col, to_interval_string(delay))


def aggregate_windows(
    df: DataFrame,
    time_col: str,
    windows: TimeWindows,
    keys: Sequence[str],
    watermark: timedelta | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate by window and key, returning ``window_start``, ``window_end``, keys and aggregates.

    Partial aggregation runs before the shuffle, so a hot key shuffles one row per task and window.
    """
    return (
        with_watermark(df, time_col, watermark)
        .groupBy(windows.of(time_col), *keys)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            *keys,
            *aggregates,
        )
    )


def count_in_windows(
    df: DataFrame,
    time_col: str,
    windows: TimeWindows,
    keys: Sequence[str],
    watermark: timedelta | None = None,
) -> DataFrame:
    """Return the row ``count`` per window and key. Null keys form their own group."""
    return aggregate_windows(df, time_col, windows, keys, watermark, count=count("*"))
