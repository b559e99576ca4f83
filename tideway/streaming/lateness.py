"""Per-batch metrics for late rows that the watermark drops from windowed counts.

Spark counts late rows only after partial aggregation, and retains metrics only for recent batches.
Here each batch's event times are passed alongside its counts and compared with the watermark.
"""

import json
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tideway.functions.clock import floor_div, to_micros
from tideway.operators.windows import TimeWindows
from tideway.storage import Storage

# Filter late rows using the watermark from all previous batches, rather than lagging by one batch.
SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

_LOG_ENTRY_SCHEMA = "batch_id bigint, watermark bigint, rows bigint, late_rows bigint, lost_counts bigint"


def preaggregate_event_times(
    df: DataFrame, time_col: str, windows: TimeWindows, weight_col: str
) -> DataFrame:
    """Pre-aggregate rows that differ only in ``time_col`` and fall in the same windows.

    Such rows are equally late. Each group keeps its latest time and a row count in ``weight_col``.
    """
    group_cols = [name for name in df.columns if name != time_col]
    grouped = df.groupBy(
        *group_cols, *_get_window_index_range(unix_micros(time_col), windows)
    )
    aggregated_df = grouped.agg(
        F.max(time_col).alias(time_col), count("*").alias(weight_col)
    )
    return aggregated_df.select(*df.columns, weight_col)


class LateRowLog:
    """A log of late-row metrics, with one entry per batch of the windowed job in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._path = spark, f"{folder}/late"
        self._storage = Storage(spark, folder)
        self._storage.make_folder(self._path)

    def read(self) -> DataFrame:
        """Return the applied ``watermark``, input ``rows`` and late-row metrics per ``batch_id``.

        ``late_rows`` counts rows dropped from at least one window. ``lost_counts`` is the number of
        dropped (row, window) pairs, which equals the total undercount in the stored output.
        """
        entries_df = self._spark.read.schema(_LOG_ENTRY_SCHEMA).json(self._path)
        return entries_df.withColumn("watermark", timestamp_micros("watermark"))

    def record(
        self,
        event_times_df: DataFrame,
        batch_id: int,
        windows: TimeWindows,
        watermark_delay: timedelta,
        weight_col: str | None = None,
    ) -> None:
        """Record late-row metrics for a batch, unless it is already logged.

        The first column must hold the event times. The optional ``weight_col`` holds the number of
        input rows that each row represents.
        """
        if self._storage.exists(self._file(batch_id)):
            return
        watermark = self._watermark_after(batch_id - 1)
        event_micros = unix_micros(event_times_df[0])
        size = to_micros(windows.size)
        step = to_micros(windows.step)
        last_ended_idx, last_started_idx = _get_window_index_range(
            event_micros, windows
        )
        last_closed_idx = least(last_started_idx, lit((watermark - size) // step))
        missed_windows = greatest(last_closed_idx - last_ended_idx, lit(0))
        weight = lit(1) if weight_col is None else col(weight_col)
        total_rows, late_rows, lost_counts, max_event_micros = event_times_df.agg(
            F.sum(when(event_micros.isNotNull(), weight)),
            F.sum(when(missed_windows > 0, weight)),
            F.sum(missed_windows * weight),
            F.max(event_micros),
        ).first()
        candidate_watermark_ms = max(
            0, (max_event_micros or 0) // 1000 - to_micros(watermark_delay) // 1000
        )
        entry = {
            "batch_id": batch_id,
            "watermark": watermark,
            "rows": total_rows or 0,
            "late_rows": late_rows or 0,
            "lost_counts": lost_counts or 0,
            "next_watermark": max(watermark, 1000 * candidate_watermark_ms),
        }
        with self._storage.publishing(self._file(batch_id)) as temp_path:
            self._storage.write_text(temp_path, json.dumps(entry))

    def _watermark_after(self, batch_id: int) -> int:
        """Return the watermark after a batch in epoch microseconds. As in Spark, it starts at 0."""
        if not self._storage.exists(self._file(batch_id)):
            return 0
        return json.loads(self._storage.read_text(self._file(batch_id)))[
            "next_watermark"
        ]

    def _file(self, batch_id: int) -> str:
        return f"{self._path}/{batch_id}.json"


def _get_window_index_range(
    event_micros: Column, windows: TimeWindows
) -> tuple[Column, Column]:
    """Return the indexes of the last ended and last started windows as of ``event_micros``."""
    size = to_micros(windows.size)
    step = to_micros(windows.step)
    return floor_div(event_micros - size, step), floor_div(event_micros, step)
