"""Streaming counts per window and key, in each supported output mode."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tideway.functions.clock import MINUTE, time_bucket_index
from tideway.operators.windows import TimeWindows, count_in_windows
from tideway.streaming import sinks
from tideway.streaming.change_log import ChangeLog
from tideway.streaming.job import Job, Trigger
from tideway.streaming.lateness import (
    SINGLE_WATERMARK_SETTINGS,
    LateRowLog,
    preaggregate_event_times,
)
from tideway.streaming.tables import cached, upsert

MODES = ("append", "complete", "update", "upsert")

# An upsert rewrites whole partitions, so each should span little more time than one micro-batch.
PARTITION_INTERVAL = 2 * MINUTE


def start_window_counts(
    rows: DataFrame,
    time: str,
    key: str,
    windows: TimeWindows,
    folder: str,
    trigger: Trigger,
    *,
    mode: str,
    watermark: timedelta | None = None,
    print_rows: int = 0,
    section: timedelta = PARTITION_INTERVAL,
) -> Job:
    """Start a job that outputs ``window_start``, ``window_end``, the key and its ``count``.

    ``mode`` controls what each micro-batch writes:

    * "append": windows finalized by the ``watermark``, each written once.
    * "complete": all counts, sorted by window. State is never evicted.
    * "update": changed counts, to a change log. Cheap to write; readers select the latest per key.
      With a ``watermark``, the late rows dropped in each batch are counted in a ``LateRowLog``.
    * "upsert": each time partition (of length ``section``) with a changed count. Cheap to read.

    The "complete" and "update" modes can also print the first ``print_rows`` rows they write.
    """
    if mode not in MODES:
        raise ValueError(f"unknown output mode {mode!r}; choose from {MODES}")
    if mode == "append" and watermark is None:
        raise ValueError(
            "append mode needs a watermark: without one, no count is ever final"
        )

    counts = count_in_windows(rows, time, windows, [key], watermark)
    keys = ["window_start", key]
    if mode == "append":
        return sinks.to_parquet(counts, folder, trigger)
    if mode == "complete":
        return sinks.write_to_snapshot(
            counts, folder, trigger, order_by=keys, print_rows=print_rows
        )
    if mode == "update" and watermark is None:
        return sinks.write_to_change_log(counts, folder, trigger, keys, print_rows)
    if mode == "update":
        event_times = rows.select(time)
        return _write_audited_change_log(
            counts, event_times, windows, watermark, folder, trigger, keys, print_rows
        )
    return sinks.upsert_to_table(
        counts,
        folder,
        trigger,
        combine=upsert(keys),
        section=time_bucket_index(keys[0], section),
    )


def _write_audited_change_log(
    counts: DataFrame,
    event_times: DataFrame,
    windows: TimeWindows,
    watermark: timedelta,
    folder: str,
    trigger: Trigger,
    keys: Sequence[str],
    print_rows: int,
) -> Job:
    """Log changed counts and check the same batch's ``event_times`` against the watermark."""
    changes = ChangeLog(counts.sparkSession, f"{folder}/data", counts.schema, keys)
    append_batch = sinks.make_append_handler(changes, print_rows)
    is_count = col("count").isNotNull()
    late_row_log, (time_col,) = (
        LateRowLog(counts.sparkSession, folder),
        event_times.columns,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch has one event time per input row, so pre-aggregate in each task before caching.
        with cached(
            preaggregate_event_times(batch, time_col, windows, "_rows")
        ) as aggregated:
            append_batch(aggregated.filter(is_count).select(*counts.columns), batch_id)
            event_time_counts = aggregated.filter(~is_count).select(time_col, "_rows")
            late_row_log.record(
                event_time_counts, batch_id, windows, watermark, "_rows"
            )

    combined = counts.unionByName(event_times, allowMissingColumns=True)
    query = sinks.start_foreach_batch(
        combined, write_batch, folder, trigger, "update", SINGLE_WATERMARK_SETTINGS
    )
    return Job([query], changes.read_latest)
