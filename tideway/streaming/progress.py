"""Persist streaming query progress reports and read them back as a DataFrame."""

import threading
import uuid
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQueryListener, listener

from tideway.session import temporary_settings
from tideway.storage import Storage
from tideway.streaming.job import TRACK_STATE_ROWS_CONF

_DELIVERY_TIMEOUT_SECONDS = 60

# The subset of fields read from Spark's JSON progress report.
_REPORT_SCHEMA = """
    id string, runId string, name string, timestamp timestamp, batchId bigint,
    numInputRows bigint, inputRowsPerSecond double, processedRowsPerSecond double,
    durationMs map<string, bigint>,
    eventTime map<string, timestamp>,
    stateOperators array<struct<numRowsTotal: bigint, numRowsUpdated: bigint,
                                memoryUsedBytes: bigint, numRowsDroppedByWatermark: bigint>>,
    sources array<struct<description: string, startOffset: string, endOffset: string,
                         numInputRows: bigint>>,
    sink struct<description: string>,
    observedMetrics map<string, map<string, bigint>>
"""
_EVENT_TIME_FIELDS = ("min", "avg", "max", "watermark")
# Matches the integer values in offset JSON, e.g. 5, {"logOffset": 5} or {"topic": {"0": 2, "1": 3}}.
_OFFSET_PATTERN = r"(?:^|:)\s*(-?\d+)\s*(?=[,}]|$)"


class ProgressRecorder(StreamingQueryListener):
    """A listener that persists every progress report of queries started in its ``with`` block.

    Spark retains only the last 100 reports per query, and only in memory. The block also enables
    state row tracking for available-now runs, where it is otherwise disabled on a cluster.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._session, self._path = spark, path
        self._storage = Storage(spark, path)
        self._storage.make_folder(path)
        self._ended: dict[str, threading.Event] = {}
        self._settings = ExitStack()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        self._ended[str(event.runId)] = threading.Event()

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        if str(event.progress.runId) in self._ended:
            with self._storage.publishing(
                f"{self._path}/{uuid.uuid4().hex}.json"
            ) as temp_path:
                self._storage.write_text(temp_path, event.progress.json)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if terminated := self._ended.get(str(event.runId)):
            terminated.set()

    def __enter__(self) -> "ProgressRecorder":
        self._session.streams.addListener(self)
        tracking_conf = {
            TRACK_STATE_ROWS_CONF: self._session.conf.get(TRACK_STATE_ROWS_CONF, "true")
        }
        self._settings.enter_context(temporary_settings(self._session, tracking_conf))
        return self

    def __exit__(self, *error) -> None:
        self._settings.close()
        # Events are asynchronous but ordered: a query's reports all precede its termination event.
        active_run_ids = {str(query.runId) for query in self._session.streams.active}
        termination_events = [
            event
            for run_id, event in self._ended.items()
            if run_id not in active_run_ids
        ]
        all_delivered = all(
            event.wait(_DELIVERY_TIMEOUT_SECONDS) for event in termination_events
        )
        self._session.streams.removeListener(self)
        if not all_delivered:
            raise TimeoutError("Spark did not deliver the last progress reports")

    def read(self) -> DataFrame:
        return read_progress(self._session, self._path)


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """Read stored reports in the ``schemas.PROGRESS_REPORTS`` schema used by the fleet reports.

    Two columns are added: ``late_rows``, the number of rows dropped by the watermark, and
    ``observed``, the integer metrics from ``DataFrame.observe``. Offsets are summed across the
    partitions of each source.
    """

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)

    def parse_offset(offset: Column) -> Column:
        return sum_array(
            regexp_extract_all(offset, lit(_OFFSET_PATTERN)).cast("array<bigint>")
        )

    duration_ms = col("durationMs")
    event_time = col("eventTime")
    durations = struct(
        duration_ms["addBatch"].alias("add_batch"),
        duration_ms["getBatch"].alias("get_batch"),
        coalesce(duration_ms["latestOffset"], duration_ms["getOffset"]).alias(
            "get_offset"
        ),
        duration_ms["queryPlanning"].alias("query_planning"),
        duration_ms["triggerExecution"].alias("trigger_execution"),
        duration_ms["walCommit"].alias("wal_commit"),
    )
    event_time_stats = struct(
        *(event_time[key].alias(f"{key}_time") for key in _EVENT_TIME_FIELDS)
    )
    operators = transform(
        "stateOperators",
        lambda operator: struct(
            operator.numRowsTotal.alias("num_rows_total"),
            operator.numRowsUpdated.alias("num_rows_updated"),
            operator.memoryUsedBytes.alias("memory_used_bytes"),
        ),
    )
    sources = transform(
        "sources",
        lambda source: struct(
            source.description.alias("description"),
            parse_offset(source.startOffset).alias("start_offset"),
            parse_offset(source.endOffset).alias("end_offset"),
            source.numInputRows.alias("num_input_rows"),
        ),
    )
    return spark.read.json(path, _REPORT_SCHEMA).select(
        col("id").alias("query_id"),
        col("runId").alias("run_id"),
        col("name").alias("query_name"),
        col("timestamp").alias("trigger_time"),
        col("batchId").alias("batch_id"),
        col("numInputRows").alias("num_input_rows"),
        col("inputRowsPerSecond").alias("input_rows_per_second"),
        col("processedRowsPerSecond").alias("processed_rows_per_second"),
        durations.alias("duration_ms"),
        when(event_time.isNotNull(), event_time_stats).alias("event_time"),
        operators.alias("state_operators"),
        sources.alias("sources"),
        col("sink.description").alias("sink_description"),
        sum_array(col("stateOperators.numRowsDroppedByWatermark")).alias("late_rows"),
        col("observedMetrics").alias("observed"),
    )
