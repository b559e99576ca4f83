"""Helpers for starting streaming queries and managing their lifecycle."""

import json
import logging
import threading
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tideway.functions.clock import SECOND, to_interval_string
from tideway.session import (
    SHUFFLE_PARTITIONS_CONF,
    is_local,
    get_shuffle_partitions,
    temporary_settings,
)
from tideway.storage import Storage

log = logging.getLogger(__name__)

TRIGGER_INTERVAL = 25 * SECOND

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_PROVIDER_CONF = f"{_STATE_STORE_CONF_PREFIX}.providerClass"
_ROCKSDB_PROVIDER = f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
TRACK_STATE_ROWS_CONF = f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows"
# A plain rename is atomic on a POSIX filesystem, so avoid the default manager, which spawns
# subprocesses for every file. Hadoop already writes checksums on these filesystems.
_POSIX_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_SKIP_EMPTY_BATCHES_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}
# Prevents queries started on different threads from picking up each other's defaults.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Trigger:
    """A processing-time trigger, or an available-now trigger if ``every`` is None."""

    every: timedelta | None
    closing_batch: bool = True
    starts: bool = True

    def without_closing_batch(self) -> "Trigger":
        """Skip the no-data batch that applies the final watermark of an available-now run.

        If no output depends on the watermark, that batch only evicts state, which the next run
        does anyway.
        """
        return replace(self, closing_batch=False) if self.every is None else self


EVERY_25_SECONDS = Trigger(TRIGGER_INTERVAL)
ZERO_INTERVAL = Trigger(timedelta(0))
AVAILABLE_NOW = Trigger(None)
# Starts no query. The job only reads its directory, which another process may be writing to.
READ_ONLY = Trigger(None, starts=False)


def get_checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"


def get_or_store_initial_value(
    spark: SparkSession, folder: str, name: str, value: Any
) -> Any:
    """Persist ``value`` as JSON in ``folder`` on the job's first run, and return the stored value.

    Use this for settings that a checkpoint depends on but Spark does not validate, such as how
    state is keyed. Changing one on restart would silently produce incorrect results.
    """
    storage = Storage(spark, folder)
    path = f"{folder}/{name}.json"
    value_json = json.dumps(value)
    if not storage.exists(path):
        with storage.publishing(path) as temp_path:
            storage.write_text(temp_path, value_json)
    stored_json = storage.read_text(path)
    if stored_json != value_json:
        log.warning("the job in %s keeps the %s of its first start", folder, name)
    return json.loads(stored_json)


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger: Trigger,
    required: Mapping[str, str] | None = None,
) -> StreamingQuery | None:
    """Start a query checkpointed in ``folder``, resuming from the checkpoint if one exists.

    The ``required`` settings always apply; defaults apply only where the session has no value set.
    The query gets its own copy of the configuration, so the session's is left unchanged.
    """
    if not trigger.starts:
        return None
    defaults = {SHUFFLE_PARTITIONS_CONF: str(get_shuffle_partitions(spark))}
    if not is_local(spark):
        defaults |= _get_state_store_defaults(spark, trigger)
    if Storage(spark, folder).is_posix:
        defaults |= _POSIX_CHECKPOINT_SETTINGS
    if not trigger.closing_batch:
        defaults |= _SKIP_EMPTY_BATCHES_SETTINGS

    if trigger.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=to_interval_string(trigger.every))
    with _QUERY_START_LOCK:
        settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
        with temporary_settings(spark, {**settings, **(required or {})}):
            return writer.option(
                "checkpointLocation", get_checkpoint_path(folder)
            ).start()


class Job:
    """A handle to running queries, with a function that reads their committed output.

    When used as a context manager, the job stops its queries on exit.
    """

    def __init__(
        self, queries: Iterable[StreamingQuery | None], read: Callable[[], DataFrame]
    ):
        self.queries = [query for query in queries if query is not None]
        self.read = read

    def shown_as(self, transform: Callable[[DataFrame], DataFrame]) -> "Job":
        """Return a job with the same queries that applies ``transform`` to the output on read."""
        return Job(self.queries, lambda: transform(self.read()))

    def wait(self) -> DataFrame:
        """Await termination and return the output. If one query fails, the others are stopped."""
        with self:
            running = list(self.queries)
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        return self.read()

    def catch_up(self) -> None:
        """Block until all available input is processed, leaving the job running."""
        for query in self.queries:
            query.processAllAvailable()

    def follow(self, deliveries: Iterable[object]) -> DataFrame:
        """Process all available input after each delivery, then stop and return the output."""
        with self:
            for _ in deliveries:
                self.catch_up()
        return self.read()

    def watermark(self) -> datetime | None:
        """Return the minimum watermark across queries, or None if none has reported one yet."""
        reports = filter(None, (query.lastProgress for query in self.queries))
        watermarks = filter(
            None, (report.eventTime.get("watermark") for report in reports)
        )
        return min(map(datetime.fromisoformat, watermarks), default=None)

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, *error) -> None:
        self.stop()


def restart_per_delivery(
    deliveries: Iterable[object], start: Callable[..., Job]
) -> DataFrame:
    """Restart a job from its checkpoint after each delivery, simulating scheduled runs.

    ``start`` must accept a ``trigger`` keyword argument. The output is read after one final
    restart, which finds no new input and writes nothing.
    """
    for _ in deliveries:
        start(trigger=AVAILABLE_NOW).wait()
    return start(trigger=AVAILABLE_NOW).wait()


def _get_state_store_defaults(spark: SparkSession, trigger: Trigger) -> dict[str, str]:
    """Return defaults for disk-backed RocksDB state, unless the session sets another provider."""
    if (
        spark.conf.get(_STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER)
        != _ROCKSDB_PROVIDER
    ):
        return {}
    is_long_running = str(trigger.every is not None).lower()
    return {
        _STATE_STORE_PROVIDER_CONF: _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.boundedMemoryUsage": "true",
        # Use one state store per join partition, instead of four competing for the bounded memory.
        "spark.sql.streaming.join.stateFormatVersion": "3",
        # Changelog checkpointing speeds up commits for small batches. After the few large batches
        # of an available-now run, though, the next start would replay every put and delete.
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": is_long_running,
        # State row counts are only used in progress reports, and cost a read before every write.
        TRACK_STATE_ROWS_CONF: is_long_running,
    }
