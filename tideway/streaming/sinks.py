"""Sinks that persist streaming output to files. Each starts a job with its own directory.

The directory contains the job's ``checkpoint`` and ``data``. No sink collects a batch to the
driver: even the console sink prints from stored output, unlike Spark's built-in console and memory
sinks, which collect every batch.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tideway.sources.live import Topic
from tideway.storage import Storage
from tideway.streaming.change_log import ChangeLog
from tideway.streaming.job import EVERY_25_SECONDS, Job, Trigger, start_query
from tideway.streaming.tables import (
    BatchLog,
    MergeFunction,
    PartitionedTable,
    cached,
    create_empty_df,
)

MAX_ROWS_PER_FILE = 5_000_000
# Disable AQE coalescing: opening a file in many partition directories is slow even for few rows.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def start_foreach_batch(
    rows: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: str,
    trigger: Trigger,
    mode: str = "append",
    required: Mapping[str, str] | None = None,
) -> StreamingQuery | None:
    """Start a query that calls ``batch_handler`` with each micro-batch and its batch ID."""
    if mode != "append":
        trigger = trigger.without_closing_batch()
    writer = rows.writeStream.outputMode(mode).foreachBatch(batch_handler)
    return start_query(rows.sparkSession, writer, folder, trigger, required)


def to_parquet(
    rows: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    partition_by: Sequence[str] = (),
) -> Job:
    """Append each row exactly once to Parquet files, partitioned by ``partition_by``."""
    spark = rows.sparkSession
    writer = rows.writeStream.format("parquet").options(
        path=f"{folder}/data", maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = start_query(
        spark, writer, folder, trigger, NO_COALESCE_SETTINGS if partition_by else None
    )
    return Job(
        [query], lambda: read_parquet(spark, folder, rows.schema).select(*rows.columns)
    )


def read_parquet(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``to_parquet``, ignoring files from uncommitted batches.

    The explicit schema prevents partition values like ``zip=02139`` from being inferred as numbers.
    """
    return spark.read.schema(schema).parquet(f"{folder}/data")


def to_console(
    rows: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    print_rows: int = 50,
) -> Job:
    """Print the first rows of every batch and persist the full batch for later inspection."""
    batch_log = BatchLog(rows.sparkSession, f"{folder}/data", rows.schema)
    query = start_foreach_batch(
        rows, make_append_handler(batch_log, print_rows), folder, trigger
    )
    return Job([query], lambda: batch_log.read().drop("batch_id"))


def to_named_table(
    rows: DataFrame, folder: str, trigger: Trigger = EVERY_25_SECONDS, *, name: str
) -> Job:
    """Append the rows to files and register them in the catalog as the view ``name``.

    The view re-lists the files for each SQL statement, so it never needs a refresh.
    """
    spark = rows.sparkSession
    batch_log = BatchLog(spark, f"{folder}/data", rows.schema)
    # Write an empty batch first so the view has a schema before any data arrives.
    batch_log.append(create_empty_df(spark, rows.schema), -1)
    columns = ", ".join(map(_quote_identifier, rows.columns))
    data_path = _quote_identifier(Storage(spark, folder).qualified(batch_log.path))
    view_name = ".".join(map(_quote_identifier, name.split(".")))
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {columns} FROM parquet.{data_path}"
    )
    query = start_foreach_batch(rows, batch_log.append, folder, trigger)
    return Job([query], lambda: spark.sql(f"SELECT * FROM {view_name}"))


def write_to_change_log(
    aggregated_df: DataFrame,
    folder: str,
    trigger: Trigger,
    key_cols: Sequence[str],
    print_rows: int = 0,
) -> Job:
    """Append each batch's updated rows from a streaming aggregation to a ``ChangeLog``.

    Reading the job returns the latest row for each key.
    """
    change_log = ChangeLog(
        aggregated_df.sparkSession, f"{folder}/data", aggregated_df.schema, key_cols
    )
    query = start_foreach_batch(
        aggregated_df,
        make_append_handler(change_log, print_rows),
        folder,
        trigger,
        "update",
    )
    return Job([query], change_log.read_latest)


def write_to_topic(
    messages_df: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    *,
    topic: Topic,
) -> Job:
    """Publish each ``key`` and ``value`` at least once. Reading the job returns the whole topic."""
    spark = messages_df.sparkSession
    options = {**topic.options, "kafka.bootstrap.servers": topic.servers}
    writer = messages_df.writeStream.format(topic.connector).options(
        **options, topic=topic.name
    )
    reader = spark.read.format(topic.connector).options(**options, subscribe=topic.name)
    return Job([start_query(spark, writer, folder, trigger)], reader.load)


def write_to_snapshot(
    aggregated_df: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    *,
    order_by: Sequence[str],
    print_rows: int = 0,
) -> Job:
    """Overwrite a table with the complete, sorted result of a streaming aggregation on each batch.

    Rows that tie on ``order_by`` are sorted by one task, so include all grouping keys to avoid skew.
    """
    table = PartitionedTable(
        aggregated_df.sparkSession, f"{folder}/data", aggregated_df.schema
    )

    def read_snapshot() -> DataFrame:
        return table.read().orderBy(*order_by)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.replace(batch_df.orderBy(*order_by), batch_id)
        if print_rows:
            _print_batch(read_snapshot(), batch_id, print_rows)

    return Job(
        [start_foreach_batch(aggregated_df, write_batch, folder, trigger, "complete")],
        read_snapshot,
    )


def upsert_to_table(
    aggregated_df: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    *,
    combine: MergeFunction,
    section: Column,
) -> Job:
    """Merge the updated rows of a streaming aggregation into a ``PartitionedTable``."""
    table = PartitionedTable(
        aggregated_df.sparkSession, f"{folder}/data", aggregated_df.schema, section
    )

    def merge_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.merge(updates_df, batch_id, combine)

    return Job(
        [start_foreach_batch(aggregated_df, merge_batch, folder, trigger, "update")],
        table.read,
    )


def make_append_handler(
    batch_log: BatchLog, print_rows: int
) -> Callable[[DataFrame, int], None]:
    """Return a handler that appends each batch to a log and prints its first stored rows."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new = not batch_log.holds(batch_id)
        batch_log.append(batch_df, batch_id)
        if print_rows and is_new:
            _print_batch(batch_log.read_batch(batch_id), batch_id, print_rows)

    return append_batch


def _print_batch(rows: DataFrame, batch_id: int, print_rows: int) -> None:
    print(f"Batch: {batch_id}")
    rows.show(print_rows, truncate=False)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
