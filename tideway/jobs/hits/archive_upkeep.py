"""Compaction and backfills for the hit archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    least,
    lit,
    pmod,
    struct,
    when,
)

from tideway.jobs.hits.archive import (
    PARTITION_COLUMNS,
    ArchiveSnapshot,
    Days,
    to_archive_rows,
    rebalance_by_partition,
)
from tideway.jobs.hits.archive_reports import find_busiest_day
from tideway.session import materialize, get_shuffle_partitions
from tideway.streaming.sinks import MAX_ROWS_PER_FILE


def reload_day(messages: DataFrame, folder: str, day: str) -> None:
    """Overwrite one day of the archive with that day's hits from stored ``messages``.

    ``messages`` should be everything the archive stream has consumed so far. The reload is
    idempotent and doesn't affect other days.
    """
    _overwrite_day(to_archive_rows(messages), folder, day)


def reload_busiest_day(messages: DataFrame, folder: str) -> str | None:
    """Reload and return the day with the most hits in ``messages``; None if no hit has a day."""
    rows = materialize(to_archive_rows(messages), "parsed-hits")
    day = find_busiest_day(rows)
    if day is not None:
        _overwrite_day(rows, folder, day)
    return day


def compact(
    spark: SparkSession,
    folder: str,
    days: Days | None = None,
    rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Compact small files for ``days`` (all by default) into files of about ``rows_per_file`` rows.

    Partitions that are already compact stay in place. The rewrite is committed only if every
    partition's row count is unchanged. Returns each partition's ``hits`` and its file counts,
    ``files_before`` and ``files_after``.
    """
    snapshot = ArchiveSnapshot(spark, folder)
    rows = _with_partition_key(snapshot.rows(days))
    target_files = least(ceil(col("hits") / rows_per_file), "files")
    stats_before = materialize(
        _get_partition_stats(rows).withColumn("packs", target_files), "archive-folders"
    )
    needs_compaction = col("spread") | (col("files") > col("packs"))

    pending_stats = stats_before.filter(needs_compaction | col("pending"))
    pending_days = [row.day for row in pending_stats.select("day").distinct().collect()]
    is_pending = col("day").isin(pending_days) | (
        col("day").isNull() & (None in pending_days)
    )
    unchanged_stats = stats_before.filter(~needs_compaction)
    retained_partitions = unchanged_stats.filter(is_pending).select(
        "source", *PARTITION_COLUMNS
    )

    # A partition's output files get consecutive IDs, so each is written by a separate task.
    file_id = F.hash(*PARTITION_COLUMNS) + pmod(
        F.hash("file") + col("row"), col("packs")
    )
    num_tasks = get_shuffle_partitions(spark)
    compacted_df = rows.join(
        stats_before.filter(needs_compaction).select("folder", "packs"), "folder"
    )
    compacted_df = compacted_df.withColumn(
        "task", pmod(file_id, lit(num_tasks)).cast("int")
    )
    compacted_df = compacted_df.repartitionById(num_tasks, "task")

    with snapshot.rewriting(
        compacted_df, pending_days, 2 * rows_per_file, retained_partitions, days is None
    ) as staged_df:
        stats_after = _get_partition_stats(_with_partition_key(staged_df)).unionByName(
            unchanged_stats.drop("packs")
        )
        report = materialize(
            _compare_partition_stats(stats_before.drop("packs"), stats_after),
            "compaction-report",
        )
        if mismatch := report.filter("hits != hits_before").first():
            raise RuntimeError(f"compaction would change the archive: {mismatch}")
    return report.drop("hits_before")


def _overwrite_day(rows: DataFrame, folder: str, day: str) -> None:
    day_df = rebalance_by_partition(rows.filter(col("day") == day))
    ArchiveSnapshot(rows.sparkSession, folder).rewrite(day_df, [day])


def _with_partition_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("folder", struct(*PARTITION_COLUMNS))


def _get_partition_stats(rows: DataFrame) -> DataFrame:
    """Return each partition's ``hits``, ``files``, first ``source`` and ``pending`` flag.

    ``spread`` is true if the partition spans multiple sources.
    """
    return rows.groupBy("folder", *PARTITION_COLUMNS, "zip_text").agg(
        count("*").alias("hits"),
        count_distinct("file").alias("files"),
        F.min("source").alias("source"),
        (F.min("source") != F.max("source")).alias("spread"),
        F.max("pending").alias("pending"),
    )


def _compare_partition_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    def sum_metric(name: str, is_after: bool) -> Column:
        return F.sum(when(col("new") == is_after, col(name)).otherwise(0))

    combined_stats = before.withColumn("new", lit(False)).unionByName(
        after.withColumn("new", lit(True))
    )
    return combined_stats.groupBy(col("zip_text").alias("zip"), "day").agg(
        sum_metric("hits", True).alias("hits"),
        sum_metric("hits", False).alias("hits_before"),
        sum_metric("files", False).alias("files_before"),
        sum_metric("files", True).alias("files_after"),
    )
