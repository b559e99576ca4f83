"""Reporting queries over the hit archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, nullif

from tideway.functions.clock import HOUR, slot_start
from tideway.functions.iso_time import parse_iso_time


def find_busiest_day(hits: DataFrame) -> str | None:
    """Return the ``day`` with the most rows (earliest on ties), or None if no row has a day."""
    daily_counts = hits.filter(col("day").isNotNull()).groupBy("day").count()
    busiest = daily_counts.orderBy(desc("count"), "day").first()
    return busiest.day if busiest else None


def count_hits_per_partition(archive_df: DataFrame) -> DataFrame:
    return archive_df.groupBy("zip", "day").agg(count("*").alias("hits"))


def hourly_hits(archive_df: DataFrame, day: str | None) -> DataFrame:
    """Count ``hits`` per zip and UTC hour for ``day``, scanning only that day's partitions."""
    return (
        archive_df.filter(col("day") == lit(day))
        .withColumn("hit_time", parse_iso_time(col("hittime")))
        .groupBy("zip", slot_start("hit_time", HOUR).alias("hour_start"))
        .agg(count("*").alias("hits"))
    )


def reconcile(archive_df: DataFrame, window_counts: DataFrame) -> DataFrame:
    """Compare each zip's ``archived_rows`` with its number of ``windows`` and ``window_total``.

    The archive doesn't distinguish empty zips from missing ones, so both are treated as null on
    both sides. A zip present on only one side gets zeros for the other.
    """
    window_metrics = (
        window_counts.groupBy(nullif("zip", lit("")).alias("zip"), "window_start")
        .agg(F.sum("count").alias("window_total"))
        .select(
            "zip",
            lit(0).alias("archived_rows"),
            lit(1).alias("windows"),
            "window_total",
        )
    )
    archive_metrics = archive_df.select("zip", lit(1), lit(0), lit(0))
    sums = (F.sum(name).alias(name) for name in window_metrics.columns[1:])
    return window_metrics.union(archive_metrics).groupBy("zip").agg(*sums)
