"""Hourly user activity, grouped by attributes from static dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tideway.functions.clock import DAY, HOUR, time_bucket_index, slot_start
from tideway.streaming.job import EVERY_25_SECONDS, Job, Trigger
from tideway.streaming.sinks import start_foreach_batch
from tideway.streaming.tables import PartitionedTable, make_sum_merge

_GROUP_KEYS = ("hour_start", "nation", "segment")
_COUNTS_SCHEMA = """
    hour_start timestamp, nation string, segment string, events bigint, views bigint, clicks bigint
"""
_PARTITION_INTERVAL = 7 * DAY


def start_audience_counts(
    events: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
) -> Job:
    """Maintain hourly ``events``, ``views`` and ``clicks`` counts per ``nation`` and ``segment``.

    Each batch is pre-aggregated by user before the customer join, so a hot user doesn't skew it.
    The batch counts are then added to the stored totals, so the stream is stateless and no event is
    dropped as late. Unknown users are grouped under null; events without a timestamp are excluded.
    """
    partition_expr = time_bucket_index("hour_start", _PARTITION_INTERVAL)
    table = PartitionedTable(
        events.sparkSession, f"{folder}/data", _COUNTS_SCHEMA, partition_expr
    )
    customers_with_nation = customers.join(
        nations, col("c_nationkey") == col("n_nationkey"), "left"
    )
    user_attributes = customers_with_nation.select(
        col("c_custkey").alias("user_id"),
        col("n_name").alias("nation"),
        col("c_mktsegment").alias("segment"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        user_counts = batch_df.groupBy(
            "user_id", slot_start("ts", HOUR).alias("hour_start")
        ).agg(
            count("*").alias("events"),
            count_if(col("event_type") == "view").alias("views"),
            count_if(col("event_type") == "click").alias("clicks"),
        )
        enriched = user_counts.join(user_attributes, "user_id", "left").drop("user_id")
        table.merge(enriched, batch_id, make_sum_merge(_GROUP_KEYS))

    valid_events = events.select("ts", "user_id", "event_type").filter(
        col("ts").isNotNull()
    )
    return Job(
        [start_foreach_batch(valid_events, process_batch, folder, trigger)], table.read
    )
