"""Streaming ad metrics: per-minute click-through rate and click burst alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tideway.functions.clock import (
    DAY,
    MICROSECOND,
    MINUTE,
    SECOND,
    to_micros,
    time_bucket_index,
    slot_start,
)
from tideway.jobs.ads.feeds import ad_events
from tideway.jobs.ads.late_merge import ImpressionTable
from tideway.operators.dedupe import deduplicate
from tideway.operators.windows import TimeWindows, aggregate_windows
from tideway.streaming.job import (
    EVERY_25_SECONDS,
    Job,
    Trigger,
    get_or_store_initial_value,
)
from tideway.streaming.sinks import start_foreach_batch
from tideway.streaming.tables import PartitionedTable, upsert

BURST_WINDOWS = TimeWindows(10 * SECOND, 5 * SECOND)

_EVENTS_SCHEMA = "ad_id bigint, event_time timestamp, is_click boolean"
_ALERTS_SCHEMA = """
    window_start timestamp, window_end timestamp, ad_id bigint, clicks bigint, impressions bigint
"""


def start_click_rate_by_minute(
    impressions: DataFrame,
    clicks: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    section: timedelta = 10 * MINUTE,
) -> Job:
    """Maintain per-minute ``impressions`` and ``clicked`` counts, and the ``click_rate``.

    The feeds are matched in an ``ImpressionTable``, so the stream is stateless and accepts
    arbitrarily late rows. A batch processes only the affected partitions, each ``section`` long.
    """
    if section % MINUTE:
        raise ValueError("a section must be a whole number of minutes")
    spark = impressions.sparkSession
    impression_table = ImpressionTable(spark, f"{folder}/impressions", section, section)
    schema = "minute_start timestamp, impressions bigint, clicked bigint"
    counts_table = PartitionedTable(
        spark, f"{folder}/data", schema, time_bucket_index("minute_start", DAY)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        minute_counts = (
            impression_table.read(impression_table.merge(batch_df, batch_id))
            .groupBy(slot_start("impression_time", MINUTE).alias("minute_start"))
            .agg(
                count("*").alias("impressions"),
                count("first_click_time").alias("clicked"),
            )
        )
        counts_table.merge(minute_counts, batch_id, upsert(["minute_start"]))

    query = start_foreach_batch(
        ad_events(impressions, clicks, "arrived_at"), process_batch, folder, trigger
    )
    click_rate = col("clicked") / col("impressions")
    return Job(
        [query], lambda: counts_table.read().withColumn("click_rate", click_rate)
    )


def start_click_burst_alerts(
    impressions: DataFrame,
    clicks: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    watermark: timedelta | None = None,
    min_clicks: int = 5,
    section: timedelta = 10 * MINUTE,
) -> Job:
    """Alert on each ad and window with at least ``min_clicks`` and more clicks than impressions.

    This pattern suggests click fraud. An alert is written as soon as the counts qualify, and is
    retracted if enough impressions arrive later, unless a ``watermark`` has closed the window.

    Most events are the only one in their ad's windows, so a streaming aggregation would need
    several state rows per event. Instead, deduplicated events are stored in a table, and each batch
    recomputes the windows around the partitions it affects. ``section`` is the partition interval;
    a restart reuses the first run's value.
    """
    if section < BURST_WINDOWS.size:
        raise ValueError("a section must be at least as long as a window")
    spark = impressions.sparkSession
    section = (
        get_or_store_initial_value(spark, folder, "section", to_micros(section))
        * MICROSECOND
    )
    events = ad_events(impressions, clicks)
    partition_expr = time_bucket_index("window_start", section)
    events_table = PartitionedTable(
        spark,
        f"{folder}/events",
        _EVENTS_SCHEMA,
        time_bucket_index("event_time", section),
    )
    alerts_table = PartitionedTable(
        spark, f"{folder}/data", _ALERTS_SCHEMA, partition_expr
    )

    def merge_distinct(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return deduplicate(existing.unionByName(incoming), "event_time", None)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table.merge(batch_df, batch_id, merge_distinct)
        # The last windows of a partition overlap the next partition.
        affected_partitions = {
            partition - offset
            for partition in events_table.written_by(batch_id)
            for offset in (0, 1)
        }
        if affected_partitions:
            window_events = events_table.read(
                affected_partitions
                | {partition + 1 for partition in affected_partitions}
            )
            bursts = _detect_click_bursts(window_events, min_clicks).filter(
                partition_expr.isin(affected_partitions)
            )
            alerts_table.replace(
                bursts,
                batch_id,
                affected_partitions.intersection(alerts_table.sections),
            )

    if watermark is not None:
        events = deduplicate(events, "event_time", watermark)
    query = start_foreach_batch(
        events, process_batch, folder, trigger.without_closing_batch()
    )
    return Job([query], alerts_table.read)


def _detect_click_bursts(events: DataFrame, min_clicks: int) -> DataFrame:
    counts = aggregate_windows(
        events,
        "event_time",
        BURST_WINDOWS,
        ["ad_id"],
        clicks=count_if("is_click"),
        impressions=count_if(~col("is_click")),
    )
    return counts.filter(
        (col("clicks") >= min_clicks) & (col("clicks") > col("impressions"))
    )
