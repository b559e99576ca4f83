"""A table of impressions and their click counts that accepts arbitrarily late data.

The streaming join must evict rows to bound its state. This job instead stores them in tables
partitioned by event time, and recomputes only the partitions that a batch affects.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, unix_micros, when

from tideway.functions.clock import (
    HOUR,
    floor_div,
    to_micros,
    time_bucket_index,
    time_bucket_start,
)
from tideway.jobs.ads.feeds import CLICK_ATTRIBUTION_WINDOW, ad_events
from tideway.operators.timeline import ZERO_OFFSET, Timeline
from tideway.streaming.job import Job, Trigger
from tideway.streaming.sinks import start_foreach_batch
from tideway.streaming.tables import PartitionedTable

_IMPRESSIONS_SCHEMA = """
    impression_ad_id bigint, impression_time timestamp,
    clicks bigint, first_click_time timestamp, changed_in timestamp
"""
_CLICKS_SCHEMA = "ad_id bigint, event_time timestamp"


class ImpressionTable:
    """One row per impression, with its number of ``clicks`` and its ``first_click_time``.

    ``changed_in`` is the start of the arrival ``period`` of the batch that last changed the row.
    ``section`` is the event-time interval covered by each partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: timedelta,
        section: timedelta = HOUR,
    ):
        if section < CLICK_ATTRIBUTION_WINDOW:
            raise ValueError("a section must be at least as long as the click limit")
        self._period, self._section = period, section
        self._impressions = PartitionedTable(
            spark,
            f"{folder}/data",
            _IMPRESSIONS_SCHEMA,
            time_bucket_index("impression_time", section),
        )
        self._clicks = PartitionedTable(
            spark,
            f"{folder}/clicks",
            _CLICKS_SCHEMA,
            time_bucket_index("event_time", section),
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        return self._impressions.read(partitions)

    def merge(self, events: DataFrame, batch_id: int) -> set[int]:
        """Merge a batch of ``ad_events`` with ``arrived_at`` and return the affected partitions.

        The merge is idempotent: events that are already stored have no effect.
        """
        period_by_partition = self._touched_sections(events)
        affected_partitions = set(period_by_partition)
        if not affected_partitions or self._impressions.holds(batch_id):
            return affected_partitions

        new_clicks = events.filter("is_click").select("ad_id", "event_time")
        self._clicks.merge(
            new_clicks,
            batch_id,
            lambda existing, incoming: existing.union(incoming).distinct(),
        )
        updated_impressions = _recompute_click_counts(
            stored=self._impressions.read(affected_partitions),
            arrived=events.filter(~col("is_click")).select("ad_id", "event_time"),
            clicks=self._clicks.read(
                affected_partitions
                | {partition + 1 for partition in affected_partitions}
            ),
            now=time_bucket_start(lit(max(period_by_partition.values())), self._period),
        )
        self._impressions.replace(updated_impressions, batch_id)
        return affected_partitions

    def _touched_sections(self, events: DataFrame) -> dict[int, int]:
        """Map each impression partition the events may affect to its latest arrival period."""
        event_micros = unix_micros("event_time")
        partition_micros = to_micros(self._section)
        lookback = when(col("is_click"), to_micros(CLICK_ATTRIBUTION_WINDOW)).otherwise(
            0
        )
        partitions = array(
            floor_div(event_micros - lookback, partition_micros),
            floor_div(event_micros, partition_micros),
        )
        return dict(
            events.withColumn("section", explode(partitions))
            .groupBy("section")
            .agg(F.max(time_bucket_index("arrived_at", self._period)))
            .collect()
        )


def start_late_merge(
    impressions: DataFrame,
    clicks: DataFrame,
    folder: str,
    period: timedelta,
    trigger: Trigger | None = None,
) -> Job:
    """Merge every batch of the two streams into an ``ImpressionTable``.

    Late rows make a batch rewrite hours of data, so the default trigger fires once per ``period``.
    """
    table = ImpressionTable(impressions.sparkSession, folder, period)
    events = ad_events(impressions, clicks, "arrived_at")
    query = start_foreach_batch(events, table.merge, folder, trigger or Trigger(period))
    return Job([query], table.read)


def _recompute_click_counts(
    stored: DataFrame, arrived: DataFrame, clicks: DataFrame, now: Column
) -> DataFrame:
    existing = stored.toDF("ad_id", "event_time", *stored.columns[2:])
    impressions = existing.unionByName(arrived, allowMissingColumns=True).withColumn(
        "shown", lit(True)
    )
    merged_events = (
        impressions.unionByName(
            clicks.withColumn("clicked", lit(1)), allowMissingColumns=True
        )
        .groupBy("ad_id", "event_time")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("shown", "clicked", "clicks", "changed_in")
            )
        )
    )
    timeline = Timeline("ad_id", "event_time", ahead=CLICK_ATTRIBUTION_WINDOW)
    event_metrics = timeline.measure(
        merged_events,
        clicks_now=timeline.total("clicked", ZERO_OFFSET, CLICK_ATTRIBUTION_WINDOW),
        first_click_time=timeline.earliest(col("clicked") == 1),
    )
    is_unchanged = col("clicks_now") == col("clicks")
    return event_metrics.filter("shown").select(
        col("ad_id").alias("impression_ad_id"),
        col("event_time").alias("impression_time"),
        col("clicks_now").alias("clicks"),
        "first_click_time",
        when(is_unchanged, col("changed_in")).otherwise(now).alias("changed_in"),
    )
