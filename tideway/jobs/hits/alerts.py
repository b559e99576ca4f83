"""Alerts for traffic spikes and outages by zip code."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, unix_micros

from tideway.functions.clock import MINUTE, to_micros
from tideway.jobs.hits.parse import with_payload_fields
from tideway.operators.sessions import activity_spans
from tideway.streaming.change_log import ChangeLog
from tideway.streaming.job import EVERY_25_SECONDS, Job, Trigger
from tideway.streaming.sinks import start_foreach_batch
from tideway.streaming.surges import SurgeRule, start_surge_alerts
from tideway.streaming.tables import PartitionedTable

# Exceeding half the total of the previous ten minutes equals exceeding five times their mean.
SPIKE_RULE = SurgeRule(period=MINUTE, lookback=10, min_count=10, factor=0.5)


def start_spike_alerts(
    messages: DataFrame, folder: str, trigger: Trigger = EVERY_25_SECONDS
) -> Job:
    """Alert on each zip code and minute whose count far exceeds that of the preceding minutes."""
    hits = with_payload_fields(messages, "zip")
    return start_surge_alerts(
        hits, "msg_time", "zip", SPIKE_RULE, folder, trigger
    ).shown_as(
        lambda alerts: alerts.select(
            "zip", col("period_start").alias("minute_start"), "count", "previous_count"
        )
    )


def start_silence_alerts(
    messages: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    silence: timedelta = 5 * MINUTE,
    watermark: timedelta | None = None,
) -> Job:
    """Track outages in which a zip code sends no messages for longer than ``silence``.

    Each row has ``zip``, ``silent_from`` and ``resumed_at``, which is null for an ongoing outage.
    Every batch checks all zip codes against the topic's latest message time and writes the result
    to a ``status`` table, so an outage is reported without waiting for the zip code's next message.
    Past outages are the gaps between the stored activity spans.
    """
    spark = messages.sparkSession
    spans = activity_spans(
        with_payload_fields(messages, "zip"), "zip", "msg_time", silence, watermark
    )
    span_log = ChangeLog(spark, f"{folder}/data", spans.schema, ["window_start", "zip"])
    status_table = PartitionedTable(
        spark, f"{folder}/status", "zip string, last_time timestamp, silent boolean"
    )

    def is_outage(end_time: Column | str) -> Column:
        return unix_micros(end_time) - unix_micros("last_time") > to_micros(silence)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        span_log.append(batch_df, batch_id)
        activity = status_table.read().unionByName(
            span_log.read_batch(batch_id), allowMissingColumns=True
        )
        max_event_time = activity.agg(F.max("last_time")).scalar()
        last_seen = activity.groupBy("zip").agg(F.max("last_time").alias("last_time"))
        status_table.replace(
            last_seen.withColumn("silent", is_outage(max_event_time)), batch_id
        )

    def read_outages() -> DataFrame:
        next_span_start = lead("first_time").over(
            Window.partitionBy("zip").orderBy("first_time")
        )
        span_history = span_log.read_latest().withColumn("resumed_at", next_span_start)
        return (
            span_history.filter(is_outage("resumed_at"))
            .unionByName(status_table.read().filter("silent"), allowMissingColumns=True)
            .filter(col("zip").isNotNull())
            .select("zip", col("last_time").alias("silent_from"), "resumed_at")
        )

    return Job(
        [start_foreach_batch(spans, process_batch, folder, trigger, "update")],
        read_outages,
    )
