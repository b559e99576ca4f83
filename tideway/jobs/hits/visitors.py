"""Visitor analytics: sessions, page transitions and unique visitors per zip."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    unix_micros,
    when,
)

from tideway.functions.clock import (
    HOUR,
    MINUTE,
    to_micros,
    time_bucket_index,
    slot_start,
    utc_day,
)
from tideway.functions.sketches import distinct_sketch
from tideway.jobs.hits.parse import with_payload_fields
from tideway.operators.sequences import Sequences
from tideway.operators.sessions import activity_spans, sessionize_spans
from tideway.session import materialize
from tideway.streaming.job import EVERY_25_SECONDS, Job, Trigger
from tideway.streaming.sinks import write_to_change_log


def start_visitor_sessions(
    messages: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    pause: timedelta = 30 * MINUTE,
    watermark: timedelta | None = None,
) -> Job:
    """Sessionize hits by visitor, including open sessions. A gap over ``pause`` ends a session."""
    hits = with_payload_fields(messages, "visitor").filter(col("visitor").isNotNull())
    spans = activity_spans(hits, "visitor", "msg_time", pause, watermark)
    return write_to_change_log(
        spans, folder, trigger, ["visitor", "window_start"]
    ).shown_as(
        lambda df: sessionize_spans(df, "visitor", pause).withColumnRenamed(
            "count", "hits"
        )
    )


def page_moves(messages: DataFrame, pause: timedelta = 30 * MINUTE) -> DataFrame:
    """Count page transitions (``moves``) from ``from_page`` to ``to_page``.

    ``share`` is the fraction of all transitions out of ``from_page``. A session starts with a
    transition from null and ends with one to null. Hits with the same timestamp are ordered by
    page. Sorting is partitioned by hour to spread skewed visitors, such as crawlers, across tasks.
    """
    parsed_df = with_payload_fields(messages, "visitor", "page").select(
        "visitor", "msg_time", "page"
    )
    hits = materialize(parsed_df.dropna().distinct(), "page-hits")
    sequences = Sequences(
        ["visitor"], ["msg_time", "page"], time_bucket_index("msg_time", HOUR)
    )
    gap = unix_micros("msg_time") - unix_micros("previous.msg_time")
    # Every hit emits an exit transition, which the next hit in the session cancels with a -1.
    transitions_sql = "stack(3, before, page, 1, page, NULL, 1, before, NULL, IF(before IS NULL, 0, -1))"
    transitions = (
        sequences.with_previous(hits)
        .withColumn("before", when(gap <= to_micros(pause), col("previous.page")))
        .select(expr(transitions_sql).alias("from_page", "to_page", "moves"))
        .groupBy("from_page", "to_page")
        .agg(F.sum("moves").alias("moves"))
    )
    transitions = materialize(transitions.filter("moves > 0"), "page-moves")
    totals = transitions.groupBy(col("from_page").alias("origin")).agg(
        F.sum("moves").alias("all")
    )
    return transitions.join(totals, col("from_page").eqNullSafe(col("origin"))).select(
        *transitions.columns, (col("moves") / col("all")).alias("share")
    )


def hourly_visitor_sketches(messages: DataFrame) -> DataFrame:
    """Compute ``hits`` and a mergeable HyperLogLog ``sketch`` of visitors per zip and hour."""
    return (
        with_payload_fields(messages, "zip", "visitor")
        .dropna(subset=["zip", "visitor"])
        .groupBy("zip", slot_start("msg_time", HOUR).alias("hour_start"))
        .agg(count("*").alias("hits"), distinct_sketch("visitor").alias("sketch"))
    )


def daily_visitors(hourly_sketches: DataFrame) -> DataFrame:
    """Compute exact ``hits`` and approximate distinct ``visitors`` per zip and UTC day."""
    return hourly_sketches.groupBy("zip", utc_day("hour_start").alias("day")).agg(
        F.sum("hits").alias("hits"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"),
    )
