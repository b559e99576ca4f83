"""Batch reports on impressions and clicks: click attribution and join diagnostics.

No report materializes impression-click pairs, so cost is linear rather than quadratic in an ad's
traffic.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tideway.functions.clock import (
    HOUR,
    SECOND,
    to_micros,
    millis_between,
    time_bucket_index,
)
from tideway.jobs.ads.feeds import (
    CLICK_COLUMNS,
    CLICK_ATTRIBUTION_WINDOW,
    IMPRESSION_COLUMNS,
    WATERMARK,
    ad_events,
    merge_ad_events,
    valid_clicks,
    valid_impressions,
)
from tideway.operators.timeline import ZERO_OFFSET, Timeline

CANDIDATE_WINDOWS_SECONDS = (1, 5, 10, 30, 60, 300)


def click_rates(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return each ad's total and matched impression and click counts, and click-through rate."""
    timeline = Timeline(
        "ad_id",
        "event_time",
        back=CLICK_ATTRIBUTION_WINDOW,
        ahead=CLICK_ATTRIBUTION_WINDOW,
    )
    event_metrics = timeline.measure(
        merge_ad_events(impressions, clicks),
        impressions_before=timeline.total(
            "shown", -CLICK_ATTRIBUTION_WINDOW, ZERO_OFFSET
        ),
        clicks_after=timeline.total("clicked", ZERO_OFFSET, CLICK_ATTRIBUTION_WINDOW),
    )
    ad_counts = event_metrics.groupBy("ad_id").agg(
        F.sum("shown").alias("impressions"),
        F.sum("clicked").alias("clicks"),
        count_if(expr("shown = 1 AND clicks_after > 0")).alias("clicked_impressions"),
        count_if(expr("clicked = 1 AND impressions_before > 0")).alias(
            "matched_clicks"
        ),
    )
    return ad_counts.withColumn(
        "click_rate", try_divide("clicked_impressions", "impressions")
    )


def attribute_last_touch(
    impressions: DataFrame,
    clicks: DataFrame,
    limit: timedelta = CLICK_ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Attribute each click to its latest matching impression, so that it is billed only once.

    ``candidates`` is the number of impressions that match the click.
    """
    timeline = Timeline("ad_id", "event_time", back=limit)
    event_metrics = timeline.measure(
        merge_ad_events(impressions, clicks),
        candidates=timeline.total("shown", -limit, ZERO_OFFSET),
        impression_time=timeline.latest(col("shown") == 1),
    )
    return event_metrics.filter("clicked = 1").select(
        col("ad_id").alias("click_ad_id"),
        col("event_time").alias("click_time"),
        "candidates",
        "impression_time",
        millis_between("impression_time", "event_time").alias("delay_ms"),
    )


def sweep_attribution_windows(
    impressions: DataFrame,
    clicks: DataFrame,
    windows_seconds: Sequence[int] = CANDIDATE_WINDOWS_SECONDS,
) -> DataFrame:
    """Return the number and fraction of clicks that each attribution window would match."""
    attributed_clicks = attribute_last_touch(
        impressions, clicks, max(windows_seconds) * SECOND
    )
    delay = unix_micros("click_time") - unix_micros("impression_time")
    window_stats = (
        struct(
            lit(seconds).alias("limit_seconds"),
            count("*").alias("clicks"),
            count_if(delay <= to_micros(seconds * SECOND)).alias("matched"),
        )
        for seconds in windows_seconds
    )
    return (
        attributed_clicks.agg(array(*window_stats).alias("limits"))
        .select(inline("limits"))
        .withColumn("matched_share", try_divide("matched", "clicks"))
    )


def find_unmatched_clicks(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return every click row that has no matching impression, with a ``reason``.

    The reason is "invalid" (no timestamp or no positive ad id), "never_shown", "too_early" (before
    the ad's first impression) or "too_late". For "too_late" clicks, ``last_impression_time`` is the
    time of the preceding impression, however old.
    """
    delay = unix_micros("event_time") - unix_micros("last_shown")
    reason = (
        when(~col("ever_shown"), "never_shown")
        .when(delay.isNull(), "too_early")
        .when(delay > to_micros(CLICK_ATTRIBUTION_WINDOW), "too_late")
    )
    distinct_unmatched = (
        _clicks_with_last_impression(impressions, clicks)
        .select("ad_id", "event_time", reason, "last_shown")
        .toDF(*CLICK_COLUMNS, "reason", "last_impression_time")
        .dropna(subset="reason")
    )
    is_valid = (col("click_ad_id") > 0) & col("click_time").isNotNull()
    invalid_clicks = clicks.filter(~is_valid.eqNullSafe(True)).select(
        *CLICK_COLUMNS, lit("invalid").alias("reason")
    )
    # The join restores duplicate rows. Adaptive query execution handles any resulting skew.
    unmatched_clicks = valid_clicks(clicks).join(
        distinct_unmatched, list(CLICK_COLUMNS)
    )
    return unmatched_clicks.unionByName(invalid_clicks, allowMissingColumns=True)


def peak_open_impressions(
    impressions: DataFrame, retention: timedelta = CLICK_ATTRIBUTION_WINDOW + WATERMARK
) -> DataFrame:
    """Return each ad's peak number of impression rows in join state, and when it first occurs."""
    impression_counts = (
        valid_impressions(impressions).groupBy(*IMPRESSION_COLUMNS).count()
    )
    timeline = Timeline(*IMPRESSION_COLUMNS, back=retention)
    peak_sort_key = struct(-col("open"), "impression_time")
    return (
        timeline.measure(
            impression_counts, open=timeline.total("count", -retention, ZERO_OFFSET)
        )
        .groupBy(col("impression_ad_id").alias("ad_id"))
        .agg(
            F.sum("count").alias("impressions"),
            F.max("open").alias("peak_open"),
            min_by("impression_time", peak_sort_key).alias("peak_time"),
        )
    )


def _clicks_with_last_impression(
    impressions: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return distinct clicks with their ad's ``last_shown`` time and ``ever_shown`` flag.

    The lookback is unbounded, but events are only sorted within each ad and hour. Impressions in
    other hours are looked up in a summary with one row per ad and hour.
    """
    hour = time_bucket_index("event_time", HOUR)
    hour_window = Window.partitionBy("ad_id", "hour").orderBy("event_time")
    impression_time = when(col("shown") == 1, col("event_time"))
    distinct_clicks = (
        merge_ad_events(impressions, clicks)
        .withColumn("hour", hour)
        .withColumn("in_hour", F.max(impression_time).over(hour_window))
        .filter("clicked = 1")
    )

    ad_window = Window.partitionBy("ad_id")
    prior_hours_window = ad_window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    hourly_summary = (
        ad_events(impressions, clicks)
        .groupBy("ad_id", hour.alias("hour"))
        .agg(F.max(when(~col("is_click"), col("event_time"))).alias("latest"))
        .select(
            "ad_id",
            "hour",
            F.max("latest").over(prior_hours_window).alias("before_hour"),
            F.max("latest").over(ad_window).isNotNull().alias("ever_shown"),
        )
    )
    return distinct_clicks.join(hourly_summary, ["ad_id", "hour"]).withColumn(
        "last_shown", coalesce("in_hour", "before_hour")
    )
