"""Input feed health metrics: volume, out-of-order data and watermark progress."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    struct,
    unix_micros,
    when,
)

from tideway.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    interval_literal,
    to_micros,
    time_bucket_index,
    slot_start,
)
from tideway.jobs.ads.feeds import WATERMARK
from tideway.operators.sequences import Sequences
from tideway.session import materialize
from tideway.streaming.job import EVERY_25_SECONDS, TRIGGER_INTERVAL, Job, Trigger
from tideway.streaming.sinks import write_to_change_log

CANDIDATE_DELAYS_SECONDS = (0, 10, 60, 600, 3600)


def start_traffic_overview(
    impressions: DataFrame,
    clicks: DataFrame,
    messages: DataFrame,
    lines: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
) -> Job:
    """Track each feed's row count and the messages' ``payload_bytes`` per minute.

    No watermark is set: the state is only one row per minute, and very late feeds still count.
    """
    zero_bytes = lit(0)
    arrivals_by_feed = {
        "impressions": impressions.select("arrived_at", zero_bytes),
        "clicks": clicks.select("arrived_at", zero_bytes),
        "messages": messages.select(
            "arrived_at", coalesce(length("msg_value"), zero_bytes)
        ),
        "lines": lines.select("line_time", zero_bytes),
    }
    arrivals = _union(
        df.toDF("time", "bytes").withColumn("feed", lit(feed))
        for feed, df in arrivals_by_feed.items()
    )
    per_minute = arrivals.groupBy(slot_start("time", MINUTE).alias("minute_start")).agg(
        *(count_if(col("feed") == feed).alias(feed) for feed in arrivals_by_feed),
        F.sum("bytes").alias("payload_bytes"),
    )
    return write_to_change_log(per_minute, folder, trigger, ["minute_start"])


def compute_join_watermarks(
    impressions: DataFrame,
    clicks: DataFrame,
    trigger_interval: timedelta = TRIGGER_INTERVAL,
    delay: timedelta = WATERMARK,
) -> DataFrame:
    """Compute the ad join's ``watermark`` after each trigger interval.

    ``held_by`` names the slower feed, which determines when unmatched impressions are emitted.
    """
    arrival_bucket = slot_start("arrived_at", trigger_interval).alias("slot_start")
    arrivals = impressions.select(arrival_bucket, "impression_time").unionByName(
        clicks.filter("click_ad_id > 0").select(arrival_bucket, "click_time"),
        allowMissingColumns=True,
    )
    time_cols = ["impression_time", "click_time"]
    per_bucket = (
        arrivals.dropna(how="all", subset=time_cols)
        .groupBy("slot_start")
        .agg(*(F.max(time_col).alias(time_col) for time_col in time_cols))
    )
    prior_max_df = _order_by_time_bucket().max_before(
        per_bucket, shown="impression_time", clicked="click_time"
    )

    impression_max = col("impression_max")
    click_max = col("click_max")
    clicks_lagging = click_max.isNull() | (click_max < impression_max)
    slower_feed_time = when(clicks_lagging, click_max).otherwise(impression_max)
    return prior_max_df.select(
        "slot_start",
        greatest("shown", "impression_time").alias("impression_max"),
        greatest("clicked", "click_time").alias("click_max"),
    ).withColumns(
        {
            "watermark": slower_feed_time - interval_literal(delay),
            "held_by": when(clicks_lagging, "clicks").otherwise("impressions"),
        }
    )


def count_late_rows_by_delay(
    feeds: Mapping[str, tuple[DataFrame, str]],
    delays_seconds: Sequence[int] = CANDIDATE_DELAYS_SECONDS,
    trigger_interval: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Count each feed's ``total_rows`` and ``late_rows`` for each candidate watermark delay.

    ``feeds`` maps a feed name to its DataFrame and event time column. Rows with a null event time
    are ignored. A row is late if it lags its feed's maximum event time from all earlier trigger
    intervals by at least the delay.
    """
    arrival_bucket = slot_start("arrived_at", trigger_interval).alias("slot_start")
    events = _union(
        feed.select(
            lit(name).alias("feed"),
            arrival_bucket,
            unix_micros(time_col).alias("moment"),
        )
        for name, (feed, time_col) in feeds.items()
    ).dropna(subset="moment")
    per_bucket = events.groupBy("feed", "slot_start").agg(
        F.max("moment").alias("newest")
    )
    # Materializing gives Spark the size of the per-bucket table. As long as it is small, Spark
    # broadcasts it and the events are never shuffled.
    prior_max_df = materialize(
        _order_by_time_bucket("feed").max_before(per_bucket, newest_before="newest"),
        "slots",
    )
    lag_df = events.join(prior_max_df, ["feed", "slot_start"]).select(
        "feed", "moment", (col("newest_before") - col("moment")).alias("behind")
    )

    feed_names_df = events.sparkSession.range(1).select(
        explode(lit(list(feeds))).alias("feed")
    )
    per_delay = (
        struct(
            lit(delay).alias("delay_seconds"),
            count("moment").alias("total_rows"),
            count_if(col("behind") >= to_micros(delay * SECOND)).alias("late_rows"),
        )
        for delay in delays_seconds
    )
    return (
        lag_df.unionByName(feed_names_df, allowMissingColumns=True)
        .groupBy("feed")
        .agg(array(*per_delay).alias("delays"))
        .select("feed", inline("delays"))
    )


def _order_by_time_bucket(*keys: str) -> Sequences:
    return Sequences(keys, ["slot_start"], time_bucket_index("slot_start", DAY))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.union(right), dfs)
