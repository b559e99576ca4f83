"""Plans that replay the ad feeds in arrival order to measure and recover late-data losses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tideway.jobs.ads import feeds
from tideway.jobs.ads.join import recover_late_pairs, start_ad_join
from tideway.jobs.ads.late_merge import start_late_merge
from tideway.jobs.monitoring.deliveries import (
    cost_by_arrival_period,
    compute_batch_watermarks,
    flag_late_rows,
    observed,
)
from tideway.plans.ad_join import INNER_JOIN_SQL
from tideway.plans.inputs import estimate_ad_salts, read_ad_tables, replay_by_arrival
from tideway.plans.sql_parts import AD_FEEDS_CTE, AD_PAIR_COLUMNS, CLICK_JOIN_CONDITION
from tideway.session import materialize, new_run_folder
from tideway.sources.replay import DELIVERY_PERIOD, split_by_arrival_period
from tideway.streaming.job import ZERO_INTERVAL
from tideway.streaming.progress import ProgressRecorder

log = logging.getLogger(__name__)


def inner_join_without_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inner join in arrival order and log the number of late rows dropped per feed."""
    salts = estimate_ad_salts(spark, data_dir)
    run_dir = new_run_folder(spark, "ad-join")
    with replay_by_arrival(spark, data_dir, "ad_impressions", "ad_clicks") as replay:
        job = start_ad_join(
            *replay.streams, run_dir, "parquet", trigger=ZERO_INTERVAL, salts=salts
        )
        pairs = job.follow(replay)
    late_rows = rows_dropped_as_late(spark, data_dir)
    late_counts = late_rows.agg(
        count_if(~col("is_click")), count_if("is_click")
    ).first()
    log.warning("the join dropped %d impressions and %d clicks as late", *late_counts)
    return pairs


def rows_dropped_as_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impressions and clicks that the join drops as late when run in arrival order."""
    events = feeds.ad_events(*read_ad_tables(spark, data_dir), "arrived_at")
    flagged = flag_late_rows(
        events, "event_time", split_by_arrival_period(), _compute_watermarks(events)
    )
    return flagged.filter("is_late").drop("is_late")


def pairs_missed_as_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs the join missed due to late data, so they can be backfilled for billing."""
    impressions, clicks = read_ad_tables(spark, data_dir)
    watermarks = _compute_watermarks(feeds.ad_events(impressions, clicks, "arrived_at"))
    return recover_late_pairs(
        flag_late_rows(
            impressions, "impression_time", split_by_arrival_period(), watermarks
        ),
        flag_late_rows(clicks, "click_time", split_by_arrival_period(), watermarks),
        estimate_ad_salts(spark, data_dir),
    )


_WATERMARKS_CTE = """
deliveries AS (
    SELECT round_start FROM valid_impressions UNION SELECT round_start FROM valid_clicks
),
newest AS (
    SELECT round_start,
           (SELECT max(impression_time) FROM valid_impressions i
            WHERE i.round_start < d.round_start) AS impression,
           (SELECT max(click_time) FROM valid_clicks c WHERE c.round_start < d.round_start) AS click
    FROM deliveries d
),
watermarks AS (
    SELECT round_start,
           CASE WHEN impression IS NULL OR click IS NULL THEN TIMESTAMP '-infinity'
                ELSE least(impression, click) - INTERVAL 10 SECOND END AS watermark
    FROM newest
)"""

ON_TIME_INNER_JOIN_SQL = f"""
WITH {AD_FEEDS_CTE}, {_WATERMARKS_CTE}
SELECT {AD_PAIR_COLUMNS}
FROM (FROM valid_impressions JOIN watermarks USING (round_start) WHERE impression_time > watermark)
JOIN (FROM valid_clicks JOIN watermarks USING (round_start) WHERE click_time > watermark)
  ON {CLICK_JOIN_CONDITION}
"""

MISSED_PAIRS_SQL = f"({INNER_JOIN_SQL}) EXCEPT ALL ({ON_TIME_INNER_JOIN_SQL})"

LATE_ROWS_SQL = f"""
WITH {AD_FEEDS_CTE}, {_WATERMARKS_CTE},
ad_events (ad_id, event_time, arrived_at, round_start, is_click) AS (
    SELECT *, false FROM valid_impressions UNION ALL SELECT *, true FROM valid_clicks
)
SELECT ad_id, event_time, arrived_at, is_click, watermark
FROM ad_events JOIN watermarks USING (round_start) WHERE event_time <= watermark
"""


def inner_join_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inner join's input row counts, duration and state size per arrival period."""
    salts = estimate_ad_salts(spark, data_dir)
    run_dir = new_run_folder(spark, "ad-join")
    feed_names = ("impression", "click")
    with (
        replay_by_arrival(spark, data_dir, "ad_impressions", "ad_clicks") as replay,
        ProgressRecorder(spark, f"{run_dir}/progress") as progress,
    ):
        streams = map(observed, replay.streams, feed_names)
        start_ad_join(
            *streams, run_dir, "parquet", trigger=ZERO_INTERVAL, salts=salts
        ).follow(replay)
    return cost_by_arrival_period(progress.read(), feed_names, DELIVERY_PERIOD)


DELIVERY_SIZES_SQL = f"""
WITH {AD_FEEDS_CTE}
SELECT round_start, count(*) FILTER (shown) AS impression_rows,
       count(*) FILTER (NOT shown) AS click_rows
FROM (SELECT round_start, true AS shown FROM impressions
      UNION ALL SELECT round_start, false FROM clicks)
GROUP BY ALL
"""


def merged_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with its clicks after merging all batches, including late rows."""
    run_dir = new_run_folder(spark, "late-merge")
    with replay_by_arrival(spark, data_dir, "ad_impressions", "ad_clicks") as replay:
        job = start_late_merge(*replay.streams, run_dir, DELIVERY_PERIOD, ZERO_INTERVAL)
        return job.follow(replay)


MERGED_IMPRESSIONS_SQL = f"""
WITH {AD_FEEDS_CTE}
SELECT impression_ad_id, impression_time, count(click_time) AS clicks,
       min(click_time) AS first_click_time, max(greatest(shown_in, clicked_in)) AS changed_in
FROM shown LEFT JOIN clicked ON {CLICK_JOIN_CONDITION}
GROUP BY ALL
"""


def _compute_watermarks(events: DataFrame) -> DataFrame:
    """Compute the watermark that the inner join applies to each arrival period of a replay."""
    side_filters = col("is_click"), ~col("is_click")
    watermarks = compute_batch_watermarks(
        events, "event_time", side_filters, split_by_arrival_period(), feeds.WATERMARK
    )
    return materialize(watermarks, "watermarks")
