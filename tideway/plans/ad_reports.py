"""Plans for click-through rates, attribution, click delays and fraud alerts."""

from pyspark.sql import DataFrame, SparkSession

from tideway.functions.clock import HOUR
from tideway.jobs.ads import attribution, audiences, click_model, delays, live_rates
from tideway.plans.inputs import read_ad_streams, read_ad_tables
from tideway.plans.sql_parts import (
    AD_FEEDS_CTE,
    CLICK_JOIN_CONDITION,
    slot,
    utc,
    windowed,
)
from tideway.session import new_run_folder
from tideway.sources.recorded import read_table, stream_table
from tideway.streaming.job import AVAILABLE_NOW


def click_rate_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute click-through rate incrementally from the ad streams."""
    streams = read_ad_streams(spark, data_dir)
    run_dir = new_run_folder(spark, "click-rate")
    return live_rates.start_click_rate_by_minute(
        *streams, run_dir, AVAILABLE_NOW, HOUR
    ).wait()


CLICK_RATE_BY_MINUTE_SQL = f"""
WITH {AD_FEEDS_CTE},
labelled AS (SELECT *, EXISTS (FROM clicked WHERE {CLICK_JOIN_CONDITION}) AS hit FROM shown)
SELECT {slot("impression_time", 60)} AS minute_start, count(*) AS impressions,
       count(*) FILTER (hit) AS clicked, avg(hit::INT) AS click_rate
FROM labelled GROUP BY ALL
"""


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely fraud: windows where an ad's click count is high and exceeds impressions."""
    streams = read_ad_streams(spark, data_dir)
    run_dir = new_run_folder(spark, "click-bursts")
    job = live_rates.start_click_burst_alerts(
        *streams, run_dir, AVAILABLE_NOW, section=HOUR
    )
    return job.wait()


CLICK_BURSTS_SQL = f"""
WITH {AD_FEEDS_CTE},
ad_events AS (
    SELECT impression_ad_id AS ad_id, impression_time AS event_time, false AS is_click FROM shown
    UNION ALL SELECT click_ad_id, click_time, true FROM clicked
),
counts AS (
    SELECT window_start, window_end, ad_id,
           count(*) FILTER (is_click) AS clicks, count(*) FILTER (NOT is_click) AS impressions
    FROM {windowed("ad_events", "event_time", 10, 5)} GROUP BY ALL
)
FROM counts WHERE clicks >= 5 AND clicks > impressions
"""


def audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly events, views and clicks by user nation and market segment."""
    events = stream_table(spark, data_dir, "events")
    run_dir = new_run_folder(spark, "audiences")
    lookups = (read_table(spark, data_dir, name) for name in ("customer", "nation"))
    return audiences.start_audience_counts(
        events, *lookups, run_dir, AVAILABLE_NOW
    ).wait()


AUDIENCE_COUNTS_SQL = f"""
SELECT {slot(utc("ts"), 3600)} AS hour_start, n_name AS nation, c_mktsegment AS segment,
       count(*) AS events, count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'click') AS clicks
FROM events LEFT JOIN customer ON c_custkey = user_id LEFT JOIN nation ON n_nationkey = c_nationkey
WHERE ts IS NOT NULL GROUP BY ALL
"""


def click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and click-through rate of every ad."""
    return attribution.click_rates(*read_ad_tables(spark, data_dir))


CLICK_RATES_SQL = f"""
WITH {AD_FEEDS_CTE},
ad_events AS (
    SELECT impression_ad_id AS ad_id, false AS is_click,
           EXISTS (FROM clicked WHERE {CLICK_JOIN_CONDITION}) AS has_match
    FROM shown
    UNION ALL SELECT click_ad_id, true, EXISTS (FROM shown WHERE {CLICK_JOIN_CONDITION}) FROM clicked
),
counts AS (
    SELECT ad_id, count(*) FILTER (NOT is_click) AS impressions,
           count(*) FILTER (is_click) AS clicks,
           count(*) FILTER (has_match AND NOT is_click) AS clicked_impressions,
           count(*) FILTER (has_match AND is_click) AS matched_clicks
    FROM ad_events GROUP BY ALL
)
SELECT *, clicked_impressions / nullif(impressions, 0) AS click_rate FROM counts
"""


def last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to its latest matching impression."""
    return attribution.attribute_last_touch(*read_ad_tables(spark, data_dir))


LAST_TOUCH_SQL = f"""
WITH {AD_FEEDS_CTE}
SELECT click_ad_id, click_time, count(impression_time) AS candidates,
       max(impression_time) AS impression_time,
       min(epoch_us(click_time) - epoch_us(impression_time)) // 1000 AS delay_ms
FROM clicked LEFT JOIN shown ON {CLICK_JOIN_CONDITION}
GROUP BY ALL
"""


def limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks that would match under different attribution windows."""
    return attribution.sweep_attribution_windows(*read_ad_tables(spark, data_dir))


LIMIT_SWEEP_SQL = f"""
WITH {AD_FEEDS_CTE},
delays AS (
    SELECT click_time - impression_time AS delay
    FROM clicked ASOF JOIN shown ON click_ad_id = impression_ad_id AND click_time >= impression_time
),
counts AS (
    SELECT limit_seconds, (SELECT count(*) FROM clicked) AS clicks,
           (SELECT count(*) FROM delays WHERE delay <= to_seconds(limit_seconds)) AS matched
    FROM (SELECT unnest([1, 5, 10, 30, 60, 300]) AS limit_seconds)
)
SELECT *, matched / nullif(clicks, 0) AS matched_share FROM counts
"""


def lost_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched clicks and the reason each one failed to join."""
    return attribution.find_unmatched_clicks(*read_ad_tables(spark, data_dir))


LOST_CLICKS_SQL = f"""
WITH {AD_FEEDS_CTE},
lost AS (
    SELECT *, (SELECT max(impression_time) FROM shown
               WHERE impression_ad_id = click_ad_id AND impression_time < click_time) AS last_shown
    FROM clicks WHERE NOT EXISTS (FROM shown WHERE {CLICK_JOIN_CONDITION})
)
SELECT click_ad_id, click_time,
       CASE WHEN click_time IS NULL OR coalesce(click_ad_id, 0) <= 0 THEN 'invalid'
            WHEN click_ad_id NOT IN (SELECT impression_ad_id FROM shown) THEN 'never_shown'
            WHEN last_shown IS NULL THEN 'too_early'
            ELSE 'too_late' END AS reason,
       last_shown AS last_impression_time
FROM lost
"""


def peak_open_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's peak number of impressions awaiting a click, to identify hot join keys."""
    return attribution.peak_open_impressions(
        read_table(spark, data_dir, "ad_impressions")
    )


PEAK_OPEN_IMPRESSIONS_SQL = f"""
WITH {AD_FEEDS_CTE},
levels AS (
    SELECT *, count(*) OVER (PARTITION BY impression_ad_id ORDER BY impression_time
                             RANGE BETWEEN INTERVAL 20 SECOND PRECEDING AND CURRENT ROW) AS waiting
    FROM valid_impressions
)
SELECT impression_ad_id AS ad_id, count(*) AS impressions, max(waiting) AS peak_open,
       first(impression_time ORDER BY waiting DESC, impression_time) AS peak_time
FROM levels GROUP BY ALL
"""


def click_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quantiles of the impression-to-click delay."""
    return delays.delay_quantiles(*read_ad_tables(spark, data_dir))


CLICK_DELAY_QUANTILES_SQL = f"""
WITH {AD_FEEDS_CTE},
delays AS (
    SELECT click_time, (epoch_us(click_time) - epoch_us(impression_time)) // 1000 AS delay
    FROM impressions JOIN valid_clicks ON {CLICK_JOIN_CONDITION}
)
SELECT {slot("click_time", 3600)} AS hour_start, count(*) AS pairs,
       quantile_disc(delay, 0.5) AS p50_ms, quantile_disc(delay, 0.9) AS p90_ms,
       quantile_disc(delay, 0.99) AS p99_ms
FROM delays GROUP BY ALL
"""


def click_delay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the click delay distribution, weighting each click across its candidate impressions."""
    return delays.fit_delay_distribution(*read_ad_tables(spark, data_dir))


PAIR_DELAYS_SQL = f"""
WITH {AD_FEEDS_CTE}
SELECT click_ad_id, click_time,
       (epoch_us(click_time) - epoch_us(impression_time)) // 1000000 AS delay_seconds
FROM shown JOIN clicked ON {CLICK_JOIN_CONDITION}
"""


def click_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the first 75% of the time range and score the remaining impressions."""
    return click_model.score_later_impressions(*read_ad_tables(spark, data_dir))


LABELLED_IMPRESSIONS_SQL = f"""
WITH {AD_FEEDS_CTE},
moments AS (SELECT *, epoch_us(impression_time) AS moment FROM shown)
SELECT impression_ad_id, impression_time, EXISTS (FROM clicked WHERE {CLICK_JOIN_CONDITION}) AS clicked,
       4 * moment >= min(moment) OVER () + 3 * max(moment) OVER () AS is_later
FROM moments
"""
