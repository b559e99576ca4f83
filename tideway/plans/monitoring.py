"""Plans for monitoring the input feeds and a fleet of streaming queries."""

from pyspark.sql import DataFrame, SparkSession

from tideway.jobs.monitoring import feeds, fleet
from tideway.plans.inputs import read_ad_tables
from tideway.plans.sql_parts import AD_FEEDS_CTE, REPORTS_CTE, slot, utc
from tideway.session import new_run_folder
from tideway.sources.recorded import read_table, stream_table
from tideway.streaming.job import AVAILABLE_NOW

# Table name and event-time column for each feed whose rows can arrive out of order.
_TIMED_FEEDS = {
    "impressions": ("ad_impressions", "impression_time"),
    "clicks": ("ad_clicks", "click_time"),
    "messages": ("topic_messages", "msg_time"),
}


def traffic_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows and bytes received per minute across all feeds to help detect stalled feeds."""
    tables = ("ad_impressions", "ad_clicks", "topic_messages", "text_lines")
    streams = [stream_table(spark, data_dir, table) for table in tables]
    run_dir = new_run_folder(spark, "traffic")
    return feeds.start_traffic_overview(*streams, run_dir, AVAILABLE_NOW).wait()


TRAFFIC_OVERVIEW_SQL = f"""
WITH received AS (
    SELECT 'i' AS feed, arrived_at, 0 AS bytes FROM ad_impressions
    UNION ALL SELECT 'c', arrived_at, 0 FROM ad_clicks
    UNION ALL SELECT 'm', arrived_at, coalesce(octet_length(msg_value), 0) FROM topic_messages
    UNION ALL SELECT 'l', line_time, 0 FROM text_lines
)
SELECT {slot(utc("arrived_at"), 60)} AS minute_start,
       count(*) FILTER (feed = 'i') AS impressions, count(*) FILTER (feed = 'c') AS clicks,
       count(*) FILTER (feed = 'm') AS messages, count(*) FILTER (feed = 'l') AS lines,
       sum(bytes)::BIGINT AS payload_bytes
FROM received GROUP BY ALL
"""


def join_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad join's watermark at each trigger and the lagging feed that determines it."""
    return feeds.compute_join_watermarks(*read_ad_tables(spark, data_dir))


JOIN_WATERMARKS_SQL = f"""
WITH {AD_FEEDS_CTE},
slots AS (
    SELECT {slot("arrival", 25)} AS slot_start,
           max(max(impression_time)) OVER (ORDER BY slot_start) AS impression_max,
           max(max(click_time)) OVER (ORDER BY slot_start) AS click_max
    FROM (FROM impressions WHERE impression_time IS NOT NULL UNION ALL BY NAME FROM valid_clicks)
    GROUP BY slot_start
)
SELECT *,
       CASE WHEN impression_max IS NOT NULL AND click_max IS NOT NULL
            THEN least(impression_max, click_max) - INTERVAL 10 SECOND END AS watermark,
       CASE WHEN click_max IS NULL OR click_max < impression_max THEN 'clicks'
            ELSE 'impressions' END AS held_by
FROM slots
"""


def lateness_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each feed that would be late under different watermark delays."""
    feed_inputs = {
        feed: (read_table(spark, data_dir, table), time_col)
        for feed, (table, time_col) in _TIMED_FEEDS.items()
    }
    return feeds.count_late_rows_by_delay(feed_inputs)


LATENESS_BY_DELAY_SQL = f"""
WITH timed AS (
    SELECT feed, {slot(utc("arrived_at"), 25)} AS slot_start, epoch_us(event_time) AS moment
    FROM (SELECT 'impressions' AS feed, arrived_at, impression_time AS event_time
          FROM ad_impressions
          UNION ALL SELECT 'clicks', arrived_at, click_time FROM ad_clicks
          UNION ALL SELECT 'messages', arrived_at, msg_time FROM topic_messages)
    WHERE event_time IS NOT NULL
),
compared AS (
    SELECT *, max(moment) OVER (PARTITION BY feed ORDER BY slot_start
                                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
              - moment AS behind
    FROM timed
),
cases AS (
    SELECT feed, unnest([0, 10, 60, 600, 3600]) AS delay_seconds
    FROM (SELECT unnest(['impressions', 'clicks', 'messages']) AS feed)
)
SELECT feed, delay_seconds, count(moment) AS total_rows,
       count(*) FILTER (behind >= delay_seconds * 1000000::BIGINT) AS late_rows
FROM cases LEFT JOIN compared USING (feed) GROUP BY ALL
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize batch durations and throughput for each run."""
    return fleet.summarize_runs(read_table(spark, data_dir, "progress_reports"))


RUN_SUMMARY_SQL = f"""
WITH {REPORTS_CTE},
timed AS (
    SELECT *, CASE WHEN num_input_rows > 0 THEN duration_ms.trigger_execution END AS ms FROM reports
)
SELECT run_id, count(*) AS reports, count(ms) AS batches,
       coalesce(sum(num_input_rows) FILTER (ms IS NOT NULL), 0)::BIGINT AS input_rows,
       count(*) FILTER (ms > 25000) AS overruns, median(ms) AS median_ms, max(ms) AS max_ms,
       CASE WHEN sum(ms) > 0 THEN 1000 * input_rows / sum(ms) END AS rows_per_second
FROM timed GROUP BY run_id
"""


def phase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each query's batch duration by phase to compare processing with overhead."""
    return fleet.summarize_phase_durations(
        read_table(spark, data_dir, "progress_reports")
    )


PHASE_TIMES_SQL = f"""
WITH {REPORTS_CTE},
batches AS (
    SELECT query_id, trigger_execution,
           [get_offset, wal_commit, get_batch, query_planning, add_batch] AS known
    FROM (SELECT query_id, unnest(duration_ms) FROM reports WHERE num_input_rows > 0)
    WHERE trigger_execution IS NOT NULL
),
phases AS (
    SELECT query_id, trigger_execution, unnest({[*fleet.PHASES, "other"]}) AS phase,
           unnest(known || [trigger_execution - coalesce(list_sum(known), 0)]) AS ms
    FROM batches
)
SELECT query_id, phase, sum(coalesce(ms, 0))::BIGINT AS total_ms,
       max(coalesce(ms, 0))::BIGINT AS max_ms,
       total_ms / nullif(sum(trigger_execution), 0) AS share
FROM phases GROUP BY query_id, phase
"""


def watermark_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a query's watermark did not advance."""
    return fleet.find_watermark_stalls(read_table(spark, data_dir, "progress_reports"))


WATERMARK_STALLS_SQL = f"""
WITH {REPORTS_CTE},
marked AS (
    SELECT *, {utc("event_time.watermark_time")} AS watermark FROM reports
    WHERE watermark IS NOT NULL
),
stretches AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY trigger_time)
              - row_number() OVER (PARTITION BY run_id, watermark ORDER BY trigger_time) AS stretch
    FROM marked
)
SELECT run_id, min(trigger_time) AS first_trigger, max(trigger_time) AS last_trigger, watermark,
       count(*) AS reports, sum(num_input_rows)::BIGINT AS input_rows
FROM stretches GROUP BY run_id, watermark, stretch HAVING count(*) >= 4
"""


def offset_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset discontinuities where a query skipped or reprocessed input."""
    return fleet.find_offset_discontinuities(
        read_table(spark, data_dir, "progress_reports")
    )


OFFSET_BREAKS_SQL = f"""
WITH {REPORTS_CTE},
entries AS (
    SELECT *, generate_subscripts(sources, 1)::INT AS source_no, unnest(sources) AS entry
    FROM reports
),
compared AS (
    SELECT *, entry.start_offset - lag(entry.end_offset) OVER in_order AS jump,
           run_id <> lag(run_id) OVER in_order AS after_restart
    FROM entries WINDOW in_order AS (PARTITION BY query_id, source_no ORDER BY trigger_time, run_id)
)
SELECT query_id, run_id, trigger_time, source_no,
       CASE WHEN jump > 0 THEN 'gap' ELSE 'replay' END AS kind, abs(jump) AS offsets, after_restart
FROM compared WHERE jump <> 0
"""


def state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each operator's state size over time and flag monotonic growth."""
    return fleet.summarize_state_growth(read_table(spark, data_dir, "progress_reports"))


STATE_GROWTH_SQL = f"""
WITH {REPORTS_CTE},
entries AS (
    SELECT *, generate_subscripts(state_operators, 1)::INT AS operator_no,
           unnest(state_operators) AS entry
    FROM reports
),
sizes AS (
    SELECT *, entry.num_rows_total AS total,
           lag(total) OVER (PARTITION BY run_id, operator_no ORDER BY trigger_time) AS total_before
    FROM entries WHERE total IS NOT NULL
)
SELECT run_id, operator_no, count(*) AS reports,
       arg_min(total, trigger_time) AS first_rows, arg_max(total, trigger_time) AS last_rows,
       max(total) AS peak_rows, max(entry.memory_used_bytes) AS peak_bytes,
       last_rows > first_rows AND count(*) FILTER (total < total_before) = 0 AS only_grows
FROM sizes GROUP BY run_id, operator_no
"""


def batch_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each query's fixed and per-row batch time and row capacity per trigger interval."""
    return fleet.fit_batch_costs(read_table(spark, data_dir, "progress_reports"))


BATCH_COSTS_SQL = f"""
WITH {REPORTS_CTE},
timed AS (
    SELECT query_id, num_input_rows AS x, duration_ms.trigger_execution AS y FROM reports
    WHERE x > 0 AND y IS NOT NULL
)
SELECT query_id, count(*) AS batches, regr_intercept(y, x) AS fixed_ms,
       regr_slope(y, x) AS ms_per_row,
       CASE WHEN ms_per_row > 0 THEN (25000 - fixed_ms) / ms_per_row END AS capacity_rows
FROM timed GROUP BY query_id HAVING min(x) < max(x)
"""
