"""Traffic per zip code: window counts, totals, rankings, alerts and models."""

import logging
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.clock import SECOND
from tideway.jobs.hits import alerts, intake, zip_counts
from tideway.jobs.hits.clusters import cluster_zips
from tideway.jobs.hits.daily_totals import start_daily_totals
from tideway.jobs.hits.forecast import backtest_forecasts
from tideway.jobs.hits.topic import start_topic_job
from tideway.jobs.hits.topic_reports import count_rollup
from tideway.plans.inputs import replay_by_arrival
from tideway.plans.sql_parts import HITS_CTE, slot, windowed
from tideway.session import new_run_folder, get_shared_dir
from tideway.sources import live
from tideway.sources.recorded import read_table, stream_table
from tideway.sources.replay import DELIVERY_PERIOD, Replay, split_by_time_range
from tideway.streaming.job import ZERO_INTERVAL, AVAILABLE_NOW, restart_per_delivery
from tideway.streaming.lateness import LateRowLog

log = logging.getLogger(__name__)

_WATERMARK = 10 * SECOND
_WINDOWED_HITS = windowed("hits", "msg_time", 10, 5)
_COUNT_COLUMNS = "window_start, window_end, zip, count(*) AS count"


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running message counts per zip in ten-second sliding windows."""
    messages = stream_table(spark, data_dir, "topic_messages")
    folder = new_run_folder(spark, "topic")
    return start_topic_job(messages, folder, "counts", AVAILABLE_NOW).wait()


WINDOW_COUNTS_SQL = (
    f"WITH {HITS_CTE} SELECT {_COUNT_COLUMNS} FROM {_WINDOWED_HITS} GROUP BY ALL"
)


def from_live_topic(
    spark: SparkSession, data_dir: str, output: str = "counts"
) -> DataFrame:
    """Incrementally update and return the "counts" or "archive" output of a live topic.

    The topic is configured by ``spark.tideway.topic.*``. Every call uses the same folder, so it
    resumes from the last checkpointed offsets. If no topic is configured, the recorded topic is
    read instead, in two runs that share a checkpoint.
    """
    if topic := live.Topic.from_settings(spark):
        messages = live.topic_messages(spark, topic)
        folder = f"{get_shared_dir(spark)}/tideway/topic-{topic.name}"
        return start_topic_job(messages, folder, output, AVAILABLE_NOW).wait()

    log.warning(
        "no %sservers are set; reading the recorded topic", live.TOPIC_CONF_PREFIX
    )
    recorded = read_table(spark, data_dir, "topic_messages")
    folder = new_run_folder(spark, "topic")
    with Replay([recorded], split_by_time_range(recorded, "arrived_at", 2)) as replay:
        return restart_per_delivery(
            replay, partial(start_topic_job, *replay.streams, folder, output)
        )


def final_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window counts finalized by a ten-second watermark, emitted once in append mode."""
    messages = stream_table(spark, data_dir, "topic_messages")
    folder = new_run_folder(spark, "topic")
    return start_topic_job(
        messages, folder, "counts", AVAILABLE_NOW, mode="append", watermark=_WATERMARK
    ).wait()


FINAL_WINDOW_COUNTS_SQL = f"""
WITH {HITS_CTE}
SELECT {_COUNT_COLUMNS} FROM {_WINDOWED_HITS}
WHERE window_end <= (SELECT max(msg_time) FROM hits) - INTERVAL 10 SECOND
GROUP BY ALL
"""


def window_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of window counts across all deliveries of a replay."""
    changes = zip_counts.CountChangeLog(
        spark, new_run_folder(spark, "changes"), DELIVERY_PERIOD
    )
    with replay_by_arrival(spark, data_dir, "topic_messages") as replay:
        return changes.start(*replay.streams, ZERO_INTERVAL).follow(replay)


WINDOW_COUNT_CHANGES_SQL = f"""
WITH {HITS_CTE},
added AS (SELECT round_start, {_COUNT_COLUMNS} FROM {_WINDOWED_HITS} GROUP BY ALL)
SELECT * REPLACE (
    (sum(count) OVER (PARTITION BY window_start, zip ORDER BY round_start))::BIGINT AS count
)
FROM added
"""


def compacted_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log after stopping its job, compacting, and resuming for two deliveries."""
    changes = zip_counts.CountChangeLog(
        spark, new_run_folder(spark, "changes"), DELIVERY_PERIOD
    )
    with replay_by_arrival(spark, data_dir, "topic_messages") as replay:
        start_job = partial(changes.start, *replay.streams, ZERO_INTERVAL)
        start_job().follow(islice(replay, max(len(replay) - 2, 0)))
        changes.compact()
        return start_job().follow(replay)


COMPACTED_COUNT_CHANGES_SQL = f"""
FROM (SELECT *, dense_rank() OVER (ORDER BY round_start DESC) > 2 AS compacted
      FROM ({WINDOW_COUNT_CHANGES_SQL}))
SELECT * EXCLUDE (compacted)
QUALIFY NOT compacted
     OR round_start = max(round_start) OVER (PARTITION BY window_start, zip, compacted)
"""


def window_counts_without_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window counts in arrival order, dropping and logging rows for closed windows."""
    counts, late_stats = _count_in_arrival_order(spark, data_dir)
    late_rows, lost_counts = late_stats.agg(
        F.sum("late_rows"), F.sum("lost_counts")
    ).first()
    log.warning(
        "%d rows came late, and missed %d counts", late_rows or 0, lost_counts or 0
    )
    return counts


def late_rows_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch stats on rows dropped by the watermark when counting in arrival order."""
    return _count_in_arrival_order(spark, data_dir)[1]


ON_TIME_WINDOW_COUNTS_SQL = f"""
WITH {HITS_CTE},
watermarks AS (
    SELECT round_start,
           max(max(msg_time)) OVER (ORDER BY round_start
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 SECOND AS watermark
    FROM hits GROUP BY round_start
)
SELECT {_COUNT_COLUMNS} FROM {_WINDOWED_HITS} JOIN watermarks USING (round_start)
WHERE watermark IS NULL OR window_end > watermark
GROUP BY ALL
"""


def counts_by_hit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per zip in sliding windows, using the payload timestamp as event time."""
    messages = stream_table(spark, data_dir, "topic_messages")
    folder = new_run_folder(spark, "counts-by-hit-time")
    return zip_counts.start_counts_by_hit_time(messages, folder, AVAILABLE_NOW).wait()


COUNTS_BY_HIT_TIME_SQL = f"""
WITH {HITS_CTE} SELECT {_COUNT_COLUMNS} FROM {windowed("hits", "hit_time", 10, 5)} GROUP BY ALL
"""


def rolled_up_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up message counts by minute, hour and day, per zip and overall."""
    return count_rollup(read_table(spark, data_dir, "topic_messages"))


ROLLED_UP_COUNTS_SQL = f"""
WITH {HITS_CTE},
periods AS (
    SELECT grain, date_trunc(grain, msg_time) AS period_start, zip
    FROM (SELECT zip, msg_time, unnest(['minute', 'hour', 'day']) AS grain FROM hits)
)
SELECT grain, period_start, grouping(zip) = 1 AS all_zips, zip, count(*) AS count
FROM periods GROUP BY grain, period_start, ROLLUP (zip)
"""


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit totals per zip and day after merging all deliveries of a replay."""
    folder = new_run_folder(spark, "daily-totals")
    with replay_by_arrival(spark, data_dir, "topic_messages") as replay:
        return start_daily_totals(*replay.streams, folder, ZERO_INTERVAL).follow(replay)


DAILY_TOTALS_SQL = f"""
WITH {HITS_CTE}
SELECT zip, day, count(*) AS hits, min(hit_time) AS first_hit, max(hit_time) AS last_hit
FROM (SELECT DISTINCT * FROM hits) WHERE zip <> '' AND day IS NOT NULL GROUP BY ALL
"""


def estimate_counts_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate traffic per zip from a stored, deterministic 10% sample of the stream."""
    messages = stream_table(spark, data_dir, "topic_messages")
    sample = intake.start_sample(
        messages, new_run_folder(spark, "sample"), AVAILABLE_NOW
    ).wait()
    return intake.estimate_zip_traffic(sample)


MESSAGES_PER_ZIP_SQL = f"""
WITH {HITS_CTE}
SELECT zip, count(DISTINCT (topic, msg_partition, msg_offset)) AS messages FROM hits GROUP BY ALL
"""


def top_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three zips by message count in each sliding window."""
    messages = stream_table(spark, data_dir, "topic_messages")
    folder = new_run_folder(spark, "top-zips")
    return zip_counts.start_top_zips(messages, folder, AVAILABLE_NOW).wait()


TOP_ZIPS_SQL = f"""
WITH {HITS_CTE},
counts AS (SELECT {_COUNT_COLUMNS} FROM {_WINDOWED_HITS} WHERE zip IS NOT NULL GROUP BY ALL)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, zip))::INT AS place,
       zip, count, count / sum(count) OVER (PARTITION BY window_start) AS share
FROM counts QUALIFY place <= 3
"""


def spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a zip's traffic exceeds five times its trailing average."""
    messages = stream_table(spark, data_dir, "topic_messages")
    folder = new_run_folder(spark, "zip-spikes")
    return alerts.start_spike_alerts(messages, folder, AVAILABLE_NOW).wait()


SPIKES_SQL = f"""
WITH {HITS_CTE},
counts AS (
    SELECT zip, {slot("msg_time", 60)} AS minute_start, count(*) AS count FROM hits GROUP BY ALL
)
SELECT *, coalesce(sum(count) OVER (
              PARTITION BY zip ORDER BY minute_start
              RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
          ), 0)::BIGINT AS previous_count
FROM counts
QUALIFY zip IS NOT NULL AND count >= 10 AND 2 * count > previous_count
    AND minute_start >= (SELECT min(minute_start) FROM counts) + INTERVAL 10 MINUTE
"""


def silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect past and ongoing outages: gaps of more than five minutes in a zip's messages."""
    messages = stream_table(spark, data_dir, "topic_messages")
    folder = new_run_folder(spark, "zip-silences")
    return alerts.start_silence_alerts(messages, folder, AVAILABLE_NOW).wait()


SILENCES_SQL = f"""
WITH {HITS_CTE}
SELECT zip, msg_time AS silent_from,
       lead(msg_time) OVER (PARTITION BY zip ORDER BY msg_time) AS resumed_at
FROM hits WHERE zip IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(msg_time) FROM hits)) > msg_time + INTERVAL 5 MINUTE
"""


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual counts per zip and ten-minute bucket for the last three hours."""
    return backtest_forecasts(read_table(spark, data_dir, "topic_messages"))


SLOT_COUNTS_SQL = f"""
WITH {HITS_CTE}
SELECT zip, {slot("msg_time", 600)} AS slot_start, count(*) AS actual FROM hits GROUP BY ALL
"""


def cluster_zips_by_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zips into at most four clusters by their hour-of-day traffic profile."""
    return cluster_zips(read_table(spark, data_dir, "topic_messages"))


def _count_in_arrival_order(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    folder = new_run_folder(spark, "zip-counts")
    with replay_by_arrival(spark, data_dir, "topic_messages") as replay:
        counts = zip_counts.start_zip_counts(
            *replay.streams, folder, ZERO_INTERVAL, watermark=_WATERMARK, print_rows=0
        ).follow(replay)
    return counts, LateRowLog(spark, folder).read()
