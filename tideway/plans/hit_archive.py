"""Plans for topic ingestion and archive maintenance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tideway.jobs.hits import archive_reports, archive_upkeep, intake
from tideway.jobs.hits.archive import start_archive
from tideway.jobs.hits.parse import MESSAGE_ID_COLUMNS
from tideway.jobs.hits.topic import start_counts_and_archive, start_topic_job
from tideway.plans.inputs import replay_by_arrival
from tideway.plans.sql_parts import BUSIEST_DAY_SUBQUERY, HITS_CTE, slot
from tideway.session import materialize, new_run_folder, get_shuffle_partitions
from tideway.sources.recorded import read_table, stream_table
from tideway.sources.replay import Replay, split_by_time_range
from tideway.streaming.job import ZERO_INTERVAL, AVAILABLE_NOW, restart_per_delivery


def archived_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each message's zip, hit time and day to Parquet, partitioned by zip and day."""
    messages = stream_table(spark, data_dir, "topic_messages")
    run_dir = new_run_folder(spark, "topic")
    return start_topic_job(messages, run_dir, "archive", AVAILABLE_NOW).wait()


ARCHIVED_HITS_SQL = (
    f"WITH {HITS_CTE} SELECT nullif(zip, '') AS zip, hittime, day FROM hits"
)


def archive_across_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived hits per zip and day after restarting the job halfway through the input."""
    messages = read_table(spark, data_dir, "topic_messages")
    run_dir = new_run_folder(spark, "archive")
    with Replay([messages], split_by_time_range(messages, "arrived_at", 2)) as replay:
        archive = restart_per_delivery(
            replay, partial(start_archive, *replay.streams, run_dir)
        )
    return archive_reports.count_hits_per_partition(archive)


HITS_PER_FOLDER_SQL = f"""
WITH {HITS_CTE} SELECT nullif(zip, '') AS zip, day, count(*) AS hits FROM hits GROUP BY ALL
"""


def busiest_day_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly hits per zip on the busiest day, reading the archive while its job runs."""
    messages = stream_table(spark, data_dir, "topic_messages")
    with start_archive(
        messages, new_run_folder(spark, "archive"), ZERO_INTERVAL
    ) as job:
        job.catch_up()
        archive = job.read()
        report = archive_reports.hourly_hits(
            archive, archive_reports.find_busiest_day(archive)
        )
        return materialize(report, "hourly-hits")


BUSIEST_DAY_BY_HOUR_SQL = f"""
WITH {HITS_CTE}
SELECT nullif(zip, '') AS zip, {slot("hit_time", 3600)} AS hour_start, count(*) AS hits
FROM hits WHERE day = {BUSIEST_DAY_SUBQUERY} GROUP BY ALL
"""


def compacted_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive incrementally, compact it and return hit and file counts per partition."""
    run_dir = new_run_folder(spark, "archive")
    with replay_by_arrival(spark, data_dir, "topic_messages") as replay:
        start_archive(*replay.streams, run_dir, ZERO_INTERVAL).follow(replay)
    return archive_upkeep.compact(spark, run_dir)


def archive_against_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive and zip count queries concurrently and reconcile their output per zip."""
    messages = stream_table(spark, data_dir, "topic_messages")
    run_dir = new_run_folder(spark, "topic")
    return start_counts_and_archive(messages, run_dir, AVAILABLE_NOW).wait()


ARCHIVE_AGAINST_COUNTS_SQL = f"""
WITH {HITS_CTE},
starts AS (
    SELECT nullif(zip, '') AS zip, {slot("msg_time", 5)} - to_seconds(unnest([0, 5])) AS start
    FROM hits
)
SELECT zip, count(*) // 2 AS archived_rows, count(DISTINCT start) AS windows,
       count(*) AS window_total
FROM starts GROUP BY ALL
"""


def message_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's validation status: "ok" if archived, or else the quarantine reason."""
    messages = stream_table(spark, data_dir, "topic_messages")
    job = intake.start_validation(
        messages, new_run_folder(spark, "validation"), AVAILABLE_NOW
    )
    return job.wait().select(*MESSAGE_ID_COLUMNS, "status")


MESSAGE_STATUSES_SQL = f"""
WITH {HITS_CTE}
SELECT topic, msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_payload'
            WHEN payload IS NULL THEN 'not_object'
            WHEN coalesce(zip, '') = '' THEN 'no_zip'
            WHEN coalesce(hittime, '') = '' THEN 'no_hittime'
            WHEN hit_time IS NULL THEN 'bad_hittime'
            ELSE 'ok' END AS status
FROM hits
"""


def deduplicated_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate hits caused by producer retries and consumer re-reads."""
    messages = stream_table(spark, data_dir, "topic_messages")
    run_dir = new_run_folder(spark, "deduplicated-hits")
    return intake.start_deduplicated_hits(messages, run_dir, AVAILABLE_NOW).wait()


DEDUPLICATED_HITS_SQL = f"""
WITH {HITS_CTE}
SELECT DISTINCT ON (msg_time, msg_value) msg_time, zip, hittime
FROM hits WHERE msg_value IS NOT NULL
"""


def hits_through_row_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export parsed messages through a row writer (open, row, close) and return the stored rows."""
    messages = stream_table(spark, data_dir, "topic_messages")
    run_dir = new_run_folder(spark, "row-export")
    num_partitions = get_shuffle_partitions(spark)
    return intake.start_row_export(
        messages, run_dir, num_partitions, AVAILABLE_NOW
    ).wait()


PARSED_MESSAGES_SQL = (
    f"WITH {HITS_CTE} SELECT topic, msg_partition, msg_offset, zip, hittime FROM hits"
)


def republished_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish hits with a valid timestamp and return them as decoded from the output topic."""
    messages = stream_table(spark, data_dir, "topic_messages")
    run_dir = new_run_folder(spark, "topic")
    return start_topic_job(messages, run_dir, "republished", AVAILABLE_NOW).wait()


REPUBLISHED_HITS_SQL = f"""
WITH {HITS_CTE}
SELECT DISTINCT topic, msg_partition, msg_offset, visitor, zip, hit_time
FROM hits WHERE hit_time IS NOT NULL
"""
