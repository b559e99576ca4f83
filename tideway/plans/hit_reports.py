"""Plans for visitor analytics and data quality reports on topic payloads and delivery."""

from pyspark.sql import DataFrame, SparkSession

from tideway.jobs.hits import topic_reports, visitors
from tideway.plans.sql_parts import HITS_CTE
from tideway.session import materialize, new_run_folder
from tideway.sources.recorded import read_table, stream_table
from tideway.streaming.job import AVAILABLE_NOW


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's hits, splitting on inactivity gaps longer than 30 minutes."""
    messages = stream_table(spark, data_dir, "topic_messages")
    run_dir = new_run_folder(spark, "visitor-sessions")
    return visitors.start_visitor_sessions(messages, run_dir, AVAILABLE_NOW).wait()


VISITOR_SESSIONS_SQL = f"""
WITH {HITS_CTE},
pauses AS (
    SELECT visitor, msg_time,
           msg_time - lag(msg_time) OVER (PARTITION BY visitor ORDER BY msg_time) AS pause
    FROM hits WHERE visitor IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY visitor ORDER BY msg_time) AS visit
    FROM pauses
)
SELECT visitor, min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS hits
FROM numbered GROUP BY visitor, visit
"""


def page_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions, including session entries and exits."""
    return visitors.page_moves(read_table(spark, data_dir, "topic_messages"))


PAGE_MOVES_SQL = f"""
WITH {HITS_CTE},
seen AS (SELECT DISTINCT visitor, msg_time, payload ->> '$.page' AS page FROM hits),
placed AS (
    SELECT page,
           CASE WHEN lag(msg_time) OVER visits + INTERVAL 30 MINUTE >= msg_time
                THEN lag(page) OVER visits END AS came_from,
           lead(msg_time) OVER visits <= msg_time + INTERVAL 30 MINUTE AS goes_on
    FROM seen WHERE visitor IS NOT NULL AND page IS NOT NULL
    WINDOW visits AS (PARTITION BY visitor ORDER BY msg_time, page)
),
steps (from_page, to_page) AS (
    SELECT came_from, page FROM placed
    UNION ALL SELECT page, NULL FROM placed WHERE goes_on IS NOT TRUE
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_page) AS share
FROM (SELECT *, count(*) AS moves FROM steps GROUP BY ALL)
"""


def daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per zip and day from materialized hourly sketches."""
    sketches = visitors.hourly_visitor_sketches(
        read_table(spark, data_dir, "topic_messages")
    )
    return visitors.daily_visitors(materialize(sketches, "visitor-sketches"))


EXACT_DAILY_VISITORS_SQL = f"""
WITH {HITS_CTE}
SELECT zip, strftime(msg_time, '%Y-%m-%d') AS day, count(*) AS hits,
       count(DISTINCT visitor) AS visitors
FROM hits WHERE zip IS NOT NULL AND visitor IS NOT NULL GROUP BY ALL
"""


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-zip quantiles of the latency between hit time and arrival at the broker."""
    return topic_reports.delivery_delay_quantiles(
        read_table(spark, data_dir, "topic_messages")
    )


SORTED_DELIVERY_DELAYS_SQL = f"""
WITH {HITS_CTE}
SELECT zip, list_sort(list(floor((epoch_us(arrival) - epoch_us(hit_time)) / 1000))) AS delays_ms
FROM hits WHERE zip IS NOT NULL AND hit_time IS NOT NULL GROUP BY ALL
"""


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their JSON types, with first-seen and last-seen timestamps."""
    return topic_reports.profile_payload_fields(
        read_table(spark, data_dir, "topic_messages")
    )


FIELD_PROFILE_SQL = f"""
WITH {HITS_CTE},
fields AS (SELECT payload, msg_time, unnest(list_distinct(json_keys(payload))) AS field FROM hits),
kinds AS (
    SELECT *, json_type(payload, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind
    FROM fields
)
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM kinds GROUP BY ALL
"""


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, duplicate reads and out-of-order messages per topic partition."""
    return topic_reports.audit_offsets(read_table(spark, data_dir, "topic_messages"))


OFFSET_AUDIT_SQL = """
WITH offsets AS (
    SELECT topic, msg_partition, msg_offset, msg_time, count(*) AS copies
    FROM topic_messages GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(msg_offset - max(msg_offset) OVER earlier - 1, 0) AS gap,
           msg_time < max(msg_time) OVER earlier AS is_behind
    FROM offsets
    WINDOW earlier AS (PARTITION BY topic, msg_partition ORDER BY msg_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic, msg_partition, sum(copies)::BIGINT AS rows_read, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap,
       count(*) FILTER (is_behind) AS out_of_order
FROM compared GROUP BY ALL
"""


def routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, missing or incorrect routing keys, and the hottest key per topic partition."""
    return topic_reports.audit_routing_keys(
        read_table(spark, data_dir, "topic_messages")
    )


ROUTING_AUDIT_SQL = f"""
WITH {HITS_CTE},
keyed AS (
    SELECT *, count(msg_key) OVER (PARTITION BY topic, msg_partition, msg_key) AS key_rows FROM hits
)
SELECT topic, msg_partition, count(*) AS rows_read,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (msg_key IS NULL) AS keyless,
       count(*) FILTER (msg_key <> encode(zip)) AS misrouted,
       decode(first(msg_key ORDER BY key_rows DESC, msg_key)) AS busiest_key,
       max(key_rows) AS busiest_key_rows
FROM keyed GROUP BY ALL
"""
