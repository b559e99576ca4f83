"""Explicit schemas for the source tables. Streams never use schema inference."""

AD_IMPRESSIONS = (
    "impression_ad_id bigint, impression_time timestamp, arrived_at timestamp"
)

AD_CLICKS = "click_ad_id bigint, click_time timestamp, arrived_at timestamp"

COUNTER_TICKS = "tick_value bigint, tick_time timestamp"

TEXT_LINES = "line_text string, line_time timestamp"

TOPIC_MESSAGES = """
    msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint,
    msg_time timestamp, time_type int, arrived_at timestamp
"""

PROGRESS_REPORTS = """
    query_id string, run_id string, query_name string, trigger_time timestamp,
    batch_id bigint, num_input_rows bigint,
    input_rows_per_second double, processed_rows_per_second double,
    duration_ms struct<add_batch: bigint, get_batch: bigint, get_offset: bigint,
                       query_planning: bigint, trigger_execution: bigint, wal_commit: bigint>,
    event_time struct<min_time: timestamp, avg_time: timestamp, max_time: timestamp,
                      watermark_time: timestamp>,
    state_operators array<struct<num_rows_total: bigint, num_rows_updated: bigint,
                                 memory_used_bytes: bigint>>,
    sources array<struct<description: string, start_offset: bigint, end_offset: bigint,
                         num_input_rows: bigint>>,
    sink_description string
"""

# The files store ts without a time zone. Declaring it as timestamp reads it as a UTC instant,
# which watermarks require.
EVENTS = """
    event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string
"""

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

CUSTOMER = "c_custkey bigint, c_nationkey int, c_mktsegment string"

NATION = "n_nationkey int, n_name string"

SCHEMAS_BY_TABLE = {
    "ad_clicks": AD_CLICKS,
    "ad_impressions": AD_IMPRESSIONS,
    "counter_ticks": COUNTER_TICKS,
    "customer": CUSTOMER,
    "documents": DOCUMENTS,
    "events": EVENTS,
    "nation": NATION,
    "progress_reports": PROGRESS_REPORTS,
    "text_lines": TEXT_LINES,
    "topic_messages": TOPIC_MESSAGES,
}
