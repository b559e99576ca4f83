"""CTEs and SQL fragments shared by the reference queries. All timestamps are timezone-naive UTC."""


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def slot(time_expr: str, seconds: int) -> str:
    """Return SQL that floors ``time_expr`` to an epoch-aligned bucket of ``seconds``."""
    return (
        f"time_bucket(INTERVAL {seconds} SECOND, {time_expr}, TIMESTAMP '1970-01-01')"
    )


def windowed(table: str, time_col: str, size: int, slide: int) -> str:
    """Return a subquery that explodes each row of ``table`` into one row per containing window."""
    return f"""(
        SELECT *, {slot(time_col, slide)} - to_seconds(back) AS window_start,
               window_start + INTERVAL {size} SECOND AS window_end
        FROM (SELECT *, unnest(range(0, {size}, {slide})) AS back FROM {table})
        WHERE {time_col} < window_end
    )"""


_DELIVERY_SLOT_SQL = slot(utc("arrived_at"), 3 * 3600)

# The ad feeds in three stages: raw, validated and deduplicated.
AD_FEEDS_CTE = f"""
impressions AS (
    SELECT impression_ad_id, {utc("impression_time")} AS impression_time,
           {utc("arrived_at")} AS arrival, {_DELIVERY_SLOT_SQL} AS round_start
    FROM ad_impressions
),
clicks AS (
    SELECT click_ad_id, {utc("click_time")} AS click_time,
           {utc("arrived_at")} AS arrival, {_DELIVERY_SLOT_SQL} AS round_start
    FROM ad_clicks
),
valid_impressions AS (FROM impressions WHERE impression_ad_id > 0 AND impression_time IS NOT NULL),
valid_clicks AS (FROM clicks WHERE click_ad_id > 0 AND click_time IS NOT NULL),
shown AS (
    SELECT impression_ad_id, impression_time, min(round_start) AS shown_in
    FROM valid_impressions GROUP BY ALL
),
clicked AS (
    SELECT click_ad_id, click_time, min(round_start) AS clicked_in FROM valid_clicks GROUP BY ALL
)"""

AD_PAIR_COLUMNS = "impression_ad_id, impression_time, click_ad_id, click_time"

CLICK_JOIN_CONDITION = """click_ad_id = impression_ad_id
    AND click_time BETWEEN impression_time AND impression_time + INTERVAL 10 SECOND"""

_ISO_TIME_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
)
_UTC_OFFSET_PATTERN = r":\d\d(\.\d+)?(Z|[+-][\d:]+)$"

# The topic's messages with their parsed payloads.
HITS_CTE = f"""
payloads AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END
              AS payload
    FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
),
hits AS (
    SELECT topic, msg_partition, msg_offset, msg_key, msg_value, payload,
           {utc("msg_time")} AS msg_time, {utc("arrived_at")} AS arrival,
           {_DELIVERY_SLOT_SQL} AS round_start,
           json_extract_string(payload, '$.zip') AS zip,
           json_extract_string(payload, '$.visitor') AS visitor,
           json_extract_string(payload, '$.hittime') AS hittime,
           CASE WHEN NOT regexp_full_match(hittime, '{_ISO_TIME_PATTERN}') THEN NULL
                WHEN regexp_matches(hittime, '{_UTC_OFFSET_PATTERN}')
                THEN {utc("try_cast(hittime AS TIMESTAMPTZ)")}
                ELSE try_cast(hittime AS TIMESTAMP) END AS hit_time,
           strftime(hit_time, '%Y-%m-%d') AS day
    FROM payloads
)"""

BUSIEST_DAY_SUBQUERY = """(
    SELECT day FROM hits WHERE day IS NOT NULL GROUP BY day ORDER BY count(*) DESC, day LIMIT 1
)"""

# Text lines and their space-delimited tokens, non-empty words and bigrams.
WORDS_CTE = f"""
lines AS (
    SELECT line_text, {utc("line_time")} AS line_time,
           list_filter(string_split(line_text, ' '), lambda piece: piece <> '') AS line_words
    FROM text_lines
),
pieces AS (
    SELECT line_time, unnest(string_split(rtrim(line_text, ' '), ' ')) AS word
    FROM lines WHERE line_text = '' OR len(line_words) > 0
),
words AS (SELECT line_time, unnest(line_words) AS word FROM lines),
pairs AS (
    SELECT line_time, unnest(line_words[:-2]) AS first_word, unnest(line_words[2:]) AS second_word
    FROM lines WHERE len(line_words) > 1
)"""

REPORTS_CTE = f"""
reports AS (SELECT DISTINCT * REPLACE ({utc("trigger_time")} AS trigger_time) FROM progress_reports)
"""
