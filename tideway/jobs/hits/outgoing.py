"""Republish hits as normalized JSON messages, keyed by visitor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_json, inline, struct, to_json

from tideway.functions.evaluation import evaluate_once
from tideway.functions.iso_time import parse_iso_time
from tideway.jobs.hits.parse import MESSAGE_ID_COLUMNS, with_payload_fields
from tideway.sources.live import Topic
from tideway.streaming.job import EVERY_25_SECONDS, Job, Trigger
from tideway.streaming.sinks import to_parquet, write_to_topic

OUTGOING_CONF_PREFIX = "spark.tideway.outgoing."

_PAYLOAD_SCHEMA = (
    "zip string, hit_time timestamp, topic string, msg_partition int, msg_offset bigint"
)
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def start_republishing(
    messages: DataFrame, folder: str, trigger: Trigger = EVERY_25_SECONDS
) -> Job:
    """Publish every hit that has a valid timestamp, with at-least-once delivery.

    The topic is configured by the ``spark.tideway.outgoing.*`` settings. If they are unset, keys
    and values are written to Parquet instead. Reading the job returns decoded, deduplicated hits,
    as a consumer would see them.
    """
    hits = with_payload_fields(messages, "zip", "hittime", "visitor").withColumn(
        "hit_time", evaluate_once(parse_iso_time(col("hittime")))
    )
    payload = to_json(struct("zip", "hit_time", *MESSAGE_ID_COLUMNS), _JSON_OPTIONS)
    output_df = hits.filter(col("hit_time").isNotNull()).select(
        col("visitor").cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
    )
    if topic := Topic.from_settings(messages.sparkSession, OUTGOING_CONF_PREFIX):
        return write_to_topic(output_df, folder, trigger, topic=topic).shown_as(
            decode_hits
        )
    return to_parquet(output_df, folder, trigger).shown_as(decode_hits)


def decode_hits(published: DataFrame) -> DataFrame:
    """Decode published ``key``/``value`` records and deduplicate to one row per source message."""
    payload = from_json(col("value").cast("string"), _PAYLOAD_SCHEMA, _JSON_OPTIONS)
    return (
        published.select(
            col("key").cast("string").alias("visitor"), inline(array(payload))
        )
        .select(*MESSAGE_ID_COLUMNS, "visitor", "zip", "hit_time")
        .distinct()
    )
