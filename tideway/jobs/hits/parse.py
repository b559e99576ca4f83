"""Parse topic messages into hits. Malformed payloads yield null fields and never fail a job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tideway.functions.clock import utc_day
from tideway.functions.evaluation import evaluate_once
from tideway.functions.iso_time import parse_iso_time
from tideway.operators.json_payloads import with_json_fields

# Unique key of a message: rows that match on these columns are duplicates.
MESSAGE_ID_COLUMNS = ("topic", "msg_partition", "msg_offset")


def with_payload_fields(messages: DataFrame, *field_names: str) -> DataFrame:
    """Add top-level payload fields as string columns, plus an ``is_object`` flag."""
    return with_json_fields(messages, "msg_value", field_names)


def parse_hits(messages: DataFrame) -> DataFrame:
    """Add the raw ``zip`` and ``hittime``, the parsed ``hit_time``, and its UTC ``day``."""
    return (
        with_payload_fields(messages, "zip", "hittime")
        .withColumn("hit_time", evaluate_once(parse_iso_time(col("hittime"))))
        .withColumn("day", utc_day("hit_time"))
    )
