"""Ingestion jobs that validate, deduplicate, sample or export the topic's messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)

from tideway.functions.sampling import is_sampled
from tideway.jobs.hits.parse import MESSAGE_ID_COLUMNS, parse_hits, with_payload_fields
from tideway.operators.dedupe import deduplicate
from tideway.streaming.job import EVERY_25_SECONDS, Job, Trigger
from tideway.streaming.row_writer import parquet_slice_writer, to_row_writer
from tideway.streaming.sinks import read_parquet, to_parquet

SAMPLE_ONE_IN = 10


def start_validation(
    messages: DataFrame, folder: str, trigger: Trigger = EVERY_25_SECONDS
) -> Job:
    """Append valid hits to ``area=archive`` and invalid messages to ``area=quarantine``.

    Every row has a ``status``: "ok", or the first validation check it failed. Quarantined rows
    keep their raw payload. Both partitions are written by one file sink in a single commit, so
    each row lands in exactly one of them, even after retries.
    """

    def is_null_or_empty(name: str) -> Column:
        return coalesce(octet_length(name), lit(0)) == 0

    status = (
        when(is_null_or_empty("msg_value"), "no_payload")
        .when(~col("is_object"), "not_object")
        .when(is_null_or_empty("zip"), "no_zip")
        .when(is_null_or_empty("hittime"), "no_hittime")
        .when(col("hit_time").isNull(), "bad_hittime")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    validated_df = parse_hits(messages).withColumn("status", status)
    routed_df = validated_df.select(
        *MESSAGE_ID_COLUMNS,
        "status",
        "msg_time",
        "zip",
        "hittime",
        "day",
        when(~is_valid, col("msg_value")).alias("raw_payload"),
        when(is_valid, "archive").otherwise("quarantine").alias("area"),
    )
    return to_parquet(routed_df, folder, trigger, ["area"])


def start_deduplicated_hits(
    messages: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    watermark: timedelta | None = None,
) -> Job:
    """Append hits, deduplicated by message time and payload bytes.

    Payloads are compared by SHA-256 digest to keep them out of the shuffle and the state store.
    """
    hits = with_payload_fields(
        messages.filter(col("msg_value").isNotNull()), "zip", "hittime"
    ).select(
        "msg_time", "zip", "hittime", unhex(sha2("msg_value", 256)).alias("digest")
    )
    deduplicated_df = deduplicate(hits, "msg_time", watermark).drop("digest")
    return to_parquet(deduplicated_df, folder, trigger.without_closing_batch())


def start_sample(
    messages: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    one_in: int = SAMPLE_ONE_IN,
    watermark: timedelta | None = None,
) -> Job:
    """Append a ``1 / one_in`` sample of messages, selected and deduplicated by message ID."""
    sampled_df = messages.filter(is_sampled(1 / one_in, *MESSAGE_ID_COLUMNS))
    deduplicated_df = deduplicate(sampled_df, "msg_time", watermark, MESSAGE_ID_COLUMNS)
    return to_parquet(deduplicated_df, folder, trigger.without_closing_batch())


def estimate_zip_traffic(
    sampled_df: DataFrame, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Count ``sampled`` messages per zip and extrapolate an ``estimate`` for the whole topic."""
    sample_count = count("*")
    grouped = with_payload_fields(sampled_df, "zip").groupBy("zip")
    return grouped.agg(
        sample_count.alias("sampled"), (sample_count * one_in).alias("estimate")
    )


def start_row_export(
    messages: DataFrame,
    folder: str,
    num_partitions: int,
    trigger: Trigger = EVERY_25_SECONDS,
) -> Job:
    """Export each message's ID, ``zip`` and ``hittime`` to Parquet through a row writer."""
    spark = messages.sparkSession
    rows = with_payload_fields(messages, "zip", "hittime").select(
        *MESSAGE_ID_COLUMNS, "zip", "hittime"
    )
    writer = parquet_slice_writer(spark, f"{folder}/data", rows.schema)
    query = to_row_writer(rows, writer, folder, num_partitions, trigger)
    return Job([query], lambda: read_parquet(spark, folder, rows.schema))
