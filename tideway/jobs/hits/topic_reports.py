"""Reports on a topic's stored history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    make_valid_utf8,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from tideway.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_div,
    millis_between,
    slot_start,
)
from tideway.jobs.hits.parse import MESSAGE_ID_COLUMNS, parse_hits, with_payload_fields
from tideway.operators.json_payloads import explode_json_types
from tideway.operators.sequences import Sequences

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

_OFFSETS_PER_BLOCK = 1 << 15
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level payload fields, their types and when they appear, to catch schema drift."""
    return (
        explode_json_types(messages, "msg_value")
        .groupBy("field", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )


def audit_offsets(
    messages: DataFrame, offsets_per_block: int = _OFFSETS_PER_BLOCK
) -> DataFrame:
    """Report rows read, distinct messages, offset gaps and ordering per topic partition.

    A message is ``out_of_order`` if one at a lower offset has a later timestamp.
    """
    partition_columns = ["topic", "msg_partition"]
    offsets = messages.groupBy(*MESSAGE_ID_COLUMNS).agg(
        count("*").alias("reads"), F.max("msg_time").alias("msg_time")
    )
    offset_block = floor_div(col("msg_offset"), offsets_per_block)
    sequences = Sequences(partition_columns, ["msg_offset"], offset_block)
    gap = coalesce(col("msg_offset") - col("offset_before") - 1, lit(0))
    return (
        sequences.max_before(
            offsets, messages, offset_before="msg_offset", time_before="msg_time"
        )
        .groupBy(*partition_columns)
        .agg(
            F.sum("reads").alias("rows_read"),
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum(gap).alias("missing_offsets"),
            F.max(gap).alias("longest_gap"),
            count_if(col("msg_time") < col("time_before")).alias("out_of_order"),
        )
    )


def audit_routing_keys(messages: DataFrame) -> DataFrame:
    """Report load, routing key errors and key skew per topic partition.

    The key should equal the payload's zip. Rows are ``keyless`` if the key is null, and
    ``misrouted`` if it differs from a non-null zip. The ``busiest_key`` (smallest on ties)
    indicates whether adding partitions would reduce this partition's load.
    """
    key, row_count = col("msg_key"), col("rows")
    key_stats = (
        with_payload_fields(messages, "zip")
        .groupBy("topic", "msg_partition", key)
        .agg(
            count("*").alias("rows"),
            F.sum(length("msg_value")).alias("bytes"),
            count_if(key != col("zip").cast("binary")).alias("misrouted"),
        )
    )
    hot_key = F.min(
        when(key.isNotNull(), struct((-row_count).alias("minus_rows"), key))
    )
    return key_stats.groupBy("topic", "msg_partition").agg(
        F.sum(row_count).alias("rows_read"),
        zeroifnull(F.sum("bytes")).alias("payload_bytes"),
        F.sum(when(key.isNull(), row_count).otherwise(0)).alias("keyless"),
        F.sum("misrouted").alias("misrouted"),
        make_valid_utf8(hot_key["msg_key"].cast("string")).alias("busiest_key"),
        zeroifnull(-hot_key["minus_rows"]).alias("busiest_key_rows"),
    )


def count_rollup(messages: DataFrame) -> DataFrame:
    """Roll up message counts to each of the ``GRAINS``, per zip and overall (``all_zips``).

    Messages are pre-aggregated by minute, so only those counts expand into the six grouping sets.
    """
    minute_counts = (
        with_payload_fields(messages, "zip").groupBy(
            slot_start("msg_time", MINUTE).alias("minute"), "zip"
        )
    ).count()
    grouping_sets = (
        struct(
            lit(grain).alias("grain"),
            slot_start("minute", width).alias("period_start"),
            lit(all_zips).alias("all_zips"),
            (lit(None).cast("string") if all_zips else col("zip")).alias("zip"),
        )
        for grain, width in GRAINS.items()
        for all_zips in (False, True)
    )
    return (
        minute_counts.select(inline(array(*grouping_sets)), "count")
        .groupBy("grain", "period_start", "all_zips", "zip")
        .agg(F.sum("count").alias("count"))
    )


def delivery_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate per-zip quantiles of the delay from hit time to broker arrival, in milliseconds."""
    percentiles = (50, 90, 99)
    delay_ms = millis_between("hit_time", "arrived_at")
    quantiles = percentile_approx(
        delay_ms, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        parse_hits(messages)
        .dropna(subset=["zip", "hit_time"])
        .groupBy("zip")
        .agg(
            count("*").alias("hits"),
            *(quantiles[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)),
        )
    )
