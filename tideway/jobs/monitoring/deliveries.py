"""Processing cost and late-row detection for each input batch of a streaming job."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
)

from tideway.functions.clock import floor_div, slot_start
from tideway.operators.sequences import Sequences

_BATCHES_PER_BLOCK = 10_000


def observed(feed: DataFrame, name: str) -> DataFrame:
    """Add the feed's raw row count and latest arrival time to every progress report.

    Spark's built-in count excludes rows that the source skips because of filter pushdown.
    """
    latest_arrival = F.max(unix_micros("arrived_at"))
    return feed.observe(
        name, count("*").alias("rows"), latest_arrival.alias("arrived_at")
    )


def cost_by_arrival_period(
    reports: DataFrame, feeds: Sequence[str], period: timedelta
) -> DataFrame:
    """Return ``observed`` feed row counts, duration and final state size per arrival ``period``.

    A no-data batch, which only applies the watermark, is attributed to the preceding input batch.
    """

    def observed_metric(feed: str, name: str) -> Column:
        return col("observed")[feed][name]

    def latest_state_metric(name: str) -> Column:
        sizes = col("state_operators")[name]
        total = aggregate(sizes, lit(0).cast("bigint"), lambda acc, size: acc + size)
        return max_by(total, "batch_id")

    arrival = array_max(array(*(observed_metric(feed, "arrived_at") for feed in feeds)))
    batches = reports.filter(col("duration_ms.add_batch").isNotNull())
    block = floor_div(col("batch_id"), _BATCHES_PER_BLOCK)
    by_batch = Sequences(["query_id"], ["batch_id"], block)
    latest_arrival = timestamp_micros(greatest(arrival, "arrival_before"))
    return (
        by_batch.max_before(batches, arrival_before=arrival)
        .groupBy(slot_start(latest_arrival, period).alias("round_start"))
        .agg(
            *(
                coalesce(F.sum(observed_metric(f, "rows")), lit(0)).alias(f"{f}_rows")
                for f in feeds
            ),
            F.sum("duration_ms.trigger_execution").alias("duration_ms"),
            latest_state_metric("num_rows_total").alias("state_rows"),
            latest_state_metric("memory_used_bytes").alias("state_bytes"),
        )
    )


def compute_batch_watermarks(
    df: DataFrame,
    time_col: str,
    feed_filters: Sequence[Column],
    batch_id: Column,
    delay: timedelta,
) -> DataFrame:
    """Compute the ``watermark`` that a streaming job would apply to each batch of stored rows.

    ``feed_filters`` are predicates that identify the job's inputs. The slowest input determines the
    watermark, which is null until every input has produced data.
    """
    event_times = {
        f"feed_{i}": when(predicate, col(time_col))
        for i, predicate in enumerate(feed_filters)
    }
    per_batch = df.groupBy(batch_id.alias("delivery")).agg(
        *(F.max(value).alias(name) for name, value in event_times.items())
    )
    by_batch = Sequences(
        [], ["delivery"], floor_div(col("delivery"), _BATCHES_PER_BLOCK)
    )
    prior_max_df = by_batch.max_before(
        per_batch, **{name: name for name in event_times}
    )
    slowest_feed_time = sort_array(array(*event_times))[0]
    return prior_max_df.select(
        "delivery", (slowest_feed_time - lit(delay)).alias("watermark")
    )


def flag_late_rows(
    df: DataFrame, time_col: str, batch_id: Column, watermarks: DataFrame
) -> DataFrame:
    """Add the batch's ``watermark`` and an ``is_late`` flag to each stored row.

    Spark only reports a count of dropped rows, and counts a row duplicated by a join once per copy.
    """
    joined_df = df.join(watermarks, batch_id == col("delivery"), "left").drop(
        "delivery"
    )
    return joined_df.withColumn(
        "is_late", (col(time_col) <= col("watermark")).eqNullSafe(True)
    )
