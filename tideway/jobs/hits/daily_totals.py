"""Daily hit totals per zip, updated incrementally to include late-arriving hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tideway.functions.clock import DAY, time_bucket_index, utc_day
from tideway.jobs.hits.parse import MESSAGE_ID_COLUMNS, parse_hits
from tideway.streaming.job import EVERY_25_SECONDS, Job, Trigger
from tideway.streaming.sinks import start_foreach_batch
from tideway.streaming.tables import PartitionedTable

_SCHEMA = "zip string, day string, hits bigint, first_hit timestamp, last_hit timestamp"
_PARTITION_INTERVAL = 30 * DAY


class DailyTotals:
    """Table of ``hits``, ``first_hit`` and ``last_hit`` per zip and UTC day of hit time."""

    def __init__(self, spark: SparkSession, folder: str):
        partition_expr = time_bucket_index("first_hit", _PARTITION_INTERVAL)
        self._table = PartitionedTable(spark, f"{folder}/data", _SCHEMA, partition_expr)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, messages: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the stored totals, skipping batches already applied.

        Duplicate messages count once. They share the same ``arrived_at`` and therefore the same
        batch, so there is no need to deduplicate across batches.
        """
        hits = (
            parse_hits(messages)
            .filter((col("zip") != "") & col("hit_time").isNotNull())
            .select(*MESSAGE_ID_COLUMNS, "zip", "hit_time")
            .distinct()
        )
        batch_totals = hits.groupBy("zip", utc_day("hit_time").alias("day")).agg(
            count("*").alias("hits"),
            F.min("hit_time").alias("first_hit"),
            F.max("hit_time").alias("last_hit"),
        )
        self._table.merge(batch_totals, batch_id, _merge_totals)


def start_daily_totals(
    messages: DataFrame, folder: str, trigger: Trigger = EVERY_25_SECONDS
) -> Job:
    """Merge every micro-batch into ``DailyTotals``. The streaming query itself is stateless."""
    totals = DailyTotals(messages.sparkSession, folder)
    projected_df = messages.select(*MESSAGE_ID_COLUMNS, "msg_value")
    return Job(
        [start_foreach_batch(projected_df, totals.merge, folder, trigger)], totals.read
    )


def _merge_totals(stored: DataFrame, added: DataFrame) -> DataFrame:
    return (
        stored.unionByName(added)
        .groupBy("zip", "day")
        .agg(
            F.sum("hits").alias("hits"),
            F.min("first_hit").alias("first_hit"),
            F.max("last_hit").alias("last_hit"),
        )
    )
