"""Replay recorded tables into a streaming job incrementally, in their original arrival order.

A replay uses historical data to show how a job handles late rows, state growth and restarts.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, unix_micros

from tideway.functions.clock import HOUR, time_bucket_index
from tideway.session import new_run_folder
from tideway.storage import Storage

DELIVERY_PERIOD = 3 * HOUR


def split_by_arrival_period(period: timedelta = DELIVERY_PERIOD) -> Column:
    """Return a delivery ID column that buckets ``arrived_at`` into epoch-aligned periods."""
    return time_bucket_index("arrived_at", period)


def split_by_time_range(rows: DataFrame, time_col: str, num_deliveries: int) -> Column:
    """Return a delivery ID column that splits the range of ``time_col`` into equal intervals."""
    micros = unix_micros(time_col)
    min_micros, max_micros = rows.agg(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return lit(0)
    return floor(
        (micros - min_micros) / ((max_micros - min_micros) // num_deliveries + 1)
    )


class Replay:
    """Replays ``feeds`` as ``streams``, one per feed, releasing one delivery per iteration.

    ``delivery_id`` assigns each row to a delivery and must not be null. The feeds are partitioned
    by delivery in one pass. Each delivery is then published by a single rename into the directory
    that all streams read, so a micro-batch sees its rows from either all feeds or none. Exiting the
    ``with`` block deletes this copy of the feeds.
    """

    def __init__(self, feeds: Sequence[DataFrame], delivery_id: Column):
        rows = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            (
                feed.withColumn("feed", lit(feed_id))
                for feed_id, feed in enumerate(feeds)
            ),
        )
        spark = rows.sparkSession
        self._folder = new_run_folder(spark, "replay")
        self._waiting, self._inbox = f"{self._folder}/waiting", f"{self._folder}/inbox"
        self._storage = Storage(spark, self._folder)
        self._storage.make_folder(self._folder)

        rows.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
            self._waiting
        )
        self._storage.make_folder(self._inbox)
        stream = spark.readStream.schema(rows.schema).parquet(
            self._inbox, recursiveFileLookup=True
        )
        self.streams = [
            stream.filter(col("feed") == feed_id).select(*feed.columns)
            for feed_id, feed in enumerate(feeds)
        ]

    def __len__(self) -> int:
        """Return the number of pending deliveries."""
        return len(self._storage.numbers(self._waiting, "delivery"))

    def __iter__(self) -> Iterator[int]:
        for delivery in self._storage.numbers(self._waiting, "delivery"):
            self._storage.move(
                f"{self._waiting}/delivery={delivery}", f"{self._inbox}/{delivery}"
            )
            yield delivery

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *error) -> None:
        self._storage.remove(self._folder)
