"""Parquet tables that a streaming query writes to once per micro-batch.

Spark's file sink is append-only. These tables also support updates, and writes are idempotent when
a batch is replayed: each batch is committed atomically as a single ``batch_id=<n>`` directory that
is never rewritten.
"""

import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tideway.functions.clock import MINUTE
from tideway.storage import Storage

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a batch so that multiple actions don't rerun its stateful operators."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def consume_batch(batch_df: DataFrame) -> None:
    """Write a batch to the noop sink, since Spark commits state only once it is fully consumed."""
    batch_df.write.format("noop").mode("append").save()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).select(*null_cols).limit(0)


def upsert(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts rows by ``keys``."""

    def merge_fn(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        join_cond = [
            col(f"stored.{key}").eqNullSafe(col(f"changes.{key}")) for key in keys
        ]
        unchanged_df = existing_df.alias("stored").join(
            updates_df.alias("changes"), join_cond, "left_anti"
        )
        return unchanged_df.unionByName(updates_df)

    return merge_fn


def make_sum_merge(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums the non-key columns of existing and new rows per key."""

    def merge_fn(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in existing_df.columns if name not in keys
        )
        return existing_df.unionByName(updates_df).groupBy(*keys).agg(*sums)

    return merge_fn


class BatchLog:
    """An append-only table of batches whose per-batch write cost is independent of table size."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.path = path
        self._spark, self._schema = spark, schema
        self._schema_with_batch = StructType(list(schema)).add("batch_id", "long")
        self._storage = Storage(spark, path)
        self._storage.make_folder(path)

    def holds(self, batch_id: int) -> bool:
        return self._storage.exists(self._folder(batch_id))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        if self.holds(batch_id):
            consume_batch(rows)
            return
        with self._storage.publishing(self._folder(batch_id)) as staging_dir:
            rows.write.parquet(staging_dir)

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` partition column."""
        return self._spark.read.schema(self._schema_with_batch).parquet(self.path)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


def find_superseded_partition_dirs(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield directories of the ``PartitionedTable`` at ``path`` superseded by a later batch."""
    storage = Storage(spark, path)
    seen_partitions = set()
    for batch_id in reversed(storage.numbers(path, "batch_id")):
        batch_dir = f"{path}/batch_id={batch_id}"
        partitions = storage.numbers(batch_dir, "section")
        yield from (
            f"{batch_dir}/section={partition}"
            for partition in partitions
            if partition in seen_partitions
        )
        seen_partitions.update(partitions)


class PartitionedTable:
    """A table in which each batch overwrites only the affected partitions.

    ``section`` is an integer partition expression, usually an event-time bucket; if omitted, the
    whole table is overwritten. The current version of a partition is the one in the latest batch
    directory that contains it. An instance sees a snapshot of the table taken when it was opened,
    plus its own writes. Concurrent writers are not supported.

    Versions that this instance wrote and then superseded are deleted after a ``grace`` period, so
    in-flight reads can finish. Versions from earlier runs are retained; list them with
    ``find_superseded_partition_dirs``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        section: Column | None = None,
        grace: timedelta = 10 * MINUTE,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._section, self._grace = section, grace
        self._storage = Storage(spark, path)
        batch_ids = self._storage.numbers(path, "batch_id")
        self._batch_of = {
            partition: batch_id
            for batch_id in batch_ids
            for partition in self._storage.numbers(self._folder(batch_id), "section")
        }
        self._last_batch = self._last_inherited_batch = max(batch_ids, default=-1)
        self._replaced: deque[tuple[float, int, int]] = deque()

    @property
    def sections(self) -> list[int]:
        return sorted(self._batch_of)

    def sections_of(self, rows: DataFrame) -> set[int]:
        partition_expr = lit(0) if self._section is None else self._section
        return {
            row[0] for row in rows.groupBy(partition_expr.alias("_")).count().collect()
        }

    def written_by(self, batch_id: int) -> set[int]:
        """Return the partitions whose current version was written by ``batch_id``."""
        return {
            partition
            for partition, batch in self._batch_of.items()
            if batch == batch_id
        }

    def holds(self, batch_id: int) -> bool:
        return batch_id <= self._last_batch

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows of the table, optionally limited to ``partitions``."""
        selected = (
            self._batch_of.keys()
            if partitions is None
            else self._batch_of.keys() & partitions
        )
        paths = [
            self._folder(self._batch_of[partition], partition)
            for partition in sorted(selected)
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(
        self, rows: DataFrame, batch_id: int, partitions: Iterable[int] = ()
    ) -> None:
        """Overwrite the partitions in ``rows`` and truncate any others listed in ``partitions``."""
        if self.holds(batch_id):
            consume_batch(rows)
            return
        with self._storage.publishing(self._folder(batch_id)) as staging_dir:
            if self._section is None:
                rows.write.parquet(f"{staging_dir}/section=0")
            else:
                rows.withColumn("section", self._section).write.parquet(
                    staging_dir, partitionBy="section"
                )
            for partition in partitions:
                self._storage.make_folder(f"{staging_dir}/section={partition}")
        self._switch_to(batch_id)

    def merge(
        self, updates_df: DataFrame, batch_id: int, merge_fn: MergeFunction
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        if self.holds(batch_id):
            consume_batch(updates_df)
        elif not self._batch_of:
            self.replace(merge_fn(self.read(), updates_df), batch_id)
        else:
            with cached(updates_df):
                if affected_partitions := self.sections_of(updates_df):
                    self.replace(
                        merge_fn(self.read(affected_partitions), updates_df),
                        batch_id,
                        affected_partitions,
                    )

    def _switch_to(self, batch_id: int) -> None:
        now = time.monotonic()
        written_partitions = self._storage.numbers(self._folder(batch_id), "section")
        for partition in written_partitions:
            if self._batch_of.get(partition, -1) > self._last_inherited_batch:
                self._replaced.append((now, self._batch_of[partition], partition))
        self._batch_of = self._batch_of | dict.fromkeys(written_partitions, batch_id)
        self._last_batch = batch_id

        while (
            self._replaced and now - self._replaced[0][0] >= self._grace.total_seconds()
        ):
            _, old_batch_id, partition = self._replaced.popleft()
            self._storage.remove(self._folder(old_batch_id, partition))
            if not self._storage.numbers(self._folder(old_batch_id), "section"):
                self._storage.remove(self._folder(old_batch_id))

    def _folder(self, batch_id: int, section: int | None = None) -> str:
        batch_dir = f"{self._path}/batch_id={batch_id}"
        return batch_dir if section is None else f"{batch_dir}/section={section}"
