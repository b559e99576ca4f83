"""A change log for a streaming aggregation that can be compacted to the latest entry per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from tideway.storage import Storage
from tideway.streaming.tables import BatchLog


class ChangeLog(BatchLog):
    """A ``BatchLog`` whose rows are unique on ``keys`` within each batch.

    Compaction writes a folder ``_compacted/last_batch=<n>`` that supersedes all batches through n.
    It is published by an atomic rename, and readers use either it or those batches, never both.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._compacted = f"{path}/_compacted"
        self._storage.make_folder(self._compacted)

    @classmethod
    def open(cls, spark: SparkSession, path: str, keys: Sequence[str]) -> "ChangeLog":
        """Open an existing, non-empty log, inferring the schema from its entries."""
        versions = Storage(spark, path).numbers(f"{path}/_compacted", "last_batch")
        data_path = f"{path}/_compacted/last_batch={versions[-1]}" if versions else path
        return cls(
            spark, path, spark.read.parquet(data_path).drop("batch_id").schema, keys
        )

    def holds(self, batch_id: int) -> bool:
        return super().holds(batch_id) or batch_id <= max(self._versions(), default=-1)

    def read(self) -> DataFrame:
        if not (versions := self._versions()):
            return super().read()
        uncompacted = (
            self._folder(batch) for batch in self._batch_ids() if batch > versions[-1]
        )
        reader = self._spark.read.schema(self._schema_with_batch)
        entries = reader.parquet(self._version(versions[-1]))
        if folders := list(uncompacted):
            entries = entries.unionByName(
                reader.option("basePath", self.path).parquet(*folders)
            )
        return entries

    def read_latest(self) -> DataFrame:
        """Return the latest row for each key."""
        batch_ids = self._batch_ids()
        if len(batch_ids) == 1 and not self._versions():
            return self.read_batch(batch_ids[0])
        return self._latest(self.read()).drop("batch_id")

    def compact(self) -> list[str]:
        """Keep only the latest entry per key. Idempotent and safe to call while the job is running.

        Superseded folders written by this instance are deleted, so DataFrames it returned earlier
        must no longer be in use. Superseded folders from earlier runs are left in place, and their
        paths are returned for their owner to delete.
        """
        batch_ids = self._batch_ids()
        versions = self._versions()
        last_batch = max([*batch_ids, *versions], default=None)
        if last_batch is not None and last_batch not in versions:
            with self._storage.publishing(self._version(last_batch)) as staging_path:
                self._latest(
                    self.read().filter(col("batch_id") <= last_batch)
                ).write.parquet(staging_path)
        old_versions = (version for version in versions if version != last_batch)
        superseded = [*map(self._folder, batch_ids), *map(self._version, old_versions)]
        unowned = [
            folder for folder in superseded if not self._storage.has_made(folder)
        ]
        for folder in set(superseded) - set(unowned):
            self._storage.remove(folder)
        return unowned

    def _latest(self, entries: DataFrame) -> DataFrame:
        values = struct(*(name for name in entries.columns if name not in self._keys))
        latest = entries.groupBy(*self._keys).agg(
            max_by(values, "batch_id").alias("_values")
        )
        return latest.select(*self._keys, "_values.*").select(*entries.columns)

    def _batch_ids(self) -> list[int]:
        return self._storage.numbers(self.path, "batch_id")

    def _versions(self) -> list[int]:
        return self._storage.numbers(self._compacted, "last_batch")

    def _version(self, last_batch: int) -> str:
        return f"{self._compacted}/last_batch={last_batch}"
