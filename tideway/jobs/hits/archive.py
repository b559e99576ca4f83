"""Parquet archive of hits, partitioned by zip and day.

A streaming query appends each micro-batch as ``data/batch_id=<n>``. Maintenance jobs rewrite
partitions under ``rewrites/version=<n>``, recording the days covered and the last batch included.
For those days, readers use the rewrite plus any later batches. Batches and rewrites are committed
with a single rename and nothing is deleted, so the stream can keep running during maintenance.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    sha2,
    split,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from tideway.jobs.hits.parse import parse_hits
from tideway.session import temporary_settings
from tideway.storage import Storage
from tideway.streaming.job import EVERY_25_SECONDS, Job, Trigger
from tideway.streaming.sinks import (
    NO_COALESCE_SETTINGS,
    MAX_ROWS_PER_FILE,
    start_foreach_batch,
)
from tideway.streaming.tables import create_empty_df

PARTITION_COLUMNS = ("zip", "day")

Days = Collection[str | None]

_ARCHIVE_SCHEMA = "hittime string, zip_text string, zip string, day string"
_LINEAGE_SCHEMA = "file string, row bigint, source string, pending boolean"
_MAX_PARTITION_VALUE_LENGTH = 128
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def encode_zip_partition(zip_code: Column) -> Column:
    """Encode a zip code as a unique, filesystem-safe partition value.

    Bytes other than letters, digits, "." and "-" are URL-encoded, with "~" in place of "%". Values
    over the length limit are truncated and suffixed with a SHA-256 digest.
    """
    encoded = url_encode(zip_code)
    for character, escape in ("%", "~"), ("_", "~5F"), ("*", "~2A"):
        encoded = replace(encoded, lit(character), lit(escape))
    truncated = concat_ws(
        "~~", left(encoded, lit(_MAX_PARTITION_VALUE_LENGTH // 4)), sha2(zip_code, 256)
    )
    return when(length(encoded) > _MAX_PARTITION_VALUE_LENGTH, truncated).otherwise(
        encoded
    )


def to_archive_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to archive rows, with an encoded ``zip`` and the raw ``zip_text``."""
    zip_text = nullif("zip", lit(""))
    return parse_hits(messages).select(
        "hittime",
        zip_text.alias("zip_text"),
        encode_zip_partition(zip_text).alias("zip"),
        "day",
    )


def rebalance_by_partition(rows: DataFrame) -> DataFrame:
    """Rebalance on the partition columns to avoid small files; Spark can split skewed ones."""
    return rows.hint("rebalance", *PARTITION_COLUMNS)


def start_archive(
    messages: DataFrame, folder: str, trigger: Trigger = EVERY_25_SECONDS
) -> Job:
    """Append every message to the archive in ``folder`` exactly once."""
    spark = messages.sparkSession
    storage = Storage(spark, folder)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not storage.exists(_get_batch_dir(folder, batch_id)):
            with storage.publishing(_get_batch_dir(folder, batch_id)) as staging_dir:
                _write(rebalance_by_partition(batch_df), staging_dir, MAX_ROWS_PER_FILE)

    query = start_foreach_batch(
        to_archive_rows(messages), append_batch, folder, trigger
    )
    return Job([query], lambda: read_archive(spark, folder))


def read_archive(
    spark: SparkSession,
    folder: str,
    zips: Collection[str] | None = None,
    days: Days | None = None,
) -> DataFrame:
    """Read the committed hits: ``zip`` (null if empty), the raw ``hittime``, and ``day``.

    Passing ``zips`` or ``days``, or filtering the result on ``day``, enables partition pruning.
    """
    archive_df = ArchiveSnapshot(spark, folder).rows(days)
    if zips is not None:
        archive_df = archive_df.filter(
            col("zip").isin([encode_zip_partition(lit(code)) for code in zips])
        )
    return archive_df.select(col("zip_text").alias("zip"), "hittime", "day")


class _RewriteCommit(NamedTuple):
    """Commit metadata for a rewrite that covers all rows of ``days`` through ``last_batch``.

    ``whole`` means that no other day had pending rows.
    """

    days: list[str]
    last_batch: int
    whole: bool


class ArchiveSnapshot:
    """Point-in-time view of the archive. Later batches are neither read nor overwritten."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._storage = Storage(spark, folder)
        versions = self._storage.numbers(f"{folder}/rewrites", "version")
        self._rewrites = {version: self._read_covers(version) for version in versions}
        self._last_batch = (
            self._storage.count_numbered(f"{folder}/data", "batch_id") - 1
        )

    def rows(self, days: Days | None = None) -> DataFrame:
        """Read the rows for ``days`` (all days by default), with lineage columns.

        ``file`` and ``row`` are the file path and row index. ``source`` is the path of the batch
        or rewrite containing the file, relative to the archive root. A row is ``pending`` until a
        rewrite covers it.
        """
        requested_days = (
            None if days is None else {day or _NULL_PARTITION for day in days}
        )
        latest_versions = {
            day: version
            for version, commit in self._rewrites.items()
            for day in commit.days
        }
        days_by_version = defaultdict(list)
        for day in (
            latest_versions.keys()
            if requested_days is None
            else latest_versions.keys() & requested_days
        ):
            days_by_version[latest_versions[day]].append(day)

        base_batch_id = max(
            (commit.last_batch for commit in self._rewrites.values() if commit.whole),
            default=-1,
        )
        last_batch_by_day = {
            day: max(base_batch_id, self._rewrites[latest_versions[day]].last_batch)
            for day in latest_versions
        }
        last_covered_batch = min(
            (last_batch_by_day.get(day, base_batch_id) for day in requested_days or ()),
            default=base_batch_id,
        )
        rows = self._batches_after(last_covered_batch)
        for version, version_days in days_by_version.items():
            is_after_rewrite = col("batch_id") > self._rewrites[version].last_batch
            rows = rows.filter(is_after_rewrite | ~_is_in_day_partitions(version_days))
        appended_df = (
            rows
            if requested_days is None
            else rows.filter(_is_in_day_partitions(requested_days))
        ).drop("batch_id")
        rewritten_dfs = (
            self._rewritten(version, version_days)
            for version, version_days in days_by_version.items()
        )
        return reduce(DataFrame.unionByName, rewritten_dfs, appended_df)

    def replaced_files(self) -> DataFrame:
        """List each data ``file`` superseded by a rewrite. New readers won't open these files."""
        rewritten_dfs = (
            self._scan(f"{self._version(version)}/data") for version in self._rewrites
        )
        file_dfs = (
            rows.select("file") for rows in (self._batches_after(-1), *rewritten_dfs)
        )
        active_files = self.rows().select("file").distinct()
        return (
            reduce(DataFrame.union, file_dfs)
            .distinct()
            .join(active_files, "file", "anti")
        )

    def rewrite(self, rows: DataFrame, days: Days) -> None:
        """Overwrite the partitions for ``days`` with ``rows``."""
        with self._next_version(days, whole=False) as staging_dir:
            _write(rows, f"{staging_dir}/data", MAX_ROWS_PER_FILE)

    @contextmanager
    def rewriting(
        self,
        rows: DataFrame,
        days: Days,
        rows_per_file: int,
        kept: DataFrame,
        whole: bool,
    ) -> Iterator[DataFrame]:
        """Like ``rewrite``, but yield the staged rows and commit only if the block succeeds.

        ``kept`` lists existing partitions (``source``, ``zip``, ``day``) of those days to retain
        in place. ``whole`` asserts that no batch has pending rows for any other day.
        """
        with self._next_version(days, whole) as staging_dir:
            _write(rows, f"{staging_dir}/data", rows_per_file)
            kept.write.parquet(f"{staging_dir}/kept")
            yield self._scan(f"{staging_dir}/data")

    @contextmanager
    def _next_version(self, days: Days, whole: bool) -> Iterator[str]:
        commit = _RewriteCommit(
            [day or _NULL_PARTITION for day in days], self._last_batch, whole
        )
        with self._storage.publishing(
            self._version(max(self._rewrites, default=0) + 1)
        ) as staging_dir:
            self._storage.write_text(
                f"{staging_dir}/covers.json", json.dumps(commit._asdict())
            )
            yield staging_dir

    def _batches_after(self, batch_id: int) -> DataFrame:
        batch_ids = range(batch_id + 1, self._last_batch + 1)
        subdirs = (
            None if batch_ids and batch_id < 0 else [f"batch_id={i}" for i in batch_ids]
        )
        rows = self._scan(
            f"{self._folder}/data", subdirs, f"{_ARCHIVE_SCHEMA}, batch_id bigint"
        )
        return rows.filter(col("batch_id") <= self._last_batch).withColumn(
            "pending", lit(True)
        )

    def _rewritten(self, version: int, days: list[str]) -> DataFrame:
        """Read a rewrite's rows for ``days``, including the partitions it retained in place."""
        rows = self._scan(f"{self._version(version)}/data").filter(
            _is_in_day_partitions(days)
        )
        if not self._storage.exists(manifest_path := f"{self._version(version)}/kept"):
            return rows
        partition_values = (
            coalesce(name, lit(_NULL_PARTITION)) for name in PARTITION_COLUMNS
        )
        path_parts = split(
            format_string("%s/zip=%s/day=%s", "source", *partition_values),
            "(?<=data)/",
            2,
        )
        manifest_df = self._spark.read.schema(
            "source string, zip string, day string"
        ).parquet(manifest_path)
        subdirs_by_base = (
            manifest_df.filter(_is_in_day_partitions(days))
            .groupBy(path_parts[0])
            .agg(collect_list(path_parts[1]))
        )
        for base_path, subdirs in subdirs_by_base.collect():
            rows = rows.unionByName(self._scan(f"{self._folder}/{base_path}", subdirs))
        return rows

    def _scan(
        self,
        base_path: str,
        subdirs: list[str] | None = None,
        schema: str = _ARCHIVE_SCHEMA,
    ) -> DataFrame:
        if subdirs == []:
            return create_empty_df(self._spark, f"{schema}, {_LINEAGE_SCHEMA}")
        paths = (
            [base_path]
            if subdirs is None
            else [f"{base_path}/{subdir}" for subdir in subdirs]
        )
        file_path = col("_metadata.file_path")
        source = regexp_extract(
            file_path, r".*/(data/batch_id=\d+|rewrites/version=\d+/data)/", 1
        )
        df = (
            self._spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
        )
        lineage_columns = file_path, "_metadata.row_index", source, lit(False)
        column_names = StructType.fromDDL(schema).names
        return df.select(*column_names, *lineage_columns).toDF(
            *column_names, *StructType.fromDDL(_LINEAGE_SCHEMA).names
        )

    def _read_covers(self, version: int) -> _RewriteCommit:
        commit_json = self._storage.read_text(f"{self._version(version)}/covers.json")
        return _RewriteCommit(**json.loads(commit_json))

    def _version(self, version: int) -> str:
        return f"{self._folder}/rewrites/version={version}"


def _get_batch_dir(folder: str, batch_id: int) -> str:
    return f"{folder}/data/batch_id={batch_id}"


def _is_in_day_partitions(partition_values: Collection[str]) -> Column:
    return coalesce("day", lit(_NULL_PARTITION)).isin(list(partition_values))


def _write(rows: DataFrame, path: str, rows_per_file: int) -> None:
    writer = rows.select("hittime", "zip_text", *PARTITION_COLUMNS).write.partitionBy(
        *PARTITION_COLUMNS
    )
    with temporary_settings(rows.sparkSession, NO_COALESCE_SETTINGS):
        writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
