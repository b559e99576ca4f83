"""Helpers for the Spark session, its configuration, and the shared directory for run files."""

import hashlib
import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# With dynamic allocation, a cluster has very few cores when a job starts.
_MIN_CLUSTER_PARTITIONS = 200
# By default, Parquet buffers 100 rows of any size into a page and compresses it off-heap.
_SMALL_PARQUET_PAGE_OPTIONS = {"parquet.page.size.row.check.min": 1}


def build_session(
    app_name: str = "tideway", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session in UTC with the Spark UI disabled, unless overridden by ``settings``.

    The master and resource sizing are left to ``spark-submit``.
    """
    defaults = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or one per core with a minimum on clusters."""
    if configured := spark.conf.get(SHUFFLE_PARTITIONS_CONF, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)


def get_conf_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix removed."""
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise ValueError(f"set {SHARED_DIR_CONF} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tideway-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for one run's checkpoint and output."""
    return f"{get_shared_dir(spark).rstrip('/')}/tideway/{name}-{uuid.uuid4().hex[:12]}"


def get_persistent_dir(spark: SparkSession, name: str, *identity: str) -> str:
    """Return a path in the shared directory that is stable across runs with this ``identity``."""
    digest = hashlib.sha256(json.dumps(identity).encode()).hexdigest()
    return f"{get_shared_dir(spark).rstrip('/')}/tideway/{name}-{digest[:16]}"


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This truncates the lineage of a frequently reused result. Unlike a cache, the copy survives
    executor loss.
    """
    spark = rows.sparkSession
    path = new_run_folder(spark, name)
    rows.write.options(**_SMALL_PARQUET_PAGE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings within the block and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
