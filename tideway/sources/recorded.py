"""Readers for recorded tables at ``<data_dir>/<name>.parquet``, a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from tideway.sources import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a recorded table as a static DataFrame."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a recorded table in a single micro-batch, so that no row is late."""
    # The file source rejects a plain path to a single file but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(pattern)
