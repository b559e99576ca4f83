"""DataFrame helpers for processing text in small batches and joining results to documents."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_entries,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tideway.llm.core.arrays import slices_by_weight
from tideway.session import SHARED_DIR_CONF, materialize, get_shuffle_partitions
from tideway.storage import Storage

BROADCAST_THRESHOLD_KEY = "spark.tideway.corpus.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 << 20
# Keep batches small: intermediate arrays are tens of times larger than the input text.
_BATCH_BYTES = 1 << 20
_ROW_BYTES = 32
_STEPS_PER_BATCH = 4
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1000000"}
_NON_VECTORED_IO_CONF = {"parquet.hadoop.vectored.io.enabled": "false"}


def utf8_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("binary"), lit(b""))


def text_id() -> Column:
    """Return a hash that, with ``doc_id``, keys a document even if its ID is duplicated or null."""
    return xxhash64(col("doc_id").cast("long"), utf8_bytes())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_id`` and ``text`` (as bytes)."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, text_id().alias("text_id"), utf8_bytes().alias("text"))


def join_results_to_docs(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to materialized results that are unique on (``doc_id``, ``text_id``)."""
    keyed_results = results.withColumn("key", F.struct("doc_id", "text_id")).drop(
        "doc_id", "text_id"
    )
    join_key = F.struct(
        col("doc_id").cast("long").alias("doc_id"), text_id().alias("text_id")
    )
    return join_results_on_key(docs, join_key, keyed_results, how)


def join_results_on_key(
    docs: DataFrame, join_key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` where its ``key`` column equals ``join_key``, adding its other columns.

    The key is computed before the join, so any text it depends on need not be shuffled.
    """
    temp_key_col = "_" * max(map(len, docs.columns)) + "key"
    keyed_docs = docs.withColumn(temp_key_col, join_key).drop(
        *results.drop("key").columns
    )
    return keyed_docs.join(
        results.withColumnRenamed("key", temp_key_col), temp_key_col, how
    ).drop(temp_key_col)


def materialize_lookup_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if it fits the size threshold.

    Intended for tables that list only exceptional rows. Larger tables use a shuffle join, where
    materializing also helps: Spark splits skewed join keys only if neither side comes directly
    from an aggregation.
    """
    materialized = materialize(df, name)
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = _estimate_memory_bytes(F.struct("*"), materialized.schema) + _ROW_BYTES
    return (
        broadcast(materialized)
        if total(materialized, row_bytes) <= threshold
        else materialized
    )


def total(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def compute_num_groups(df: DataFrame, total_size: float, group_size: int) -> int:
    """Return a group count high enough that each group fits in a task and no task is idle."""
    return max(
        math.ceil(total_size / group_size), 2 * get_shuffle_partitions(df.sparkSession)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def configure_small_batches(spark: SparkSession) -> None:
    """Configure Spark to read text and send it to Python in 1 MB batches, unless already set.

    By default a task holds several copies of a 64 MB batch off-heap, plus a whole row group when
    reading from a mounted disk. The settings cannot be restored because evaluation is lazy.
    """
    is_mounted = Storage(spark, spark.conf.get(SHARED_DIR_CONF, ".")).is_posix
    for key, value in (
        _SMALL_BATCH_CONF | (_NON_VECTORED_IO_CONF if is_mounted else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    get_size: Callable[[pa.RecordBatch], int],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_size``."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        if (size := size + get_size(batch)) >= target_size:
            combined = pa.concat_batches(buffer)
            buffer = []
            size = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``batch_bytes`` of ``text``. Texts are never split."""

    def get_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES

    chunk_bytes = math.ceil(batch_bytes / _STEPS_PER_BATCH)
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slices_by_weight(get_row_sizes(batch), chunk_bytes)
    )
    return coalesce_batches(
        chunks, lambda chunk: get_row_sizes(chunk).sum(), batch_bytes
    )


def map_text_batches(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to small batches with a ``text`` column. It may return any number of rows."""
    configure_small_batches(texts.sparkSession)
    return texts.mapInArrow(
        lambda batches: map(func, rebatch_by_text_size(batches, batch_bytes)), schema
    )


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    *extra_cols: Column,
    batch_bytes: int = _BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to small batches of ``text`` (as bytes) and ``extra_cols``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = map(pa.RecordBatch.from_struct_array, batches)
        return map(func, rebatch_by_text_size(record_batches, batch_bytes))

    configure_small_batches(docs.sparkSession)
    return arrow_udf(apply, return_type)(
        F.struct(utf8_bytes().alias("text"), *extra_cols)
    )


def with_struct_fields(df: DataFrame, struct: Column, schema: str) -> DataFrame:
    """Add each field of a struct as a column."""
    return df.withColumns(
        {name: struct[name] for name in StructType.fromDDL(schema).names}
    )


def find_exact_duplicates(texts: DataFrame, rank: Column) -> DataFrame:
    """Return rows with duplicated text, adding the minimum ``rank`` for that text as ``first``.

    Only digests are shuffled, and the result omits the ``text`` column.
    """
    hashed = texts.withColumn("digest", unhex(sha2("text", 256))).drop("text")
    digests = materialize(hashed, "digests")
    groups = digests.groupBy("digest").agg(
        count("*").alias("rows"), F.min(rank).alias("first")
    )
    duplicates = materialize_lookup_table(
        groups.filter(col("rows") > 1).drop("rows"), "repeated-texts"
    )
    return digests.join(duplicates, "digest").drop("digest")


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent [``start``, ``stop``) spans for each key."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_stop)
        .withColumn("island", count_if("opens").over(window_spec))
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("island")
    )


def _estimate_memory_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        data_bytes = sum(
            _estimate_memory_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        data_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_memory_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        data_bytes = _estimate_memory_bytes(map_entries(value), ArrayType(entry_type))
    elif isinstance(data_type, StringType | BinaryType):
        data_bytes = octet_length(value)
    else:
        return lit(8)
    return coalesce(data_bytes, lit(0)) + 16
