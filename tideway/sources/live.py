"""Live streaming sources, each with the same columns as the corresponding recorded table."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from tideway.session import get_conf_with_prefix, get_shuffle_partitions

TOPIC_CONF_PREFIX = "spark.tideway.topic."

_TICKS_PER_SECOND_PER_TASK = 10_000


@dataclass(frozen=True)
class Topic:
    """Connection settings for a Kafka topic. Reading requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector, e.g. ``maxOffsetsPerTrigger`` to limit batch
    size or ``startingOffsets`` for the first run. Later runs resume from the checkpoint.
    ``connector`` may name another source format with the same options and columns as Kafka.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    @classmethod
    def from_settings(
        cls, spark: SparkSession, prefix: str = TOPIC_CONF_PREFIX
    ) -> "Topic | None":
        """Build a topic from the settings under ``prefix``, or return None if there are none.

        ``servers`` and ``name`` are required. Other settings with that prefix, except
        ``connector``, become connector options.
        """
        settings = get_conf_with_prefix(spark, prefix)
        if not settings:
            return None
        if not {"servers", "name"} <= settings.keys():
            raise ValueError(f"set both {prefix}servers and {prefix}name")
        connector = settings.pop("connector", cls.connector)
        return cls(settings.pop("servers"), settings.pop("name"), settings, connector)


def topic_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """Stream messages from a topic.

    The broker does not report arrival time, so ``arrived_at`` is set to the processing time.
    """
    options = {
        "startingOffsets": "earliest",
        # Allow the offset range of a hot topic partition to be split across tasks.
        "minPartitions": str(get_shuffle_partitions(spark)),
        **topic.options,
        "kafka.bootstrap.servers": topic.servers,
        "subscribe": topic.name,
    }
    records = spark.readStream.format(topic.connector).options(**options).load()
    return records.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("timestampType").alias("time_type"),
        current_timestamp().alias("arrived_at"),
    )


def counter_ticks(spark: SparkSession, rows_per_second: int = 5) -> DataFrame:
    """Stream a counter that increments from 0 at a fixed rate, for load tests and demos."""
    tasks = math.ceil(rows_per_second / _TICKS_PER_SECOND_PER_TASK)
    ticks = spark.readStream.format("rate").load(
        rowsPerSecond=rows_per_second, numPartitions=tasks
    )
    return ticks.select(
        col("value").alias("tick_value"), col("timestamp").alias("tick_time")
    )


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. Sockets are not replayable, so a restart loses lines."""
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True
    )
    return reader.load().toDF("line_text", "line_time")


def stream_text_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from UTF-8 text files added to a folder, timestamped with processing time."""
    return spark.readStream.text(folder).select(
        col("value").alias("line_text"), current_timestamp().alias("line_time")
    )
