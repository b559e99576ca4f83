import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tests.support import START, collect_sorted_rows, create_session_with_conf
from tideway.plans.zip_traffic import from_live_topic
from tideway.session import temporary_settings
from tideway.sources import live, schemas
from tideway.streaming.job import AVAILABLE_NOW
from tideway.streaming.sinks import to_parquet


def file_broker():
    """Return a fake Kafka source that uses a directory as the server and a text file as the topic.

    The classes are defined locally so that workers don't need to import them.
    """

    class Reader(DataSourceStreamReader):
        def __init__(self, options):
            self.topic = Path(options["kafka.bootstrap.servers"], options["subscribe"])

        def initialOffset(self):
            return {"offset": 0}

        def latestOffset(self):
            return {"offset": len(self.topic.read_bytes().splitlines())}

        def partitions(self, start, end):
            return [InputPartition(range(start["offset"], end["offset"]))]

        def read(self, partition):
            values = self.topic.read_bytes().splitlines()
            for offset in partition.value:
                yield None, values[offset], self.topic.name, 0, offset, START, 0

    class FileBroker(DataSource):
        def schema(self):
            return """key binary, value binary, topic string, partition int, offset bigint,
                      timestamp timestamp, timestampType int"""

        def streamReader(self, schema):
            return Reader(self.options)

    return FileBroker


def has_schema(stream, schema):
    return stream.schema.simpleString() == StructType.fromDDL(schema).simpleString()


def test_live_topic_resumes_from_checkpointed_offsets(spark, tmp_path):
    spark.dataSource.register(file_broker())
    topic_conf = {
        "servers": str(tmp_path),
        "name": uuid.uuid4().hex,
        "connector": "FileBroker",
    }
    with temporary_settings(
        spark, {live.TOPIC_CONF_PREFIX + key: topic_conf[key] for key in topic_conf}
    ):
        messages = live.topic_messages(spark, live.Topic.from_settings(spark))
        assert has_schema(messages, schemas.TOPIC_MESSAGES)
        for zip_code in ("02139", "10001"):
            with (tmp_path / topic_conf["name"]).open("a") as topic_file:
                print(f'{{"zip": "{zip_code}"}}', file=topic_file)
            archive = from_live_topic(spark, str(tmp_path), "archive")
    assert collect_sorted_rows(archive.select("zip")) == [("02139",), ("10001",)]


def test_topic_requires_servers_and_name(spark):
    assert live.Topic.from_settings(spark) is None
    with pytest.raises(ValueError, match="servers"):
        live.Topic.from_settings(
            create_session_with_conf(spark, {f"{live.TOPIC_CONF_PREFIX}name": "hits"})
        )


def test_text_lines_are_stamped_with_processing_time(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "lines.txt").write_bytes("high\r\ntide\ré\n".encode())
    start_time = datetime.now(UTC)
    lines = to_parquet(
        live.stream_text_file_lines(spark, str(input_dir)), folder, AVAILABLE_NOW
    ).wait()
    texts, times = zip(*collect_sorted_rows(lines), strict=True)
    assert texts == ("high", "tide", "é")
    assert all(start_time <= time <= datetime.now(UTC) for time in times)


def test_live_sources_match_recorded_schemas(spark):
    assert has_schema(live.counter_ticks(spark), schemas.COUNTER_TICKS)
    assert has_schema(
        live.stream_socket_lines(spark, "lines.example", 9999), schemas.TEXT_LINES
    )
