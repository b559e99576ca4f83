"""Helpers for building small test datasets and comparing results."""

import io
import json
import math
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideway.session import build_session
from tideway.sources import schemas

START = datetime(2025, 3, 31, 18, tzinfo=UTC)

# Tests run many tiny queries, which don't benefit from the optimizing JIT or heap resizing.
_TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    " -XX:+UseParallelGC -Xms2g -Xmn512m"
)


def start_test_session(warehouse_dir: Path) -> SparkSession:
    """Start a small local SparkSession that retries a failed task once.

    The session time zone is deliberately far from UTC to expose time zone dependencies.
    """
    spark = build_session(
        "tideway-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _TEST_JVM_OPTIONS,
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(warehouse_dir),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START``."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_ad_rows(*events: tuple) -> list[tuple]:
    """Build ad event rows from ``(ad_id, event_seconds[, arrival_seconds])`` tuples."""
    return [
        (ad_id, at(time), at(arrival[0] if arrival else time or 0))
        for ad_id, time, *arrival in events
    ]


def make_message(
    offset: int,
    seconds: float,
    payload: dict | bytes | None,
    arrival: float | None = None,
    partition: int = 0,
    key: bytes | None = None,
) -> tuple:
    """Build a Kafka message row for the ``site_hits`` topic."""
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    arrived_at = at(seconds if arrival is None else arrival)
    return (key, value, "site_hits", partition, offset, at(seconds), 0, arrived_at)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


class FileStreamSource:
    """A Parquet streaming source that tests can append rows to between runs."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        self._folder = folder / f"feed-{uuid.uuid4().hex}"
        self._schema = schema
        self._folder.mkdir()
        self.stream = spark.readStream.schema(schema).parquet(str(self._folder))

    @property
    def table(self) -> DataFrame:
        """A batch DataFrame of all rows added so far."""
        return self.stream.sparkSession.read.schema(self._schema).parquet(
            str(self._folder)
        )

    def deliver(self, *batches: Iterable[Sequence]) -> Iterator[None]:
        """Return a lazy iterator that appends one batch per iteration."""
        return map(self.add, batches)

    def add(self, rows: Iterable[Sequence]) -> None:
        staging_path = self._folder / "_draft"
        pq.write_table(create_arrow_table(rows, self._schema), staging_path)
        staging_path.rename(self._folder / f"{uuid.uuid4().hex}.parquet")


def delete_last_commit(job_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the sink write."""
    commits_dir = Path(job_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (_cast_to_utc(column).to_pylist() for column in table.columns)
    return in_order(zip(*columns, strict=True))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def create_session_with_conf(
    spark: SparkSession, conf: dict[str, object]
) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.SCHEMAS_BY_TABLE:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    table = actual.toArrow()
    assert _get_column_types(table) == _get_column_types(expected)
    assert_same_rows(collect_sorted_rows(table), collect_sorted_rows(expected))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    for row, expected_row in zip(actual, expected, strict=False):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_ten_percent_sample(sample_count: int, total_count: int) -> None:
    """Assert that the sample is 10% of the total, within five standard deviations plus 3 rows."""
    assert sample_count <= total_count
    assert abs(sample_count - total_count / 10) <= 3 + 1.5 * math.sqrt(total_count)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(name, _cast_to_utc(table[name]).type) for name in table.column_names]
