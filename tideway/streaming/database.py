"""Exactly-once streaming appends to a SQL database over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from tideway.session import is_local, get_conf_with_prefix
from tideway.streaming.job import EVERY_25_SECONDS, Job, Trigger
from tideway.streaming.sinks import start_foreach_batch
from tideway.streaming.tables import cached

DATABASE_CONF_PREFIX = "spark.tideway.database."

# Default Spark-to-SQL type mapping, followed by per-database overrides.
_SQL_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "double": "DOUBLE PRECISION",
    "int": "INTEGER",
    "string": "TEXT",
    "timestamp": "TIMESTAMP",
}
_SQL_TYPES_BY_DATABASE = {
    "derby": {"string": "CLOB"},
    "mariadb": {"timestamp": "DATETIME(6)"},
    "mysql": {"timestamp": "DATETIME(6)"},
}

_COMMIT_LOG_COLUMNS = """
    stream_id VARCHAR(64) NOT NULL, batch_id BIGINT NOT NULL,
    slice_no INTEGER NOT NULL, slices INTEGER NOT NULL, PRIMARY KEY (stream_id, batch_id, slice_no)
"""
_SLICE_COLUMN = "tideway_slice"
_MAX_LOAD_ATTEMPTS = 3
_JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``properties`` (e.g. credentials) are never printed or stored."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database at ``spark.tideway.database.url``, if that is set.

        ``.connections`` bounds the tasks that load or read at once. Other settings with that
        prefix become connection properties.
        """
        conf = get_conf_with_prefix(spark, DATABASE_CONF_PREFIX)
        connections = int(conf.pop("connections", cls.connections))
        return cls(conf.pop("url"), conf, connections) if "url" in conf else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new in-memory Derby database for trying out a job in local mode."""
        if not is_local(spark):
            raise ValueError(
                f"set {DATABASE_CONF_PREFIX}url to a database that all executors reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.java.lang.System.getProperties().putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    @property
    def spark_options(self) -> dict[str, str]:
        return {"url": self.url, **self.properties}

    def column_definitions(self, schema: StructType) -> str:
        sql_types = _SQL_TYPES | _SQL_TYPES_BY_DATABASE.get(self.url.split(":")[1], {})
        if (
            unsupported := {column.dataType.simpleString() for column in schema}
            - sql_types.keys()
        ):
            raise ValueError(f"no database type for {sorted(unsupported)}")
        return ", ".join(
            f"{c.name} {sql_types[c.dataType.simpleString()]}" for c in schema
        )


class _BatchSlice(NamedTuple):
    """Identifies one hash bucket of a micro-batch, out of ``slices`` buckets in total."""

    stream_id: str
    batch_id: int
    slice_no: int
    slices: int


class DatabaseTable:
    """A database table with exactly-once streaming appends, created if it does not exist.

    Spark's JDBC writer commits per task, so a retried task inserts duplicates. Tasks therefore
    write to a new staging table, which the database copies to the target in parallel slices. Each
    slice's transaction validates its row count and records it in the ``<name>_slices`` commit log,
    so a replayed batch only inserts uncommitted slices. Columns are matched by position.
    """

    def __init__(
        self, spark: SparkSession, database: Database, name: str, schema: StructType
    ):
        for identifier in (name, *schema.names):
            if not (identifier.isascii() and identifier.isidentifier()):
                raise ValueError(f"{identifier!r} is not a plain SQL name")
        self._spark = spark
        self._database = database
        self._schema = schema
        self._name, self._ledger = name, f"{name}_slices"
        self._columns = database.column_definitions(schema)
        with self._connection() as connection:
            for table, columns in (self._name, self._columns), (
                self._ledger,
                _COMMIT_LOG_COLUMNS,
            ):
                if not _table_exists(connection, table):
                    _execute_update(connection, f"CREATE TABLE {table} ({columns})")
            connection.commit()

    def append(self, rows: DataFrame, batch_id: int, stream_id: str) -> None:
        committed = self._noted_slices(stream_id, batch_id)
        num_slices = committed[0].slices if committed else self._database.connections
        with cached(
            rows.withColumn(_SLICE_COLUMN, pmod(F.hash("*"), lit(num_slices)))
        ) as sliced_df:
            row_counts = {
                _BatchSlice(stream_id, batch_id, slice_no, num_slices): count
                for slice_no, count in sliced_df.groupBy(_SLICE_COLUMN)
                .count()
                .collect()
            }
            pending = {
                s: count for s, count in row_counts.items() if s not in committed
            }
            for _ in range(_MAX_LOAD_ATTEMPTS):
                pending = pending and self._deliver(sliced_df, pending)
        if pending:
            raise RuntimeError(
                f"batch {batch_id} of {self._name} was never staged exactly once"
            )

    def read(self, split_by: str | None = None) -> DataFrame:
        """Read the table, optionally range-partitioned on a numeric or timestamp column."""
        reader = self._spark.read.format("jdbc").options(**self._database.spark_options)
        if split_by is not None:
            bounds_query = f"SELECT MIN({split_by}), MAX({split_by}) FROM {self._name}"
            with self._connection() as connection:
                lower, upper = _execute_query(connection, bounds_query)[0]
            if lower is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower,
                    upperBound=upper,
                    numPartitions=self._database.connections,
                )
        df = reader.options(dbtable=self._name, fetchsize=_JDBC_BATCH_SIZE).load()
        return df.toDF(*self._schema.names)

    def _noted_slices(self, stream_id: str, batch_id: int) -> list[_BatchSlice]:
        query = f"SELECT slice_no, slices FROM {self._ledger} WHERE stream_id = ? AND batch_id = ?"
        with self._connection() as connection:
            entries = _execute_query(connection, query, stream_id, batch_id)
        return [_BatchSlice(stream_id, batch_id, *map(int, entry)) for entry in entries]

    def _deliver(
        self, rows: DataFrame, row_counts: dict[_BatchSlice, int]
    ) -> dict[_BatchSlice, int]:
        """Stage and commit the given slices, returning those that need to be retried."""
        with self._staging_table() as staging_table, ThreadPoolExecutor(
            len(row_counts)
        ) as pool:
            self._load(
                rows.filter(col(_SLICE_COLUMN).isin([s.slice_no for s in row_counts])),
                staging_table,
            )
            futures = {
                s: pool.submit(self._publish, staging_table, s, row_counts[s])
                for s in row_counts
            }
        return {
            s: row_counts[s] for s, future in futures.items() if not future.result()
        }

    @contextmanager
    def _staging_table(self) -> Iterator[str]:
        staging_table = f"{self._name}_{uuid.uuid4().hex[:12]}"
        self._execute(
            f"CREATE TABLE {staging_table} ({self._columns}, {_SLICE_COLUMN} INTEGER)"
        )
        try:
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _load(self, rows: DataFrame, staging_table: str) -> None:
        writer = rows.write.format("jdbc").options(**self._database.spark_options)
        writer.options(
            dbtable=staging_table,
            numPartitions=self._database.connections,
            batchsize=_JDBC_BATCH_SIZE,
        ).save(mode="append")

    def _publish(
        self, staging_table: str, batch_slice: _BatchSlice, expected_count: int
    ) -> bool:
        """Copy a staged slice and log the commit, or roll back if a task retry added duplicates."""
        query = f"SELECT {', '.join(self._schema.names)} FROM {staging_table} WHERE {_SLICE_COLUMN} = ?"
        with self._connection() as connection:
            if (
                _execute_update(
                    connection,
                    f"INSERT INTO {self._name} {query}",
                    batch_slice.slice_no,
                )
                != expected_count
            ):
                return False
            _execute_update(
                connection,
                f"INSERT INTO {self._ledger} VALUES (?, ?, ?, ?)",
                *batch_slice,
            )
            connection.commit()
            return True

    def _execute(self, sql: str) -> None:
        with self._connection() as connection:
            _execute_update(connection, sql)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a connection via Spark's JDBC dialect; uncommitted work is rolled back on exit."""
        jvm = self._spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self._database.url,
            self._name,
            jvm.PythonUtils.toScalaMap(dict(self._database.properties)),
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._database.url)
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()


def to_database(
    rows: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    *,
    database: Database,
    name: str,
    split_by: str | None = None,
) -> Job:
    """Append a stream to the table ``name``. ``split_by`` is the partition column for reads."""
    spark = rows.sparkSession
    table = DatabaseTable(spark, database, name, rows.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batches from a new checkpoint, whose IDs
        # restart at 0, aren't mistaken for replays.
        table.append(
            batch_df,
            batch_id,
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
        )

    return Job(
        [start_foreach_batch(rows, append_batch, folder, trigger)],
        lambda: table.read(split_by),
    )


def _prepare_statement(connection: JavaObject, sql: str, parameters: tuple) -> closing:
    statement = connection.prepareStatement(sql)
    for position, parameter in enumerate(parameters, start=1):
        statement.setObject(position, parameter)
    return closing(statement)


def _execute_update(connection: JavaObject, sql: str, *parameters: object) -> int:
    with _prepare_statement(connection, sql, parameters) as statement:
        return statement.executeLargeUpdate()


def _execute_query(
    connection: JavaObject, sql: str, *parameters: object
) -> list[list[str | None]]:
    with _prepare_statement(connection, sql, parameters) as statement:
        result_set = statement.executeQuery()
        column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
        return [
            list(map(result_set.getString, column_indexes))
            for _ in iter(result_set.next, False)
        ]


def _table_exists(connection: JavaObject, name: str) -> bool:
    catalog = connection.getCatalog()
    schema = connection.getSchema()
    for candidate in {name, name.lower(), name.upper()}:
        with closing(
            connection.getMetaData().getTables(catalog, schema, candidate, None)
        ) as tables:
            if tables.next():
                return True
    return False
