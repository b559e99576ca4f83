from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    at,
    delete_last_commit,
    create_df,
    in_order,
    collect_sorted_rows,
    create_session_with_conf,
)
from tideway.streaming import database as database_module
from tideway.streaming.database import Database, DatabaseTable, to_database
from tideway.streaming.job import AVAILABLE_NOW

SCHEMA = "id bigint, seen timestamp, note string"
# Dummy SQL injection payload: it must be stored as data, never executed.
INJECTION = "'); DROP TABLE notes; --"
ROWS = [(2**62, at(0.123456), ""), (None, None, None), *[(1, at(9), INJECTION)] * 2]


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def table(spark, database):
    return DatabaseTable(spark, database, "notes", StructType.fromDDL(SCHEMA))


def test_append_round_trips_values_and_is_idempotent(spark, table):
    assert collect_sorted_rows(table.read("seen")) == []
    for _ in range(2):
        table.append(create_df(spark, ROWS, SCHEMA), 0, "stream")
    assert collect_sorted_rows(table.read("seen")) == in_order(ROWS)


def test_task_retry_does_not_publish_duplicates(spark, table, monkeypatch):
    original_load = table._load
    load_counts = iter([2, 1])

    def load_with_duplicates(df, staging):
        for _ in range(next(load_counts)):
            original_load(df, staging)

    monkeypatch.setattr(table, "_load", load_with_duplicates)
    table.append(create_df(spark, ROWS, SCHEMA), 0, "stream")
    assert collect_sorted_rows(table.read()) == in_order(ROWS)


def test_partially_published_batch_resumes_with_fewer_connections(
    spark, database, table, monkeypatch
):
    rows = [(i, at(i), "") for i in range(100)]
    original_publish = table._publish

    def flaky_publish(staging, batch_slice, expected):
        if batch_slice.slice_no % 2:
            raise ConnectionError
        return original_publish(staging, batch_slice, expected)

    monkeypatch.setattr(table, "_publish", flaky_publish)
    batch_df = create_df(spark, rows, SCHEMA)
    with pytest.raises(ConnectionError):
        table.append(batch_df, 0, "stream")
    assert 0 < table.read().count() < len(rows)

    resumed_table = DatabaseTable(
        spark, replace(database, connections=3), "notes", batch_df.schema
    )
    resumed_table.append(batch_df, 0, "stream")
    assert collect_sorted_rows(resumed_table.read()) == rows


def test_distinguishes_restart_from_new_stream(new_feed, folder, database):
    source = new_feed(SCHEMA)
    source.add(ROWS)
    start_job = partial(to_database, source.stream, database=database, name="notes")
    start_job(f"{folder}/first", AVAILABLE_NOW).wait()
    delete_last_commit(f"{folder}/first")
    assert collect_sorted_rows(
        start_job(f"{folder}/first", AVAILABLE_NOW).wait()
    ) == in_order(ROWS)
    assert collect_sorted_rows(
        start_job(f"{folder}/second", AVAILABLE_NOW).wait()
    ) == in_order(ROWS * 2)


def test_from_settings_reads_conf_and_hides_credentials_in_repr(spark):
    # The URL and password are dummy test values.
    url = "jdbc:mysql://db.example/ads"
    password = "made-up"
    conf = {
        "spark.tideway.database.url": url,
        "spark.tideway.database.password": password,
    }
    database = Database.from_settings(create_session_with_conf(spark, conf))
    assert database.spark_options == {"url": url, "password": password}
    assert password not in repr(database) and url not in repr(database)
    assert "seen DATETIME(6)" in database.column_definitions(StructType.fromDDL(SCHEMA))
    assert Database.from_settings(spark) is None


def test_rejects_invalid_configuration(spark, database, monkeypatch):
    with pytest.raises(ValueError, match="plain SQL name"):
        DatabaseTable(spark, database, "two words", StructType.fromDDL(SCHEMA))
    with pytest.raises(ValueError, match="no database type"):
        DatabaseTable(spark, database, "notes", StructType.fromDDL("ids array<int>"))
    monkeypatch.setattr(database_module, "is_local", lambda spark: False)
    with pytest.raises(ValueError, match="all executors reach"):
        Database.embedded(spark)
