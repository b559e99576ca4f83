import shutil
from functools import partial
from pathlib import Path

import pytest

from tests.support import delete_last_commit, collect_sorted_rows
from tideway.streaming import sinks
from tideway.streaming.job import ZERO_INTERVAL, AVAILABLE_NOW

APPENDING_SINKS = {
    "parquet": sinks.to_parquet,
    "console": sinks.to_console,
    "table": partial(sinks.to_named_table, name="appended"),
}


@pytest.mark.parametrize("sink", APPENDING_SINKS)
def test_replayed_batch_is_written_exactly_once(new_feed, folder, sink):
    source = new_feed("n int")
    start_job = partial(APPENDING_SINKS[sink], source.stream, folder, AVAILABLE_NOW)
    assert collect_sorted_rows(start_job().wait()) == []

    source.add([(1,), (1,), (None,)])
    start_job().wait()
    delete_last_commit(folder)
    source.add([(2,)])
    assert collect_sorted_rows(start_job().wait()) == [(None,), (1,), (1,), (2,)]


def test_read_ignores_uncommitted_files(new_feed, folder):
    source = new_feed("n int")
    source.add([(1,)])
    job = sinks.to_parquet(source.stream, folder, AVAILABLE_NOW)
    job.wait()
    (committed_file,) = Path(folder, "data").glob("*.parquet")
    shutil.copy(committed_file, committed_file.with_name("part-unfinished.parquet"))
    assert collect_sorted_rows(job.read()) == [(1,)]


def test_console_sink_prints_first_rows_without_truncation(new_feed, folder, capsys):
    source = new_feed("text string")
    long_text = "tide" * 20
    source.add([(long_text,)] * 60)
    assert sinks.to_console(source.stream, folder, AVAILABLE_NOW).wait().count() == 60
    output = capsys.readouterr().out
    assert output.startswith("Batch: 0")
    assert output.count(long_text) == 50


def test_named_table_exposes_new_rows_to_sql_while_job_runs(spark, new_feed, folder):
    source = new_feed("n int")
    with sinks.to_named_table(
        source.stream, folder, ZERO_INTERVAL, name="growing"
    ) as job:
        snapshots = [collect_sorted_rows(spark.sql("SELECT * FROM growing"))]
        for _ in source.deliver([(1,)], [(2,)]):
            job.catch_up()
            snapshots.append(collect_sorted_rows(spark.sql("SELECT * FROM growing")))
    assert snapshots == [[], [(1,)], [(1,), (2,)]]
