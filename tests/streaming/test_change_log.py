from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support import create_df, collect_sorted_rows
from tideway.streaming.change_log import ChangeLog

SCHEMA = "key int, count int"
COMPACTED = [(None, 1, 0), (1, 2, 1)]


@pytest.fixture
def log(spark, folder):
    log = ChangeLog(spark, folder, StructType.fromDDL(SCHEMA), ["key"])
    log.append(create_df(spark, [(None, 1), (1, 1)], SCHEMA), 0)
    log.append(create_df(spark, [(1, 2)], SCHEMA), 1)
    return log


def test_compaction_deletes_current_run_entries_and_is_idempotent(spark, log, folder):
    for _ in range(2):
        assert log.compact() == []
        assert collect_sorted_rows(log.read()) == COMPACTED
    assert not list(Path(folder).glob("batch_id=*"))

    for batch_id in (1, 2):
        log.append(create_df(spark, [(1, 3)], SCHEMA), batch_id)
    assert collect_sorted_rows(log.read()) == [*COMPACTED, (1, 3, 2)]
    assert collect_sorted_rows(log.read_latest()) == [(None, 1), (1, 3)]


def test_compaction_supersedes_and_reports_previous_run_entries_without_deleting(
    spark, log, folder
):
    superseded_paths = ChangeLog.open(spark, folder, ["key"]).compact()
    assert superseded_paths == [f"{folder}/batch_id=0", f"{folder}/batch_id=1"]
    assert all(Path(path).is_dir() for path in superseded_paths)
    assert collect_sorted_rows(log.read()) == COMPACTED
    assert (
        collect_sorted_rows(ChangeLog.open(spark, folder, ["key"]).read()) == COMPACTED
    )
