from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests.support import create_df, collect_sorted_rows
from tideway.streaming.tables import (
    PartitionedTable,
    find_superseded_partition_dirs,
    upsert,
)

SCHEMA = "key int, value string"
UPSERT_BY_KEY = upsert(["key"])


@pytest.fixture
def open_table(spark, folder):
    return lambda **options: PartitionedTable(
        spark, folder, SCHEMA, expr("key DIV 10"), **options
    )


def list_partition_versions(folder):
    return sorted(
        str(path.relative_to(folder)) for path in Path(folder).glob("batch*/section*")
    )


def test_merge_rewrites_only_affected_partitions(spark, folder, open_table):
    table = open_table()
    table.merge(
        create_df(spark, [(1, "a"), (2, "b"), (11, "c")], SCHEMA), 0, UPSERT_BY_KEY
    )
    snapshot_df = table.read()
    table.merge(create_df(spark, [(2, "new")], SCHEMA), 1, UPSERT_BY_KEY)

    assert collect_sorted_rows(open_table().read()) == [(1, "a"), (2, "new"), (11, "c")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b"), (11, "c")]
    assert list_partition_versions(folder)[2:] == ["batch_id=1/section=0"]


def test_merge_is_idempotent_for_replayed_batch(spark, open_table):
    for _ in range(2):
        open_table().merge(
            create_df(spark, [(1, "a")], SCHEMA), 0, lambda old, new: old.union(new)
        )
    assert collect_sorted_rows(open_table().read()) == [(1, "a")]


def test_merge_can_delete_all_rows_in_partition(spark, open_table):
    table = open_table()
    table.replace(create_df(spark, [(1, "a"), (11, "c")], SCHEMA), 0)
    table.merge(
        create_df(spark, [(1, "a")], SCHEMA), 1, lambda old, new: old.subtract(new)
    )
    assert collect_sorted_rows(open_table().read()) == [(11, "c")]


def test_cleanup_deletes_only_superseded_versions_from_current_run(
    spark, folder, open_table
):
    open_table().replace(create_df(spark, [(1, "inherited")], SCHEMA), 0)
    table = open_table(grace=timedelta(0))
    for batch_id in (1, 2):
        table.replace(create_df(spark, [(1, f"batch {batch_id}")], SCHEMA), batch_id)
    assert list_partition_versions(folder) == [
        "batch_id=0/section=0",
        "batch_id=2/section=0",
    ]
    assert collect_sorted_rows(open_table().read()) == [(1, "batch 2")]


def test_lists_only_partitions_with_newer_version_as_superseded(
    spark, folder, open_table
):
    open_table().replace(create_df(spark, [(1, "a"), (11, "b")], SCHEMA), 0)
    open_table().replace(create_df(spark, [(11, "c")], SCHEMA), 1)
    assert list(find_superseded_partition_dirs(spark, folder)) == [
        f"{folder}/batch_id=0/section=1"
    ]
