from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    delete_last_commit,
    create_df,
    make_message,
    query,
    collect_sorted_rows,
)
from tideway.jobs.hits import archive as archive_module
from tideway.jobs.hits.archive import ArchiveSnapshot, read_archive, start_archive
from tideway.jobs.hits.archive_reports import count_hits_per_partition, hourly_hits
from tideway.jobs.hits.archive_upkeep import compact, reload_day
from tideway.plans import hit_archive
from tideway.session import temporary_settings
from tideway.sources import schemas
from tideway.streaming.job import ZERO_INTERVAL, AVAILABLE_NOW

MONDAY, TUESDAY = "2025-03-31", "2025-04-01"


def hits(*days, zip_code="02139"):
    return [
        make_message(n, n, {"zip": zip_code, "hittime": day})
        for n, day in enumerate(days)
    ]


@pytest.fixture
def append(topic, folder):
    def append_batches(*batches):
        start_archive(topic.stream, folder, ZERO_INTERVAL).follow(
            topic.deliver(*batches)
        )

    return append_batches


@pytest.fixture
def totals(spark, folder):
    return lambda: collect_sorted_rows(
        count_hits_per_partition(read_archive(spark, folder))
    )


def test_partitions_by_zip_then_day_and_reads_values_as_strings(append, totals, folder):
    append(hits(MONDAY) + hits("never", zip_code=""))
    assert Path(folder, "data", "batch_id=0", "zip=02139", f"day={MONDAY}").is_dir()
    assert totals() == [(None, None, 1), ("02139", MONDAY, 1)]


def test_batch_retry_is_idempotent(topic, totals, folder):
    topic.add(hits(MONDAY))
    for _ in range(2):
        start_archive(topic.stream, folder, AVAILABLE_NOW).wait()
        delete_last_commit(folder)
    assert totals() == [("02139", MONDAY, 1)]


def test_skewed_partition_is_written_by_multiple_tasks(spark, topic, folder):
    for producer_id in range(4):
        timestamps = (f"{MONDAY} 10:00:00.{producer_id}{i:05}" for i in range(3000))
        topic.add(hits(*timestamps) + hits(MONDAY, zip_code="10001"))
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    ):
        start_archive(topic.stream, folder, AVAILABLE_NOW).wait()
    assert len(list(Path(folder).glob("data/*/zip=02139/*/*.parquet"))) > 1


def test_single_day_report_prunes_other_day_partitions(spark, append, folder):
    append(hits(MONDAY, TUESDAY))
    (other_day_file,) = Path(folder).glob(f"data/*/*/day={TUESDAY}/*.parquet")
    # Deliberately corrupt the file so that any attempt to read it fails.
    other_day_file.write_bytes(b"broken")
    assert collect_sorted_rows(
        hourly_hits(read_archive(spark, folder), MONDAY).select("hits")
    ) == [(1,)]


def test_each_zip_has_own_partition_and_zip_filter_prunes_others(spark, append, folder):
    zips = ["A_1", "A~5F1", "a b", "a+b", "../é", "__HIVE_DEFAULT_PARTITION__"]
    zips += ["9" * 400, "9" * 401]
    append([hit for zip_code in zips for hit in hits(MONDAY, zip_code=zip_code)])
    files = list(Path(folder).glob("data/*/zip=*/*/*.parquet"))
    assert len({file.parent for file in files}) == len(zips)
    for file in files:
        if pq.ParquetFile(file).read()["zip_text"][0].as_py() not in zips[::2]:
            # Deliberately corrupt the file so that any attempt to read it fails.
            file.write_bytes(b"broken")
    filtered_df = read_archive(spark, folder, zips=zips[::2]).select("zip")
    assert collect_sorted_rows(filtered_df) == [
        (zip_code,) for zip_code in sorted(zips[::2])
    ]


def test_compaction_skips_compact_partitions_and_reads_exclude_replaced_files(
    spark, append, folder
):
    def list_input_dirs(days=None):
        files = read_archive(spark, folder, days=days).inputFiles()
        return sorted(
            file.split(f"{folder}/")[1].rpartition("/day")[0] for file in files
        )

    append(hits(MONDAY) + hits(MONDAY, zip_code="10001"), hits(MONDAY), hits(TUESDAY))
    compact(spark, folder, [MONDAY])
    monday_dirs = ["data/batch_id=0/zip=10001", "rewrites/version=1/data/zip=02139"]
    assert list_input_dirs([MONDAY]) == monday_dirs
    for _ in range(2):
        compact(spark, folder)
        assert list_input_dirs() == sorted([*monday_dirs, "data/batch_id=2/zip=02139"])


def test_every_file_is_either_active_or_listed_as_replaced(spark, append, folder):
    append(hits(MONDAY) + hits(MONDAY, zip_code="10001"), hits(MONDAY))
    for _ in range(2):
        compact(spark, folder)
        append(hits(MONDAY))
    replaced_files = [
        file
        for (file,) in collect_sorted_rows(
            ArchiveSnapshot(spark, folder).replaced_files()
        )
    ]
    active_files = read_archive(spark, folder).inputFiles()
    stored_files = [file.name for file in Path(folder).glob("**/day=*/*.parquet")]
    assert len(replaced_files) == 4
    assert sorted(Path(file).name for file in replaced_files + active_files) == sorted(
        stored_files
    )


@pytest.mark.parametrize("zip_code", ["02139", " N/A+"])
def test_stream_can_append_between_compactions(spark, append, totals, folder, zip_code):
    append(hits(MONDAY, None, zip_code=zip_code), hits(MONDAY, zip_code=zip_code))
    pre_compaction_df = read_archive(spark, folder)
    assert collect_sorted_rows(compact(spark, folder).drop("zip")) == [
        (None, 1, 1, 1),
        (MONDAY, 2, 2, 1),
    ]
    assert pre_compaction_df.count() == 3

    append(hits(MONDAY, TUESDAY, zip_code=zip_code))
    expected = [(zip_code, None, 1), (zip_code, MONDAY, 3), (zip_code, TUESDAY, 1)]
    assert totals() == expected
    assert collect_sorted_rows(compact(spark, folder, [MONDAY]).drop("zip")) == [
        (MONDAY, 3, 2, 1)
    ]
    assert totals() == expected


def test_large_partition_is_compacted_into_multiple_files(spark, append, folder):
    append(*[hits(MONDAY, MONDAY)] * 4)
    assert collect_sorted_rows(compact(spark, folder, rows_per_file=4)) == [
        ("02139", MONDAY, 8, 4, 2)
    ]


def test_compaction_that_loses_rows_is_not_committed(
    spark, append, totals, folder, monkeypatch
):
    append(hits(MONDAY), hits(MONDAY))
    original_write = archive_module._write
    monkeypatch.setattr(
        archive_module, "_write", lambda df, *args: original_write(df.limit(1), *args)
    )
    with pytest.raises(RuntimeError, match="would change the archive"):
        compact(spark, folder)
    assert totals() == [("02139", MONDAY, 2)]


def test_reload_overwrites_one_day_and_is_idempotent(spark, append, totals, folder):
    append(hits(MONDAY, TUESDAY) + hits(MONDAY, zip_code="wrong"))
    history_df = create_df(
        spark, hits(MONDAY, MONDAY, TUESDAY, TUESDAY), schemas.TOPIC_MESSAGES
    )
    for _ in range(2):
        reload_day(history_df, folder, MONDAY)
        assert totals() == [("02139", MONDAY, 2), ("02139", TUESDAY, 1)]


def test_compacting_replayed_archive_preserves_all_hits(spark, data_dir):
    report = collect_sorted_rows(hit_archive.compacted_archive(spark, data_dir))
    assert [row[:3] for row in report] == collect_sorted_rows(
        query(data_dir, hit_archive.HITS_PER_FOLDER_SQL)
    )
    assert {files_after for *_, files_after in report} == {1}
    assert max(files_before for *_, files_before, _ in report) > 1
