"""Tests for the ad join with the state store configuration used on a cluster."""

from pathlib import Path

import pytest

from tests.support import make_ad_rows, at, delete_last_commit, collect_sorted_rows
from tideway.jobs.ads.join import start_ad_join, get_pending_impressions
from tideway.operators.interval_join import SaltConfig
from tideway.session import temporary_settings
from tideway.streaming import job as job_module
from tideway.streaming.job import ZERO_INTERVAL, AVAILABLE_NOW
from tideway.streaming.progress import ProgressRecorder

STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
JOIN_STATE_V2_CHANGELOG_CONF = {
    "spark.sql.streaming.join.stateFormatVersion": "2",
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "true",
}


@pytest.fixture
def run(impressions, clicks, folder, monkeypatch):
    monkeypatch.setattr(job_module, "is_local", lambda spark: False)

    def add_events_and_run(shown, clicked, trigger=AVAILABLE_NOW):
        impressions.add(make_ad_rows(*shown))
        clicks.add(make_ad_rows(*clicked))
        streams = impressions.stream, clicks.stream
        job = start_ad_join(
            *streams, folder, "parquet", "outer", trigger=trigger, salts=SaltConfig(1)
        )
        if trigger.every is None:
            job.wait()
        else:
            job.follow([None])
        return job

    return add_events_and_run


def test_available_now_run_leaves_no_changelog_to_replay_on_restart(spark, run, folder):
    run([(1, 0), (2, 99), (3, 100)], [(2, 100)])
    state_dir = Path(folder, "outer-parquet", "checkpoint", "state")
    assert not list(state_dir.rglob("*.changelog"))
    store_dirs = {snapshot.parent for snapshot in state_dir.rglob("*.zip")}
    assert len(store_dirs) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert collect_sorted_rows(get_pending_impressions(spark, folder, "parquet")) == [
        (3, at(100))
    ]

    delete_last_commit(f"{folder}/outer-parquet")
    assert collect_sorted_rows(run([(4, 200)], [(3, 105), (5, 200)]).read()) == [
        (1, at(0), None, None),
        (2, at(99), 2, at(100)),
        (3, at(100), 3, at(105)),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        JOIN_STATE_V2_CHANGELOG_CONF,
        {f"{STATE_STORE_PREFIX}.providerClass": HDFS_STATE_STORE_PROVIDER},
    ],
    ids=["logged", "heap"],
)
def test_resumes_checkpoint_with_different_state_store_config(
    spark, run, folder, settings
):
    with temporary_settings(spark, settings):
        run([(1, 0), (2, 0)], [])
    assert collect_sorted_rows(run([], [(1, 5)]).read()) == [(1, at(0), 1, at(5))]
    assert collect_sorted_rows(get_pending_impressions(spark, folder, "parquet")) == [
        (2, at(0))
    ]


def test_run_with_progress_recorder_reports_state_row_count(spark, run, folder):
    with ProgressRecorder(spark, f"{folder}/progress") as recorder:
        run([(1, 0), (2, 0), (3, 0)], [])
    assert collect_sorted_rows(
        recorder.read().selectExpr("max(state_operators[0].num_rows_total)")
    ) == [(3,)]
    assert all(
        spark.conf.get(key, None) is None for key in JOIN_STATE_V2_CHANGELOG_CONF
    )


def test_processing_time_run_reports_state_row_count(run):
    (query,) = run([(1, 0), (2, 0), (3, 0)], [], ZERO_INTERVAL).queries
    assert query.recentProgress[0].stateOperators[0].numRowsTotal == 3
