from contextlib import contextmanager
from functools import partial

import pytest

from tests.support import at, delete_last_commit, collect_sorted_rows
from tideway.functions.clock import SECOND
from tideway.operators.windows import TimeWindows
from tideway.streaming import counts as counts_module
from tideway.streaming.counts import start_window_counts
from tideway.streaming.job import ZERO_INTERVAL, AVAILABLE_NOW
from tideway.streaming.lateness import LateRowLog
from tideway.streaming.tables import cached

WATERMARK = 10 * SECOND


@pytest.fixture
def feed(new_feed):
    return new_feed("key string, time timestamp")


@pytest.fixture
def start(feed, folder):
    return partial(
        start_window_counts,
        feed.stream,
        "time",
        "key",
        TimeWindows(10 * SECOND),
        folder,
    )


@pytest.mark.parametrize("mode", ["complete", "update", "upsert"])
def test_counts_recover_from_checkpoint_after_crash(feed, folder, start, mode):
    feed.add([("a", at(1)), (None, at(2)), ("b", at(7200))])
    start(AVAILABLE_NOW, mode=mode).wait()
    delete_last_commit(folder)
    feed.add([("a", at(3)), (None, at(4))])
    assert collect_sorted_rows(start(AVAILABLE_NOW, mode=mode).wait()) == [
        (at(0), at(10), None, 2),
        (at(0), at(10), "a", 2),
        (at(7200), at(7210), "b", 1),
    ]


def test_append_mode_emits_window_when_watermark_reaches_its_end(feed, start):
    with start(ZERO_INTERVAL, mode="append", watermark=WATERMARK) as job:
        snapshots = []
        for _ in feed.deliver(
            [("a", at(1)), ("a", at(19.999))], [("a", at(20))], [("a", at(2))]
        ):
            job.catch_up()
            snapshots.append(collect_sorted_rows(job.read()))
    assert snapshots == [[], [(at(0), at(10), "a", 1)], [(at(0), at(10), "a", 1)]]


def test_evicts_closed_windows_from_state_and_logs_late_rows(
    spark, feed, folder, start
):
    job = start(ZERO_INTERVAL, mode="update", watermark=WATERMARK)
    counts = job.follow(
        feed.deliver([("a", at(1)), ("a", at(100))], [("a", at(2))] * 3)
    )
    assert collect_sorted_rows(counts.select("window_start", "count")) == [
        (at(0), 1),
        (at(100), 1),
    ]
    assert job.watermark() == at(90)
    assert job.queries[0].lastProgress.stateOperators[0].numRowsTotal == 1
    late_stats = (
        LateRowLog(spark, folder).read().filter("late_rows > 0").drop("batch_id")
    )
    assert collect_sorted_rows(late_stats) == [(at(90), 3, 3, 3)]


def test_stored_and_lost_counts_reconcile_across_restarts(spark, feed, folder):
    sliding_windows = TimeWindows(10 * SECOND, 5 * SECOND)
    start = partial(
        start_window_counts, feed.stream, "time", "key", sliding_windows, folder
    )
    for seconds in [100], [84.999, 85, 89.999, 90, 120], [100, 105, 110]:
        feed.add([("a", at(second)) for second in seconds] * 2)
        counts = start(AVAILABLE_NOW, mode="update", watermark=WATERMARK).wait()
    late_stats = collect_sorted_rows(
        LateRowLog(spark, folder).read().select("batch_id", "late_rows", "lost_counts")
    )
    assert late_stats == [(0, 0, 0), (1, 6, 8), (2, 4, 6)]
    assert collect_sorted_rows(counts.groupBy().sum("count")) == [(2 * 18 - 14,)]


def test_late_row_logging_does_not_cache_full_batch(
    spark, feed, folder, start, monkeypatch
):
    cached_row_counts = []

    @contextmanager
    def cached_spy(df):
        with cached(df):
            cached_row_counts.append(df.count())
            yield df

    monkeypatch.setattr(counts_module, "cached", cached_spy)
    feed.add([("a", at(millis / 1000)) for millis in range(5000)])
    counts = start(AVAILABLE_NOW, mode="update", watermark=WATERMARK).wait()
    assert collect_sorted_rows(counts) == [(at(0), at(10), "a", 5000)]
    assert collect_sorted_rows(LateRowLog(spark, folder).read().select("rows")) == [
        (5000,)
    ]
    assert cached_row_counts == [2]


def test_detects_late_rows_when_window_ends_between_slides(spark, feed, folder):
    unaligned_windows = TimeWindows(10 * SECOND, 4 * SECOND)
    start = partial(
        start_window_counts, feed.stream, "time", "key", unaligned_windows, folder
    )
    for seconds in [100, 101], [88, 89.999, 90, 91, None]:
        feed.add([("a", at(second)) for second in seconds] * 2)
        start(AVAILABLE_NOW, mode="update", watermark=WATERMARK).wait()
    second_batch = LateRowLog(spark, folder).read().filter("batch_id = 1")
    assert collect_sorted_rows(second_batch) == [(1, at(91), 8, 4, 4)]


def test_late_row_log_retains_every_batch(spark, folder):
    log = LateRowLog(spark, folder)
    times = spark.range(0, 101, 100, 1).selectExpr("timestamp_seconds(id)")
    for batch_id in [*range(102), 101]:
        log.record(times, batch_id, TimeWindows(10 * SECOND), WATERMARK)
    assert collect_sorted_rows(
        log.read().selectExpr("count(*)", "sum(lost_counts)")
    ) == [(102, 101)]


def test_rejects_invalid_output_modes(start):
    with pytest.raises(ValueError, match="needs a watermark"):
        start(AVAILABLE_NOW, mode="append")
    with pytest.raises(ValueError, match="unknown output mode"):
        start(AVAILABLE_NOW, mode="overwrite")
