"""Tests for the streaming ad jobs, run one micro-batch at a time."""

from functools import partial

import pytest

from tests.support import (
    make_ad_rows,
    at,
    delete_last_commit,
    query,
    collect_sorted_rows,
)
from tideway.functions.clock import HOUR
from tideway.jobs.ads import feeds, live_rates
from tideway.jobs.ads.join import (
    SINKS,
    start_ad_join,
    start_deduplicated_join,
    get_pending_impressions,
)
from tideway.jobs.ads.late_merge import start_late_merge
from tideway.operators.interval_join import SaltConfig
from tideway.plans import ad_replays
from tideway.sources.recorded import read_table
from tideway.streaming.database import Database
from tideway.streaming.job import AVAILABLE_NOW
from tideway.streaming.sinks import read_parquet


@pytest.fixture
def run(impressions, clicks, folder):
    """Return a helper that adds ad events and runs a job from its checkpoint until caught up."""

    def add_events_and_run(start_job, shown=(), clicked=(), **options):
        impressions.add(make_ad_rows(*shown))
        clicks.add(make_ad_rows(*clicked))
        job = start_job(
            impressions.stream, clicks.stream, folder, trigger=AVAILABLE_NOW, **options
        )
        job.wait()
        return job

    return add_events_and_run


@pytest.fixture
def run_outer_join(run):
    return partial(run, start_ad_join, sink="parquet", how="outer")


def read_ad_ids(job):
    return collect_sorted_rows(job.read().select("impression_ad_id", "click_ad_id"))


@pytest.mark.parametrize("sink", [sink for sink in SINKS if sink != "writer"])
def test_inner_and_outer_joins_can_share_directory_and_sink(spark, run, sink):
    start_job = partial(start_ad_join, sink=sink, database=Database.embedded(spark))
    outer_job = run(
        start_job, [(1, 0), (2, 0), (3, 100)], [(1, 8), (4, 100)], how="outer"
    )
    inner_job = run(start_job)
    assert collect_sorted_rows(outer_job.read()) == [
        (1, at(0), 1, at(8)),
        (2, at(0), None, None),
    ]
    assert read_ad_ids(inner_job) == [(1, 1)]


def test_slower_stream_watermark_delays_unmatched_impressions(
    spark, run_outer_join, folder
):
    job = run_outer_join([(1, 0), (2, 500)], [(9, 20), (0, 900)])
    assert (job.watermark(), read_ad_ids(job)) == (at(10), [])
    assert collect_sorted_rows(get_pending_impressions(spark, folder, "parquet")) == [
        (1, at(0)),
        (2, at(500)),
    ]

    assert read_ad_ids(run_outer_join([(3, 501)], [(9, 20.001)])) == [(1, None)]
    assert collect_sorted_rows(get_pending_impressions(spark, folder, "parquet")) == [
        (2, at(500)),
        (3, at(501)),
    ]


def test_buffered_rows_match_after_restart_with_different_salt_config(run_outer_join):
    run_outer_join([(1, i / 10) for i in range(20)], salts=SaltConfig(1, {1: 8}))
    assert (
        read_ad_ids(run_outer_join(clicked=[(1, 5)], salts=SaltConfig(1)))
        == [(1, 1)] * 20
    )


def test_state_size_is_stable_under_steady_traffic(run_outer_join):
    state_row_counts = []
    for batch in range(4):
        ticks = range(125 * batch, 125 * (batch + 1))
        shown = [(tick, tick / 5) for tick in ticks]
        job = run_outer_join(shown, [(tick - 40, tick / 5) for tick in ticks[::25]])
        state_row_counts.append(
            job.queries[0].lastProgress.stateOperators[0].numRowsTotal
        )

    assert state_row_counts[1] == state_row_counts[2] == state_row_counts[3]
    clicked_ids = set(range(10, 436, 25))
    emitted_ids = set(range(375)) | clicked_ids
    assert read_ad_ids(job) == [
        (ad, ad if ad in clicked_ids else None) for ad in sorted(emitted_ids)
    ]


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"sink": "printer"}, "unknown sink"),
        ({"sink": "parquet", "how": "semi"}, "unknown join type"),
        ({"sink": "database"}, "connection settings"),
        ({"sink": "writer"}, "needs a row writer"),
    ],
)
def test_rejects_invalid_options(run, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        run(start_ad_join, **options)


def test_join_deduplicates_events_across_batches(run):
    run(start_deduplicated_join, [(1, 0), (1, 0)], [(1, 3)])
    job = run(start_deduplicated_join, [(1, 0, 30)], [(1, 3, 30), (1, 4)])
    assert collect_sorted_rows(job.read().select("click_time")) == [(at(3),), (at(4),)]


def test_later_click_updates_click_rate_for_impression_minute(run):
    start_job = live_rates.start_click_rate_by_minute
    assert collect_sorted_rows(run(start_job, [(1, 58), (2, 59)]).read()) == [
        (at(0), 2, 0, 0.0)
    ]
    assert collect_sorted_rows(run(start_job, clicked=[(1, 61), (1, 62)]).read()) == [
        (at(0), 2, 1, 0.5)
    ]
    assert collect_sorted_rows(run(start_job, clicked=[(1, 63)]).read()) == [
        (at(0), 2, 1, 0.5)
    ]


def test_late_impressions_retract_burst_alert(run):
    start_job = live_rates.start_click_burst_alerts
    burst = [(1, second) for second in range(3, 8)]
    assert collect_sorted_rows(run(start_job, clicked=burst).read()) == [
        (at(0), at(10), 1, 5, 0)
    ]
    assert collect_sorted_rows(run(start_job, shown=burst).read()) == []


def test_burst_alerts_deduplicate_events_without_state_operators(run, folder):
    start_job = live_rates.start_click_burst_alerts
    burst = [(1, second) for second in range(3, 8)]
    job = run(start_job, [(ad, 4) for ad in range(1, 200)], burst[:4] * 2)
    assert (
        job.queries[0].lastProgress.stateOperators,
        collect_sorted_rows(job.read()),
    ) == ([], [])
    delete_last_commit(folder)
    assert collect_sorted_rows(run(start_job, [(1, 4, 900)], burst).read()) == [
        (at(0), at(10), 1, 5, 1)
    ]


def test_burst_alert_spanning_two_time_partitions_updates_from_both(run):
    start_job = live_rates.start_click_burst_alerts
    alert_key = (at(595), at(605), 1)
    run(start_job, clicked=[(1, 597), (1, 598), (1, 599)])
    assert collect_sorted_rows(run(start_job, clicked=[(1, 600), (1, 604)]).read()) == [
        (*alert_key, 5, 0)
    ]
    assert collect_sorted_rows(
        run(start_job, shown=[(1, 595)], section=HOUR).read()
    ) == [(*alert_key, 5, 1)]
    assert collect_sorted_rows(run(start_job, shown=[(1, 1300)]).read()) == [
        (*alert_key, 5, 1)
    ]
    assert (
        collect_sorted_rows(
            run(start_job, shown=[(1, second) for second in range(600, 604)]).read()
        )
        == []
    )


def test_watermark_finalizes_burst_alert(run):
    start_job = partial(live_rates.start_click_burst_alerts, watermark=feeds.WATERMARK)
    burst = [(1, second) for second in range(3, 8)]
    run(start_job, [(2, 100)], burst)
    run(start_job, [(2, 101)])
    assert collect_sorted_rows(run(start_job, shown=burst).read()) == [
        (at(0), at(10), 1, 5, 0)
    ]


def test_rows_arriving_hours_late_are_merged_into_impression_table(run, folder):
    start_job = partial(start_late_merge, period=HOUR)
    run(start_job, [(1, 3599), (3, 1)], [(2, 5)])
    delete_last_commit(folder)
    job = run(start_job, [(2, 1, 36_000), (3, 1, 36_000)], [(1, 3601, 36_000)])
    assert collect_sorted_rows(job.read()) == [
        (1, at(3599), 1, at(3601), at(36_000)),
        (2, at(1), 1, at(5), at(36_000)),
        (3, at(1), 0, None, at(0)),
    ]


def test_progress_row_counts_match_input_batch_sizes(spark, data_dir):
    progress = collect_sorted_rows(ad_replays.inner_join_progress(spark, data_dir))
    assert [row[:3] for row in progress] == collect_sorted_rows(
        query(data_dir, ad_replays.DELIVERY_SIZES_SQL)
    )
    assert all(metric >= 0 for row in progress for metric in row[3:])
