from tests.support import make_ad_rows, at, create_df, collect_sorted_rows
from tideway.sources import replay as replay_module
from tideway.sources import schemas
from tideway.sources.recorded import stream_table
from tideway.sources.replay import Replay, split_by_arrival_period, split_by_time_range
from tideway.streaming.job import ZERO_INTERVAL, AVAILABLE_NOW
from tideway.streaming.sinks import to_parquet

HOUR = 3600


def test_replays_batches_to_all_streams_together_and_in_order(spark, folder):
    impressions = create_df(
        spark, make_ad_rows((1, 0, 10 * HOUR), (2, 0, 0)), schemas.AD_IMPRESSIONS
    )
    clicks = create_df(
        spark,
        make_ad_rows((3, 0, 3 * HOUR - 1), (4, None, 3 * HOUR)),
        schemas.AD_CLICKS,
    )
    snapshots = []
    with Replay([impressions, clicks], split_by_arrival_period()) as replay:
        impression_stream, click_stream = replay.streams
        with to_parquet(
            impression_stream.union(click_stream), folder, ZERO_INTERVAL
        ) as job:
            for _ in replay:
                job.catch_up()
                snapshots.append(
                    [ad_id for ad_id, *_ in collect_sorted_rows(job.read())]
                )
    assert snapshots == [[2, 3], [2, 3, 4], [1, 2, 3, 4]]


def test_replay_deletes_staged_data_on_exit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        replay_module, "new_run_folder", lambda spark, name: f"{tmp_path}/{name}"
    )
    with Replay(
        [create_df(spark, make_ad_rows((1, 0)), schemas.AD_CLICKS)],
        split_by_arrival_period(),
    ):
        assert list(tmp_path.iterdir())
    assert not list(tmp_path.iterdir())


def test_splits_time_range_into_equal_intervals(spark):
    df = create_df(
        spark, [(at(second),) for second in (0, 29, 31, 59, 61, 90)], "time timestamp"
    )
    batch_ids = df.select(split_by_time_range(df, "time", 3))
    assert [batch_id for (batch_id,) in collect_sorted_rows(batch_ids)] == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]


def test_stream_table_reads_directory_of_files(spark, folder, tmp_path):
    ticks = [(value, at(value)) for value in range(5)]
    df = create_df(spark, ticks, schemas.COUNTER_TICKS).repartition(3)
    df.write.parquet(f"{tmp_path}/counter_ticks.parquet")
    stream = stream_table(spark, str(tmp_path), "counter_ticks")
    assert (
        collect_sorted_rows(to_parquet(stream, folder, AVAILABLE_NOW).wait()) == ticks
    )
