import pytest
from pyspark.errors import StreamingQueryException

from tests.support import at, collect_sorted_rows
from tideway.functions.clock import SECOND
from tideway.operators.windows import TimeWindows, count_in_windows
from tideway.streaming import job as job_module
from tideway.streaming import sinks
from tideway.streaming.job import (
    ZERO_INTERVAL,
    AVAILABLE_NOW,
    Job,
    get_or_store_initial_value,
)

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def test_default_trigger_interval_is_25_seconds(new_feed, folder):
    with sinks.to_parquet(new_feed("n int").stream, folder) as job:
        (query,) = job.queries
        assert query._jsq.streamingQuery().trigger().intervalMs() == 25_000
    assert not query.isActive


def test_query_failure_propagates_and_stops_other_queries(new_feed, folder):
    def fail_batch(batch_df, batch_id):
        raise OSError("the disk is full")

    source = new_feed("n int")
    healthy_job = sinks.to_parquet(source.stream, f"{folder}/healthy", ZERO_INTERVAL)
    failing_query = sinks.start_foreach_batch(
        source.stream, fail_batch, f"{folder}/failing", ZERO_INTERVAL
    )
    source.add([(1,)])
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        Job([*healthy_job.queries, failing_query], healthy_job.read).wait()
    assert not healthy_job.queries[0].isActive


def test_uses_rocksdb_state_store_on_cluster(spark, new_feed, folder, monkeypatch):
    monkeypatch.setattr(job_module, "is_local", lambda spark: False)
    source = new_feed("time timestamp")
    source.add([(at(1),), (at(2),)])
    counts_df = count_in_windows(source.stream, "time", TimeWindows(10 * SECOND), [])
    job = sinks.write_to_change_log(counts_df, folder, AVAILABLE_NOW, ["window_start"])

    assert collect_sorted_rows(job.wait()) == [(at(0), at(10), 2)]
    (state_operator,) = job.queries[0].lastProgress.stateOperators
    assert "rocksdbPutCount" in state_operator.customMetrics
    assert spark.conf.get(PROVIDER, None) is None


def test_restart_reuses_stored_initial_value(spark, folder, caplog):
    assert get_or_store_initial_value(spark, folder, "layout", {"shards": 3}) == {
        "shards": 3
    }
    assert not caplog.records
    assert get_or_store_initial_value(spark, folder, "layout", {"shards": 5}) == {
        "shards": 3
    }
    assert "keeps the layout of its first start" in caplog.text
