from tests.support import FileStreamSource, at, collect_sorted_rows
from tideway.functions.clock import SECOND
from tideway.operators.dedupe import deduplicate
from tideway.streaming.job import ZERO_INTERVAL
from tideway.streaming.sinks import to_parquet


def test_deduplicates_across_batches_and_evicts_expired_state(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "key string, time timestamp")
    deduplicated = deduplicate(source.stream, "time", 10 * SECOND)
    with to_parquet(deduplicated, str(tmp_path / "job"), ZERO_INTERVAL) as job:
        source.add(
            [("a", at(1))] * 25_000 + [(None, at(1)), (None, at(1)), ("a", at(2))]
        )
        job.catch_up()
        source.add([("a", at(1)), (None, at(1)), ("a", at(100))])
        job.catch_up()
        assert collect_sorted_rows(job.read()) == [
            (None, at(1)),
            ("a", at(1)),
            ("a", at(2)),
            ("a", at(100)),
        ]
        assert job.queries[0].lastProgress.stateOperators[0].numRowsTotal == 1
