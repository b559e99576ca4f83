import json

from pyspark.sql.types import StructType

from tests.support import at, collect_sorted_rows
from tideway.functions.clock import SECOND
from tideway.jobs.monitoring import fleet
from tideway.operators.windows import TimeWindows, count_in_windows
from tideway.sources import schemas
from tideway.streaming.job import ZERO_INTERVAL
from tideway.streaming.progress import ProgressRecorder, read_progress
from tideway.streaming.sinks import to_parquet


def test_records_progress_of_every_batch_with_fleet_report_schema(
    spark, new_feed, folder
):
    source = new_feed("time timestamp")
    counts_df = count_in_windows(
        source.stream, "time", TimeWindows(10 * SECOND), [], 10 * SECOND
    )
    with ProgressRecorder(spark, f"{folder}/progress") as recorder:
        batches = source.deliver([(at(1),), (at(50),)], [(at(90),)])
        to_parquet(counts_df, folder, ZERO_INTERVAL).follow(batches)

    progress_df = recorder.read()
    schema = StructType.fromDDL(schemas.PROGRESS_REPORTS)
    assert (
        progress_df.select(schema.names).schema.simpleString() == schema.simpleString()
    )
    second_batch_df = progress_df.filter("num_input_rows = 1").selectExpr(
        "event_time.watermark_time",
        "state_operators[0].num_rows_total",
        "sources[0].start_offset",
        "sources[0].end_offset",
    )
    assert collect_sorted_rows(second_batch_df) == [(at(40), 2, 0, 1)]
    assert collect_sorted_rows(
        fleet.summarize_runs(progress_df).select("batches", "input_rows")
    ) == [(2, 3)]


def test_sums_source_offsets_across_partitions(spark, tmp_path):
    source = {"startOffset": None, "endOffset": {"hits-2": {"0": 20, "1": 3}}}
    (tmp_path / "report.json").write_text(json.dumps({"sources": [source]}))
    (parsed_source,) = read_progress(spark, str(tmp_path)).first().sources
    assert (parsed_source.start_offset, parsed_source.end_offset) == (None, 23)
