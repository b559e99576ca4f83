"""Plans that run the windowed word count in each output mode."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tideway.functions.clock import HOUR
from tideway.jobs.words.counts import start_word_counts
from tideway.jobs.words.parse import WATERMARK
from tideway.plans.sql_parts import WORDS_CTE, windowed
from tideway.session import new_run_folder
from tideway.sources.recorded import read_table, stream_table
from tideway.sources.replay import Replay, split_by_time_range
from tideway.streaming.job import AVAILABLE_NOW, restart_per_delivery

_COUNT_COLUMNS = "window_start, window_end, word, count(*) AS count"


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 10-second windows with a 5-second slide, sorted by window."""
    lines = stream_table(spark, data_dir, "text_lines")
    run_dir = new_run_folder(spark, "words")
    return start_word_counts(lines, run_dir, 10, 5, trigger=AVAILABLE_NOW).wait()


SLIDING_COUNTS_SQL = f"""
WITH {WORDS_CTE}
SELECT {_COUNT_COLUMNS} FROM {windowed("pieces", "line_time", 10, 5)} GROUP BY ALL ORDER BY window_start
"""


def tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 10-second tumbling windows, sorted by window."""
    lines = stream_table(spark, data_dir, "text_lines")
    run_dir = new_run_folder(spark, "words")
    return start_word_counts(lines, run_dir, 10, trigger=AVAILABLE_NOW).wait()


TUMBLING_COUNTS_SQL = f"""
WITH {WORDS_CTE}
SELECT {_COUNT_COLUMNS} FROM {windowed("pieces", "line_time", 10, 10)} GROUP BY ALL ORDER BY window_start
"""


def final_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 60-second windows with a 25-second slide, appending only finalized windows."""
    lines = stream_table(spark, data_dir, "text_lines")
    run_dir = new_run_folder(spark, "words")
    return start_word_counts(
        lines,
        run_dir,
        60,
        25,
        trigger=AVAILABLE_NOW,
        mode="append",
        watermark=WATERMARK,
    ).wait()


FINAL_COUNTS_SQL = f"""
WITH {WORDS_CTE}
SELECT {_COUNT_COLUMNS} FROM {windowed("pieces", "line_time", 60, 25)}
WHERE window_end <= (SELECT max(line_time) FROM pieces) - INTERVAL 10 SECOND
GROUP BY ALL
"""


def upserted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sliding-window counts into a table across three runs that share a checkpoint."""
    lines = read_table(spark, data_dir, "text_lines")
    run_dir = new_run_folder(spark, "words")
    with Replay([lines], split_by_time_range(lines, "line_time", 3)) as replay:
        start_job = partial(start_word_counts, mode="upsert", section=HOUR)
        return restart_per_delivery(
            replay, partial(start_job, *replay.streams, run_dir, 10, 5)
        )
