"""Streaming hit counts per zip code."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit
from pyspark.sql.types import StructType

from tideway.functions.clock import SECOND, slot_start
from tideway.jobs.hits.parse import parse_hits, with_payload_fields
from tideway.operators.windows import TimeWindows, aggregate_windows, count_in_windows
from tideway.streaming.change_log import ChangeLog
from tideway.streaming.counts import start_window_counts
from tideway.streaming.job import EVERY_25_SECONDS, Job, Trigger
from tideway.streaming.leaderboard import start_leaderboard
from tideway.streaming.sinks import start_foreach_batch

ZIP_WINDOWS = TimeWindows(10 * SECOND, 5 * SECOND)
CONSOLE_ROWS = 25

_CHANGE_LOG_SCHEMA = """
    round_start timestamp, window_start timestamp, window_end timestamp, zip string, count bigint
"""


def start_zip_counts(
    messages: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    *,
    mode: str = "update",
    watermark: timedelta | None = None,
    print_rows: int = CONSOLE_ROWS,
) -> Job:
    """Count messages per zip in sliding windows of ``msg_time``.

    Without a ``watermark``, late messages can always update a count and state is never evicted.
    See ``start_window_counts`` for the modes.
    """
    return start_window_counts(
        with_payload_fields(messages, "zip"),
        "msg_time",
        "zip",
        ZIP_WINDOWS,
        folder,
        trigger,
        mode=mode,
        watermark=watermark,
        print_rows=print_rows,
    )


def start_counts_by_hit_time(
    messages: DataFrame, folder: str, trigger: Trigger = EVERY_25_SECONDS
) -> Job:
    """Count hits per zip in sliding windows of device-reported event time.

    There is no watermark: a single clock that is a year ahead would make all other hits late.
    """
    hits = parse_hits(messages)
    return start_window_counts(
        hits, "hit_time", "zip", ZIP_WINDOWS, folder, trigger, mode="update"
    )


class CountChangeLog:
    """Change log of the zip counts updated by each micro-batch, for downstream consumers.

    ``round_start`` is the start of the ``period`` in which the count's latest message arrived. It
    is derived from the data, so a replayed batch logs the same rows.
    """

    def __init__(self, spark: SparkSession, folder: str, period: timedelta):
        self._folder, self._period = folder, period
        schema = StructType.fromDDL(_CHANGE_LOG_SCHEMA)
        self._log = ChangeLog(spark, f"{folder}/data", schema, ["window_start", "zip"])

    def start(
        self,
        messages: DataFrame,
        trigger: Trigger = EVERY_25_SECONDS,
        watermark: timedelta | None = None,
    ) -> Job:
        """Start or resume the job that appends to the log. Reading the job returns all entries."""
        counts = aggregate_windows(
            with_payload_fields(messages, "zip"),
            "msg_time",
            ZIP_WINDOWS,
            ["zip"],
            watermark,
            count=count("*"),
            round_start=slot_start(F.max("arrived_at"), self._period),
        )
        query = start_foreach_batch(
            counts, self._log.append, self._folder, trigger, "update"
        )
        return Job([query], lambda: self._log.read().drop("batch_id"))

    def compact(self) -> list[str]:
        """Keep only the latest entry for each window and zip; see ``ChangeLog.compact``."""
        return self._log.compact()


def start_top_zips(
    messages: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    places: int = 3,
    watermark: timedelta | None = None,
) -> Job:
    """Track the top ``places`` zips per window and their ``share`` of messages with a zip."""
    # Also count every message under a null zip, which ranks first and holds the window total.
    exploded_df = (
        with_payload_fields(messages, "zip")
        .filter(col("zip").isNotNull())
        .select("msg_time", explode(array("zip", lit(None))).alias("zip"))
    )
    counts = count_in_windows(exploded_df, "msg_time", ZIP_WINDOWS, ["zip"], watermark)

    def with_shares(ranked_df: DataFrame) -> DataFrame:
        total = F.max("count").over(Window.partitionBy("window_start"))
        shares = ranked_df.withColumns(
            {"place": col("place") - 1, "share": col("count") / total}
        )
        return shares.filter("place > 0")

    return start_leaderboard(counts, "zip", places + 1, folder, trigger).shown_as(
        with_shares
    )
