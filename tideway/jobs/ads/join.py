"""Interval joins between ad impressions and clicks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideway.jobs.ads.feeds import (
    CLICK_COLUMNS,
    CLICK_ATTRIBUTION_WINDOW,
    IMPRESSION_COLUMNS,
    WATERMARK,
    valid_clicks,
    valid_impressions,
)
from tideway.operators.dedupe import deduplicate
from tideway.operators.interval_join import (
    DEFAULT_SALTS,
    SaltConfig,
    JoinSide,
    interval_join,
    read_unmatched_left_rows,
)
from tideway.session import get_shuffle_partitions
from tideway.streaming import sinks
from tideway.streaming.database import Database, to_database
from tideway.streaming.job import (
    EVERY_25_SECONDS,
    Job,
    Trigger,
    get_or_store_initial_value,
    get_checkpoint_path,
)
from tideway.streaming.row_writer import RowWriter, to_row_writer
from tideway.streaming.tables import create_empty_df

SINKS = ("console", "table", "parquet", "database", "writer")
JOIN_TYPES = ("inner", "outer")
PAIR_SCHEMA = """
    impression_ad_id bigint, impression_time timestamp, click_ad_id bigint, click_time timestamp
"""

# Output names for each join type, in the Spark catalog and in the database.
VIEW_NAMES = {"inner": "impressionClick", "outer": "impressionClickOuter"}
DATABASE_TABLES = {"inner": "impression_click", "outer": "impression_click_outer"}

CONSOLE_ROWS = 50


def join_ads(
    impressions: DataFrame,
    clicks: DataFrame,
    how: str = "inner",
    watermark: timedelta = WATERMARK,
    salts: SaltConfig = DEFAULT_SALTS,
) -> DataFrame:
    """Join each impression to clicks on the same ad at most ``CLICK_ATTRIBUTION_WINDOW`` later.

    The "outer" join also returns unmatched impressions with null click columns. Inputs may be
    batch or streaming. In streaming mode, impressions without a timestamp are dropped because the
    watermark would never evict them from state.
    """
    _validate_choice("join type", how, JOIN_TYPES)
    if how == "inner":
        impressions = valid_impressions(impressions)
    elif impressions.isStreaming:
        impressions = impressions.filter(col("impression_time").isNotNull())
    return interval_join(
        JoinSide(impressions.select(*IMPRESSION_COLUMNS), *IMPRESSION_COLUMNS),
        JoinSide(valid_clicks(clicks), *CLICK_COLUMNS),
        CLICK_ATTRIBUTION_WINDOW,
        how,
        watermark,
        salts,
    )


def start_ad_join(
    impressions: DataFrame,
    clicks: DataFrame,
    folder: str,
    sink: str,
    how: str = "inner",
    *,
    trigger: Trigger = EVERY_25_SECONDS,
    watermark: timedelta = WATERMARK,
    salts: SaltConfig = DEFAULT_SALTS,
    database: Database | None = None,
    writer: RowWriter | None = None,
) -> Job:
    """Start the stream-stream join and write it to one of the ``SINKS``.

    Each combination of join type and sink has its own subfolder, because a checkpoint is only valid
    for the query that wrote it. For the same reason, a restart reuses the first run's ``salts``.
    Rows sent to a ``writer`` aren't stored elsewhere, so reading that job returns no rows.
    """
    _validate_choice("sink", sink, SINKS)
    _validate_choice("join type", how, JOIN_TYPES)
    if sink == "database" and database is None:
        raise ValueError("the database sink needs connection settings")
    if sink == "writer" and writer is None:
        raise ValueError("the writer sink needs a row writer")

    folder = _get_job_dir(folder, how, sink)
    salts = _get_initial_salts(impressions.sparkSession, folder, salts)
    joined = join_ads(impressions, clicks, how, watermark, salts)
    if how == "inner":
        trigger = trigger.without_closing_batch()

    if sink == "console":
        return sinks.to_console(joined, folder, trigger, CONSOLE_ROWS)
    if sink == "table":
        return sinks.to_named_table(joined, folder, trigger, name=VIEW_NAMES[how])
    if sink == "parquet":
        return sinks.to_parquet(joined, folder, trigger)
    if sink == "writer":
        query = to_row_writer(
            joined, writer, folder, get_shuffle_partitions(joined.sparkSession), trigger
        )
        return Job([query], lambda: create_empty_df(joined.sparkSession, PAIR_SCHEMA))
    table_name = DATABASE_TABLES[how]
    return to_database(
        joined,
        folder,
        trigger,
        database=database,
        name=table_name,
        split_by="impression_time",
    )


def get_pending_impressions(spark: SparkSession, folder: str, sink: str) -> DataFrame:
    """Return the unmatched impressions still held in state by the outer join in ``folder``.

    They accumulate while the click feed stalls, since the slower feed sets the watermark.
    """
    return read_unmatched_left_rows(
        spark, get_checkpoint_path(_get_job_dir(folder, "outer", sink))
    )


def recover_late_pairs(
    impressions: DataFrame, clicks: DataFrame, salts: SaltConfig = DEFAULT_SALTS
) -> DataFrame:
    """Return the pairs of stored rows that a streaming join missed because either row ``is_late``.

    Append them to that join's output to backfill it. No other pairs are computed.
    """
    is_late = col("is_late")
    is_on_time = ~col("is_late")
    return join_ads(impressions.filter(is_late), clicks, salts=salts).union(
        join_ads(impressions.filter(is_on_time), clicks.filter(is_late), salts=salts)
    )


def start_deduplicated_join(
    impressions: DataFrame,
    clicks: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    watermark: timedelta = WATERMARK,
    salts: SaltConfig = DEFAULT_SALTS,
) -> Job:
    """Deduplicate both streams by ad id and timestamp, and append their inner join to Parquet."""
    salts = _get_initial_salts(impressions.sparkSession, folder, salts)
    distinct_impressions = deduplicate(
        valid_impressions(impressions), "impression_time", watermark
    )
    distinct_clicks = deduplicate(valid_clicks(clicks), "click_time", watermark)
    sides = JoinSide(distinct_impressions, *IMPRESSION_COLUMNS), JoinSide(
        distinct_clicks, *CLICK_COLUMNS, distinct=True
    )
    joined = interval_join(*sides, CLICK_ATTRIBUTION_WINDOW, salts=salts)
    return sinks.to_parquet(joined, folder, trigger.without_closing_batch())


def _get_initial_salts(
    spark: SparkSession, folder: str, salts: SaltConfig
) -> SaltConfig:
    """Return the salt config from the first run of the job in ``folder``."""
    serialized = [
        salts.default,
        sorted(salts.by_key.items()),
        sorted(salts.lanes.items()),
    ]
    default, *overrides = get_or_store_initial_value(spark, folder, "salts", serialized)
    return SaltConfig(default, *map(dict, overrides))


def _validate_choice(option_name: str, value: str, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise ValueError(f"unknown {option_name} {value!r}; choose from {choices}")


def _get_job_dir(folder: str, how: str, sink: str) -> str:
    return f"{folder}/{how}-{sink}"
