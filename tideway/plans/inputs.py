"""Shared helpers for reading the recorded input feeds."""

from pyspark.sql import DataFrame, SparkSession

from tideway.jobs.ads.feeds import (
    CLICK_COLUMNS,
    CLICK_ATTRIBUTION_WINDOW,
    IMPRESSION_COLUMNS,
    valid_clicks,
)
from tideway.operators.interval_join import SaltConfig, JoinSide, estimate_batch_salts
from tideway.sources.recorded import read_table, stream_table
from tideway.sources.replay import Replay, split_by_arrival_period


def read_ad_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ad_impressions"), read_table(
        spark, data_dir, "ad_clicks"
    )


def read_ad_streams(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        stream_table(spark, data_dir, "ad_impressions"),
        stream_table(spark, data_dir, "ad_clicks"),
    )


def estimate_ad_salts(spark: SparkSession, data_dir: str) -> SaltConfig:
    """Estimate join salts to handle skew from hot ads and click bursts in the recorded data."""
    impressions, clicks = read_ad_tables(spark, data_dir)
    click_side = JoinSide(valid_clicks(clicks), *CLICK_COLUMNS)
    return estimate_batch_salts(
        JoinSide(impressions, *IMPRESSION_COLUMNS), CLICK_ATTRIBUTION_WINDOW, click_side
    )


def replay_by_arrival(spark: SparkSession, data_dir: str, *tables: str) -> Replay:
    """Create a replay of the full tables in arrival order."""
    return Replay(
        [read_table(spark, data_dir, name) for name in tables],
        split_by_arrival_period(),
    )
