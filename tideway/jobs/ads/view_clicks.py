"""Interval self-join of views and clicks in a single user event stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tideway.functions.clock import HOUR
from tideway.operators.interval_join import (
    DEFAULT_SALTS,
    SaltConfig,
    JoinSide,
    interval_join,
)

VIEW_ATTRIBUTION_WINDOW = 3 * HOUR


def join_views_with_clicks(
    events: DataFrame,
    join_key: str = "user_id",
    attribution_window: timedelta = VIEW_ATTRIBUTION_WINDOW,
    watermark: timedelta = 3 * HOUR,
    salts: SaltConfig = DEFAULT_SALTS,
) -> DataFrame:
    """Join each view to clicks with the same ``join_key``, 0 to ``attribution_window`` later."""

    def build_join_side(event_type: str, key_alias: str) -> JoinSide:
        side_df = events.filter(col("event_type") == event_type).select(
            col(join_key).alias(key_alias),
            col("event_id").alias(f"{event_type}_id"),
            col("ts").alias(f"{event_type}_time"),
        )
        return JoinSide(side_df, key_alias, f"{event_type}_time")

    views = build_join_side("view", join_key)
    clicks = build_join_side("click", "_click_key")
    return interval_join(
        views, clicks, attribution_window, watermark=watermark, salts=salts
    ).drop(clicks.key)
