"""The impression and click feeds, and the attribution window used to match them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tideway.functions.clock import SECOND
from tideway.functions.sampling import is_sampled
from tideway.operators.interval_join import SaltConfig

# A click matches impressions of the same ad that precede it by at most this interval.
CLICK_ATTRIBUTION_WINDOW = 10 * SECOND
# How long the ad streams wait for out-of-order rows.
WATERMARK = 10 * SECOND
# The rate source emits each ad id once, so the join has no hot keys to salt.
RATE_SOURCE_SALTS = SaltConfig(1)

IMPRESSION_COLUMNS = ("impression_ad_id", "impression_time")
CLICK_COLUMNS = ("click_ad_id", "click_time")


def valid_impressions(impressions: DataFrame) -> DataFrame:
    """Return impressions eligible for matching: those with a timestamp and a positive ad id."""
    return _filter_valid_events(impressions, *IMPRESSION_COLUMNS)


def valid_clicks(clicks: DataFrame) -> DataFrame:
    """Return clicks eligible for matching: those with a timestamp and a positive ad id."""
    return _filter_valid_events(clicks, *CLICK_COLUMNS)


def ad_events(impressions: DataFrame, clicks: DataFrame, *extra_cols: str) -> DataFrame:
    """Union both feeds' valid rows as ``ad_id``, ``event_time``, ``is_click``, ``extra_cols``."""

    def normalize_feed(
        feed: DataFrame, columns: tuple[str, str], is_click: bool
    ) -> DataFrame:
        renamed = _filter_valid_events(feed, *columns, *extra_cols).toDF(
            "ad_id", "event_time", *extra_cols
        )
        return renamed.withColumn("is_click", lit(is_click))

    return normalize_feed(impressions, IMPRESSION_COLUMNS, False).union(
        normalize_feed(clicks, CLICK_COLUMNS, True)
    )


def merge_ad_events(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return one row per ``ad_id`` and ``event_time``, with 0/1 ``shown`` and ``clicked`` flags.

    Duplicate events count once, and partial aggregation collapses them before the shuffle.
    """
    is_click = col("is_click").cast("int")
    return (
        ad_events(impressions, clicks)
        .groupBy("ad_id", "event_time")
        .agg(F.max(1 - is_click).alias("shown"), F.max(is_click).alias("clicked"))
    )


def impressions_from_rate_source(rate_df: DataFrame) -> DataFrame:
    """Convert each rate source row to an impression, using its value as the ad id."""
    return rate_df.select("tick_value", "tick_time").toDF(*IMPRESSION_COLUMNS)


def clicks_from_rate_source(
    rate_df: DataFrame, fraction: float = 0.1, lag: int = 40
) -> DataFrame:
    """Sample a ``fraction`` of rate source rows as clicks on the ad shown ``lag`` rows earlier.

    At five rows per second, the default lag puts a click eight seconds after its impression.
    """
    sampled = rate_df.filter(is_sampled(fraction, "tick_value"))
    return valid_clicks(
        sampled.select(col("tick_value") - lag, "tick_time").toDF(*CLICK_COLUMNS)
    )


def _filter_valid_events(
    feed: DataFrame, ad_id_col: str, time_col: str, *extra_cols: str
) -> DataFrame:
    return feed.filter((col(ad_id_col) > 0) & col(time_col).isNotNull()).select(
        ad_id_col, time_col, *extra_cols
    )
