"""Statistics on impression-to-click delay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    inline,
    lit,
    struct,
    zip_with,
)

from tideway.functions.clock import HOUR, MICROSECOND, SECOND, floor_div, slot_start
from tideway.jobs.ads.feeds import CLICK_ATTRIBUTION_WINDOW, ad_events, merge_ad_events
from tideway.operators.delays import weighted_delays
from tideway.operators.quantiles import quantile, with_ranks
from tideway.operators.timeline import Timeline
from tideway.session import materialize

_DELAY_BUCKETS = range(CLICK_ATTRIBUTION_WINDOW // SECOND + 1)


def delay_quantiles(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return the number of matching row ``pairs`` and their delay quantiles per click hour.

    Quantiles are computed from a millisecond histogram. They are exact if no click matches more
    than 256 impressions; otherwise the rank error is below 0.004. See ``weighted_delays``.
    """
    events = ad_events(impressions, clicks)
    histogram = (
        weighted_delays(
            events, "ad_id", "event_time", "is_click", CLICK_ATTRIBUTION_WINDOW
        )
        .groupBy(
            slot_start("event_time", HOUR).alias("hour_start"),
            floor_div(col("delay"), 1000).alias("delay_ms"),
        )
        .agg(F.sum("pairs").alias("pairs"))
    )
    return (
        with_ranks(histogram, ["hour_start"], "delay_ms", "pairs")
        .groupBy("hour_start")
        .agg(
            F.sum("pairs").alias("pairs"),
            *(quantile("delay_ms", p / 100).alias(f"p{p}_ms") for p in (50, 90, 99)),
        )
    )


def fit_delay_distribution(
    impressions: DataFrame, clicks: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate the ``weight`` of each one-second delay bucket when attribution is ambiguous.

    Runs expectation maximisation from uniform weights: each click distributes one unit of credit
    across its matching impressions in proportion to the weights of their delays, and the mean
    credits become the new weights. ``pairs`` counts the matches in each bucket.
    """
    if iterations < 1:
        raise ValueError("the fit needs at least one iteration")
    patterns = materialize(_count_match_patterns(impressions, clicks), "match-patterns")
    weighted_matches = zip_with(
        "matches", "weights", lambda count, weight: count * weight
    )
    total_weight = aggregate("claims", lit(0.0), lambda acc, x: acc + x)
    bucket_stats = array(*map(_bucket_totals, _DELAY_BUCKETS))

    def run_em_step(weights: list[float]) -> DataFrame:
        return (
            patterns.withColumn("weights", lit(weights))
            .withColumn("claims", weighted_matches)
            .withColumn("all_claims", total_weight)
            .agg(bucket_stats.alias("buckets"))
            .select(inline("buckets"))
        )

    distribution = run_em_step([1 / len(_DELAY_BUCKETS)] * len(_DELAY_BUCKETS))
    for _ in range(iterations - 1):
        distribution = run_em_step([bucket.weight for bucket in distribution.collect()])
    return distribution


def _bucket_totals(bucket: int) -> Column:
    """Aggregate the pair count and mean credit per click for a one-second delay bucket."""
    click_count = col("count")
    pair_count = F.sum(click_count * col("matches")[bucket])
    total_credit = F.sum(click_count * col("claims")[bucket] / col("all_claims"))
    return struct(
        lit(bucket).alias("delay_seconds"),
        coalesce(pair_count, lit(0)).alias("pairs"),
        coalesce(total_credit / F.sum(click_count), lit(0.0)).alias("weight"),
    )


def _count_match_patterns(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count clicks by ``matches``, the array of a click's impression counts per delay bucket.

    Clicks with the same pattern get the same credit, and a few patterns cover most clicks.
    """
    timeline = Timeline("ad_id", "event_time", back=CLICK_ATTRIBUTION_WINDOW)
    bucket_counts = (
        timeline.total(
            "shown",
            -min((bucket + 1) * SECOND - MICROSECOND, CLICK_ATTRIBUTION_WINDOW),
            -bucket * SECOND,
        )
        for bucket in _DELAY_BUCKETS
    )
    return (
        timeline.measure(
            merge_ad_events(impressions, clicks), matches=array(*bucket_counts)
        )
        .filter((col("clicked") == 1) & (array_max("matches") > 0))
        .groupBy("matches")
        .count()
    )
