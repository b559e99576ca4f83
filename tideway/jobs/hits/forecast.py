"""Forecast each zip's traffic one time bucket ahead."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    sqrt,
    when,
)

from tideway.functions.clock import MINUTE, time_bucket_index, time_bucket_start
from tideway.jobs.hits.parse import with_payload_fields
from tideway.session import materialize

# One decay factor per candidate model: the fraction of weight retained with each time step.
DECAY_FACTORS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
_MODEL_INDICES = range(len(DECAY_FACTORS))
# Round floating-point sums so that results don't depend on task completion order.
_ROUNDING_DIGITS = 6


def backtest_forecasts(
    messages: DataFrame,
    bucket_width: timedelta = 10 * MINUTE,
    test_buckets: int = 18,
    tuning_buckets: int = 18,
) -> DataFrame:
    """Return each zip's ``forecast`` and ``actual`` count for the last ``test_buckets`` buckets.

    Forecasts apply exponential smoothing to the square roots of earlier counts, which dampens
    isolated spikes. Each bucket uses the decay factor with the lowest absolute error across all
    zips in the preceding ``tuning_buckets``. No data from the target bucket or later is used.
    """
    grouped = with_payload_fields(messages, "zip").groupBy(
        "zip", time_bucket_index("msg_time", bucket_width).alias("slot")
    )
    counts = materialize(grouped.count(), "slot-counts")
    first_bucket, last_bucket = counts.agg(F.min("slot"), F.max("slot")).first()
    first_bucket, last_bucket = first_bucket or 0, last_bucket or 0
    targets = range(
        max(first_bucket, last_bucket - test_buckets - tuning_buckets) + 1,
        last_bucket + 1,
    )

    candidates = (
        _collapse_old_buckets(counts.filter(col("zip").isNotNull()), targets.start - 1)
        .withColumn("target", explode(lit(list(targets)).cast("array<bigint>")))
        .groupBy("zip", "target")
        .agg(
            F.sum(expr("IF(slot = target, count, 0)")).alias("actual"),
            array(
                *(_smoothed_forecast(model, first_bucket) for model in _MODEL_INDICES)
            ).alias("forecasts"),
        )
    )
    # Safe to broadcast: one row per target bucket, regardless of input size.
    best_models = broadcast(_select_best_models(candidates, tuning_buckets))
    return (
        candidates.filter(col("target") > last_bucket - test_buckets)
        .join(best_models, "target")
        .select(
            "zip",
            time_bucket_start(col("target"), bucket_width).alias("slot_start"),
            "actual",
            element_at("forecasts", col("model")).alias("forecast"),
        )
    )


def _collapse_old_buckets(counts: DataFrame, cutoff_bucket: int) -> DataFrame:
    """Collapse all buckets up to ``cutoff_bucket`` into one, bounding the rows per zip.

    Adds ``roots``: each model's decay-weighted sum of the square roots of the counts.
    """
    clamped_bucket = greatest("slot", lit(cutoff_bucket))
    age = clamped_bucket - col("slot")
    weighted_roots = array(
        *(F.sum(F.pow(decay, age) * sqrt("count")) for decay in DECAY_FACTORS)
    )
    return counts.groupBy("zip", clamped_bucket.alias("slot")).agg(
        F.sum("count").alias("count"), weighted_roots.alias("roots")
    )


def _smoothed_forecast(model: int, first_bucket: int) -> Column:
    """Build the aggregate expression that forecasts ``target``. Missing buckets count as zero."""
    decay = DECAY_FACTORS[model]
    age = col("target") - col("slot") - 1
    weighted_sum = F.sum(
        when(age >= 0, F.pow(decay, age) * col("roots")[model]).otherwise(0.0)
    )
    total_weight = (1 - F.pow(decay, col("target") - first_bucket)) / (1 - decay)
    return F.round(F.pow(weighted_sum / total_weight, 2), _ROUNDING_DIGITS)


def _select_best_models(candidates: DataFrame, tuning_buckets: int) -> DataFrame:
    """Select the 1-based ``model`` with the lowest error in the buckets before each ``target``."""
    absolute_errors = (
        F.sum(F.abs(col("forecasts")[model] - col("actual")))
        for model in _MODEL_INDICES
    )
    errors = candidates.groupBy("target").agg(array(*absolute_errors).alias("errors"))
    tuning_window = Window.orderBy("target").rowsBetween(-tuning_buckets, -1)
    rolling_errors = array(
        *(
            F.round(F.sum(col("errors")[i]).over(tuning_window), _ROUNDING_DIGITS)
            for i in _MODEL_INDICES
        )
    )
    best_model = coalesce(
        array_position(rolling_errors, array_min(rolling_errors)), lit(1)
    )
    return errors.select("target", best_model.cast("int").alias("model"))
