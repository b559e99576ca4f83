"""Click-through rate (CTR) prediction for ad impressions."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    pmod,
    unix_micros,
)

from tideway.functions.clock import MICROSECOND, MINUTE, to_micros, time_bucket_index
from tideway.jobs.ads.feeds import (
    CLICK_ATTRIBUTION_WINDOW,
    IMPRESSION_COLUMNS,
    merge_ad_events,
)
from tideway.operators.timeline import ZERO_OFFSET, Timeline
from tideway.session import materialize

# Prior strength, in impressions, for smoothing an ad's CTR towards the global CTR.
PRIOR_IMPRESSIONS = 10
_NUM_FOLDS = 256
_MIN_PROBABILITY = 1e-6
# Coefficients are rounded so that scores don't depend on task completion order.
_ROUNDING_DIGITS = 6


def score_later_impressions(
    impressions: DataFrame, clicks: DataFrame, train_fraction: float = 0.75
) -> DataFrame:
    """Train on the first ``train_fraction`` of the time range and score the later impressions.

    Each row has the predicted click ``probability`` and the ``clicked`` label. The model is a
    logistic regression on the ad's training CTR and its impression and click counts over the
    previous ten seconds. To prevent leakage, no score uses an event later than its impression, so
    training excludes the last seconds before the cutoff, whose labels depend on clicks after it.
    """
    dataset = materialize(
        _label_impressions(impressions, clicks), "labelled-impressions"
    )
    impression_micros = unix_micros("impression_time")
    min_micros, max_micros = dataset.agg(
        F.min(impression_micros), F.max(impression_micros)
    ).first()
    cutoff = (
        0
        if min_micros is None
        else min_micros + math.ceil((max_micros - min_micros) * train_fraction)
    )

    dataset = dataset.withColumn(
        "training", impression_micros + to_micros(CLICK_ATTRIBUTION_WINDOW) <= cutoff
    )
    num_examples, num_positives = (
        dataset.filter("training").agg(count("*"), count_if("clicked")).first()
    )
    global_ctr = (num_positives + 1) / (num_examples + 2)
    dataset = materialize(_with_out_of_fold_ctr(dataset, global_ctr), "click-features")

    features = [
        log(col("ad_rate") / (1 - col("ad_rate"))),
        log1p("recent_impressions"),
        log1p("recent_clicks"),
    ]
    has_both_classes = 0 < num_positives < num_examples
    log_odds = (
        _fit_log_odds(dataset.filter("training"), features)
        if has_both_classes
        else features[0]
    )
    probability = _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) / (1 + exp(-log_odds))
    return dataset.filter(impression_micros >= cutoff).select(
        *IMPRESSION_COLUMNS, "clicked", probability.alias("probability")
    )


def _label_impressions(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    timeline = Timeline(
        "ad_id",
        "event_time",
        back=CLICK_ATTRIBUTION_WINDOW,
        ahead=CLICK_ATTRIBUTION_WINDOW,
    )
    event_metrics = timeline.measure(
        merge_ad_events(impressions, clicks),
        clicks_after=timeline.total("clicked", ZERO_OFFSET, CLICK_ATTRIBUTION_WINDOW),
        recent_impressions=timeline.total(
            "shown", -CLICK_ATTRIBUTION_WINDOW, -MICROSECOND
        ),
        recent_clicks=timeline.total(
            "clicked", -CLICK_ATTRIBUTION_WINDOW, -MICROSECOND
        ),
    )
    return event_metrics.filter("shown = 1").select(
        col("ad_id").alias("impression_ad_id"),
        col("event_time").alias("impression_time"),
        (col("clicks_after") > 0).alias("clicked"),
        "recent_impressions",
        "recent_clicks",
    )


def _with_out_of_fold_ctr(dataset: DataFrame, global_ctr: float) -> DataFrame:
    """Add the ad's smoothed CTR, computed from the training rows outside the row's own fold.

    Excluding the fold prevents a training row's label from leaking into its feature. The fold also
    salts the join key, spreading a hot ad across many tasks.
    """
    join_keys = ["impression_ad_id", "training", "fold"]
    fold = pmod(time_bucket_index("impression_time", MINUTE), lit(_NUM_FOLDS))
    dataset = dataset.withColumn("fold", fold)
    fold_counts = dataset.groupBy(*join_keys).agg(
        count_if("training").alias("examples"),
        count_if(col("training") & col("clicked")).alias("positives"),
    )

    def sum_out_of_fold(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("impression_ad_id")) - col(
            col_name
        )

    smoothed_ctr = (sum_out_of_fold("positives") + PRIOR_IMPRESSIONS * global_ctr) / (
        sum_out_of_fold("examples") + PRIOR_IMPRESSIONS
    )
    return dataset.join(
        fold_counts.select(*join_keys, smoothed_ctr.alias("ad_rate")), join_keys
    )


def _fit_log_odds(train_df: DataFrame, features: list[Column]) -> Column:
    """Fit a logistic regression and return its log odds as an expression over ``features``."""
    examples = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("clicked").cast("double").alias("label"),
    )
    model = LogisticRegression(maxIter=25, regParam=1e-3).fit(examples)
    weights = [
        round(float(weight), _ROUNDING_DIGITS)
        for weight in model.coefficients.toArray()
    ]
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, lit(round(model.intercept, _ROUNDING_DIGITS)))
