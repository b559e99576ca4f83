"""Cluster zip codes by their hourly traffic profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, pmod, when

from tideway.functions.clock import HOUR, time_bucket_index
from tideway.jobs.hits.parse import with_payload_fields
from tideway.operators.kmeans import kmeans
from tideway.session import materialize

_HOURS = range(24)


def build_hourly_profiles(messages: DataFrame, min_messages: int) -> DataFrame:
    """Build each zip's ``profile``: the fraction of its messages in each UTC hour of day.

    Zips with fewer than ``min_messages`` messages are excluded.
    """
    hour = pmod(time_bucket_index("msg_time", HOUR), lit(len(_HOURS)))
    total = F.sum("count")
    hourly_counts = (
        F.sum(when(col("hour") == h, col("count")).otherwise(0)) for h in _HOURS
    )
    return (
        with_payload_fields(messages, "zip")
        .filter(col("zip").isNotNull())
        .groupBy("zip", hour.alias("hour"))
        .count()
        .groupBy("zip")
        .agg(
            total.alias("messages"),
            array(*(n / total for n in hourly_counts)).alias("profile"),
        )
        .filter(col("messages") >= min_messages)
    )


def cluster_zips(
    messages: DataFrame, num_clusters: int = 4, min_messages: int = 50
) -> DataFrame:
    """Assign each zip to a ``cluster`` and compute its squared ``distance`` to the centroid.

    k-means is initialized with the busiest zips, whose profiles are the least noisy. This also
    makes the result deterministic.
    """
    profiles = materialize(
        build_hourly_profiles(messages, min_messages), "zip-profiles"
    )
    seed_rows = profiles.orderBy(desc("messages"), "zip").take(num_clusters)
    return kmeans(profiles, "profile", [row.profile for row in seed_rows]).drop(
        "profile"
    )
