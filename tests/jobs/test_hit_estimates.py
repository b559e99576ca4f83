"""Tests that compare topic traffic estimates and models with exact row-by-row reference values."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_ten_percent_sample,
    get_data_dir,
    query,
    collect_sorted_rows,
)
from tideway.jobs.hits.forecast import backtest_forecasts
from tideway.plans import hit_reports, zip_traffic
from tideway.sources.recorded import read_table

SLOT_SECONDS = 600


@pytest.fixture(scope="module")
def recorded():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def forecasts(spark, recorded):
    return collect_sorted_rows(zip_traffic.forecasts(spark, recorded))


def get_time_bucket(ts):
    return int(ts.timestamp()) // SLOT_SECONDS


def slot_counts(data_dir):
    """Return message counts keyed by zip code, then by ten-minute bucket index."""
    counts = defaultdict(Counter)
    for zip_code, start, count in collect_sorted_rows(
        query(data_dir, zip_traffic.SLOT_COUNTS_SQL)
    ):
        counts[zip_code][get_time_bucket(start)] = count
    return counts


def squared_distances_to_centroids(profiles, clusters):
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    return ((profiles - centroids) ** 2).sum(axis=1)


def test_visitor_estimates_are_within_five_percent(spark, data_dir):
    estimated = collect_sorted_rows(hit_reports.daily_visitors(spark, data_dir))
    exact = collect_sorted_rows(query(data_dir, hit_reports.EXACT_DAILY_VISITORS_SQL))
    assert estimated == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    ]


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays_by_zip = dict(
        collect_sorted_rows(query(data_dir, hit_reports.SORTED_DELIVERY_DELAYS_SQL))
    )
    report = collect_sorted_rows(hit_reports.delivery_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in report] == [
        (key, len(delays)) for key, delays in delays_by_zip.items()
    ]
    for zip_code, hit_count, *estimates in report:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low, high = (
                math.ceil((quantile + error) * hit_count) - 1
                for error in (-0.005, 0.005)
            )
            assert (
                delays_by_zip[zip_code][low]
                <= estimate
                <= delays_by_zip[zip_code][high]
            )


def test_sample_is_deterministic_and_keeps_ten_percent_per_zip(spark, data_dir):
    estimates = collect_sorted_rows(
        zip_traffic.estimate_counts_from_sample(spark, data_dir)
    )
    sample_counts = Counter({zip_code: count for zip_code, count, _ in estimates})
    exact_counts = dict(
        collect_sorted_rows(query(data_dir, zip_traffic.MESSAGES_PER_ZIP_SQL))
    )

    assert all(estimate == 10 * count for _, count, estimate in estimates)
    assert_ten_percent_sample(sample_counts.total(), sum(exact_counts.values()))
    for zip_code in exact_counts.keys() | sample_counts.keys():
        assert_ten_percent_sample(sample_counts[zip_code], exact_counts[zip_code])
    assert (
        collect_sorted_rows(zip_traffic.estimate_counts_from_sample(spark, data_dir))
        == estimates
    )


def test_every_zip_has_forecast_for_each_backtest_bucket(spark, data_dir):
    counts = slot_counts(data_dir)
    buckets = {bucket for bucket_counts in counts.values() for bucket in bucket_counts}
    test_buckets = range(min(buckets) + 1, max(buckets) + 1)[-18:]
    zips = sorted(counts.keys() - {None})

    forecast_rows = collect_sorted_rows(zip_traffic.forecasts(spark, data_dir))
    expected = [
        (zip_code, bucket, counts[zip_code][bucket])
        for zip_code in zips
        for bucket in test_buckets
    ]
    assert [
        (zip_code, get_time_bucket(start), actual)
        for zip_code, start, actual, _ in forecast_rows
    ] == expected
    assert all(0 <= forecast < math.inf for *_, forecast in forecast_rows)


def test_forecasts_beat_historical_mean_baseline(recorded, forecasts):
    counts = slot_counts(recorded)
    first_bucket = min(min(bucket_counts) for bucket_counts in counts.values())

    def get_historical_mean(zip_code, start):
        return np.mean(
            [
                counts[zip_code][bucket]
                for bucket in range(first_bucket, get_time_bucket(start))
            ]
        )

    forecast_error = sum(abs(actual - forecast) for *_, actual, forecast in forecasts)
    baseline_error = sum(
        abs(actual - get_historical_mean(*key)) for *key, actual, _ in forecasts
    )
    assert forecast_error < 0.9 * baseline_error


def test_current_and_future_buckets_do_not_leak_into_forecasts(
    spark, recorded, forecasts
):
    cutoff = sorted({start for _, start, *_ in forecasts})[9]
    messages_df = read_table(spark, recorded, "topic_messages")
    perturbed_df = backtest_forecasts(
        messages_df.union(messages_df.filter(col("msg_time") >= cutoff))
    )

    def get_forecasts_through_cutoff(rows):
        return [forecast for _, start, _, forecast in rows if start <= cutoff]

    assert get_forecasts_through_cutoff(
        collect_sorted_rows(perturbed_df)
    ) == get_forecasts_through_cutoff(forecasts)


def test_clustering_cost_is_no_worse_than_using_busiest_zips_as_centroids(
    spark, recorded
):
    counts = slot_counts(recorded)
    zips = sorted(
        key for key in counts if key is not None and counts[key].total() >= 50
    )
    hourly_counts = np.zeros((len(zips), 24))
    for zip_index, zip_code in enumerate(zips):
        for bucket, count in counts[zip_code].items():
            hourly_counts[zip_index, bucket * SLOT_SECONDS // 3600 % 24] += count
    totals = hourly_counts.sum(axis=1)
    profiles = hourly_counts / totals[:, None]
    seed_centroids = profiles[np.argsort(-totals, kind="stable")[:4]]
    baseline_clusters = (
        ((profiles[:, None] - seed_centroids) ** 2).sum(axis=2).argmin(axis=1)
    )

    cluster_rows = collect_sorted_rows(
        zip_traffic.cluster_zips_by_hourly_traffic(spark, recorded)
    )
    clusters, distances = np.array([row[2:] for row in cluster_rows]).T
    assert [row[:2] for row in cluster_rows] == list(zip(zips, totals, strict=True))
    assert set(clusters) == {0, 1, 2, 3}
    assert distances == pytest.approx(
        squared_distances_to_centroids(profiles, clusters)
    )
    assert (
        distances.sum()
        <= squared_distances_to_centroids(profiles, baseline_clusters).sum()
    )
