"""Tests for the click delay and click probability models."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, get_data_dir, query, collect_sorted_rows
from tideway.jobs.ads.click_model import score_later_impressions
from tideway.plans import ad_reports
from tideway.plans.inputs import read_ad_tables


@pytest.fixture(scope="module")
def recorded():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def scores(spark, recorded):
    return collect_sorted_rows(ad_reports.click_probabilities(spark, recorded))


def log_loss(predictions):
    return -sum(
        math.log(prob if clicked else 1 - prob) for clicked, prob in predictions
    )


def test_click_delay_fit_matches_reference_expectation_maximization(spark, data_dir):
    delays_by_click = defaultdict(list)
    for *click_key, delay in collect_sorted_rows(
        query(data_dir, ad_reports.PAIR_DELAYS_SQL)
    ):
        delays_by_click[tuple(click_key)].append(delay)

    weights = [1 / 11] * 11
    for _ in range(10):
        soft_counts = [0.0] * 11
        for delays in delays_by_click.values():
            for delay in delays:
                soft_counts[delay] += weights[delay] / sum(
                    weights[other] for other in delays
                )
        weights = [soft_count / len(delays_by_click) for soft_count in soft_counts]

    pair_counts = Counter(
        delay for delays in delays_by_click.values() for delay in delays
    )
    expected = [
        (delay, pair_counts[delay], weight) for delay, weight in enumerate(weights)
    ]
    assert_same_rows(
        collect_sorted_rows(ad_reports.click_delay_fit(spark, data_dir)), expected
    )


def test_every_holdout_impression_has_label_and_probability(spark, data_dir):
    scored = collect_sorted_rows(ad_reports.click_probabilities(spark, data_dir))
    labelled = collect_sorted_rows(query(data_dir, ad_reports.LABELLED_IMPRESSIONS_SQL))
    assert [row[:3] for row in scored] == [row[:3] for row in labelled if row[3]]
    assert all(0 < row[3] < 1 for row in scored)


def test_click_model_beats_base_rate_on_holdout_impressions(recorded, scores):
    labelled = collect_sorted_rows(query(recorded, ad_reports.LABELLED_IMPRESSIONS_SQL))
    train_labels = [clicked for _, _, clicked, is_holdout in labelled if not is_holdout]
    base_rate = sum(train_labels) / len(train_labels)
    baseline_loss = log_loss((row[2], base_rate) for row in scores)
    assert log_loss(row[2:] for row in scores) < 0.98 * baseline_loss


def test_future_clicks_do_not_leak_into_scores(spark, recorded, scores):
    cutoff = sorted(row[1] for row in scores)[len(scores) // 2]
    impressions_df, clicks_df = read_ad_tables(spark, recorded)
    rescored_df = score_later_impressions(
        impressions_df, clicks_df.filter(col("click_time") <= cutoff)
    )

    def get_scores_through_cutoff(rows):
        return [
            (ad, ts, probability) for ad, ts, _, probability in rows if ts <= cutoff
        ]

    assert get_scores_through_cutoff(
        collect_sorted_rows(rescored_df)
    ) == get_scores_through_cutoff(scores)
