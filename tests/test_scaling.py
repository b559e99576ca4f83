"""Test the Spark physical plan properties that reports rely on to scale."""

import re

import pytest

from tests.support import (
    get_data_dir,
    max_partition_fraction,
    get_query_plan,
    create_session_with_conf,
)
from tideway.jobs.ads.attribution import find_unmatched_clicks
from tideway.plans import ad_reports, word_reports


def test_ad_id_filter_is_pushed_down_to_scan(spark):
    plan = get_query_plan(ad_reports.click_rates(spark, get_data_dir("sf0.001")))
    assert (
        "GreaterThan(impression_ad_id,0)" in plan
        and "GreaterThan(click_ad_id,0)" in plan
    )


def test_click_delay_quantiles_avoids_join_and_prunes_arrival_column(spark):
    plan = get_query_plan(
        ad_reports.click_delay_quantiles(spark, get_data_dir("sf0.001"))
    )
    assert "Join" not in plan and "arrived_at" not in plan


def test_heavy_hitters_shuffle_sketches_instead_of_words(spark):
    plan = get_query_plan(word_reports.dominant_words(spark, get_data_dir("sf0.001")))
    (shuffle_keys,) = re.findall(r"hashpartitioning\(.*", plan)
    assert "word" not in shuffle_keys


def test_skewed_unmatched_clicks_are_spread_across_partitions(spark):
    session = create_session_with_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        },
    )
    skewed_clicks_df = session.range(0, 400_000, 1, 16).selectExpr(
        "1 + id DIV 400000 AS click_ad_id",
        "timestamp_seconds(id DIV 400000) AS click_time",
    )
    impressions_df = session.range(2, 9).selectExpr(
        "id AS impression_ad_id", "timestamp_seconds(id) AS impression_time"
    )
    assert (
        max_partition_fraction(find_unmatched_clicks(impressions_df, skewed_clicks_df))
        < 0.2
    )
