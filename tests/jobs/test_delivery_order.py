"""Tests that jobs without a watermark give the same result for any input batching and order."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, when

from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_table, query, collect_sorted_rows
from tideway.functions.clock import HOUR
from tideway.functions.sampling import is_sampled
from tideway.jobs.ads import live_rates
from tideway.jobs.hits import alerts, intake, topic, visitors, zip_counts
from tideway.jobs.hits.parse import MESSAGE_ID_COLUMNS
from tideway.jobs.words import counts, vocabulary
from tideway.plans import (
    ad_reports,
    hit_archive,
    hit_reports,
    word_counts,
    word_reports,
    zip_traffic,
)
from tideway.session import new_run_folder
from tideway.sources.recorded import read_table
from tideway.sources.replay import Replay
from tideway.streaming.job import ZERO_INTERVAL

TOPIC = ["topic_messages"]
LINES = ["text_lines"]
ADS = ["ad_impressions", "ad_clicks"]
TIME_COLUMNS = ("msg_time", "line_time", "impression_time", "click_time")

start_upsert_word_counts = partial(
    counts.start_word_counts,
    window_seconds=10,
    slide_seconds=5,
    mode="upsert",
    section=HOUR,
)
JOBS = {
    "deduplicated": (
        TOPIC,
        intake.start_deduplicated_hits,
        hit_archive.DEDUPLICATED_HITS_SQL,
    ),
    "reconciled": (
        TOPIC,
        topic.start_counts_and_archive,
        hit_archive.ARCHIVE_AGAINST_COUNTS_SQL,
    ),
    "top zips": (TOPIC, zip_counts.start_top_zips, zip_traffic.TOP_ZIPS_SQL),
    "spikes": (TOPIC, alerts.start_spike_alerts, zip_traffic.SPIKES_SQL),
    "silences": (TOPIC, alerts.start_silence_alerts, zip_traffic.SILENCES_SQL),
    "sessions": (
        TOPIC,
        visitors.start_visitor_sessions,
        hit_reports.VISITOR_SESSIONS_SQL,
    ),
    "pairs": (LINES, counts.start_pair_counts, word_reports.PAIR_COUNTS_SQL),
    "top words": (LINES, counts.start_top_words, word_reports.TOP_WORDS_SQL),
    "trends": (LINES, counts.start_trending_words, word_reports.TRENDING_WORDS_SQL),
    "upserts": (LINES, start_upsert_word_counts, word_counts.SLIDING_COUNTS_SQL),
    "rates": (
        ADS,
        live_rates.start_click_rate_by_minute,
        ad_reports.CLICK_RATE_BY_MINUTE_SQL,
    ),
    "bursts": (ADS, live_rates.start_click_burst_alerts, ad_reports.CLICK_BURSTS_SQL),
}


@pytest.fixture(scope="module")
def wild_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("wild"), wild_clocks=True)


def in_disorder(spark, data_dir, tables, start):
    """Run a job on out-of-order input: latest rows first, then the rest in two batches by hash."""
    source_dfs = [read_table(spark, data_dir, table) for table in tables]
    event_time = coalesce(
        *(name for df in source_dfs for name in df.columns if name in TIME_COLUMNS)
    )
    is_latest = event_time > lit("2025-03-31 20:00:00Z").cast("timestamp")
    batch_index = when(is_latest, 0).otherwise(1 + pmod(F.hash(event_time), lit(2)))
    with Replay(source_dfs, batch_index) as replay:
        job = start(
            *replay.streams, new_run_folder(spark, "disorder"), trigger=ZERO_INTERVAL
        )
        return job.follow(replay)


@pytest.fixture(scope="module")
def runs(spark, wild_tables):
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(in_disorder, spark, wild_tables, tables, start)
            for name, (tables, start, _) in JOBS.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_results_match_reference_sql(runs, wild_tables, name):
    assert_same_table(runs[name].result(), query(wild_tables, JOBS[name][-1]))


def test_sample_is_independent_of_arrival_order(spark, wild_tables):
    sample_df = in_disorder(
        spark, wild_tables, TOPIC, partial(intake.start_sample, one_in=2)
    )
    messages_df = read_table(spark, wild_tables, "topic_messages")
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        messages_df.filter(is_sampled(0.5, *MESSAGE_ID_COLUMNS)).distinct()
    )


def test_vocabulary_counts_each_word_in_both_sliding_windows(spark, wild_tables):
    sizes_df = in_disorder(spark, wild_tables, LINES, vocabulary.start_vocabulary_size)
    words_df = vocabulary.explode_words(read_table(spark, wild_tables, "text_lines"))
    assert collect_sorted_rows(sizes_df.agg(F.sum("words"))) == [
        (2 * words_df.count(),)
    ]
