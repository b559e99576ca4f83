"""Validate every plan against its reference SQL on recorded and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, query
from tideway.plans import (
    ad_replays,
    ad_reports,
    hit_archive,
    hit_reports,
    monitoring,
    word_counts,
    word_reports,
    zip_traffic,
)

SQL_BY_PLAN = {
    ad_replays.inner_join_without_late_rows: ad_replays.ON_TIME_INNER_JOIN_SQL,
    ad_replays.rows_dropped_as_late: ad_replays.LATE_ROWS_SQL,
    ad_replays.pairs_missed_as_late: ad_replays.MISSED_PAIRS_SQL,
    ad_replays.merged_impressions: ad_replays.MERGED_IMPRESSIONS_SQL,
    ad_reports.click_rate_by_minute: ad_reports.CLICK_RATE_BY_MINUTE_SQL,
    ad_reports.click_bursts: ad_reports.CLICK_BURSTS_SQL,
    ad_reports.audience_counts: ad_reports.AUDIENCE_COUNTS_SQL,
    ad_reports.click_rates: ad_reports.CLICK_RATES_SQL,
    ad_reports.last_touch: ad_reports.LAST_TOUCH_SQL,
    ad_reports.limit_sweep: ad_reports.LIMIT_SWEEP_SQL,
    ad_reports.lost_clicks: ad_reports.LOST_CLICKS_SQL,
    ad_reports.peak_open_impressions: ad_reports.PEAK_OPEN_IMPRESSIONS_SQL,
    ad_reports.click_delay_quantiles: ad_reports.CLICK_DELAY_QUANTILES_SQL,
    hit_archive.archived_hits: hit_archive.ARCHIVED_HITS_SQL,
    hit_archive.archive_across_restart: hit_archive.HITS_PER_FOLDER_SQL,
    hit_archive.busiest_day_by_hour: hit_archive.BUSIEST_DAY_BY_HOUR_SQL,
    hit_archive.archive_against_counts: hit_archive.ARCHIVE_AGAINST_COUNTS_SQL,
    hit_archive.message_statuses: hit_archive.MESSAGE_STATUSES_SQL,
    hit_archive.deduplicated_hits: hit_archive.DEDUPLICATED_HITS_SQL,
    hit_archive.hits_through_row_writer: hit_archive.PARSED_MESSAGES_SQL,
    hit_archive.republished_hits: hit_archive.REPUBLISHED_HITS_SQL,
    hit_reports.page_moves: hit_reports.PAGE_MOVES_SQL,
    hit_reports.visitor_sessions: hit_reports.VISITOR_SESSIONS_SQL,
    hit_reports.field_profile: hit_reports.FIELD_PROFILE_SQL,
    hit_reports.offset_audit: hit_reports.OFFSET_AUDIT_SQL,
    hit_reports.routing_audit: hit_reports.ROUTING_AUDIT_SQL,
    monitoring.traffic_overview: monitoring.TRAFFIC_OVERVIEW_SQL,
    monitoring.join_watermarks: monitoring.JOIN_WATERMARKS_SQL,
    monitoring.lateness_by_delay: monitoring.LATENESS_BY_DELAY_SQL,
    monitoring.run_summary: monitoring.RUN_SUMMARY_SQL,
    monitoring.phase_times: monitoring.PHASE_TIMES_SQL,
    monitoring.watermark_stalls: monitoring.WATERMARK_STALLS_SQL,
    monitoring.offset_breaks: monitoring.OFFSET_BREAKS_SQL,
    monitoring.state_growth: monitoring.STATE_GROWTH_SQL,
    monitoring.batch_costs: monitoring.BATCH_COSTS_SQL,
    word_counts.sliding_counts: word_counts.SLIDING_COUNTS_SQL,
    word_counts.tumbling_counts: word_counts.TUMBLING_COUNTS_SQL,
    word_counts.final_counts: word_counts.FINAL_COUNTS_SQL,
    word_counts.upserted_counts: word_counts.SLIDING_COUNTS_SQL,
    word_reports.top_words: word_reports.TOP_WORDS_SQL,
    word_reports.trending_words: word_reports.TRENDING_WORDS_SQL,
    word_reports.pair_counts: word_reports.PAIR_COUNTS_SQL,
    word_reports.vocabulary_growth: word_reports.VOCABULARY_GROWTH_SQL,
    zip_traffic.from_live_topic: zip_traffic.WINDOW_COUNTS_SQL,
    zip_traffic.window_counts: zip_traffic.WINDOW_COUNTS_SQL,
    zip_traffic.final_window_counts: zip_traffic.FINAL_WINDOW_COUNTS_SQL,
    zip_traffic.window_count_changes: zip_traffic.WINDOW_COUNT_CHANGES_SQL,
    zip_traffic.compacted_count_changes: zip_traffic.COMPACTED_COUNT_CHANGES_SQL,
    zip_traffic.window_counts_without_late_rows: zip_traffic.ON_TIME_WINDOW_COUNTS_SQL,
    zip_traffic.counts_by_hit_time: zip_traffic.COUNTS_BY_HIT_TIME_SQL,
    zip_traffic.rolled_up_counts: zip_traffic.ROLLED_UP_COUNTS_SQL,
    zip_traffic.daily_totals: zip_traffic.DAILY_TOTALS_SQL,
    zip_traffic.top_zips: zip_traffic.TOP_ZIPS_SQL,
    zip_traffic.spikes: zip_traffic.SPIKES_SQL,
    zip_traffic.silences: zip_traffic.SILENCES_SQL,
}


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Run the selected plans concurrently, since one plan on small data leaves most cores idle."""
    tests = (test for test in request.session.items if test.module is request.module)
    selected_plans = dict.fromkeys(test.callspec.params["plan"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {plan: pool.submit(plan, spark, data_dir) for plan in selected_plans}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(runs, data_dir, plan):
    assert_same_table(runs[plan].result(), query(data_dir, SQL_BY_PLAN[plan]))
