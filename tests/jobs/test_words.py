import random
import re
from collections import defaultdict

import pytest

from tests.support import (
    assert_same_rows,
    at,
    create_df,
    query,
    collect_sorted_rows,
    write_tables,
)
from tideway.jobs.words.counts import start_word_counts, start_word_totals
from tideway.jobs.words.topics import topic_shares
from tideway.jobs.words.vocabulary import start_vocabulary_growth
from tideway.plans import word_reports
from tideway.plans.sql_parts import WORDS_CTE, slot
from tideway.sources import schemas
from tideway.streaming.job import ZERO_INTERVAL, AVAILABLE_NOW


@pytest.fixture(scope="module")
def large_vocabulary(spark, tmp_path_factory):
    """Write synthetic text whose hourly word cardinality exceeds every sketch's capacity."""
    rng = random.Random(3)

    def generate_word():
        return f"w{int(2 ** rng.uniform(0, 24))}"

    lines = [
        (" ".join(generate_word() for _ in range(20)), at(i / 3)) for i in range(10_000)
    ]
    return write_tables(tmp_path_factory.mktemp("words"), text_lines=lines)


def check_vocabulary_size(spark, data_dir):
    estimated = collect_sorted_rows(word_reports.vocabulary_size(spark, data_dir))
    exact = collect_sorted_rows(query(data_dir, word_reports.EXACT_VOCABULARY_SIZE_SQL))
    assert estimated == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    ]


def check_dominant_words(spark, data_dir):
    reported = collect_sorted_rows(word_reports.dominant_words(spark, data_dir))
    exact = collect_sorted_rows(query(data_dir, word_reports.HOURLY_WORD_COUNTS_SQL))
    exact_counts = {row[:2]: row[2:] for row in exact}
    heavy_hitters = {
        key for key, (total, count) in exact_counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters <= {row[:2] for row in reported}
    for hour, word, total_words, estimate in reported:
        total, count = exact_counts[hour, word]
        assert total_words == total and count >= 0.004 * total
        assert abs(estimate - count) <= 0.001 * total


@pytest.mark.parametrize("check", [check_vocabulary_size, check_dominant_words])
class TestSketchErrorBounds:
    def test_on_small_tables(self, spark, data_dir, check):
        check(spark, data_dir)

    def test_on_a_large_vocabulary(self, spark, large_vocabulary, check):
        check(spark, large_vocabulary)


def test_word_counts_sort_all_rows_and_print_only_top_rows(lines, folder, capsys):
    lines.add([("tide", at(second)) for second in range(400, 0, -10)])
    counts = start_word_counts(lines.stream, folder, 10, trigger=AVAILABLE_NOW).wait()
    starts = counts.toArrow()["window_start"].to_pylist()
    assert starts == [at(second) for second in range(10, 410, 10)]
    assert capsys.readouterr().out.count("|tide|") == 25


def test_slide_longer_than_window_raises_before_query_starts(spark, lines, folder):
    with pytest.raises(ValueError, match="longer than the window"):
        start_word_counts(lines.stream, folder, 5, 10)
    assert not spark.streams.active


def test_word_totals_accumulate_across_windows_and_batches(lines, folder):
    batches = lines.deliver([("a  b", at(0))], [("a", at(1)), ("a", at(100))])
    assert collect_sorted_rows(
        start_word_totals(lines.stream, folder).follow(batches)
    ) == [
        ("a", 3),
        ("b", 1),
    ]


def test_late_data_updates_word_first_seen_time(lines, folder):
    batches = lines.deliver([("a b", at(120)), ("a", at(180))], [("b c", at(0))])
    growth = start_vocabulary_growth(lines.stream, folder, ZERO_INTERVAL).follow(
        batches
    )
    assert collect_sorted_rows(growth) == [
        (at(0), 2, 2),
        (at(120), 1, 3),
        (at(180), 0, 3),
    ]


def test_textrank_matches_reference_power_iteration(spark, data_dir):
    adjacency = defaultdict(set)
    for first, second in collect_sorted_rows(
        query(data_dir, word_reports.NEIGHBOURING_WORDS_SQL)
    ):
        adjacency[first].add(second)
        adjacency[second].add(first)

    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(10):
        contributions = {
            word: scores[word] / len(adjacency[word]) for word in adjacency
        }
        scores = {
            word: 0.15 / len(adjacency) + 0.85 * sum(map(contributions.get, neighbours))
            for word, neighbours in adjacency.items()
        }
    expected = [
        (word, len(adjacency[word]), scores[word]) for word in sorted(adjacency)
    ]
    assert_same_rows(
        collect_sorted_rows(word_reports.central_words(spark, data_dir)), expected
    )


@pytest.mark.parametrize("theme_words", [10, 2000])
def test_recovers_synthetic_topics_and_excludes_stop_words(spark, theme_words):
    rng = random.Random(5)
    topics = ("sea", "town", "sky")

    def generate_line(topic):
        word_pools = rng.choices(
            [(topic, theme_words), ("and", 10)], k=9 + theme_words // 20
        )
        return " ".join(f"{stem}{rng.randrange(size)}" for stem, size in word_pools)

    topic_by_start = {300 * window: topics[window // 4 % 3] for window in range(24)}
    lines = [
        (generate_line(topic), at(start + n))
        for start, topic in topic_by_start.items()
        for n in range(60)
    ]
    shares = topic_shares(create_df(spark, lines, schemas.TEXT_LINES), topics=6)

    dominant_topics = collect_sorted_rows(
        shares.filter("share > 0.5").select("window_start", "top_words")
    )
    actual = [
        (start, set(re.findall("[a-z]+", words))) for start, words in dominant_topics
    ]
    assert actual == [(at(start), {topic}) for start, topic in topic_by_start.items()]


@pytest.mark.parametrize("windows", [0, 1, 3])
def test_constant_text_has_topic_shares_in_every_window(spark, windows):
    lines = [("high tide 🌊", at(300 * window)) for window in range(windows)] * 20
    shares = topic_shares(create_df(spark, lines, schemas.TEXT_LINES), iterations=2)
    totals = collect_sorted_rows(shares.groupBy("window_start").sum("share"))
    assert_same_rows(totals, [(at(300 * window), 1.0) for window in range(windows)])


def test_topic_shares_sum_to_one_and_are_deterministic(spark, data_dir):
    shares = collect_sorted_rows(word_reports.themes(spark, data_dir))
    totals = defaultdict(float)
    for start, _, share, _ in shares:
        totals[start] += share
    windows_sql = (
        f"WITH {WORDS_CTE} SELECT DISTINCT {slot('line_time', 300)} FROM words"
    )
    assert [(start,) for start in totals] == collect_sorted_rows(
        query(data_dir, windows_sql)
    )
    assert all(total == pytest.approx(1) for total in totals.values())
    assert_same_rows(collect_sorted_rows(word_reports.themes(spark, data_dir)), shares)
