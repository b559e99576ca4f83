"""Micro-batch tests for the topic's streaming jobs. The malformed payloads are synthetic."""

import pytest

from tests.support import at, delete_last_commit, make_message, collect_sorted_rows
from tideway.jobs.hits.topic import start_topic_job
from tideway.streaming.job import AVAILABLE_NOW

HIT = {"zip": "02139", "hittime": "2025-03-31 18:00:00", "visitor": "ann"}


@pytest.fixture
def run(topic, folder):
    """Return a helper that adds messages and runs a job from its checkpoint until caught up."""

    def add_messages_and_run(output, *messages):
        topic.add(messages)
        return start_topic_job(topic.stream, folder, output, AVAILABLE_NOW).wait()

    return add_messages_and_run


def test_rejects_unknown_output(run):
    with pytest.raises(ValueError, match="unknown output"):
        run("printer")


def test_console_row_limit_does_not_truncate_counts(run, capsys):
    counts_df = run(
        "counts", *(make_message(n, 0, {"zip": f"zip{n}"}) for n in range(20))
    )
    assert counts_df.count() == 40
    assert capsys.readouterr().out.count("|1    |") == 25


def test_quarantine_stores_raw_payload_once_after_batch_retry(run, folder):
    run("validated", make_message(0, 0, HIT), make_message(1, 0, b"\xff{"))
    delete_last_commit(f"{folder}/validated")
    assert collect_sorted_rows(
        run("validated").select("area", "status", "raw_payload")
    ) == [
        ("archive", "ok", None),
        ("quarantine", "not_object", b"\xff{"),
    ]


def test_deduplicates_message_resent_hours_later(run):
    run("deduplicated", make_message(0, 0, HIT), make_message(1, 4 * 3600, HIT))
    hits_df = run(
        "deduplicated",
        make_message(2, 0, HIT),
        make_message(3, 0, HIT | {"visitor": "bo"}),
    )
    assert collect_sorted_rows(hits_df.select("msg_time")) == [
        (at(0),),
        (at(0),),
        (at(4 * 3600),),
    ]


def test_daily_totals_count_retried_batch_once(run, folder):
    run("daily-totals", make_message(0, 0, HIT), make_message(0, 0, HIT))
    delete_last_commit(f"{folder}/daily-totals")
    totals_df = run(
        "daily-totals",
        make_message(1, 90_000, HIT | {"hittime": "2025-03-31 17:00:00"}),
    )
    assert collect_sorted_rows(totals_df) == [
        ("02139", "2025-03-31", 2, at(-3600), at(0))
    ]


def test_inactivity_alert_fires_before_zip_traffic_resumes(run):
    assert (
        collect_sorted_rows(
            run("silences", make_message(0, 0, HIT), make_message(1, 300, None))
        )
        == []
    )
    assert collect_sorted_rows(run("silences", make_message(2, 301, None))) == [
        ("02139", at(0), None)
    ]
    assert collect_sorted_rows(run("silences", make_message(3, 400, HIT))) == [
        ("02139", at(0), at(400))
    ]


def test_late_hit_merges_two_sessions(run):
    assert (
        run("sessions", make_message(0, 0, HIT), make_message(1, 3600, HIT)).count()
        == 2
    )
    assert collect_sorted_rows(run("sessions", make_message(2, 1800, HIT))) == [
        ("ann", at(0), at(3600), 3)
    ]
