"""Start the topic's output jobs, individually by name or concurrently.

No output has a watermark by default. Producers set ``msg_time``, so a single clock running ahead
would advance the watermark and cause all subsequent messages to be treated as late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from tideway.jobs.hits import alerts, intake, zip_counts
from tideway.jobs.hits.archive import start_archive
from tideway.jobs.hits.archive_reports import reconcile
from tideway.jobs.hits.daily_totals import start_daily_totals
from tideway.jobs.hits.outgoing import start_republishing
from tideway.jobs.hits.visitors import start_visitor_sessions
from tideway.streaming.job import EVERY_25_SECONDS, Job, Trigger

OUTPUTS = {
    "counts": zip_counts.start_zip_counts,
    "archive": start_archive,
    "validated": intake.start_validation,
    "deduplicated": intake.start_deduplicated_hits,
    "sample": intake.start_sample,
    "daily-totals": start_daily_totals,
    "top-zips": zip_counts.start_top_zips,
    "spikes": alerts.start_spike_alerts,
    "silences": alerts.start_silence_alerts,
    "sessions": start_visitor_sessions,
    "republished": start_republishing,
}


def start_topic_job(
    messages: DataFrame,
    folder: str,
    output: str,
    trigger: Trigger = EVERY_25_SECONDS,
    **options,
) -> Job:
    """Start one of the ``OUTPUTS`` with the given ``options``, writing to ``<folder>/<output>``."""
    if output not in OUTPUTS:
        raise ValueError(f"unknown output {output!r}; choose from {tuple(OUTPUTS)}")
    return OUTPUTS[output](messages, f"{folder}/{output}", trigger, **options)


def start_counts_and_archive(
    messages: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_25_SECONDS,
    watermark: timedelta | None = None,
) -> Job:
    """Run the counts and archive outputs as one job. Reading it returns their reconciliation."""
    counts_job = start_topic_job(
        messages, folder, "counts", trigger, watermark=watermark, print_rows=0
    )
    try:
        archive_job = start_topic_job(messages, folder, "archive", trigger)
    except Exception:
        counts_job.stop()
        raise
    return Job(
        [*counts_job.queries, *archive_job.queries],
        lambda: reconcile(archive_job.read(), counts_job.read()),
    )
