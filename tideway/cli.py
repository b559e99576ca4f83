"""Run streaming jobs, maintenance tasks and plans from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tideway import plans
from tideway.jobs.ads import feeds
from tideway.jobs.ads.join import JOIN_TYPES, SINKS, start_ad_join
from tideway.jobs.hits import archive_upkeep
from tideway.jobs.hits.archive import ArchiveSnapshot
from tideway.jobs.hits.topic import OUTPUTS, start_topic_job
from tideway.jobs.words.counts import start_word_counts
from tideway.plans.inputs import estimate_ad_salts, read_ad_streams
from tideway.session import build_session
from tideway.sources import live
from tideway.sources.recorded import read_table, stream_table
from tideway.streaming.change_log import ChangeLog
from tideway.streaming.counts import MODES
from tideway.streaming.database import Database
from tideway.streaming.job import (
    ZERO_INTERVAL,
    EVERY_25_SECONDS,
    READ_ONLY,
    AVAILABLE_NOW,
    Job,
    Trigger,
)
from tideway.streaming.progress import ProgressRecorder
from tideway.streaming.tables import find_superseded_partition_dirs

Options = argparse.Namespace
JobStarter = Callable[[SparkSession, Options], Job]

_DATA_HELP = "folder of recorded tables"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        options.command(options)
    except ValueError as error:
        parser.error(str(error))


def get_available_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return plan functions keyed by qualified name, such as ``ad_reports.click_rates``."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and inspect.signature(function).return_annotation is DataFrame
            ):
                plans_by_name[f"{module_info.name}.{name}"] = function
    return plans_by_name


def _join_ads(spark: SparkSession, options: Options) -> Job:
    """Join ad impressions with clicks; without --data, generate both from a rate source."""
    if options.data:
        impressions_df, clicks_df = read_ad_streams(spark, options.data)
        salts = estimate_ad_salts(spark, options.data)
    else:
        impressions_df = feeds.impressions_from_rate_source(
            live.counter_ticks(spark, options.rate)
        )
        clicks_df = feeds.clicks_from_rate_source(
            live.counter_ticks(spark, options.rate)
        )
        salts = feeds.RATE_SOURCE_SALTS
    return start_ad_join(
        impressions_df,
        clicks_df,
        options.folder,
        options.sink,
        options.join,
        trigger=options.trigger,
        salts=salts,
        database=Database.from_settings(spark),
        writer=options.writer and options.writer(),
    )


def _follow_topic(spark: SparkSession, options: Options) -> Job:
    """Count, archive or monitor site hits; without --data, read the configured Kafka topic."""
    counting_options = _get_counting_options(options)
    if (
        unsupported := counting_options.keys()
        - inspect.signature(OUTPUTS[options.output]).parameters
    ):
        raise ValueError(f"the output {options.output} takes no --{min(unsupported)}")
    if options.data:
        messages_df = stream_table(spark, options.data, "topic_messages")
    elif topic := live.Topic.from_settings(spark):
        messages_df = live.topic_messages(spark, topic)
    else:
        raise ValueError(
            f"give --data, or set {live.TOPIC_CONF_PREFIX}servers and .name"
        )
    return start_topic_job(
        messages_df, options.folder, options.output, options.trigger, **counting_options
    )


def _count_words(spark: SparkSession, options: Options) -> Job:
    """Compute windowed word counts over a stream of text lines."""
    if options.socket:
        lines_df = live.stream_socket_lines(spark, *options.socket)
    elif options.text_files:
        lines_df = live.stream_text_file_lines(spark, options.text_files)
    else:
        lines_df = stream_table(spark, options.data, "text_lines")
    return start_word_counts(
        lines_df,
        options.folder,
        options.window,
        options.slide,
        trigger=options.trigger,
        **_get_counting_options(options),
    )


def _run_job(start: JobStarter, options: Options) -> None:
    spark = _session(options)
    with (
        ProgressRecorder(spark, options.progress) if options.progress else nullcontext()
    ):
        result_df = start(spark, options).wait()
    if options.trigger == READ_ONLY:
        result_df.show(truncate=False)


def _compact(options: Options) -> None:
    """Compact an archive's small files into fewer, larger files."""
    archive_upkeep.compact(_session(options), options.archive, options.day).show(
        truncate=False
    )


def _compact_log(options: Options) -> None:
    """Compact a job's change log to the latest entry per key and list obsolete directories."""
    change_log = ChangeLog.open(
        _session(options), f"{options.folder}/data", options.keys
    )
    for obsolete_dir in change_log.compact():
        print(obsolete_dir)


def _list_replaced(options: Options) -> None:
    """List superseded archive or table paths, which can be deleted once active readers finish."""
    spark = _session(options)
    if options.kind == "table":
        paths = find_superseded_partition_dirs(spark, options.path)
    else:
        files_df = ArchiveSnapshot(spark, options.path).replaced_files()
        paths = (row.file for row in files_df.toLocalIterator())
    for path in paths:
        print(path)


def _reload_day(options: Options) -> None:
    """Overwrite one day of an archive with a backfill from the recorded topic messages."""
    messages_df = read_table(_session(options), options.data, "topic_messages")
    archive_upkeep.reload_day(messages_df, options.archive, options.day)


def _list_plans(options: Options) -> None:
    """List the available plans with a summary of each."""
    for name, plan in get_available_plans().items():
        print(f"{name}\n    {inspect.getdoc(plan).splitlines()[0]}")


def _run_plan(options: Options) -> None:
    """Run a plan on recorded tables and print the result or write it to Parquet."""
    plan = get_available_plans().get(options.plan)
    if plan is None:
        raise ValueError(f"there is no plan {options.plan}; 'tideway plans' lists them")
    result_df = plan(_session(options), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _session(options: Options) -> SparkSession:
    return build_session(settings=dict(options.conf))


def _get_counting_options(options: Options) -> dict[str, object]:
    counting_options = {"mode": options.mode, "watermark": options.watermark}
    return {
        name: value for name, value in counting_options.items() if value is not None
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tideway", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, summary: str = ""
    ) -> argparse.ArgumentParser:
        summary = summary or command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        return subparser

    def add_job(
        name: str, start: JobStarter, trigger: Trigger
    ) -> argparse.ArgumentParser:
        job_parser = add_command(name, partial(_run_job, start), start.__doc__)
        _add_job_arguments(job_parser, trigger)
        return job_parser

    ads_parser = add_job("ad-join", _join_ads, EVERY_25_SECONDS)
    ads_parser.add_argument("sink", choices=SINKS)
    ads_parser.add_argument("join", choices=JOIN_TYPES, nargs="?", default="inner")
    ads_parser.add_argument("--data", help=_DATA_HELP)
    ads_parser.add_argument(
        "--writer",
        type=pkgutil.resolve_name,
        metavar="MODULE:NAME",
        help="makes the row writer",
    )
    ads_parser.add_argument(
        "--rate", type=int, default=5, help="ticks of the counter per second"
    )

    topic_parser = add_job("topic", _follow_topic, EVERY_25_SECONDS)
    topic_parser.add_argument("output", choices=OUTPUTS)
    topic_parser.add_argument("--data", help=_DATA_HELP)
    _add_counting_arguments(topic_parser)

    words_parser = add_job("word-count", _count_words, ZERO_INTERVAL)
    words_parser.add_argument("window", type=int, help="seconds")
    words_parser.add_argument(
        "slide", type=int, nargs="?", help="seconds; the window if left out"
    )
    _add_counting_arguments(words_parser)
    source_group = words_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--socket", type=_address, metavar="HOST:PORT")
    source_group.add_argument("--text-files", metavar="FOLDER")
    source_group.add_argument("--data", help=_DATA_HELP)

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("archive")
    compact_parser.add_argument(
        "--day", type=_day, action="append", help="all days if left out"
    )

    compact_log_parser = add_command("compact-log", _compact_log)
    compact_log_parser.add_argument(
        "folder", help="of a job that counts in update mode"
    )
    compact_log_parser.add_argument("keys", nargs="+", help="such as: window_start zip")

    replaced_parser = add_command("replaced", _list_replaced)
    replaced_parser.add_argument("kind", choices=("archive", "table"))
    replaced_parser.add_argument("path", help="the archive, or a job's folder 'data'")

    reload_day_parser = add_command("reload-day", _reload_day)
    reload_day_parser.add_argument("archive")
    reload_day_parser.add_argument("day", type=_day)
    reload_day_parser.add_argument("--data", required=True, help=_DATA_HELP)

    add_command("plans", _list_plans)
    run_parser = add_command("run", _run_plan)
    run_parser.add_argument("plan", help="such as ad_reports.click_rates")
    run_parser.add_argument("--data", required=True, help=_DATA_HELP)
    run_parser.add_argument("--output", help="new Parquet folder for the whole result")
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, trigger: Trigger) -> None:
    parser.add_argument(
        "--folder", required=True, help="for checkpoint and output; reuse resumes"
    )
    parser.add_argument(
        "--progress", metavar="FOLDER", help="store the report of every batch here"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", dest="trigger", type=_every, metavar="SECONDS", default=trigger
    )
    add_flag = partial(trigger_group.add_argument, dest="trigger", action="store_const")
    add_flag(
        "--once", const=AVAILABLE_NOW, help="stop when the input at hand is processed"
    )
    add_flag(
        "--show",
        const=READ_ONLY,
        help="print what the job has stored, and start nothing",
    )


def _add_counting_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--mode", choices=MODES, help="how the counts are kept")
    parser.add_argument(
        "--watermark", type=_seconds, metavar="SECONDS", help="wait for late rows"
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _every(text: str) -> Trigger:
    return Trigger(_seconds(text))


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _address(text: str) -> tuple[str, int]:
    host, port = text.rsplit(":", 1)
    return host, int(port)


def _day(text: str) -> str:
    return date.fromisoformat(text).isoformat()
