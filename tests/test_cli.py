import pytest

from tests.support import (
    make_ad_rows,
    at,
    make_message,
    collect_sorted_rows,
    write_tables,
)
from tideway import cli
from tideway.jobs.hits.archive import read_archive
from tideway.streaming.progress import read_progress


@pytest.fixture
def data(spark, tmp_path):
    return write_tables(
        tmp_path,
        ad_impressions=make_ad_rows((1, 0), (2, 0), (3, 100)),
        ad_clicks=make_ad_rows((1, 8), (3, 100)),
        text_lines=[("high tide", at(1))],
        topic_messages=[make_message(0, 1, {"zip": "02139", "hittime": "2025-03-31"})],
    )


@pytest.fixture
def tideway(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda command: cli.main(command.split())


def test_ad_join_writes_output_and_records_progress(spark, tideway, data, folder):
    tideway(
        f"ad-join parquet outer --data {data} --folder {folder} --once --progress {folder}/log"
    )
    joined_df = spark.read.parquet(f"{folder}/outer-parquet/data")
    assert collect_sorted_rows(joined_df.select("impression_ad_id", "click_ad_id")) == [
        (1, 1),
        (2, None),
        (3, 3),
    ]
    assert collect_sorted_rows(
        read_progress(spark, f"{folder}/log").select("num_input_rows")
    ) == [(0,), (5,)]


def test_word_count_prints_windowed_counts(tideway, data, folder, capsys):
    tideway(f"word-count 10 5 --data {data} --folder {folder} --once")
    assert capsys.readouterr().out.count("|tide|1") == 2


def test_show_prints_stored_result_without_starting_job(tideway, data, folder, capsys):
    tideway(f"topic top-zips --data {data} --folder {folder} --show")
    assert "02139" not in capsys.readouterr().out
    tideway(f"topic top-zips --data {data} --folder {folder} --once")
    tideway(f"topic top-zips --data {data} --folder {folder} --show")
    assert capsys.readouterr().out.count("|02139|") == 2


def test_archive_write_and_maintenance_commands(spark, tideway, data, folder, capsys):
    tideway(f"topic archive --data {data} --folder {folder} --once")
    tideway(f"compact {folder}/archive --day 2025-03-31")
    tideway(f"reload-day {folder}/archive 2025-03-31 --data {data}")
    hits_df = read_archive(spark, f"{folder}/archive")
    assert collect_sorted_rows(hits_df) == [("02139", "2025-03-31", "2025-03-31")]
    capsys.readouterr()
    tideway(f"replaced archive {folder}/archive")
    (obsolete_path,) = capsys.readouterr().out.splitlines()
    assert "/archive/data/batch_id=0/zip=02139/" in obsolete_path


def test_lists_and_runs_plans(spark, tideway, data, folder, capsys):
    tideway("plans")
    assert "ad_reports.click_rates\n    Impressions, clicks" in capsys.readouterr().out
    tideway(f"run ad_reports.click_rates --data {data} --output {folder}")
    rates_df = spark.read.parquet(folder).select("ad_id", "click_rate")
    assert collect_sorted_rows(rates_df) == [(1, 1.0), (2, 0.0), (3, 1.0)]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("ad-join printer --folder {folder}", "invalid choice"),
        ("ad-join parquet sideways --folder {folder}", "invalid choice"),
        ("topic counts --folder {folder}", "give --data"),
        (
            "topic counts --mode append --data {data} --folder {folder}",
            "needs a watermark",
        ),
        (
            "topic archive --watermark 5 --data {data} --folder {folder}",
            "takes no --watermark",
        ),
        ("word-count 5 10 --data {data} --folder {folder}", "longer than the window"),
        ("run sql_parts.utc --data {data}", "no plan"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    tideway, data, folder, capsys, command, complaint
):
    with pytest.raises(SystemExit):
        tideway(command.format(data=data, folder=folder))
    assert complaint in capsys.readouterr().err
