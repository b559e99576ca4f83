"""Regression tests for the ad join against two live runs on rate sources at five rows per second.

Start times, batch sizes, sampled ads, watermarks and emitted unmatched impressions are the values
observed in those runs.
"""

from datetime import datetime, timedelta
from typing import NamedTuple

import pytest

from tests.support import collect_sorted_rows
from tideway.jobs.ads.feeds import RATE_SOURCE_SALTS
from tideway.jobs.ads.join import start_ad_join
from tideway.streaming.job import AVAILABLE_NOW

TICK, LAG = timedelta(milliseconds=200), 40


class RecordedRun(NamedTuple):
    first_impression: str
    first_click_tick: str
    shown: list[range]
    clicked: list[list[int]]
    second_watermark: str
    released: range


RECORDED_RUNS = {
    "inner": RecordedRun(
        first_impression="2018-05-13T01:10:58.929Z",
        first_click_tick="2018-05-13T01:10:58.999Z",
        shown=[range(80), range(80, 205)],
        clicked=[[13, 22], [53, 69, 70, 79, 93, 102, 123, 131, 140, 144, 153]],
        second_watermark="2018-05-13T01:11:01.399Z",
        released=range(0),
    ),
    "outer": RecordedRun(
        first_impression="2018-05-13T06:37:29.950Z",
        first_click_tick="2018-05-13T06:37:30.061Z",
        shown=[range(125), range(125, 250)],
        clicked=[
            [27, 28, 37, 40, 47, 51, 64, 73, 74],
            [81, 84, 111, 147, 148, 157, 160, 167, 171, 184, 193, 194],
        ],
        second_watermark="2018-05-13T06:37:42.861Z",
        released=range(15),
    ),
}


@pytest.mark.parametrize("how", RECORDED_RUNS)
def test_join_output_and_watermark_match_recorded_run(impressions, clicks, folder, how):
    run = RECORDED_RUNS[how]
    trigger = AVAILABLE_NOW.without_closing_batch()

    def make_impression(ad):
        return ad, datetime.fromisoformat(run.first_impression) + ad * TICK

    def make_click(ad):
        return ad, datetime.fromisoformat(run.first_click_tick) + (ad + LAG) * TICK

    for shown_ids, clicked_ids in zip(run.shown, run.clicked, strict=True):
        impressions.add((*make_impression(ad), None) for ad in shown_ids)
        clicks.add((*make_click(ad), None) for ad in clicked_ids)
        streams = impressions.stream, clicks.stream
        job = start_ad_join(
            *streams, folder, "parquet", how, trigger=trigger, salts=RATE_SOURCE_SALTS
        )
        joined_df = job.wait()

    matched_rows = [
        (*make_impression(ad), *make_click(ad)) for batch in run.clicked for ad in batch
    ]
    assert (
        collect_sorted_rows(joined_df)
        == [(*make_impression(ad), None, None) for ad in run.released] + matched_rows
    )
    assert job.watermark() == datetime.fromisoformat(run.second_watermark)
