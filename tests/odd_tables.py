"""Small edge-case tables with nulls, duplicates, ties and boundary values.

All data, including the corrupt payloads, is synthetic.
"""

import random
from datetime import UTC, datetime
from itertools import cycle
from pathlib import Path

from tests.support import START, make_ad_rows, at, make_message, write_tables

HOUR = 3600

# Events cluster in a few short time ranges that cross hour and replay batch boundaries.
_TIME_RANGE_STARTS = (0, 1200, HOUR - 30, 3 * HOUR - 30)
_DELAYS = (0, 0, 0, 0, 1, 10, 11, 700, 3 * HOUR, -2)

EDGE_CASE_PAYLOADS = (
    None,
    b"",
    b"  ",
    b"null",
    b"keep alive",
    b'[{"zip": "02139"}]',
    b'{"zip": "02139"',
    b'{"zip": "02139"} and more',
    b"{'zip': '02139'}",
    b'{"zip": "02139", "page": "\xff\xfe"}',
    b"{}",
    b' { "ZIP" : "02139", "shop" : { "zip" : "99999" } } ',
    b'{"zip": "\\u0030\\u00321", "hittime": 1743444000, "tags": [], "member": true}',
    b'{"zip": 2139, "hittime": "", "visitor": 7, "load_ms": 1.5}',
    b'{"zip": null, "hittime": null, "visitor": null}',
)
_ZIPS = (
    "02139",
    "02139",
    "02139",
    "10001",
    "10001",
    "",
    "N/A",
    " 10001",
    "a=b%2F:\n",
    "é" * 300,
)
# All messages in the second partition have null keys.
_KEYS = (b"02139", None, b"10001", None, b"", None, None, None)
_HIT_TIMES = (
    "2025-03-31 18:00:05",
    "2025-03-31 23:59:59.999",
    "2025-03-31T22:00:00-05:00",
    "2025-04-01T00:00:00Z",
    "2025-04-01",
    "2031-01-01T10:15",
    "1969-12-31 23:59:58",
    "2025-02-30 10:00:00",
    "yesterday",
)
_WORDS = (
    "tide",
    "tide",
    "tide",
    "Tide",
    "way,",
    "it's",
    "é",
    "e\u0301",
    "a\tb",
    "\uffee",
    "🌊",
    "",
)
_EDGE_CASE_LINES = (None, "", "   ", " lead", "trail  ", "a\u00a0b  c", "x" * 3000)


def write_edge_case_tables(output_dir: Path, wild_clocks: bool = False) -> str:
    """Write the tables. ``wild_clocks`` adds rows a year ahead, at the epoch and before it."""
    rng = random.Random(1)
    outlier_times = (
        (365 * 24 * HOUR, -START.timestamp(), -START.timestamp() - 0.001)
        if wild_clocks
        else ()
    )
    outlier_ads = make_ad_rows(*((1, time, 0) for time in outlier_times))
    outlier_hit = {"zip": "02139", "visitor": "ann"}
    outlier_messages = [
        make_message(-1 - i, time, outlier_hit, 0)
        for i, time in enumerate(outlier_times)
    ]
    return write_tables(
        output_dir,
        ad_impressions=_add_duplicates(
            rng, _generate_ad_events(rng, 260) + outlier_ads
        ),
        ad_clicks=_add_duplicates(
            rng,
            _generate_ad_events(rng, 120) + _generate_edge_case_clicks() + outlier_ads,
        ),
        counter_ticks=[
            (value, at(value / 5 + value // 300 * 30)) for value in range(900)
        ],
        customer=[(1, 7, "RETAIL"), (2, 8, None), (5, None, "")],
        documents=list(_generate_documents()),
        events=_add_duplicates(rng, [_generate_event(rng) for _ in range(120)]),
        nation=[(7, "PERU")],
        progress_reports=_add_duplicates(rng, list(_generate_progress_reports(rng))),
        text_lines=_add_duplicates(
            rng, _generate_lines(rng) + [("tide tide", at(t)) for t in outlier_times]
        ),
        topic_messages=_add_duplicates(rng, _generate_messages(rng) + outlier_messages),
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _moment(rng: random.Random) -> float:
    return (
        rng.choice(_TIME_RANGE_STARTS) + rng.randrange(60) + rng.choice((0, 0, 0.001))
    )


def _generate_ad_events(rng: random.Random, count: int) -> list[tuple]:
    events = []
    for _ in range(count):
        ad_id = rng.choice((1, 1, 1, 2, 3, 2**62, 0, -1, None))
        time = _moment(rng)
        arrival = max(time + rng.choice(_DELAYS), 0)
        events.append((ad_id, None if rng.random() < 0.05 else time, arrival))
    return make_ad_rows(*events)


def _generate_edge_case_clicks() -> list[tuple]:
    burst_on_unknown_ad = ((77, 1200 + second) for second in range(8))
    return make_ad_rows(*burst_on_unknown_ad, (2, -5, 0), (3, 2 * HOUR))


def _generate_messages(rng: random.Random) -> list[tuple]:
    pages = cycle(("/", "/", "/shop", "", None, "/\uffee", "/🌊"))

    def generate_hit() -> dict:
        visitor = rng.choice(("ann", "bo", "bo", ""))
        zip_code = rng.choice(_ZIPS)
        hittime = rng.choice(_HIT_TIMES)
        return dict(zip=zip_code, hittime=hittime, visitor=visitor, page=next(pages))

    sent = [
        (_moment(rng), payload)
        for payload in (*EDGE_CASE_PAYLOADS, *(generate_hit() for _ in range(300)))
    ]
    sent += [
        (time, {"zip": "77777", "visitor": "cy"}) for time in (100, 400, 2200, 4000.001)
    ]
    retried = rng.choices(sent, k=20)
    offsets = rng.sample(range(200_000), len(sent) + len(retried))
    messages = []
    for offset, (time, payload) in zip(offsets, sent + retried, strict=True):
        arrival = max(time + rng.choice(_DELAYS), 0)
        key = _KEYS[offset % len(_KEYS)]
        messages.append(make_message(offset, time, payload, arrival, offset % 2, key))
    return messages


def _generate_lines(rng: random.Random) -> list[tuple]:
    texts = [" ".join(rng.choices(_WORDS, k=rng.randrange(9))) for _ in range(150)]
    long_line = " ".join(f"word{i}" for i in range(40))
    rows = [(text, at(_moment(rng))) for text in (*texts, *_EDGE_CASE_LINES, long_line)]
    return [*rows, (None, at(-400))]


def _generate_documents():
    texts = (*_EDGE_CASE_LINES, "\ufeffmarked", "one\r\ntwo\rthree\n\nfour one", "one")
    for doc_id, text in enumerate(texts):
        yield doc_id, text, "en", "test", len(text or "")


def _generate_event(rng: random.Random) -> tuple:
    time = rng.choice((None, 0, 1, 3 * HOUR, 3 * HOUR + 1, 7 * HOUR))
    event_type = rng.choice(("view", "click", "View", None))
    return (
        rng.randrange(50),
        at(time),
        rng.choice((1, 2, -3, None)),
        event_type,
        None,
        None,
    )


def _generate_progress_reports(rng: random.Random):
    watermarks = (None, datetime(1970, 1, 1, tzinfo=UTC), at(0), at(5))
    for run in range(6):
        watermark, end_offset = None, None
        for batch_id in range(1 if run == 5 else 30):
            watermark = rng.choice(watermarks) if rng.random() < 0.25 else watermark
            input_rows = 0 if run == 4 else rng.choice((0, 10, 250, 10**9))
            duration = rng.choice((None, 0, 900, 25_000, 25_001))
            state_rows = batch_id if run == 0 else rng.choice((None, 5, 9))
            start_offset = (
                None
                if end_offset is None
                else end_offset + rng.choice((0, 0, 0, 4, -3))
            )
            end_offset = rng.choice((None, batch_id * 10, batch_id * 10))
            yield (
                f"query{run // 2}",
                f"run{run}",
                None,
                at(run % 2 * 8700 + batch_id * 300),
                batch_id,
                input_rows,
                None,
                None,
                rng.choice((None, *[{"trigger_execution": duration}] * 5)),
                None if watermark is None else {"watermark_time": watermark},
                rng.choice((None, [], *[[{"num_rows_total": state_rows}, None]] * 4)),
                rng.choice(
                    (
                        None,
                        *[
                            [
                                None,
                                {
                                    "start_offset": start_offset,
                                    "end_offset": end_offset,
                                },
                            ]
                        ]
                        * 5,
                    )
                ),
                None,
            )
