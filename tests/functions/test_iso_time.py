from datetime import datetime

from pyspark.sql.functions import col

from tests.support import create_df, collect_sorted_rows
from tideway.functions.iso_time import parse_iso_time

VALID = {
    "2025-03-31": "2025-03-31T00:00:00Z",
    "2025-03-31 18:30": "2025-03-31T18:30:00Z",
    "2025-03-31T18:30+01:00": "2025-03-31T17:30:00Z",
    "2025-03-31 18:30:05": "2025-03-31T18:30:05Z",
    "2025-03-31 18:30:05.25": "2025-03-31T18:30:05.25Z",
    "2025-03-31T18:30:05.123456789Z": "2025-03-31T18:30:05.123456Z",
    "2025-03-31T22:00:00-05:00": "2025-04-01T03:00:00Z",
    "2025-04-01T01:00:00+0530": "2025-03-31T19:30:00Z",
    "2025-04-01T01:00:00+02": "2025-03-31T23:00:00Z",
    "2024-02-29": "2024-02-29T00:00:00Z",
}
INVALID = (
    None,
    "",
    "now",
    "2025",
    "2025-03",
    "2025-3-1",
    "18:30:05",
    "1743444000",
    "2025-02-29",
    "2025-13-01",
    "2025-03-31 25:00:00",
    "2025-03-31 18:30:05 Europe/Paris",
    " 2025-03-31",
    "2025-03-31\n",
)


def parse_timestamps(spark, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_sorted_rows(df.select("text", parse_iso_time(col("text")))))


def test_parses_iso_formats_as_utc_unless_offset_is_given(spark):
    expected = {
        text: datetime.fromisoformat(utc_text) for text, utc_text in VALID.items()
    }
    assert parse_timestamps(spark, VALID) == expected


def test_returns_null_for_invalid_timestamps(spark):
    assert parse_timestamps(spark, INVALID) == dict.fromkeys(INVALID)
