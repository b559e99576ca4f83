from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col

from tests.support import create_df, collect_sorted_rows
from tideway.functions import clock


def test_floor_div_is_exact_for_negative_and_large_numbers(spark):
    numbers = [-(2**62) - 1, -7, -1, 0, 6, 7, 2**62 + 1]
    df = create_df(spark, [(number,) for number in numbers], "n bigint")
    quotients_df = df.select("n", clock.floor_div(col("n"), 7))
    assert collect_sorted_rows(quotients_df) == [
        (number, number // 7) for number in numbers
    ]


def test_time_buckets_and_days_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2025, 3, 31, 23, 59, 59, tzinfo=UTC),
        datetime(2025, 4, 1, tzinfo=UTC),
    ]
    df = create_df(spark, [(ts,) for ts in timestamps], "t timestamp")
    assert collect_sorted_rows(
        df.select(clock.slot_start("t", clock.HOUR), clock.utc_day("t"))
    ) == [
        (ts.replace(minute=0, second=0, microsecond=0), f"{ts:%Y-%m-%d}")
        for ts in timestamps
    ]


def test_millis_between_rounds_down(spark):
    start = datetime(2025, 1, 1, tzinfo=UTC)
    intervals = [
        (start, start + timedelta(microseconds=micros)) for micros in (-1, 0, 999, 1000)
    ]
    df = create_df(spark, intervals, "a timestamp, b timestamp")
    assert collect_sorted_rows(df.select(clock.millis_between("a", "b"))) == [
        (-1,),
        (0,),
        (0,),
        (1,),
    ]


def test_to_interval_string_preserves_fractional_seconds():
    assert clock.to_interval_string(3 * clock.HOUR) == "10800 seconds"
    assert (
        clock.to_interval_string(timedelta(milliseconds=1500)) == "1500000 microseconds"
    )
