import pytest

from tests.support import at, create_df, collect_sorted_rows
from tideway.functions.clock import SECOND
from tideway.operators.sessions import activity_spans, sessionize_spans
from tideway.operators.windows import TimeWindows, count_in_windows

SCHEMA = "key string, time timestamp"


def test_window_includes_start_and_excludes_end(spark):
    df = create_df(spark, [(None, at(0)), (None, at(4.999)), (None, at(10))], SCHEMA)
    assert collect_sorted_rows(
        count_in_windows(df, "time", TimeWindows(10 * SECOND, 5 * SECOND), ["key"])
    ) == [
        (at(-5), at(5), None, 2),
        (at(0), at(10), None, 2),
        (at(5), at(15), None, 1),
        (at(10), at(20), None, 1),
    ]


def test_supports_window_size_not_divisible_by_slide(spark):
    df = create_df(spark, [(str(second), at(second)) for second in range(4)], SCHEMA)
    counts = count_in_windows(df, "time", TimeWindows(10 * SECOND, 3 * SECOND), ["key"])
    assert collect_sorted_rows(counts.groupBy("key").count()) == [
        ("0", 4),
        ("1", 3),
        ("2", 3),
        ("3", 4),
    ]


@pytest.mark.parametrize(("size", "slide"), [(5, 10), (0, 0), (10, 0), (10, -1)])
def test_rejects_invalid_windows(size, slide):
    with pytest.raises(ValueError, match="slide"):
        TimeWindows(size * SECOND, slide * SECOND)


def test_session_ends_only_when_gap_is_exceeded(spark):
    gap = 30 * SECOND
    times = (0, 0, 29, 59, 89.001, 100, 500)
    df = create_df(spark, [("a", at(time)) for time in times] + [("b", at(75))], SCHEMA)
    assert collect_sorted_rows(
        sessionize_spans(activity_spans(df, "key", "time", gap), "key", gap)
    ) == [
        ("a", at(0), at(59), 4),
        ("a", at(89.001), at(100), 2),
        ("a", at(500), at(500), 1),
        ("b", at(75), at(75), 1),
    ]
