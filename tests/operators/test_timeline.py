import random

import pytest
from pyspark.sql.functions import col

from tests.support import at, create_df, in_order, collect_sorted_rows
from tideway.functions.clock import SECOND
from tideway.operators.timeline import ZERO_OFFSET, Timeline

BACK, AHEAD = 3 * SECOND, 2 * SECOND


def test_window_aggregates_span_block_boundaries(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aab"), at(rng.randrange(800) / 2), rng.randrange(3))
        for _ in range(900)
    ]
    timeline = Timeline("key", "time", BACK, AHEAD)
    result = timeline.measure(
        create_df(spark, rows, "key string, time timestamp, amount int"),
        before=timeline.total("amount", -BACK, -SECOND),
        after=timeline.total("amount", ZERO_OFFSET, AHEAD),
        last_zero=timeline.latest(col("amount") == 0),
        next_zero=timeline.earliest(col("amount") == 0),
    )

    def get_rows_between(key, start, end):
        return [
            (time, amount)
            for k, time, amount in rows
            if k == key and start <= time <= end
        ]

    assert collect_sorted_rows(result) == in_order(
        (
            key,
            time,
            amount,
            sum(n for _, n in get_rows_between(key, time - BACK, time - SECOND)),
            sum(n for _, n in get_rows_between(key, time, time + AHEAD)),
            max(
                (t for t, n in get_rows_between(key, time - BACK, time) if n == 0),
                default=None,
            ),
            min(
                (t for t, n in get_rows_between(key, time, time + AHEAD) if n == 0),
                default=None,
            ),
        )
        for key, time, amount in rows
    )


def test_rejects_total_outside_configured_range():
    with pytest.raises(ValueError, match="reach"):
        Timeline("key", "time", back=BACK).total("amount", ZERO_OFFSET, AHEAD)
