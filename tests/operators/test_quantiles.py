import math
import random
import statistics

from tests.support import create_df, collect_sorted_rows
from tideway.operators.quantiles import median, quantile, with_ranks


def test_histogram_quantiles_match_exact_quantiles(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randrange(40) for _ in range(size)) for size in (1, 2, 10, 101)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    histogram = (
        create_df(spark, rows, "key int, value int").groupBy("key", "value").count()
    )
    ranked = with_ranks(histogram, ["key"], "value", "count")
    assert collect_sorted_rows(
        ranked.groupBy("key").agg(median("value"), quantile("value", 0.9))
    ) == [
        (size, statistics.median(values), values[math.ceil(size * 9 / 10) - 1])
        for size, values in groups.items()
    ]
