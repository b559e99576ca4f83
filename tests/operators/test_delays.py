import numpy as np

from tests.support import at, create_df, collect_sorted_rows
from tideway.functions.clock import SECOND
from tideway.operators.delays import weighted_delays


def test_hot_key_yields_bounded_weighted_sample_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    cause_times = np.append(rng.integers(0, 200_000_000, 6000), [155_000_000] * 500)
    effect_times = np.append(rng.integers(0, 200_000_000, 300), [165_000_000] * 2)
    events = [
        (1, at(micros / 1e6), is_effect)
        for is_effect, times in ((False, cause_times), (True, effect_times))
        for micros in times
    ]
    events = create_df(
        spark, [*events, (2, at(5), True)], "key int, time timestamp, effect boolean"
    )
    sampled = weighted_delays(events, "key", "time", "effect", 10 * SECOND, strata=20)
    delays, weights = np.array(collect_sorted_rows(sampled.drop("time"))).T

    exact = np.subtract.outer(effect_times, cause_times).ravel()
    exact = np.sort(exact[(exact >= 0) & (exact <= 10_000_000)])
    assert len(delays) <= 20 * len(effect_times)
    assert weights.sum() == len(exact)
    assert set(delays) <= set(exact)
    for bound in range(0, 10_000_001, 500_000):
        assert (
            abs(weights[delays <= bound].sum() - np.sum(exact <= bound))
            < len(exact) / 20
        )
