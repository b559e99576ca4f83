from tests.support import at, collect_sorted_rows
from tideway.functions.clock import MINUTE
from tideway.operators.windows import TimeWindows, count_in_windows
from tideway.streaming.job import ZERO_INTERVAL
from tideway.streaming.leaderboard import start_leaderboard
from tideway.streaming.surges import SurgeRule, start_surge_alerts

SCHEMA = "key string, time timestamp"


def events(keys, minute=0):
    return [(key, at(60 * minute)) for key in keys]


def test_key_outside_top_n_can_reach_first_rank(new_feed, folder):
    source = new_feed(SCHEMA)
    counts_df = count_in_windows(source.stream, "time", TimeWindows(MINUTE), ["key"])
    with start_leaderboard(counts_df, "key", 2, folder, ZERO_INTERVAL) as job:
        snapshots = []
        for _ in source.deliver(events("bbaac"), events("cc")):
            job.catch_up()
            snapshots.append(collect_sorted_rows(job.read().drop("window_start")))
    assert snapshots == [[(1, "a", 2), (2, "b", 2)], [(1, "c", 3), (2, "a", 2)]]


def test_late_rows_update_or_retract_surge_alerts(new_feed, folder):
    source = new_feed(SCHEMA)
    rule = SurgeRule(MINUTE, lookback=1, min_count=3, factor=2)
    with start_surge_alerts(
        source.stream, "time", "key", rule, folder, ZERO_INTERVAL
    ) as job:
        alerts = []
        for _ in source.deliver(events("zzz") + events("aaabbbcc", 1), events("abb")):
            job.catch_up()
            alerts.append(collect_sorted_rows(job.read()))
    assert alerts == [[(at(60), "a", 3, 0), (at(60), "b", 3, 0)], [(at(60), "a", 3, 1)]]
