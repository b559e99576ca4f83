import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, spark_partition_id, timestamp_seconds

from tests.support import (
    at,
    create_df,
    in_order,
    max_partition_fraction,
    get_query_plan,
    collect_sorted_rows,
    create_session_with_conf,
)
from tideway.functions.clock import SECOND
from tideway.operators.interval_join import (
    SaltConfig,
    JoinSide,
    interval_join,
    estimate_streaming_salts,
    estimate_batch_salts,
)
from tideway.session import temporary_settings
from tideway.streaming.job import AVAILABLE_NOW
from tideway.streaming.sinks import NO_COALESCE_SETTINGS, to_parquet

JOIN_INTERVAL = 10 * SECOND


def create_join_sides(spark, left, right):
    return (
        JoinSide(create_df(spark, left, "k bigint, t timestamp"), "k", "t"),
        JoinSide(create_df(spark, right, "rk bigint, rt timestamp"), "rk", "rt"),
    )


def generate_random_rows(seed, count):
    rng = random.Random(seed)
    seconds = [None, *range(40), *(second + 1e-6 for second in range(40))]
    return [
        (rng.choice((1, 1, 2, None)), at(rng.choice(seconds))) for _ in range(count)
    ]


def brute_force_interval_join(left, right, within, how):
    for key, time in left:
        matches = [
            (right_key, right_time)
            for right_key, right_time in right
            if key and time and right_time and key == right_key
            if time <= right_time <= time + within
        ]
        if how == "semi":
            yield from [(key, time)] * bool(matches)
        else:
            unmatched = [(None, None)] if how == "outer" else []
            yield from ((key, time, *right_row) for right_row in matches or unmatched)


@pytest.mark.parametrize("how", ["inner", "outer", "semi"])
@pytest.mark.parametrize(
    ("within", "salts"),
    [
        (JOIN_INTERVAL, SaltConfig()),
        (timedelta(0), SaltConfig(1)),
        (2.5 * SECOND, SaltConfig(1, {1: 7})),
        (2.5 * SECOND, SaltConfig(1, lanes={1: 9})),
        (0.5 * SECOND, SaltConfig(2, {1: 3}, {1: 5, 2: 2})),
    ],
    ids=["default", "instant", "hot key", "flood", "both"],
)
def test_interval_join_matches_brute_force(spark, how, within, salts):
    left = generate_random_rows(1, 150)
    right = generate_random_rows(2, 80)
    joined = interval_join(
        *create_join_sides(spark, left, right), within, how, salts=salts
    )
    assert collect_sorted_rows(joined) == in_order(
        brute_force_interval_join(left, right, within, how)
    )


def test_distinct_right_rows_are_salted_by_timestamp(spark):
    left = generate_random_rows(1, 150)
    right = list(set(generate_random_rows(2, 80)))
    left_side, right_side = create_join_sides(spark, left, right)
    distinct_right = replace(right_side, distinct=True)
    joined = interval_join(
        left_side, distinct_right, JOIN_INTERVAL, salts=SaltConfig(1, lanes={1: 9})
    )
    assert collect_sorted_rows(joined) == in_order(
        brute_force_interval_join(left, right, JOIN_INTERVAL, "inner")
    )
    assert "rand(" not in get_query_plan(joined)


def test_interval_bounds_are_inclusive(spark):
    right = [(1, at(seconds)) for seconds in (4.999999, 5, 15, 15.000001)]
    joined = interval_join(
        *create_join_sides(spark, [(1, at(5))], right), JOIN_INTERVAL
    )
    assert collect_sorted_rows(joined.select("rt")) == [(at(5),), (at(15),)]


@pytest.mark.parametrize("second", ["id", "0"], ids=["one key", "copies of one row"])
def test_hot_key_is_spread_across_partitions(spark, second):
    session = create_session_with_conf(
        spark,
        {
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    )
    df = session.range(0, 4000, 1, 16).select(
        expr("id DIV 4000").alias("k"), timestamp_seconds(expr(second)).alias("t")
    )
    right = JoinSide(df.limit(1).toDF("rk", "rt"), "rk", "rt")
    joined = interval_join(
        JoinSide(df, "k", "t"),
        right,
        JOIN_INTERVAL,
        "outer",
        salts=SaltConfig(1, {0: 16}),
    )
    assert max_partition_fraction(joined) < 0.2


@pytest.mark.parametrize("streaming", [False, True], ids=["tables", "streams"])
@pytest.mark.parametrize(
    ("how", "rows"), [("inner", 100_000), ("outer", 100_001), ("semi", 1)]
)
def test_skewed_right_side_is_spread_across_partitions(
    spark, new_feed, folder, how, rows, streaming
):
    left_source = new_feed("k bigint, t timestamp")
    right_source = new_feed("rk bigint, rt timestamp")
    left_source.add([(1, at(0)), (1, at(6)), (2, at(900))])
    right_source.add(
        [(1, at(i % 5000 / 1000)) for i in range(100_000)] + [(2, at(900))]
    )
    left = JoinSide(left_source.table, "k", "t")
    right = JoinSide(right_source.table, "rk", "rt")
    salts = estimate_batch_salts(left, JOIN_INTERVAL, right)
    if streaming:
        left = JoinSide(left_source.stream, "k", "t")
        right = JoinSide(right_source.stream, "rk", "rt")
    joined = interval_join(
        left, right, JOIN_INTERVAL, how, JOIN_INTERVAL, SaltConfig(1, lanes=salts.lanes)
    )
    joined = joined.withColumn("task", spark_partition_id())
    if streaming:
        joined = to_parquet(joined, folder, AVAILABLE_NOW).wait()
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        rows_per_task = [
            count
            for _, count in collect_sorted_rows(
                joined.filter("k = 1").groupBy("task").count()
            )
        ]
    assert sum(rows_per_task) == rows
    assert max(rows_per_task) < 60_000


@pytest.mark.parametrize(
    ("key", "named"), [("k", int), ("concat('ad ', k)", "ad {}".format)]
)
def test_only_hot_keys_get_extra_salts(spark, key, named):
    session = create_session_with_conf(spark, {"spark.sql.shuffle.partitions": 100})
    # Keys 7 and 8 each hold a third of the rows: 7 spans the time range, 8 has a single timestamp.
    df = session.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN 8 ELSE -id END AS k",
        "timestamp_seconds(IF(k = 8, 0, id)) AS t",
    )
    history = JoinSide(df.withColumn("k", expr(key)), "k", "t")
    assert estimate_streaming_salts(history) == SaltConfig(
        1, {named(7): 100, named(8): 100}
    )
    assert estimate_batch_salts(history, JOIN_INTERVAL) == SaltConfig(
        1, {named(8): 100}
    )
    assert estimate_batch_salts(
        JoinSide(df.limit(0), "k", "t"), JOIN_INTERVAL
    ) == SaltConfig(1)


def test_null_keys_are_spread_and_replicated_rows_are_not_broadcast(spark):
    session = create_session_with_conf(spark, {"spark.sql.adaptive.enabled": False})
    null_key_df = session.range(0, 6400, 1, 64).selectExpr(
        "nullif(id, id) AS k", "now() AS t"
    )
    _, right = create_join_sides(session, [], [(1, at(0))])
    joined = interval_join(
        JoinSide(null_key_df, "k", "t"),
        right,
        JOIN_INTERVAL,
        "outer",
        salts=SaltConfig(1),
    )
    assert "Broadcast" not in get_query_plan(joined)
    assert max_partition_fraction(joined) < 0.4


def test_rejects_invalid_arguments(spark):
    left, right = create_join_sides(spark, [], [])
    with pytest.raises(ValueError, match="unknown join type"):
        interval_join(left, right, JOIN_INTERVAL, "full")
    with pytest.raises(ValueError, match="negative"):
        interval_join(left, right, -JOIN_INTERVAL)
    with pytest.raises(ValueError, match="at least one salt"):
        SaltConfig(1, {5: 0})
