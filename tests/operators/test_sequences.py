import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, in_order, collect_sorted_rows
from tideway.functions.clock import floor_div
from tideway.operators.sequences import Sequences

SCHEMA = "key string, position bigint, value bigint"


@pytest.fixture(params=[1, 9, 1000], ids="blocks of {}".format)
def sequences(request, spark):
    return Sequences(["key"], ["position"], floor_div(col("position"), request.param))


@pytest.fixture
def rows():
    rng, rows, value = random.Random(5), [], 0
    for key in "ab":
        for position in sorted(rng.sample(range(-50, 200), 120)):
            value = rng.randrange(3) if rng.random() < 0.4 else value
            rows.append((key, position, value))
    return rows


def get_preceding_values(rows, key, position):
    return [value for k, p, value in rows if k == key and p < position]


def test_running_aggregates_carry_across_blocks(spark, sequences, rows):
    df = create_df(spark, rows, SCHEMA)
    assert collect_sorted_rows(sequences.sum_before(df, total="value")) == [
        (*row, sum(get_preceding_values(rows, *row[:2]))) for row in rows
    ]
    assert collect_sorted_rows(sequences.max_before(df, peak="value")) == [
        (*row, max(get_preceding_values(rows, *row[:2]), default=None)) for row in rows
    ]


def test_finds_previous_row_across_multiple_blocks(spark, sequences, rows):
    result = sequences.with_previous(create_df(spark, rows, SCHEMA), "value")
    assert collect_sorted_rows(
        result.selectExpr("key", "position", "previous.value")
    ) == [
        (key, position, [None, *get_preceding_values(rows, key, position)][-1])
        for key, position, _ in rows
    ]


def test_merges_runs_across_blocks(spark, sequences, rows):
    runs = (list(run) for _, run in groupby(rows, lambda row: (row[0], row[2])))
    result = sequences.runs(create_df(spark, rows, SCHEMA), "value", total="position")
    assert collect_sorted_rows(result) == in_order(
        (
            run[0][0],
            run[0][2],
            run[0][1],
            run[-1][1],
            len(run),
            sum(row[1] for row in run),
        )
        for run in runs
    )
