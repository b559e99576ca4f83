"""Skew-resistant interval join: match rows to later rows with the same key within a time limit."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    create_map,
    explode,
    floor,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tideway.functions.clock import MICROSECOND, interval_literal, time_bucket_index
from tideway.functions.sketches import frequent_items
from tideway.operators.windows import with_watermark
from tideway.session import get_shuffle_partitions

_SPARK_JOIN_TYPES = {"inner": "inner", "outer": "left_outer", "semi": "left_semi"}
# Several groups can hash to the same task, so each must be a fraction of a task's target load.
_GROUPS_PER_TASK = 3
# Each lane replicates all of the key's left rows, which isn't worth it below this many right rows.
_MIN_LANE_ROWS = 1000
_PARTITION_KEYS = ("slice", "salt", "lane")


@dataclass(frozen=True)
class JoinSide:
    """One input of the join, with the names of its join key and event time columns.

    Set ``distinct`` if rows are unique by key and time. Otherwise, skewed right rows are split by
    row position, so a retried task must read them in the same order, as it does from a source.
    """

    rows: DataFrame
    key: str
    time: str
    distinct: bool = False

    @property
    def can_match(self) -> Column:
        return col(self.key).isNotNull() & col(self.time).isNotNull()


@dataclass(frozen=True)
class SaltConfig:
    """Salting settings: how many groups to split each key's rows into per time slice.

    Salts split the left rows, and each salt replicates the key's right rows. The default guards
    against unknown hot keys; listing known hot keys in ``by_key`` lets all other keys use a single
    salt. ``lanes`` are the right-side equivalent of salts, for keys with bursts of right rows.
    """

    default: int = 4
    by_key: Mapping[int | str, int] = field(default_factory=dict)
    lanes: Mapping[int | str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if min([self.default, *self.by_key.values(), *self.lanes.values()]) < 1:
            raise ValueError("every key needs at least one salt and one lane")

    def of(self, key_col: str) -> Column:
        return _look_up(self.by_key, key_col, self.default)

    def lanes_of(self, key_col: str) -> Column:
        return _look_up(self.lanes, key_col, 1)


DEFAULT_SALTS = SaltConfig()


def estimate_streaming_salts(
    left: JoinSide, right: JoinSide | None = None
) -> SaltConfig:
    """Estimate salts for a streaming join from static data with the same key distribution.

    A micro-batch spans only a few time slices, so a key needs salts in proportion to its traffic.
    """
    lanes = _estimate_key_splits(right, lit(0), _MIN_LANE_ROWS) if right else {}
    return SaltConfig(1, _estimate_key_splits(left, lit(0)), lanes)


def estimate_batch_salts(
    left: JoinSide, within: timedelta, right: JoinSide | None = None
) -> SaltConfig:
    """Estimate salts for joining static data in one or a few batches.

    Time slicing already distributes a hot key, unless its rows are concentrated in one slice.
    """
    lanes = (
        _estimate_key_splits(right, _time_slice(right.time, within), _MIN_LANE_ROWS)
        if right
        else {}
    )
    return SaltConfig(
        1, _estimate_key_splits(left, _time_slice(left.time, within)), lanes
    )


def interval_join(
    left: JoinSide,
    right: JoinSide,
    within: timedelta,
    how: str = "inner",
    watermark: timedelta | None = None,
    salts: SaltConfig = DEFAULT_SALTS,
) -> DataFrame:
    """Join each left row to the right rows with the same key that occur 0 to ``within`` later.

    Both bounds are inclusive, and null keys or times never match. ``how`` is "inner", "outer"
    (keeps unmatched left rows, with nulls) or "semi" (each matched left row once). The two sides
    must not share column names. They may be static or streaming; streams get the ``watermark``
    delay, after which rows are evicted from state and unmatched left rows are emitted.

    Joining on the key alone would send a hot key to one task and compare all of its rows pairwise,
    so the join key also includes a time slice, a salt and a lane. Each left row is assigned a salt
    and replicated to every lane. Each right row is assigned a lane and replicated to every salt in
    both slices where it could match, so put the smaller input on the right. A streaming query must
    not change ``within`` or ``salts`` while it uses the same checkpoint.
    """
    if how not in _SPARK_JOIN_TYPES:
        raise ValueError(
            f"unknown join type {how!r}; choose from {sorted(_SPARK_JOIN_TYPES)}"
        )
    if within < timedelta(0):
        raise ValueError("the time limit can't be negative")

    is_streaming = left.rows.isStreaming or right.rows.isStreaming
    # Salting blocks predicate pushdown, so batch joins skip it when possible.
    is_salted = is_streaming or salts.default > 1 or bool(salts.by_key)
    left_df = _add_left_partition_keys(left, within, salts, is_salted)
    right_df = _add_right_partition_keys(right, within, salts, is_salted, how)
    if not is_streaming:
        # Spark's size estimate ignores the replicated rows, so prevent a broadcast join.
        right_df = right_df.hint("merge")

    partition_keys = [
        key for key in _PARTITION_KEYS if f"_left_{key}" in left_df.columns
    ]
    join_conditions = [
        col(left.key) == col(right.key),
        *(col(f"_left_{key}") == col(f"_right_{key}") for key in partition_keys),
        col(right.time) >= col(left.time),
        col(right.time) <= col(left.time) + interval_literal(within),
    ]
    joined_df = with_watermark(left_df, left.time, watermark).join(
        with_watermark(right_df, right.time, watermark),
        join_conditions,
        _SPARK_JOIN_TYPES[how],
    )
    if salts.lanes and how != "inner":
        has_right_row = col(right.time).isNotNull() if how == "outer" else lit(False)
        joined_df = joined_df.filter(has_right_row | (col("_left_lane") == 0))
    if how == "outer" and not is_salted:
        joined_df = joined_df.unionByName(
            left.rows.filter(~left.can_match), allowMissingColumns=True
        )
    return _drop_partition_keys(joined_df)


def read_unmatched_left_rows(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Read the left rows that are still unmatched from a streaming join's state store.

    These are the rows that an outer join has yet to emit. The query may be running or stopped.
    """
    reader = spark.read.format("statestore").option(
        "storeName", "left-keyWithIndexToValue"
    )
    state_df = reader.load(checkpoint_path).select("value.*")
    if "_left_lane" in state_df.columns:
        state_df = state_df.filter(col("_left_lane") == 0)
    return _drop_partition_keys(state_df.filter(~col("matched")).drop("matched"))


def _add_left_partition_keys(
    left: JoinSide, within: timedelta, salts: SaltConfig, is_salted: bool
) -> DataFrame:
    df = left.rows.withColumn("_left_slice", _time_slice(left.time, within))
    if is_salted:
        # Include the input partition ID so that even exact duplicates are spread across salts. A
        # retried task reads the same partition and therefore computes the same salts.
        salt_hash = F.hash(left.time).cast("bigint") + spark_partition_id()
        salt = when(left.can_match, pmod(salt_hash, salts.of(left.key))).otherwise(
            salt_hash
        )
        df = df.withColumn("_left_salt", salt)
    else:
        df = df.filter(left.can_match)
    return (
        df.withColumn("_left_lane", _explode_range(salts.lanes_of(left.key)))
        if salts.lanes
        else df
    )


def _add_right_partition_keys(
    right: JoinSide, within: timedelta, salts: SaltConfig, is_salted: bool, how: str
) -> DataFrame:
    df = right.rows.withColumn("_right_slice", _time_slice(right.time, within))
    if salts.lanes:
        num_lanes = salts.lanes_of(right.key)
        lane_key = (
            xxhash64(right.time) if right.distinct else floor(rand(0) * num_lanes)
        )
        df = df.withColumn("_right_lane", pmod(lane_key, num_lanes))
        if how != "inner":
            df = _move_boundary_rows_to_first_lane(df, right.key, right.time)
    current_slice = col("_right_slice")
    df = df.withColumn("_right_slice", explode(array(current_slice - 1, current_slice)))
    return (
        df.withColumn("_right_salt", _explode_range(salts.of(right.key)))
        if is_salted
        else df
    )


def _move_boundary_rows_to_first_lane(
    df: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Move the first and last row of each key and slice to lane 0, within each Arrow batch.

    A left row's interval covers the end of one slice and the start of the next. If it contains any
    right row, it also contains a boundary row, so lane 0 alone determines whether it has a match.
    """

    def reassign_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(time_col)
            indexed_table = pa.table(batch).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            groups = indexed_table.group_by(
                [key_col, "_right_slice"], use_threads=False
            )
            bounds = groups.aggregate([("_row", "min"), ("_row", "max")])
            lanes = batch["_right_lane"].to_numpy().copy()
            lanes[bounds["_row_min"].to_numpy()] = lanes[
                bounds["_row_max"].to_numpy()
            ] = 0
            yield batch.drop_columns("_right_lane").append_column(
                "_right_lane", pa.array(lanes)
            )

    return df.mapInArrow(reassign_lanes, df.schema.toNullable())


def _drop_partition_keys(df: DataFrame) -> DataFrame:
    return df.drop(
        *(f"_{side}_{key}" for side in ("left", "right") for key in _PARTITION_KEYS)
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _look_up(counts: Mapping[int | str, int], key_col: str, default: int) -> Column:
    default_count = lit(default).cast("bigint")
    if not counts:
        return default_count
    count_map = create_map(*(lit(item) for entry in counts.items() for item in entry))
    # A map lookup is a linear scan, whereas the isin check uses a hash set.
    return when(col(key_col).isin(list(counts)), count_map[col(key_col)]).otherwise(
        default_count
    )


def _time_slice(time_col: str, within: timedelta) -> Column:
    return time_bucket_index(time_col, max(within, MICROSECOND))


def _estimate_key_splits(
    side: JoinSide, period: Column, min_rows: int = 1
) -> dict[int | str, int]:
    """Estimate splits per hot key so each group stays well below a task's load in any ``period``.

    Builds a frequent-items sketch in a single scan. Only a few keys per task can need splitting,
    so the result is small regardless of the input size.
    """
    num_groups = _GROUPS_PER_TASK * get_shuffle_partitions(side.rows.sparkSession)
    key_type = side.rows.schema[side.key].dataType
    # The sketch doesn't support structs, so encode the period and key as a string.
    hot_keys = transform(
        frequent_items(
            concat_ws(" ", period, side.key), num_groups, error=0.5 / num_groups
        ),
        lambda entry: struct(
            split(entry["item"], " ", 2)[1].cast(key_type), entry["count"]
        ),
    )
    total_rows, key_counts = (
        side.rows.filter(side.can_match).agg(F.count("*"), hot_keys).first()
    )
    required_splits = sorted(
        (min(math.ceil(count * num_groups / total_rows), count // min_rows), key)
        for key, count in key_counts
    )
    return {key: num_splits for num_splits, key in required_splits if num_splits > 1}
