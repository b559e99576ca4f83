"""Assign each document a shard, by k-d tree partitioning of its metadata, and a slot within it."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftleft,
    shiftrightunsigned,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tideway.llm.core.frames import materialize_lookup_table, utf8_bytes
from tideway.llm.sharding.kd_tree import KdTree
from tideway.session import materialize

_ROW_OVERHEAD = 16
# Each key packs a coordinate, min-max scaled over the corpus, followed by a tie-breaking hash.
_COORDINATE_BITS, _TIE_BITS = 20, 42
_PARTS_PER_SHARD = 64
_LANE_BYTES, _MIN_LANES = 1 << 26, 32
_MAX_COORDINATE = 1e300


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    dimensions: Sequence[str] = ("lang", "source"),
) -> DataFrame:
    """Add ``size`` (text bytes plus 16), ``shard`` and ``slot`` (contiguous from 0 per shard).

    The k-d tree splits until each leaf holds ``target_bytes``, or the corpus size divided by
    ``shards`` if given. It splits on the log of the size and on the ``dimensions`` columns: numeric
    columns by value, others by hash. Shards are balanced as evenly as document sizes allow.

    Duplicate texts go to the same shard unless their total size exceeds a shard, in which case they
    are distributed by ID. Null text is treated as empty, and null metadata as a separate value (0
    for numeric columns). Ties are broken by a hash of the text. Duplicate rows get distinct slots.
    A text larger than a shard is never split, so some shards may be empty. All shards are empty
    for an empty input.
    """
    if min(target_bytes, 1 if shards is None else shards) < 1:
        raise ValueError("shards and target_bytes must be positive")
    size = (octet_length(utf8_bytes()) + _ROW_OVERHEAD).cast("long")
    enriched_df = docs.select(
        struct("*").alias("row"),
        "doc_id",
        size.alias("size"),
        unhex(sha2(utf8_bytes(), 256)).alias("digest"),
        array(
            log2(size), *(_clamp_coordinate(docs, name) for name in dimensions)
        ).alias("place"),
    )
    metadata_df = materialize(enriched_df.drop("row"), "shard-rows")
    axes = [col("place")[axis] for axis in range(len(dimensions) + 1)]
    extents = (struct(F.min(axis), F.max(axis)) for axis in axes)
    corpus_bytes, *bounds = metadata_df.agg(
        coalesce(F.sum("size"), lit(1)), *extents
    ).first()
    shards = shards or math.ceil(corpus_bytes / target_bytes)

    oversized_df = _find_oversized_groups(metadata_df, corpus_bytes / shards)
    points_df = materialize(
        _build_points(_with_part(metadata_df, oversized_df), bounds), "shard-points"
    )
    sharded_df = KdTree(points_df, shards).with_leaf(points_df, "shard")
    num_lanes = max(_MIN_LANES, math.ceil(corpus_bytes / shards / _LANE_BYTES))
    assigned_df = _with_part(enriched_df, oversized_df).join(
        _with_slot_offsets(sharded_df, num_lanes), ["digest", "part"]
    )

    row_offset = (
        row_number().over(Window.partitionBy("digest", "part").orderBy("doc_id")) - 1
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.drop("size", "shard", "slot").columns
    ]
    return assigned_df.select(
        *passthrough_cols,
        "size",
        "shard",
        (col("first_slot") + row_offset).alias("slot")
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = assigned_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def _clamp_coordinate(docs: DataFrame, name: str) -> Column:
    if not isinstance(docs.schema[name].dataType, NumericType):
        return xxhash64(name).cast("double")
    value = coalesce(col(name).cast("double"), lit(0.0))
    return greatest(least(value, lit(_MAX_COORDINATE)), lit(-_MAX_COORDINATE))


def _find_oversized_groups(df: DataFrame, shard_bytes: float) -> DataFrame:
    """Return the duplicate-text groups too large for one task or shard, with their part counts."""
    group_bytes = F.sum("size")
    part_bytes = min(shard_bytes / _PARTS_PER_SHARD, _LANE_BYTES)
    groups_df = df.groupBy("digest").agg(
        count("*").alias("rows"),
        ceil(group_bytes / part_bytes).alias("parts"),
        (group_bytes > shard_bytes).alias("spread"),
    )
    return materialize_lookup_table(
        groups_df.filter("rows > 1 and parts > 1").drop("rows"), "heavy-groups"
    )


def _with_part(df: DataFrame, oversized_df: DataFrame) -> DataFrame:
    part = coalesce(pmod(xxhash64("doc_id"), col("parts")), lit(0))
    return df.join(oversized_df, "digest", "left").withColumn("part", part)


def _build_points(
    df: DataFrame, bounds: Sequence[tuple[float | None, float | None]]
) -> DataFrame:
    """Build one point per digest and part. A group's parts share keys unless ``spread`` is set."""
    parts_df = df.groupBy("digest", "part", "spread").agg(
        F.sum("size").alias("weight"),
        count("*").alias("rows"),
        F.min("place").alias("place"),
    )
    tiebreaker = xxhash64("digest", when(col("spread"), col("part")))

    def encode_key(axis: int, low: float | None, high: float | None) -> Column:
        normalized = try_divide(col("place")[axis] - low, lit(high) - low)
        coordinate = floor(coalesce(normalized, lit(0)) * ((1 << _COORDINATE_BITS) - 1))
        return shiftleft(coordinate, _TIE_BITS) + shiftrightunsigned(
            tiebreaker, 64 - _TIE_BITS
        )

    keys = array(*(encode_key(axis, *extent) for axis, extent in enumerate(bounds)))
    points_df = parts_df.withColumn(
        "place", F.min("place").over(Window.partitionBy("digest"))
    )
    return points_df.select("digest", "part", "weight", "rows", keys.alias("keys"))


def _with_slot_offsets(points_df: DataFrame, num_lanes: int) -> DataFrame:
    """Compute each part's first slot with a two-level prefix sum.

    Row counts are summed within each hash bucket (lane) of a shard and then across buckets, so no
    single task processes a whole shard.
    """

    def count_preceding_rows(window: Window) -> Column:
        return F.sum("rows").over(window) - col("rows")

    bucketed_df = points_df.withColumn(
        "lane", pmod(xxhash64("digest", "part"), lit(num_lanes))
    )
    lane_offsets_df = (
        bucketed_df.groupBy("shard", "lane")
        .agg(F.sum("rows").alias("rows"))
        .withColumn(
            "start", count_preceding_rows(Window.partitionBy("shard").orderBy("lane"))
        )
        .drop("rows")
    )
    offset_in_lane = count_preceding_rows(
        Window.partitionBy("shard", "lane").orderBy("digest", "part")
    )
    first_slot = (col("start") + offset_in_lane).alias("first_slot")
    slot_offsets_df = bucketed_df.join(lane_offsets_df, ["shard", "lane"]).select(
        "digest", "part", "shard", first_slot
    )
    return materialize(slot_offsets_df, "first-slots")
