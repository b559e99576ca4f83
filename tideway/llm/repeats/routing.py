"""Partition a corpus into small shards so that identical windows are always co-located.

Windows whose anchor (see ``anchors``) is unique in the corpus cannot repeat and are skipped. The
rest are routed by the first occurrence of their anchor, which keeps a long repeat in one segment.

A very frequent anchor (a hot key) would skew its shard, so its ranges are deduplicated first. If
too much data remains, they are repartitioned using the whole window as the anchor.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tideway.llm.core.frames import (
    find_exact_duplicates,
    compute_num_groups,
    map_text_batches,
    merge_spans,
    materialize_lookup_table,
    total,
    union_all,
)
from tideway.llm.core.shared_keys import find_shared_keys
from tideway.llm.repeats.anchors import BLOCK_SIZE, SEGMENT_SCHEMA, Anchors
from tideway.llm.repeats.units import TextUnit
from tideway.session import materialize

_END_OF_TEXT = 2**31 - 1
# At most this many occurrences are routed with each block of a text, which bounds shard size.
_HOT_KEY_THRESHOLD = 64
_SPLIT_BATCH_BYTES = 1 << 18
_POSITION_COLUMNS = ("doc_id", "text_id", "start")


class RoutedSegments(NamedTuple):
    """Segments [``start``, ``stop``) of documents keyed by (``doc_id``, ``text_id``).

    ``shards`` holds segments with their ``text`` and assigned ``shard``. ``copies`` lists the exact
    duplicates found during routing; only the ``is_first`` segment of each group is routed further.
    """

    shards: DataFrame
    copies: DataFrame


def route_windows(
    texts: DataFrame, unit: TextUnit, window: int, shard_bytes: int
) -> RoutedSegments:
    """Assign every window that may repeat to a shard of about ``shard_bytes``.

    ``texts`` is the output of ``select_keyed_texts``.
    """
    if window < 1:
        raise ValueError("window must be positive")
    candidates = texts.withColumns(
        {"start": lit(0).cast("long"), "stop": lit(_END_OF_TEXT).cast("long")}
    )
    deduplicated, duplicates = _deduplicate_segments(candidates)
    routed = []
    for ngram_size in (max(1, window // 3), window):
        anchors = Anchors(unit, window, ngram_size)
        segments = _find_shared_segments(candidates, deduplicated, anchors)
        routed.append(segments.filter("NOT crowded").drop("crowded"))
        if (hot_segments := segments.filter("crowded")).isEmpty():
            break
        distinct_ranges, duplicate_ranges = _deduplicate_hot_ranges(
            hot_segments, anchors
        )
        duplicates = duplicates.unionByName(duplicate_ranges)
        unskewed, skewed = _split_by_load(distinct_ranges, shard_bytes // 4)
        routed.append(unskewed)
        if skewed.isEmpty():
            break
        candidates = deduplicated = skewed
    else:
        routed.append(skewed)

    segments = union_all(routed)
    num_shards = compute_num_groups(
        texts, total(segments, octet_length("text")), shard_bytes
    )
    shard = pmod(xxhash64("route"), lit(num_shards))
    return RoutedSegments(segments.withColumn("shard", shard).drop("route"), duplicates)


def _segment_id() -> Column:
    return xxhash64("text_id", "start").alias("stretch_id")


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the segments without later duplicates, and the positions of all duplicated ones."""
    position = struct(col("doc_id").isNull().alias("nameless"), *_POSITION_COLUMNS)
    is_first = (position == col("first")).alias("is_first")
    duplicates = find_exact_duplicates(segments, position).select(
        *_POSITION_COLUMNS, "stop", is_first
    )
    later_duplicates = materialize_lookup_table(
        duplicates.filter(~col("is_first")).select(position.alias("place")), "copies"
    )
    return (
        segments.join(later_duplicates, position == later_duplicates["place"], "anti"),
        duplicates,
    )


def _find_shared_segments(
    segments: DataFrame, deduplicated: DataFrame, anchors: Anchors
) -> DataFrame:
    """Return the parts of ``deduplicated`` segments with repeated anchors, each with a ``route``.

    The text is read from the full ``segments`` to avoid filtering out the duplicates again.
    """
    max_elements = total(segments, octet_length("text")) / anchors.unit.least_bytes
    shared_anchors = find_shared_keys(
        deduplicated.select(_segment_id(), "text"),
        anchors.entries,
        "stretch_id long, start int, stop int",
        expected_entries=2 * max_elements / (anchors.window - anchors.gram + 2),
        crowd=_HOT_KEY_THRESHOLD,
    )
    routing_key = xxhash64("first.stretch_id", floor(col("first.start") / BLOCK_SIZE))
    ranges = shared_anchors.select(
        "stretch_id", "start", "stop", when(~col("crowded"), routing_key).alias("route")
    )
    blocks = ranges.repartition("stretch_id").withColumn(
        "block", floor(col("start") / BLOCK_SIZE)
    )
    ranges_by_segment = materialize(
        merge_spans(blocks, "stretch_id", "route", "block")
        .groupBy("stretch_id")
        .agg(collect_list(struct("start", "stop", "route")).alias("marks")),
        "marks",
    )
    joined = segments.select(*_POSITION_COLUMNS, "text", _segment_id()).join(
        ranges_by_segment, "stretch_id"
    )
    shared_segments = map_text_batches(
        joined, anchors.cut, f"{SEGMENT_SCHEMA}, crowded boolean", _SPLIT_BATCH_BYTES
    )
    return materialize(shared_segments, "stretches")


def _deduplicate_hot_ranges(
    hot_segments: DataFrame, anchors: Anchors
) -> tuple[DataFrame, DataFrame]:
    """Apply ``_deduplicate_segments`` to the anchor ranges of hot segments.

    A map-side combine drops most duplicates before the shuffle. Range partitioning by route puts
    similar segments in the same batch while still spreading a hot route across tasks.
    """
    sort_columns = "route", "text_id"
    partitioned = hot_segments.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    combined = map_text_batches(
        partitioned, anchors.combine, f"{SEGMENT_SCHEMA}, is_first boolean"
    )
    combined = materialize(combined, "pieces")
    has_text = col("text").isNotNull()
    distinct_ranges, duplicates = _deduplicate_segments(
        combined.filter(has_text).drop("is_first")
    )
    return distinct_ranges, duplicates.unionByName(
        combined.filter(~has_text).select(*duplicates.columns)
    )


def _split_by_load(segments: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Split segments into those whose route totals at most ``limit`` bytes, and the rest."""
    materialized = materialize(segments, "variants")
    route_sizes = materialized.groupBy("route").agg(
        F.sum(octet_length("text")).alias("load")
    )
    skewed_routes = materialize_lookup_table(
        route_sizes.filter(col("load") > limit), "heavy-routes"
    )
    return materialized.join(skewed_routes, "route", "anti"), materialized.join(
        skewed_routes, "route", "semi"
    )
