"""Split candidate cells into size-bounded tiles, so that no task has to hold an entire large cell.

Members are rows of (``cell``, ``set_id``, ``seeks``, ``bytes``). Both tiling strategies replicate
each member once per tile it belongs to, adding that tile's ``row`` and ``column``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tideway.llm.core.arrays import lengths_to_parent_indices
from tideway.llm.core.frames import materialize_lookup_table, total
from tideway.llm.core.shared_keys import find_shared_keys
from tideway.llm.jaccard.candidates import SimilarityConfig
from tideway.llm.jaccard.shingles import ShingleSets

TILE_KEYS = ("cell", "row", "column")

_BLOCKING_ROUNDS = 2
_BYTES_PER_SHINGLE = 4


def block_counts(members: DataFrame, keys: list[str], block_bytes: int) -> DataFrame:
    """Return the number of ``blocks`` needed to hold the members of each key."""
    num_blocks = ceil(F.sum("bytes") / block_bytes).alias("blocks")
    return materialize_lookup_table(
        members.groupBy(keys).agg(num_blocks), "block-counts"
    )


def build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition multi-block cells twice with different seeds; other cells form one tile."""
    replicated = members.withColumn(
        "row", _explode_range(least("blocks", lit(_BLOCKING_ROUNDS)))
    )
    return replicated.withColumn("column", _hash_bucket("blocks", seed="row"))


def with_match_size_limits(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each member's set ``size`` and ``limit``, the maximum size of a set it can match.

    The fewer shingles a set shares with other sets, the smaller its union with a match must be.
    Members with no shared shingles are dropped.
    """

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = ShingleSets(batch["text"], similarity.width)
        row = lengths_to_parent_indices(shingles.sizes)
        return pa.record_batch(
            {
                "key": shingles.hashes.view(np.int64),
                "set_id": batch["set_id"].take(row),
                "size": shingles.sizes[row].astype(np.int32),
            }
        )

    texts = sets.join(members, "set_id", "semi").select("set_id", "text")
    estimated_shingles = total(sets, octet_length("text")) / _BYTES_PER_SHINGLE
    shared_count = F.count("*")
    threshold = similarity.threshold
    max_union_size = floor(shared_count * threshold.denominator / threshold.numerator)
    limits = (
        find_shared_keys(
            texts, explode_shingles, "set_id long, size int", estimated_shingles
        )
        .groupBy("set_id", "size")
        .agg((max_union_size + shared_count - col("size")).alias("limit"))
    )
    return members.join(limits, "set_id")


def build_cross_block_tiles(
    members: DataFrame, probes: DataFrame, block_bytes: int
) -> DataFrame:
    """Build tiles that co-locate each probe with every member of its cell within its size limit.

    Columns range-partition a cell's members by ascending set size. Within a column, rows
    hash-partition the probes whose size limit reaches that column.
    """
    probes = probes.withColumn("size", col("limit"))
    cumulative_bytes = materialize_lookup_table(
        members.unionByName(probes.withColumn("bytes", lit(0)))
        .groupBy("cell", "size")
        .agg(F.sum("bytes").alias("tied"))
        .withColumn(
            "up_to", F.sum("tied").over(Window.partitionBy("cell").orderBy("size"))
        )
        .filter(col("up_to") > 0),
        "ladder",
    )
    member_column = floor(
        (col("up_to") - 1 - _hash_bucket("tied", seed="size")) / block_bytes
    )
    probed_columns = _explode_range(ceil(col("up_to") / block_bytes))
    build_side = members.join(cumulative_bytes, ["cell", "size"]).withColumn(
        "column", member_column
    )
    probe_side = probes.join(cumulative_bytes, ["cell", "size"]).withColumn(
        "column", probed_columns
    )

    rows_per_column = block_counts(probe_side, ["cell", "column"], block_bytes)
    build_side = build_side.join(rows_per_column, ["cell", "column"]).withColumn(
        "row", _explode_range(col("blocks"))
    )
    probe_side = probe_side.join(rows_per_column, ["cell", "column"]).withColumn(
        "row", _hash_bucket("blocks", seed="column")
    )
    return probe_side.unionByName(build_side.withColumn("seeks", lit(False)))


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _hash_bucket(num_buckets_col: str, seed: str) -> Column:
    return pmod(xxhash64("set_id", "cell", seed), col(num_buckets_col))
