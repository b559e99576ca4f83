"""Find the hash keys that occur more than once in a large corpus.

Most keys are unique, so this is a cheap prefilter for duplicate and similarity search. Entries are
packed into arrays for the shuffle, with one row per bucket and input chunk. Partitioning a chunk
into millions of buckets at once would leave rows nearly empty, so a large corpus is partitioned in
passes, as in a radix sort: one pass handles two billion entries, and two handle eight trillion.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from tideway.llm.core.arrays import (
    make_list_array,
    mix64,
    lengths_to_offsets,
    runs,
    stable_argsort,
    segment_sum,
)
from tideway.llm.core.frames import (
    coalesce_batches,
    compute_num_groups,
    rebatch_by_text_size,
    configure_small_batches,
)

_CHUNK_ENTRIES = 1 << 18
_BUCKET_ENTRIES = 1 << 19
_BATCH_BYTES = 1 << 18


def find_shared_keys(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], pa.RecordBatch],
    payload_schema: str,
    expected_entries: float,
    crowd: int = 1,
    fan_out: int = 4096,
) -> DataFrame:
    """Return the entries whose key occurs more than once.

    ``extract_entries`` maps a batch of rows with IDs and ``text`` to entries: a long ``key``
    followed by the columns of ``payload_schema``. The result adds ``crowded``, which flags hot keys
    (more than ``crowd`` entries), and ``first``, the minimum payload for the key. ``first`` is only
    valid for keys that are not hot.

    When a key is hot within an input chunk, one entry goes to the key's bucket and the rest are
    salted, so frequent keys do not skew bucket sizes.
    """
    packed_schema = StructType().add("bucket", "long").add("chunk", "long")
    for field in StructType.fromDDL(f"key long, {payload_schema}, crowded boolean"):
        packed_schema.add(field.name, ArrayType(field.dataType))
    first_pass, *later_passes = _plan_shuffle_passes(
        compute_num_groups(texts, expected_entries, _BUCKET_ENTRIES), fan_out, crowd
    )

    def partition_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = map(extract_entries, rebatch_by_text_size(batches, _BATCH_BYTES))
        for chunk in coalesce_batches(entries, len, _CHUNK_ENTRIES):
            yield first_pass.deal(
                chunk.append_column("crowded", pa.repeat(False, len(chunk))), 0
            )

    configure_small_batches(texts.sparkSession)
    # An entry's bucket depends on its chunk, so sort to make task retries produce the same chunks.
    bucketed = texts.sortWithinPartitions(texts.drop("text").columns).mapInArrow(
        partition_entries, packed_schema
    )
    for shuffle_pass in later_passes:
        bucketed = _apply_per_bucket(bucketed, shuffle_pass.deal_on, packed_schema)
    result_schema = (
        f"key long, {payload_schema}, crowded boolean, first struct<{payload_schema}>"
    )
    return _apply_per_bucket(
        bucketed,
        lambda bucket: _filter_shared_keys(_flatten_bucket(bucket), crowd),
        result_schema,
    )


class _ShufflePass(NamedTuple):
    """A radix pass that routes each entry to one of ``ways`` subranges of ``span`` buckets."""

    ways: int
    span: int
    crowd: int

    def deal(self, entries: pa.RecordBatch, bucket_id: int) -> pa.RecordBatch:
        keys = entries["key"].to_numpy()
        counts, representatives = _count_keys(entries, self.crowd)
        salts = np.where(counts > self.crowd, np.arange(len(keys)), 0)
        salts[representatives] = 0
        partition_ids = (mix64(keys + salts) // self.span % self.ways).astype(np.int64)

        order = stable_argsort(partition_ids)
        run_starts, run_lengths = runs(partition_ids[order])
        partitioned = _with_hot_key_flag(entries, counts > self.crowd).take(order)
        chunk_id = int(keys.sum())
        base_bucket = (
            bucket_id - bucket_id % (self.ways * self.span) + chunk_id % self.span
        )
        return pa.record_batch(
            {
                "bucket": base_bucket + partition_ids[order[run_starts]] * self.span,
                "chunk": np.full(len(run_starts), chunk_id),
                **{
                    name: make_list_array(run_lengths, partitioned[name])
                    for name in partitioned.column_names
                },
            }
        )

    def deal_on(self, bucket: pa.Table) -> pa.Table:
        return pa.table(
            self.deal(
                _flatten_bucket(bucket.sort_by("chunk")), bucket["bucket"][0].as_py()
            )
        )


def _plan_shuffle_passes(
    num_buckets: int, fan_out: int, crowd: int
) -> list[_ShufflePass]:
    num_passes = math.ceil(math.log(num_buckets, fan_out))
    ways = math.ceil(num_buckets ** (1 / num_passes))
    return [
        _ShufflePass(ways, ways**level, crowd) for level in reversed(range(num_passes))
    ]


def _apply_per_bucket(
    bucketed: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    return bucketed.groupBy("bucket").applyInArrow(lambda bucket: func(bucket), schema)


def _flatten_bucket(bucket: pa.Table) -> pa.RecordBatch:
    entry_cols = bucket.drop_columns(["bucket", "chunk"]).column_names
    return pa.record_batch(
        {name: pc.list_flatten(bucket[name]).combine_chunks() for name in entry_cols}
    )


def _count_keys(entries: pa.RecordBatch, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a lower bound on each entry's key frequency, and the index of one entry per key."""
    keys = entries["key"].to_numpy()
    order = np.argsort(keys)
    counts = np.empty(len(keys), np.int64)
    run_starts, run_lengths = runs(keys[order])
    weights = np.where(np.array(entries["crowded"])[order], crowd + 1, 1)
    counts[order] = np.repeat(
        segment_sum(weights, lengths_to_offsets(run_lengths)), run_lengths
    )
    return counts, order[run_starts]


def _with_hot_key_flag(entries: pa.RecordBatch, is_hot: np.ndarray) -> pa.RecordBatch:
    return entries.drop_columns("crowded").append_column("crowded", pa.array(is_hot))


def _filter_shared_keys(entries: pa.RecordBatch, crowd: int) -> pa.Table:
    payload_cols = entries.drop_columns(["key", "crowded"]).column_names
    counts, _ = _count_keys(entries, crowd)
    shared = _with_hot_key_flag(entries, counts > crowd).filter(counts > 1)
    shared = shared.sort_by([(name, "ascending") for name in ("key", *payload_cols)])
    min_payloads = shared.select(payload_cols).take(
        np.repeat(*runs(shared["key"].to_numpy()))
    )
    return pa.table(shared.append_column("first", min_payloads.to_struct_array()))
