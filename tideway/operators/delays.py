"""Estimate the delay distribution between two event types without enumerating every pair."""

import sys
from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tideway.functions.clock import SECOND, floor_div, to_micros

_LIMITS_PER_BLOCK = 16
_EFFECT_BATCH_SIZE = 4096

# Parts of this module run on executors, which may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def weighted_delays(
    events_df: DataFrame,
    key_col: str,
    time_col: str,
    is_effect_col: str,
    limit: timedelta,
    strata: int = 256,
) -> DataFrame:
    """Return samples with the effect's time, a ``delay`` in microseconds and a ``pairs`` weight.

    An effect matches every cause with the same key from 0 to ``limit`` before it. Up to ``strata``
    matches are returned exactly. Beyond that, matches are ordered by delay and split into
    ``strata`` equal groups, each represented by its median. The ``pairs`` total is therefore exact,
    the CDF error is below 1 / ``strata``, and the cost is linear regardless of key skew.
    """
    block_width = to_micros(max(limit, SECOND)) * _LIMITS_PER_BLOCK
    event_micros = col("moment")
    is_effect = col(is_effect_col)
    lookahead = when(is_effect, 0).otherwise(to_micros(limit))
    block_ids = sequence(
        floor_div(event_micros, block_width),
        floor_div(event_micros + lookahead, block_width),
    )
    time_and_count = struct("moment", "count")
    return (
        events_df.groupBy(key_col, unix_micros(time_col).alias("moment"), is_effect_col)
        .count()
        .withColumn("block", explode(block_ids))
        .groupBy(key_col, "block")
        .agg(
            sort_array(collect_list(when(~is_effect, time_and_count))).alias("causes"),
            collect_list(when(is_effect, time_and_count)).alias("effects"),
        )
        .filter((size("causes") > 0) & (size("effects") > 0))
        .select((col("block") * block_width).alias("origin"), "causes", "effects")
        .mapInArrow(
            partial(
                _stratify, span=2 * block_width, limit=to_micros(limit), strata=strata
            ),
            "moment bigint, delay bigint, pairs bigint",
        )
        .select(timestamp_micros("moment").alias(time_col), "delay", "pairs")
    )


def _stratify(
    chunks: Iterator[pa.RecordBatch], span: int, limit: int, strata: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunks:
        cause_positions, _, cause_counts = _flatten_blocks(batch, "causes", span)
        effect_positions, effect_times, effect_counts = _flatten_blocks(
            batch, "effects", span
        )
        ranks = np.concatenate([[0], np.cumsum(cause_counts)])
        first_rank = ranks[np.searchsorted(cause_positions, effect_positions - limit)]
        match_counts = (
            ranks[np.searchsorted(cause_positions, effect_positions, side="right")]
            - first_rank
        )
        for start in range(0, len(effect_positions), _EFFECT_BATCH_SIZE):
            num_strata = np.minimum(
                match_counts[start : start + _EFFECT_BATCH_SIZE], strata
            )
            effect_idx = start + np.repeat(np.arange(len(num_strata)), num_strata)
            stratum_idx = np.arange(len(effect_idx)) - np.repeat(
                np.cumsum(num_strata) - num_strata, num_strata
            )
            low, high = (
                match_counts[effect_idx]
                * np.stack([stratum_idx, stratum_idx + 1])
                // np.repeat(num_strata, num_strata)
            )
            median_idx = (
                np.searchsorted(
                    ranks, first_rank[effect_idx] + (low + high) // 2, side="right"
                )
                - 1
            )
            columns = (
                effect_times[effect_idx],
                effect_positions[effect_idx] - cause_positions[median_idx],
                (high - low) * effect_counts[effect_idx],
            )
            yield pa.record_batch(list(columns), ["moment", "delay", "pairs"])


def _flatten_blocks(
    batch: pa.RecordBatch, name: str, span: int
) -> tuple[np.ndarray, ...]:
    """Flatten a list column into positions, timestamps and counts.

    Positions are offset per block so that blocks don't overlap.
    """
    timestamps, counts = (
        column.to_numpy() for column in batch[name].flatten().flatten()
    )
    block_idx = batch[name].value_parent_indices().to_numpy()
    return (
        timestamps - batch["origin"].to_numpy()[block_idx] + block_idx * span,
        timestamps,
        counts,
    )
