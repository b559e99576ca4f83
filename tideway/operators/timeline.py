"""Lookback and lookahead aggregates over event time, computed without a range join.

Counting the impressions in the ten seconds before each click with a join produces one row per
match, which grows quadratically with a hot key's traffic. Sorting each key's rows and subtracting
running totals gives the same result in one pass.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from tideway.functions.clock import SECOND, floor_div, to_micros

ZERO_OFFSET = timedelta(0)

# Block width as a multiple of lookback plus lookahead. About one row in this many is replicated
# to an adjacent block.
_BLOCK_SIZE_MULTIPLIER = 16


@dataclass(frozen=True)
class Timeline:
    """A window per ``key``, ordered by ``time``, with lookback ``back`` and lookahead ``ahead``.

    Each key's rows are partitioned into time blocks that are sorted independently, which spreads a
    hot key across tasks. Rows near a block boundary are replicated to the adjacent block. Keys and
    times must not be null.
    """

    key: str
    time: str
    back: timedelta = ZERO_OFFSET
    ahead: timedelta = ZERO_OFFSET

    def measure(self, df: DataFrame, **measures: Column) -> DataFrame:
        """Add columns built from ``total``, ``latest`` and ``earliest`` expressions."""
        block_width = (
            to_micros(max(self.back + self.ahead, SECOND)) * _BLOCK_SIZE_MULTIPLIER
        )
        event_micros = col("_moment")
        block_ids = sequence(
            floor_div(event_micros - to_micros(self.ahead), block_width),
            floor_div(event_micros + to_micros(self.back), block_width),
        )
        return (
            df.withColumn("_moment", unix_micros(self.time))
            .withColumn("_block", explode(block_ids))
            .withColumns(measures)
            .filter(col("_block") == floor_div(event_micros, block_width))
            .drop("_moment", "_block")
        )

    def total(self, value: Column | str, start: timedelta, end: timedelta) -> Column:
        """Sum ``value`` between offsets ``start`` and ``end`` from the row's time, inclusive."""
        if not -self.back <= start <= end <= self.ahead:
            raise ValueError(
                "the stretch to add up must lie within the timeline's reach"
            )

        def cumulative_sum(offset: int) -> Column:
            frame = self._blocks.orderBy("_moment").rangeBetween(
                Window.unboundedPreceding, offset
            )
            return coalesce(F.sum(value).over(frame), lit(0))

        return cumulative_sum(to_micros(end)) - cumulative_sum(to_micros(start) - 1)

    def latest(self, condition: Column) -> Column:
        """Return the latest time ``condition`` holds in the lookback, including the row's time."""
        match_micros = F.max(when(condition, col("_moment"))).over(
            self._blocks.orderBy("_moment")
        )
        return timestamp_micros(
            when(col("_moment") - match_micros <= to_micros(self.back), match_micros)
        )

    def earliest(self, condition: Column) -> Column:
        """Return the first time ``condition`` holds in the lookahead, including the row's time."""
        descending_window = self._blocks.orderBy(desc("_moment"))
        match_micros = F.min(when(condition, col("_moment"))).over(descending_window)
        return timestamp_micros(
            when(match_micros - col("_moment") <= to_micros(self.ahead), match_micros)
        )

    @property
    def _blocks(self) -> WindowSpec:
        return Window.partitionBy(self.key, "_block")
