"""Running aggregates and run-length encoding over sequences too large for one task.

A window partitioned only by key sorts each key in a single task. This module splits a sequence into
blocks that are processed in parallel, and combines only one or two rows per block across the key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lag, lit, struct, when


@dataclass(frozen=True, eq=False)
class Sequences:
    """Row sequences partitioned by ``keys`` and sorted by the ``order`` columns.

    The ordering must have no ties. ``block`` is a coarse bucketing of it, such as the hour of a
    timestamp, and must be non-decreasing within a sequence. None of these may be null.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column

    def max_before(
        self, rows: DataFrame, raw_rows: DataFrame | None = None, **values: Column | str
    ) -> DataFrame:
        """Add the maximum of each value over all preceding rows, or null for the first row.

        If ``rows`` is ``raw_rows`` with duplicates merged, pass both. The per-block maxima are then
        computed from the raw rows, which avoids running the merge twice.
        """
        return self._before(
            rows, rows if raw_rows is None else raw_rows, values, F.max, greatest
        )

    def sum_before(self, rows: DataFrame, **values: Column | str) -> DataFrame:
        """Add the sum of each value over all preceding rows, or 0 for the first row."""

        def add_null_safe(left: Column, right: Column) -> Column:
            return coalesce(left, lit(0)) + coalesce(right, lit(0))

        return self._before(rows, rows, values, F.sum, add_null_safe)

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``: a struct of the previous row's order columns and ``columns``."""
        return self.max_before(rows, previous=struct(*self.order, *columns))

    def runs(self, rows: DataFrame, value_col: str, **sums: Column | str) -> DataFrame:
        """Return one row per run of consecutive rows with the same non-null ``value_col``.

        Each row has the keys, the value, the ``first`` and ``last`` of the leading order column,
        the run's ``length`` and the requested ``sums``.
        """
        block_window = Window.partitionBy(*self.keys, "_block").orderBy(*self.order)
        value_changed = col(value_col) != lag(value_col).over(block_window)
        segments_df = (
            rows.withColumn("_block", self.block)
            .withColumn("_piece", count(when(value_changed, 1)).over(block_window))
            .groupBy(*self.keys, "_block", "_piece", value_col)
            .agg(
                F.min(self.order[0]).alias("first"),
                F.max(self.order[0]).alias("last"),
                count("*").alias("length"),
                *(F.sum(expr).alias(name) for name, expr in sums.items()),
            )
        )

        # Only a block's first and last segments can continue into another block. Interior segments
        # stay partitioned by their own block.
        segment_id = col("_piece")
        last_segment_id = F.max(segment_id).over(
            Window.partitionBy(*self.keys, "_block")
        )
        inner_block = when(
            (segment_id > 0) & (segment_id < last_segment_id), col("_block")
        )
        merge_window = Window.partitionBy(*self.keys, "_inner_block").orderBy(
            "_block", "_piece"
        )
        is_run_start = (col(value_col) != lag(value_col).over(merge_window)) | (
            col("_block") == lag("_block").over(merge_window)
        )
        return (
            segments_df.withColumn("_inner_block", inner_block)
            .withColumn("_run", count(when(is_run_start, 1)).over(merge_window))
            .groupBy(*self.keys, "_inner_block", "_run", value_col)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                *(F.sum(name).alias(name) for name in ("length", *sums)),
            )
            .drop("_inner_block", "_run")
        )

    def _before(
        self,
        rows: DataFrame,
        block_source_df: DataFrame,
        values: dict[str, Column | str],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        block_keys = [*self.keys, "_block"]
        rows = rows.withColumn("_block", self.block)
        preceding_blocks = _preceding_rows_window(self.keys, ["_block"])
        block_prefix_df = (
            block_source_df.groupBy(*self.keys, self.block.alias("_block"))
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .select(
                *block_keys,
                struct(
                    *(
                        aggregate(name).over(preceding_blocks).alias(name)
                        for name in values
                    )
                ).alias("_carried"),
            )
        )
        preceding_rows = _preceding_rows_window(block_keys, self.order)
        running_aggs = {
            name: combine(col("_carried")[name], aggregate(value).over(preceding_rows))
            for name, value in values.items()
        }
        return (
            rows.join(block_prefix_df, block_keys)
            .withColumns(running_aggs)
            .drop("_block", "_carried")
        )


def _preceding_rows_window(
    key_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*key_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
