"""A k-d tree with equal-weight leaves, built level by level from a DataFrame of points.

Each query collects only one row per node to the driver. Weighted medians are exact: each scan
builds a histogram over a key range, and the next narrows the range to the bin with the median.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, floor, lit, posexplode, struct, when

from tideway.llm.core.expressions import nested_literal

_BINS = 4096


class _MedianSearch(NamedTuple):
    """A node's search range [``low``, ``high``], in which cumulative weight reaches ``wanted``."""

    dimension: int
    low: int
    high: int
    wanted: float


class _Split(NamedTuple):
    """A node split: keys above ``cut`` go to the child whose first leaf is ``right``."""

    dimension: int
    cut: int
    right: int


class KdTree:
    """A k-d tree over points with a ``weight`` and ``keys`` (one non-negative key per dimension).

    A node is identified by its first leaf. Equal keys cannot be split, so distinct points should
    have distinct keys.
    """

    def __init__(self, points_df: DataFrame, leaves: int):
        self._leaves = leaves
        self._levels: list[dict[int, _Split]] = []
        leaf_counts = {0: leaves}
        while leaf_counts := {
            node: count for node, count in leaf_counts.items() if count > 1
        }:
            assigned_df = self.with_leaf(points_df, "node")
            searches = _init_median_searches(assigned_df, leaf_counts)
            cuts = self._find_cuts(assigned_df, searches)
            splits = {
                node: _Split(
                    searches[node].dimension, cut, node + leaf_counts[node] // 2
                )
                for node, cut in cuts.items()
            }
            self._levels.append(splits)
            left_counts = {node: split.right - node for node, split in splits.items()}
            leaf_counts = left_counts | {
                node + count: leaf_counts[node] - count
                for node, count in left_counts.items()
            }

    def with_leaf(self, points_df: DataFrame, name: str) -> DataFrame:
        """Add a column ``name`` with the index of the leaf that contains each point."""

        def descend(node: Column, level: Column) -> Column:
            split = level[node]
            is_above_cut = col("keys")[split["dimension"]] > split["cut"]
            return when(is_above_cut, split["right"]).otherwise(node)

        schema = "array<array<struct<dimension int, cut long, right int>>>"
        levels = nested_literal(
            [self._by_node(splits) for splits in self._levels], schema
        )
        return points_df.withColumn(name, aggregate(levels, lit(0), descend))

    def _by_node(self, records: dict[int, NamedTuple]) -> list[dict | None]:
        return [
            records[n]._asdict() if n in records else None for n in range(self._leaves)
        ]

    def _find_cuts(
        self, assigned_df: DataFrame, searches: dict[int, _MedianSearch]
    ) -> dict[int, int]:
        """Return, for each node, the key whose cumulative weight is closest to the target."""
        cuts = {}
        while searches:
            next_searches = {}
            for node, low, high, weight, remaining_weight in self._median_bins(
                assigned_df, searches
            ).collect():
                if low < high:
                    next_searches[node] = searches[node]._replace(
                        low=low, high=high, wanted=remaining_weight
                    )
                else:
                    cuts[node] = low if 2 * remaining_weight >= weight else low - 1
            searches = next_searches
        return cuts

    def _median_bins(
        self, assigned_df: DataFrame, searches: dict[int, _MedianSearch]
    ) -> DataFrame:
        schema = "array<struct<dimension int, low long, high long, wanted double>>"
        search = nested_literal(self._by_node(searches), schema)[col("node")]
        key = col("keys")[search["dimension"]]
        bin_index = floor(
            (key - search["low"]) / (search["high"] - search["low"] + 1) * _BINS
        )
        preceding_weight = F.sum("weight").over(
            Window.partitionBy("node").orderBy("low")
        ) - col("weight")
        remaining_weight = col("lacking")
        return (
            assigned_df.filter(key.between(search["low"], search["high"]))
            .groupBy("node", bin_index.alias("bin"))
            .agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.sum("weight").alias("weight"),
            )
            .select(
                "node",
                "low",
                "high",
                "weight",
                (search["wanted"] - preceding_weight).alias("lacking"),
            )
            .filter((remaining_weight > 0) & (remaining_weight <= col("weight")))
        )


def _init_median_searches(
    assigned_df: DataFrame, leaf_counts: dict[int, int]
) -> dict[int, _MedianSearch]:
    """Initialize a search on each node's widest dimension for its left subtree's target weight."""
    widest_dimension = F.max(
        struct(col("high") - col("low"), "dimension", "low", "high", "weight")
    )
    extents_df = (
        assigned_df.select(
            "node", "weight", posexplode("keys").alias("dimension", "key")
        )
        .groupBy("node", "dimension")
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("weight").alias("weight"),
        )
        .groupBy("node")
        .agg(widest_dimension)
    )
    return {
        node: _MedianSearch(
            dimension, low, high, weight * (leaf_counts[node] // 2) / leaf_counts[node]
        )
        for node, (_, dimension, low, high, weight) in extents_df.collect()
        if node in leaf_counts
    }
