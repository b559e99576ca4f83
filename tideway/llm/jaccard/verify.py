"""Verify candidate cells tile by tile, computing exact Jaccard similarity on the shingles."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, octet_length, struct

from tideway.llm.core.arrays import lengths_to_offsets, concat_ranges, segment_sum
from tideway.llm.core.components import find_connected_components
from tideway.llm.core.frames import materialize_lookup_table
from tideway.llm.jaccard import tiles
from tideway.llm.jaccard.candidates import SimilarityConfig
from tideway.llm.jaccard.shingles import ShingleSets
from tideway.session import materialize

_EDGE_SCHEMA = "left long, right long"


def find_all_edges(
    sets: DataFrame, cells: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return all distinct edges in the cells as ids ``left`` < ``right`` and their ``jaccard``."""
    members_with_limits = tiles.with_match_size_limits(
        _build_cell_members(sets, cells, block_bytes), sets, similarity
    )
    members = materialize(members_with_limits, "limited")
    tiled = tiles.build_cross_block_tiles(members, members.filter("seeks"), block_bytes)
    return _apply_per_tile(
        tiled, sets, similarity, _Tile.links, f"{_EDGE_SCHEMA}, jaccard double"
    ).distinct()


def find_spanning_edges(
    sets: DataFrame, cells: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return (``left``, ``right``) id pairs with the same connected components as all edges.

    Intra-block comparisons are enough to merge a cluster of near-duplicates. Only sets still in
    different components are then compared across blocks, so n near-duplicates cost about n
    comparisons and rows rather than n squared.
    """
    members = _build_cell_members(sets, cells, block_bytes)
    members = members.join(tiles.block_counts(members, ["cell"], block_bytes), "cell")
    edges = _apply_per_tile(
        tiles.build_intra_block_tiles(members),
        sets,
        similarity,
        _Tile.unions,
        _EDGE_SCHEMA,
    )

    large_cell_members = members.filter(col("blocks") > 1).drop("blocks")
    if large_cell_members.isEmpty():
        return edges
    roots = find_connected_components(edges)
    members = materialize(
        tiles.with_match_size_limits(large_cell_members, sets, similarity)
        .join(roots, col("label") == col("node"), "left")
        .withColumn("label", coalesce("root", "label")),
        "labelled",
    )
    tiled = tiles.build_cross_block_tiles(
        members, _unresolved_probes(members), block_bytes
    )
    return _apply_per_tile(tiled, sets, similarity, _Tile.unions, _EDGE_SCHEMA).union(
        roots
    )


def _build_cell_members(
    sets: DataFrame, cells: DataFrame, block_bytes: int
) -> DataFrame:
    """Add each text's document id (``label``) and capped size (``bytes``) to the cell rows.

    Sizes are capped because a text cannot be split: having more blocks than texts would only
    replicate long texts further.
    """
    capped_bytes = least(octet_length("text"), lit((block_bytes + 1) // 2))
    sizes = sets.select(
        "set_id", col("doc_id").alias("label"), capped_bytes.alias("bytes")
    )
    return materialize(cells.join(sizes, "set_id"), "members")


def _unresolved_probes(members: DataFrame) -> DataFrame:
    """Return the probes outside the largest component of their cell.

    Both endpoints of an edge probe for each other, so the one in the larger component is skipped.
    """
    component_ranks = members.groupBy("label").agg(
        struct(count("*"), col("label")).alias("rank")
    )
    ranked = members.join(materialize_lookup_table(component_ranks, "ranks"), "label")
    max_ranks = materialize_lookup_table(
        ranked.groupBy("cell").agg(F.max("rank").alias("top")), "tops"
    )
    is_unresolved = col("seeks") & (col("rank") < col("top"))
    return ranked.join(max_ranks, "cell").filter(is_unresolved).select(members.columns)


class _Tile:
    """The shingle sets of one tile, pruned to shingles that occur in more than one of them."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        sets = ShingleSets(rows["text"], similarity.width)
        is_shared = np.bincount(sets.names)[sets.names] > 1
        self._similarity = similarity
        self._sizes = sets.sizes
        self._names = sets.names[is_shared]
        self._counts = segment_sum(is_shared, lengths_to_offsets(sets.sizes))
        self._offsets = lengths_to_offsets(self._counts)
        self._labels = rows["label"].to_numpy()
        self._seekers = np.flatnonzero(rows["seeks"].to_numpy())
        self._in_seeker = np.zeros(len(is_shared), bool)

    def links(self) -> Iterator[pa.RecordBatch]:
        """Yield the edges from each probe to matching sets with a greater label."""
        for probe in self._seekers:
            probe_label = self._labels[probe]
            matches, jaccard = self._partners(probe, among=self._labels > probe_label)
            endpoints = {
                "left": np.full(len(matches), probe_label),
                "right": self._labels[matches],
            }
            yield pa.record_batch({**endpoints, "jaccard": jaccard})

    def unions(self) -> Iterator[pa.RecordBatch]:
        """Map non-root labels to their component's minimum, skipping already connected pairs."""
        roots = self._labels.copy()
        for probe in self._seekers:
            matches, _ = self._partners(probe, among=roots != roots[probe])
            if len(matches):
                roots_to_merge = roots[np.append(matches, probe)]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        labels, first_idx = np.unique(self._labels, return_index=True)
        non_root_idx = first_idx[roots[first_idx] != labels]
        yield pa.record_batch(
            {"left": self._labels[non_root_idx], "right": roots[non_root_idx]}
        )

    def _partners(self, probe: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and similarities of the probe's matches within the ``among`` mask."""
        size_sums = self._sizes + self._sizes[probe]
        max_overlap = np.minimum(self._counts, self._counts[probe])
        candidates = np.flatnonzero(
            among & self._similarity.reached(max_overlap, size_sums - max_overlap)
        )
        if not len(candidates):
            return candidates, np.empty(0)
        intersection_sizes = self._intersections(probe, candidates)
        union_sizes = size_sums[candidates] - intersection_sizes
        is_match = self._similarity.reached(intersection_sizes, union_sizes)
        return (
            candidates[is_match],
            intersection_sizes[is_match] / union_sizes[is_match],
        )

    def _intersections(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_shingles = self._names[self._offsets[probe] : self._offsets[probe + 1]]
        self._in_seeker[probe_shingles] = True
        is_shared = self._in_seeker[
            self._names[
                concat_ranges(self._offsets[candidates], self._counts[candidates])
            ]
        ]
        self._in_seeker[probe_shingles] = False
        return segment_sum(is_shared, lengths_to_offsets(self._counts[candidates]))


def _apply_per_tile(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    tile_func: Callable[[_Tile], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def verify_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tile_func(_Tile(pa.Table.from_batches(batches), similarity))

    members_with_text = members.join(sets.select("set_id", "text"), "set_id")
    rows = members_with_text.select(*tiles.TILE_KEYS, "label", "seeks", "text")
    return rows.groupBy(*tiles.TILE_KEYS).applyInArrow(verify_tile, schema)
