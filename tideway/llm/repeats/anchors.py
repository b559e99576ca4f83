"""Per-batch computation of window anchors (minimizers) and anchor-based text splitting.

A window's *anchor* is its n-gram with the smallest hash, so identical windows have the same anchor.
An *anchor range* is a run of consecutive windows that share an anchor, and a *segment* is the text
covered by a run of windows.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tideway.llm.core.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    runs,
    rolling_hashes,
    rolling_min,
)
from tideway.llm.core.texts import Texts
from tideway.llm.repeats.units import TextUnit

SEGMENT_SCHEMA = (
    "doc_id long, text_id long, start long, stop long, text binary, route long"
)
POSITION_SORT_KEYS = [(name, "ascending") for name in ("doc_id", "text_id", "start")]
# Windows per block. An anchor range never spans two blocks.
BLOCK_SIZE = 4096

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class _WindowRanges(NamedTuple):
    """Ranges [start, stop) of window start positions within a batch row, each with a ``key``."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    key: np.ndarray


@dataclass(frozen=True)
class Anchors:
    """Selects n-grams of ``gram`` elements as anchors for windows of ``window`` elements."""

    unit: TextUnit
    window: int
    gram: int

    def entries(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the anchor ranges of each (``stretch_id``, ``text``) row."""
        ranges = self._pieces(batch["text"])
        return pa.record_batch(
            {
                "key": ranges.key,
                "stretch_id": batch["stretch_id"].take(ranges.row),
                "start": ranges.start.astype(np.int32),
                "stop": ranges.stop.astype(np.int32),
            }
        )

    def cut(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Extract the segments in ``marks``, routing hot (``crowded``) ones by smallest key."""
        start, stop, route = batch["marks"].flatten().flatten()
        columns = batch["marks"].value_parent_indices(), start, stop, route.fill_null(0)
        marked_ranges = _WindowRanges(*(np.array(column) for column in columns))
        segments = self._stretches(batch, marked_ranges)
        is_hot = route.is_null()
        hot_ranges = self._pieces(segments["text"].filter(is_hot))
        routes = marked_ranges.key.copy()
        routes[np.array(is_hot)] = np.minimum.reduceat(
            hot_ranges.key, runs(hot_ranges.row)[0]
        )
        rerouted = segments.drop_columns("route").append_column(
            "route", pa.array(routes)
        )
        return rerouted.append_column("crowded", is_hot)

    def combine(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Split segments into anchor ranges and deduplicate them by text, keeping the earliest.

        Additional rows with a null ``text`` record the positions of duplicates, with ``is_first``
        marking the first occurrence.
        """
        ranges = self._stretches(batch, self._pieces(batch["text"])).sort_by(
            POSITION_SORT_KEYS
        )
        group_ids = ranges["text"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            group_ids, return_index=True, return_counts=True
        )
        text_id = ranges["text_id"].to_numpy()
        start = ranges["start"].to_numpy()
        is_first = (text_id == text_id[first_indices][group_ids]) & (
            start == start[first_indices][group_ids]
        )
        ranges = ranges.append_column("is_first", pa.array(is_first))
        return pa.concat_batches(
            [
                ranges.take(first_indices),
                _merge_ranges(ranges.filter(counts[group_ids] > 1)),
            ]
        )

    def _pieces(self, texts: pa.Array) -> _WindowRanges:
        symbols, offsets = self.unit.symbols(Texts.of(texts))
        hashes = rolling_hashes(symbols, self.gram)
        indexed_hashes = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        window_counts = np.maximum(np.diff(offsets) - self.window + 1, 0)
        minimizers = rolling_min(indexed_hashes, self.window - self.gram + 1)[
            concat_ranges(offsets[:-1], window_counts)
        ]

        run_starts = np.flatnonzero(run_start_mask(minimizers))
        window_offsets = lengths_to_offsets(window_counts)
        row = np.searchsorted(window_offsets, run_starts, side="right") - 1
        start = run_starts - window_offsets[row]
        key = hashes[minimizers[run_starts] & _LOW_32_BITS_MASK].view(np.int64)

        # Periodic text repeats the same anchor many times; two ranges are enough to detect it.
        is_group_start = run_start_mask(row, key, start // BLOCK_SIZE)
        keep_mask = is_group_start | np.roll(is_group_start, 1)
        lengths = np.diff(run_starts[keep_mask], append=len(minimizers))
        return _WindowRanges(
            row[keep_mask], start[keep_mask], start[keep_mask] + lengths, key[keep_mask]
        )

    def _stretches(
        self, batch: pa.RecordBatch, ranges: _WindowRanges
    ) -> pa.RecordBatch:
        ends = ranges.stop + self.window - 1
        spans = list(zip(ranges.start.tolist(), ends.tolist(), strict=True))
        source_texts = batch["text"].to_pylist()
        segment_texts = []
        for run_start, run_length in zip(*runs(ranges.row), strict=True):
            segment_texts += self.unit.cut(
                source_texts[ranges.row[run_start]],
                spans[run_start : run_start + run_length],
            )
        base_offset = batch["start"].to_numpy()[ranges.row]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(ranges.row),
                "text_id": batch["text_id"].take(ranges.row),
                "start": base_offset + ranges.start,
                "stop": base_offset + ends,
                "text": pa.array(segment_texts, pa.binary()),
                "route": ranges.key,
            }
        )


def _merge_ranges(ranges: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping ranges and set their text to null. The input must be sorted."""
    text_id, start, stop, is_first = (
        np.array(ranges[name]) for name in ("text_id", "start", "stop", "is_first")
    )
    run_starts, run_lengths = runs(
        text_id, is_first, np.cumsum(start > np.roll(stop, 1))
    )
    merged = dict(
        zip(ranges.column_names, ranges.take(run_starts).columns, strict=True)
    )
    overrides = {
        "stop": stop[run_starts + run_lengths - 1],
        "text": pa.nulls(len(run_starts), pa.binary()),
    }
    return pa.record_batch(merged | overrides)
