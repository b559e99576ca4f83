"""Phrase and proximity search for every sliding window of a set of benchmark items."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, octet_length, pmod, xxhash64

from tideway.llm.core.arrays import (
    lengths_to_parent_indices,
    concat_ranges,
    runs,
    slices_by_weight,
    composite_keys,
)
from tideway.llm.core.frames import (
    total,
    union_all,
    configure_small_batches,
    utf8_bytes,
)
from tideway.llm.decontamination.index import IndexSegment, tokenize_words
from tideway.session import materialize

_MATCH_SCHEMA = (
    "doc_id long, text_id long, item_id string, start long, stop long, exact boolean"
)
_CANDIDATE_BATCH_SIZE = 1 << 19


def search(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return the word spans [``start``, ``stop``) where an item's windows match a document.

    A window is ``window`` consecutive words of an item's ``text``, or the whole text if shorter.
    A match is anchored on the first word, and every other word must be within ``slop`` positions of
    its expected position. ``exact`` marks matches that need no slop. Items without words never match.

    Items are sent to tasks in blocks of about ``block_bytes``, with one index scan per block.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive, and slop not negative")
    items = items.select(
        col("item_id").cast("string"), utf8_bytes().alias("text")
    ).distinct()
    item_bytes = octet_length("text") + octet_length(concat_ws("", "item_id"))
    num_blocks = max(1, math.ceil(total(items, item_bytes) / block_bytes))

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        queries = _QueryWindows(block_items.toArrow(), window, slop)
        return materialize(
            index.mapInArrow(lambda batches: queries.search(batches), _MATCH_SCHEMA),
            "matches",
        )

    configure_small_batches(index.sparkSession)
    return union_all(map(search_block, range(num_blocks)))


class _CandidatePositions(NamedTuple):
    """Candidate matches as parallel arrays of window index, segment position and document index."""

    window: np.ndarray
    start: np.ndarray
    document: np.ndarray


class _QueryWindows:
    """The distinct windows of each item. Short windows are padded by repeating their last word."""

    def __init__(self, items: pa.Table, window: int, slop: int):
        words = tokenize_words(items["text"])
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.vocabulary
        self._slop = slop
        window_counts = np.where(
            words.lengths > 0, np.maximum(words.lengths - window + 1, 1), 0
        )
        item_idx = lengths_to_parent_indices(window_counts)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        sizes = np.minimum(words.lengths, window)[item_idx]
        term_ids = words.ids[
            starts[:, None] + np.minimum(np.arange(window), sizes[:, None] - 1)
        ]
        _, unique_idx = np.unique(
            composite_keys(item_idx, *term_ids.T), return_index=True
        )
        self._item = item_idx[unique_idx]
        self._sizes = sizes[unique_idx]
        self._terms = term_ids[unique_idx]

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from self._search_segment(IndexSegment(batch.slice(row, 1)))

    def _search_segment(self, segment: IndexSegment) -> Iterator[pa.RecordBatch]:
        term_ids = segment.term_numbers(self._vocabulary)[self._terms]
        eligible_windows = np.flatnonzero((term_ids >= 0).all(axis=1))
        rarest_first = np.argsort(segment.counts[term_ids[eligible_windows]], axis=1)
        term_ids = np.take_along_axis(term_ids[eligible_windows], rarest_first, axis=1)
        offsets = np.minimum(rarest_first, self._sizes[eligible_windows, None] - 1)
        for chunk in slices_by_weight(
            segment.counts[term_ids[:, 0]], _CANDIDATE_BATCH_SIZE
        ):
            posting_lists = _PostingLists(segment, term_ids[chunk], offsets[chunk])
            candidates = posting_lists.places_of_rarest(self._slop)
            match_idx = posting_lists.intersect(candidates, self._slop)
            candidates = _CandidatePositions(
                *(column[match_idx] for column in candidates)
            )
            is_exact = np.zeros(len(match_idx), bool)
            is_exact[
                posting_lists.intersect(candidates, 0) if self._slop else slice(None)
            ] = True
            yield self._runs(
                segment,
                candidates._replace(window=eligible_windows[chunk][candidates.window]),
                is_exact,
            )

    def _runs(
        self, segment: IndexSegment, matches: _CandidatePositions, is_exact: np.ndarray
    ) -> pa.RecordBatch:
        """Merge an item's matches at consecutive positions into one row per run."""
        item_idx = self._item[matches.window]
        _, order = np.unique(
            composite_keys(item_idx, is_exact, matches.start), return_index=True
        )
        run_key = matches.start[order] - np.arange(len(order))
        run_starts, run_lengths = runs(
            item_idx[order], is_exact[order], matches.document[order], run_key
        )
        window_idx, start, doc_idx = (column[order[run_starts]] for column in matches)
        stop = np.minimum(
            start + run_lengths - 1 + self._sizes[window_idx],
            segment.bounds[doc_idx + 1],
        )
        return pa.record_batch(
            {
                "doc_id": segment.documents.field("doc_id").take(doc_idx),
                "text_id": segment.documents.field("text_id").take(doc_idx),
                "item_id": self._item_ids.take(self._item[window_idx]),
                "start": start - segment.bounds[doc_idx],
                "stop": stop - segment.bounds[doc_idx],
                "exact": is_exact[order[run_starts]],
            }
        )


class _PostingLists(NamedTuple):
    """Each window's term IDs in a segment, rarest first, and their offsets within the window."""

    segment: IndexSegment
    terms: np.ndarray
    offsets: np.ndarray

    def places_of_rarest(self, slop: int) -> _CandidatePositions:
        rarest_terms = self.terms[:, 0]
        shifts = np.arange(-slop, slop + 1)
        counts = self.segment.counts[rarest_terms]
        positions = self.segment.positions[
            concat_ranges(self.segment.list_starts[rarest_terms], counts)
        ]
        window_idx = lengths_to_parent_indices(counts)
        doc_idx = self.segment.document_at(positions)
        starts = (positions - self.offsets[window_idx, 0])[:, None] + shifts
        return _CandidatePositions(
            window_idx.repeat(len(shifts)), starts.ravel(), doc_idx.repeat(len(shifts))
        )

    def intersect(self, candidates: _CandidatePositions, slop: int) -> np.ndarray:
        """Return the indices of candidates where every term occurs within ``slop`` of its offset."""
        remaining = np.arange(len(candidates.start))
        for term_ids, offsets in zip(self.terms.T, self.offsets.T, strict=True):
            window_idx, start, doc_idx = (column[remaining] for column in candidates)
            expected_pos = start + offsets[window_idx]
            tolerance = np.where(offsets[window_idx] > 0, slop, 0)
            low = np.maximum(expected_pos - tolerance, self.segment.bounds[doc_idx])
            high = np.minimum(
                expected_pos + tolerance + 1, self.segment.bounds[doc_idx + 1]
            )
            remaining = remaining[self.segment.occurs(term_ids[window_idx], low, high)]
        return remaining
