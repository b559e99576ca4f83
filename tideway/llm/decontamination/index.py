"""A positional inverted index of a corpus, stored as a table of segments.

Each segment indexes a few megabytes of whole documents. This spreads the postings of frequent terms
across all segments, and neither indexing nor searching requires a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tideway.llm.core.arrays import (
    make_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    stable_argsort,
    make_struct_array,
)
from tideway.llm.core.frames import select_keyed_texts, map_text_batches
from tideway.llm.core.texts import ALPHANUMERIC, Texts, TokenizedTexts
from tideway.session import materialize

# ``postings`` holds positions grouped by term, delta-encoded as int32 so that they compress well.
_SEGMENT_SCHEMA = """documents array<struct<doc_id long, text_id long, n_words long>>,
    terms array<binary>, counts array<int>, postings binary"""


def tokenize_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Lowercase A-Z and tokenize into runs of letters, digits and non-ASCII characters."""
    return Texts.of(texts).lowered().words(ALPHANUMERIC)


def build_index(docs: DataFrame, segment_bytes: int = 1 << 21) -> DataFrame:
    """Build and materialize an index of all word positions, reusable across searches."""
    segments = map_text_batches(
        select_keyed_texts(docs), _build_segment, _SEGMENT_SCHEMA, segment_bytes
    )
    return materialize(segments, "postings")


def _build_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = tokenize_words(batch["text"])
    list_columns = {
        "documents": make_struct_array(
            doc_id=batch["doc_id"], text_id=batch["text_id"], n_words=words.lengths
        ),
        "terms": words.vocabulary,
        "counts": np.bincount(words.ids).astype(np.int32),
    }
    row = {
        name: make_list_array([len(values)], values)
        for name, values in list_columns.items()
    }
    deltas = np.diff(stable_argsort(words.ids), prepend=0).astype("<i4")
    return pa.record_batch({**row, "postings": [deltas.tobytes()]})


class IndexSegment:
    """A decoded index row. Positions are relative to the segment, not to each document."""

    def __init__(self, row: pa.RecordBatch):
        self.documents = row["documents"].flatten()
        self.bounds = lengths_to_offsets(self.documents.field("n_words").to_numpy())
        self.counts = row["counts"].flatten().to_numpy()
        self.list_starts = lengths_to_offsets(self.counts)
        deltas = np.frombuffer(row["postings"][0].as_buffer(), "<i4")
        self.positions = np.cumsum(deltas, dtype=np.int64)
        self._terms = row["terms"].flatten()
        self._postings = lengths_to_parent_indices(self.counts) << 32 | self.positions

    def term_numbers(self, terms: pa.Array) -> np.ndarray:
        """Return each term's ID in this segment, or -1 if it is missing."""
        return pc.index_in(terms, self._terms).fill_null(-1).to_numpy().astype(np.int64)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def occurs(
        self, term_ids: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Return whether each term has a posting in [start, stop)."""
        low = (term_ids << 32) + start
        high = (term_ids << 32) + stop
        next_posting = self._postings.take(
            np.searchsorted(self._postings, low), mode="clip"
        )
        return (low <= next_posting) & (next_posting < high)
