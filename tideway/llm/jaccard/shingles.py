"""Word shingle extraction for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from tideway.llm.core.arrays import (
    dense_ranks,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    stable_argsort,
    composite_keys,
    rolling_hashes,
)
from tideway.llm.core.texts import NOT_SPACE, Texts


class ShingleSets:
    """The distinct ``width``-word shingles (n-grams) of each text, after ASCII lowercasing.

    A text shorter than ``width`` words yields a single shingle, and a text with no words yields
    none. ``sizes`` holds the shingle count per text; ``names`` and ``hashes`` are flat arrays with
    one entry per shingle, ordered by text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, width: int):
        self._width = width
        self._words = Texts.of(texts).lowered().words(NOT_SPACE)
        word_counts = self._words.lengths
        pad_lengths = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        self._padding = np.repeat(self._words.offsets[1:], pad_lengths)

        shingle_counts = np.maximum(word_counts + pad_lengths - width + 1, 0)
        starts = concat_ranges(
            lengths_to_offsets(word_counts + pad_lengths)[:-1], shingle_counts
        )
        word_ids = np.insert(self._words.ids + 1, self._padding, 0)
        keys = composite_keys(*(word_ids[starts + offset] for offset in range(width)))
        order = stable_argsort(keys)
        text_idx = lengths_to_parent_indices(shingle_counts)
        is_first_occurrence = np.empty(len(keys), bool)
        is_first_occurrence[order] = run_start_mask(keys[order], text_idx[order])

        self._starts = starts[is_first_occurrence]
        self._keys = keys[is_first_occurrence]
        self.sizes = np.bincount(
            text_idx[is_first_occurrence], minlength=len(word_counts)
        )

    @cached_property
    def names(self) -> np.ndarray:
        """Dense, collision-free shingle ids, comparable only within this batch."""
        return dense_ranks(self._keys)

    @cached_property
    def hashes(self) -> np.ndarray:
        """64-bit shingle hashes, stable across batches."""
        padded_hashes = np.insert(self._words.hashes(), self._padding, 0)
        return rolling_hashes(padded_hashes, self._width)[self._starts]
