"""Byte n-gram extraction and hash keys for language model lookups."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tideway.llm.core.arrays import mix64, lengths_to_offsets, concat_ranges
from tideway.llm.core.texts import Texts

MAX_ORDER = 6

# Start- and end-of-text markers. These two bytes never occur in valid UTF-8.
_START, _END = 0xFE, 0xFF
_GRAM_BITS = 8 * MAX_ORDER


class ByteNgrams(NamedTuple):
    """A batch's distinct (language, n-gram) pairs, with each n-gram packed into an integer.

    ``numbers[offsets[i]:offsets[i + 1]]`` holds the dictionary indices for text ``i``: one for the
    n-gram ending at each byte, plus one for the n-gram ending at the end-of-text marker.
    """

    language: np.ndarray
    gram: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, order: int) -> Self:
        """Extract n-grams from a batch with ``text`` and ``language`` (long) columns."""
        texts = Texts.of(batch["text"])
        markers = np.tile([_START] * (order - 1) + [_END], len(texts))
        marker_offsets = np.column_stack(
            [texts.offsets[:-1]] * (order - 1) + [texts.offsets[1:]]
        )
        padded = np.insert(texts.data, marker_offsets.ravel(), markers)
        windows = np.ndarray(
            len(padded), ">u8", padded.tobytes() + bytes(8), strides=(1,)
        )
        counts = texts.lengths + 1
        ngrams = windows[
            concat_ranges(lengths_to_offsets(texts.lengths + order)[:-1], counts)
        ] >> 8 * (8 - order)

        languages, language_indices = np.unique(
            batch["language"].to_numpy(), return_inverse=True
        )
        packed_keys = ngrams.view(np.int64) | np.repeat(
            language_indices << _GRAM_BITS, counts
        )
        encoded = pa.array(packed_keys).dictionary_encode()
        language_indices, distinct_ngrams = np.divmod(
            encoded.dictionary.to_numpy(), 1 << _GRAM_BITS
        )
        return cls(
            languages[language_indices],
            distinct_ngrams,
            encoded.indices.to_numpy(),
            lengths_to_offsets(counts),
        )


def backoff_hashes(language: np.ndarray, ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return one row per n-gram with the hashes of its suffixes and their contexts."""
    columns = []
    for size in range(1, order + 1):
        suffix = ngrams & ((1 << 8 * size) - 1)
        columns += [
            entry_hash(language, size, suffix, False),
            entry_hash(language, size, suffix >> 8, True),
        ]
    return np.column_stack(columns)


def entry_hash(
    language: np.ndarray,
    size: np.ndarray | int,
    value: np.ndarray,
    is_context: np.ndarray | bool,
) -> np.ndarray:
    """Return the hash key of an n-gram or n-gram context for a given language and n-gram size."""
    return mix64(language ^ (value << 4 | size << 1 | is_context)).view(np.int64)
