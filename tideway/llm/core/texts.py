"""Text batches stored as contiguous UTF-8 bytes, and their tokenization into word IDs."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lookup tables for the bytes that count as word characters. Both include all non-ASCII bytes.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, where text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike IDs, hashes are stable across batches."""
        terms = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64)[self.ids]

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in another vocabulary, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy()[self.ids]
        )


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a batch from a string or binary column, treating null as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[column.offset :][
            : len(column) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def lowered(self) -> "Texts":
        """Return the texts with only the ASCII letters A-Z lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def words(self, alphabet: np.ndarray) -> TokenizedTexts:
        """Tokenize each text into maximal runs of bytes from ``alphabet``."""
        in_word, is_word_start = self._word_bytes(alphabet)
        word_bytes = self.data[in_word]
        tokens = Texts(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        )
        encoded = tokens.to_arrow().dictionary_encode()
        offsets = np.searchsorted(np.flatnonzero(is_word_start), self.offsets)
        return TokenizedTexts(encoded.indices.to_numpy(), offsets, encoded.dictionary)

    def word_counts(self, alphabet: np.ndarray) -> np.ndarray:
        """Count the words in each text, as tokenized by ``words``."""
        _, is_word_start = self._word_bytes(alphabet)
        return np.diff(np.searchsorted(np.flatnonzero(is_word_start), self.offsets))

    def _word_bytes(self, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the bytes that belong to a word and the bytes that start one."""
        in_word = np.frombuffer(self.data.tobytes().translate(alphabet.tobytes()), bool)
        after_boundary = np.concatenate([[True], ~in_word])
        after_boundary[self.offsets] = True
        return in_word, in_word & after_boundary[:-1]
