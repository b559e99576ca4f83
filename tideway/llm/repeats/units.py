"""Text units for measuring repeats: bytes or words."""

import re
from collections.abc import Iterable
from typing import Protocol

import numpy as np

from tideway.llm.core.texts import NOT_SPACE, Texts

Span = tuple[int, int]


class TextUnit(Protocol):
    """Tokenizes a text into a sequence of elements. Spans are zero-based and end-exclusive."""

    least_bytes: int

    def count(self, text: bytes) -> int:
        """Return the number of elements in the text."""

    def symbols(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return an integer per element, stable across batches, and the text offsets."""

    def cut(self, text: bytes, spans: Iterable[Span]) -> list[bytes]:
        """Extract each span's text, normalized so that equal elements give equal bytes."""

    def keep(self, text: bytes, spans: Iterable[Span]) -> bytes:
        """Return the text with everything outside the spans removed."""


class ByteUnit:
    """Treats a text as a sequence of UTF-8 bytes."""

    least_bytes = 1

    def count(self, text: bytes) -> int:
        return len(text)

    def symbols(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        return texts.data, texts.offsets

    def cut(self, text: bytes, spans: Iterable[Span]) -> list[bytes]:
        return [text[start:stop] for start, stop in spans]

    def keep(self, text: bytes, spans: Iterable[Span]) -> bytes:
        return b"".join(self.cut(text, spans))


class WordUnit:
    """Splits a text on ASCII whitespace. Retained words keep their trailing whitespace."""

    least_bytes = 2

    def count(self, text: bytes) -> int:
        return len(text.split())

    def symbols(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words = texts.words(NOT_SPACE)
        return words.hashes(), words.offsets

    def cut(self, text: bytes, spans: Iterable[Span]) -> list[bytes]:
        words = text.split()
        return [b" ".join(words[start:stop]) for start, stop in spans]

    def keep(self, text: bytes, spans: Iterable[Span]) -> bytes:
        words = re.findall(rb"\S+\s*", text)
        return b"".join(b"".join(words[start:stop]) for start, stop in spans)
