"""Pre-tokenization: split texts into the words within which BPE merges apply."""

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideway.llm.core.arrays import lengths_to_offsets
from tideway.llm.core.texts import Texts

# ASCII version of the byte-level BPE pre-tokenization regex. Non-ASCII characters are first mapped
# to an ASCII placeholder of the same character class.
_PRETOKENIZE_PATTERN = re.compile(
    rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
)
_NEVER_MATCH_PATTERN = "(?!)"


class PreTokenizer:
    """Splits text with the byte-level regex, after isolating each added token as its own word."""

    def __init__(self, added_tokens: Iterable[str]):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or _NEVER_MATCH_PATTERN})"
        )
        self._stand_ins = _build_ascii_class_table()

    def split(self, column: pa.Array) -> tuple[Texts, np.ndarray]:
        """Return the flattened words of all texts, and the index of each text's first word."""
        texts = [text.decode(errors="replace") for text in column.to_pylist()]
        lengths = chain.from_iterable(
            chain.from_iterable(map(self._word_lengths, texts))
        )
        encoded = Texts.of(pa.array(texts, pa.string()))
        word_offsets = _character_offsets(encoded.data)[
            lengths_to_offsets(np.fromiter(lengths, np.int32))
        ]
        return Texts(encoded.data, word_offsets), np.searchsorted(
            word_offsets, encoded.offsets
        )

    def _word_lengths(self, text: str) -> Iterator[Iterable[int]]:
        for i, segment in enumerate(self._added.split(text)):
            if i % 2:
                yield [len(segment)]
            else:
                ascii_codes = self._stand_ins.take(
                    np.frombuffer(segment.encode("utf-32-le"), "<u4")
                )
                yield map(len, _PRETOKENIZE_PATTERN.findall(ascii_codes.tobytes()))


def _character_offsets(utf8: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(utf8 & 0xC0 != 0x80, True))


def _build_ascii_class_table() -> np.ndarray:
    """Map each code point to an ASCII character of the same class, using Arrow's Unicode tables."""
    code_points = np.r_[0x80:0xD800, 0xE000 : sys.maxunicode + 1]
    utf8 = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = Texts(utf8, _character_offsets(utf8)).to_arrow().cast(pa.string())
    lookup_table = np.full(sys.maxunicode + 1, ord("!"), np.uint8)
    lookup_table[:0x80] = np.arange(0x80)
    class_predicates = {
        "x": pc.utf8_is_alpha,
        "0": pc.utf8_is_numeric,
        "\t": pc.utf8_is_space,
    }
    for placeholder, predicate in class_predicates.items():
        lookup_table[
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = ord(placeholder)
    return lookup_table
