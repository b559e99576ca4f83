"""Heuristic signals of low-quality text: few words, many symbols, repeated lines and phrases."""

import numpy as np
import pyarrow as pa

from tideway.llm.core.arrays import (
    dense_ranks,
    lengths_to_parent_indices,
    concat_ranges,
    segment_sum,
    composite_keys,
)
from tideway.llm.core.texts import NOT_SPACE, Texts, TokenizedTexts

SIGNALS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_PHRASE_WORDS = 5
_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))


def compute_text_signals(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``SIGNALS_SCHEMA`` columns, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words in repeated five-word phrases.
    """
    words = Texts.of(column).words(NOT_SPACE)
    word_chars, n_symbols, n_dup_lines = np.array(
        list(map(_counts, column.to_pylist()))
    ).T
    return {
        "n_words": words.lengths,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
    }


def _counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, _UNCOUNTED_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    phrase_counts = np.maximum(words.lengths - _PHRASE_WORDS + 1, 0)
    starts = concat_ranges(words.offsets[:-1], phrase_counts)
    word_indices = [starts + offset for offset in range(_PHRASE_WORDS)]
    phrase_ids = dense_ranks(
        composite_keys(
            lengths_to_parent_indices(phrase_counts),
            *(words.ids[indices] for indices in word_indices)
        )
    )
    is_repeated = np.bincount(phrase_ids)[phrase_ids] > 1
    is_covered = np.zeros(len(words.ids), bool)
    for indices in word_indices:
        is_covered[indices[is_repeated]] = True
    return segment_sum(is_covered, words.offsets)
