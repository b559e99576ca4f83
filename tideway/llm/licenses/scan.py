"""Detect license notices by matching overlapping text blocks against templates."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tideway.llm.core.arrays import (
    find_sorted,
    make_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    make_struct_array,
    segment_sum,
)
from tideway.llm.core.frames import (
    map_text_batches,
    apply_text_udf,
    utf8_bytes,
    with_struct_fields,
)
from tideway.llm.core.texts import ALPHANUMERIC, Texts, TokenizedTexts
from tideway.llm.licenses.containment import ContainmentMatches, TemplateIndex
from tideway.llm.licenses.templates import TEMPLATES, Template

_RESULT_SCHEMA = """n_words long,
    notices array<struct<label string, first_word long, containment double>>,
    mentions array<struct<label string, first_word long>>"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Scan for license templates and add ``n_words``, ``notices`` and ``mentions``.

    Words are runs of letters, digits and non-ASCII characters, ASCII-lowercased and indexed from
    0. Tokens are word bigrams. Blocks are sliding windows with 50% overlap and a stride longer
    than any template. ``notices`` lists every block whose containment of a template's tokens is at
    least ``threshold``, so one notice may be reported in two blocks. ``mentions`` lists the word
    positions of exact matches of verbatim templates.

    Null or empty texts yield zero words and empty arrays. Texts are not truncated. Each row's
    result depends only on its text: corpus frequencies just order the tokens to speed up the join.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    tokens = _TemplateTokens(templates)
    partial_counts = map_text_batches(
        docs.select(utf8_bytes().alias("text")), tokens.count, "token long, count long"
    )
    frequencies = np.zeros(len(tokens.pairs), np.int64)
    for token, count in partial_counts.groupBy("token").sum("count").collect():
        frequencies[token] = count
    scanner = _LicenseScanner(templates, tokens, frequencies, threshold)
    return with_struct_fields(
        docs, apply_text_udf(docs, scanner.scan, _RESULT_SCHEMA), _RESULT_SCHEMA
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    return Texts.of(texts).lowered().words(ALPHANUMERIC)


class _TokenOccurrences(NamedTuple):
    row: np.ndarray
    word: np.ndarray
    token: np.ndarray


class _TemplateTokens:
    """Vocabulary of the word bigrams in the templates. No other bigram can affect an overlap."""

    def __init__(self, templates: Sequence[Template]):
        self.words = _words(
            pa.array([template.text for template in templates], pa.string())
        )
        if not templates or self.words.lengths.min() < 2:
            raise ValueError("there must be templates, each of two words or more")
        self.pairs = np.unique(self._known_pairs(self.words).token)

    def find(self, words: TokenizedTexts) -> _TokenOccurrences:
        row, positions, bigrams = self._known_pairs(words)
        found, token = find_sorted(self.pairs, bigrams)
        return _TokenOccurrences(row[found], positions[found], token[found])

    def count(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        token, count = np.unique(
            self.find(_words(batch["text"])).token, return_counts=True
        )
        return pa.record_batch({"token": token, "count": count})

    def _known_pairs(self, words: TokenizedTexts) -> _TokenOccurrences:
        word_ids = words.ids_in(self.words.vocabulary)
        rows = lengths_to_parent_indices(words.lengths)
        starts = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (rows[:-1] == rows[1:])
        )
        bigrams = word_ids[starts].astype(np.int64) << 32 | word_ids[starts + 1]
        return _TokenOccurrences(
            rows[starts], starts - words.offsets[rows[starts]], bigrams
        )


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[Template],
        tokens: _TemplateTokens,
        frequencies: np.ndarray,
        threshold: float,
    ):
        self._tokens = tokens
        self._labels = pa.array([template.label for template in templates])
        self._verbatim = np.array([template.verbatim for template in templates])
        self._rarity = np.argsort(np.argsort(frequencies, kind="stable"))
        self._half = int(tokens.words.lengths.max() / threshold) + 1
        template_occurrences = tokens.find(tokens.words)
        thresholds = np.where(self._verbatim, 1, threshold)
        self._index = TemplateIndex(
            template_occurrences.row,
            self._rarity[template_occurrences.token],
            thresholds,
        )

    def scan(self, batch: pa.RecordBatch) -> pa.StructArray:
        words = _words(batch["text"])
        block_counts = -(-words.lengths // self._half)
        matches = self._join(self._tokens.find(words), lengths_to_offsets(block_counts))
        row = lengths_to_parent_indices(block_counts)[matches.block]
        block_starts = concat_ranges(0, block_counts)[matches.block] * self._half

        def group_matches_by_row(
            match_idx: np.ndarray, **fields: np.ndarray
        ) -> pa.ListArray:
            records = make_struct_array(
                label=self._labels.take(matches.template[match_idx]), **fields
            )
            return make_list_array(
                np.bincount(row[match_idx], minlength=len(batch)), records
            )

        fuzzy_idx = np.flatnonzero(~self._verbatim[matches.template])
        exact_idx, positions = self._verbatim_places(
            words, matches.template, row, block_starts
        )
        return make_struct_array(
            n_words=words.lengths,
            notices=group_matches_by_row(
                fuzzy_idx,
                first_word=block_starts[fuzzy_idx],
                containment=matches.containment[fuzzy_idx],
            ),
            mentions=group_matches_by_row(exact_idx, first_word=positions),
        )

    def _join(
        self, occurrences: _TokenOccurrences, block_offsets: np.ndarray
    ) -> ContainmentMatches:
        """Assign each token to the overlapping blocks that cover it and join with the templates."""
        stride_idx = occurrences.word // self._half
        block_ids = block_offsets[occurrences.row] + np.stack(
            [stride_idx, np.maximum(stride_idx - 1, 0)]
        )
        return self._index.join(
            block_ids.ravel(), np.tile(self._rarity[occurrences.token], 2)
        )

    def _verbatim_places(
        self,
        words: TokenizedTexts,
        template: np.ndarray,
        row: np.ndarray,
        block_starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and word positions of verbatim matches starting in a block's first half."""
        template_words = self._tokens.words
        word_ids = words.ids_in(template_words.vocabulary)
        template_lengths = template_words.lengths[template]
        valid_start_counts = np.clip(
            words.lengths[row] - template_lengths + 1 - block_starts, 0, self._half
        )
        candidate_counts = np.where(self._verbatim[template], valid_start_counts, 0)
        match_idx = lengths_to_parent_indices(candidate_counts)
        positions = concat_ranges(block_starts, candidate_counts)
        actual_ids = word_ids[
            concat_ranges(
                words.offsets[row[match_idx]] + positions, template_lengths[match_idx]
            )
        ]
        expected_ids = template_words.ids[
            concat_ranges(
                template_words.offsets[template[match_idx]], template_lengths[match_idx]
            )
        ]
        is_exact = (
            segment_sum(
                actual_ids != expected_ids,
                lengths_to_offsets(template_lengths[match_idx]),
            )
            == 0
        )
        sorted_idx = np.flatnonzero(is_exact)[
            np.lexsort((positions[is_exact], row[match_idx[is_exact]]))
        ]
        return match_idx[sorted_idx], positions[sorted_idx]
