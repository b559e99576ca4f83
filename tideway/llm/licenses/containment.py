"""Exact containment join of text blocks and templates, based on PPJoin (Xiao et al., 2008).

Token ids are assigned in ascending order of corpus frequency. A block that contains k of a
template's n tokens must contain one of its n - k + 1 rarest, so only that prefix is indexed and
most blocks produce no candidates.
"""

from typing import NamedTuple

import numpy as np

from tideway.llm.core.arrays import (
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
    runs,
    stable_argsort,
    segment_sum,
)


class ContainmentMatches(NamedTuple):
    block: np.ndarray
    template: np.ndarray
    containment: np.ndarray


class _TokenSets:
    """Sets stored as sorted (set id, token) entries; ``rest`` counts the later tokens in a set."""

    def __init__(self, set_ids: np.ndarray, tokens: np.ndarray):
        self.entries = np.unique(set_ids << 32 | tokens)
        self.owner, self.token = self.entries >> 32, self.entries & 0xFFFFFFFF
        self.firsts, self.sizes = runs(self.owner)
        self.size = np.repeat(self.sizes, self.sizes)
        self.rest = self.size - concat_ranges(0, self.sizes) - 1


class TemplateIndex:
    """Inverted prefix index of templates numbered from 0, each with a containment threshold."""

    def __init__(
        self, template_ids: np.ndarray, tokens: np.ndarray, thresholds: np.ndarray
    ):
        self._sets = sets = _TokenSets(template_ids, tokens)
        self._required = np.ceil(np.round(thresholds * sets.sizes, 9)).astype(np.int64)
        prefix_idx = np.flatnonzero(sets.rest + 1 >= self._required[sets.owner])
        self._postings = prefix_idx[stable_argsort(sets.token[prefix_idx])]
        self._list_lengths = np.bincount(
            sets.token[prefix_idx], minlength=tokens.max() + 1
        )
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def join(self, block_ids: np.ndarray, tokens: np.ndarray) -> ContainmentMatches:
        """Given each block's tokens, return the block-template pairs that meet their threshold."""
        block_sets = _TokenSets(block_ids, tokens)
        block, template = self._candidates(block_sets)
        sizes = self._sets.sizes[template]
        template_tokens = self._sets.token[
            concat_ranges(self._sets.firsts[template], sizes)
        ]
        found, _ = find_sorted(
            block_sets.entries, np.repeat(block, sizes) << 32 | template_tokens
        )
        overlap = segment_sum(found, lengths_to_offsets(sizes))
        is_match = overlap >= self._required[template]
        return ContainmentMatches(
            block[is_match], template[is_match], (overlap / sizes)[is_match]
        )

    def _candidates(self, block_sets: _TokenSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the block-template pairs that pass the prefix, length and positional filters."""
        posting_counts = self._list_lengths[block_sets.token]
        block_entries = np.repeat(np.arange(len(posting_counts)), posting_counts)
        template_entries = self._postings[
            concat_ranges(self._list_starts[block_sets.token], posting_counts)
        ]

        passes_length_filter = (
            block_sets.size[block_entries]
            >= self._required[self._sets.owner[template_entries]]
        )
        block_entries = block_entries[passes_length_filter]
        template_entries = template_entries[passes_length_filter]

        pair_keys = (
            block_sets.owner[block_entries] * len(self._required)
            + self._sets.owner[template_entries]
        )
        order = stable_argsort(pair_keys)
        run_starts, prefix_overlap = runs(pair_keys[order])
        last_idx = order[run_starts + prefix_overlap - 1]
        block = block_sets.owner[block_entries[last_idx]]
        template = self._sets.owner[template_entries[last_idx]]
        max_overlap = prefix_overlap + np.minimum(
            block_sets.rest[block_entries[last_idx]],
            self._sets.rest[template_entries[last_idx]],
        )
        passes_positional_filter = max_overlap >= self._required[template]
        return block[passes_positional_filter], template[passes_positional_filter]
