"""Apply BPE merges to the bytes of each word, merging the leftmost lowest-rank pair first."""

import heapq
from functools import cache

import numpy as np

from tideway.llm.bpe.vocabulary import NO_RANK, Vocabulary
from tideway.llm.core.texts import Texts

# Scanning for the lowest rank is quadratic, but faster than a heap up to about this many bytes.
_SHORT_WORD_THRESHOLD = 64
_NO_TOKEN = -1


def merge_words(words: Texts, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids, stored at each word's byte offset, and the token count per word."""
    ids = vocabulary.byte_ids[words.data]
    counts = words.lengths
    for word_index in np.flatnonzero(counts > _SHORT_WORD_THRESHOLD):
        start = words.offsets[word_index]
        merged = _merge_by_heap(
            ids[start : start + counts[word_index]].tolist(), vocabulary
        )
        ids[start : start + len(merged)], counts[word_index] = merged, len(merged)

    lengths = words.lengths
    max_length = lengths[lengths <= _SHORT_WORD_THRESHOLD].max(initial=0)
    table = _RankTable(max_length, vocabulary)
    for size in range(max_length, 0, -1):
        word_indices = np.flatnonzero(lengths == size)
        table.add(
            word_indices, ids[words.offsets[word_indices, None] + np.arange(size)]
        )
        finished, tokens = table.merge_once()
        ids[words.offsets[finished, None] + np.arange(size)], counts[finished] = (
            tokens,
            size,
        )
    return ids, counts


class _RankTable:
    """Vectorized merge state for words with the same token count.

    Each word has a row of token ids and a row of adjacent-pair ranks. Token rows are padded with a
    sentinel at both ends, so every token has two neighbours.
    """

    def __init__(self, size: int, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._words = np.empty(0, np.int64)
        self._parts = np.empty((0, size + 2), np.int32)
        self._ranks = np.empty((0, size + 1), np.int32)

    def add(self, word_indices: np.ndarray, tokens: np.ndarray) -> None:
        ranks = self._vocabulary.ranks(tokens[:, :-1], tokens[:, 1:])
        pad_width = (0, 0), (1, 1)
        self._words = np.concatenate([self._words, word_indices])
        self._parts = np.concatenate(
            [self._parts, np.pad(tokens, pad_width, constant_values=_NO_TOKEN)]
        )
        self._ranks = np.concatenate(
            [self._ranks, np.pad(ranks, pad_width, constant_values=NO_RANK)]
        )

    def merge_once(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's lowest-rank pair.

        Words with no mergeable pair are removed, and their indices and tokens are returned.
        """
        merge_pos = self._ranks.argmin(axis=1)
        min_rank = self._ranks[np.arange(len(merge_pos)), merge_pos]
        can_merge = min_rank != NO_RANK
        finished = self._words[~can_merge], self._parts[~can_merge, 1:-1]

        merge_pos = merge_pos[can_merge]
        row = np.arange(can_merge.sum())
        tokens = _delete_column_per_row(self._parts[can_merge], merge_pos)
        ranks = _delete_column_per_row(self._ranks[can_merge], merge_pos)
        tokens[row, merge_pos] = merged = self._vocabulary.merged_ids[
            min_rank[can_merge]
        ]
        ranks[row, merge_pos - 1] = self._vocabulary.ranks(
            tokens[row, merge_pos - 1], merged
        )
        ranks[row, merge_pos] = self._vocabulary.ranks(
            merged, tokens[row, merge_pos + 1]
        )
        self._words, self._parts, self._ranks = self._words[can_merge], tokens, ranks
        return finished


def _delete_column_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    is_before = np.arange(matrix.shape[1] - 1) < columns[:, None]
    return np.where(is_before, matrix[:, :-1], matrix[:, 1:])


def _merge_by_heap(byte_ids: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges to a long word in O(n log n) time, using a heap and a linked list."""
    get_rank = cache(
        lambda left, right: int(vocabulary.ranks(np.array(left), np.array(right)))
    )
    tokens = [_NO_TOKEN, *byte_ids, _NO_TOKEN]
    prev_pos = list(range(-1, len(tokens)))
    next_pos = list(range(1, len(tokens) + 1))
    heap: list[int] = []

    def push_candidate(pos: int) -> None:
        if (rank := get_rank(tokens[pos], tokens[next_pos[pos]])) != NO_RANK:
            heapq.heappush(heap, rank * len(tokens) + pos)

    for pos in range(1, len(byte_ids)):
        push_candidate(pos)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), len(tokens))
        right = next_pos[pos]
        if get_rank(tokens[pos], tokens[right]) == rank:
            tokens[pos], tokens[right] = int(vocabulary.merged_ids[rank]), _NO_TOKEN
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return [token for token in tokens if token != _NO_TOKEN]
