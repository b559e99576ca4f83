"""Wavelet tree: a compressed sequence that supports rank queries."""

import numpy as np

from tideway.llm.core.arrays import lengths_to_offsets

_LEAF = -1


class BitVector:
    """Bits packed into 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones = lengths_to_offsets(np.bitwise_count(self._words))

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        prefix_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones[word_index] + np.bitwise_count(
            self._words[word_index] & prefix_mask
        )


class WaveletTree:
    """A wavelet tree over a sequence that contains every symbol from 0 to k, for some k > 0.

    Nodes are balanced by symbol frequency rather than alphabet size. Frequent symbols therefore get
    short paths, and the tree's size is close to the entropy of the sequence.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(symbols))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        levels, num_nodes = [], 0
        while len(low):
            sizes = self.smaller[high] - self.smaller[low]
            median = np.searchsorted(self.smaller, self.smaller[low] + sizes // 2)
            splits = np.clip(median, low + 1, high - 1)
            bits = symbols >= np.repeat(splits, sizes)

            num_nodes += len(low)
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            is_internal = high - low > 1
            children = np.where(
                is_internal, num_nodes + np.cumsum(is_internal) - 1, _LEAF
            )
            levels.append((bits, sizes, splits, children.reshape(2, -1).T.ravel()))

            in_next_level = np.repeat(
                is_internal, self.smaller[high] - self.smaller[low]
            )
            symbols = np.concatenate([symbols[~bits], symbols[bits]])[in_next_level]
            low, high = low[is_internal], high[is_internal]

        bits, sizes, self._splits, self._children = map(
            np.concatenate, zip(*levels, strict=True)
        )
        self.bit_count = len(bits)
        self._bits = BitVector(bits)
        self._starts = lengths_to_offsets(sizes)
        self._ones_at_start = self._bits.ones_before(self._starts)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        ranks = np.empty(len(symbols), np.int64)
        query_ids = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            go_right = symbols >= self._splits[node]
            ones = self._bits.ones_before(self._starts[node] + positions)
            ones -= self._ones_at_start[node]
            positions = np.where(go_right, ones, positions - ones)
            ranks[query_ids] = positions
            node = self._children[2 * node + go_right]
            active = np.flatnonzero(node != _LEAF)
            query_ids = query_ids[active]
            node = node[active]
            symbols = symbols[active]
            positions = positions[active]
        return ranks
