"""Per-shard FM-index with matching statistics by backward search (Ohlebusch et al., 2010)."""

import numpy as np

from tideway.llm.core.arrays import lengths_to_parent_indices, concat_ranges
from tideway.llm.repeats.suffix_array import compute_lcp_array, build_suffix_array
from tideway.llm.repeats.wavelet_tree import WaveletTree

# The search is vectorized over lanes of this many symbols, which advance in lockstep.
_LANE_SIZE = 128


class FmIndex:
    """An FM-index of texts over the symbols 0 to k, for matches of up to ``depth`` symbols.

    Stores the Burrows-Wheeler transform in a wavelet tree, along with the nested LCP intervals up
    to ``depth``. Neither the texts nor their suffix array are retained.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, depth: int):
        delimited = np.insert(symbols + 1, offsets[1:], 0)
        suffix_array = build_suffix_array(delimited)
        self._depth, self._size = depth, len(delimited)
        self._transform = WaveletTree(delimited[suffix_array - 1])
        lcp = np.append(compute_lcp_array(delimited, suffix_array, depth), 0)
        self._shared = lcp.astype(np.min_scalar_type(depth))
        self._enclosing = _enclosing_intervals(self._shared)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position, capped at ``depth``.

        A match must occur at least ``occurrences`` times in the index. Use 2 when the query text
        is itself indexed.
        """
        start, stop, position = self._lanes(offsets)
        interval = np.tile([0, self._size], (len(start), 1))
        length = np.zeros(len(start), np.int64)
        statistics = np.zeros(len(symbols), np.int64)
        while len(position):
            extended = self._extend(interval, symbols[position - 1] + 1)
            found = extended[:, 1] - extended[:, 0] >= occurrences
            must_shorten = ~found & (length > 0)
            interval[found], length[found] = extended[found], length[found] + 1
            interval[must_shorten], length[must_shorten] = self._shorten(
                interval[must_shorten]
            )

            position -= ~must_shorten
            should_record = ~must_shorten & (position < stop)
            statistics[position[should_record]] = length[should_record]
            active = position > start
            start = start[active]
            stop = stop[active]
            position = position[active]
            interval = interval[active]
            length = length[active]
        return np.minimum(statistics, self._depth)

    def _lanes(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each lane's start, end and initial search position (up to ``depth`` past it)."""
        lane_counts = -(-np.diff(offsets) // _LANE_SIZE)
        text_index = lengths_to_parent_indices(lane_counts)
        start = offsets[text_index] + concat_ranges(0, lane_counts) * _LANE_SIZE
        return (
            start,
            start + _LANE_SIZE,
            np.minimum(start + _LANE_SIZE + self._depth, offsets[text_index + 1]),
        )

    def _extend(self, interval: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Run one backward search step: prepend a symbol to each match and return its interval."""
        bound_symbols = np.repeat(symbols, 2)
        ranks = self._transform.rank(bound_symbols, interval.ravel())
        return (self._transform.smaller[bound_symbols] + ranks).reshape(-1, 2)

    def _shorten(self, interval: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Truncate each match to its parent LCP interval; return that interval and match length."""
        low, high = interval.T
        boundary = np.where(self._shared[low] >= self._shared[high], low, high)
        return self._enclosing[boundary], self._shared[boundary]


def _enclosing_intervals(lcp: np.ndarray) -> np.ndarray:
    """For each adjacent suffix pair, return the interval of suffixes with their common prefix."""
    intervals = np.tile(np.array([0, len(lcp) - 1], np.int32), (len(lcp), 1))
    for depth in np.unique(lcp)[1:]:
        boundaries = np.flatnonzero(lcp == depth)
        shallower = np.flatnonzero(lcp < depth)
        next_smaller = np.searchsorted(shallower, boundaries)
        intervals[boundaries] = np.column_stack(
            [shallower[next_smaller - 1], shallower[next_smaller]]
        )
    return intervals
