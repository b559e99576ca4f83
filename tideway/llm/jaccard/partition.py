"""Partition-based signatures for set similarity joins (Deng, Li, Wen and Feng, 2015).

If two sets have Jaccard similarity >= t, their symmetric difference is at most d = (1 - t) / t
times the smaller size. All sets in a size band hash their shingles into the same number of
segments. Unequal subsets in a segment imply at least one difference, or at least two if no single
deletion makes them equal. Any d + 1 probe *steps* therefore find all matches of a set: the first
step in a segment looks up equal subsets, and the second looks up those one deletion away.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tideway.llm.core.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tideway.llm.jaccard.shingles import ShingleSets

# Maximum set size in each band.
_BAND_UPPER_BOUNDS = np.ceil(8 * 1.5 ** np.arange(50)).astype(np.int64)


class Signatures(NamedTuple):
    """Subset hashes, each with its set's ``row`` in the batch, its ``band`` and its ``segment``.

    ``segments`` is the band's segment count, and ``steps`` is the number of probe steps the set
    requires in that band.
    """

    signature: np.ndarray
    row: np.ndarray
    band: np.ndarray
    segment: np.ndarray
    segments: np.ndarray
    steps: np.ndarray

    @property
    def is_empty(self) -> np.ndarray:
        return self.signature == _empty_subset_signature(self.band, self.segment).view(
            np.int64
        )


class SetPartition:
    """Splits each set into segments, for its own size band and any that may hold a smaller match."""

    def __init__(self, sets: ShingleSets, threshold: Fraction):
        min_match_size = -(-sets.sizes * threshold.numerator // threshold.denominator)
        min_band = np.searchsorted(_BAND_UPPER_BOUNDS, min_match_size)
        band_counts = np.where(
            sets.sizes > 0,
            np.searchsorted(_BAND_UPPER_BOUNDS, sets.sizes) - min_band + 1,
            0,
        )
        row = lengths_to_parent_indices(band_counts)
        band = concat_ranges(min_band, band_counts)
        sizes = sets.sizes[row]
        steps = _required_steps(np.minimum(sizes, _BAND_UPPER_BOUNDS[band]), threshold)
        # Extra segments let a set skip subsets that happen to be frequent.
        segment_counts = (
            _required_steps(_BAND_UPPER_BOUNDS[band], threshold) * 9 // 8 + 2
        )

        self._hashes = sets.hashes[
            concat_ranges(lengths_to_offsets(sets.sizes)[row], sizes)
        ]
        self._subset_of = np.repeat(lengths_to_offsets(segment_counts)[:-1], sizes)
        self._subset_of += (self._hashes >> 33).view(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 31

        set_band_idx = lengths_to_parent_indices(segment_counts)
        segment = concat_ranges(0, segment_counts)
        hash_sums = _empty_subset_signature(band[set_band_idx], segment)
        np.add.at(hash_sums, self._subset_of, self._hashes)
        self._subsets = Signatures(
            hash_sums.view(np.int64),
            row[set_band_idx],
            band[set_band_idx],
            segment,
            segment_counts[set_band_idx],
            steps[set_band_idx],
        )

    def subsets(self) -> Signatures:
        """Return one signature per segment, including empty segments."""
        return self._subsets

    def deletions(self) -> Signatures:
        """For each shingle, return the signature of its subset with that shingle removed."""
        full_subsets = Signatures(
            *(column[self._subset_of] for column in self._subsets)
        )
        return full_subsets._replace(
            signature=full_subsets.signature - self._hashes.view(np.int64)
        )


def _empty_subset_signature(band: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return mix64((band << 40) + segment + 1)


def _required_steps(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.numerator + 1
    )
