"""Per-shard suffix array construction with the DC3 algorithm (Kärkkäinen and Sanders, 2003)."""

import numpy as np

from tideway.llm.core.arrays import dense_ranks, stable_argsort, composite_keys

_CHUNK_BYTES = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be non-negative."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1
    return _merge_nonsample_suffixes(text, _sort_sample_suffixes(text, size), size)


def compute_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor, up to ``limit``."""
    width = symbols.itemsize
    padded = symbols.tobytes() + bytes(limit * width + _CHUNK_BYTES)
    chunks = np.ndarray(len(symbols) + limit, "<u8", padded, strides=(width,))
    lcp = np.full(len(suffix_array), limit)
    active = np.arange(1, len(suffix_array))
    for depth in range(0, limit, _CHUNK_BYTES // width):
        diff_bits = (
            chunks[suffix_array[active - 1] + depth]
            ^ chunks[suffix_array[active] + depth]
        )
        differs = diff_bits != 0
        equal_bits = np.bitwise_count(~diff_bits[differs] & (diff_bits[differs] - 1))
        lcp[active[differs]] = depth + equal_bits.astype(np.int64) // (8 * width)
        active = active[~differs]
    lcp[:1] = 0
    shorter_length = len(symbols) - np.maximum(suffix_array, np.roll(suffix_array, 1))
    return np.minimum(np.minimum(lcp, limit), shorter_length)


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by leading triple, recursing on rank ties.

    The mod-1 class ends in a padded triple, so comparisons never continue into the mod-2 class.
    """
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    ranks = dense_ranks(
        composite_keys(text[sample], text[sample + 1], text[sample + 2])
    )
    all_distinct = ranks.max() == len(ranks) - 1
    ordered = sample[
        stable_argsort(ranks) if all_distinct else build_suffix_array(ranks)
    ]
    return ordered[ordered < size]


def _merge_nonsample_suffixes(
    text: np.ndarray, sample: np.ndarray, size: int
) -> np.ndarray:
    """Sort the suffixes at positions 0 modulo 3 and merge them with the sorted sample.

    Suffixes are compared by first symbol, then by the rank of the suffix at the next position. The
    sample provides those ranks for classes 0 and 1, which once merged provide them for 2 and 0.
    """
    is_mod1 = sample % 3 == 1
    mod1, mod2 = sample[is_mod1], sample[~is_mod1]
    rank = np.zeros(size + 1, np.int64)

    def sort_keys(starts: np.ndarray) -> np.ndarray:
        return text[starts] * (size + 1) + rank[starts + 1]

    rank[sample] = np.arange(1, len(sample) + 1)
    mod0 = np.arange(0, size, 3)
    mod0 = mod0[stable_argsort(sort_keys(mod0))]
    mod1_before = np.searchsorted(sort_keys(mod1), sort_keys(mod0))

    merged = _interleave(mod1, mod0, mod1_before)
    rank[merged] = np.arange(1, len(merged) + 1)
    mod2_before = np.searchsorted(sort_keys(mod2), sort_keys(mod0))
    return _interleave(sample, mod0, mod1_before + mod2_before)


def _interleave(
    existing: np.ndarray, new: np.ndarray, insertion_points: np.ndarray
) -> np.ndarray:
    is_new = np.zeros(len(existing) + len(new), bool)
    is_new[insertion_points + np.arange(len(new))] = True
    merged = np.empty(len(is_new), np.int64)
    merged[np.flatnonzero(is_new)] = new
    merged[np.flatnonzero(~is_new)] = existing
    return merged
