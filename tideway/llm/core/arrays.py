"""NumPy helpers for ragged arrays, stored as a flat array of values plus list offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_KEY_BITS = 63


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers. Empty lists sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.int64)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    run_starts = np.flatnonzero(run_start_mask(*columns))
    return run_starts, np.diff(run_starts, append=len(columns[0]))


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight exceeds ``limit`` by at most their last item."""
    for start, length in zip(
        *runs(lengths_to_offsets(weights)[:-1] // limit), strict=True
    ):
        yield slice(int(start), int(start + length))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative keys.

    Sorting is several times faster than argsorting, so the index is packed into each key's unused
    bits when it fits.
    """
    index_bits = len(keys).bit_length()
    if _bits(keys) + index_bits > _KEY_BITS:
        return np.argsort(keys, kind="stable")
    packed = (keys.astype(np.int64, copy=False) << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key."""
    order = stable_argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
    return ranks


def composite_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode each row as an integer, preserving order and equality. Values must be non-negative."""
    keys = columns[0].astype(np.int64)
    available_bits = _KEY_BITS - len(keys).bit_length()
    for column in columns[1:]:
        column_bits = _bits(column)
        if _bits(keys) + column_bits > available_bits:
            keys = dense_ranks(keys)
        keys = (keys << column_bits) | column
    return keys


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer, which is bijective."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` symbols."""
    hashes = symbols.astype(np.uint64)
    shifts = _doubling_shifts(width)
    for shift, factor in zip(
        shifts, mix64(np.arange(len(shifts)) + 1) | 1, strict=True
    ):
        hashes = hashes[:-shift] * factor + hashes[shift:]
    return mix64(hashes)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for shift in _doubling_shifts(width):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted keys for each target. Return a found mask and indices (valid if found)."""
    indices = np.searchsorted(keys, targets)
    if not len(keys):
        return np.zeros(len(targets), bool), indices
    return keys.take(indices, mode="clip") == targets, indices


def make_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _bits(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``width``, at most doubling it each step."""
    return [
        min(1 << step, width - (1 << step)) for step in range((width - 1).bit_length())
    ]
