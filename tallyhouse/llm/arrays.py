"""Array helpers for the work inside tasks. A list of lists is kept as values and offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each list starts when they are laid end to end, and last of all their total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that it belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of numbers or rows; zero for an empty one."""
    filled = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(filled), *values.shape[1:]), values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first always does."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh less than `limit`, not counting their last item."""
    firsts = np.flatnonzero(run_start_mask(lengths_to_offsets(weights)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*firsts.tolist(), len(weights)]))


def slices_by_size(count: int, size: int) -> Iterator[slice]:
    """Consecutive slices of at most `size` items that cover `count` items."""
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit integers in which every bit depends on all others."""
    # The multipliers and shifts are those of the SplitMix64 generator.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a column of lists of numbers. A null list is empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


class HashTable:
    """A fixed map from distinct unsigned 64-bit keys to integers, probed for many keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        bits = (8 * len(keys) + 1).bit_length()
        self._shift = 64 - bits
        self._last = (1 << bits) - 1
        self._missing = missing
        self._keys = np.zeros(1 << bits, np.uint64)
        self._values = np.full(1 << bits, missing, np.int32)
        slots = self._home(keys)
        while len(keys):
            free = self._values[slots] == missing
            self._keys[slots[free]] = keys[free]
            placed = free & (self._keys[slots] == keys)
            self._values[slots[placed]] = values[placed]
            keys = keys[~placed]
            values = values[~placed]
            slots = (slots[~placed] + 1) & self._last

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or `missing`."""
        slots = self._home(keys)
        found = self._values[slots]
        pending = np.flatnonzero((found != self._missing) & (self._keys[slots] != keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & self._last
            found[pending] = self._values[slots]
            taken = (found[pending] != self._missing) & (
                self._keys[slots] != keys[pending]
            )
            pending, slots = pending[taken], slots[taken]
        return found

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> self._shift).view(np.int64)
