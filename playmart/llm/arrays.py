"""Executor-side helpers for ragged arrays, stored as flat values plus each list's start offset."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each flattened value's parent list, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most `limit`; an oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default=0
) -> np.ndarray:
    """Binary-search the sorted `keys` and return each query key's value, or `default` if absent."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


class KeyIndex:
    """A linear-probing hash table for vectorized lookups of 64-bit `keys`."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._bits = (4 * len(keys) + 1).bit_length()
        self._places = np.full(2**self._bits, -1, np.int32)
        # The last write to a slot wins, so insert in reverse to favor a key's first occurrence.
        pending = np.arange(len(keys))[::-1]
        slots = self._slots(keys)[::-1]
        while len(pending):
            is_free = self._places.take(slots) < 0
            self._places[slots[is_free]] = pending[is_free]
            collisions = np.flatnonzero(self._places.take(slots) != pending)
            pending = pending[collisions]
            slots = (slots[collisions] + 1) % len(self._places)

    def __len__(self) -> int:
        return len(self.keys)

    def __reduce__(self) -> tuple:
        return type(self), (self.keys,)

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the index of each query key's first occurrence, or -1 if absent."""
        slots = self._slots(query_keys)
        indices = self._places.take(slots).astype(np.int64)
        if not len(self):
            return indices
        pending = np.flatnonzero(
            (self.keys.take(indices) != query_keys) & (indices >= 0)
        )
        slots = slots[pending]
        while len(pending):
            slots += 1
            indices[pending] = candidates = self._places.take(slots, mode="wrap")
            collisions = np.flatnonzero(
                (self.keys.take(candidates) != query_keys[pending]) & (candidates >= 0)
            )
            pending = pending[collisions]
            slots = slots[collisions]
        return indices

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _GOLDEN_RATIO >> 64 - self._bits).view(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer to distribute them uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list sizes of an Arrow list array."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes
