"""NumPy and Arrow helpers for ragged arrays, where each row is a variable-length list."""

import numpy as np
import pandas as pd
import pyarrow as pa

# The multipliers and shifts of the SplitMix64 finalizer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def hash_combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Compute a well-mixed 64-bit hash of each ordered pair of integers."""
    mixed = (_as_uint64(first) + np.uint64(1)) * _GOLDEN_RATIO + _as_uint64(second)
    for shift, multiplier in _MIX_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(_LAST_SHIFT)
    return mixed.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 64-bit keys, optimized for well-mixed hashes.

    ``sort`` is faster than ``argsort``, so each index is packed into the low bits of its key. Only
    the few keys that collide in all remaining bits then need reordering.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    order = keys & ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    reordered_keys = keys[order]
    is_sorted = (reordered_keys[:-1] <= reordered_keys[1:]).all()
    return order if is_sorted else order[np.argsort(reordered_keys, kind="stable")]


def grouped(group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the stable sort order of small integers, followed by their ``value_counts``."""
    order = np.argsort(group_ids, kind="stable")
    starts = run_starts(group_ids[order])
    return order, group_ids[order[starts]], np.diff(starts, append=len(order))


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def pair_counts(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sorted distinct ``(row, value)`` pairs and counts. Values must fit in 32 bits."""
    pairs, counts = value_counts(rows.astype(np.int64) << 32 | values)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of an Arrow list array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


class KeyIndex:
    """A hash table from distinct 64-bit keys to their positions."""

    def __init__(self, keys: np.ndarray):
        self._index = pd.Index(keys, dtype=np.int64)

    def __len__(self) -> int:
        return len(self._index)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is not found."""
        return self._index.get_indexer(keys)


def _as_uint64(values: np.ndarray | int) -> np.ndarray:
    return np.atleast_1d(np.asarray(values, np.int64)).view(np.uint64)
