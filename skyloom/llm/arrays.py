"""Index arithmetic for ragged arrays: variable-length rows stored in one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size pair."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def batch_ranges_by_weight(
    weights: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges whose weight exceeds `limit` by at most the last row."""
    return pairwise(run_offsets(sizes_to_offsets(weights)[:-1] // limit).tolist())


def update_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix each value into the corresponding 64-bit hash."""
    mixed = (hashes ^ values) * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(29))) * _HASH_MULTIPLIER


def to_list_array(
    offsets: np.ndarray, values, null_mask: pa.Array | None = None
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )
