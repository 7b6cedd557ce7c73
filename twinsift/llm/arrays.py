"""Grouping, hashing and slicing helpers for flat numpy arrays, used inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The five XXH64 primes, and the seed used by Spark's xxhash64 function.
PRIME_1 = 0x9E3779B185EBCA87
PRIME_2 = 0xC2B2AE3D27D4EB4F
PRIME_3 = 0x165667B19E3779F9
PRIME_4 = 0x85EBCA77C2B2AE63
PRIME_5 = 0x27D4EB2F165667C5
SEED = 42
STRIPE_BYTES = 32
LOW_32_BITS_MASK = 0xFFFFFFFF


class KeyGroups:
    """Sort-based group-by over an array, with the distinct ``keys`` in ascending order."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        sorted_keys = keys[self._order]
        self._firsts = find_run_starts(sorted_keys)
        self.keys = sorted_keys[self._firsts]
        self.sizes = np.diff(self._firsts, append=len(keys))

    def fold(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-row ``values`` into one value per key."""
        return reducer.reduceat(values[self._order], self._firsts, dtype=values.dtype)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-key ``values`` to one value per row, in the original row order."""
        row_values = np.empty(len(self._order), values.dtype)
        row_values[self._order] = np.repeat(values, self.sizes)
        return row_values


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def dilate_mask(mask: np.ndarray, width: int) -> np.ndarray:
    """Return a copy of ``mask`` with each true value extended forward to ``width`` positions."""
    mask, covered_width = mask.copy(), 1
    while step := min(covered_width, width - covered_width):
        mask[step:] |= mask[:-step].copy()
        covered_width += step
    return mask


def get_list_values(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a numpy array."""
    return np.asarray(pc.list_flatten(list_column))


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including the end, with zero padding."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the final XXH64 avalanche step, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 33)) * PRIME_2
    values = (values ^ (values >> 29)) * PRIME_3
    return values ^ (values >> 32)


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Compute each sequence's hash from the hashes of its prefix and its last element."""
    return (prefix_hashes ^ (prefix_hashes >> 29)) * PRIME_1 + next_hashes


def xxh64(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each byte span, matching Spark's ``xxhash64`` but unsigned.

    Vectorised because words and shingles are too numerous and too short to hash one call at a time.
    """
    lanes = read_uint64_windows(data)
    hashes = sizes.astype(np.uint64) + (SEED + PRIME_5)
    for offset in range(0, STRIPE_BYTES - 8, 8):
        idx = np.flatnonzero(sizes >= offset + 8)
        lane = _rotate_left(lanes[starts[idx] + offset] * PRIME_2, 31) * PRIME_1
        hashes[idx] = _rotate_left(hashes[idx] ^ lane, 27) * PRIME_1 + PRIME_4
    tails = lanes[starts + (sizes & ~7)]
    idx = np.flatnonzero(sizes & 4 > 0)
    hashes[idx] = (
        _rotate_left(hashes[idx] ^ (tails[idx] & LOW_32_BITS_MASK) * PRIME_1, 23)
        * PRIME_2
        + PRIME_3
    )
    tails[idx] >>= 32
    for offset in range(3):
        idx = np.flatnonzero(sizes & 3 > offset)
        hashes[idx] = (
            _rotate_left(hashes[idx] ^ (tails[idx] >> 8 * offset & 0xFF) * PRIME_5, 11)
            * PRIME_1
        )
    hashes = mixed(hashes)
    idx = np.flatnonzero(sizes >= STRIPE_BYTES)
    view = memoryview(data)
    long_spans = zip(starts[idx].tolist(), (starts[idx] + sizes[idx]).tolist())
    digests = (
        xxhash.xxh64_intdigest(view[start:end], SEED) for start, end in long_spans
    )
    hashes[idx] = np.fromiter(digests, np.uint64, len(idx))
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
