"""A log-frequency Bloom filter (Talbot and Osborne, 2007), built in independent segments by tasks.

Each count is quantised to a *level*, one more than its base-2 logarithm, and its key is inserted
once for every level up to that one. A lookup probes successive levels until one is missing. Levels
can therefore be overestimated, with a probability that decays geometrically per level, but never
underestimated.

A key is an integer whose upper 32 bits are its segment ID. All bits of an entry are in the same
64-bit cell, so a probe costs one memory access.
"""

from __future__ import annotations

import numpy as np

from twinsift.llm.arrays import LOW_32_BITS_MASK, mixed, concat_ranges

ENTRIES_PER_CELL = 4
BITS_PER_ENTRY = 5
MAX_LEVEL = 63


def quantise_counts(counts: np.ndarray, unit: int) -> np.ndarray:
    """Convert counts to levels: 0 below ``unit``, 1 at ``unit``, and one more for each doubling."""
    return np.frexp(counts // unit)[1]


def dequantise_levels(levels: np.ndarray, unit: int) -> np.ndarray:
    """Convert each level to the midpoint of its count range; level 0 maps to 0."""
    return np.append(0, 1.5 * unit * np.exp2(np.arange(MAX_LEVEL)) - 0.5)[levels]


def build_segment(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build one segment's cells, sized by entry count to keep the false positive rate near 0.4%."""
    keys = keys[levels > 0]
    levels = levels[levels > 0]
    hashes = _hash_entries(
        np.repeat(keys, levels), concat_ranges(np.ones_like(levels), levels)
    )
    cells = np.zeros(len(hashes) // ENTRIES_PER_CELL + 1, np.uint64)
    np.bitwise_or.at(
        cells, _get_cell_index(hashes, len(cells)), _get_bit_pattern(hashes)
    )
    return cells.view(np.int64)


def read_levels(cells: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level, where segment ``s`` is ``cells[offsets[s] : offsets[s + 1]]``."""
    levels = np.zeros(len(keys), np.int8)
    active_indices = np.arange(len(keys))
    segment_sizes = np.diff(offsets)
    for level in range(1, MAX_LEVEL + 1):
        hashes = _hash_entries(keys, level)
        segment_ids = keys >> 32
        cell_bits = cells[
            offsets[segment_ids] + _get_cell_index(hashes, segment_sizes[segment_ids])
        ].view(np.uint64)
        hit_indices = np.flatnonzero(_get_bit_pattern(hashes) & ~cell_bits == 0)
        if not len(hit_indices):
            break
        keys = keys[hit_indices]
        active_indices = active_indices[hit_indices]
        levels[active_indices] = level
    return levels


def _hash_entries(keys: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
    return mixed(
        (keys.astype(np.int64) & LOW_32_BITS_MASK | levels << 32).view(np.uint64)
    )


def _get_cell_index(hashes: np.ndarray, num_cells: np.ndarray | int) -> np.ndarray:
    return (hashes >> 32).view(np.int64) * num_cells >> 32


def _get_bit_pattern(hashes: np.ndarray) -> np.ndarray:
    pattern = np.zeros_like(hashes)
    for shift in range(0, 6 * BITS_PER_ENTRY, 6):
        pattern |= np.uint64(1) << (hashes >> shift & 63)
    return pattern
