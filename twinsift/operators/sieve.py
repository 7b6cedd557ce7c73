"""Task-local prefilter that finds the set join postings that may have a match in their bucket.

Each posting carries its suffix, the tokens after its bucket's, as 16-bit ``codes``. That is enough
to split a bucket by the next shared token without another shuffle. Code collisions only add false
positives, and an unresolved bucket is kept in full, so no posting with a match is ever dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from twinsift.functions.arrays import flatten_lists

# Advancing a posting costs about as much as testing this many pairs.
PAIRS_PER_MOVE = 8
MAX_SPLITS = 6
# Stop splitting a bucket once its postings grow by this factor, as its sets really are similar.
MAX_GROWTH = 12
PAIRS_AT_ONCE = 200_000
# Each multiplier hashes the codes to the bit positions of one sketch.
SKETCH_HASH_MULTIPLIERS = (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def partnered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``node`` of each posting that may have a match. The input must hold whole buckets."""
    if batches := list(batches):
        postings = pa.Table.from_batches(batches)
        yield pa.record_batch(
            {"node": np.asarray(postings["node"])[_may_match(postings)]}
        )


def _may_match(postings: pa.Table) -> np.ndarray:
    codes, _, sizes = flatten_lists(postings["codes"])
    codes, end_offsets = codes.astype(np.uint64), np.cumsum(sizes)
    # The sketch of any range of codes is the XOR of two cumulative sketches.
    bit_masks = (
        np.uint64(1) << (codes * np.uint64(multiplier) >> 58)
        for multiplier in SKETCH_HASH_MULTIPLIERS
    )
    cumulative_sketches = [
        np.bitwise_xor.accumulate(np.append(np.uint64(0), bits)) for bits in bit_masks
    ]
    masses, bounds, matched = (
        np.asarray(postings[name]) for name in ("mass", "bound", "matched")
    )
    _, root_buckets, root_sizes = np.unique(
        postings["bucket"], return_inverse=True, return_counts=True
    )
    keep_mask = np.zeros(len(sizes), bool)
    row, bucket, suffix_len = np.arange(len(sizes)), root_buckets, sizes

    for depth in range(MAX_SPLITS + 1):
        is_outside_bound = matched + suffix_len < bounds[row] * masses[row]
        order = np.argsort(2 * bucket + is_outside_bound)
        row, bucket, suffix_len, matched = (
            row[order],
            bucket[order],
            suffix_len[order],
            matched[order],
        )
        bucket = np.cumsum(np.diff(bucket, prepend=-1) != 0) - 1
        min_overlap = bounds[row] ** 2 * masses[row]
        steps = np.minimum(
            suffix_len, (matched + suffix_len - min_overlap + 1).astype(np.int64)
        )
        # Postings within the bound sort first, and each pairs with all later ones in its bucket.
        pair_counts = np.cumsum(np.bincount(bucket))[bucket] - np.arange(len(row)) - 1
        pair_counts[is_outside_bound[order]] = 0
        should_split = (np.bincount(bucket, pair_counts - PAIRS_PER_MOVE * steps) > 0)[
            bucket
        ]

        sketches = [
            bits[end_offsets[row]] ^ bits[end_offsets[row] - suffix_len]
            for bits in cumulative_sketches
        ]
        scaled_mass = bounds[row] * masses[row]
        for left, right in _iter_pair_batches(pair_counts * ~should_split):
            for sketch in sketches:
                min_distance = np.bitwise_count(sketch[left] ^ sketch[right])
                min_distance = np.maximum(
                    min_distance, np.abs(suffix_len[left] - suffix_len[right])
                )
                max_overlap = (
                    matched[left]
                    + (suffix_len[left] + suffix_len[right] - min_distance) // 2
                )
                is_candidate = (
                    max_overlap * max_overlap >= scaled_mass[left] * scaled_mass[right]
                )
                left = left[is_candidate]
                right = right[is_candidate]
            keep_mask[row[left]] = keep_mask[row[right]] = True

        growth = (
            np.bincount(root_buckets[row], steps * should_split, len(root_sizes))
            / root_sizes
        )
        is_at_limit = (growth[root_buckets[row]] > MAX_GROWTH) | (depth == MAX_SPLITS)
        keep_mask[row[should_split & (is_at_limit | (matched >= min_overlap))]] = True
        parents, step = _expand_counts(steps * (should_split & ~is_at_limit))
        if not len(parents):
            break
        row, suffix_len, matched = (
            row[parents],
            suffix_len[parents] - step - 1,
            matched[parents] + 1,
        )
        bucket = bucket[parents] << 16 | (
            codes[end_offsets[row] - suffix_len - 1] & 0xFFFF
        ).view(np.int64)
    return keep_mask


def _iter_pair_batches(
    pair_counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each index ``i`` with the next ``pair_counts[i]`` indices, in batches of bounded size."""
    cumulative_counts = np.cumsum(pair_counts)
    boundaries = [
        0,
        *cumulative_counts.searchsorted(
            np.arange(PAIRS_AT_ONCE, cumulative_counts[-1], PAIRS_AT_ONCE)
        ),
        None,
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        indices, offsets = _expand_counts(pair_counts[start:end])
        yield start + indices, start + indices + offsets + 1


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based offset."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
