"""Build the suffix array and permuted longest common prefix (PLCP) array of a single shard.

Suffixes are sorted by induced sorting with SA-IS (Nong, Zhang and Chan, 2009). The PLCP array
follows Kärkkäinen, Manzini and Puglisi (2009): only irreducible LCP values are computed directly,
and the rest are derived in text order.
"""

from __future__ import annotations

import numpy as np

from twinsift.llm.arrays import LOW_32_BITS_MASK

EMPTY_SLOT = -1
NO_BUCKET = -1
MIN_VECTORIZED_BATCH_SIZE = 48
MAX_SWEEP_BATCH_SIZE = 1 << 15
COMPARE_BATCH_SIZE = 1 << 16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    if not len(text):
        return np.empty(0, np.int64)
    return _sort_suffixes(_append_sentinel(text))[1:]


def build_permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its lexicographic predecessor, in text order."""
    symbols = _append_sentinel(text)
    positions = np.arange(len(text))
    predecessors = np.full(len(text), len(text))
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    irreducible = np.flatnonzero(symbols[positions - 1] != symbols[predecessors - 1])
    match_ends = np.zeros(len(text), np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        symbols, irreducible, predecessors[irreducible], len(text) - irreducible
    )
    return np.maximum(np.maximum.accumulate(match_ends) - positions, 0)


def _append_sentinel(text: np.ndarray) -> np.ndarray:
    symbols = np.zeros(len(text) + 1, np.int32)
    symbols[:-1] = text.astype(np.int32) + 1
    return symbols


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text that ends in a unique 0 sentinel."""
    is_s_type = _classify_suffixes(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    initial_order = _induced_sort(
        symbols, is_s_type, lms_positions[np.argsort(symbols[lms_positions])]
    )
    lms_lengths = np.zeros(len(symbols), np.int32)
    lms_lengths[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    sorted_lms = initial_order[lms_lengths[initial_order] > 0]
    left = sorted_lms[:-1]
    right = sorted_lms[1:]
    sizes = lms_lengths[sorted_lms[1:]]
    is_equal = lms_lengths[left] == sizes
    is_equal[is_equal] = (
        _common_prefix_lengths(
            symbols, left[is_equal], right[is_equal], sizes[is_equal]
        )
        >= sizes[is_equal]
    )
    if is_equal.any():
        lms_ranks = np.zeros(len(symbols), np.int32)
        lms_ranks[right] = np.cumsum(~is_equal)
        sorted_lms = lms_positions[_sort_suffixes(lms_ranks[lms_positions])]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which are smaller than the next suffix.

    Every position in a run of equal symbols has the same type as the last one in the run.
    """
    diffs = np.diff(symbols)
    run_ends = np.flatnonzero(diffs != 0)
    return np.append(
        np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1)), True
    )


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the leftmost S-type (LMS) suffixes at the ends of their buckets, then induce the
    L-type suffixes in a left-to-right sweep and the S-type suffixes in a right-to-left sweep.
    """
    alphabet_size = int(symbols.max()) + 1
    type_counts = np.bincount(2 * symbols + is_s_type, minlength=2 * alphabet_size)
    bucket_sizes = type_counts[::2] + type_counts[1::2]
    bucket_ends = np.cumsum(bucket_sizes)
    is_s_slot = np.repeat(np.tile([False, True], alphabet_size), type_counts)
    order = np.where(is_s_slot, 0, EMPTY_SLOT)
    lms_offsets = bucket_ends - np.cumsum(
        np.bincount(symbols[lms_positions], minlength=alphabet_size)
    )
    order[lms_offsets[symbols[lms_positions]] + np.arange(len(lms_positions))] = (
        lms_positions
    )
    _induce_sweep(
        order, np.where(is_s_type, NO_BUCKET, symbols), bucket_ends - bucket_sizes
    )
    order[1:][is_s_slot[1:]] = EMPTY_SLOT
    _induce_sweep(
        order[::-1],
        np.where(is_s_type & (symbols > 0), symbols, NO_BUCKET),
        len(order) - bucket_ends,
    )
    return order


def _induce_sweep(order: np.ndarray, buckets: np.ndarray, heads: np.ndarray) -> None:
    """Scan ``order`` once, appending each suffix's text predecessor to its bucket, if it has one.

    All entries before the next empty slot are final, so they are processed as one vectorized batch.
    For small batches, such as in a run of one symbol, a sequential loop is faster.
    """
    start, batch_size = 0, MIN_VECTORIZED_BATCH_SIZE
    while start < len(order):
        lookahead = order[start : start + min(4 * batch_size, MAX_SWEEP_BATCH_SIZE)]
        batch_size = int((lookahead == EMPTY_SLOT).argmax()) or len(lookahead)
        if batch_size < MIN_VECTORIZED_BATCH_SIZE:
            batch_size = 4 * MIN_VECTORIZED_BATCH_SIZE
            _induce_sequential(
                *map(
                    memoryview,
                    (order[start : start + batch_size], order, buckets, heads),
                )
            )
        else:
            _induce_vectorized(lookahead[:batch_size] - 1, order, buckets, heads)
        start += batch_size


def _induce_sequential(
    batch: memoryview, order: memoryview, buckets: memoryview, heads: memoryview
) -> None:
    for position in batch:
        if (bucket := buckets[position - 1]) != NO_BUCKET:
            order[heads[bucket]] = position - 1
            heads[bucket] += 1


def _induce_vectorized(
    positions: np.ndarray, order: np.ndarray, buckets: np.ndarray, heads: np.ndarray
) -> None:
    target_buckets = buckets[positions]
    (valid_indices,) = (target_buckets != NO_BUCKET).nonzero()
    sort_keys = target_buckets[valid_indices].astype(np.int64) << 32 | valid_indices
    sort_keys.sort()
    target_buckets = sort_keys >> 32
    indices = np.arange(len(sort_keys))
    run_starts = indices.copy()
    run_starts[1:] *= target_buckets[1:] != target_buckets[:-1]
    slots = heads[target_buckets] + indices - np.maximum.accumulate(run_starts)
    order[slots] = positions[sort_keys & LOW_32_BITS_MASK]
    np.add.at(heads, target_buckets, 1)


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes.

    Comparison may stop early once a pair reaches its entry in ``limits``.
    """
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        offsets = lengths[active, None] + np.arange(
            max(1, COMPARE_BATCH_SIZE // len(active))
        )
        left_chunk, right_chunk = (
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        matches = np.logical_and.accumulate(left_chunk == right_chunk, axis=1)
        lengths[active] += matches.sum(axis=1)
        active = active[matches[:, -1] & (lengths[active] < limits[active])]
    return lengths
