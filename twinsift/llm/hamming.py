"""Exact Hamming distance search over 64-bit fingerprints, using the general pigeonhole principle.

The bits are split into parts, and a total *budget* of ``max_distance + 1`` is allocated among them.
Two fingerprints within the maximum distance must then differ, in at least one part, by fewer bits
than that part's budget (Qin et al., 2018). Any such allocation finds every neighbour, so each
fingerprint uses the one with the lowest estimated cost, avoiding parts where its own value falls in
a large bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, expr, posexplode

from twinsift.functions.arrays import flatten_lists
from twinsift.llm.blocks import summed
from twinsift.operators.graph import local_connected_components
from twinsift.operators.relational import skew_safe_join, with_column_no_inline

FINGERPRINT_BITS = 64
HALF_PART_BITS = 16
TILE_SIZE = 256
COMPARISONS_PER_PROBE = 30
PROBE_BATCH_SIZE = 1 << 18

BitPartition = Sequence[int]


def find_spanning_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``node``, ``lower``) with the same connected components as the graph of all
    pairs within ``max_distance`` bits.

    ``fingerprints_df`` must have distinct ``fingerprint`` values and is scanned several times.
    Pairs are never materialised: each probe verifies one tile of a bucket in place, and each batch
    of verified neighbours is reduced to a spanning forest before the shuffle.
    """
    total, correlation = _compute_bit_statistics(fingerprints_df)
    parts = partition_correlated_bits(correlation, part_count(total, max_distance))
    neighbours_sql = f"filter(tile, m -> m < fingerprint AND bit_count(m ^ fingerprint) <= {max_distance})"
    probes_df = _generate_probes(fingerprints_df, parts, max_distance)
    candidates_df = skew_safe_join(
        probes_df, _build_tiles(fingerprints_df, parts), ["part", "value"]
    )
    verified_df = with_column_no_inline(
        candidates_df, "near", expr(neighbours_sql)
    ).filter("size(near) > 0")
    return verified_df.select("fingerprint", "near").mapInArrow(
        _build_spanning_forests, "node bigint, lower bigint"
    )


def part_count(total: int, max_distance: int) -> int:
    """Return the part count that minimises search cost for ``total`` uniform fingerprints.

    Fewer, wider parts need more probes but keep buckets small, so they are cheaper at scale.
    """

    def estimate_cost(count: int) -> float:
        width = FINGERPRINT_BITS // count
        costs = _compute_hamming_ball_sizes(width, max_distance) * (
            COMPARISONS_PER_PROBE + total / 2**width
        )
        return costs[allocate_distance_budget([costs[None]] * count)].sum()

    return min(range(2, max(2, max_distance + 1) + 1), key=estimate_cost)


def partition_correlated_bits(
    correlation: np.ndarray, count: int
) -> list[BitPartition]:
    """Group correlated bits into the same part, so that the parts are nearly independent."""
    abs_correlation = np.abs(correlation)
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for width in map(len, np.array_split(unassigned, count)):
        part = []
        while len(part) < width:
            part.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        parts.append(part)
    return parts


def allocate_distance_budget(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Find each fingerprint's minimum-cost allocation of the full budget by dynamic programming.

    ``costs[part][fingerprint, budget]`` is the cost of giving a part that budget, from zero up to
    the full amount. The result is indexed by fingerprint and part.
    """
    num_rows, num_budgets = costs[0].shape
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        total_costs = np.full((num_rows, num_budgets, num_budgets), np.inf)
        for budget in range(num_budgets):
            total_costs[:, budget:, budget] = (
                min_costs[:, : num_budgets - budget] + part_costs[:, [budget]]
            )
        min_costs = total_costs.min(axis=2)
        backpointers.append(total_costs.argmin(axis=2))
    remaining = np.full(num_rows, num_budgets - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)])


def _compute_bit_statistics(fingerprints_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the correlation matrix of their bits."""

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = _unpack_bits(batch).astype(np.float64)
        return np.append(bits.T @ bits, len(bits)).astype(np.int64)

    *cooccurrences, total = summed(
        fingerprints_df, count_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
    )
    joint_probs = np.reshape(cooccurrences, (FINGERPRINT_BITS, FINGERPRINT_BITS)) / max(
        total, 1
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    return total, covariance / np.outer(stddev, stddev)


def _count_by_distance(
    fingerprints_df: DataFrame, parts: list[BitPartition], max_distance: int
) -> np.ndarray:
    """Count the fingerprints at each Hamming distance from every possible half-part value. The
    result is indexed by part, half, value and distance."""
    shape = (len(parts), 2, 1 << HALF_PART_BITS)

    def count_half_values(batch: pa.RecordBatch) -> np.ndarray:
        halves = [
            half
            for part in parts
            for half in _get_half_values(_unpack_bits(batch), part)
        ]
        return np.concatenate(
            [np.bincount(half, minlength=shape[2]) for half in halves]
        )

    counts = np.zeros((*shape, max_distance + 1), np.float32)
    counts[..., 0] = summed(
        fingerprints_df, count_half_values, math.prod(shape)
    ).reshape(shape)
    for bit in range(HALF_PART_BITS):
        counts[..., 1:] += counts[:, :, np.arange(shape[2]) ^ 1 << bit, :-1]
    return counts[:, :, : 1 << math.ceil(len(parts[0]) / 2)]


def _estimate_costs(
    bits: np.ndarray, part: BitPartition, counts: np.ndarray
) -> np.ndarray:
    """Estimate probe plus candidate cost per budget, assuming the part's halves are independent."""
    first_hist, second_hist = (
        half_counts[half]
        for half_counts, half in zip(counts, _get_half_values(bits, part))
    )
    second_hist = second_hist / counts[1, :, 0].sum()
    num_distances = first_hist.shape[1]
    candidates = np.zeros((len(bits), num_distances + 1))
    for first_dist in range(num_distances):
        candidates[:, 1 + first_dist :] += (
            first_hist[:, [first_dist]] * second_hist[:, : num_distances - first_dist]
        )
    return candidates.cumsum(
        axis=1
    ) + COMPARISONS_PER_PROBE * _compute_hamming_ball_sizes(
        len(part), num_distances - 1
    )


def _generate_probes(
    fingerprints_df: DataFrame, parts: list[BitPartition], max_distance: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and bucket (``part``, ``value``) that it must probe."""
    sc = fingerprints_df.sparkSession.sparkContext
    counts_bc = sc.broadcast(_count_by_distance(fingerprints_df, parts, max_distance))

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bits = np.asarray(batch["fingerprint"]), _unpack_bits(batch)
            budgets = allocate_distance_budget(
                [_estimate_costs(bits, *args) for args in zip(parts, counts_bc.value)]
            )
            for part_id, part in enumerate(parts):
                for num_flips in range(budgets[:, part_id].max()):
                    yield from _generate_probe_batches(
                        values[budgets[:, part_id] > num_flips],
                        part_id,
                        part,
                        num_flips,
                    )

    return fingerprints_df.mapInArrow(
        emit_probes, "part int, value bigint, fingerprint bigint"
    )


def _generate_probe_batches(
    values: np.ndarray, part_id: int, part: BitPartition, num_flips: int
) -> Iterator[pa.RecordBatch]:
    """Yield probes for the buckets that differ from each value in ``num_flips`` bits of the part."""
    flip_masks = np.array(
        [_build_bit_mask(bits) for bits in combinations(part, num_flips)]
    )
    for chunk in np.array_split(
        values, math.ceil(len(values) * len(flip_masks) / PROBE_BATCH_SIZE)
    ):
        buckets = (chunk[:, None] & _build_bit_mask(part) ^ flip_masks).ravel()
        columns = [
            np.full(len(buckets), part_id, np.int32),
            buckets,
            chunk.repeat(len(flip_masks)),
        ]
        yield pa.record_batch(columns, ["part", "value", "fingerprint"])


def _build_tiles(fingerprints_df: DataFrame, parts: list[BitPartition]) -> DataFrame:
    """Group fingerprints by ``part`` and ``value``, salted into arrays of about ``TILE_SIZE``."""
    bucket_cols = ["part", "value"]
    part_values = array(
        *(col("fingerprint").bitwiseAND(_build_bit_mask(part)) for part in parts)
    )
    entries_df = fingerprints_df.select(
        "fingerprint", posexplode(part_values).alias(*bucket_cols)
    )
    hot_buckets_df = (
        entries_df.groupBy(*bucket_cols).count().filter(f"count > {TILE_SIZE}")
    )
    salt = expr(f"pmod(xxhash64(fingerprint), ceil(count / {TILE_SIZE}))")
    tile_groups = skew_safe_join(
        entries_df, hot_buckets_df, bucket_cols, "left"
    ).groupBy(*bucket_cols, salt)
    return tile_groups.agg(collect_list("fingerprint").alias("tile")).select(
        *bucket_cols, "tile"
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbours, row_indices, _ = flatten_lists(batch["near"])
        nodes, roots = local_connected_components(
            np.asarray(batch["fingerprint"])[row_indices], neighbours
        )
        yield pa.record_batch(
            {"node": nodes[nodes > roots], "lower": roots[nodes > roots]}
        )


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    raw_bytes = np.asarray(batch["fingerprint"]).astype("<i8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, FINGERPRINT_BITS)


def _get_half_values(bits: np.ndarray, part: BitPartition) -> list[np.ndarray]:
    return [
        bits[:, half] @ (1 << np.arange(len(half))) for half in np.array_split(part, 2)
    ]


def _build_bit_mask(bit_positions: BitPartition) -> int:
    unsigned_mask = sum(1 << bit for bit in bit_positions)
    return int.from_bytes(unsigned_mask.to_bytes(FINGERPRINT_BITS // 8), signed=True)


def _compute_hamming_ball_sizes(width: int, max_distance: int) -> np.ndarray:
    """Return the probe count of a ``width``-bit part for budgets 0 to ``max_distance + 1``."""
    return np.cumsum(
        [0.0, *(math.comb(width, num_flips) for num_flips in range(max_distance + 1))]
    )
