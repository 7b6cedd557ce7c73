"""Use quantized vectors to prune the cells that each vector must search at full precision.

A vector probes many cells, but its nearest neighbours lie in only a few of them, so all its cells
are first probed at one byte per dimension. The angle between a vector and its quantized form (its
*slack*) bounds the error in its angle to any other vector. A cell is pruned only if its upper bound
on the score is below the lower bounds from other cells, so the subsequent search returns exactly
the same neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, explode, lit, pmod

from twinsift.functions.arrays import (
    to_list_array,
    as_matrix,
    lookup_sorted,
    normalize_rows,
)
from twinsift.functions.text import SCORE_SCALE
from twinsift.operators import parcels, tiles
from twinsift.operators.kernels import SCORE_BATCH_SIZE
from twinsift.operators.records import RECORD_KEY
from twinsift.operators.relational import never_broadcast
from twinsift.runtime import get_total_cores, materialize_result

# Pruning pays off with at least this many probes and over VISITS_PER_PLACE per requested neighbour.
SCREENED_FROM = 250_000
VISITS_PER_PLACE = 3
VISITS_PER_TASK = 500_000
# Slack values and bounds are shuffled as 16-bit fixed-point numbers, rounded conservatively.
QUANTIZATION_STEPS = 2**14
# Scores within this margin may tie after rounding.
TIE_MARGIN = 2 / SCORE_SCALE
# Targets (hosts) are shuffled only once, so they can use higher precision than queries (guests).
GUEST_TYPE, HOST_TYPE = np.int8, np.int16


def prune_cells(
    located: DataFrame, targets: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``located`` with ``cells`` pruned two ways: to those that may contain one of a vector's
    top ``count`` targets, and to those where it may be one of a target's top ``count`` queries.
    """
    num_vectors, num_probes = located.selectExpr(
        "count(*)", "coalesce(sum(size(cells)), 0)"
    ).first()
    if (
        num_probes < SCREENED_FROM
        or num_probes <= VISITS_PER_PLACE * count * num_vectors
    ):
        return located, located
    num_tasks = max(
        get_total_cores(located.sparkSession), num_probes // VISITS_PER_TASK
    )
    key_schema = f"entity_name string, record_id {dict(located.dtypes)['record_id']}"

    def with_candidate_cells() -> DataFrame:
        queries = _quantize_vectors(
            located.filter("record_id IS NOT NULL"), "cells", GUEST_TYPE
        )
        queries = queries.withColumn("cell", explode("cells")).drop("cells")
        sides = (queries, _quantize_vectors(targets, "cell", HOST_TYPE))
        id_columns = ("record_id", "record_id")
        tiling = tiles.tile(
            *sides, ["entity_name", "cell"], id_columns, tiles.SEARCH_TILE_ROWS
        )
        bounds_schema = ", ".join(
            f"{name} smallint" for name in ("most", *_lower_bound_columns(count))
        )
        bounds = tiling.grouped().applyInArrow(
            lambda tile: _compute_tile_bounds(tile, count),
            f"{key_schema}, cell bigint, {bounds_schema}, is_wanted boolean",
        )
        partitioned = parcels.store_parcels_by_address(
            bounds, pmod(F.hash("record_id"), lit(num_tasks))
        )
        schema = f"{key_schema}, asked array<bigint>, wanted array<bigint>"
        candidate_cells = parcels.apply_by_address(
            partitioned, num_tasks, partial(_select_candidate_cells, count), schema
        )
        return located.join(never_broadcast(candidate_cells), list(RECORD_KEY), "left")

    annotated = materialize_result(with_candidate_cells)
    forward_probes, reverse_probes = (
        annotated.withColumn("cells", coalesce(name, "cells")).select(*located.columns)
        for name in ("asked", "wanted")
    )
    return forward_probes, reverse_probes


def _lower_bound_columns(count: int) -> list[str]:
    return [f"least_{rank}" for rank in range(count)]


def _quantize_vectors(vectors: DataFrame, kept: str, dtype: type) -> DataFrame:
    """Return each record's key, ``kept`` column, quantized ``code`` and angular error ``slack``."""

    @arrow_udf("code binary, slack smallint")
    def quantize(features: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(as_matrix(features))
        codes = np.rint(
            unit_vectors
            * (np.iinfo(dtype).max / np.abs(unit_vectors).max(1, keepdims=True))
        )
        angles = 2 * np.arcsin(
            np.linalg.norm(normalize_rows(codes) - unit_vectors, axis=1) / 2
        )
        packed = pa.array([row.tobytes() for row in codes.astype(dtype)])
        slack = pa.array(np.ceil(angles * QUANTIZATION_STEPS).astype(np.int16))
        return pa.StructArray.from_arrays([packed, slack], ["code", "slack"])

    return vectors.withColumn("coarse", quantize("features")).select(
        *RECORD_KEY, kept, "coarse.*"
    )


def _decode_unit_vectors(rows: pa.Table, dtype: type) -> np.ndarray:
    values = np.frombuffer(b"".join(rows["code"].to_numpy()), dtype)
    return normalize_rows(values.reshape(rows.num_rows, -1).astype(np.float64))


def _shift_cosines(scores: np.ndarray, angles: np.ndarray) -> np.ndarray:
    """Return the cosine similarities after increasing the angles between vectors by ``angles``."""
    return np.cos((np.arccos(scores.clip(-1, 1)) + angles).clip(0, np.pi))


def _top_k_scores(scores: np.ndarray, count: int) -> np.ndarray:
    """Return each row's top ``count`` cosine similarities in descending order, padded with -1."""
    padded = np.hstack([scores, np.full((len(scores), count), -1.0)])
    return np.sort(np.partition(padded, -count, axis=1)[:, -count:], axis=1)[:, ::-1]


def _compute_tile_bounds(tile: pa.Table, count: int) -> pa.Table:
    """For each query in a tile, compute an upper bound on its score (``most``), lower bounds on its
    top ``count`` scores, and whether it may be in any target's top ``count`` (``is_wanted``).
    """
    queries, targets = tiles.split_tile_sides(tile.to_batches())
    queries = queries if targets.num_rows else queries[:0]
    results = [
        (np.empty((0, count + 1)), np.empty(0, bool)),
        *_iter_strip_bounds(queries, targets, count),
    ]
    bounds, is_reverse_candidate = map(np.concatenate, zip(*results))
    columns = {name: queries[name] for name in (*RECORD_KEY, "cell")}
    columns |= zip(("most", *_lower_bound_columns(count)), bounds.T.astype(np.int16))
    return pa.table(columns | {"is_wanted": is_reverse_candidate})


def _iter_strip_bounds(
    queries: pa.Table, targets: pa.Table, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if not queries.num_rows:
        return
    target_ids = targets["record_id"].to_numpy()
    keys, first_indices, key_indices = np.unique(
        target_ids, return_index=True, return_inverse=True
    )
    target_vectors = _decode_unit_vectors(targets, HOST_TYPE)
    target_slack = targets["slack"].to_numpy().max() / QUANTIZATION_STEPS
    strip_rows = max(64, SCORE_BATCH_SIZE // targets.num_rows)
    for start in range(0, queries.num_rows, strip_rows):
        strip = queries.slice(start, strip_rows)
        query_ids = strip["record_id"].to_numpy()
        slack = strip["slack"].to_numpy() / QUANTIZATION_STEPS + target_slack
        scores = _decode_unit_vectors(strip, GUEST_TYPE) @ target_vectors.T
        is_target, self_indices = lookup_sorted(keys, query_ids)
        scores[is_target] = np.where(
            self_indices[:, None] == key_indices, -1, scores[is_target]
        )
        # A duplicate key counts only once in a candidate list.
        top_scores = _top_k_scores(scores[:, first_indices], count)
        kth_scores = _top_k_scores(
            scores[np.unique(query_ids, return_index=True)[1]].T, count
        )[:, -1]
        upper_bounds = np.ceil(
            (_shift_cosines(scores.max(axis=1), -slack) + TIE_MARGIN)
            * QUANTIZATION_STEPS
        )
        lower_bounds = np.floor(
            _shift_cosines(top_scores, slack[:, None]) * QUANTIZATION_STEPS
        )
        target_thresholds = (
            _shift_cosines(
                _shift_cosines(kth_scores, slack.max()) - TIE_MARGIN, slack.max()
            )
            - TIE_MARGIN
        )
        yield np.column_stack([upper_bounds, lower_bounds]), (
            scores >= target_thresholds
        ).any(axis=1)


def _select_candidate_cells(count: int, bounds: pa.Table) -> pa.Table:
    """Reduce all of each record's bounds to its forward (``asked``) and reverse (``wanted``) search cells."""
    probe_key = ["record_id", "cell"]
    bounds = bounds.sort_by(
        [(name, "ascending") for name in ("record_id", "entity_name", "cell")]
    )
    is_first = parcels.run_start_mask(bounds, RECORD_KEY)
    record_indices = np.cumsum(is_first) - 1
    starts = np.flatnonzero(is_first)
    lower_bounds = np.column_stack(
        [bounds[name] for name in _lower_bound_columns(count)]
    ).astype(np.int64)
    lower_bounds[~(is_first | parcels.run_start_mask(bounds, probe_key))] = (
        -QUANTIZATION_STEPS
    )
    sorted_bounds = np.sort(
        record_indices[:, None] << 16 | (QUANTIZATION_STEPS - lower_bounds), axis=None
    )
    kth_lower_bounds = QUANTIZATION_STEPS - (
        sorted_bounds[starts * count + count - 1] & 0xFFFF
    )
    is_forward_candidate = (
        np.asarray(bounds["most"]) >= kth_lower_bounds[record_indices]
    )
    result = bounds.select(list(RECORD_KEY)).take(starts)
    cells = np.asarray(bounds["cell"])
    for name, mask in (
        ("asked", is_forward_candidate),
        ("wanted", np.asarray(bounds["is_wanted"])),
    ):
        sizes = np.bincount(record_indices[mask], minlength=len(starts))
        result = result.append_column(name, to_list_array(cells[mask], sizes))
    return result
