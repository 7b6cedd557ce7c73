"""Train the cells of a vector index with k-means (Lloyd, 1982) on unit vectors."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from twinsift.functions.arrays import as_matrix, to_vector_array, normalize_rows
from twinsift.functions.vectors import is_non_zero
from twinsift.runtime import materialize

# Maximum number of centroids to broadcast: 64 MB at 64 dimensions. CellTree has no such limit.
MAX_CELLS = 2**17
MANY_SEEDS = 1_000
SAMPLED_VECTORS_PER_CELL = 128
SAMPLED_PASSES = 2
CONVERGENCE_THRESHOLD = 0.08
MAX_DISTANCES_PER_BATCH = 2_000_000
# Sums use fixed-point arithmetic so results do not depend on task completion order.
FIXED_POINT_SCALE = 2.0**26

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class KMeansCells:
    """A fitted k-means model.

    Vectors are assigned to the nearest of ``centres``. ``means`` and ``sizes`` describe the
    resulting cells.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def assign(self, index: DataFrame) -> DataFrame:
        """Add each vector's ``cell_id`` and its ``squared_distance`` to the cell's mean."""
        model_bc = index.sparkSession.sparkContext.broadcast((self.centres, self.means))

        @arrow_udf("cell_id int, squared_distance double")
        def assign_cell(features: pa.Array) -> pa.Array:
            centroids, means = model_bc.value
            points = normalize_rows(as_matrix(features))
            cell_ids = _find_nearest_centroids(points, centroids)[:, 0].astype(np.int32)
            distances = ((points - means[cell_ids]) ** 2).sum(axis=1)
            return pa.StructArray.from_arrays(
                [cell_ids, distances], ["cell_id", "squared_distance"]
            )

        return index.withColumn("place", assign_cell("features")).select(
            *index.columns, "place.*"
        )

    def directions(self) -> np.ndarray:
        """Return the cell means normalized to unit length, excluding zero vectors."""
        return normalize_rows(self.means[self.means.any(axis=1)])


def default_cell_count(vector_count: int) -> int:
    """Return ``ceil(sqrt(vector_count))``, which balances cell count against cell size."""
    return math.ceil(math.sqrt(vector_count))


def nearest_cells(spark: SparkSession, centres: np.ndarray, count: int) -> Column:
    """Return the IDs of the ``count`` cells nearest to ``features``, ordered by distance."""
    centroids_bc = spark.sparkContext.broadcast(centres)

    @arrow_udf("array<bigint>")
    def find_nearest(features: pa.Array) -> pa.Array:
        return to_vector_array(
            _find_nearest_centroids(
                normalize_rows(as_matrix(features)), centroids_bc.value, count
            )
        )

    return find_nearest("features")


def train_cells(index: DataFrame, count: int, max_passes: int = 50) -> KMeansCells:
    """Run k-means, seeded with the ``count`` vectors that have the lowest keys.

    Stops when few vectors would be reassigned to another cell, or with a warning after
    ``max_passes``. Each pass scans ``index`` once and shuffles only per-task partial sums.
    """
    if count > MAX_CELLS:
        raise ValueError(
            f"{count} centres are too many to broadcast; learn a CellTree instead."
        )
    cells, has_converged = _run_kmeans(index, count, max_passes)
    if not has_converged:
        logger.warning("The cells have not settled after %s passes.", max_passes)
    return cells


def train_cells_on_sample(
    index: DataFrame, vector_count: int, count: int
) -> KMeansCells:
    """Run a few k-means passes on a sample of the index, which is accurate enough for search."""
    sample_interval = max(1, vector_count // (SAMPLED_VECTORS_PER_CELL * max(1, count)))
    sample = index.filter(is_non_zero("features"))
    if sample_interval > 1:
        sample = materialize(
            sample.filter(f"pmod(xxhash64(record_id), {sample_interval}) = 0")
        )
    return _run_kmeans(sample, count, SAMPLED_PASSES)[0]


def _run_kmeans(
    index: DataFrame, count: int, max_passes: int
) -> tuple[KMeansCells, bool]:
    seeds = _select_lowest_key_rows(index, count).select("features").toArrow()
    if not seeds.num_rows:
        return (
            KMeansCells(np.empty((0, 0)), np.empty((0, 0)), np.empty(0, np.int64)),
            True,
        )
    centroids = normalize_rows(as_matrix(seeds["features"]))
    cells, _ = _compute_cell_stats(index, centroids, centroids)
    for _ in range(max_passes):
        next_cells, reassigned_count = _compute_cell_stats(
            index, cells.means, cells.centres
        )
        if reassigned_count <= CONVERGENCE_THRESHOLD * cells.sizes.sum():
            return cells, True
        cells = next_cells
    return cells, False


def _select_lowest_key_rows(index: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` rows with the lowest ``record_id``.

    For a large ``count`` and bigint keys, prefilter by approximate quantile so that each task does
    not send ``count`` rows to the final merge.
    """
    if count > MANY_SEEDS and dict(index.dtypes)["record_id"] == "bigint":
        fraction = min(0.25, count / max(1, index.count()))
        for cutoff in index.approxQuantile("record_id", [3 * fraction], fraction):
            index = index.filter(col("record_id") <= cutoff)
    return index.orderBy("record_id").limit(count)


def _find_nearest_centroids(
    points: np.ndarray, centres: np.ndarray, count: int = 1
) -> np.ndarray:
    half_squared_norms = (centres * centres).sum(axis=1) / 2
    nearest = np.empty((len(points), count), np.int64)
    batch_size = max(1, MAX_DISTANCES_PER_BATCH // len(centres))
    cell_ids = np.arange(len(centres))
    for start in range(0, len(points), batch_size):
        # Round so that identical centroids tie regardless of the shape of the matrix product.
        distances = np.rint(
            (half_squared_norms - points[start : start + batch_size] @ centres.T) * 1e9
        )
        ranked = np.partition(
            distances.astype(np.int64) * len(centres) + cell_ids, count - 1, axis=1
        )
        nearest[start : start + batch_size] = np.sort(ranked[:, :count], axis=1) % len(
            centres
        )
    return nearest


def _compute_cell_stats(
    index: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> tuple[KMeansCells, int]:
    """Return the cells for ``centres`` and how many vectors changed cell since ``previous_centres``."""
    centroids_bc = index.sparkSession.sparkContext.broadcast(
        (centres, previous_centres)
    )
    shape = (len(centres), centres.shape[1] + 2)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            points = normalize_rows(as_matrix(batch["features"]))
            cell_ids, previous_ids = (
                _find_nearest_centroids(points, centroids)[:, 0]
                for centroids in centroids_bc.value
            )
            terms = [
                np.rint(points * FIXED_POINT_SCALE),
                np.ones(len(cell_ids)),
                cell_ids != previous_ids,
            ]
            np.add.at(sums, cell_ids, np.column_stack(terms).astype(np.int64))
        slots = np.flatnonzero(sums)
        yield pa.record_batch({"slot": slots, "total": sums.ravel()[slots]})

    partial_sums = index.select("features").mapInArrow(
        compute_partial_sums, "slot bigint, total bigint"
    )
    totals = partial_sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    centroids_bc.unpersist()
    sums = np.zeros(shape, np.int64)
    sums.ravel()[np.asarray(totals["slot"])] = totals["total"]
    sizes = sums[:, -2]
    means = sums[:, :-2] / FIXED_POINT_SCALE / sizes.clip(min=1)[:, None]
    return (
        KMeansCells(centres, np.where(sizes[:, None] > 0, means, centres), sizes),
        sums[:, -1].sum(),
    )
