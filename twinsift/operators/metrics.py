"""Similarity metrics for dense vectors, each mapped to a Euclidean distance for search pruning."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

from twinsift.functions.arrays import ListColumn, as_matrix, normalize_rows
from twinsift.functions.text import SCORE_SCALE
from twinsift.operators.kernels import Scorer

# Single-precision rounding error is far below this fraction of the squared norms.
SINGLE_PRECISION_MARGIN = 1e-4
# For radii below this fraction of the vector norm, a third of the dimensions prunes most non-matches.
CLOSE_RANGE = 0.35
# Targets are screened in batches of this size so that their dot products stay in the CPU cache.
SCREEN_TARGET_BATCH_SIZE = 1_024
# Mutual screening uses square tiles with this many vectors per side.
SCREEN_TILE_SIZE = 512


@dataclass(frozen=True)
class Metric:
    """A similarity score that decreases with the distance between two vectors' ``points``."""

    scorer: Scorer
    points: Callable[[ListColumn], np.ndarray]
    squared_distance: Callable[[np.ndarray], np.ndarray]

    def radius(self, min_scores: np.ndarray) -> np.ndarray:
        """Return the distance beyond which no score can round up to ``min_scores``."""
        return np.sqrt(self.squared_distance(min_scores - 1 / SCORE_SCALE))

    def screen(
        self, targets: ListColumn
    ) -> Callable[[ListColumn, np.ndarray], np.ndarray]:
        """Build a fast prefilter for the targets that may reach any query's minimum score.

        Distances are computed in single precision and, for small radii, over the leading
        dimensions only. False positives are possible, but false negatives are not.
        """
        target_points = self.points(targets)
        max_norm = np.linalg.norm(target_points, axis=1).max() or 1.0

        def scale_with_half_sq_norms(
            points: np.ndarray, num_dims: int
        ) -> tuple[np.ndarray, np.ndarray]:
            # Clipping a distant query is safe: it only reduces its distance to every target.
            scaled = (points[:, :num_dims] / max_norm).clip(-2, 2)
            return scaled, (scaled**2).sum(axis=1) * (1 - SINGLE_PRECISION_MARGIN) / 2

        dim_options = (target_points.shape[1], target_points.shape[1] // 3 + 1)
        augmented = {
            n: np.column_stack(scale_with_half_sq_norms(target_points, n)).astype(
                np.float32
            )
            for n in dim_options
        }

        def candidate_mask(queries: ListColumn, min_scores: np.ndarray) -> np.ndarray:
            radii = (self.radius(min_scores) / max_norm).clip(max=1e6)
            num_dims = dim_options[bool(radii.max() < CLOSE_RANGE)]
            query_points, half_sq_norms = scale_with_half_sq_norms(
                self.points(queries), num_dims
            )
            query_points = np.column_stack(
                [query_points, -np.ones(len(query_points))]
            ).astype(np.float32)
            thresholds = (half_sq_norms - radii**2 / 2 - 1e-30).astype(np.float32)
            batches = np.array_split(
                augmented[num_dims], len(target_points) // SCREEN_TARGET_BATCH_SIZE + 1
            )
            return np.concatenate(
                [
                    (query_points @ batch.T >= thresholds[:, None]).any(0)
                    for batch in batches
                ]
            )

        return candidate_mask

    def mutual_screen(
        self, sides: Sequence[ListColumn], min_scores: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Return a mask per side of the vectors that may reach their minimum score on the other.

        Both sides must be non-empty. Each distance is computed once, with the same
        approximations as ``screen``, and used for both vectors of the pair.
        """
        points = [self.points(side) for side in sides]
        max_norm = max(np.linalg.norm(side, axis=1).max() for side in points) or 1.0
        radii = [(self.radius(side) / max_norm).clip(max=1e6) for side in min_scores]
        is_close_range = max(side.max() for side in radii) < CLOSE_RANGE
        num_dims = points[0].shape[1] // 3 + 1 if is_close_range else None

        def augment(side: np.ndarray, direction: int) -> np.ndarray:
            scaled = side[:, :num_dims] / max_norm
            half_sq_norms = (scaled**2).sum(axis=1) * (1 - SINGLE_PRECISION_MARGIN) / 2
            extra_columns = [-half_sq_norms, np.ones(len(side))][::direction]
            return np.column_stack([scaled, *extra_columns]).astype(np.float32)

        # The dot product of two augmented vectors is -1/2 times their squared distance.
        left = augment(points[0], 1)
        right = augment(points[1], -1)
        max_products = [np.full(len(side), -np.inf, np.float32) for side in points]
        for offsets in product(
            *(range(0, len(side), SCREEN_TILE_SIZE) for side in points)
        ):
            rows, columns = (
                slice(start, start + SCREEN_TILE_SIZE) for start in offsets
            )
            tile = left[rows] @ right[columns].T
            max_products[0][rows] = np.maximum(max_products[0][rows], tile.max(axis=1))
            max_products[1][columns] = np.maximum(
                max_products[1][columns], tile.max(axis=0)
            )
        return [
            best >= -(radius**2) / 2 - 1e-30
            for best, radius in zip(max_products, radii)
        ]


def _normalize_vectors(vectors: ListColumn) -> np.ndarray:
    return normalize_rows(as_matrix(vectors))


def _make_cosine_scorer(targets: ListColumn) -> Callable[[ListColumn], np.ndarray]:
    scaled_targets = _normalize_vectors(targets) * SCORE_SCALE
    return lambda queries: _normalize_vectors(queries) @ scaled_targets.T


def _make_inverse_l2_scorer(targets: ListColumn) -> Callable[[ListColumn], np.ndarray]:
    target_matrix = as_matrix(targets)
    target_sq_norms = (target_matrix * target_matrix).sum(axis=1)

    def score(queries: ListColumn) -> np.ndarray:
        query_matrix = as_matrix(queries)
        sq_norm_sums = (query_matrix * query_matrix).sum(axis=1)[
            :, None
        ] + target_sq_norms
        sq_distances = sq_norm_sums - 2 * query_matrix @ target_matrix.T
        # The expansion above suffers catastrophic cancellation for nearby vectors with large norms.
        rows, columns = np.nonzero(sq_distances + 1 < sq_norm_sums * 1e-4)
        sq_distances[rows, columns] = (
            (query_matrix[rows] - target_matrix[columns]) ** 2
        ).sum(axis=1)
        return SCORE_SCALE / (1 + sq_distances)

    return score


# Cosine similarity of non-zero vectors, in double precision.
COSINE = Metric(_make_cosine_scorer, _normalize_vectors, lambda scores: 2 - 2 * scores)
# 1 / (1 + squared Euclidean distance) of any vectors, in double precision.
INVERSE_L2 = Metric(
    _make_inverse_l2_scorer, as_matrix, lambda scores: 1 / scores.clip(min=1e-200) - 1
)
