"""Kernels that score a bounded tile of queries against a bounded tile of targets within a task.

A *scorer* takes the target features and returns a function that maps query features to a score
matrix, in millionths. A *screen* is a prefilter: it takes the target features and returns a
function that uses query features and minimum scores to select the targets worth scoring.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twinsift.functions.arrays import ListColumn, flatten_lists, lookup_sorted
from twinsift.functions.text import SCORE_SCALE

Scorer = Callable[[ListColumn], Callable[[ListColumn], np.ndarray]]
Screen = Callable[[ListColumn], Callable[[ListColumn, np.ndarray], np.ndarray]]
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

SCORE_BATCH_SIZE = 500_000


def link_schema(records: DataFrame) -> str:
    """Return the DDL schema for links between the given records."""
    key_type = dict(records.dtypes)["record_id"]
    return f"entity_name string, record_id {key_type}, other_id {key_type}, search_score double"


def set_cosines(targets: ListColumn) -> Callable[[ListColumn], np.ndarray]:
    """Build a scoring function for the cosine similarity of token sets.

    Overlap is counted by matrix multiplication for frequent tokens and by inverted index lookup
    for rare ones.
    """
    tokens, target_rows, target_sizes = flatten_lists(targets)
    order = np.argsort(tokens)
    tokens, target_rows = tokens[order], target_rows[order]
    offsets = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    vocabulary = tokens[offsets]
    counts = np.diff(offsets, append=len(tokens))
    is_frequent = counts > len(target_sizes) / 24
    column_index = np.cumsum(is_frequent) - 1

    def build_incidence_matrix(
        rows: np.ndarray, token_ids: np.ndarray, num_rows: int
    ) -> np.ndarray:
        matrix = np.zeros((num_rows, column_index[-1] + 1), np.float32)
        frequent_mask = is_frequent[token_ids]
        matrix[rows[frequent_mask], column_index[token_ids[frequent_mask]]] = 1
        return matrix

    target_matrix = build_incidence_matrix(
        target_rows, np.repeat(np.arange(len(counts)), counts), len(target_sizes)
    )

    def score(queries: ListColumn) -> np.ndarray:
        query_tokens, rows, query_sizes = flatten_lists(queries)
        in_vocabulary, token_ids = lookup_sorted(vocabulary, query_tokens)
        rows = rows[in_vocabulary]
        scores = (
            build_incidence_matrix(rows, token_ids, len(query_sizes)) @ target_matrix.T
        ).astype(np.float64)
        hits = np.where(is_frequent[token_ids], 0, counts[token_ids])
        positions = np.repeat(
            offsets[token_ids] - np.cumsum(hits) + hits, hits
        ) + np.arange(hits.sum())
        np.add.at(
            scores.ravel(),
            np.repeat(rows, hits) * len(target_sizes) + target_rows[positions],
            1.0,
        )
        unique_sizes, size_index = np.unique(query_sizes, return_inverse=True)
        scores *= (
            SCORE_SCALE / np.sqrt(np.outer(unique_sizes.astype(float), target_sizes))
        )[size_index]
        return scores

    return score


def set_distances(targets: ListColumn) -> Callable[[ListColumn], np.ndarray]:
    """Build a scoring function for cosine distance, so the least similar target ranks first."""
    score_cosines = set_cosines(targets)
    return lambda queries: SCORE_SCALE - np.floor(score_cosines(queries) + 0.5)


def top_k_in_tile(
    queries: pa.Table, targets: pa.Table, scorer: Scorer, count: int | None
) -> Matches:
    """Return the query rows, target rows and scores of each query's top ``count`` matches.

    All matches are returned if ``count`` is None. Self-matches are excluded, and ties go to the
    lower ``record_id``. If the queries have a ``floor`` column, scores below it are dropped. If they
    have a ``block`` column, only targets in the same block can match.
    """
    if not queries.num_rows or not targets.num_rows:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    target_ids, target_rows = np.unique(
        targets["record_id"].to_numpy(), return_index=True
    )
    score_fn = scorer(targets["features"].take(target_rows))
    strip_size = max(64, SCORE_BATCH_SIZE // len(target_ids))
    matches = []
    for start in range(0, queries.num_rows, strip_size):
        strip = queries.slice(start, strip_size)
        scores = score_fn(strip["features"])
        query_ids = strip["record_id"].to_numpy()
        is_target, self_columns = lookup_sorted(target_ids, query_ids)
        scores[is_target, self_columns] = -np.inf
        if "block" in strip.column_names:
            target_blocks = targets["block"].to_numpy()[target_rows]
            scores[strip["block"].to_numpy()[:, None] != target_blocks] = -np.inf
        min_scores = (
            strip["floor"].to_numpy()
            if "floor" in strip.column_names
            else -np.ones(len(query_ids))
        )
        for rows, columns, values in _select_top_k(scores, count, min_scores):
            matches.append((rows + start, target_rows[columns], values / SCORE_SCALE))
    rows, columns, values = map(np.concatenate, zip(*matches))
    return rows, columns, values


def matches_to_links(
    queries: pa.Table, targets: pa.Table, matches: Matches
) -> pa.Table:
    """Convert matches to a table that conforms to ``link_schema``."""
    rows, columns, scores = matches
    links = queries.select(["entity_name", "record_id"]).take(rows)
    links = links.append_column("other_id", targets["record_id"].take(columns))
    return links.append_column("search_score", pa.array(scores))


def _select_top_k(
    scores: np.ndarray, count: int | None, min_scores: np.ndarray
) -> list[Matches]:
    """Select each row's top ``count`` rounded scores (all if None) that meet its minimum score.

    Ties go to the lowest column index.
    """
    cutoffs = np.ceil(min_scores * SCORE_SCALE - 1e-3) - 0.5
    if count is None:
        rows, columns = np.divmod(
            np.flatnonzero(scores >= cutoffs[:, None]), scores.shape[1]
        )
        return [(rows, columns, np.floor(scores[rows, columns] + 0.5))]
    matches, rows = [], np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        max_scores = np.floor(scores.max(axis=1) + 0.5)
        if not (meets_cutoff := max_scores >= cutoffs[rows]).all():
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
            max_scores = max_scores[meets_cutoff]
        columns = (scores >= max_scores[:, None] - 0.5).argmax(axis=1)
        scores[np.arange(len(rows)), columns] = -np.inf
        matches.append((rows, columns, max_scores))
    return matches
