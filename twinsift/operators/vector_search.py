"""Nearest-neighbor search over dense vectors partitioned into k-means cells.

A query is scored against its own cell first. Exact search then probes every other cell that could
still contain a better match; approximate search probes a fixed number of the nearest cells.
All vectors must be finite and have the same dimension, and be non-zero for cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, explode, lit, size, xxhash64

from twinsift.functions.arrays import to_list_array
from twinsift.functions.vectors import DIMENSIONS, has_direction, is_finite
from twinsift.operators import parcels
from twinsift.operators.candidate_lists import (
    candidates_to_links,
    select_first_copies_in_place,
    expand_candidates_to_copies,
    rank_candidates,
    filter_searchable,
)
from twinsift.operators.cell_screen import prune_cells
from twinsift.operators.cell_tree import (
    NUM_PROBES,
    CellTree,
    with_nearest_cell,
    search_all_cells,
    search_cells,
    search_cells_broadcast,
    explode_probed_cells,
)
from twinsift.operators.kernels import link_schema
from twinsift.operators.key_filter import KeyFilter
from twinsift.operators.metrics import COSINE, Metric
from twinsift.operators.records import RECORD_KEY, select_with_record_key
from twinsift.operators.relational import never_broadcast, union_all
from twinsift.operators.tiles import (
    SEARCH_TILE_ROWS,
    choose_search_tile_rows,
    search_tiles,
    search_tile,
)
from twinsift.operators.vector_cells import (
    MAX_DISTANCES_PER_BATCH,
    MAX_CELLS,
    train_cells_on_sample,
)
from twinsift.registry import Entity
from twinsift.runtime import get_total_cores, materialize

MIN_SCORE = -1.0
# In exact search, shuffling a query to a cell only pays off for thousands of comparisons.
EXACT_CELL_VECTORS = 8_192
QUERIES_PER_EXACT_CELL = 16
# Queries that probe more cells than this on average are read in place, not shuffled to each cell.
SHUFFLED_VISITS = 2
VECTORS_PER_TASK = 65_536
# Broadcast up to this many queries to avoid shuffling targets that span several tiles.
BROADCAST_QUERIES = 1_024


def build_vector_index(
    entity: Entity,
    table: DataFrame,
    column: str = "embedding",
    metric: Metric = COSINE,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Build an index from the rows of ``table`` whose vector is valid for ``metric``."""
    is_valid = has_direction if metric is COSINE else is_finite
    return select_with_record_key(
        entity,
        table.filter(is_valid(column, dimensions)),
        table[column].alias("features"),
    )


def find_nearest_neighbors(
    index: DataFrame,
    count: int,
    metric: Metric = COSINE,
    floor: float = MIN_SCORE,
    focus: DataFrame | None = None,
) -> DataFrame:
    """Return each record's exact ``count`` nearest neighbors that score at least ``floor``.

    If ``focus``, a subset of the index, is given, only pairs involving its records are scored.
    """
    records = filter_searchable(index)
    representatives = materialize(select_first_copies_in_place(records, count))
    if focus is None:
        links = exact_links(representatives, representatives, count, metric, floor)
    else:
        focus_vectors = _find_identical_vectors(focus, representatives)
        links = exact_links(focus_vectors, representatives, count, metric, floor)
        links = links.unionByName(
            exact_links(representatives, focus_vectors, count, metric, floor)
        )
    return expand_candidates_to_copies(records, representatives, links, count)


def find_approximate_neighbors(
    index: DataFrame,
    count: int,
    probes: int = NUM_PROBES,
    focus: DataFrame | None = None,
) -> DataFrame:
    """Approximate cosine ``find_nearest_neighbors`` using each vector's ``probes`` nearest cells.

    A stored index lists these in its ``cells`` column. Any other index must contain a single
    entity, and its cells are trained first. If ``focus`` is given, only the cells that its records
    probe are shuffled.
    """
    records = filter_searchable(index)
    representatives = materialize(select_first_copies_in_place(records, count))
    if "cells" not in index.columns:
        representatives = materialize(
            CellTree.learn(representatives).locate(
                representatives, max(probes, count + 1)
            )
        )
    if focus is None:
        queries = representatives
        links = search_all_cells(representatives, count)
    else:
        queries = _find_identical_vectors(focus, representatives)
        cell_key = xxhash64("entity_name", "cell")
        probed_cell_filter = KeyFilter.of(
            explode_probed_cells(queries).select(cell_key.alias("cell"))
        )
        targets = materialize(
            probed_cell_filter.passing(with_nearest_cell(representatives), cell_key)
        )
        forward_probes, reverse_probes = prune_cells(queries, targets, count)
        links = search_cells(explode_probed_cells(forward_probes), targets, count)
    if "cells" in index.columns:
        links = _fill_incomplete_neighbor_lists(links, queries, representatives, count)
    if focus is not None:
        links = links.unionByName(
            search_cells(targets, explode_probed_cells(reverse_probes), count)
        )
    return expand_candidates_to_copies(records, representatives, links, count)


def find_similar_pairs(index: DataFrame, threshold: float) -> DataFrame:
    """Return each pair with cosine similarity >= ``threshold`` once, as ``low_id``, ``high_id``."""
    vectors = materialize(index)
    return exact_links(vectors, vectors, None, COSINE, threshold).selectExpr(
        "entity_name",
        "least(record_id, other_id) AS low_id",
        "greatest(record_id, other_id) AS high_id",
        "search_score",
    )


def exact_links(
    queries: DataFrame,
    targets: DataFrame,
    count: int | None,
    metric: Metric = COSINE,
    floor: float = MIN_SCORE,
) -> DataFrame:
    """Return links that include each query's top ``count`` targets scoring at least ``floor``.

    ``count=None`` returns every qualifying pair of a self-join once. A cell is pruned when the
    hyperplane separating it from the query's cell lies outside the query's search radius. In a
    self-join with a score threshold, half the radius is enough: one vector of every pair is that
    close to the hyperplane, and its probe covers both directions.

    Pruning depends on the data. It saves the most with a high threshold or clustered vectors, and
    nothing for distant neighbors among uniformly distributed vectors, where approximate search
    should be used instead. Scoring is then quadratic, but a self-join compares each pair of cells
    only once, and no vector is shuffled or stored more than a constant number of times.
    """
    target_count = targets.count()
    query_count = target_count if queries is targets else queries.count()
    if count and query_count <= BROADCAST_QUERIES and target_count > SEARCH_TILE_ROWS:
        return _search_small_query_set(queries, targets, count, metric, floor)
    cell_count = min(
        target_count // EXACT_CELL_VECTORS, query_count // QUERIES_PER_EXACT_CELL
    )
    cell_count = min(cell_count, MAX_CELLS)
    tile_rows = choose_search_tile_rows(targets, target_count)

    def search(query_df: DataFrame, target_df: DataFrame, *join_keys: str) -> DataFrame:
        group_keys = ["entity_name", *join_keys]
        return search_tiles(
            query_df,
            target_df,
            group_keys,
            metric.scorer,
            tile_rows,
            count,
            metric.screen,
        )

    directions = (
        train_cells_on_sample(targets, target_count, cell_count).directions()
        if cell_count > 1
        else []
    )
    if len(directions) < 2:
        query_df = queries.withColumn("floor", lit(floor))
        return search(query_df, query_df if queries is targets else targets)

    directions_bc = targets.sparkSession.sparkContext.broadcast(directions)
    target_df = _assign_cells(targets, directions_bc, metric, floor)
    query_df = (
        target_df
        if queries is targets
        else _assign_cells(queries, directions_bc, metric, floor)
    )
    same_cell_links = search(query_df, target_df, "cell")

    def search_other_cells(
        probe_df: DataFrame, reach: float, both_ways: bool = False
    ) -> DataFrame:
        routed = _with_candidate_cells(probe_df, directions_bc, metric, reach)
        avg_probes = routed.select(avg(size("reached"))).first()[0] or 0
        if (
            count
            and queries is targets
            and avg_probes > max(SHUFFLED_VISITS, len(directions) / 2)
        ):
            partitions = _in_parcels(probe_df, query_count)
            score_fn = partial(_score_cell_pairs, metric, count, tile_rows)
            return parcels.paired(
                partitions, partitions, score_fn, link_schema(queries)
            )
        if avg_probes > SHUFFLED_VISITS:
            target_partitions = _in_parcels(target_df, target_count)
            sides = (
                target_partitions
                if probe_df is target_df
                else _in_parcels(probe_df, query_count)
            ), target_partitions
            score_fn = partial(
                _score_candidate_cells,
                directions_bc,
                metric,
                reach,
                count,
                tile_rows,
                both_ways,
            )
            return parcels.paired(*sides, score_fn, link_schema(queries))
        cell_probes = materialize(routed).withColumn("cell", explode("reached"))
        links = search(cell_probes, target_df, "cell")
        return (
            union_all([links, search(target_df, cell_probes, "cell")])
            if both_ways
            else links
        )

    if count is None:
        pair_exprs = (
            "least(record_id, other_id) AS low",
            "greatest(record_id, other_id) AS high",
        )
        cross_cell_links = search_other_cells(query_df, reach=0.5).selectExpr(
            "entity_name", *pair_exprs, "search_score"
        )
        return same_cell_links.union(
            cross_cell_links.groupBy(cross_cell_links.columns[:-1]).max("search_score")
        )
    if floor == MIN_SCORE:
        candidates = materialize(rank_candidates(same_cell_links, count))
        same_cell_links = candidates_to_links(candidates)
        kth_links = candidates_to_links(candidates.filter(f"candidate_rank = {count}"))
        query_df = materialize(
            query_df.join(
                never_broadcast(kth_links), list(RECORD_KEY), "left"
            ).selectExpr(
                *RECORD_KEY,
                "features",
                "cell",
                "coalesce(search_score, floor) AS floor",
            )
        )
    elif queries is targets:
        return same_cell_links.unionByName(
            search_other_cells(query_df, reach=0.5, both_ways=True)
        )
    return same_cell_links.unionByName(search_other_cells(query_df, reach=1))


def approximate_links(
    queries: DataFrame, targets: DataFrame, count: int, probes: int = NUM_PROBES
) -> DataFrame:
    """Return links to each query's top targets in its ``probes`` nearest cells, with exact scores.

    This is an inverted-file (IVF) search (Jegou et al., 2011). Only non-empty cells are probed, and
    at least ``count + 1`` of them, so every neighbor list is complete. Even a small query set
    probes much of a large table, so it is broadcast to avoid shuffling the targets.
    """
    tree = CellTree.learn(targets)
    probes = max(probes, count + 1)
    query_df = materialize(tree.locate(queries, probes))
    target_df = tree.locate(targets, probes)
    if query_df.count() <= BROADCAST_QUERIES:
        return search_cells_broadcast(query_df, with_nearest_cell(target_df), count)
    probed_cell_filter = KeyFilter.of(explode_probed_cells(query_df).select("cell"))
    probed_targets = probed_cell_filter.passing(
        with_nearest_cell(materialize(target_df)), "cell"
    )
    return search_cells(explode_probed_cells(query_df), probed_targets, count)


def _search_small_query_set(
    queries: DataFrame, targets: DataFrame, count: int, metric: Metric, floor: float
) -> DataFrame:
    """Broadcast the queries and return links to their top ``count`` targets in each batch."""
    query_table = queries.select(
        *RECORD_KEY, "features", lit(floor).alias("floor")
    ).toArrow()
    queries_bc = targets.sparkSession.sparkContext.broadcast(
        query_table.combine_chunks()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = queries_bc.value, pa.Table.from_batches([batch])
            for entity in pc.unique(batch["entity_name"]):
                entity_sides = (
                    side.filter(pc.equal(side["entity_name"], entity)) for side in sides
                )
                for links in search_tile(
                    *entity_sides, metric.scorer, count, metric.screen
                ):
                    yield from links.to_batches()

    return targets.select(*RECORD_KEY, "features").mapInArrow(
        search_partition, link_schema(queries)
    )


def _find_identical_vectors(focus: DataFrame, representatives: DataFrame) -> DataFrame:
    fingerprints = materialize(
        filter_searchable(focus).select("fingerprint").distinct()
    )
    prefiltered = KeyFilter.of(fingerprints).passing(representatives, "fingerprint")
    return materialize(prefiltered.join(fingerprints, "fingerprint", "left_semi"))


def _fill_incomplete_neighbor_lists(
    links: DataFrame, queries: DataFrame, targets: DataFrame, count: int
) -> DataFrame:
    """Fall back to exact search for the few queries whose cells are nearly empty after deletes."""
    candidates = materialize(rank_candidates(links, count))
    kth_links = candidates_to_links(candidates.filter(f"candidate_rank = {count}"))
    incomplete_queries = queries.join(kth_links, list(RECORD_KEY), "left_anti")
    if incomplete_queries.isEmpty():
        return candidates_to_links(candidates)
    return candidates_to_links(candidates).unionByName(
        exact_links(materialize(incomplete_queries), targets, count)
    )


def _assign_cells(
    vectors: DataFrame, directions: Broadcast, metric: Metric, floor: float
) -> DataFrame:
    """Add ``floor`` and the ``cell`` whose direction has the largest dot product with each vector."""

    @arrow_udf("int")
    def assign_cell(features: pa.Array) -> pa.Array:
        points = metric.points(features)
        centroids = directions.value
        chunks = np.array_split(
            points, len(points) * len(centroids) // MAX_DISTANCES_PER_BATCH + 1
        )
        return pa.array(
            np.concatenate([(chunk @ centroids.T).argmax(1) for chunk in chunks]),
            pa.int32(),
        )

    cell = assign_cell("features").alias("cell")
    return materialize(
        vectors.select(*RECORD_KEY, "features", cell, lit(floor).alias("floor"))
    )


def _with_candidate_cells(
    queries: DataFrame, directions: Broadcast, metric: Metric, reach: float
) -> DataFrame:
    """Add ``reached``: the other cells within ``reach`` times the search radius set by ``floor``."""

    def add_candidate_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centroids = directions.value
        chunk_size = max(1, MAX_DISTANCES_PER_BATCH // len(centroids))
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(chunk_size):
                probe_mask = _build_cell_filter(chunk, centroids, metric, reach)(
                    np.arange(len(centroids))
                )
                candidate_cells = to_list_array(
                    np.nonzero(probe_mask)[1].astype(np.int32), probe_mask.sum(axis=1)
                )
                yield chunk.append_column("reached", candidate_cells)

    schema = queries.selectExpr("*", "cast(NULL AS array<int>) AS reached").schema
    return queries.mapInArrow(add_candidate_cells, schema)


def _build_cell_filter(
    queries: pa.Table | pa.RecordBatch,
    centroids: np.ndarray,
    metric: Metric,
    reach: float,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps cell IDs to a query-by-cell mask of the cells to probe."""
    points = metric.points(queries["features"])
    query_cells = queries["cell"].to_numpy()
    own_projections = (points * centroids[query_cells]).sum(axis=1, keepdims=True)
    radii = reach * metric.radius(queries["floor"].to_numpy())[:, None]
    unique_cells, inverse_indices = np.unique(query_cells, return_inverse=True)

    def should_probe(cells: np.ndarray) -> np.ndarray:
        centroid_distances = (
            np.sqrt((2 - 2 * centroids[unique_cells] @ centroids[cells].T).clip(min=0))
            + 1e-6
        )
        plane_distances = (
            own_projections - points @ centroids[cells].T
        ) / centroid_distances[inverse_indices]
        return (plane_distances <= radii) & (cells != query_cells[:, None])

    return should_probe


def _in_parcels(vectors: DataFrame, vector_count: int) -> DataFrame:
    """Range-partition the vectors evenly by cell. Each task processes one pair of partitions."""
    min_partitions = math.sqrt(4 * get_total_cores(vectors.sparkSession))
    num_partitions = math.ceil(max(min_partitions, vector_count / VECTORS_PER_TASK))
    partitioned = vectors.repartitionByRange(
        num_partitions, "entity_name", "cell", "record_id"
    )
    return parcels.store_parcels(
        partitioned.sortWithinPartitions("entity_name", "cell")
    )


def _score_candidate_cells(
    directions: Broadcast,
    metric: Metric,
    reach: float,
    count: int | None,
    tile_rows: int,
    both_ways: bool,
    queries: pa.Table,
    targets: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Score each cell in a partition of targets against the queries that probe it."""
    should_probe = _build_cell_filter(queries, directions.value, metric, reach)
    for cell_targets in parcels.iter_runs(targets, ["entity_name", "cell"]):
        is_same_entity = np.asarray(
            pc.equal(queries["entity_name"], cell_targets["entity_name"][0])
        )
        cell_queries = queries.filter(
            is_same_entity & should_probe(cell_targets["cell"][:1].to_numpy())[:, 0]
        )
        yield from _compute_links(
            cell_queries, cell_targets, metric, count, tile_rows, both_ways
        )


def _score_cell_pairs(
    metric: Metric, count: int, tile_rows: int, one: pa.Table, other: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Score each cell in ``other`` against all lower-numbered cells in ``one``, in both directions."""
    for cell_targets in parcels.iter_runs(other, ["entity_name", "cell"]):
        is_same_entity = pc.equal(one["entity_name"], cell_targets["entity_name"][0])
        cell_queries = one.filter(
            pc.and_(is_same_entity, pc.less(one["cell"], cell_targets["cell"][0]))
        )
        yield from _compute_links(
            cell_queries, cell_targets, metric, count, tile_rows, both_ways=True
        )


def _compute_links(
    queries: pa.Table,
    targets: pa.Table,
    metric: Metric,
    count: int | None,
    tile_rows: int,
    both_ways: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield links from queries to targets, plus the reverse links if ``both_ways`` is set."""
    table_pairs = [(queries, targets)]
    if both_ways and queries.num_rows:
        min_scores = [side["floor"].to_numpy() for side in (queries, targets)]
        forward_mask, reverse_mask = metric.mutual_screen(
            [queries["features"], targets["features"]], min_scores
        )
        table_pairs = [
            (queries.filter(forward_mask), targets),
            (targets.filter(reverse_mask), queries),
        ]
    for query_table, target_table in table_pairs:
        for start in range(0, target_table.num_rows, tile_rows):
            tile = target_table.slice(start, tile_rows)
            for links in search_tile(
                query_table, tile, metric.scorer, count, metric.screen
            ):
                yield from links.to_batches()
