"""Similarity searches that score dense groups of token sets in tiles to avoid shuffling pairs.

The set join shuffles every candidate pair three times, and a group of near-duplicates generates a
quadratic number of candidates. Here the sets in dense buckets are shuffled into tiles once, and
each tile emits only a set's top-scoring or lowest-key matches, or its totals per score. The results
are the same as the join's.

In a large table, most dense buckets hold dissimilar sets that the join's bounds prune without
shuffling any set. Sampling the postings distinguishes those buckets from the ones that hold a
dense group of near-duplicates (identified by the ``crowd`` column).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, expr, xxhash64

from twinsift.operators import tiles
from twinsift.operators.graph import local_connected_components
from twinsift.operators.kernels import (
    Matches,
    top_k_in_tile,
    matches_to_links,
    link_schema,
    set_cosines,
)
from twinsift.operators.records import RECORD_KEY
from twinsift.operators.relational import (
    broadcast_if_small,
    skew_safe_join,
    never_broadcast,
)
from twinsift.operators.set_join import (
    ROLE_COLUMNS,
    Postings,
    build_balanced_postings,
    generate_candidate_pairs,
    verify_candidates,
)
from twinsift.runtime import materialize

# Below this many dense-bucket pairs per set, the cost of shuffling the pairs is still linear.
DENSE_PAIRS_PER_SET = 64
# A bucket holds a dense group if more than this many pairs per posting pass the join's bounds.
DENSE_BUCKET_THRESHOLD = 8
# Up to this many dense pairs are tested exhaustively; above it, the nodes are sampled.
TESTED_PAIRS = 1_000_000
MAX_SAMPLE_STEP = 8
BUNDLE_TILE_ROWS = 4_096
STRIP_ROWS = 256
CROWD = ("entity_name", "crowd")


def find_top_links(nodes: DataFrame, count: int) -> DataFrame:
    """Return links that include each node's top ``count`` matches scoring at least its ``floor``.

    The result may contain duplicate links.
    """
    postings = build_balanced_postings(nodes, count)
    if not has_dense_buckets(nodes, postings):
        return verify_candidates(postings)
    queries, targets, sparse_postings = _separate_dense_buckets(postings)
    dense_links = tiles.search_tiles(
        queries, targets, CROWD, set_cosines, tiles.SEARCH_TILE_ROWS, count
    )
    return dense_links.unionByName(verify_candidates(sparse_postings))


def find_lowest_key_links(
    nodes: DataFrame, count: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Return distinct links that include each node's ``count`` matches with the lowest keys.

    The links preserve the connected components of the full graph and include the ``carry`` columns
    of both sides.
    """
    postings = build_balanced_postings(nodes, count)
    if not has_dense_buckets(nodes, postings):
        return verify_candidates(postings, carry)
    queries, targets, sparse_postings = _separate_dense_buckets(postings)
    schema = "node bigint, other_node bigint, search_score double"
    pairs = _group_into_tiles(queries, targets).applyInArrow(
        lambda tile: _prune_tile_links(tile, count), schema
    )
    left = postings.nodes.select("node", *RECORD_KEY, *carry)
    right = left.drop("entity_name").toDF(
        *(f"other_{name}" for name in ("node", "id", *carry))
    )
    dense_links = skew_safe_join(pairs.join(left, "node"), right, ["other_node"]).drop(
        "node", "other_node"
    )
    return verify_candidates(sparse_postings, carry).unionByName(dense_links).distinct()


def find_aggregated_links(nodes: DataFrame) -> DataFrame:
    """Return all links, with the target's ``copies`` as ``other_copies``.

    Within a dense group, a node's links with equal scores may be aggregated into one link that has
    their lowest target key and the sum of their copies. Aggregation preserves connected components.
    """
    postings = build_balanced_postings(nodes, None)
    if not has_dense_buckets(nodes, postings):
        return verify_candidates(postings, ["copies"]).drop("copies")
    dense_postings = _with_dense_pair_counts(postings).filter("pairs IS NOT NULL")
    densest_buckets = dense_postings.groupBy("node").agg(
        expr("max(struct(pairs, bucket)).bucket AS crowd")
    )
    members = _join_token_sets(densest_buckets, postings.nodes, "copies")
    assigned_rows = postings.rows.join(members.select("node", "crowd"), "node", "left")
    assigned_rows = assigned_rows.withColumn("crowd", coalesce("crowd", "node"))
    cross_group_links = verify_candidates(
        postings._replace(rows=assigned_rows), ["copies"]
    ).drop("copies")
    schema = f"{link_schema(nodes)}, other_copies bigint"
    return cross_group_links.unionByName(
        _group_into_tiles(members, members).applyInArrow(_aggregate_tile_links, schema)
    )


def has_dense_buckets(nodes: DataFrame, postings: Postings) -> bool:
    """Return whether the dense buckets generate too many candidate pairs for the set join."""
    return (
        postings.dense_pairs > 0
        and postings.dense_pairs > DENSE_PAIRS_PER_SET * nodes.count()
    )


def _separate_dense_buckets(
    postings: Postings,
) -> tuple[DataFrame, DataFrame, Postings]:
    """Return the queries and targets of each dense group, and the postings left for the set join."""
    counted_postings = _with_dense_pair_counts(postings)
    dense_postings = materialize(
        counted_postings.filter("pairs IS NOT NULL").select(
            "bucket", "node", *ROLE_COLUMNS
        )
    )
    # Buckets that hold mostly the same sets are likely to share a min-hash and merge into one group.
    group_ids = dense_postings.groupBy("bucket").agg(
        F.min(xxhash64("node")).alias("crowd")
    )
    role_aggs = (bool_or(role).alias(role) for role in ROLE_COLUMNS)
    members = (
        skew_safe_join(dense_postings, group_ids, ["bucket"])
        .groupBy("crowd", "node")
        .agg(*role_aggs)
    )
    members = _join_token_sets(members, postings.nodes)
    sparse_postings = postings._replace(rows=counted_postings.filter("pairs IS NULL"))
    queries, targets = (
        members.filter(role).drop(*ROLE_COLUMNS) for role in ROLE_COLUMNS
    )
    return queries, targets, sparse_postings


def _with_dense_pair_counts(postings: Postings) -> DataFrame:
    """Add ``pairs``, the bucket's estimated candidate pair count (null outside dense groups)."""
    step = min(
        MAX_SAMPLE_STEP, math.ceil(math.sqrt(postings.dense_pairs / TESTED_PAIRS))
    )
    sample = materialize(postings.rows.filter(f"pmod(hash(node), {step}) = 0"))
    candidates = generate_candidate_pairs(postings._replace(rows=sample))
    scaled_counts = candidates.selectExpr(
        "bucket", f"{step**2} AS pairs", "0 AS size"
    ).union(sample.selectExpr("bucket", "0", str(step)))
    totals = scaled_counts.groupBy("bucket").agg(
        *(F.sum(name).alias(name) for name in ("pairs", "size"))
    )
    dense_buckets = materialize(
        totals.filter(f"pairs > {DENSE_BUCKET_THRESHOLD} * size").drop("size")
    )
    return postings.rows.join(
        broadcast_if_small(dense_buckets, dense_buckets.count()), "bucket", "left"
    )


def _join_token_sets(
    members: DataFrame, nodes: DataFrame, *extra_columns: str
) -> DataFrame:
    token_sets = nodes.selectExpr(
        "node", *RECORD_KEY, "tokens AS features", "floor", *extra_columns
    )
    return materialize(members.join(never_broadcast(token_sets), "node"))


def _group_into_tiles(queries: DataFrame, targets: DataFrame) -> GroupedData:
    id_columns = ("record_id", "record_id")
    return tiles.tile(queries, targets, CROWD, id_columns, BUNDLE_TILE_ROWS).grouped()


def _iter_strip_matches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, pa.Table, Matches, np.ndarray]]:
    """Score a tile in strips (slices of query rows) and yield the results of each strip.

    Each item holds the strip's queries, the targets, their matches sorted by query and ascending
    key, and the connected component of each match's target, based on the earlier strips.

    Strips start small so that few links are emitted before the targets are connected. A key may be
    a struct, so a set's position among the targets is used as its ID for scoring.
    """
    queries, targets = tiles.split_tile_sides(batches)
    keys = targets.select(["record_id"]).flatten()
    sort_keys = [(column, "ascending") for column in range(keys.num_columns)]
    targets = targets.take(pc.sort_indices(keys, sort_keys, null_placement="at_start"))
    positions = components = np.arange(targets.num_rows)
    query_positions = pc.index_in(queries["node"], targets["node"]).fill_null(-1)
    indexed_queries = queries.select(["features", "floor"]).append_column(
        "record_id", query_positions
    )
    indexed_targets = targets.select(["features"]).append_column(
        "record_id", pa.array(positions)
    )
    start, strip_size = 0, 1
    while start < queries.num_rows:
        strip = queries.slice(start, strip_size)
        matches = top_k_in_tile(
            indexed_queries.slice(start, strip_size), indexed_targets, set_cosines, None
        )
        rows, columns, _ = matches
        yield strip, targets, matches, components[columns]
        adjacency = np.zeros((strip.num_rows, len(positions)), bool)
        adjacency[rows, components[columns]] = True
        rows, matched_components = np.nonzero(adjacency)
        endpoints = np.append(components, matched_components), np.append(
            positions, len(positions) + rows
        )
        components = local_connected_components(*endpoints)[1][: len(positions)]
        start = start + strip_size
        strip_size = min(2 * strip_size, STRIP_ROWS)


def _prune_tile_links(tile: pa.Table, count: int) -> pa.Table:
    """Keep each query's links to its ``count`` lowest keys, plus one per other matched component."""
    links = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for strip, targets, (rows, columns, scores), components in _iter_strip_matches(
        tile.to_batches()
    ):
        keep_mask = np.arange(len(rows)) - rows.searchsorted(rows) < count
        keep_mask[
            np.unique(rows * targets.num_rows + components, return_index=True)[1]
        ] = True
        query_nodes = np.asarray(strip["node"])
        target_nodes = np.asarray(targets["node"])
        links.append(
            (
                query_nodes[rows[keep_mask]],
                target_nodes[columns[keep_mask]],
                scores[keep_mask],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*links))), ["node", "other_node", "search_score"]
    )


def _aggregate_tile_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a tile's links by node, score and the target's component from earlier strips."""
    for strip, targets, (rows, columns, scores), components in _iter_strip_matches(
        batches
    ):
        group_keys = {"row": rows, "score": scores, "group": components}
        links = pa.table(
            {**group_keys, "column": columns, "copies": targets["copies"].take(columns)}
        )
        aggregated = links.group_by(list(group_keys), use_threads=False).aggregate(
            [("column", "min"), ("copies", "sum")]
        )
        rows, scores, _, columns, total_copies = map(np.asarray, aggregated)
        aggregated_links = matches_to_links(strip, targets, (rows, columns, scores))
        yield from aggregated_links.append_column(
            "other_copies", pa.array(total_copies)
        ).to_batches()
