"""Connected components and the greedy independent set of a graph of duplicate links.

Edges are rows of ``entity_name``, ``record_id`` and ``other_id``, in either direction. No task
ever holds more than about ``EDGES_PER_TASK`` of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from twinsift.operators.records import RECORD_KEY
from twinsift.operators.relational import skew_safe_join, union_all
from twinsift.runtime import materialize

EDGES_PER_TASK = 1_000_000
# Record states within a task, by precedence: the max over lower-key neighbours decides the outcome.
REMOVED, UNKNOWN, PENDING, KEPT = range(4)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every linked ``record_id`` with ``cluster_id``, the lowest key in its component.

    Uses randomised contraction (Boegeholz et al., 2020): each pass merges every node into its
    min-hash neighbour, which shrinks any graph, including chains and stars, by a constant factor.
    Once the remaining edges fit in a single task, their components are computed locally.
    """
    edges = materialize(_to_undirected(edges))
    merge_maps = []
    while edges.count() > EDGES_PER_TASK:
        merge_maps.append(
            materialize(_pick_min_hash_neighbours(edges, seed=len(merge_maps)))
        )
        edges = materialize(_contract_edges(edges, merge_maps[-1]))
    labels = edges.groupBy("entity_name").applyInArrow(
        _label_components, "entity_name string, record_id bigint, cluster_id bigint"
    )
    if not merge_maps:
        return materialize(labels)
    for merge_map in reversed(merge_maps):
        parent_labels = labels.withColumnRenamed("record_id", "merged_id")
        labels = materialize(
            skew_safe_join(
                merge_map, parent_labels, ["entity_name", "merged_id"], "left"
            ).selectExpr(*RECORD_KEY, "coalesce(cluster_id, merged_id) AS cluster_id")
        )
    cluster_key = ["entity_name", "cluster_id"]
    min_ids = labels.groupBy(*cluster_key).agg(F.min("record_id").alias("lowest"))
    return materialize(
        skew_safe_join(labels, min_ids, cluster_key).selectExpr(
            *RECORD_KEY, "lowest AS cluster_id"
        )
    )


def find_greedy_removals(edges: DataFrame) -> DataFrame:
    """Return the records that are not in the greedy independent set.

    A record is kept if and only if none of its lower-key neighbours is kept.

    Each pass range-partitions the edges by key. A partition resolves whatever follows from its own
    edges and from records with no lower-key neighbour. The first partition always resolves fully,
    so a long chain takes one pass per partition rather than one per edge.
    """
    edges = materialize(_to_undirected(edges))
    removals = [edges.selectExpr("entity_name", "high AS record_id").limit(0)]
    while num_partitions := math.ceil(edges.count() / EDGES_PER_TASK):
        dependent_nodes = edges.selectExpr(
            "entity_name", "high AS low", "true AS has_lower"
        ).distinct()
        sorted_edges = (
            skew_safe_join(edges, dependent_nodes, ["entity_name", "low"], "left")
            .repartitionByRange(num_partitions, "entity_name", "high", "low")
            .sortWithinPartitions("entity_name", "high", "low")
            .select("entity_name", "high", "low", "has_lower")
        )
        removed = materialize(
            sorted_edges.mapInArrow(
                _find_range_removals, "entity_name string, record_id bigint"
            )
        )
        removals.append(removed)
        if num_partitions == 1:
            break
        for endpoint in ("low", "high"):
            removed_endpoints = removed.withColumnRenamed("record_id", endpoint)
            edges = edges.join(
                removed_endpoints, ["entity_name", endpoint], "left_anti"
            )
        edges = materialize(edges)
    return union_all(removals).distinct()


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the lowest node in each one's component.

    Uses union-find: roots are attached to lower roots until no edge connects two different trees.
    """
    ids, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return ids, ids[root]


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoint_exprs = (
        "least(record_id, other_id) AS low",
        "greatest(record_id, other_id) AS high",
    )
    return (
        edges.filter("record_id != other_id")
        .selectExpr("entity_name", *endpoint_exprs)
        .distinct()
    )


def _pick_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    candidates = edges.selectExpr(
        "entity_name",
        "explode(array(low, high)) AS record_id",
        f"if(xxhash64({seed}, low) < xxhash64({seed}, high), low, high) AS choice",
    )
    return candidates.groupBy(*RECORD_KEY).agg(
        expr(f"min_by(choice, xxhash64({seed}, choice)) AS merged_id")
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint, merged_endpoint in (("low", "record_id"), ("high", "other_id")):
        endpoint_map = merge_map.selectExpr(
            "entity_name", f"record_id AS {endpoint}", f"merged_id AS {merged_endpoint}"
        )
        edges = skew_safe_join(edges, endpoint_map, ["entity_name", endpoint])
    return _to_undirected(edges)


def _label_components(edges: pa.Table) -> pa.Table:
    ids, cluster_ids = local_connected_components(
        np.asarray(edges["low"]), np.asarray(edges["high"])
    )
    entity_names = pa.repeat(edges["entity_name"][0], len(ids))
    return pa.table(
        {"entity_name": entity_names, "record_id": ids, "cluster_id": cluster_ids}
    )


def _find_range_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the records that are certain to be removed, given one sorted partition of edges."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    for entity_index, entity in enumerate(edges["entity_name"].unique()):
        entity_edges = edges.filter(pc.equal(edges["entity_name"], entity))
        ids, (high, low) = np.unique(
            np.stack([entity_edges["high"], entity_edges["low"]]), return_inverse=True
        )
        states = np.full(len(ids), UNKNOWN)
        states[low[np.asarray(entity_edges["has_lower"].is_null())]] = KEPT
        states[high] = PENDING
        # The previous partition may hold more edges of the first record.
        if entity_index == 0:
            states[high[0]] = (
                REMOVED if (states[low[high == high[0]]] == KEPT).any() else UNKNOWN
            )
        _resolve_pending(states, high, low)
        removed_ids = ids[states == REMOVED]
        yield pa.record_batch(
            [pa.repeat(entity, len(removed_ids)), removed_ids], list(RECORD_KEY)
        )


def _resolve_pending(states: np.ndarray, high: np.ndarray, low: np.ndarray) -> None:
    """Resolve pending records in place, using vectorised passes over all edges.

    When a pass makes little progress, the remaining records form chains in which each depends on
    the previous one, so they are resolved sequentially in key order.
    """
    transitions = np.array([KEPT, UNKNOWN, PENDING, REMOVED])
    previous_edge_count = math.inf
    while (is_pending := states[high] == PENDING).any():
        high, low = high[is_pending], low[is_pending]
        records, offsets = np.unique(high, return_index=True)
        if len(high) < 0.9 * previous_edge_count:
            states[records] = transitions[np.maximum.reduceat(states[low], offsets)]
        else:
            for record, neighbours in zip(records, np.split(low, offsets[1:])):
                states[record] = transitions[states[neighbours].max()]
        previous_edge_count = len(high)
