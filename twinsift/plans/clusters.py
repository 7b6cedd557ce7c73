"""Incrementally maintain the stored mapping from records to clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from twinsift.embeddings import WORD_TOKENS
from twinsift.operators.duplicate_graph import CLUSTER_KEY, DuplicateGraph
from twinsift.operators.graph import connected_components
from twinsift.operators.records import RECORD_KEY, build_record_texts
from twinsift.operators.relational import skew_safe_join
from twinsift.plans.silver import IndexSyncResult, sync_index
from twinsift.registry import Entity
from twinsift.runtime import materialize, spread
from twinsift.sources.lakehouse import Lakehouse


def sync_clusters(
    lakehouse: Lakehouse, entity: Entity, changed_keys: DataFrame | None = None
) -> DataFrame:
    """Sync ``silver.NAME_clusters`` with the bronze table and return it.

    The first run clusters all records. Later runs search only around changed records and write
    only those and the records whose cluster changed. Passing ``changed_keys`` avoids a full-table
    comparison.
    """
    texts = build_record_texts({entity: lakehouse.bronze(entity.name).read()})
    texts = spread(texts) if changed_keys is None else texts
    sync_result = sync_index(
        lakehouse.index(entity.name), texts, WORD_TOKENS, changed_keys
    )
    table = lakehouse.silver(f"{entity.name}_clusters")
    stored_version = table.stamp()
    target_version = f"{sync_result.version}/{entity.threshold}"
    if stored_version == target_version:
        return table.read()
    if stored_version != f"{sync_result.previous_version}/{entity.threshold}":
        clusters = DuplicateGraph.of_index(
            sync_result.rows, entity.threshold
        ).clusters()
        return table.overwrite(
            clusters.select(*RECORD_KEY, "cluster_id"), target_version
        )
    unchanged = table.read().join(sync_result.changed, list(RECORD_KEY), "left_anti")
    clusters = _update_clusters(table.read(), sync_result, entity.threshold)
    upserts = materialize(clusters.join(unchanged, clusters.columns, "left_anti"))
    keys = upserts.select("record_id").union(sync_result.changed.select("record_id"))
    return table.replace_rows(keys, upserts, target_version)


def _update_clusters(
    old_clusters: DataFrame, sync_result: IndexSyncResult, threshold: float
) -> DataFrame:
    """Update the clusters incrementally, with the same result as a full recompute.

    A cluster with a deleted or updated member may split, so its members are relinked along with
    the new records. Any other cluster can only merge, so it is contracted to a single node.
    """
    affected_clusters = (
        old_clusters.join(sync_result.changed, list(RECORD_KEY), "left_semi")
        .select(*CLUSTER_KEY)
        .distinct()
    )
    unaffected_members = skew_safe_join(
        old_clusters, affected_clusters, CLUSTER_KEY, "left_anti"
    )
    index = materialize(
        sync_result.rows.join(unaffected_members, list(RECORD_KEY), "left").selectExpr(
            *RECORD_KEY,
            "features",
            "cluster_id IS NULL AS is_loose",
            "coalesce(cluster_id, record_id) AS part_id",
        )
    )
    graph = DuplicateGraph.of_index(index, threshold, focus=index.filter("is_loose"))
    links = materialize(graph.links(1).select(*RECORD_KEY, "other_id"))
    endpoints = links.selectExpr(
        "entity_name", "explode(array(record_id, other_id)) AS record_id"
    )
    linked_sets = graph.sets.join(endpoints.distinct(), list(RECORD_KEY), "left_semi")
    memberships = skew_safe_join(
        graph.records.selectExpr("entity_name", "part_id AS record_id", "fingerprint"),
        linked_sets.selectExpr("fingerprint", "record_id AS other_id"),
        ["fingerprint"],
    )
    components = connected_components(
        links.unionByName(memberships.drop("fingerprint"))
    )
    components_by_part = components.withColumnRenamed("record_id", "part_id")
    labeled = skew_safe_join(
        index, components_by_part, ["entity_name", "part_id"], "left"
    )
    return labeled.selectExpr(
        *RECORD_KEY, "coalesce(cluster_id, part_id) AS cluster_id"
    )
