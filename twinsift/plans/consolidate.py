"""Write gold tables that consolidate each cluster of duplicate providers into one provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from twinsift.operators.merging import (
    build_golden_records,
    reassign_children,
    cluster_by_text,
)
from twinsift.operators.records import EntityTables, select_with_record_key
from twinsift.operators.relational import union_all
from twinsift.registry import PARENT_KEY, PROVIDER, Entity
from twinsift.runtime import run_concurrently, materialize
from twinsift.sources.lakehouse import Lakehouse

CLUSTER_MAP_TABLE = "provider_cluster_map"
MERGED_PROVIDERS_TABLE = "provider_merged"
UNASSIGNED_RECORDS_TABLE = "unassigned_records"


def write_cluster_map(lakehouse: Lakehouse, providers: DataFrame) -> DataFrame:
    """Write and return the mapping from each ``provider_id`` to its ``cluster_id``."""
    return lakehouse.gold(CLUSTER_MAP_TABLE).overwrite(cluster_by_text(providers))


def write_golden_records(lakehouse: Lakehouse, providers: DataFrame) -> DataFrame:
    """Write the cluster map and one golden record per cluster, and return the golden records."""
    clusters = write_cluster_map(lakehouse, providers)
    return lakehouse.gold(MERGED_PROVIDERS_TABLE).overwrite(
        build_golden_records(providers, clusters)
    )


def write_consolidated(
    lakehouse: Lakehouse, providers: DataFrame, children: EntityTables
) -> DataFrame:
    """Write each cluster's lowest-ID provider to gold and reassign the cluster's child records to it.

    Child records are deduplicated after reassignment. Orphaned child records are written as JSON
    to ``gold.unassigned_records``. Returns the decision for every child record.
    """
    clusters = write_cluster_map(lakehouse, providers)
    decisions = materialize(reassign_children(children, clusters))

    def apply_reassignments(entity: Entity, table: DataFrame) -> DataFrame:
        assignments = decisions.filter(
            f"entity_name = '{entity.name}' AND is_kept AND new_provider_id IS NOT NULL"
        ).selectExpr(f"record_id AS {entity.key}", f"new_provider_id AS {PARENT_KEY}")
        return (
            table.drop(PARENT_KEY).join(assignments, entity.key).select(*table.columns)
        )

    unassigned_records = union_all(
        select_with_record_key(entity, table, PARENT_KEY, struct("*").alias("record"))
        .join(clusters, PARENT_KEY, "left_anti")
        .withColumn("record", to_json("record"))
        for entity, table in children.items()
    )
    canonical_providers = clusters.filter(f"cluster_id = {PARENT_KEY}")
    gold_tables = {
        PROVIDER.name: providers.join(canonical_providers, PARENT_KEY, "left_semi"),
        UNASSIGNED_RECORDS_TABLE: unassigned_records,
        **{
            entity.name: apply_reassignments(entity, table)
            for entity, table in children.items()
        },
    }
    run_concurrently(
        lakehouse.spark,
        lambda name: lakehouse.gold(name).overwrite(gold_tables[name]),
        gold_tables,
    )
    return decisions
