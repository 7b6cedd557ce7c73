"""Jobs that cluster direct and transitive duplicates and merge each cluster into one provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift import registry
from twinsift.operators.duplicate_graph import DuplicateGraph
from twinsift.operators.merging import (
    cluster_by_identifier,
    build_provider_profiles,
    cluster_by_text,
)
from twinsift.operators.records import RECORD_KEY, build_token_index
from twinsift.plans.consolidate import write_consolidated, write_golden_records
from twinsift.registry import CHILD_ENTITIES, DIRECTORY_ENTITIES, PROVIDER
from twinsift.reports.duplicates import measure_cluster_cohesion
from twinsift.runtime import materialize
from twinsift.sources.folder import TableFolder
from twinsift.sources.lakehouse import Lakehouse

PROFILE_COUNT_COLUMNS = {
    registry.SPECIALITY: "speciality_count",
    registry.LICENSE: "license_count",
    registry.ADDRESS: "address_count",
    registry.CONTACT: "contact_count",
    registry.NETWORK: "network_count",
    registry.METRIC: "metric_count",
    registry.IDENTIFIER: "identifier_count",
}


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each entity's records into connected components of the duplicate graph."""
    graph = DuplicateGraph.of_tables(
        TableFolder(spark, data_dir).tables(DIRECTORY_ENTITIES)
    )
    return graph.clusters().select(*RECORD_KEY, "cluster_id", "cluster_size")


def identifier_linked_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers that share an official identifier, regardless of text similarity."""
    folder = TableFolder(spark, data_dir)
    return cluster_by_identifier(
        folder.read(PROVIDER.name), folder.read(registry.IDENTIFIER.name)
    )


def cluster_cohesion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider clusters that rely on transitive matches and may contain false positives."""
    index = build_token_index(TableFolder(spark, data_dir).tables([PROVIDER]))
    return measure_cluster_cohesion(index, PROVIDER.threshold).drop("entity_name")


def golden_provider_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each provider cluster into a golden record with each column's latest known value."""
    providers = TableFolder(spark, data_dir).read(PROVIDER.name)
    return write_golden_records(Lakehouse.scratch(spark), providers)


def repoint_children_to_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign child records to the surviving provider and drop the resulting duplicates."""
    folder = TableFolder(spark, data_dir)
    lakehouse = Lakehouse.scratch(spark)
    return write_consolidated(
        lakehouse, folder.read(PROVIDER.name), folder.tables(CHILD_ENTITIES)
    )


def merged_provider_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per provider cluster, with its record counts for each child table."""
    folder = TableFolder(spark, data_dir)
    providers = folder.read(PROVIDER.name)
    clusters = materialize(cluster_by_text(providers))
    return build_provider_profiles(
        providers, folder.tables(CHILD_ENTITIES), clusters, PROFILE_COUNT_COLUMNS
    )
