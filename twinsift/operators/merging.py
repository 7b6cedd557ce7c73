"""Merge clusters of duplicate providers, and their child records, into single providers.

``clusters`` maps each ``provider_id`` to its ``cluster_id``, the minimum key in the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, lower, size, when

from twinsift.functions.text import fingerprint, quoted, strip_whitespace
from twinsift.functions.values import normalize_identifier
from twinsift.operators.duplicate_graph import DuplicateGraph
from twinsift.operators.graph import connected_components
from twinsift.operators.records import RECORD_KEY, EntityTables, build_token_sets
from twinsift.operators.relational import (
    skew_safe_join,
    never_broadcast,
    with_column_no_inline,
)
from twinsift.registry import PARENT_KEY, PROVIDER, Entity
from twinsift.runtime import materialize


def cluster_by_text(providers: DataFrame) -> DataFrame:
    """Cluster providers that are transitively connected by duplicate text."""
    clusters = DuplicateGraph.of_tables({PROVIDER: providers}).clusters()
    return clusters.selectExpr(
        f"record_id AS {PARENT_KEY}", "cluster_id", "cluster_size"
    )


def cluster_by_identifier(providers: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Cluster providers that are transitively connected by shared official identifiers.

    Each provider is linked only to the lowest-keyed provider with the same identifier, so a
    widely shared identifier adds just one edge per provider.
    """
    npi_ids = providers.select(
        PARENT_KEY, lit("npi"), normalize_identifier("npi_number")
    )
    child_ids = identifiers.join(providers, PARENT_KEY, "left_semi").select(
        PARENT_KEY,
        lower(strip_whitespace("identifier_type")),
        normalize_identifier("identifier_value"),
    )
    all_ids = npi_ids.union(child_ids).toDF("record_id", "kind", "number")
    all_ids = materialize(all_ids.filter("kind != '' AND number IS NOT NULL"))
    shared_ids = (
        all_ids.groupBy("kind", "number")
        .agg(F.min("record_id").alias("other_id"), F.max("record_id").alias("highest"))
        .filter("other_id < highest")
    )
    edges = skew_safe_join(all_ids, shared_ids, ["kind", "number"])
    components = connected_components(
        edges.withColumn("entity_name", lit(PROVIDER.name))
    )
    sizes = components.groupBy("cluster_id").agg(count("*").alias("size"))
    clusters = skew_safe_join(components, sizes, ["cluster_id"]).withColumnRenamed(
        "record_id", PARENT_KEY
    )
    return providers.join(clusters, PARENT_KEY, "left").selectExpr(
        PARENT_KEY,
        f"coalesce(cluster_id, {PARENT_KEY}) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def build_golden_records(
    providers: DataFrame, clusters: DataFrame, updated_col: str = "last_updated_date"
) -> DataFrame:
    """Return one row per cluster with each column's latest non-null value by ``updated_col``."""
    membership = never_broadcast(clusters.select(PARENT_KEY, "cluster_id"))
    members = providers.join(membership, PARENT_KEY).withColumn(
        "precedence",
        expr(f"struct({updated_col} IS NULL, -unix_date({updated_col}), {PARENT_KEY})"),
    )
    latest_values = [
        expr(f"min_by({name}, if({name} IS NULL, NULL, precedence)) AS {name}")
        for name in map(quoted, providers.drop(PARENT_KEY).columns)
    ]
    return members.groupBy("cluster_id").agg(
        count("*").alias("member_count"), *latest_values
    )


def reassign_children(children: EntityTables, clusters: DataFrame) -> DataFrame:
    """Assign each child record a ``new_provider_id``; duplicates within it get ``is_kept`` false."""
    reassigned = materialize(
        with_content_digest(children)
        .join(clusters, PARENT_KEY, "left")
        .selectExpr(
            *RECORD_KEY,
            f"{PARENT_KEY} AS old_provider_id",
            "cluster_id AS new_provider_id",
            "content",
        )
    )
    dedup_keys = ["new_provider_id", "content"]
    duplicate_groups = (
        reassigned.groupBy(*dedup_keys)
        .agg(F.min("record_id").alias("lowest"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return skew_safe_join(reassigned, duplicate_groups, dedup_keys, "left").selectExpr(
        *RECORD_KEY,
        "old_provider_id",
        "new_provider_id",
        "coalesce(record_id = lowest, true) AS is_kept",
    )


def build_provider_profiles(
    providers: DataFrame,
    children: EntityTables,
    clusters: DataFrame,
    labels: Mapping[Entity, str],
) -> DataFrame:
    """Return each cluster's name, size and distinct child record counts, aliased by ``labels``."""
    child_records = with_content_digest(children).join(
        never_broadcast(clusters), PARENT_KEY
    )
    count_exprs = [
        expr(
            f"count_if(entity_name = '{entity.name}' AND content IS NOT NULL) AS {label}"
        )
        for entity, label in labels.items()
    ]
    child_counts = (
        child_records.select("cluster_id", "entity_name", "content")
        .distinct()
        .groupBy("cluster_id")
        .agg(*count_exprs)
    )
    cluster_roots = clusters.filter(f"cluster_id = {PARENT_KEY}")
    root_providers = providers.join(
        never_broadcast(cluster_roots), PARENT_KEY
    ).selectExpr("cluster_id", "full_name", "cluster_size AS member_count")
    profiles = root_providers.join(never_broadcast(child_counts), "cluster_id", "left")
    return profiles.fillna(0, list(labels.values()))


def with_content_digest(children: EntityTables) -> DataFrame:
    """Return child records with ``content``, a hash of entity and token set (null if no tokens)."""
    token_sets = with_column_no_inline(
        build_token_sets(children, PARENT_KEY), "token_set", col("features")
    )
    digest = when(size("token_set") > 0, fingerprint("entity_name", "token_set"))
    return token_sets.select(*RECORD_KEY, PARENT_KEY, digest.alias("content"))
