"""Jobs for tuning similarity thresholds, candidate list sizes and gold deduplication rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.learning.threshold import build_labelled_pairs
from twinsift.operators.duplicate_graph import DuplicateGraph
from twinsift.operators.records import build_entity_names, build_token_index
from twinsift.registry import CHILD_ENTITIES, DIRECTORY_ENTITIES, PROVIDER
from twinsift.reports import duplicates, thresholds
from twinsift.sources.folder import TableFolder


def provider_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of the provider pairs and records flagged at each threshold."""
    return thresholds.exact_sweep(
        build_token_index(TableFolder(spark, data_dir).tables([PROVIDER]))
    )


def threshold_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each threshold on the labelled provider pairs."""
    folder = TableFolder(spark, data_dir)
    labelled_df = build_labelled_pairs(
        build_token_index(folder.tables([PROVIDER])), folder.read("match_reviews")
    )
    return thresholds.precision_and_recall(labelled_df)


def num_results_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each list size, count the candidate lists that are too short to hold all duplicates."""
    graph = DuplicateGraph.of_tables(
        TableFolder(spark, data_dir).tables(DIRECTORY_ENTITIES)
    )
    return thresholds.list_saturation(
        graph, build_entity_names(spark, DIRECTORY_ENTITIES)
    )


def cross_provider_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often child records are flagged solely because of cross-provider matches."""
    return duplicates.count_matches_across_providers(
        TableFolder(spark, data_dir).tables(CHILD_ENTITIES)
    )


def duplicate_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report provider duplicates by creation month."""
    providers_df = TableFolder(spark, data_dir).read(PROVIDER.name)
    return duplicates.count_duplicates_by_month(PROVIDER, providers_df, "created_date")


def gold_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many rows each gold deduplication rule would keep."""
    return duplicates.compare_gold_rules(
        TableFolder(spark, data_dir).tables(DIRECTORY_ENTITIES)
    )


def gold_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the child records that would be orphaned if only providers were deduplicated."""
    folder = TableFolder(spark, data_dir)
    provider_graph = DuplicateGraph.of_tables(folder.tables([PROVIDER]))
    return duplicates.count_orphans_by_rule(
        provider_graph, folder.tables(CHILD_ENTITIES)
    )
