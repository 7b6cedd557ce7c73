"""Jobs that list similar provider pairs, with supporting evidence for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators.duplicate_graph import DuplicateGraph
from twinsift.operators.pairs import PAIR_KEY, get_latest_verdicts
from twinsift.registry import (
    ADDRESS,
    CONTACT,
    IDENTIFIER,
    LICENSE,
    PROVIDER,
    REPORT_THRESHOLDS,
    SIMILARITY_THRESHOLD,
)
from twinsift.reports.pairs import (
    find_field_differences,
    count_shared_children,
    with_list_coverage,
)
from twinsift.sources.folder import TableFolder

EVIDENCE_COLUMNS = {
    LICENSE: "shared_licenses",
    ADDRESS: "shared_addresses",
    CONTACT: "shared_contacts",
    IDENTIFIER: "shared_identifiers",
}


def similar_provider_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each similar pair once, with how many of its two candidate lists include it."""
    return with_list_coverage(
        _find_provider_pairs(TableFolder(spark, data_dir), SIMILARITY_THRESHOLD)
    )


def similar_pairs_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider pairs that score at or above the lowest report threshold.

    A few false negatives would be acceptable here, but none occur: the exact similarity join
    splits skewed buckets, so it scales almost linearly even at this threshold.
    """
    return _find_provider_pairs(TableFolder(spark, data_dir), min(REPORT_THRESHOLDS))


def candidate_field_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similar pairs that have not been reviewed yet, with the columns that differ."""
    folder = TableFolder(spark, data_dir)
    pairs_df = find_field_differences(
        PROVIDER, folder.read(PROVIDER.name), SIMILARITY_THRESHOLD
    )
    return pairs_df.join(
        get_latest_verdicts(folder.read("match_reviews")), list(PAIR_KEY), "left_anti"
    )


def child_evidence_for_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the licenses, addresses, contacts and identifiers that each similar pair shares."""
    folder = TableFolder(spark, data_dir)
    return count_shared_children(
        _find_provider_pairs(folder, SIMILARITY_THRESHOLD),
        folder.tables(EVIDENCE_COLUMNS),
        EVIDENCE_COLUMNS,
    )


def _find_provider_pairs(folder: TableFolder, min_score: float) -> DataFrame:
    return DuplicateGraph.of_tables(folder.tables([PROVIDER]), min_score).pairs()
