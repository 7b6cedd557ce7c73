"""Variants of token set similarity search: other tables, blocking, n-grams and token weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from twinsift.embeddings import CHARACTER_TRIGRAMS
from twinsift.functions.text import strip_whitespace
from twinsift.operators.block_search import find_nearest_in_blocks
from twinsift.operators.candidate_lists import CANDIDATE_COLUMNS, with_owner_columns
from twinsift.operators.landing import get_entity_submissions
from twinsift.operators.records import build_token_index
from twinsift.operators.set_search import (
    find_best_matches,
    find_nearest_sets,
    find_nearest_weighted_sets,
)
from twinsift.plans.detect import detect_table
from twinsift.registry import (
    ADDRESS,
    CHILD_ENTITIES,
    NUM_NEIGHBORS,
    PARENT_KEY,
    PROVIDER,
    REPORT_THRESHOLDS,
    SIMILARITY_THRESHOLD,
    Entity,
    lookup_entity_threshold,
)
from twinsift.reports.thresholds import score_quantiles
from twinsift.sources.folder import TableFolder

DOCUMENTS = Entity("documents", "doc_id", excluded=["n_chars"], threshold=0.95)


def detect_document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicates in a table of long free text, given only its key and excluded columns."""
    lakehouse = TableFolder(spark, data_dir).as_bronze([DOCUMENTS])
    table_args = (DOCUMENTS.name, DOCUMENTS.key, DOCUMENTS.excluded)
    candidates_df = detect_table(
        spark, lakehouse.catalog, *table_args, min_score=DOCUMENTS.threshold
    )
    return candidates_df.select(*CANDIDATE_COLUMNS)


def typo_tolerant_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect provider duplicates using character trigrams, which tolerate typos."""
    lakehouse = TableFolder(spark, data_dir).as_bronze([PROVIDER])
    candidates_df = detect_table(
        spark,
        lakehouse.catalog,
        PROVIDER.name,
        PROVIDER.key,
        embedding=CHARACTER_TRIGRAMS,
        min_score=PROVIDER.threshold,
    )
    return candidates_df.select(*CANDIDATE_COLUMNS)


def weighted_token_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect provider duplicates, weighting rare tokens (names, numbers) above categorical ones."""
    index_df = build_token_index(TableFolder(spark, data_dir).tables([PROVIDER]))
    return find_nearest_weighted_sets(
        index_df, NUM_NEIGHBORS, min(REPORT_THRESHOLDS)
    ).select(*CANDIDATE_COLUMNS)


def candidates_within_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate child records, blocking on provider to prevent cross-provider matches."""
    index_df = build_token_index(
        TableFolder(spark, data_dir).tables(CHILD_ENTITIES), PARENT_KEY
    )
    candidates_df = find_nearest_sets(
        index_df,
        NUM_NEIGHBORS,
        lookup_entity_threshold(CHILD_ENTITIES),
        within=[PARENT_KEY],
    )
    return with_owner_columns(candidates_df, index_df, PARENT_KEY)


def blocked_address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each address's three nearest neighbors within its postal code, with no minimum score."""
    index_df = build_token_index(
        TableFolder(spark, data_dir).tables([ADDRESS]), "postal_code"
    )
    index_df = index_df.withColumn(
        "postal_block", nullif(strip_whitespace("postal_code"), lit(""))
    )
    candidates_df = find_nearest_in_blocks(index_df, "postal_block", NUM_NEIGHBORS)
    return with_owner_columns(candidates_df, index_df, "postal_block").drop(
        "entity_name"
    )


def score_quantiles_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score quantiles of the blocked address candidates to help choose a threshold."""
    return score_quantiles(blocked_address_candidates(spark, data_dir))


def match_incoming_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each submitted provider against the existing providers before it is loaded."""
    folder = TableFolder(spark, data_dir)
    submissions_df = get_entity_submissions(
        folder.read("landing_rows"), PROVIDER, f"arrival_id AS {PROVIDER.key}"
    )
    queries_df = build_token_index({PROVIDER: submissions_df})
    matches_df = find_best_matches(
        queries_df,
        build_token_index(folder.tables([PROVIDER])),
        1,
        SIMILARITY_THRESHOLD,
    )
    arrival_ids_df = queries_df.selectExpr("record_id AS original_id")
    return arrival_ids_df.join(matches_df, "original_id", "left").selectExpr(
        "original_id AS arrival_id",
        "potential_duplicate_id AS matched_provider_id",
        "search_score",
        f"coalesce(search_score >= {PROVIDER.threshold}D, false) AS is_duplicate",
    )
