"""Low-cost estimates from sketches and samples, for sizing a job before running it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    md5,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from twinsift.functions.values import percent
from twinsift.operators.candidate_lists import (
    select_first_copies_in_place,
    rank_candidates,
    filter_searchable,
)
from twinsift.operators.records import (
    RECORD_KEY,
    EntityTables,
    build_entity_names,
    build_record_texts,
    count_table_rows,
    build_token_index,
)
from twinsift.operators.relational import (
    broadcast_if_small,
    top_n_per_group,
    fill_missing_counts,
    create_literal_df,
    union_all,
)
from twinsift.operators.set_search import find_best_matches
from twinsift.operators.vector_search import approximate_links, exact_links
from twinsift.registry import NUM_NEIGHBORS, lookup_by_entity, lookup_entity_threshold
from twinsift.reports.thresholds import threshold_rows
from twinsift.runtime import run_concurrently, materialize

# A sketch of 2**16 registers has a standard error of 0.4%.
SKETCH_BITS = 16
# A text is frequent if it occurs in at least 0.1% of records and at least ten times.
FREQUENT_SHARE_DENOMINATOR = 1_000
FREQUENT_MIN_COUNT = 10
# Expected sample count for a text at the frequency cutoff; the miss probability is e**-32.
EXPECTED_SAMPLE_OCCURRENCES = 32
# With 4,500 records, an estimated rate has a standard error of at most 0.75 percentage points.
RATE_SAMPLE_SIZE = 4_500
RECALL_SAMPLE_SIZE = 1_000

TOTALS_SCHEMA = "entity_name string, total_record_count bigint"


def distinct_texts(tables: EntityTables) -> DataFrame:
    """Estimate distinct texts per entity with HyperLogLog; only the sketches are shuffled."""
    texts_df = build_record_texts(tables)
    sketch = hll_sketch_agg(xxhash64("combined_data"), SKETCH_BITS)
    counts_df = texts_df.groupBy("entity_name").agg(
        count("*").alias("total_record_count"),
        least(hll_sketch_estimate(sketch), count("*")).alias("distinct_texts"),
    )
    redundant_count = col("total_record_count") - col("distinct_texts")
    return fill_missing_counts(
        build_entity_names(texts_df.sparkSession, tables), counts_df
    ).withColumn("percent_redundant", percent(redundant_count, "total_record_count"))


def find_frequent_texts(tables: EntityTables) -> DataFrame:
    """Find texts that account for at least 0.1% of their table and occur at least ten times.

    Candidates come from a fixed-size sample and a second scan counts only those, which avoids
    shuffling the long tail of rare texts.
    """
    texts_df = build_record_texts(tables).withColumn(
        "text_hash", xxhash64("entity_name", "combined_data")
    )
    row_counts = dict(count_table_rows(tables).collect())
    min_counts = {
        name: max(FREQUENT_MIN_COUNT, total / FREQUENT_SHARE_DENOMINATOR)
        for name, total in row_counts.items()
    }
    sample_df = texts_df.filter(
        _sampling_hash() * lookup_by_entity(min_counts) < EXPECTED_SAMPLE_OCCURRENCES
    )
    candidates_df = materialize(sample_df.select("text_hash").distinct())
    return (
        texts_df.join(
            broadcast_if_small(candidates_df, candidates_df.count()),
            "text_hash",
            "left_semi",
        )
        .groupBy("entity_name", "combined_data")
        .agg(count("*").alias("estimated_count"))
        .filter(col("estimated_count") >= lookup_by_entity(min_counts))
        .join(
            create_literal_df(texts_df.sparkSession, row_counts.items(), TOTALS_SCHEMA),
            "entity_name",
        )
    )


def estimate_duplicate_rates(
    tables: EntityTables, sample_size: int = RATE_SAMPLE_SIZE
) -> DataFrame:
    """Estimate each entity's duplicate rate by matching a sample against the full table.

    The search only considers records that could match a sampled record.
    """
    index_df = build_token_index(tables)
    row_counts = dict(count_table_rows(tables).collect())
    oversampled_df = index_df.filter(
        _sampling_hash() * lookup_by_entity(row_counts) < 2 * sample_size
    )
    sample_df = materialize(
        top_n_per_group(
            oversampled_df, ["entity_name"], [_sampling_hash()], sample_size
        )
    )
    # Each sampled record also matches itself, so fetch two matches to detect a duplicate.
    matches_df = find_best_matches(
        sample_df, index_df, 2, lookup_entity_threshold(tables)
    )
    flagged_counts_df = (
        matches_df.filter("original_id != potential_duplicate_id")
        .groupBy("entity_name")
        .agg(count_distinct("original_id").alias("flagged"))
    )
    sample_sizes_df = sample_df.groupBy("entity_name").agg(
        count("*").alias("sample_size")
    )
    return (
        create_literal_df(index_df.sparkSession, row_counts.items(), TOTALS_SCHEMA)
        .join(sample_sizes_df, "entity_name", "left")
        .join(flagged_counts_df, "entity_name", "left")
        .fillna(0)
        .withColumn("estimated_percent", percent("flagged", "sample_size"))
        .drop("flagged")
    )


def sample_for_recall(
    index_df: DataFrame, sample_size: int = RECALL_SAMPLE_SIZE
) -> DataFrame:
    """Sample the index deterministically by taking the records with the lowest MD5 key hashes."""
    return materialize(
        index_df.orderBy(md5(col("record_id").cast("string"))).limit(sample_size)
    )


def run_exact_and_approximate_search(
    index_df: DataFrame, sample_df: DataFrame
) -> DataFrame:
    """Return the sample's candidate lists, with ``search`` set to ``exact`` or ``approximate``."""
    targets_df = materialize(
        select_first_copies_in_place(filter_searchable(index_df), NUM_NEIGHBORS)
    )
    search_functions = {"exact": exact_links, "approximate": approximate_links}

    def run_search(search_type: str) -> DataFrame:
        links_df = search_functions[search_type](sample_df, targets_df, NUM_NEIGHBORS)
        return rank_candidates(links_df, NUM_NEIGHBORS).withColumn(
            "search", lit(search_type)
        )

    return union_all(
        run_concurrently(index_df.sparkSession, run_search, search_functions)
    )


def search_recall(candidate_lists_df: DataFrame, sample_size: int) -> DataFrame:
    """Compute the recall of approximate search against exact search at each threshold."""
    candidates_df = candidate_lists_df.groupBy(
        "original_id", "potential_duplicate_id"
    ).agg(
        expr("max(if(search = 'exact', search_score, NULL)) AS exact_score"),
        expr("any(search = 'approximate') AS is_found"),
    )
    aggregates = {
        "sample_size": f"{sample_size}L",
        "exact_candidates": "count_if(exact_score >= {threshold})",
        "found_candidates": "count_if(exact_score >= {threshold} AND is_found)",
    }
    return threshold_rows(candidates_df, aggregates).withColumn(
        "search_recall", try_divide("found_candidates", "exact_candidates")
    )


def _sampling_hash() -> Column:
    """Hash the record key to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*RECORD_KEY), 11) / 2.0**53
