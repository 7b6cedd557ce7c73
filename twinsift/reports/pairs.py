"""Reports that support manual review of similar provider pairs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, when

from twinsift.functions.text import set_cosine
from twinsift.functions.vectors import vector_cosine
from twinsift.operators.duplicate_graph import SET_PAIR_COLUMNS, DuplicateGraph
from twinsift.operators.merging import with_content_digest
from twinsift.operators.pairs import (
    BOTH_PRESENT_AND_DIFFERENT,
    ONE_MISSING,
    PAIR_KEY,
    build_value_index,
    join_pair_records,
)
from twinsift.operators.records import RECORD_KEY, EntityTables
from twinsift.operators.relational import top_n_per_group, skew_safe_join
from twinsift.operators.vector_search import find_similar_pairs
from twinsift.registry import NUM_NEIGHBORS, PARENT_KEY, Entity
from twinsift.runtime import materialize


def with_list_coverage(pairs_df: DataFrame, top_k: int = NUM_NEIGHBORS) -> DataFrame:
    """Add ``listed_by``: how many of the pair's two records rank the other in their ``top_k``."""
    pairs_df = materialize(pairs_df.select(*PAIR_KEY, "search_score"))
    directed_pairs_df = pairs_df.selectExpr(
        "*", "stack(2, low_id, high_id, high_id, low_id) AS (record_id, other_id)"
    )
    top_matches_df = top_n_per_group(
        directed_pairs_df, ["record_id"], [desc("search_score"), "other_id"], top_k
    )
    coverage_df = top_matches_df.groupBy(*PAIR_KEY).agg(
        count("*").cast("int").alias("listed_by")
    )
    return pairs_df.join(coverage_df, list(PAIR_KEY), "left").fillna(0, ["listed_by"])


def find_field_differences(
    entity: Entity, table: DataFrame, min_score: float
) -> DataFrame:
    """List the columns that differ or are missing on one side, for pairs at or above ``min_score``."""

    def list_columns_sql(condition_template: str) -> str:
        column_exprs = [
            f"if({condition_template.format(f'low_values[{position}]', f'high_values[{position}]')}, '{name}', NULL)"
            for position, name in enumerate(entity.compared(table.columns))
        ]
        return f"concat_ws(',', {', '.join(column_exprs)})"

    graph = DuplicateGraph.of_index(
        build_value_index(entity, table), min_score, keep_apart=["values"]
    )
    differences_df = join_pair_records(
        graph.set_pairs(), graph.sets, "values"
    ).selectExpr(
        *SET_PAIR_COLUMNS,
        "search_score",
        f"{list_columns_sql(BOTH_PRESENT_AND_DIFFERENT)} AS differing_columns",
        f"{list_columns_sql(ONE_MISSING)} AS one_sided_columns",
    )
    return graph.record_pairs(differences_df)


def count_shared_children(
    pairs_df: DataFrame, child_tables: EntityTables, labels: Mapping[Entity, str]
) -> DataFrame:
    """Count the distinct child records each provider pair shares, in columns named by ``labels``.

    Each pair is expanded on the provider with fewer child records. A catch-all account is
    therefore only probed by the semi join instead of being expanded once per pair.
    """
    pairs_df = materialize(pairs_df.select(*PAIR_KEY, "search_score"))
    digests_df = with_content_digest(child_tables).select(
        PARENT_KEY, "entity_name", "content"
    )
    children_df = materialize(digests_df.dropna().distinct())
    child_counts_df = materialize(
        children_df.groupBy(PARENT_KEY).count().toDF("record_id", "size")
    )
    oriented_pairs_df = join_pair_records(pairs_df, child_counts_df, "size").selectExpr(
        *PAIR_KEY,
        f"if(low_size <= high_size, low_id, high_id) AS {PARENT_KEY}",
        "if(low_size <= high_size, high_id, low_id) AS larger_id",
    )
    larger_side_df = children_df.selectExpr(f"{PARENT_KEY} AS larger_id", "content")
    shared_df = skew_safe_join(oriented_pairs_df, children_df, [PARENT_KEY]).join(
        larger_side_df, larger_side_df.columns, "left_semi"
    )
    count_exprs = [
        count_if(col("entity_name") == entity.name).alias(label)
        for entity, label in labels.items()
    ]
    shared_counts_df = shared_df.groupBy(*PAIR_KEY).agg(*count_exprs)
    return pairs_df.join(shared_counts_df, list(PAIR_KEY), "left").fillna(
        0, list(labels.values())
    )


def compare_embedding_matches(
    token_sets_df: DataFrame, vectors_df: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs flagged by token sets or embeddings, among one entity's records that have both."""
    joined_df = materialize(
        token_sets_df.join(
            vectors_df.withColumnRenamed("features", "vector"), list(RECORD_KEY)
        )
    )
    graph = DuplicateGraph.of_index(joined_df, threshold, keep_apart=["vector"])
    vector_pairs_df = find_similar_pairs(
        graph.sets.selectExpr(*RECORD_KEY, "vector AS features"), threshold
    )
    flagged_df = (
        graph.set_pairs()
        .select(*PAIR_KEY)
        .union(vector_pairs_df.select(*PAIR_KEY))
        .distinct()
    )
    scored_df = join_pair_records(
        flagged_df, graph.sets, "fingerprint", "tokens", "vector"
    ).select(
        *SET_PAIR_COLUMNS,
        set_cosine("low_tokens", "high_tokens").alias("token_score"),
        vector_cosine("low_vector", "high_vector").alias("vector_score"),
    )
    flagged_by = (
        when(col("token_score") < threshold, "vectors")
        .when(col("vector_score") < threshold, "tokens")
        .otherwise("both")
    )
    return graph.record_pairs(scored_df.withColumn("flagged_by", flagged_by))
