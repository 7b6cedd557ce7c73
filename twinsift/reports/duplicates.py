"""Reports on the sources of duplicates and the impact of deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
)

from twinsift.functions.text import round_score_sql
from twinsift.functions.values import percent
from twinsift.operators.block_search import find_block_links
from twinsift.operators.duplicate_graph import CLUSTER_KEY, DuplicateGraph
from twinsift.operators.families import SetFamilies
from twinsift.operators.gold_rules import gold_rows, tally_of_graph
from twinsift.operators.graph import connected_components
from twinsift.operators.kernels import set_distances
from twinsift.operators.records import (
    RECORD_KEY,
    EntityTables,
    build_entity_names,
    records,
    count_table_rows,
    build_token_index,
)
from twinsift.operators.relational import (
    top_n_per_group,
    fill_missing_counts,
    skew_safe_join,
)
from twinsift.registry import PARENT_KEY, Entity, lookup_entity_threshold
from twinsift.runtime import materialize


def count_matches_across_providers(child_tables: EntityTables) -> DataFrame:
    """Count flagged records per child table, split by whether they have a same-provider duplicate."""
    threshold = lookup_entity_threshold(child_tables)

    def filter_flagged(index_df: DataFrame, *group_columns: str) -> DataFrame:
        return (
            DuplicateGraph.of_index(index_df, threshold, group_columns)
            .flagged()
            .select(*index_df.columns)
        )

    flagged_df = materialize(
        filter_flagged(build_token_index(child_tables, PARENT_KEY))
    )
    dfs_by_metric = {
        "flagged": flagged_df,
        "same_provider": filter_flagged(flagged_df, PARENT_KEY),
    }
    report_df = count_table_rows(child_tables)
    for metric, df in dfs_by_metric.items():
        counts_df = df.groupBy("entity_name").agg(count("*").alias(metric))
        report_df = report_df.join(counts_df, "entity_name", "left")
    return report_df.fillna(0).selectExpr(
        "*", "flagged - same_provider AS other_provider_only"
    )


def count_duplicates_by_month(
    entity: Entity, table: DataFrame, created_column: str
) -> DataFrame:
    """Count records with any duplicate, and with an older one, per month of ``created_column``."""
    # Order records by creation date instead of key, so the lowest duplicate ID is the oldest record.
    dated_index_df = build_token_index({entity: table}, created_column).withColumn(
        "record_id",
        expr(
            f"struct({created_column} IS NULL AS is_undated, {created_column}, record_id)"
        ),
    )
    month = expr(
        f"coalesce(substring_index(string({created_column}), '-', 2), 'unknown')"
    )
    return (
        DuplicateGraph.of_index(dated_index_df, entity.threshold)
        .duplicates()
        .groupBy(month.alias("created_month"))
        .agg(
            count("*").alias("record_count"),
            expr("count_if(duplicates > 0) AS duplicate_count"),
            count("duplicate_of").alias("later_copies"),
        )
        .withColumn("percent_duplicates", percent("duplicate_count", "record_count"))
    )


def compare_gold_rules(tables: EntityTables) -> DataFrame:
    """Count the rows each gold rule would write, per entity."""
    tally_df = tally_of_graph(DuplicateGraph.of_tables(tables))
    counts_df = tally_df.groupBy("entity_name").agg(
        count("*").alias("bronze_rows"),
        F.sum(gold_rows("original")).alias("original_rows"),
        F.sum(gold_rows("distinct")).alias("distinct_rows"),
        expr("count_if(duplicate_of IS NULL) AS survivor_rows"),
        F.sum(gold_rows("strict")).alias("strict_rows"),
    )
    return fill_missing_counts(
        build_entity_names(tally_df.sparkSession, tables), counts_df
    )


def count_orphans_by_rule(
    provider_graph: DuplicateGraph, child_tables: EntityTables
) -> DataFrame:
    """Count the rows in each child table that each gold rule would orphan by removing a provider."""
    removal_conditions = {
        "original": gold_rows("original") == 0,
        "survivor": isnotnull("duplicate_of"),
    }
    removal_flags_df = tally_of_graph(provider_graph).select(
        col("record_id").alias(PARENT_KEY),
        array(*removal_conditions.values()).alias("fates"),
    )
    rule_names = lit(list(removal_conditions))
    child_counts_df = (
        records(child_tables, PARENT_KEY).groupBy("entity_name", PARENT_KEY).count()
    )
    orphan_counts_df = (
        child_counts_df.join(removal_flags_df, PARENT_KEY, "left")
        .select("*", posexplode(rule_names).alias("rule_number", "gold_rule"))
        .groupBy("entity_name", "gold_rule")
        .agg(
            F.sum("count").alias("child_rows"),
            expr("sum(if(fates IS NULL, count, 0)) AS already_orphaned"),
            expr("sum(if(fates[rule_number], count, 0)) AS newly_orphaned"),
            expr("count_if(fates[rule_number]) AS lost_providers"),
        )
    )
    entity_names_df = build_entity_names(child_counts_df.sparkSession, child_tables)
    return fill_missing_counts(
        entity_names_df.withColumn("gold_rule", explode(rule_names)), orphan_counts_df
    )


def measure_cluster_cohesion(index_df: DataFrame, threshold: float) -> DataFrame:
    """Measure link density and minimum pairwise similarity for clusters of two or more records."""
    families = SetFamilies.of(DuplicateGraph.of_index(index_df, threshold))
    links_df = materialize(families.links())
    degrees_df = families.degrees(links_df, [threshold]).withColumn(
        "degree", get("degree", 0)
    )
    components_df = connected_components(links_df).withColumnRenamed(
        "record_id", "head_id"
    )
    sets_df = skew_safe_join(
        degrees_df.filter("degree > 0"),
        components_df,
        ["entity_name", "head_id"],
        "left",
    )
    sets_df = materialize(
        sets_df.withColumn("cluster_id", coalesce("cluster_id", "head_id"))
    )
    # Two token sets per family are enough to cover all of that family's similarity scores.
    representatives_df = top_n_per_group(
        sets_df, ["family", "cluster_id"], ["record_id"], 2
    )
    blocks_df = materialize(
        representatives_df.selectExpr(
            *RECORD_KEY, "tokens AS features", "cluster_id AS block"
        )
    )
    distances_df = (
        find_block_links(blocks_df, blocks_df, set_distances, 1)
        .groupBy(*RECORD_KEY)
        .agg(F.max("search_score").alias("distance"))
    )
    min_score_sql = round_score_sql("1 - coalesce(max(distance), 0)")
    return (
        sets_df.join(distances_df, list(RECORD_KEY), "left")
        .groupBy(*CLUSTER_KEY)
        .agg(
            F.sum("copies").alias("member_count"),
            expr("sum(copies * degree) DIV 2 AS linked_pairs"),
            expr(f"{min_score_sql} AS min_score"),
            (expr(min_score_sql) < threshold).alias("is_chained"),
            expr("min_by(record_id, struct(-degree, record_id)) AS central_id"),
        )
    )
