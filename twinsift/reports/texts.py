"""Reports on records with identical text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from twinsift.functions.text import fingerprint, quoted
from twinsift.operators.records import (
    RECORD_KEY,
    EntityTables,
    record_text,
    build_record_texts,
    select_with_record_key,
)
from twinsift.operators.relational import skew_safe_join, union_all
from twinsift.registry import PARENT_KEY, Entity
from twinsift.runtime import materialize


def with_same_text_counts(texts_df: DataFrame) -> DataFrame:
    """Add ``same_text_records``: the entity's record count for this text, including this record."""
    keyed_df = texts_df.withColumn(
        "text_key", fingerprint("entity_name", "combined_data")
    )
    duplicate_counts_df = (
        keyed_df.groupBy("text_key").agg(count("*").alias("held")).filter("held > 1")
    )
    return skew_safe_join(
        keyed_df, duplicate_counts_df, ["text_key"], "left"
    ).selectExpr(*texts_df.columns, "coalesce(held, 1) AS same_text_records")


def find_exact_duplicate_groups(tables: EntityTables) -> DataFrame:
    """Return records with identical non-empty text, with each group's size and provider count."""
    keyed_df = materialize(
        build_record_texts(tables, PARENT_KEY)
        .filter("combined_data != ''")
        .select(
            *RECORD_KEY,
            PARENT_KEY,
            fingerprint("entity_name", "combined_data").alias("text_key"),
        )
    )
    groups_df = keyed_df.groupBy("text_key").agg(
        F.min("record_id").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct(PARENT_KEY).alias("provider_count"),
    )
    return skew_safe_join(
        keyed_df, groups_df.filter("group_size > 1"), ["text_key"]
    ).drop("text_key", PARENT_KEY)


def find_text_collisions(tables: EntityTables) -> DataFrame:
    """Find texts produced by different value combinations, since concatenation skips nulls."""

    def fingerprint_variants(entity: Entity, table: DataFrame) -> DataFrame:
        quoted_columns = map(quoted, entity.compared(table.columns))
        variant_hash = fingerprint(
            *[f"{column} IS NULL, {column}" for column in quoted_columns]
        )
        return select_with_record_key(
            entity, table, record_text(entity, table), variant_hash.alias("variant")
        )

    return (
        union_all(
            fingerprint_variants(entity, table) for entity, table in tables.items()
        )
        .groupBy("entity_name", "combined_data")
        .agg(
            F.min("record_id").alias("first_id"),
            count("*").alias("record_count"),
            count_distinct("variant").alias("variant_count"),
        )
        .filter("variant_count > 1")
        .select(
            "entity_name", "first_id", "combined_data", "record_count", "variant_count"
        )
    )
