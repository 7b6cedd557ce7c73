"""Combine tables with different schemas into one DataFrame so one job can process all entities."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, xxhash64
from pyspark.sql.types import IntegralType

from twinsift.functions.text import build_combined_text, to_hashed_set, quoted, tokens
from twinsift.operators.relational import top_n_per_group, create_literal_df, union_all
from twinsift.registry import Entity
from twinsift.runtime import materialize, spread

EntityTables = Mapping[Entity, DataFrame]
RECORD_KEY = ("entity_name", "record_id")


def record_text(entity: Entity, table: DataFrame) -> Column:
    """Return ``combined_data``, the concatenated text used to compare records."""
    return build_combined_text(table, entity.compared(table.columns)).alias(
        "combined_data"
    )


def select_eligible_rows(entity: Entity, table: DataFrame) -> DataFrame:
    """Return all rows, or the first row per non-null key if the entity's keys are unreliable."""
    if entity.first_by is None:
        return table
    key = quoted(entity.key)
    order = asc_nulls_last(quoted(entity.first_by))
    return top_n_per_group(
        table.filter(f"{key} IS NOT NULL"), [key], [order, xxhash64("*")]
    )


def key_type(entity: Entity, table: DataFrame) -> str:
    """Return the SQL type a table's keys are cast to: ``bigint`` for integers, else ``string``."""
    return (
        "bigint"
        if isinstance(table.schema[entity.key].dataType, IntegralType)
        else "string"
    )


def select_with_record_key(
    entity: Entity, table: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``entity_name``, ``record_id`` and the given columns from a table."""
    entity_name = expr(f"'{entity.name}' AS entity_name")
    record_id = expr(f"{key_type(entity, table)}({quoted(entity.key)}) AS record_id")
    return table.select(entity_name, record_id, *columns)


def union_with_aligned_keys(dfs: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Union DataFrames, casting the ``keys`` columns to string if their key types differ."""
    dfs = list(dfs)
    if len({df.schema[keys[0]].dataType for df in dfs}) > 1:
        string_keys = {key: col(key).cast("string") for key in keys}
        dfs = [df.withColumns(string_keys) for df in dfs]
    return union_all(dfs)


def records(tables: EntityTables, *columns: str) -> DataFrame:
    """Union the records of all tables, selecting ``columns``, which every table must have."""
    dfs = (
        select_with_record_key(entity, table, *columns)
        for entity, table in tables.items()
    )
    return union_with_aligned_keys(dfs, "record_id")


def build_record_texts(tables: EntityTables, *columns: str) -> DataFrame:
    """Return every record with its ``combined_data`` and the given columns."""
    return union_all(
        select_with_record_key(entity, table, *columns, record_text(entity, table))
        for entity, table in tables.items()
    )


def build_token_sets(tables: EntityTables, *columns: str) -> DataFrame:
    """Return every record with its set of hashed tokens as ``features``."""
    texts = spread(build_record_texts(tables, *columns))
    return texts.select(
        *RECORD_KEY, *columns, to_hashed_set(tokens("combined_data")).alias("features")
    )


def build_token_index(tables: EntityTables, *columns: str) -> DataFrame:
    """Materialize the token sets so that a multi-pass search computes them only once."""
    return materialize(build_token_sets(tables, *columns))


def build_entity_names(spark: SparkSession, entities: Iterable[Entity]) -> DataFrame:
    """Return one row per entity, so that reports also cover empty tables."""
    return create_literal_df(
        spark, [(entity.name,) for entity in entities], "entity_name string"
    )


def count_table_rows(
    tables: EntityTables, count_col: str = "total_record_count"
) -> DataFrame:
    """Count the rows of each table, including empty tables, without reading any columns."""
    spark = next(iter(tables.values())).sparkSession
    ones = [
        table.selectExpr(f"'{entity.name}' AS entity_name", "1 AS counted")
        for entity, table in tables.items()
    ]
    zeros = build_entity_names(spark, tables).selectExpr("entity_name", "0 AS counted")
    return (
        union_all([*ones, zeros])
        .groupBy("entity_name")
        .agg(F.sum("counted").alias(count_col))
    )
