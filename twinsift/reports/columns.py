"""Reports for choosing comparison columns. Each report scans every table once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from twinsift.functions.text import quoted, strip_whitespace
from twinsift.operators.records import EntityTables
from twinsift.operators.relational import create_literal_df, union_all
from twinsift.registry import Entity

COLUMN_POSITION_KEY = ("table_number", "column_number")


def profile_columns(tables: EntityTables) -> DataFrame:
    """Return each column's null, blank and distinct counts and its top value's frequency."""
    unpivoted_df = union_all(
        table.selectExpr(
            f"{table_number} AS table_number",
            f"posexplode(array({', '.join(f'string({quoted(name)})' for name in table.columns)}))"
            " AS (column_number, value)",
        )
        for table_number, table in enumerate(tables.values())
    )
    is_blank = strip_whitespace("value") == ""
    profile_df = (
        unpivoted_df.groupBy(*COLUMN_POSITION_KEY, "value")
        .agg(count("*").alias("held"))
        .groupBy(*COLUMN_POSITION_KEY)
        .agg(
            F.sum("held").alias("row_count"),
            expr("sum(if(value IS NULL, held, 0)) AS null_count"),
            F.sum(when(is_blank, col("held"))).alias("blank_count"),
            count("value").alias("distinct_count"),
            expr("max(if(value IS NULL, 0, held)) AS top_count"),
        )
    )
    return _resolve_column_names(
        profile_df, {entity: table.columns for entity, table in tables.items()}
    )


def measure_exclusion_impact(tables: EntityTables) -> DataFrame:
    """Count each table's exact duplicates with and without each comparison column.

    A record's 128-bit hash is the XOR of its column hashes, so excluding a column takes one
    more XOR instead of another table scan.
    """
    compared_columns = {
        entity: entity.compared(table.columns) for entity, table in tables.items()
    }

    def hash_columns(table_number: int, entity: Entity) -> DataFrame:
        indexed_columns = list(enumerate(map(quoted, compared_columns[entity])))
        hash_exprs = {
            half: [
                f"xxhash64('{half}', {position}, {name} IS NULL, {name})"
                for position, name in indexed_columns
            ]
            for half in ("upper", "lower")
        }
        # XOR with the leading zero is a no-op, so it represents the full record, as column -1.
        array_exprs = [
            f"array({', '.join(['0L', *exprs])}) AS {half}"
            for half, exprs in hash_exprs.items()
        ]
        return tables[entity].selectExpr(
            f"{table_number} AS table_number", *array_exprs
        )

    record_hash_sql = (
        "aggregate({0}, 0L, (digest, part) -> digest ^ part) AS whole_{0}".format
    )
    leave_one_out_df = (
        union_all(
            hash_columns(table_number, entity)
            for table_number, entity in enumerate(tables)
        )
        .selectExpr("*", record_hash_sql("upper"), record_hash_sql("lower"))
        .selectExpr("*", "posexplode(upper) AS (place, part)")
        .selectExpr(
            "table_number",
            "place - 1 AS column_number",
            "whole_upper ^ part AS upper",
            "whole_lower ^ lower[place] AS lower",
        )
    )
    counts_df = (
        leave_one_out_df.groupBy(*leave_one_out_df.columns)
        .agg(count("*").alias("held"))
        .groupBy(*COLUMN_POSITION_KEY)
        .agg(
            expr("sum(if(held > 1, held, 0)) AS duplicates_without"),
            count("*").alias("distinct_without"),
        )
    )
    baseline_sql = "max(if(column_number < 0, duplicates_without, 0)) OVER (PARTITION BY table_number)"
    impact_df = counts_df.selectExpr(
        *COLUMN_POSITION_KEY,
        f"{baseline_sql} AS duplicates_with",
        "duplicates_without",
        "distinct_without",
    )
    return _resolve_column_names(impact_df, compared_columns)


def _resolve_column_names(
    counts_df: DataFrame, columns_by_entity: Mapping[Entity, Sequence[str]]
) -> DataFrame:
    """Replace table and column positions with names, filling in zero counts for empty tables."""
    lookup_rows = [
        (entity.name, name, table_number, column_number)
        for table_number, (entity, column_names) in enumerate(columns_by_entity.items())
        for column_number, name in enumerate(column_names)
    ]
    ddl = "entity_name string, column_name string, table_number int, column_number int"
    lookup_df = create_literal_df(counts_df.sparkSession, lookup_rows, ddl)
    return (
        lookup_df.join(counts_df, list(COLUMN_POSITION_KEY), "left")
        .drop(*COLUMN_POSITION_KEY)
        .fillna(0)
    )
