"""Common relational operations, written to stay fast on skewed data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, broadcast, explode, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and runs no tasks."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with row numbers in the column ``rank`` if given.

    Spark applies the limit inside each task before the shuffle, so a skewed group shuffles only
    ``n`` rows per task.
    """
    rank_col = rank or "row_in_group"
    ranked = df.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )
    top_rows = ranked.where(f"{rank_col} <= {n}")
    return top_rows if rank else top_rows.drop(rank_col)


def skew_safe_join(
    skewed_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the per-key ``lookup_df`` to ``skewed_df``, which may have hot keys.

    Adaptive query execution splits a hot key across tasks only when both sides come directly from
    a shuffle. An aggregate on the join key would not, so ``lookup_df`` is rebalanced first.
    Only an inner join could broadcast ``skewed_df``, so that case gets a hint to prevent it.
    """
    skewed_df = never_broadcast(skewed_df) if how == "inner" else skewed_df
    return skewed_df.join(lookup_df.hint("rebalance"), list(on), how)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for use when both sides of a join grow with the input table.

    Spark estimates size from compressed files and assumes one element per array. DataFrames of
    token sets or values can therefore look small enough to broadcast yet exhaust driver memory.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``row_count`` allows it; otherwise hint a sort-merge join."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("merge")


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters read it instead of recomputing it."""
    return df.select("*", explode(array(value)).alias(name))


def fill_missing_counts(
    keys: DataFrame, counts: DataFrame, fill_cols: Sequence[str] | None = None
) -> DataFrame:
    """Left join ``counts`` to ``keys`` and fill nulls with 0 in ``fill_cols`` (default: all non-keys)."""
    fill_cols = (
        [name for name in counts.columns if name not in keys.columns]
        if fill_cols is None
        else fill_cols
    )
    return keys.join(counts, keys.columns, "left").fillna(0, list(fill_cols))
