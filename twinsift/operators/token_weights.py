"""IDF token weights, so rare tokens such as names and numbers outweigh common category values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, sqrt

from twinsift.operators.records import RECORD_KEY
from twinsift.operators.relational import skew_safe_join


def compute_token_weights(index: DataFrame) -> DataFrame:
    """Return ``record_count`` and ``weight = ln(1 + N / record_count)`` per entity and token.

    ``record_count`` is the number of records containing the token, and ``N`` is the number of the
    entity's records that have any tokens.
    """
    token_counts = (
        index.selectExpr("entity_name", "explode(features) AS token")
        .groupBy("entity_name", "token")
        .agg(count("*").alias("record_count"))
    )
    entity_totals = index.groupBy("entity_name").agg(
        expr("count_if(size(features) > 0) AS total")
    )
    return token_counts.join(broadcast(entity_totals), "entity_name").selectExpr(
        "entity_name", "token", "record_count", "ln(1 + total / record_count) AS weight"
    )


def build_sparse_vectors(index: DataFrame) -> DataFrame:
    """Return one row per record and token, with weights L2-normalized per record."""
    record_tokens = index.selectExpr(*RECORD_KEY, "explode(features) AS token")
    weighted = skew_safe_join(
        record_tokens, compute_token_weights(index), ["entity_name", "token"]
    )
    norm = sqrt(
        F.sum(F.pow("weight", 2)).over(Window.partitionBy("record_id", "entity_name"))
    )
    return weighted.select(
        *RECORD_KEY, "token", "record_count", (col("weight") / norm).alias("weight")
    )
