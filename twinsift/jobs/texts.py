"""Jobs that build the combined text of each record and embed it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, lit, size

from twinsift.embeddings import DenseEmbedding
from twinsift.functions.text import tokens
from twinsift.functions.vectors import hashed_counts
from twinsift.learning.pretrained import get_configured_embedding, create_stub_embedding
from twinsift.operators.records import RECORD_KEY, build_record_texts, records
from twinsift.operators.token_weights import build_sparse_vectors
from twinsift.plans.silver import sync_index, write_silver
from twinsift.registry import ADDRESS, DIRECTORY_ENTITIES, METRIC, NETWORK, PROVIDER
from twinsift.reports import texts as text_reports
from twinsift.runtime import run_concurrently, materialize, spread
from twinsift.sources.folder import TableFolder
from twinsift.sources.lakehouse import Lakehouse

RECORD_VECTORS = "record_vectors"


def silver_combined_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, adding the combined text used to compare records."""
    lakehouse = TableFolder(spark, data_dir).as_bronze(DIRECTORY_ENTITIES)
    run_concurrently(
        spark, lambda entity: write_silver(lakehouse, entity), DIRECTORY_ENTITIES
    )
    silver_dfs = [lakehouse.silver(entity.name).read() for entity in DIRECTORY_ENTITIES]
    return records(dict(zip(DIRECTORY_ENTITIES, silver_dfs)), "combined_data")


def combined_text_substring_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build texts with legacy substring exclusion, also dropping ``location_id`` and ``metric_id``."""
    entities = [
        replace(entity, exclude_by_substring=True)
        for entity in (ADDRESS, NETWORK, METRIC)
    ]
    texts_df = build_record_texts(TableFolder(spark, data_dir).tables(entities))
    return text_reports.with_same_text_counts(texts_df)


def combined_text_null_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct records whose texts collide because of skipped nulls or embedded commas."""
    return text_reports.find_text_collisions(
        TableFolder(spark, data_dir).tables(DIRECTORY_ENTITIES)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records with identical text, such as duplicates created by rerunning a load."""
    return text_reports.find_exact_duplicate_groups(
        TableFolder(spark, data_dir).tables(DIRECTORY_ENTITIES)
    )


def embed_records_hashed(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Write a fixed-length vector for every record using feature hashing, which needs no model."""
    texts_df = spread(
        build_record_texts(TableFolder(spark, data_dir).tables(DIRECTORY_ENTITIES))
    )
    vectors_df = texts_df.select(
        *RECORD_KEY,
        size(tokens("combined_data")).alias("token_count"),
        hashed_counts("combined_data").alias("embedding"),
    )
    return Lakehouse.target(spark, catalog).silver(RECORD_VECTORS).overwrite(vectors_df)


def weighted_token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse provider vectors that weight rare tokens above common ones."""
    texts_df = spread(
        build_record_texts(TableFolder(spark, data_dir).tables([PROVIDER]))
    )
    tokens_df = texts_df.select(
        *RECORD_KEY, array_distinct(tokens("combined_data")).alias("features")
    )
    vectors_df = build_sparse_vectors(materialize(tokens_df))
    return vectors_df.drop("entity_name").withColumnRenamed("record_id", PROVIDER.key)


def embed_with_external_model(
    spark: SparkSession,
    data_dir: str,
    catalog: str | None = None,
    embedding: DenseEmbedding | None = None,
) -> DataFrame:
    """Write each record's embedding using an external model, encoding each distinct text once.

    Uses ``embedding`` if given, and otherwise falls back to ``get_configured_embedding``.
    """
    embedding = embedding or get_configured_embedding(spark)
    texts_df = build_record_texts(
        TableFolder(spark, data_dir).tables(DIRECTORY_ENTITIES)
    )
    table = Lakehouse.target(spark, catalog).silver(RECORD_VECTORS)
    index_df = sync_index(table, texts_df, embedding).rows
    model_name = lit(embedding.name).alias("model_name")
    return index_df.select(*RECORD_KEY, model_name, col("features").alias("embedding"))


def embed_with_stand_in_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``embed_with_external_model`` with an untrained stub model that needs no weights."""
    return embed_with_external_model(spark, data_dir, embedding=create_stub_embedding())
