"""Jobs that incrementally update stored results from the provider change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinsift.embeddings import HASHED_COUNTS
from twinsift.operators.candidate_lists import CANDIDATE_COLUMNS
from twinsift.operators.changes import apply_changes, diff_texts
from twinsift.operators.records import build_record_texts
from twinsift.plans.candidates import Search
from twinsift.plans.changes import merge_changes
from twinsift.plans.clusters import sync_clusters
from twinsift.plans.detect import detect
from twinsift.plans.silver import sync_index
from twinsift.registry import PROVIDER, SIMILARITY_THRESHOLD
from twinsift.runtime import materialize, spread
from twinsift.sources.folder import TableFolder
from twinsift.sources.lakehouse import Lakehouse


def merge_provider_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the bronze provider table."""
    folder = TableFolder(spark, data_dir)
    lakehouse = folder.as_bronze([PROVIDER])
    _apply_change_feed(lakehouse, folder)
    return lakehouse.bronze(PROVIDER.name).read()


def silver_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers whose text is inserted, updated or deleted, so only those are reindexed."""
    changes_df = diff_texts(*_get_texts_before_and_after(TableFolder(spark, data_dir)))
    return changes_df.drop("entity_name").withColumnRenamed("record_id", PROVIDER.key)


def incremental_embedding_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write provider embeddings, then sync them with the change feed, embedding only new texts."""
    folder = TableFolder(spark, data_dir)
    before_df, after_df = _get_texts_before_and_after(folder)
    changed_keys_df = folder.read("provider_changes").select(PROVIDER.key).distinct()
    index_table = Lakehouse.scratch(spark).index(PROVIDER.name)
    initial_sync = sync_index(index_table, spread(before_df), HASHED_COUNTS)
    return sync_index(
        index_table, after_df, HASHED_COUNTS, changed_keys_df
    ).rows.select(
        col("record_id").alias(PROVIDER.key),
        (col("embedded_in") != initial_sync.version).alias("was_embedded"),
        col("features").alias("embedding"),
    )


def redetect_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection, apply the change feed, then rerun it only for the affected providers."""
    folder = TableFolder(spark, data_dir)
    lakehouse = folder.as_bronze([PROVIDER])
    search = Search(min_score=SIMILARITY_THRESHOLD)
    detect(lakehouse, [PROVIDER], search)
    detect(
        lakehouse,
        [PROVIDER],
        search,
        {PROVIDER.name: _apply_change_feed(lakehouse, folder)},
    )
    return lakehouse.candidates(PROVIDER.name).read().select(*CANDIDATE_COLUMNS)


def incremental_cluster_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the provider clusters, then incrementally merge and split them from the change feed."""
    folder = TableFolder(spark, data_dir)
    lakehouse = folder.as_bronze([PROVIDER])

    def refresh_clusters(
        alias: str, changed_keys_df: DataFrame | None = None
    ) -> DataFrame:
        clusters_df = sync_clusters(lakehouse, PROVIDER, changed_keys_df)
        return clusters_df.selectExpr(
            f"record_id AS {PROVIDER.key}", f"cluster_id AS {alias}"
        )

    before_df = materialize(refresh_clusters("old_cluster_id"))
    return before_df.join(
        refresh_clusters("new_cluster_id", _apply_change_feed(lakehouse, folder)),
        PROVIDER.key,
        "full",
    )


def _apply_change_feed(lakehouse: Lakehouse, folder: TableFolder) -> DataFrame:
    return merge_changes(
        lakehouse.bronze(PROVIDER.name), folder.read("provider_changes"), PROVIDER.key
    )


def _get_texts_before_and_after(folder: TableFolder) -> tuple[DataFrame, DataFrame]:
    providers_df = folder.read(PROVIDER.name)
    updated_df = apply_changes(
        providers_df, folder.read("provider_changes"), PROVIDER.key
    )
    return build_record_texts({PROVIDER: providers_df}), build_record_texts(
        {PROVIDER: updated_df}
    )
