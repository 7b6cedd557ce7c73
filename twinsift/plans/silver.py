"""Maintain the silver layer: records with their combined text, and the matching search index.

Both can be updated incrementally by passing ``changed``, a single-column DataFrame of keys. All
other rows are then assumed to be unchanged and are neither compared nor rewritten.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit, struct

from twinsift.embeddings import Embedding
from twinsift.functions.text import build_combined_text, fingerprint
from twinsift.operators.candidate_lists import select_first_copies, filter_searchable
from twinsift.operators.cell_tree import CellTree
from twinsift.operators.records import RECORD_KEY, select_eligible_rows
from twinsift.operators.relational import (
    broadcast_if_small,
    skew_safe_join,
    never_broadcast,
)
from twinsift.registry import Entity
from twinsift.runtime import materialize, get_shuffle_partitions, temporary_checkpoints
from twinsift.sources.lakehouse import Lakehouse, Table

# Retrain the cells once the index has grown by this factor since they were last trained.
REBUILD_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class IndexSyncResult:
    """The synced index, its current and previous versions, and the keys of changed records."""

    rows: DataFrame
    version: str
    previous_version: str | None = None
    changed: DataFrame | None = None


def with_combined_text(
    entity: Entity, table: DataFrame, null_text: str | None = None
) -> DataFrame:
    """Add the ``combined_data`` column to the table."""
    text = build_combined_text(table, entity.compared(table.columns), null_text)
    return table.withColumn("combined_data", text)


def write_silver(
    lakehouse: Lakehouse,
    entity: Entity,
    null_text: str | None = None,
    changed: DataFrame | None = None,
) -> DataFrame | None:
    """Sync the entity's silver table with its bronze table.

    Returns ``changed`` after an incremental write, or ``None`` after a full overwrite. ``changed``
    is ignored if the table is missing or was built with a different schema or configuration.
    """
    bronze = lakehouse.bronze(entity.name).read()
    silver = lakehouse.silver(entity.name)
    build_config = (
        bronze.dtypes,
        entity.compared(bronze.columns),
        entity.first_by,
        null_text,
    )
    config_hash = _hash_text(repr(build_config))
    rows = with_combined_text(entity, select_eligible_rows(entity, bronze), null_text)
    if changed is None or silver.stamp() != config_hash:
        silver.overwrite(rows, config_hash)
        return None
    silver.replace_rows(
        changed, rows.join(changed, entity.key, "left_semi"), config_hash
    )
    return changed


def sync_index(
    index: Table,
    texts: DataFrame,
    embedding: Embedding,
    changed: DataFrame | None = None,
    cells: CellTree | None = None,
) -> IndexSyncResult:
    """Sync a stored index with the record ``texts``, embedding only new and changed records.

    Each row stores a digest of its text and embedding model, and ``embedded_in``, the index version
    that computed its features. An up-to-date index is not rewritten. For approximate search, rows
    also list their nearest cells, whose centroids are stored in ``INDEX_cells``. The cells are
    trained when the index is built; passing ``cells`` rebuilds the index with those instead.
    """
    model_hash = _hash_text(f"{embedding.name}/{embedding.probes}")
    texts = texts.withColumn("digest", fingerprint(f"'{model_hash}'", "combined_data"))
    previous_version = index.stamp()
    version = f"{model_hash}-{uuid.uuid4().hex}"
    if cells or previous_version is None or not previous_version.startswith(model_hash):
        with temporary_checkpoints():
            rows = _embed_texts(texts, embedding, version)
            return IndexSyncResult(
                _write_index(index, rows, embedding, version, cells), version
            )

    stored = index.read()
    changed_records = _find_changed_records(texts, stored, changed)
    change_count = changed_records.count()
    if not change_count:
        return IndexSyncResult(
            stored, previous_version, previous_version, changed_records
        )
    keys = broadcast_if_small(changed_records.select("record_id"), change_count)
    upserts = _embed_texts(
        texts.join(keys, "record_id", "left_semi"), embedding, version
    )
    if embedding.probes:
        centroid_table = index.companion("cells")
        if stored.count() + change_count > REBUILD_GROWTH_FACTOR * int(
            centroid_table.stamp() or 0
        ):
            unchanged = stored.drop("cells").join(keys, "record_id", "left_anti")
            rows = _write_index(
                index, upserts.unionByName(unchanged), embedding, version
            )
            return IndexSyncResult(rows, version, previous_version, changed_records)
        upserts = _assign_and_sort_by_cell(
            materialize(upserts), CellTree.from_frame(centroid_table.read()), embedding
        )
    return IndexSyncResult(
        index.replace_rows(keys, upserts, version),
        version,
        previous_version,
        changed_records,
    )


def _hash_text(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _find_changed_records(
    texts: DataFrame, stored: DataFrame, keys_to_check: DataFrame | None
) -> DataFrame:
    sides = texts.selectExpr(*RECORD_KEY, "digest AS wanted"), stored.select(
        *RECORD_KEY, "digest"
    )
    if keys_to_check is not None:
        sides = (
            side.join(keys_to_check.toDF("record_id"), "record_id", "left_semi")
            for side in sides
        )
    source_digests, stored_digests = sides
    joined = source_digests.join(stored_digests, list(RECORD_KEY), "full")
    return materialize(
        joined.filter("wanted IS DISTINCT FROM digest").select(*RECORD_KEY)
    )


def _embed_texts(texts: DataFrame, embedding: Embedding, version: str) -> DataFrame:
    features = embedding.encode(col("combined_data")).alias("features")
    if embedding.is_costly:
        distinct_texts = texts.groupBy("digest", "combined_data").agg(
            count("*").alias("copies"), F.min(struct(*RECORD_KEY)).alias("holder")
        )
        distinct_texts = materialize(
            distinct_texts.repartition(get_shuffle_partitions(texts.sparkSession))
        )
        # Vectors are much larger than their texts, so only join back those of duplicate texts.
        unique_rows = distinct_texts.filter("copies = 1").select(
            "holder.*", "digest", features
        )
        duplicate_vectors = distinct_texts.filter("copies > 1").select(
            "digest", features
        )
        duplicate_rows = skew_safe_join(
            texts.select(*RECORD_KEY, "digest"), duplicate_vectors, ["digest"]
        )
        texts = unique_rows.unionByName(duplicate_rows)
        features = "features"
    return texts.select(
        *RECORD_KEY, "digest", features, lit(version).alias("embedded_in")
    )


def _write_index(
    index: Table,
    rows: DataFrame,
    embedding: Embedding,
    version: str,
    cells: CellTree | None = None,
) -> DataFrame:
    """Overwrite the index, dropping its centroids first so a failure cannot leave stale ones."""
    if not embedding.probes:
        return index.overwrite(rows, version)
    rows = materialize(rows)
    centroid_table = index.companion("cells")
    if not cells:
        # Deduplicate using keys alone, so only the vectors sampled for training are shuffled.
        first_keys = select_first_copies(filter_searchable(rows), 0).select(
            "fingerprint", "record_id"
        )
        first_keys = never_broadcast(
            materialize(first_keys.toDF("first_fingerprint", "first_id"))
        )
        is_first = expr("fingerprint = first_fingerprint AND record_id <=> first_id")
        distinct_vectors = filter_searchable(rows).join(
            first_keys, is_first, "left_semi"
        )
        cells = CellTree.learn(
            distinct_vectors.dropDuplicates([*RECORD_KEY, "fingerprint"])
        )
    centroid_table.drop()
    stored = index.overwrite(_assign_and_sort_by_cell(rows, cells, embedding), version)
    centroid_table.overwrite(cells.as_frame(index.spark), str(stored.count()))
    return stored


def _assign_and_sort_by_cell(
    rows: DataFrame, cells: CellTree, embedding: Embedding
) -> DataFrame:
    """Add the ``cells`` column, then partition and sort the rows by their nearest cell."""
    assigned = cells.locate(rows.filter("features IS NOT NULL"), embedding.probes)
    rows = assigned.unionByName(
        rows.filter("features IS NULL"), allowMissingColumns=True
    )
    by_cell = rows.withColumn("cell", get("cells", 0)).hint("rebalance", "cell")
    return by_cell.sortWithinPartitions("cell").drop("cell")
