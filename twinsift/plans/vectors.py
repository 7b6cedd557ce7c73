"""Duplicate detection on precomputed embeddings, using an incrementally updated index."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from twinsift.embeddings import DenseEmbedding
from twinsift.operators.candidate_lists import CANDIDATE_COLUMNS
from twinsift.operators.cell_tree import NUM_PROBES, CellTree
from twinsift.plans.candidates import Search, list_updates, store_lists
from twinsift.plans.silver import IndexSyncResult, sync_index
from twinsift.registry import NUM_RESULTS, Entity
from twinsift.sources.lakehouse import Lakehouse

PRECOMPUTED_EMBEDDING = DenseEmbedding(
    "given_vectors", lambda vector: vector, probes=NUM_PROBES
)


def sync_vector_index(
    lakehouse: Lakehouse,
    entity: Entity,
    vectors: DataFrame,
    cells: CellTree | None = None,
) -> IndexSyncResult:
    """Sync ``silver.NAME_vectors_index`` with the entity's ``build_vector_index`` output.

    New and changed vectors are assigned to the stored cells, and deleted vectors are removed.
    """
    name = _to_vector_entity(entity).name
    index_input = vectors.selectExpr(
        f"'{name}' AS entity_name", "record_id", "features AS combined_data"
    )
    return sync_index(
        lakehouse.index(name), index_input, PRECOMPUTED_EMBEDDING, cells=cells
    )


def detect_vector_duplicates(
    lakehouse: Lakehouse,
    entity: Entity,
    vectors: DataFrame,
    num_results: int = NUM_RESULTS,
) -> DataFrame:
    """Sync the index and ``bronze.NAME_vectors_duplicate_candidates``, and return the candidates.

    Later runs search only around changed vectors, and write nothing if there are no changes.
    """
    search = Search(PRECOMPUTED_EMBEDDING, num_results)
    vector_entity = _to_vector_entity(entity)
    for update in list_updates(
        lakehouse,
        {vector_entity: sync_vector_index(lakehouse, entity, vectors)},
        search,
    ):
        store_lists(
            lakehouse,
            vector_entity,
            update.lists.select(*CANDIDATE_COLUMNS),
            update,
            search,
        )
    return lakehouse.candidates(vector_entity.name).read()


def _to_vector_entity(entity: Entity) -> Entity:
    """Return a copy of the entity, renamed so its tables do not collide with the text-based ones."""
    return replace(entity, name=f"{entity.name}_vectors")
