"""A hierarchical inverted file (IVF) index with fixed-size cells, and nearest-cell lookup.

The number of cells grows with the number of vectors, so their centroids soon become too large to
broadcast. The centroids are then recursively partitioned into cells until the top level is small.
A vector probes a fixed number of cells per level, so lookup cost is logarithmic in the table size.
Levels small enough to broadcast are searched within the task; larger ones require a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    sort_array,
)

from twinsift.functions.arrays import (
    to_list_array,
    as_matrix,
    to_vector_array,
    flatten_lists,
    normalize_rows,
)
from twinsift.functions.text import SCORE_SCALE
from twinsift.operators import parcels
from twinsift.operators.candidate_lists import rank_candidates
from twinsift.operators.cell_screen import prune_cells
from twinsift.operators.kernels import link_schema
from twinsift.operators.metrics import COSINE
from twinsift.operators.records import RECORD_KEY
from twinsift.operators.relational import never_broadcast, union_all
from twinsift.operators.tiles import (
    ON_BOTH_SIDES,
    SEARCH_TILE_ROWS,
    search_tiles,
    search_tile,
)
from twinsift.operators.vector_cells import (
    MAX_DISTANCES_PER_BATCH,
    nearest_cells,
    train_cells_on_sample,
)
from twinsift.runtime import get_total_cores, materialize

CELL_VECTORS = 100
TOP_CELLS = 2_048
NUM_PROBES = 16
# Maximum number of centroid values in a broadcast level (64 MB).
MAX_BROADCAST_VALUES = 2**23
# The exploded probes are many times larger than the index, so they run in passes of about this many values.
VALUES_PER_PASS = 2**29
MAX_PASSES = 8
# Number of links per task when selecting the top links.
LINKS_PER_TASK = 1_000_000
# A batch contains few vectors from any one cell, so this many probes are scored together.
VISIT_BATCH_SIZE = 256


@dataclass(frozen=True)
class CellTree:
    """A tree of centroids. ``top`` holds the highest level. Each entry of ``levels`` below it is an
    index of centroids, with the cell ID in ``record_id`` and the parent cell ID in ``cell``.
    """

    top: np.ndarray
    levels: tuple[DataFrame, ...] = ()

    @classmethod
    def learn(cls, vectors: DataFrame) -> CellTree:
        """Build the tree for one entity, with k-means at the top level and sampled vectors below."""
        count = vectors.count()
        if count <= CELL_VECTORS * TOP_CELLS:
            cells = train_cells_on_sample(
                materialize(vectors), count, math.ceil(count / CELL_VECTORS)
            )
            return cls(cells.centres[cells.sizes > 0])
        rekeyed = vectors.selectExpr(
            "entity_name", "xxhash64(record_id) AS record_id", "features"
        )
        centroids = materialize(rekeyed.filter(f"pmod(record_id, {CELL_VECTORS}) = 0"))
        parent_tree = cls.learn(centroids)
        level = with_nearest_cell(parent_tree.locate(centroids, NUM_PROBES)).select(
            *RECORD_KEY, "features", "cell"
        )
        return cls(parent_tree.top, (*parent_tree.levels, materialize(level)))

    def locate(self, vectors: DataFrame, probes: int) -> DataFrame:
        """Add a ``cells`` column with up to ``probes`` leaf cells, nearest first."""
        if not len(self.top):
            return vectors.withColumn("cells", expr("array(0L)"))
        nearest = nearest_cells(
            vectors.sparkSession, self.top, min(probes, len(self.top))
        )
        located = vectors.withColumn("cells", nearest)
        for centroids in self.levels:
            cast_record_id = col("record_id").cast(vectors.schema["record_id"].dataType)
            targets = centroids.withColumn("record_id", cast_record_id)
            if 0 < centroids.count() * self.top.shape[1] <= MAX_BROADCAST_VALUES:
                located = located.withColumn(
                    "cells", _nearest_child_centres(targets, probes)
                )
                continue
            links = search_cells(
                explode_probed_cells(materialize(located)), targets, probes
            )
            ranked_cells = expr(
                "collect_list(struct(candidate_rank, potential_duplicate_id AS cell))"
            )
            grouped = rank_candidates(links, probes).groupBy(
                col("original_id").alias("record_id")
            )
            cells = grouped.agg(
                sort_array(ranked_cells)["cell"].cast("array<bigint>").alias("cells")
            )
            located = vectors.join(never_broadcast(cells), "record_id")
            located = located.select(*vectors.columns, "cells")
        return located

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the tree to a DataFrame with one row per cell across all levels."""
        columns = {
            "record_id": np.arange(len(self.top)),
            "features": to_vector_array(self.top),
        }
        top = spark.createDataFrame(pa.table(columns))
        top = top.selectExpr("*", "'' AS entity_name", "0L AS cell")
        levels = enumerate([top.coalesce(1), *self.levels])
        return union_all(
            centroids.withColumn("level", lit(level)) for level, centroids in levels
        )

    @classmethod
    def from_frame(cls, tree_df: DataFrame) -> CellTree:
        """Load a tree serialized by ``as_frame``. Only the top level is collected to the driver."""
        top = tree_df.filter("level = 0").toArrow().sort_by("record_id")
        depth = tree_df.agg(F.max("level")).first()[0] or 0
        levels = (
            tree_df.filter(f"level = {level}").drop("level")
            for level in range(1, depth + 1)
        )
        return cls(as_matrix(top["features"]), tuple(levels))


def with_nearest_cell(located: DataFrame) -> DataFrame:
    """Add a ``cell`` column with each vector's nearest cell."""
    return located.withColumn("cell", get("cells", 0))


def explode_probed_cells(located: DataFrame) -> DataFrame:
    """Return one row per vector and probed ``cell``."""
    return located.withColumn("cell", explode("cells"))


def search_cells(queries: DataFrame, targets: DataFrame, count: int) -> DataFrame:
    """Link each query to its top ``count`` targets in the same ``cell``, by cosine similarity."""
    cell_key = ["entity_name", "cell"]
    return search_tiles(
        queries, targets, cell_key, COSINE.scorer, SEARCH_TILE_ROWS, count
    )


def search_cells_broadcast(
    located: DataFrame, targets: DataFrame, count: int
) -> DataFrame:
    """Return links that include each query's top ``count`` targets in each of its ``cells``.

    The queries are broadcast, so must be few. The targets are scanned once, never shuffled or stored.
    """
    queries = located.select(*RECORD_KEY, "features", "cells").toArrow()
    broadcast_queries = targets.sparkSession.sparkContext.broadcast(
        queries.combine_chunks()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = broadcast_queries.value, pa.Table.from_batches([batch]).sort_by(
                "block"
            )
            for entity in pc.unique(batch["entity_name"]):
                entity_sides = (
                    side.filter(pc.equal(side["entity_name"], entity)) for side in sides
                )
                for links in _search_probed_cells(*entity_sides, count):
                    yield from links.to_batches()

    blocked_targets = targets.selectExpr(*RECORD_KEY, "features", "cell AS block")
    return blocked_targets.mapInArrow(search_partition, link_schema(located))


def search_all_cells(located: DataFrame, count: int) -> DataFrame:
    """Return links that include each vector's ``count`` nearest neighbours in its probed ``cells``.

    For a large index, the probed cells are pruned and then searched in several passes to limit the
    shuffle data on disk. Each pass retains only its links, in compressed form.
    """
    queries, _ = prune_cells(
        located.withColumn("home", get("cells", 0)), with_nearest_cell(located), count
    )
    total_exprs = ("sum(size(cells))", "sum(size(cells) * size(features))")
    total_probes, total_values = queries.selectExpr(*total_exprs).first()
    num_passes = min(MAX_PASSES, math.ceil((total_values or 0) / VALUES_PER_PASS))
    probes_own_cell = expr("array_contains(cells, home) IS TRUE")
    sides = (
        explode_probed_cells(queries).withColumn(ON_BOTH_SIDES, expr("cell <=> home")),
        queries.withColumns({"cell": col("home"), ON_BOTH_SIDES: probes_own_cell}),
    )
    if num_passes < 2:
        return search_cells(*sides, count)
    num_tasks = max(
        get_total_cores(located.sparkSession), total_probes * count // LINKS_PER_TASK
    )

    def run_pass(pass_index: int) -> DataFrame:
        pass_sides = (
            side.filter(f"pmod(xxhash64(cell), {num_passes}) = {pass_index}")
            for side in sides
        )
        return parcels.store_parcels_by_address(
            search_cells(*pass_sides, count), pmod(F.hash("record_id"), num_tasks)
        )

    partitioned = union_all(run_pass(pass_index) for pass_index in range(num_passes))
    schema = link_schema(located)
    return parcels.apply_by_address(
        partitioned,
        num_tasks,
        lambda links: parcels.keep_top_links(links, count),
        schema,
    )


def _search_probed_cells(
    queries: pa.Table, targets: pa.Table, count: int
) -> Iterator[pa.Table]:
    """Yield each query's top ``count`` links per probed cell. Targets must be sorted by cell (``block``)."""
    cells, query_indices, _ = flatten_lists(queries["cells"])
    cell_order = np.argsort(cells)
    target_cells = targets["block"].to_numpy()
    for start in range(0, len(cell_order), VISIT_BATCH_SIZE):
        probe_indices = cell_order[start : start + VISIT_BATCH_SIZE]
        batch_queries = queries.take(query_indices[probe_indices]).append_column(
            "block", pa.array(cells[probe_indices])
        )
        first_cell, last_cell = cells[probe_indices[[0, -1]]]
        batch_targets = targets[
            target_cells.searchsorted(first_cell) : target_cells.searchsorted(
                last_cell, "right"
            )
        ]
        # A tile scores only one vector per key, so cells that may share a key are scored separately.
        has_duplicate_keys = (
            len(pc.unique(batch_targets["record_id"])) < batch_targets.num_rows
        )
        for tile in (
            parcels.iter_runs(batch_targets, ["block"])
            if has_duplicate_keys
            else [batch_targets]
        ):
            yield from search_tile(batch_queries, tile, COSINE.scorer, count, None)


def _nearest_child_centres(centroids: DataFrame, probes: int) -> Column:
    """Return the ``probes`` centroids nearest to ``features`` among the children of its ``cells``.

    Centroids are ranked like candidates: by rounded cosine similarity, then by lower key.
    """
    level = (
        centroids.select("record_id", "features", "cell").toArrow().sort_by("record_id")
    )
    keys = level["record_id"].cast(pa.int64()).to_numpy()
    parent_cells = level["cell"].to_numpy()
    order = np.argsort(parent_cells, kind="stable")
    scaled = normalize_rows(as_matrix(level["features"].take(order))) * SCORE_SCALE
    broadcast_level = centroids.sparkSession.sparkContext.broadcast(
        (keys, order, parent_cells[order], scaled)
    )

    @arrow_udf("array<bigint>")
    def find_nearest(features: pa.Array, cells: pa.Array) -> pa.Array:
        centroid_ids, id_indices, parents, centroid_vectors = broadcast_level.value
        query_vectors, (probed_cells, query_indices, _) = normalize_rows(
            as_matrix(features)
        ), flatten_lists(cells)
        sentinel = np.iinfo(np.int64).max
        top_k = np.full((len(query_vectors), probes), sentinel)
        cell_order = np.argsort(probed_cells)
        unique_cells, starts = np.unique(probed_cells[cell_order], return_index=True)
        for cell, cell_queries in zip(
            unique_cells, np.split(query_indices[cell_order], starts[1:])
        ):
            children = slice(
                parents.searchsorted(cell), parents.searchsorted(cell, "right")
            )
            num_batches = (
                len(cell_queries) * len(id_indices[children]) // MAX_DISTANCES_PER_BATCH
                + 1
            )
            for rows in np.array_split(cell_queries, num_batches):
                scores = np.floor(
                    query_vectors[rows] @ centroid_vectors[children].T + 0.5
                ).astype(np.int64)
                sort_keys = np.hstack(
                    [top_k[rows], id_indices[children] - scores * len(centroid_ids)]
                )
                top_k[rows] = np.partition(sort_keys, probes - 1, axis=1)[:, :probes]
        top_k.sort(axis=1)
        is_filled = top_k != sentinel
        return to_list_array(
            centroid_ids[top_k[is_filled] % len(centroid_ids)], is_filled.sum(axis=1)
        )

    return find_nearest("features", "cells")
