"""Split groups of any size into tiles of bounded size, and run an exact search on each tile."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, lit

from twinsift.operators.kernels import (
    Scorer,
    Screen,
    top_k_in_tile,
    matches_to_links,
    link_schema,
)
from twinsift.operators.relational import broadcast_if_small
from twinsift.runtime import get_total_cores, materialize, get_shuffle_partitions

JOIN_TILE_ROWS = 2_048
SEARCH_TILE_ROWS = 16_384
MIN_SEARCH_TILE_ROWS = 1_024
MAX_PARTITIONS = 200_000
SCREENED_QUERIES = 128
# Optional column on both sides that flags rows also present in the same group of the other side.
ON_BOTH_SIDES = "is_on_both_sides"
SEARCH_COLUMNS = ("record_id", "features", "block", "floor", ON_BOTH_SIDES)
PART_COLUMNS = ("left_part", "right_part")


@dataclass(frozen=True)
class Tiling:
    """Two join sides where each row pair of a group falls in exactly one tile, keyed by ``keys``."""

    left: DataFrame
    right: DataFrame
    keys: list[str]
    partitions: int

    def joined(self) -> DataFrame:
        """Join both sides, spreading the tiles of a large group over many tasks."""
        left = self.left.repartition(self.partitions, *self.keys)
        right = self.right.repartition(self.partitions, *self.keys)
        return left.join(right.hint("merge"), self.keys)

    def grouped(self, mirrored: bool = False) -> GroupedData:
        """Union both sides and group by tile; ``split_tile_sides`` separates them again. With
        ``mirrored``, the sides are identical and only one tile of each symmetric pair is kept.
        A row flagged as being on both sides of a tile is shuffled to it only once."""
        is_on_both_sides = (
            ON_BOTH_SIDES if ON_BOTH_SIDES in self.left.columns else "false"
        )
        left = self.left.selectExpr(
            "*", "true AS is_query", f"{is_on_both_sides} AS is_target"
        )
        right = self.right.selectExpr("*", "false AS is_query", "true AS is_target")
        combined = left.unionByName(
            right.filter(f"NOT {is_on_both_sides}"), allowMissingColumns=True
        )
        combined = combined.drop(ON_BOTH_SIDES)
        if mirrored:
            combined = combined.filter("left_part <= right_part")
        return combined.repartition(self.partitions, *self.keys).groupBy(*self.keys)


def split_tile_sides(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, pa.Table]:
    """Split a grouped tile into its left (query) and right (target) rows."""
    table = pa.Table.from_batches(batches).combine_chunks()
    return table.filter(table["is_query"]), table.filter(table["is_target"])


def tile(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    ids: tuple[str, str],
    rows: int,
) -> Tiling:
    """Salt both sides of each oversized group so that a tile holds about ``rows`` rows per side.

    Each side is split into parts by a hash of its column in ``ids`` and replicated once per part
    of the other side. Groups that fit in one tile are not split.
    """
    group_keys = left.selectExpr(*on, "true AS is_left").union(
        right.selectExpr(*on, "false")
    )
    part_counts = materialize(
        group_keys.groupBy(*on)
        .agg(
            expr(f"ceil(count_if(is_left) / {rows}) AS left_parts"),
            expr(f"ceil(count_if(NOT is_left) / {rows}) AS right_parts"),
        )
        .filter("left_parts > 1 OR right_parts > 1")
    )
    oversized_count, tile_count = part_counts.selectExpr(
        "count(*)", "sum(left_parts * right_parts)"
    ).first()

    def add_salt(
        side: DataFrame, id_column: str, own_part: str, other_part: str
    ) -> DataFrame:
        if not oversized_count:
            return side.selectExpr("*", f"0L AS {own_part}", f"0L AS {other_part}")
        with_part_counts = side.join(
            broadcast_if_small(part_counts, oversized_count), list(on), "left"
        )
        replicated = with_part_counts.filter(
            f"coalesce({other_part}s, 1) > 0"
        ).selectExpr(
            "*",
            f"pmod(xxhash64({id_column}), coalesce({own_part}s, 1)) AS {own_part}",
            f"explode(sequence(0L, coalesce({other_part}s, 1) - 1)) AS {other_part}",
        )
        if ON_BOTH_SIDES in side.columns:
            is_in_other_part = expr(
                f"pmod(xxhash64({id_column}), coalesce({other_part}s, 1)) = {other_part}"
            )
            replicated = replicated.withColumn(
                ON_BOTH_SIDES, col(ON_BOTH_SIDES) & is_in_other_part
            )
        return replicated.select(*side.columns, own_part, other_part)

    return Tiling(
        add_salt(left, ids[0], *PART_COLUMNS),
        add_salt(right, ids[1], *reversed(PART_COLUMNS)),
        [*on, *PART_COLUMNS] if oversized_count else list(on),
        max(
            get_shuffle_partitions(left.sparkSession),
            min(tile_count or 0, MAX_PARTITIONS),
        ),
    )


def choose_search_tile_rows(index: DataFrame, record_count: int) -> int:
    """Choose a tile size that fits in a task's memory and still gives every core some tiles."""
    balanced_rows = math.ceil(
        record_count / math.sqrt(2 * get_total_cores(index.sparkSession))
    )
    return min(SEARCH_TILE_ROWS, max(MIN_SEARCH_TILE_ROWS, balanced_rows))


def search_tiles(
    queries: DataFrame,
    targets: DataFrame,
    on: Sequence[str],
    scorer: Scorer,
    rows: int,
    count: int | None,
    screen: Screen | None = None,
) -> DataFrame:
    """Score each query against the targets with the same ``on`` keys and keep the best per tile.

    The full scores stay local to a task. Each tile emits at most ``count`` links per query or,
    with ``count=None``, all links that reach the query's ``floor``. A self-join with
    ``count=None`` returns each unordered pair once.
    """
    is_symmetric = count is None and queries is targets
    if queries is targets:
        queries = targets = queries.withColumn(ON_BOTH_SIDES, lit(True))

    def prune_columns(side: DataFrame) -> DataFrame:
        return side.select(
            [name for name in side.columns if name in (*on, *SEARCH_COLUMNS)]
        )

    tiling = tile(
        prune_columns(queries),
        prune_columns(targets),
        on,
        ("record_id", "record_id"),
        rows,
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_queries, tile_targets = split_tile_sides(batches)
        is_diagonal_tile = (
            is_symmetric and tile_queries["left_part"] == tile_queries["right_part"]
        )
        for links in search_tile(tile_queries, tile_targets, scorer, count, screen):
            if is_diagonal_tile:
                links = links.filter(pc.less(links["record_id"], links["other_id"]))
            yield from links.to_batches()

    return tiling.grouped(mirrored=is_symmetric).applyInArrow(
        search, link_schema(queries)
    )


def search_tile(
    queries: pa.Table,
    targets: pa.Table,
    scorer: Scorer,
    count: int | None,
    screen: Screen | None,
) -> Iterator[pa.Table]:
    """Yield links to each query's top ``count`` targets in one tile that reach its ``floor``."""
    for query_batch, candidates in _screen_targets(queries, targets, screen):
        yield matches_to_links(
            query_batch,
            candidates,
            top_k_in_tile(query_batch, candidates, scorer, count),
        )


def _screen_targets(
    queries: pa.Table, targets: pa.Table, screen: Screen | None
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield query batches with their candidate targets, or the whole tile if screening cannot apply."""
    if (
        not screen
        or not targets.num_rows
        or not (queries["floor"].to_numpy() > 0).any()
    ):
        yield queries, targets
        return
    get_candidate_mask = screen(targets["features"])
    for start in range(0, queries.num_rows, SCREENED_QUERIES):
        batch = queries.slice(start, SCREENED_QUERIES)
        yield batch, targets.filter(
            get_candidate_mask(batch["features"], batch["floor"].to_numpy())
        )
