"""Exact top-k search over token sets within blocks (e.g. postal codes), with no minimum score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from twinsift.operators.candidate_lists import (
    candidates_to_links,
    select_first_copies,
    expand_candidates_to_copies,
    rank_candidates,
    filter_searchable,
)
from twinsift.operators.kernels import Scorer, set_cosines
from twinsift.operators.records import RECORD_KEY
from twinsift.operators.relational import union_all
from twinsift.operators.set_join import as_nodes, find_similar_sets
from twinsift.operators.tiles import choose_search_tile_rows, search_tiles
from twinsift.operators.token_order import TokenOrder
from twinsift.runtime import get_total_cores, materialize

RECORDS_PER_BIN = 256
# One similarity join pass costs about as much per record as scoring this many pairs in a tile.
SCORES_PER_RECORD = 10_000
SCORES_PER_CORE = 1_000_000_000
PREPASS_THRESHOLDS = (0.9, 0.8, 0.7)


def find_nearest_in_blocks(index: DataFrame, block: str, count: int) -> DataFrame:
    """Find each record's ``count`` nearest neighbours with the same non-null ``block`` value.

    For very large blocks, similarity joins at decreasing thresholds first resolve the records that
    have ``count`` close matches. Only the remaining records are scored against their whole block.
    """
    records = filter_searchable(index, [block])
    first_copies = select_first_copies(records, count)
    sets = materialize(
        first_copies.selectExpr("*", f"xxhash64({block}) AS block", "true AS is_query")
    )
    links, token_order = [], None
    for threshold in PREPASS_THRESHOLDS:
        if not _should_run_prepass(sets):
            break
        token_order = token_order or TokenOrder.of(sets, ["block"])
        matches = find_similar_sets(
            as_nodes(token_order.applied(sets), threshold), count
        )
        candidates = materialize(rank_candidates(matches, count))
        links.append(candidates_to_links(candidates))
        resolved = candidates_to_links(candidates.filter(f"candidate_rank = {count}"))
        flagged = sets.join(resolved, list(RECORD_KEY), "left")
        flagged = flagged.withColumn("is_query", expr("is_query AND other_id IS NULL"))
        sets = materialize(flagged.select(*sets.columns))
    links.append(find_block_links(sets.filter("is_query"), sets, set_cosines, count))
    return expand_candidates_to_copies(records, sets, union_all(links), count)


def find_block_links(
    queries: DataFrame, sets: DataFrame, scorer: Scorer, count: int
) -> DataFrame:
    """Return links that include each query's top ``count`` sets within its integer ``block``.

    Small blocks are hashed into bins so that one task call scores many of them; large blocks are
    split into tiles.
    """
    set_count = sets.count()
    bin_id = expr(f"pmod(xxhash64(block), {set_count // RECORDS_PER_BIN + 1})")
    binned_queries, binned_targets = (
        side.withColumn("bin", bin_id) for side in (queries, sets)
    )
    tile_rows = choose_search_tile_rows(sets, set_count)
    return search_tiles(
        binned_queries, binned_targets, ["entity_name", "bin"], scorer, tile_rows, count
    )


def _should_run_prepass(sets: DataFrame) -> bool:
    block_stats = sets.groupBy("entity_name", "block").agg(
        F.count("*").alias("size"), count_if("is_query").alias("asking")
    )
    num_records, num_pairs = (
        block_stats.selectExpr("sum(size)", "sum(double(size) * asking)")
        .fillna(0)
        .first()
    )
    return num_pairs > max(
        SCORES_PER_RECORD * num_records,
        SCORES_PER_CORE * get_total_cores(sets.sparkSession),
    )
