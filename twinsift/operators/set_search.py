"""Build candidate lists for records whose features are token sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, struct

from twinsift.functions.text import round_score_sql
from twinsift.operators.candidate_lists import (
    candidates_to_links,
    select_first_copies,
    select_first_copies_in_place,
    expand_candidates_to_copies,
    rank_candidates,
    filter_searchable,
)
from twinsift.operators.crowds import find_top_links
from twinsift.operators.key_filter import should_use_key_filter, split_by_group_size
from twinsift.operators.neighbourhood import find_approximate_neighbours
from twinsift.operators.records import RECORD_KEY
from twinsift.operators.relational import top_n_per_group, skew_safe_join, union_all
from twinsift.operators.set_join import WEIGHTED_COSINE, as_nodes, find_similar_sets
from twinsift.operators.token_order import TokenOrder
from twinsift.operators.token_weights import compute_token_weights
from twinsift.runtime import materialize

# In a group of up to this many records, scoring all pairs is cheaper than the similarity join.
MAX_SMALL_GROUP_SIZE = 32


def find_nearest_sets(
    index: DataFrame,
    count: int,
    floor: Column | float,
    within: Sequence[str] = (),
    focus: DataFrame | None = None,
) -> DataFrame:
    """Find each record's exact top ``count`` matches that score at least ``floor``.

    Records match only if their ``within`` columns are equal. If ``focus``, a subset of the index,
    is given, pairs that involve none of its records may be omitted.
    """
    if not within or focus is not None or not should_use_key_filter(index.count()):
        return _find_nearest_by_join(index, count, floor, within, focus)
    small_groups, large_groups = split_by_group_size(
        index, ["entity_name", *within], MAX_SMALL_GROUP_SIZE
    )
    candidates = _find_nearest_in_small_groups(small_groups, count, floor, within)
    return candidates.unionByName(
        _find_nearest_by_join(materialize(large_groups), count, floor, within)
    )


def _find_nearest_in_small_groups(
    index: DataFrame, count: int, floor: Column | float, within: Sequence[str]
) -> DataFrame:
    """Co-locate each group with a single shuffle and score all pairs within it."""
    records = filter_searchable(index, within)
    group_keys = ["entity_name", *within]
    partitioned = filter_searchable(index.repartition(*group_keys), within)
    first_copies = top_n_per_group(
        partitioned,
        [*group_keys, "fingerprint"],
        ["record_id"],
        count + 1,
        "copy_number",
    )
    member = struct("record_id", "features", "fingerprint", "copy_number")
    members = collect_list(member).over(Window.partitionBy(*group_keys))
    is_other = "its.fingerprint != fingerprint OR its.copy_number != copy_number"
    other_members = f"filter(members, its -> {is_other})"
    overlap = "size(array_intersect(features, its.features))"
    score = round_score_sql(
        f"{overlap} / sqrt(double(size(features)) * size(its.features))"
    )
    link = f"struct(its.record_id AS other_id, {score} AS search_score)"
    matching_links = f"filter(transform({other_members}, its -> {link}), link -> link.search_score >= floor)"
    with_members = first_copies.withColumns({"members": members, "floor": lit(floor)})
    matches = materialize(
        with_members.selectExpr(
            *RECORD_KEY, "fingerprint", "copy_number", f"{matching_links} AS links"
        )
    )
    return expand_candidates_to_copies(
        records, matches, matches.selectExpr(*RECORD_KEY, "inline(links)"), count
    )


def _find_nearest_by_join(
    index: DataFrame,
    count: int,
    floor: Column | float,
    within: Sequence[str],
    focus: DataFrame | None = None,
) -> DataFrame:
    token_order = TokenOrder.of(index, within)
    if focus is not None:
        index = token_order.within_reach(index, focus, floor)
    records = filter_searchable(index, within)
    nodes = as_nodes(token_order.applied(select_first_copies(records, count)), floor)
    return expand_candidates_to_copies(
        records, nodes, find_top_links(nodes, count), count
    )


def find_top_k_candidates(
    index: DataFrame, count: int, exact_from: Column | float
) -> DataFrame:
    """Find each record's top ``count`` matches, with no minimum score.

    Results that score at least ``exact_from`` are exact. The remaining ranks hold the best
    approximate matches from the sorted-neighbourhood search.
    """
    records = filter_searchable(index)
    first_copies = select_first_copies_in_place(records, count)
    nodes = as_nodes(TokenOrder.of(index).applied(first_copies), exact_from)
    exact_links = materialize(
        candidates_to_links(rank_candidates(find_top_links(nodes, count), count))
    )
    # Exact and approximate links are both limited to ``count`` already, so another limit before
    # the shuffle would cost a sort and save nothing.
    links = exact_links.unionByName(
        find_approximate_neighbours(nodes, count)
    ).repartition("record_id")
    return expand_candidates_to_copies(records, nodes, links, count)


def find_best_matches(
    queries: DataFrame, index: DataFrame, count: int, floor: Column | float
) -> DataFrame:
    """Find each query's exact top ``count`` matches in ``index`` that score at least ``floor``.

    Queries are not compared with each other, and their keys are independent of the index's keys.
    """
    token_order = TokenOrder.of(index)
    query_records = filter_searchable(queries.select(*RECORD_KEY, "features"))
    target_records = filter_searchable(
        token_order.within_reach(index.select(*RECORD_KEY, "features"), queries, floor)
    )
    distinct_queries = top_n_per_group(
        query_records, ["fingerprint"], ["record_id"]
    ).withColumn("is_query", lit(True))
    targets = top_n_per_group(target_records, ["fingerprint"], ["record_id"], count)
    combined = union_all([distinct_queries, targets.withColumn("is_query", lit(False))])
    combined = combined.withColumn("is_target", ~col("is_query"))
    links = find_similar_sets(
        as_nodes(token_order.applied(combined), floor), count, carry=["fingerprint"]
    )
    candidates = rank_candidates(
        links.withColumn("record_id", col("fingerprint")), count
    )
    by_fingerprint = candidates.withColumnRenamed("original_id", "fingerprint")
    query_ids = query_records.selectExpr("fingerprint", "record_id AS original_id")
    return skew_safe_join(query_ids, by_fingerprint, ["fingerprint"]).select(
        *candidates.columns
    )


def find_nearest_weighted_sets(
    index: DataFrame, count: int, floor: Column | float
) -> DataFrame:
    """Find exact matches like ``find_nearest_sets``, weighting each token by its rarity."""
    records = filter_searchable(index)
    record_tokens = select_first_copies(records, count).selectExpr(
        *RECORD_KEY, "fingerprint", "copy_number", "explode(features) AS token"
    )
    weighted_tokens = skew_safe_join(
        record_tokens, compute_token_weights(index), ["entity_name", "token"]
    )
    cumulative_window = (
        Window.partitionBy("record_id", "entity_name")
        .orderBy("record_count", "token")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sets = (
        weighted_tokens.withColumn(
            "offset", F.sum(F.pow("weight", 2)).over(cumulative_window)
        )
        .groupBy(*RECORD_KEY, "fingerprint", "copy_number")
        .agg(expr("sort_array(collect_list(struct(offset, token))) AS entries"))
        .selectExpr(
            "*",
            "entries.token AS tokens",
            "concat(array(0D), entries.offset) AS offsets",
        )
    )
    nodes = as_nodes(sets.drop("entries"), floor, WEIGHTED_COSINE)
    return expand_candidates_to_copies(
        records, nodes, find_similar_sets(nodes, count, measure=WEIGHTED_COSINE), count
    )
