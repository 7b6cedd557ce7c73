"""Graph of duplicates at a similarity threshold, with one node per distinct token set.

Exact copies collapse into one node with a count, so a group of a billion copies costs one row and
no links. Results are computed per set and joined back to the records once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, min_by

from twinsift.operators import tiles
from twinsift.operators.candidate_lists import with_fingerprint, filter_searchable
from twinsift.operators.crowds import has_dense_buckets, find_lowest_key_links
from twinsift.operators.graph import connected_components, find_greedy_removals
from twinsift.operators.key_filter import (
    KeyFilter,
    should_use_key_filter,
    split_by_group_size,
)
from twinsift.operators.pairs import PAIR_KEY
from twinsift.operators.records import RECORD_KEY, EntityTables, build_token_index
from twinsift.operators.relational import (
    top_n_per_group,
    skew_safe_join,
    never_broadcast,
    union_all,
)
from twinsift.operators.set_join import (
    as_nodes,
    build_balanced_postings,
    find_similar_sets,
    verify_candidates,
)
from twinsift.operators.token_order import TokenOrder
from twinsift.registry import lookup_entity_threshold
from twinsift.runtime import materialize

CLUSTER_KEY = ("entity_name", "cluster_id")
SET_PAIR_COLUMNS = (*PAIR_KEY, "low_fingerprint", "high_fingerprint")
PARTNER_KEY = ("entity_name", "other_id")
# Run another pass over dense groups only if the last one left at most this fraction of their pairs.
MAX_REMAINING_FRACTION = 0.9


@dataclass(frozen=True)
class DuplicateGraph:
    """Similarity graph over distinct token sets.

    ``records`` is the token index with fingerprints, and ``sets`` has one node per distinct token
    set. A set's ``record_id`` is the lowest key among its ``copies``.
    """

    records: DataFrame
    sets: DataFrame

    @classmethod
    def of_index(
        cls,
        index: DataFrame,
        threshold: Column | float,
        group_columns: Sequence[str] = (),
        focus: DataFrame | None = None,
        keep_apart: Sequence[str] = (),
    ) -> DuplicateGraph:
        """Build a graph that links records scoring at least ``threshold``.

        Only records with the same entity and ``group_columns`` values are linked. If ``focus``, a
        subset of the index, is given, the graph covers only that subset and its neighbourhood.
        Records that differ in a ``keep_apart`` column form separate sets but may still be linked.
        """
        token_order = TokenOrder.of(index, group_columns)
        identity_columns = [*group_columns, *keep_apart]
        if focus is not None:
            index = token_order.within_reach(index, focus, threshold)
        sets = _deduplicate_sets(
            filter_searchable(index, group_columns),
            ["entity_name", *identity_columns, "features"],
        )
        nodes = as_nodes(
            token_order.applied(with_fingerprint(sets, identity_columns)), threshold
        )
        return cls(with_fingerprint(index, identity_columns), nodes)

    @classmethod
    def of_tables(
        cls, tables: EntityTables, threshold: float | None = None
    ) -> DuplicateGraph:
        """Build a graph from entity tables. ``threshold`` defaults to each entity's own."""
        return cls.of_index(
            build_token_index(tables), threshold or lookup_entity_threshold(tables)
        )

    def links(self, partners: int | None = None) -> DataFrame:
        """Return links between sets in both directions, plus a self-link for each set with copies.

        ``other_copies`` is the number of duplicates the link contributes to each record of its set.
        If ``partners`` is given, only the links to that many lowest-key matches per set, and those
        needed to keep each cluster connected, are guaranteed to be included.
        """
        self_links = self.sets.filter("copies > 1").selectExpr(
            *RECORD_KEY,
            "fingerprint",
            "copies",
            "record_id AS other_id",
            "fingerprint AS other_fingerprint",
            "copies - 1 AS other_copies",
            "1D AS search_score",
        )
        carry = ["fingerprint", "copies"]
        if partners is None:
            return find_similar_sets(self.sets, carry=carry).unionByName(self_links)
        return find_lowest_key_links(self.sets, partners, carry).unionByName(self_links)

    def duplicates(self, max_count: int = 1) -> DataFrame:
        """Return every record with its number of ``duplicates``, capped at ``max_count``.

        ``duplicate_of`` is the lowest key among its duplicates and ``search_score`` is that pair's
        score. Both are null unless that key is lower than the record's own.
        """
        set_stats = (
            self.links(max_count)
            .groupBy("fingerprint")
            .agg(
                F.sum("other_copies").alias("found"),
                F.min("other_id").alias("lowest"),
                min_by("search_score", "other_id").alias("lowest_score"),
            )
        )
        return self._per_record(
            set_stats,
            f"least(coalesce(found, 0), {max_count}) AS duplicates",
            "if(lowest < record_id, lowest, NULL) AS duplicate_of",
            "if(lowest < record_id, lowest_score, NULL) AS search_score",
        )

    def histogram(self, max_count: int) -> DataFrame:
        """Count each entity's ``records`` by number of ``duplicates``, capped at ``max_count``.

        To avoid shuffling records, all of them are first counted in bin 0, and each linked set then
        moves its copies from there to the correct bin.
        """
        duplicate_count = expr(f"least(sum(other_copies), {max_count}) AS found")
        linked_sets = (
            self.links(max_count)
            .groupBy("entity_name", "fingerprint", "copies")
            .agg(duplicate_count)
        )
        adjustments = linked_sets.selectExpr(
            "entity_name", "stack(2, found, copies, 0L, -copies)"
        )
        base_counts = self.records.selectExpr(
            "entity_name", "0L AS duplicates", "1L AS records"
        )
        bins = base_counts.union(adjustments).groupBy("entity_name", "duplicates")
        return bins.agg(F.sum("records").alias("records"))

    def flagged(self) -> DataFrame:
        """Return the records that have a duplicate. A Bloom filter avoids shuffling most others."""
        linked_fingerprints = materialize(
            self.links(1).select("fingerprint").distinct()
        )
        candidates = KeyFilter.of(linked_fingerprints).passing(
            self.records, "fingerprint"
        )
        return skew_safe_join(
            candidates,
            never_broadcast(linked_fingerprints),
            ["fingerprint"],
            "left_semi",
        )

    def lowest_duplicates(self, count: int) -> DataFrame:
        """Return the ``count`` lowest keys per ``fingerprint`` among its copies and duplicates."""
        members = self.records.selectExpr(
            "fingerprint AS other_fingerprint", "record_id AS key"
        )
        lowest_keys = top_n_per_group(members, ["other_fingerprint"], ["key"], count)
        links_with_keys = skew_safe_join(
            self.links(count), lowest_keys, ["other_fingerprint"]
        )
        keys = links_with_keys.select("fingerprint", "key")
        return top_n_per_group(keys, ["fingerprint"], ["key"], count, rank="place")

    def set_pairs(self) -> DataFrame:
        """Return each link once, with ``SET_PAIR_COLUMNS`` and ``search_score``."""
        links = self.links().filter("record_id <= other_id")
        endpoint_columns = ("record_id", "other_id", "fingerprint", "other_fingerprint")
        return links.select(*endpoint_columns, "search_score").toDF(
            *SET_PAIR_COLUMNS, "search_score"
        )

    def record_pairs(self, set_pairs: DataFrame) -> DataFrame:
        """Expand ``set_pairs`` into record pairs, keeping any extra columns.

        Compute expensive columns before calling this, so they are evaluated once per set pair.
        """
        extra_columns = [
            name for name in set_pairs.columns if name not in SET_PAIR_COLUMNS
        ]
        members = self.records.select("fingerprint", "record_id")
        low_members = members.toDF("low_fingerprint", "record_id")
        low_expanded = skew_safe_join(
            low_members, set_pairs.drop(*PAIR_KEY), ["low_fingerprint"]
        )
        high_members = members.toDF("high_fingerprint", "other_id")
        join_keys = ["high_fingerprint"]
        tile_rows = tiles.JOIN_TILE_ROWS
        if self.sets.filter(f"copies > {tile_rows}").isEmpty():
            joined = low_expanded.join(never_broadcast(high_members), join_keys)
        else:
            joined = tiles.tile(
                materialize(low_expanded),
                high_members,
                join_keys,
                ("record_id", "other_id"),
                tile_rows,
            )
            joined = joined.joined()
        return joined.filter(
            "low_fingerprint != high_fingerprint OR record_id < other_id"
        ).selectExpr(
            "least(record_id, other_id) AS low_id",
            "greatest(record_id, other_id) AS high_id",
            *extra_columns,
        )

    def pairs(self) -> DataFrame:
        """Return each duplicate pair of one entity once: ``low_id``, ``high_id``, ``search_score``."""
        return self.record_pairs(self.set_pairs())

    def clusters(self) -> DataFrame:
        """Return every record with the lowest key and the size of its connected component."""
        clustered_sets = materialize(
            self.sets.join(
                connected_components(self.links(1)), list(RECORD_KEY), "left"
            )
            .filter("cluster_id IS NOT NULL OR copies > 1")
            .withColumn("cluster_id", coalesce("cluster_id", "record_id"))
            .select(*CLUSTER_KEY, "fingerprint", "copies")
        )
        cluster_sizes = clustered_sets.groupBy(*CLUSTER_KEY).agg(
            F.sum("copies").alias("size")
        )
        return self._per_record(
            skew_safe_join(clustered_sets, cluster_sizes, CLUSTER_KEY).select(
                "fingerprint", "cluster_id", "size"
            ),
            "coalesce(cluster_id, record_id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )

    def greedy_survivors(self) -> DataFrame:
        """Return every record with the ``survivor_id`` chosen by greedy deduplication in key order.

        The survivor is the lowest retained duplicate with a lower key, or else the record itself.

        A set is removed immediately if its lowest-key match has no lower-key match of its own, which
        eliminates tightly connected groups of any size. This repeats while it keeps shrinking the
        dense groups, and only then are all links among the remaining sets enumerated.
        """
        remaining = self.sets
        removals = []
        previous_dense_pairs = math.inf
        while True:
            removals.append(_find_immediate_removals(remaining))
            remaining = materialize(
                remaining.join(removals[-1], "fingerprint", "left_anti")
            )
            postings = build_balanced_postings(remaining, None)
            has_stalled = (
                postings.dense_pairs > MAX_REMAINING_FRACTION * previous_dense_pairs
            )
            if has_stalled or not has_dense_buckets(remaining, postings):
                break
            previous_dense_pairs = postings.dense_pairs
        self_links = remaining.selectExpr(
            *RECORD_KEY, "fingerprint", "record_id AS other_id"
        )
        links = materialize(
            verify_candidates(postings, ["fingerprint"])[self_links.columns]
        )
        removed = find_greedy_removals(links).toDF(*PARTNER_KEY)
        survivor_links = links.union(self_links).join(
            removed, list(PARTNER_KEY), "left_anti"
        )
        candidates_by_set = union_all([survivor_links, *removals]).groupBy(
            "fingerprint"
        )
        survivors = candidates_by_set.agg(F.min("other_id").alias("kept"))
        return self._per_record(survivors, "coalesce(kept, record_id) AS survivor_id")

    def _per_record(self, set_results: DataFrame, *select_exprs: str) -> DataFrame:
        """Left-join per-set results onto every record.

        For large tables, a Bloom filter keeps most unmatched records out of the shuffle.
        """
        if should_use_key_filter(self.records.count()):
            set_results = materialize(set_results)
            key_filter = KeyFilter.of(set_results.select("fingerprint"))
            candidates = key_filter.passing(self.records, "fingerprint")
            joined = skew_safe_join(
                candidates, never_broadcast(set_results), ["fingerprint"], "left"
            )
            unmatched = key_filter.failing(self.records, "fingerprint")
            joined = joined.unionByName(unmatched, allowMissingColumns=True)
        else:
            joined = skew_safe_join(self.records, set_results, ["fingerprint"], "left")
        return joined.selectExpr(*self.records.columns, *select_exprs)


def _deduplicate_sets(records: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``group_columns``, returning each group's lowest key and number of ``copies``.

    Most records in a large table are unique, so they are split off to bypass the shuffle.
    """
    singleton_sets = []
    if should_use_key_filter(records.count()):
        unique_records, records = split_by_group_size(records, group_columns, 1)
        singleton_sets.append(
            unique_records.select(*group_columns, "record_id", expr("1L AS copies"))
        )
    aggregations = F.min("record_id").alias("record_id"), F.count("*").alias("copies")
    return union_all(
        [*singleton_sets, records.groupBy(*group_columns).agg(*aggregations)]
    )


def _find_immediate_removals(sets: DataFrame) -> DataFrame:
    """Return sets whose lowest match, ``other_id``, has a lower key and no lower match itself."""
    lower_key_links = find_lowest_key_links(sets, 1, ["fingerprint"]).filter(
        "other_id < record_id"
    )
    lowest_matches = lower_key_links.groupBy(*RECORD_KEY, "fingerprint").agg(
        F.min("other_id").alias("other_id")
    )
    lowest_matches = materialize(lowest_matches)
    return skew_safe_join(
        lowest_matches,
        lowest_matches.select(*RECORD_KEY).toDF(*PARTNER_KEY),
        PARTNER_KEY,
        "left_anti",
    )
