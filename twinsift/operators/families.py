"""Count all links in a duplicate graph without enumerating those among near-duplicates.

A token that occurs in only one set never contributes to a score. Sets of equal size that differ
only in such tokens, such as records that each have a unique serial number, form a *family*. All
members have the same score with each other and with any set outside the family, so only one
representative needs to be searched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, min_by, struct

from twinsift.functions.text import fingerprint, round_score_sql
from twinsift.operators.crowds import find_aggregated_links
from twinsift.operators.duplicate_graph import DuplicateGraph
from twinsift.operators.records import RECORD_KEY
from twinsift.operators.relational import skew_safe_join
from twinsift.runtime import materialize


@dataclass(frozen=True)
class SetFamilies:
    """The token sets of a duplicate graph, grouped into families.

    ``sets`` holds the graph's sets with their ``family``, and ``heads`` holds each family's
    representative, the set with the lowest key. A head's ``copies`` is the total for its family.
    ``inner_score`` is the score between any two sets in the family, or null if it has only one.
    """

    sets: DataFrame
    heads: DataFrame

    @classmethod
    def of(cls, graph: DuplicateGraph) -> SetFamilies:
        """Group the graph's sets into families."""
        unshared_tokens = (
            graph.sets.selectExpr("node", "explode(tokens) AS token")
            .groupBy("token")
            .agg(count("*").alias("holders"), F.min("node").alias("node"))
            .filter("holders = 1")
            .groupBy("node")
            .agg(collect_list("token").alias("unshared"))
        )
        shared_tokens_sql = "array_except(tokens, coalesce(unshared, array()))"
        sets = materialize(
            graph.sets.join(unshared_tokens, "node", "left")
            .withColumn("shared", expr(shared_tokens_sql))
            .withColumn("family", fingerprint("entity_name", "shared", "mass"))
            .withColumn("inner_score", expr(round_score_sql("size(shared) / mass")))
            .drop("unshared", "shared")
        )
        head_struct = struct(*RECORD_KEY, "node", "tokens", "floor", "mass", "sketch")
        heads = sets.groupBy("family").agg(
            min_by(head_struct, "record_id").alias("head"),
            F.sum("copies").alias("copies"),
            expr("if(count(*) > 1, min(inner_score), NULL) AS inner_score"),
        )
        return cls(
            sets, materialize(heads.select("family", "head.*", "copies", "inner_score"))
        )

    def links(self) -> DataFrame:
        """Return aggregated links between heads, plus a self-link where a family's own sets match.

        ``other_copies`` is the number of records in the link's target families.
        """
        cross_family_links = find_aggregated_links(self.heads).join(
            self.heads.select(*RECORD_KEY, "family"), list(RECORD_KEY)
        )
        self_linked_heads = self.heads.filter("inner_score >= floor")
        return cross_family_links.select(
            *RECORD_KEY, "family", "other_id", "other_copies", "search_score"
        ).union(
            self_linked_heads.select(
                *RECORD_KEY, "family", "record_id", "copies", "inner_score"
            )
        )

    def degrees(self, links: DataFrame, thresholds: Sequence[float]) -> DataFrame:
        """Return every set with its ``head_id`` and its duplicate counts at each threshold.

        ``head_id`` is the key of the family's head if the head has links, or else the set's own key.
        ``degree`` and ``lowest`` are arrays with one element per threshold: the number of duplicates
        of each record in the set, and the lowest key among the set and its duplicates.
        """

        def build_threshold_array_sql(template: str) -> str:
            conditions = [
                f"search_score >= {float(threshold)!r}D" for threshold in thresholds
            ]
            return f"array({', '.join(template.format(reaches=condition) for condition in conditions)})"

        family_stats = links.groupBy("family").agg(
            F.min("record_id").alias("head_id"),
            expr(
                build_threshold_array_sql("sum(if({reaches}, other_copies, 0))")
            ).alias("reached"),
            expr(
                build_threshold_array_sql("any({reaches} AND other_id = record_id)")
            ).alias("has_itself"),
            expr(build_threshold_array_sql("min(if({reaches}, other_id, NULL))")).alias(
                "lowest"
            ),
        )
        indices_sql = f"sequence(0, {len(thresholds) - 1})"
        degree_sql = "coalesce(reached[n], 0) + if(has_itself[n], 0, copies) - 1"
        return skew_safe_join(self.sets, family_stats, ["family"], "left").selectExpr(
            *RECORD_KEY,
            "family",
            "copies",
            "tokens",
            "coalesce(head_id, record_id) AS head_id",
            f"transform({indices_sql}, n -> {degree_sql}) AS degree",
            f"transform({indices_sql}, n -> least(lowest[n], record_id)) AS lowest",
        )
