"""Rank scored links into candidate lists, searching only a few copies of each exact duplicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, dense_rank, desc, explode, xxhash64

from twinsift.functions.text import fingerprint
from twinsift.operators.key_filter import (
    KeyFilter,
    should_use_key_filter,
    split_by_group_size,
)
from twinsift.operators.relational import (
    top_n_per_group,
    skew_safe_join,
    never_broadcast,
)
from twinsift.runtime import materialize

CANDIDATE_COLUMNS = (
    "original_id",
    "candidate_rank",
    "potential_duplicate_id",
    "search_score",
)
OWNER_KEY = ("entity_name", "original_id")


def with_fingerprint(index: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Add a ``fingerprint`` shared by exact duplicates with the same entity and ``group_columns``."""
    return index.withColumn(
        "fingerprint", fingerprint("entity_name", *group_columns, "features")
    )


def filter_searchable(index: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Keep records with non-empty features and non-null ``group_columns``, and fingerprint them."""
    conditions = [
        "size(features) > 0",
        *[f"{name} IS NOT NULL" for name in group_columns],
    ]
    return with_fingerprint(index.filter(" AND ".join(conditions)), group_columns)


def select_first_copies(records: DataFrame, count: int) -> DataFrame:
    """Select the copies that can appear in a top-``count`` list, and add their ``copy_number``.

    Ties are broken by the lower key, so these are the ``count + 1`` lowest keys per fingerprint.
    """
    return top_n_per_group(
        records, ["fingerprint"], ["record_id"], count + 1, rank="copy_number"
    )


def select_first_copies_in_place(records: DataFrame, count: int) -> DataFrame:
    """Like ``select_first_copies``, for records that are cheaper to rescan than to shuffle.

    In a large table, records with too few copies to fill a candidate list skip the shuffle and may
    have a null ``copy_number``.
    """
    if not should_use_key_filter(records.count()):
        return select_first_copies(records, count)
    small_groups, large_groups = split_by_group_size(records, ["fingerprint"], count)
    return small_groups.unionByName(
        select_first_copies(large_groups, count), allowMissingColumns=True
    )


def rank_candidates(links: DataFrame, count: int) -> DataFrame:
    """Return each record's top ``count`` distinct links, by descending score and then lower key."""
    window = Window.partitionBy("record_id", "entity_name").orderBy(
        desc("search_score"), "other_id"
    )
    top_links = links.withColumn("place", dense_rank().over(window)).filter(
        f"place <= {count}"
    )
    return top_links.selectExpr(
        "entity_name",
        "record_id AS original_id",
        "place AS candidate_rank",
        "other_id AS potential_duplicate_id",
        "search_score",
    ).distinct()


def candidates_to_links(candidates: DataFrame) -> DataFrame:
    """Convert candidate lists back to links so they can be re-ranked with other links."""
    return candidates.selectExpr(
        "entity_name",
        "original_id AS record_id",
        "potential_duplicate_id AS other_id",
        "search_score",
    )


def expand_candidates_to_copies(
    records: DataFrame, first_copies: DataFrame, links: DataFrame, count: int
) -> DataFrame:
    """Build candidate lists for all ``records`` from the links among their ``first_copies``.

    The last selected copy never appears in a list of its own duplicate group, so all later copies
    can reuse its list. Only those lists and their groups' records are shuffled to propagate them.
    """
    candidates = materialize(rank_candidates(links, count))
    representatives = first_copies.filter(f"copy_number = {count + 1}").selectExpr(
        "entity_name", "record_id AS original_id", "fingerprint"
    )
    owner_hash = xxhash64(*OWNER_KEY)
    group_hash = xxhash64("fingerprint")
    key_filter = KeyFilter.of(
        representatives.select(explode(array(owner_hash, group_hash)))
    )
    shared_candidates = key_filter.passing(candidates, owner_hash).join(
        representatives, list(OWNER_KEY)
    )
    copies = key_filter.passing(records.select("fingerprint", "record_id"), group_hash)
    propagated = skew_safe_join(copies, shared_candidates, ["fingerprint"])
    propagated = propagated.filter("record_id > original_id").withColumn(
        "original_id", col("record_id")
    )
    return candidates.unionByName(propagated.select(*candidates.columns))


def with_owner_columns(
    candidates: DataFrame, index: DataFrame, *columns: str
) -> DataFrame:
    """Add ``columns`` from the index record that each candidate list belongs to.

    The index is never broadcast, and most records without candidates are filtered out pre-shuffle.
    """
    candidates = materialize(candidates)
    owner_hash = xxhash64(*OWNER_KEY)
    owners = index.selectExpr("entity_name", "record_id AS original_id", *columns)
    owners = KeyFilter.of(candidates.select(owner_hash.alias("owner"))).passing(
        owners, owner_hash
    )
    joined = candidates.join(never_broadcast(owners), list(OWNER_KEY))
    return joined.select("entity_name", *columns, *CANDIDATE_COLUMNS)
