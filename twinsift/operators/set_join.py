"""Exact similarity join on token sets that avoids an all-pairs comparison.

The join uses prefix filtering: with every set sorted rarest token first, two sets can reach a high
cosine only if their prefixes share a token (Bayardo et al., 2007; Xiao et al., 2008). Each set
emits a narrow row, a *posting*, to the *bucket* of each prefix token. An equi-join on the bucket
generates candidate pairs, cheap bounds prune most of them, and the rest are scored on the full sets.

Vocabularies of dates and categories do not grow with a table, so in a large one even a record's
rarest token is common. The resulting hot buckets are detected and handled in three ways, none of
which changes the result:

* postings that are equivalent as match targets are pruned to those with the lowest keys;
* a bucket is split by the *next* token that two sets must share, repeatedly while that cuts cost;
* buckets that are still large are salted into tiles of bounded size.

Most sets in a large table have no match. A prefilter removes them with one shuffle of their
postings, so that only the remaining sets are split, joined and verified.

Long sets over a small vocabulary, such as character n-grams, have no rare tokens, and each split
would multiply their many postings. They use partition-based signatures instead (Arasu et al., 2006).

When the sets in a bucket really are similar, its pairs are true links and no filter removes them.
The ``crowds`` module scores such buckets in place for searches that do not need every link.

A *node* is one input set. It has ``entity_name``, an orderable ``record_id``, its ``tokens`` and
a ``floor``, the minimum score for its matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from twinsift.functions.arrays import to_list_array, to_vector_array, flatten_lists
from twinsift.functions.text import round_score_sql
from twinsift.operators import parcels, sieve, tiles
from twinsift.operators.relational import (
    broadcast_if_small,
    top_n_per_group,
    never_broadcast,
    union_all,
)
from twinsift.operators.token_order import ROUNDING_MARGIN
from twinsift.runtime import get_total_cores, materialize

# Costs are measured in candidate pairs that the join must evaluate.
CROWDED_PAIRS = 250_000
PAIRS_PER_POSTING = 100
PAIRS_PER_CORE = 50_000_000
PAIRS_PER_TASK = 20_000_000
MAX_SPLITS = 5
# A bucket is dense if it produces more than this many pairs per posting.
DENSE_FROM = 24
# Partition-based signatures are tried when the average set has at least this many tokens.
LONG_SET_THRESHOLD = 48
# Part counts are rounded up to powers of this factor, so that sets of similar size share a count.
PART_COUNT_GROWTH_FACTOR = 1.25
# Pairs of long sets are filtered on a sketch of this many 64-bit words before joining their tokens.
SKETCH_WORDS = 8
# Minimum number of sets that justifies the prefilter, and the maximum set size that it tests.
SIEVED_FROM = 20_000
MAX_SIEVED_TOKENS = 96
SIEVED_POSTINGS_PER_TASK = 250_000
# Sampling this many postings per task is enough to detect buckets that are too large for one task.
SAMPLED_POSTINGS_PER_TASK = 1_000
# Above this many tasks, a parcel would hold too few postings to justify the packing overhead.
MAX_PARCEL_TASKS = 4_096

ROLE_COLUMNS = ("is_query", "is_target")

# A posting points to a ``position`` in its node's tokens. The mass (squared norm) before it splits
# into ``matched``, for the tokens in the bucket key, and ``lost``, for the skipped tokens.
# ``steps`` is the number of candidates for the next shared token.
NODE_COLUMNS = ("node", *ROLE_COLUMNS, "mass", "bound", "sketch")
POSTING_COLUMNS = (*NODE_COLUMNS, "bucket", "position", "matched", "lost", "steps")

# A posting that has skipped little mass can match a set of any size; others only smaller sets.
IS_WITHIN_BOUND_SQL = "mass - lost >= bound * mass"
# A very short set may reach the threshold on the tokens in its bucket key alone.
IS_COMPLETE_SQL = "matched >= bound * bound * mass"


@dataclass(frozen=True)
class SimilarityMeasure:
    """SQL expressions for the cosine ``shared / sqrt(mass * other_mass)`` and its bounds."""

    mass: str
    mass_before: str
    steps: str
    shared: str
    sketch: str
    arrays: tuple[str, ...]


# Every token has weight 1. Each token flips one bit of the sketch, so the Hamming distance of two
# sketches is a lower bound on the number of tokens in which the sets differ.
UNWEIGHTED_COSINE = SimilarityMeasure(
    mass="double(size(tokens))",
    mass_before="({position})",
    steps="int({spare}) + 1",
    shared="size(array_intersect(tokens, other_tokens))",
    sketch="aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, int(token & 63)))",
    arrays=("tokens",),
)

# Each token contributes its squared weight; ``offsets[i]`` is the mass of the first i tokens.
WEIGHTED_COSINE = SimilarityMeasure(
    mass="element_at(offsets, -1)",
    mass_before="offsets[{position}]",
    steps="size(filter(offsets, (sum, i) -> i >= position AND sum - offsets[position] <= {spare}))",
    shared="""aggregate(
        transform(array_intersect(tokens, other_tokens), t -> int(array_position(tokens, t))),
        0D, (sum, i) -> sum + offsets[i] - offsets[i - 1])""",
    sketch="0L",
    arrays=("tokens", "offsets"),
)


class Postings(NamedTuple):
    """The join's input ``rows``, whether any bucket is too large for one task, and the estimated
    pair count of dense buckets. If the rows have a ``crowd`` column, pairs within a crowd are skipped.
    ``nodes`` holds the source nodes, and ``are_long`` is true if they are expensive to shuffle.
    """

    rows: DataFrame
    needs_tiles: bool
    dense_pairs: float
    nodes: DataFrame
    are_long: bool


def as_nodes(
    sets: DataFrame,
    floor: Column | float,
    measure: SimilarityMeasure = UNWEIGHTED_COSINE,
) -> DataFrame:
    """Assign node IDs to non-empty sets whose ``tokens`` share one sort order, and materialize them.

    Optional boolean columns restrict the join: only ``is_query`` sets search for matches, and only
    ``is_target`` sets are returned as matches.
    """
    nodes = sets.withColumn("floor", lit(floor)).selectExpr(
        "*",
        "monotonically_increasing_id() AS node",
        f"{measure.mass} AS mass",
        f"{measure.sketch} AS sketch",
    )
    return materialize(nodes)


def find_similar_sets(
    nodes: DataFrame,
    partners: int | None = None,
    carry: Sequence[str] = (),
    measure: SimilarityMeasure = UNWEIGHTED_COSINE,
) -> DataFrame:
    """Find links from each query node to the other nodes that score at least its ``floor``.

    Returns ``entity_name``, ``record_id``, ``other_id``, ``search_score`` and the ``carry``
    columns of both sides. With ``partners=None``, all links are returned. Otherwise a link may be
    omitted if that many other targets with lower keys score at least as high, which preserves
    each node's top ``partners`` matches, its lowest-key match and all connected components.
    """
    return verify_candidates(
        build_balanced_postings(nodes, partners, measure), carry, measure
    )


def verify_candidates(
    postings: Postings,
    carry: Sequence[str] = (),
    measure: SimilarityMeasure = UNWEIGHTED_COSINE,
) -> DataFrame:
    """Score the candidate pairs from ``postings`` and return those that reach the threshold.

    Each pair of sets is joined once, even if it is a candidate in both directions.
    """
    nodes = postings.nodes
    pair_keys = ("node", "other_node")
    canonical_keys = least(*pair_keys).alias("node"), greatest(*pair_keys).alias(
        "other_node"
    )
    candidates = generate_candidate_pairs(postings).select(
        *canonical_keys, expr("node < other_node AS rises")
    )
    pairs = candidates.groupBy(*pair_keys).agg(
        F.min("rises").alias("way"), F.max("rises").alias("back")
    )
    if postings.are_long:
        pairs = materialize(_filter_by_wide_sketch(pairs, nodes))
        nodes = _filter_nodes_by_bitmap(
            nodes, pairs.selectExpr("explode(array(node, other_node)) AS node")
        )
    node_columns = (
        "entity_name",
        "record_id",
        "floor",
        "mass",
        *carry,
        *measure.arrays,
    )
    joined = _join_pair_nodes(pairs, nodes, node_columns)
    score = round_score_sql(f"{measure.shared} / sqrt(mass * other_mass)")
    return joined.filter(f"{score} >= floor").selectExpr(
        "entity_name",
        "record_id",
        "other_record_id AS other_id",
        f"{score} AS search_score",
        *carry,
        *[f"other_{name}" for name in carry],
    )


def _join_pair_nodes(
    pairs: DataFrame, nodes: DataFrame, node_columns: Sequence[str]
) -> DataFrame:
    """Join ``node_columns`` onto both sides of each pair, with one row per candidate direction.

    Both joins read the same columns, so that they can reuse one shuffle of the nodes.
    """
    joined = pairs.selectExpr(
        "node AS low_node", "other_node AS high_node", "way", "back"
    )
    for side in ("low", "high"):
        aliases = [f"{name} AS {side}_{name}" for name in ("node", *node_columns)]
        joined = joined.join(
            never_broadcast(nodes).selectExpr(*aliases), f"{side}_node"
        )
    return joined.selectExpr(
        "*", "explode(array_distinct(array(way, back))) AS rises"
    ).selectExpr(
        *[f"if(rises, low_{name}, high_{name}) AS {name}" for name in node_columns],
        *[
            f"if(rises, high_{name}, low_{name}) AS other_{name}"
            for name in node_columns
        ],
    )


def _filter_by_wide_sketch(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Filter pairs on a wider sketch, since long sets saturate the postings' 64-bit sketch."""

    @arrow_udf("array<bigint>")
    def compute_wide_sketch(sets: pa.Array) -> pa.Array:
        tokens, row_indices, sizes = flatten_lists(sets)
        words = np.zeros((len(sizes), SKETCH_WORDS), np.int64)
        np.bitwise_xor.at(
            words, (row_indices, (tokens >> 6) % SKETCH_WORDS), 1 << (tokens & 63)
        )
        return to_vector_array(words)

    sketches = materialize(
        nodes.select(
            "node", "mass", "floor", compute_wide_sketch("tokens").alias("words")
        )
    )
    other_sketches = sketches.toDF(*(f"other_{name}" for name in sketches.columns))
    joined = pairs.join(never_broadcast(sketches), "node").join(
        never_broadcast(other_sketches), "other_node"
    )
    hamming_distance = " + ".join(
        f"bit_count(words[{i}] ^ other_words[{i}])" for i in range(SKETCH_WORDS)
    )
    min_overlap = (
        f"(least(floor, other_floor) - {ROUNDING_MARGIN}D) * sqrt(mass * other_mass)"
    )
    return joined.filter(
        f"mass + other_mass - ({hamming_distance}) >= 2 * {min_overlap}"
    ).select(*pairs.columns)


def generate_candidate_pairs(balanced_postings: Postings) -> DataFrame:
    """Return the node pairs that pass the size and sketch bounds, once per shared ``bucket``."""
    postings, needs_tiles, *_ = balanced_postings
    exclusion_key = "crowd" if "crowd" in postings.columns else "node"
    side_columns = dict.fromkeys(("node", "mass", "lost", "sketch", exclusion_key))
    # Two join keys (lanes) per bucket avoid pairing postings when neither is within the bound.
    queries = postings.filter("is_query").selectExpr(
        *side_columns, "bound", f"bucket ^ if({IS_WITHIN_BOUND_SQL}, 0, 1) AS lane"
    )
    targets = postings.filter("is_target").selectExpr(
        *[f"{name} AS other_{name}" for name in side_columns],
        f"explode(if({IS_WITHIN_BOUND_SQL}, array(bucket, bucket ^ 1), array(bucket))) AS lane",
    )
    if needs_tiles:
        id_columns = ("node", "other_node")
        joined = tiles.tile(
            queries, targets, ["lane"], id_columns, tiles.JOIN_TILE_ROWS
        ).joined()
    else:
        joined = queries.join(targets.hint("merge"), "lane")
    max_overlap = """least(mass - lost, other_mass - other_lost,
                           (mass + other_mass - bit_count(sketch ^ other_sketch)) * 0.5D)"""
    candidates = joined.filter(f"{exclusion_key} != other_{exclusion_key}").filter(
        f"pow({max_overlap}, 2) >= bound * bound * mass * other_mass"
    )
    return candidates.selectExpr(
        "node", "other_node", f"lane ^ if({IS_WITHIN_BOUND_SQL}, 0, 1) AS bucket"
    )


def build_balanced_postings(
    nodes: DataFrame,
    partners: int | None,
    measure: SimilarityMeasure = UNWEIGHTED_COSINE,
) -> Postings:
    """Build postings for all sets that may have a match, reducing the skew from hot buckets."""
    stats = nodes.selectExpr("count(*)", "avg(mass)", "double(min(floor))")
    node_count, mean_size, floor = stats.first()
    is_self_join = measure is UNWEIGHTED_COSINE and not set(ROLE_COLUMNS) & set(
        nodes.columns
    )
    has_long_sets = (
        measure is UNWEIGHTED_COSINE and (mean_size or 0) >= LONG_SET_THRESHOLD
    )
    if is_self_join and node_count >= SIEVED_FROM and not has_long_sets:
        nodes = _prefilter_nodes(nodes)
    postings = _build_prefix_postings(nodes, measure)
    split_threshold = PAIRS_PER_CORE * get_total_cores(nodes.sparkSession)
    load = _BucketLoad.of(postings)
    if partners is not None and load.heaviest > CROWDED_PAIRS:
        postings = _prune_equivalent_targets(load.marking(postings), partners, measure)
        if load.avoidable > split_threshold or load.heaviest > PAIRS_PER_TASK:
            load = _BucketLoad.of(postings)
    if has_long_sets and load.dense > CROWDED_PAIRS and floor > 0.5:
        part_postings = _build_part_postings(nodes, floor - ROUNDING_MARGIN)
        if (part_load := _BucketLoad.of(part_postings)).dense < load.dense:
            return Postings(
                part_postings,
                part_load.heaviest > PAIRS_PER_TASK,
                part_load.dense,
                nodes,
                True,
            )
    postings = postings.select(*POSTING_COLUMNS, *measure.arrays)
    finalized = []
    max_bucket_pairs = 0.0
    dense_pairs = load.dense
    while load.avoidable > split_threshold and len(finalized) < MAX_SPLITS:
        retained, advanced = _split_hot_buckets(load.marking(postings), measure)
        split_load = _BucketLoad.of(advanced)
        if split_load.avoidable >= load.avoidable:
            # The sets in the hot buckets really are similar, so more splits will not separate them.
            break
        finalized.append(retained)
        max_bucket_pairs = max(max_bucket_pairs, load.heaviest_after_split)
        postings, load = advanced, split_load
    needs_tiles = max(max_bucket_pairs, load.heaviest) > PAIRS_PER_TASK
    rows = union_all([*finalized, postings.select(*POSTING_COLUMNS)])
    return Postings(rows, needs_tiles, dense_pairs, nodes, has_long_sets)


def _prefilter_nodes(nodes: DataFrame) -> DataFrame:
    """Return a subset of the nodes that includes every node with a match.

    Only buckets too large for a task are split before the shuffle. Sets that remain in such a
    bucket, or that could match a set too long for the prefilter, are kept without being tested.
    """
    root_postings = _build_root_postings(nodes)
    sample_interval = max(1, SIEVED_POSTINGS_PER_TASK // SAMPLED_POSTINGS_PER_TASK)
    untested_ids = [
        root_postings.filter(f"mass > bound * bound * {MAX_SIEVED_TOKENS}").select(
            "node"
        )
    ]
    pending = _with_step_count(
        root_postings.filter(f"mass <= {MAX_SIEVED_TOKENS}"), UNWEIGHTED_COSINE
    )
    sample = materialize(
        pending.filter(f"pmod(hash(node), {sample_interval}) = 0").select(
            *POSTING_COLUMNS, "tokens"
        )
    )
    pending = pending.selectExpr(
        *POSTING_COLUMNS, "tokens", "transform(tokens, t -> smallint(t >> 48)) AS codes"
    )
    to_shuffle, posting_count = [], 0
    for _ in range(MAX_SPLITS + 1):
        pending, sample = (
            _advance_postings(df, UNWEIGHTED_COSINE).drop("step", "token")
            for df in (pending, sample)
        )
        bucket_sizes = materialize(
            sample.groupBy("bucket").agg(expr(f"count(*) * {sample_interval} AS size"))
        )
        is_large = f"size > {SIEVED_POSTINGS_PER_TASK}"
        large_count, total_size = bucket_sizes.selectExpr(
            f"count_if({is_large})", "sum(size)"
        ).first()
        posting_count += total_size or 0
        if not large_count:
            to_shuffle.append(pending)
            break
        large_buckets = broadcast_if_small(bucket_sizes.filter(is_large), large_count)
        to_shuffle.append(pending.join(large_buckets, "bucket", "left_anti"))
        pending, sample = (
            df.join(large_buckets, "bucket", "left_semi") for df in (pending, sample)
        )
        untested_ids.append(pending.filter(IS_COMPLETE_SQL).select("node"))
    else:
        untested_ids.append(pending.select("node"))
    postings = union_all(to_shuffle).selectExpr(
        "node",
        "hash(bucket) AS bucket",
        "int(mass) AS mass",
        "int(matched) AS matched",
        "bound",
        "slice(codes, position + 1, size(codes)) AS codes",
    )
    num_tasks = max(
        get_total_cores(nodes.sparkSession), posting_count // SIEVED_POSTINGS_PER_TASK
    )
    return _filter_nodes_by_bitmap(
        nodes,
        union_all([*untested_ids, _find_nodes_with_candidates(postings, num_tasks)]),
    )


def _find_nodes_with_candidates(postings: DataFrame, num_tasks: int) -> DataFrame:
    """Return the node IDs that pass the prefilter, using a columnar shuffle for better compression."""
    if num_tasks > MAX_PARCEL_TASKS:
        return postings.repartition(num_tasks, "bucket").mapInArrow(
            sieve.partnered, "node bigint"
        )

    def prefilter_buckets(buckets: pa.Table) -> pa.Table:
        return pa.Table.from_batches(sieve.partnered(buckets.to_batches()))

    packed = parcels.pack_parcels_by_address(postings, pmod("bucket", lit(num_tasks)))
    return parcels.apply_by_address(packed, num_tasks, prefilter_buckets, "node bigint")


def _filter_nodes_by_bitmap(nodes: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Return the nodes whose ID is in ``node_ids``.

    IDs come in consecutive runs, so one bitmap row covers 64 of them. The bitmap is usually small
    enough to broadcast, which avoids shuffling the sets.
    """
    word_index = expr("node >> 6")
    bit_mask = expr("shiftleft(1L, int(node & 63))")
    bitmap = materialize(
        node_ids.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    is_in_bitmap = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return materialize(
        nodes.join(
            broadcast_if_small(bitmap, bitmap.count()), is_in_bitmap, "left_semi"
        )
    )


def _build_root_postings(nodes: DataFrame) -> DataFrame:
    """Build one initial posting per node, positioned before its first token."""
    return nodes.selectExpr(
        "*",
        *[f"true AS {role}" for role in ROLE_COLUMNS if role not in nodes.columns],
        f"floor - {ROUNDING_MARGIN}D AS bound",
        "0L AS bucket",
        "0D AS matched",
        "0D AS lost",
        "0 AS position",
    )


def _build_prefix_postings(nodes: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Build one posting per prefix token, i.e. any token that may be the first shared with a match."""
    suffix_hash = "xxhash64(slice(tokens, position + 1, size(tokens))) AS remainder"
    postings = _advance_postings(
        _with_step_count(_build_root_postings(nodes), measure), measure
    )
    return postings.selectExpr(
        *POSTING_COLUMNS, *measure.arrays, "record_id", suffix_hash
    )


def _build_part_postings(nodes: DataFrame, bound: float) -> DataFrame:
    """Build one posting per part of a set, bucketed by a signature of that part's tokens.

    Two sets that score ``bound`` differ in at most ``1 / bound**2 - 1`` tokens per token of the
    smaller set. If tokens are hashed into more parts than that, some part is identical in both.
    A set is partitioned once for each part count that it or a smaller matching set can have.
    """

    def part_exponent_sql(size: str) -> str:
        return f"ceil(log({PART_COUNT_GROWTH_FACTOR}D, floor({1 / bound**2 - 1!r}D * {size}) + 1))"

    @arrow_udf("array<bigint>")
    def compute_part_sums(sets: pa.Array, part_counts: pa.Array) -> pa.Array:
        tokens, row_indices, _ = flatten_lists(sets)
        counts = part_counts.to_numpy()
        sums = np.zeros(counts.sum(), np.int64)
        np.add.at(
            sums,
            (np.cumsum(counts) - counts)[row_indices]
            + (tokens >> 8) % counts[row_indices],
            tokens,
        )
        return to_list_array(sums, counts)

    exponents = f"sequence({part_exponent_sql(f'mass * {bound**2!r}D')}, {part_exponent_sql('mass')})"
    part_counts = f"array_distinct(transform({exponents}, n -> ceil(pow({PART_COUNT_GROWTH_FACTOR}D, n))))"
    exploded = _build_root_postings(nodes).selectExpr(
        "*", f"explode({part_counts}) AS parts", "0 AS steps"
    )
    summed = exploded.select(
        *POSTING_COLUMNS, "parts", compute_part_sums("tokens", "parts").alias("sums")
    )
    parts = materialize(summed).selectExpr("*", "posexplode(sums) AS (part, total)")
    return parts.withColumn("bucket", xxhash64("parts", "part", "total")).select(
        *POSTING_COLUMNS
    )


def _with_step_count(postings: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Add ``steps``, the number of following tokens that may be the next shared token."""
    slack = "mass * (1 - bound * bound) - lost"
    return postings.withColumn("steps", expr(measure.steps.format(spare=slack)))


def _advance_postings(postings: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Explode each posting into one bucket per possible next token, adding skipped mass to ``lost``."""
    exploded = postings.selectExpr(
        "*", "posexplode(slice(tokens, position + 1, steps)) AS (step, token)"
    )
    start_mass, mass_before_token, mass_after_token = (
        measure.mass_before.format(position=f"position + {offset}")
        for offset in ("0", "step", "step + 1")
    )
    advanced = exploded.withColumns(
        {
            "bucket": expr("xxhash64(bucket, token)"),
            "matched": expr(f"matched + ({mass_after_token} - {mass_before_token})"),
            "lost": expr(f"lost + ({mass_before_token} - {start_mass})"),
            "position": expr("position + step + 1"),
        }
    )
    return _with_step_count(advanced, measure)


def estimate_bucket_load(postings: DataFrame) -> DataFrame:
    """Estimate each bucket's pair count and whether splitting it is cheaper than joining it."""
    pair_count = f"""double(count_if(is_query AND {IS_WITHIN_BOUND_SQL})) * count_if(is_target) + count(*)
        + double(count_if(is_query AND NOT {IS_WITHIN_BOUND_SQL})) * count_if(is_target AND {IS_WITHIN_BOUND_SQL})"""
    return postings.groupBy("bucket").agg(
        expr(f"{pair_count} AS pairs"),
        expr(f"{pair_count} > {PAIRS_PER_POSTING} * sum(steps) AS is_worth_splitting"),
        expr(f"{pair_count} > {DENSE_FROM} * count(*) AS is_dense"),
        expr(f"pow(count_if({IS_COMPLETE_SQL}), 2) AS complete_pairs"),
    )


@dataclass(frozen=True)
class _BucketLoad:
    """The hot buckets in a set of postings, with cost estimates in candidate pairs."""

    crowded: DataFrame
    heaviest: float
    avoidable: float
    heaviest_after_split: float
    dense: float

    @classmethod
    def of(cls, postings: DataFrame) -> _BucketLoad:
        is_hot = f"is_worth_splitting OR pairs > {CROWDED_PAIRS}"
        buckets = materialize(
            estimate_bucket_load(postings).filter(f"is_dense OR {is_hot}")
        )
        hot_buckets = buckets.filter(is_hot).select(
            "bucket", "pairs", "is_worth_splitting"
        )
        hot_count, *costs = buckets.selectExpr(
            f"count_if({is_hot})",
            "max(pairs)",
            "sum(if(is_worth_splitting, pairs, 0))",
            "max(if(is_worth_splitting, complete_pairs, pairs))",
            "sum(if(is_dense, pairs, 0))",
        ).first()
        return cls(
            broadcast_if_small(hot_buckets, hot_count), *(cost or 0.0 for cost in costs)
        )

    def marking(self, postings: DataFrame) -> DataFrame:
        """Annotate each posting with its bucket's load, which is null unless the bucket is hot."""
        return postings.join(self.crowded, "bucket", "left")


def _prune_equivalent_targets(
    postings: DataFrame, partners: int, measure: SimilarityMeasure
) -> DataFrame:
    """In hot buckets, keep only the lowest-key targets among sets with the same suffix and mass.

    A query whose first shared bucket with such sets is this one scores the same against all of them.
    Records that differ only in a serial number thus produce a few links each instead of one per pair.
    """
    is_hot_target = expr(f"is_target AND (pairs > {CROWDED_PAIRS}) IS TRUE")
    group_keys = ["bucket", "remainder", "mass"]
    postings = postings.withColumn("look", xxhash64(*group_keys))
    group_counts = (
        postings.filter(is_hot_target)
        .groupBy("look")
        .count()
        .filter(f"count > {partners + 1}")
    )
    large_groups = materialize(group_counts.selectExpr("look", "true AS is_common"))
    postings = postings.join(
        broadcast_if_small(large_groups, large_groups.count()), "look", "left"
    )
    columns = (*POSTING_COLUMNS, *measure.arrays)
    is_prunable = expr("is_target AND is_common IS TRUE")
    representatives = top_n_per_group(
        postings.filter(is_prunable), group_keys, ["record_id"], partners + 1
    )
    retained_targets = materialize(
        representatives.withColumn("is_query", lit(False)).select(*columns)
    )
    remaining = postings.withColumn("is_target", col("is_target") & ~is_prunable)
    return union_all([remaining.select(*columns), retained_targets])


def _split_hot_buckets(
    postings: DataFrame, measure: SimilarityMeasure
) -> tuple[DataFrame, DataFrame]:
    """Return the postings that keep their bucket, and those of split buckets advanced by one token.

    Advanced postings keep their token arrays, so that a further split needs no join with the nodes.
    """
    advanced = _advance_postings(postings.filter("is_worth_splitting"), measure)
    # Complete postings are also retained, to find matches with which they share no further token.
    retained = postings.filter(f"is_worth_splitting IS NOT TRUE OR {IS_COMPLETE_SQL}")
    retained = retained.withColumn(
        "lost", expr("if(is_worth_splitting, mass - matched, lost)")
    )
    return retained.select(*POSTING_COLUMNS), materialize(
        advanced.select(*POSTING_COLUMNS, *measure.arrays)
    )
