"""Linear-cost approximate nearest-neighbour search for token sets with no close duplicate.

Candidate lists are filled however low their scores are, and an exact search for low scores would
have to compare nearly all pairs. This module uses the sorted-neighbourhood method (Hernandez and
Stolfo, 1995) instead. Each set gets several index entries: keyed on its tokens in rarest-first
order starting from the first, the second, and so on, and on its tokens in most-common-first order.
The entries are sorted, and each full set is scored against the few hundred entries around it. Sets
that share a rare token, or a sequence of common ones, sort next to each other. Scores are always
exact, and the exact join supplies every match at or above the duplicate threshold. The result
depends only on the sets, not on the number of cores, partitions or rows per batch.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    from_json,
    get,
    lit,
    pmod,
    size,
    struct,
    when,
)

from twinsift.functions.arrays import to_list_array, flatten_lists, lookup_sorted
from twinsift.operators import parcels
from twinsift.operators.kernels import (
    top_k_in_tile,
    matches_to_links,
    link_schema,
    set_cosines,
)
from twinsift.operators.key_filter import KeyFilter, should_use_key_filter
from twinsift.operators.relational import top_n_per_group, create_literal_df, union_all
from twinsift.runtime import get_total_cores, materialize

# Prefix filter: entries start only at tokens that can be the first shared token of a pair with
# this score.
MIN_TARGET_SCORE = 0.75
# Two long sets with that score share many prefix tokens, so each is indexed under about this many,
# sampled by token hash. The probability of sharing a key does not decrease with set size.
SAMPLED_SORT_KEYS = 32

WINDOW_ROWS = 320
OVERLAP_ROWS = 24
# The number of range partitions and their size both grow with the square root of the table size.
SETS_PER_SQUARED_RANGE = 128
SAMPLED_SETS_PER_RANGE = 16
MIN_SAMPLED_SETS = 2_000
# The index entries are several times the size of the table. A large table's ranges are searched
# in a few passes, so that only one pass's entries are on disk at a time.
SETS_PER_WAVE = 3_000_000
MAX_PASSES = 4
# Each task selects this many top candidates from the links produced by all their sets' entries.
CANDIDATES_PER_TASK = 120_000
# Each entity's most frequent tokens, found in a sample of about ENCODING_SAMPLE_SETS sets, are
# dictionary-encoded as two bytes for the shuffle.
MAX_ENCODED_TOKENS = 2**15 - 1
ENCODING_SAMPLE_SETS = 200_000
MAX_CODES = 1_000_000

# Number of bits that each token after an entry's first contributes to its sort key.
TAIL_BITS = (10, 8, 7, 6, 5, 5, 4, 4, 3, 3, 2, 2, 2, 2)

# Scoring only compares tokens for equality, so codes need not be decoded back to hashes.
ENCODED_SET_SQL = (
    "concat(features.hashes, cast(features.codes AS array<bigint>)) AS features"
)
ENCODED_SIZE_SQL = "size(features.hashes) + size(features.codes)"


class SortKey(NamedTuple):
    """An index entry's first token, a digest of the next tokens, and a salt to spread equal keys."""

    head: int
    tail: int
    salt: int


def find_approximate_neighbours(nodes: DataFrame, count: int) -> DataFrame:
    """Return links from each node to its top ``count`` neighbours across all its windows.

    Every node gets ``count`` distinct neighbours if its entity has that many.
    """
    node_count = nodes.count()
    schema = link_schema(nodes)
    num_ranges = max(1, math.isqrt(node_count // SETS_PER_SQUARED_RANGE))
    boundaries = (
        _compute_range_boundaries(nodes, node_count, num_ranges)
        if num_ranges > 1
        else []
    )
    padding = _build_range_padding(nodes, num_ranges, count + 1)
    encode_tokens = _build_token_encoder(nodes, node_count)
    if boundaries:
        boundary_sets = _replicate_boundary_sets(
            _explode_sort_keys(nodes), boundaries, count + 1
        )
        padding = materialize(union_all([padding, boundary_sets]))
    entries = _explode_sort_keys(nodes, encode_tokens("tokens"))
    if should_use_key_filter(node_count):
        entries = _build_first_token_filter(nodes, boundaries).passing(entries, "head")
    entries = _with_range_id(entries, boundaries)
    padded_entries = union_all(
        [entries, padding.withColumn("features", encode_tokens("features"))]
    )
    num_passes = min(MAX_PASSES, node_count // SETS_PER_WAVE + 1)
    num_tasks = max(
        get_total_cores(nodes.sparkSession), node_count * count // CANDIDATES_PER_TASK
    )

    def run_pass(pass_index: int) -> DataFrame:
        # Use explode because a filter would be pushed into the binary search and repeat each step.
        range_if_in_pass = expr(
            f"explode(if(range % {num_passes} = {pass_index}, array(range), NULL))"
        )
        sorted_entries = (
            padded_entries.withColumn("range", range_if_in_pass)
            .repartitionById(num_ranges, "range")
            .sortWithinPartitions(
                "head", "tail", expr(ENCODED_SIZE_SQL), "record_id", "entity_name"
            )
            .selectExpr(
                "entity_name", "record_id", ENCODED_SET_SQL, "head", "is_commonest"
            )
        )
        links = sorted_entries.mapInArrow(
            lambda batches: _score_windows(batches, count), schema
        )
        return parcels.store_parcels_by_address(
            links, pmod(F.hash("record_id"), lit(num_tasks))
        )

    packed_links = union_all(run_pass(pass_index) for pass_index in range(num_passes))
    return parcels.apply_by_address(
        packed_links,
        num_tasks,
        lambda links: parcels.keep_top_links(links, count),
        schema,
    )


def _build_token_encoder(nodes: DataFrame, node_count: int) -> Callable[[str], Column]:
    """Build a UDF that splits a set into ``codes`` for frequent tokens and ``hashes`` for the rest."""
    sample_modulus = max(1, node_count // ENCODING_SAMPLE_SETS)
    sample = nodes.filter(f"pmod(hash(entity_name, record_id), {sample_modulus}) = 0")
    sampled_tokens = sample.selectExpr("entity_name", "explode(tokens) AS token")
    counts = sampled_tokens.groupBy("entity_name", "token").count().filter("count > 1")
    top_tokens = top_n_per_group(
        counts, ["entity_name"], [desc("count"), "token"], MAX_ENCODED_TOKENS, "code"
    )
    top_tokens = (
        top_tokens.selectExpr("token", "smallint(code)").limit(MAX_CODES).toArrow()
    )
    codebook = nodes.sparkSession.sparkContext.broadcast(
        [*map(np.asarray, top_tokens.sort_by("token"))]
    )

    @arrow_udf("hashes array<bigint>, codes array<smallint>")
    def encode_tokens(token_sets: pa.Array) -> pa.Array:
        (vocabulary, codes), (tokens, row_indices, sizes) = (
            codebook.value,
            flatten_lists(token_sets),
        )
        has_code, positions = lookup_sorted(vocabulary, tokens)
        code_counts = np.bincount(row_indices[has_code], minlength=len(sizes))
        fields = [
            to_list_array(tokens[~has_code], sizes - code_counts),
            to_list_array(codes[positions], code_counts),
        ]
        return pa.StructArray.from_arrays(fields, ["hashes", "codes"])

    return encode_tokens


def _explode_sort_keys(
    nodes: DataFrame, features: Column | str = "tokens"
) -> DataFrame:
    """Explode each set into index entries, each with a sort key and the full set as ``features``."""
    max_start_sql = f"int(size(tokens) * {1 - MIN_TARGET_SCORE**2}D)"
    tail_sql = "0L"
    for offset, bits in enumerate(TAIL_BITS, start=1):
        token_sql = f"coalesce(get(tokens, start + direction * {offset}), 0)"
        tail_sql = f"shiftleft({tail_sql}, {bits}) | ({token_sql} & {2**bits - 1})"
    return (
        nodes.select("entity_name", "record_id", "tokens", features)
        .toDF("entity_name", "record_id", "tokens", "features")
        .selectExpr("*", f"explode(sequence(-1, {max_start_sql})) AS n")
        .filter(
            f"n < 0 OR pmod(hash(get(tokens, n)), 65536L) * {max_start_sql} < 65536 * {SAMPLED_SORT_KEYS}"
        )
        .selectExpr(
            "*", "pmod(n, size(tokens)) AS start", "if(n < 0, -1, 1) AS direction"
        )
        .selectExpr(
            "entity_name",
            "record_id",
            "features",
            "tokens[start] ^ direction AS head",
            f"{tail_sql} AS tail",
            "xxhash64(record_id) AS salt",
            "n < 0 AS is_commonest",
        )
    )


def _build_first_token_filter(nodes: DataFrame, boundaries: list[SortKey]) -> KeyFilter:
    """Build a filter of the ``head`` values that ``_drop_singleton_entries`` may keep.

    These are the heads shared by several entries, the heads of most-common-first entries, and the
    last head of each range. Entries with any other head need not be shuffled.
    """
    is_useful = expr("count(*) > 1 OR any(is_commonest) AS is_useful")
    entries = _explode_sort_keys(nodes)
    useful_heads = (
        entries.groupBy("head").agg(is_useful).filter("is_useful").select("head")
    )
    boundary_heads = create_literal_df(
        nodes.sparkSession, [key[:1] for key in boundaries], "head bigint"
    )
    return KeyFilter.of(
        union_all(
            [useful_heads, boundary_heads, entries.selectExpr("max(head) AS head")]
        )
    )


def _compute_range_boundaries(
    nodes: DataFrame, node_count: int, num_ranges: int
) -> list[SortKey]:
    """Return the sort keys that split the index entries into evenly sized range partitions.

    Spark's range partitioner samples differently on each run and does not expose its boundaries.
    """
    sample_modulus = max(
        1, node_count // max(MIN_SAMPLED_SETS, SAMPLED_SETS_PER_RANGE * num_ranges)
    )
    sample = nodes.filter(f"pmod(hash(entity_name, record_id), {sample_modulus}) = 0")
    keys = _explode_sort_keys(sample).select(*SortKey._fields).toArrow()
    keys = keys.sort_by([(name, "ascending") for name in SortKey._fields])
    boundary_keys = keys.take(np.arange(1, num_ranges) * keys.num_rows // num_ranges)
    return [SortKey(**row) for row in boundary_keys.to_pylist()]


def _with_range_id(entries: DataFrame, boundaries: list[SortKey]) -> DataFrame:
    """Add ``range``, the number of boundaries at or before each entry, using binary search."""
    boundaries_json = json.dumps([boundary._asdict() for boundary in boundaries])
    boundary_array = from_json(
        lit(boundaries_json), "array<struct<head bigint, tail bigint, salt bigint>>"
    )
    result = entries.withColumn("range", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        next_range = col("range") + 2**bit
        reaches_boundary = get(boundary_array, next_range - 1) <= struct(
            *SortKey._fields
        )
        result = result.withColumn(
            "range", when(reaches_boundary, next_range).otherwise(col("range"))
        )
    return result


def _replicate_boundary_sets(
    entries: DataFrame, boundaries: list[SortKey], count: int
) -> DataFrame:
    """Replicate the shortest sets of each equal-key run to both sides of a boundary that splits it.

    These sets are the best neighbours for the whole run, however many ranges it spans.
    """
    adjacent_ranges = [
        (*key[:2], index + side)
        for index, key in enumerate(boundaries)
        for side in (0, 1)
    ]
    split_keys = create_literal_df(
        entries.sparkSession, adjacent_ranges, "head bigint, tail bigint, range int"
    )
    split_runs = entries.join(broadcast(split_keys), ["head", "tail"], "left_semi")
    shortest_sets = top_n_per_group(
        split_runs, ["head", "tail"], [size("features"), "record_id"], count
    )
    return shortest_sets.join(broadcast(split_keys), ["head", "tail"])


def _build_range_padding(nodes: DataFrame, num_ranges: int, count: int) -> DataFrame:
    """Replicate each entity's first sets to the start of every range so candidate lists are full."""
    return top_n_per_group(nodes, ["entity_name"], ["record_id"], count).selectExpr(
        "entity_name",
        "record_id",
        "tokens AS features",
        *[f"{np.iinfo(np.int64).min}L AS {name}" for name in SortKey._fields],
        "true AS is_commonest",
        f"explode(sequence(0, {num_ranges - 1})) AS range",
    )


def _drop_singleton_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Drop index entries keyed on a rare token that no other entry shares."""
    carryover, matches_previous = [], True
    for batch in batches:
        rows = pa.Table.from_batches([*carryover, batch])
        same_head = np.append(matches_previous, np.diff(rows["head"].to_numpy()) == 0)
        keep_mask = (
            same_head[:-1] | same_head[1:] | np.asarray(rows["is_commonest"])[:-1]
        )
        yield rows[:-1].filter(keep_mask)
        carryover, matches_previous = [batch[-1:]], same_head[-1]
    yield from (pa.Table.from_batches([batch]) for batch in carryover)


def _iter_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield each per-entity window of rows, paired with the same window plus its overlap rows."""
    buffers = defaultdict(list)

    def flush_windows(
        entity: str, min_rows: int
    ) -> Iterator[tuple[pa.Table, pa.Table]]:
        buffered = pa.concat_tables(buffers[entity]).combine_chunks()
        while buffered.num_rows >= min_rows:
            yield buffered[:WINDOW_ROWS], buffered[: WINDOW_ROWS + OVERLAP_ROWS]
            buffered = buffered[WINDOW_ROWS:]
        buffers[entity] = [buffered]

    for rows in _drop_singleton_entries(batches):
        for entity in pc.unique(rows["entity_name"]).to_pylist():
            buffers[entity].append(rows.filter(pc.equal(rows["entity_name"], entity)))
            yield from flush_windows(entity, WINDOW_ROWS + OVERLAP_ROWS)
    for entity in buffers:
        yield from flush_windows(entity, 1)


def _score_windows(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Score each window against itself, its overlap, and the previous window's tail and tail matches."""
    carryover = defaultdict(list)
    for window, extended_window in _iter_windows(batches):
        entity = window["entity_name"][0].as_py()
        targets = pa.concat_tables(
            [*carryover[entity], extended_window]
        ).combine_chunks()
        rows, columns, scores = top_k_in_tile(window, targets, set_cosines, count)
        yield from matches_to_links(
            window, targets, (rows, columns, scores)
        ).to_batches()
        tail_start = max(0, window.num_rows - OVERLAP_ROWS)
        carryover[entity] = [
            window.slice(tail_start),
            targets.take(np.unique(columns[rows >= tail_start])),
        ]
