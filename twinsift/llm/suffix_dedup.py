"""Remove long byte strings that occur in an earlier document, using sharded suffix arrays.

A suffix array over the whole corpus does not fit on one machine, and comparing every pair of shards
is quadratic. Text is therefore partitioned by content so that equal windows land in the same shard:

1. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings, so equal windows
   have equal anchors. Windows whose anchor occurs in no other document cannot be duplicates and are
   filtered out before the shuffle.
2. Documents are split into ranges with random labels. An anchor's partition key (``home``) is the
   minimum label of the ranges that contain it. Adjacent windows of duplicated text usually share a
   partition key, so they are shuffled as a single passage.
3. Each shard builds a suffix array over its passages. Equal windows are then adjacent, and all
   occurrences outside the earliest document are duplicates.
4. Hot anchors (``crowded``) are salted across multiple shards to limit skew. Each shard emits its
   first occurrence of a window as a candidate (``nominee``), and only the globally first is kept.

Hashes are used only for partitioning. Duplicates are identified by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, rank, transform, when

from twinsift.llm.arrays import (
    KeyGroups,
    combine_hashes,
    read_uint64_windows,
    get_list_values,
    mixed,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    find_true_runs,
)
from twinsift.llm.blocks import (
    Blocks,
    build_bucket_requests,
    restore_keys,
    truncate_keys,
)
from twinsift.llm.suffix_array import build_permuted_lcp, build_suffix_array
from twinsift.llm.texts import MAX_DOC_ID, as_binary, as_bytes, precedence

STRETCH_BYTES = 2048
SHARD_BYTES = 1 << 20
CROWD = 128
HASH_BATCH_SIZE = 1 << 15
MIN_WINDOW_BYTES = 8

ANCHORS_SCHEMA = (
    "bucket int, keys array<int>, homes array<short>, counts array<bigint>, block int"
)
PASSAGES_SCHEMA = (
    "home bigint, crowded boolean, doc bigint, block int, start bigint, passage binary"
)
FINDINGS_SCHEMA = "block int, start bigint, end bigint, doc bigint, nominee binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"


def remove_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs under a smaller ``doc_id``.

    Windows are matched against the original UTF-8 input and never span documents. Repeats within a
    single ``doc_id`` do not count as duplicates.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed spans, as byte offsets ``start``
    and exclusive ``end``) and ``kept`` (the remaining bytes, which may include a partial UTF-8
    character) for each row. A null text has no bytes, and a null ``doc_id`` sorts last.
    """
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"The window must have at least {MIN_WINDOW_BYTES} bytes.")
    blocks = Blocks(docs)
    router = _ShardRouter(window, blocks.count)
    full_labels = transform(
        "homes",
        lambda random_bits: _make_range_label(random_bits.cast("int"), col("block")),
    )
    shared_anchors_df = blocks.answers(
        blocks.apply(router.ask, ANCHORS_SCHEMA),
        {"homes": full_labels},
        homes=np.minimum,
        counts=np.add,
    )
    matches_df = (
        blocks.apply_with(shared_anchors_df, router.passages, PASSAGES_SCHEMA)
        .repartition(blocks.count, "home")
        .sortWithinPartitions("home")
        .mapInArrow(lambda batches: _search_shards(batches, window), FINDINGS_SCHEMA)
    )
    return blocks.apply_with(
        _keep_first_occurrences(matches_df),
        lambda block, matches: _remove_spans(block, matches, window),
        RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _Segments:
    """Runs of consecutive windows with the same anchor and range, as byte offsets into a block."""

    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    labels: np.ndarray
    anchors: KeyGroups


@dataclass(frozen=True)
class _ShardRouter:
    """The two passes that route a block's text to shards: look up anchors, then emit passages."""

    window: int
    buckets: int

    def ask(self, block: pa.Table) -> pa.Table:
        segments = self._segments(block)
        anchors = segments.anchors
        label_prefixes = (anchors.fold(np.minimum, segments.labels) >> 16).astype(
            np.int16
        )
        buckets = anchors.keys >> 32
        keys = anchors.keys.astype(np.int32)
        return build_bucket_requests(
            block, buckets, keys=keys, homes=label_prefixes, counts=anchors.sizes
        )

    def passages(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        segments = self._segments(block)
        anchors = segments.anchors
        is_shared = anchors.fold(np.minimum, segments.docs) < anchors.fold(
            np.maximum, segments.docs
        )
        partition_keys = anchors.fold(np.minimum, segments.labels)
        counts = anchors.sizes.copy()
        matched_indices = np.searchsorted(anchors.keys, restore_keys(responses))
        is_shared[matched_indices] = True
        partition_keys[matched_indices] = get_list_values(responses["homes"])
        counts[matched_indices] = get_list_values(responses["counts"])

        emit_mask = anchors.spread(is_shared)
        starts = segments.starts[emit_mask]
        ends = segments.ends[emit_mask]
        labels = segments.labels[emit_mask]
        num_salts = 1 << np.ceil(
            np.log2(anchors.spread(counts)[emit_mask] / CROWD)
        ).clip(0).astype(np.int64)
        salt = mixed(labels.astype(np.uint64)).view(np.int64) % num_salts
        partition_keys = (
            anchors.spread(partition_keys)[emit_mask].astype(np.int64) << 32
            | num_salts + salt
        )
        skipped_bytes = starts - sizes_to_offsets(ends - starts)[:-1]
        run_starts = find_run_starts(partition_keys, labels, skipped_bytes)
        sizes = np.add.reduceat(ends - starts, run_starts) + self.window - 1
        return pa.table(
            {
                "home": partition_keys[run_starts],
                "crowded": num_salts[run_starts] > 1,
                "doc": segments.docs[emit_mask][run_starts],
                "block": pa.repeat(block["block"][0], len(run_starts)),
                "start": starts[run_starts],
                "passage": _extract_byte_ranges(
                    as_bytes(block["text"])[0], starts[run_starts], sizes
                ),
            }
        )

    def _segments(self, block: pa.Table) -> _Segments:
        data, offsets = as_bytes(block["text"])
        run_offsets, anchors = _find_anchor_runs(data, self.window)
        window_counts = np.maximum(np.diff(offsets) - self.window + 1, 0)
        row_limits = offsets[:-1] + window_counts
        ranges_per_row = -(-window_counts // STRETCH_BYTES)
        rows = np.repeat(np.arange(len(window_counts)), ranges_per_row)
        range_starts = offsets[rows] + STRETCH_BYTES * concat_ranges(
            np.zeros_like(ranges_per_row), ranges_per_row
        )
        range_ends = np.minimum(range_starts + STRETCH_BYTES, row_limits[rows])

        first_runs = np.searchsorted(run_offsets, range_starts, "right") - 1
        runs_per_range = np.searchsorted(run_offsets, range_ends) - first_runs
        runs = concat_ranges(first_runs, runs_per_range)
        block_id = block["block"][0].as_py()
        random_bits = mixed(range_starts.view(np.uint64) ^ block_id << 32).astype(
            np.int16
        )
        return _Segments(
            starts=np.maximum(
                run_offsets[runs], np.repeat(range_starts, runs_per_range)
            ),
            ends=np.minimum(
                run_offsets[runs + 1], np.repeat(range_ends, runs_per_range)
            ),
            docs=np.repeat(precedence(block["doc_id"])[rows], runs_per_range),
            labels=np.repeat(
                _make_range_label(random_bits.astype(np.int32), block_id),
                runs_per_range,
            ),
            anchors=KeyGroups(truncate_keys(mixed(anchors[runs]), self.buckets)),
        )


def _make_range_label(
    random_bits: np.ndarray | Column, block: int | Column
) -> np.ndarray | Column:
    """Build a range label from 16 random bits followed by the low 16 bits of the block id.

    The block bits can be recovered from the ``block`` column, so they need not be shuffled.
    """
    return random_bits * (1 << 16) + block % (1 << 16)


def _find_anchor_runs(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of runs of equal anchors, ending in ``len(data)``, and their anchors."""
    ngram_bytes = 8 * max(1, window // 12)
    run_offsets = []
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - window + 1, HASH_BATCH_SIZE):
        lanes = read_uint64_windows(
            data[start : start + HASH_BATCH_SIZE + window - 1]
        ).copy()
        min_hashes = np.ones(len(lanes) - ngram_bytes, np.uint64)
        for offset in range(0, ngram_bytes, 8):
            min_hashes = combine_hashes(
                min_hashes + lanes[offset : offset - ngram_bytes], 0
            )
        covered = 1
        while step := min(covered, window - ngram_bytes + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        run_starts = find_run_starts(min_hashes)
        run_offsets.append(start + run_starts)
        anchors.append(min_hashes[run_starts])
    return np.concatenate([*run_offsets, [len(data)]]), np.concatenate(anchors)


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    buffer = data.tobytes()
    spans = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.array([buffer[start:end] for start, end in spans], pa.binary())


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Pack passages into shards without splitting a partition key, and search each shard.

    The input must be sorted by the partition key, ``home``.
    """
    pending = []
    for batch in batches:
        passages = pa.Table.from_batches([*pending, batch])
        key_starts = find_run_starts(np.asarray(passages["home"]))
        byte_offsets = sizes_to_offsets(
            np.asarray(pc.binary_length(passages["passage"]))
        )[key_starts]
        shard_starts = key_starts[find_run_starts(byte_offsets // SHARD_BYTES)].tolist()
        for start, end in zip(shard_starts, shard_starts[1:]):
            yield from _search_shard(passages[start:end], window)
        pending = passages[shard_starts[-1] :].to_batches()
    if pending:
        yield from _search_shard(pa.Table.from_batches(pending), window)


def _search_shard(shard: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the runs of duplicate windows in a shard.

    A salted passage is reported as entirely duplicate, followed by those of its windows that are
    candidates for the first occurrence.
    """
    is_salted, docs, blocks, starts = map(
        np.asarray, shard.drop_columns(["home", "passage"])
    )
    sizes = np.asarray(pc.binary_length(shard["passage"]))

    def build_matches(rows, offset, count, candidates=None) -> pa.RecordBatch:
        candidates = (
            pa.nulls(len(rows), pa.binary()) if candidates is None else candidates
        )
        columns = [
            blocks[rows],
            starts[rows] + offset,
            starts[rows] + offset + count,
            docs[rows],
        ]
        return pa.record_batch(
            [*columns, candidates], ["block", "start", "end", "doc", "nominee"]
        )

    passage_groups = KeyGroups(
        np.asarray(shard["passage"].combine_chunks().dictionary_encode().indices)
    )
    is_copy = passage_groups.spread(passage_groups.fold(np.minimum, docs)) < docs
    full_match_rows = np.flatnonzero(is_copy | is_salted)
    yield build_matches(full_match_rows, 0, sizes[full_match_rows] - window + 1)

    original_rows = np.flatnonzero(~is_copy)
    data, _ = as_bytes(shard["passage"].take(original_rows))
    rows = np.repeat(original_rows, sizes[original_rows])
    positions = concat_ranges(np.zeros_like(original_rows), sizes[original_rows])
    is_window = positions + window <= sizes[rows]
    is_duplicate = (
        _min_doc_per_window(data, np.where(is_window, docs[rows], MAX_DOC_ID), window)
        < docs[rows]
    )
    match_starts, match_ends = find_true_runs(
        is_window & is_duplicate & ~is_salted[rows]
    )
    yield build_matches(
        rows[match_starts], positions[match_starts], match_ends - match_starts
    )
    match_starts = np.flatnonzero(is_window & ~is_duplicate & is_salted[rows])
    yield build_matches(
        rows[match_starts],
        positions[match_starts],
        1,
        _extract_byte_ranges(data, match_starts, window),
    )


def _min_doc_per_window(
    data: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """For each position, return the minimum document id among all occurrences of its window."""
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        build_permuted_lcp(data, suffix_array)[suffix_array] < window
    )
    min_doc_ids = np.minimum.reduceat(doc_ids[suffix_array], group_starts)
    result = np.empty_like(doc_ids)
    result[suffix_array] = np.repeat(
        min_doc_ids, np.diff(group_starts, append=len(data))
    )
    return result


def _keep_first_occurrences(matches_df: DataFrame) -> DataFrame:
    """Keep all duplicate runs, plus each window's earliest-document candidates, flagged ``spared``.

    Spark applies the rank limit before the shuffle, so each window is shuffled once per task.
    """
    is_candidate = col("nominee").isNotNull()
    window_spec = Window.partitionBy(
        "nominee", when(~is_candidate, col("doc"))
    ).orderBy("doc")
    earliest_df = matches_df.withColumn("rank", rank().over(window_spec)).filter(
        "rank = 1"
    )
    return earliest_df.select("block", "start", "end", is_candidate.alias("spared"))


def _remove_spans(block: pa.Table, matches: pa.Table, window: int) -> pa.Table:
    data, offsets = as_bytes(block["text"])
    starts, ends, is_first = map(np.asarray, matches.select(["start", "end", "spared"]))
    is_duplicate = _runs_to_mask(
        np.sort(starts[~is_first]), np.sort(ends[~is_first]), len(data)
    )
    is_duplicate[starts[is_first]] = False
    starts, ends = find_true_runs(is_duplicate)
    ends = ends + window - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    group_starts = find_run_starts(rows, np.cumsum(starts > np.roll(ends, 1)))
    starts = starts[group_starts]
    ends = np.maximum.reduceat(ends, group_starts)
    rows = rows[group_starts]

    relative_bounds = [starts - offsets[rows], ends - offsets[rows]]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    span_offsets = np.searchsorted(starts, offsets)
    kept_offsets = offsets - sizes_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": as_binary(
                data[~_runs_to_mask(starts, ends, len(data))], kept_offsets
            ),
        }
    )


def _runs_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Convert sorted, non-overlapping runs to a boolean mask."""
    boundaries = np.column_stack([starts, ends]).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=length),
    )
