"""Score documents with an n-gram language model backed by a log-frequency Bloom filter.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Tokens are
identified by their XXH64 hash, and every n-gram in the training set is counted. Probabilities use
Witten-Bell interpolation over counts estimated by repeatedly probing the filter. Each n-gram's
count is capped at the counts of its prefix and suffix, which removes most of the filter's errors.
An exact add-one smoothed unigram score is included as a baseline.

The filter grows with the corpus, so it is never collected to the driver. Lookup keys are shuffled
to the filter's segments, which return one byte per key. As an optimization that does not affect
results, the levels (quantized counts) of the most frequent keys are broadcast; the number of such
keys is bounded regardless of corpus size. Lookup requests are larger than the source texts, so
scoring runs in several passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, log2, pmod, size

from twinsift.functions.arrays import to_list_array, lookup_sorted
from twinsift.llm import bloom
from twinsift.llm.arrays import (
    KeyGroups,
    combine_hashes,
    distinct,
    get_list_values,
    mixed,
    sizes_to_offsets,
    xxh64,
)
from twinsift.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    estimate_block_count,
    assign_buckets,
    pack_by_target,
    build_bucket_requests,
    restore_keys,
    truncate_keys,
)
from twinsift.llm.texts import (
    LOWERCASE_TABLE,
    TextArray,
    WordBatch,
    as_bytes,
    corpus,
    iter_slices,
)
from twinsift.operators.relational import skew_safe_join, union_all
from twinsift.runtime import materialize

MAX_BROADCAST_FILTER_BYTES = 96 << 20
MAX_BROADCAST_TOKENS = 1 << 20
PROBE_WAVES = 3
# A key is frequent if it occurs at least twice overall and once per this many training blocks.
BLOCKS_PER_OCCURRENCE = 4
# These sentinels contain spaces, so they cannot match a real token.
START, END = (
    xxhash.xxh64_intdigest(name) for name in (b"start of text", b"end of text")
)
# Heaps' law: a context seen c times has about FACTOR * c ** POWER distinct successors. The factor
# is tuned on held-out likelihood.
SUCCESSOR_FACTOR, SUCCESSOR_POWER = 6.0, 0.7

PARTIAL_COUNTS_SCHEMA = (
    "bucket int, tokens array<bigint>, grams array<int>, counts array<int>"
)
SEGMENTS_SCHEMA = (
    "bucket int, tokens array<bigint>, counts array<bigint>, cells array<bigint>,"
    " frequent array<bigint>, levels array<tinyint>"
)
PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, digest bigint, n_tokens bigint, n_known bigint, log_counts double,"
    " score double, rare array<bigint>"
)

LevelReader = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _FilterLayout:
    """Defines which n-grams the filter stores and how their hashes map to keys."""

    order: int
    min_count: int
    buckets: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return truncate_keys(hashes, self.buckets)


class _TokenBatch:
    """Token hashes for a batch of texts, with each text wrapped in start and end tokens."""

    def __init__(self, texts: TextArray):
        words = WordBatch(texts, LOWERCASE_TABLE)
        self.offsets = sizes_to_offsets(words.counts + 2)
        self.places = np.arange(self.offsets[-1]) - np.repeat(
            self.offsets[:-1], words.counts + 2
        )
        self.hashes = np.where(self.places == 0, np.uint64(START), np.uint64(END))
        self.hashes[np.arange(len(words)) + 2 * words.text_numbers() + 1] = (
            words.hashes()
        )

    def grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 2 to ``order``, yield the hash of the n-gram ending at each token and
        a mask of the n-grams that lie within a single text."""
        ngrams = self.hashes
        for context_length in range(1, order):
            ngrams = mixed(combine_hashes(np.roll(ngrams, 1), self.hashes))
            yield ngrams, self.places >= context_length

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token ``values`` for each text, excluding the start token."""
        return np.add.reduceat(np.where(self.places > 0, values, 0), self.offsets[:-1])


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted n-gram model. ``segments`` has one row per bucket, containing exact token counts,
    the Bloom filter segment and precomputed levels for frequent keys."""

    segments: DataFrame
    layout: _FilterLayout
    train_tokens: int
    distinct_tokens: int
    common_from: int
    frequent_bytes: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, min_count: int = 1
    ) -> BloomLanguageModel:
        """Count all n-grams up to ``order`` in ``docs``, including duplicate rows.

        The filter's lowest level represents a count of 1 for unigrams and ``min_count`` for
        longer n-grams, so by default every observed n-gram is stored.
        """
        layout = _FilterLayout(order, min_count, estimate_block_count(docs))
        partial_counts = (
            corpus(docs)
            .select("text")
            .mapInArrow(
                lambda batches: _compute_partial_counts(batches, layout),
                PARTIAL_COUNTS_SCHEMA,
            )
        )
        buckets = partial_counts.repartitionById(layout.buckets, "bucket").groupBy(
            "bucket"
        )
        segments = materialize(
            buckets.applyInArrow(
                lambda rows: _build_segment(rows, layout), SEGMENTS_SCHEMA
            )
        )
        histogram = (
            _extract_vocabulary(segments)
            .groupBy(floor(log2("count")))
            .agg(F.min("count"), count("*"), F.sum("count"))
        )
        n_tokens = 0
        vocab_size = 0
        min_common_count = np.iinfo(np.int64).max
        for _, bin_min, bin_size, bin_total in sorted(
            histogram.collect(), reverse=True
        ):
            n_tokens = n_tokens + bin_total
            vocab_size = vocab_size + bin_size
            min_common_count = (
                bin_min if vocab_size <= MAX_BROADCAST_TOKENS else min_common_count
            )
        n_frequent = segments.agg(F.sum(size("frequent"))).first()[0] or 0
        return cls(
            segments, layout, n_tokens, vocab_size, min_common_count, 9 * n_frequent
        )

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``n_known`` counts tokens seen in training. ``base_score`` and ``score`` are the text's
        log10 probability under the add-one unigram baseline and the n-gram model, respectively.
        Null or blank text is a single end token. Both scores are 0 if the training set was empty.
        """
        sc = docs.sparkSession.sparkContext
        is_common = col("count") >= self.common_from
        common_counts = (
            _extract_vocabulary(self.segments)
            .filter(is_common)
            .toArrow()
            .sort_by("token")
        )
        scorer = _Scorer(
            self.layout,
            self.train_tokens + self.distinct_tokens + 1,
            sc.broadcast(tuple(map(np.asarray, common_counts))),
            sc.broadcast(self._frequent_levels()),
        )
        partial_scores = self._probe_in_waves(docs, scorer)
        totals = _join_rare_token_counts(
            partial_scores, _extract_vocabulary(self.segments).filter(~is_common)
        )
        base_score = col("log_counts") - col("n_tokens") * math.log10(
            scorer.denominator
        )
        return totals.select(
            "doc_id", "n_tokens", "n_known", base_score.alias("base_score"), "score"
        )

    def _frequent_levels(self) -> tuple[np.ndarray, np.ndarray]:
        """Collect the sorted frequent keys and their levels, or none if too large to broadcast."""
        can_broadcast = self.frequent_bytes <= MAX_BROADCAST_FILTER_BYTES
        entries = self.segments.selectExpr("inline(arrays_zip(frequent, levels))")
        return tuple(
            map(
                np.asarray,
                entries.filter(lit(can_broadcast)).toArrow().sort_by("frequent"),
            )
        )

    def _probe_in_waves(self, docs: DataFrame, scorer: _Scorer) -> DataFrame:
        """Score the texts one shard at a time, keeping only each shard's scores on disk."""
        texts = corpus(docs)
        shard_id = pmod(F.hash("doc_id", "text"), PROBE_WAVES)
        shards = (texts.filter(shard_id == i) for i in range(PROBE_WAVES))
        return union_all(
            materialize(self._probe_segments(shard, scorer)) for shard in shards
        )

    def _probe_segments(self, docs: DataFrame, scorer: _Scorer) -> DataFrame:
        """Look up each block's distinct keys in the segments and score with the returned levels."""
        blocks, layout = Blocks(docs), self.layout

        def build_requests(block: pa.Table) -> pa.Table:
            keys = scorer.keys_to_probe(_TokenBatch(block["text"]))
            return build_bucket_requests(block, keys >> 32, keys=keys.astype(np.int32))

        def lookup_levels(bucket_requests: pa.Table, segment: pa.Table) -> pa.Table:
            cells = (
                get_list_values(segment["cells"])
                if len(segment)
                else np.zeros(1, np.int64)
            )
            keys = restore_keys(bucket_requests)
            levels = bloom.read_levels(
                cells, np.array([0, len(cells)]), keys % (1 << 32)
            )
            level_lists = to_list_array(
                levels, np.asarray(pc.list_value_length(bucket_requests["keys"]))
            )
            return bucket_requests.select(["block", "bucket"]).append_column(
                "levels", level_lists
            )

        requests, segments = (
            df.repartitionById(layout.buckets, "bucket").groupBy("bucket")
            for df in (
                blocks.apply(build_requests, "bucket int, keys array<int>, block int"),
                self.segments.select("bucket", "cells"),
            )
        )
        responses = requests.cogroup(segments).applyInArrow(
            lookup_levels, "block int, bucket int, levels array<tinyint>"
        )
        return blocks.apply_with(responses, scorer.score, PARTIAL_SCORES_SCHEMA)


@dataclass(frozen=True)
class _Scorer:
    """Scores texts on executors. Exact counts for rare tokens are joined in afterwards."""

    layout: _FilterLayout
    denominator: int
    common_tokens: Broadcast
    frequent_levels: Broadcast

    def keys_to_probe(self, tokens: _TokenBatch) -> np.ndarray:
        """Return a block's distinct keys that were not broadcast, in ascending order."""
        ngrams = [
            hashes[is_valid] for hashes, is_valid in tokens.grams(self.layout.order)
        ]
        keys = distinct(self.layout.keys(np.concatenate([tokens.hashes, *ngrams])))
        return np.delete(keys, lookup_sorted(keys, self.frequent_levels.value[0])[1])

    def score(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Score a block using the per-bucket levels returned for its ``keys_to_probe``."""
        tokens = _TokenBatch(block["text"])
        probed = self.keys_to_probe(tokens), get_list_values(
            responses.sort_by("bucket")["levels"]
        )

        def read_levels(keys: np.ndarray) -> np.ndarray:
            return _lookup_sorted(*probed, keys) + _lookup_sorted(
                *self.frequent_levels.value, keys
            )

        data, offsets = as_bytes(block["text"])
        token_groups = KeyGroups(tokens.hashes.view(np.int64))
        exact_counts = token_groups.spread(
            _lookup_sorted(*self.common_tokens.value, token_groups.keys)
        )
        is_rare = (exact_counts == 0) & (tokens.places > 0)
        levels = token_groups.spread(read_levels(self.layout.keys(token_groups.keys)))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "digest": xxh64(data, offsets[:-1], np.diff(offsets)).view(np.int64),
                "n_tokens": np.diff(tokens.offsets) - 1,
                "n_known": tokens.summed(exact_counts > 0),
                "log_counts": tokens.summed(np.log10(exact_counts + 1)),
                "score": tokens.summed(
                    np.log10(self._probabilities(tokens, levels, read_levels))
                ),
                "rare": to_list_array(
                    tokens.hashes[is_rare].view(np.int64), tokens.summed(is_rare)
                ),
            }
        )

    def _probabilities(
        self, tokens: _TokenBatch, levels: np.ndarray, read_levels: LevelReader
    ) -> np.ndarray:
        """Compute each token's conditional probability, interpolating from low to high order."""
        counts = bloom.dequantise_levels(levels, 1)
        probs = np.minimum((counts + 1) / self.denominator, 1)
        for ngrams, is_valid in tokens.grams(self.layout.order):
            context_counts = np.roll(counts, 1) * is_valid
            max_counts = np.minimum(context_counts, counts)
            candidates = np.flatnonzero(max_counts > self.layout.min_count / 2)
            groups = KeyGroups(self.layout.keys(ngrams[candidates]))
            estimates = bloom.dequantise_levels(
                groups.spread(read_levels(groups.keys)), self.layout.min_count
            )
            counts = np.zeros(len(ngrams))
            counts[candidates] = np.minimum(estimates, max_counts[candidates])
            n_successors = (
                SUCCESSOR_FACTOR * np.maximum(context_counts, 1) ** SUCCESSOR_POWER
            )
            probs = (counts + n_successors * probs) / (context_counts + n_successors)
        return probs


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch], layout: _FilterLayout
) -> Iterator[pa.RecordBatch]:
    """For each slice and bucket, yield one row of token counts and one row per n-gram order."""

    def with_null_column(
        table: pa.Table, index: int, name: str, value_type: pa.DataType
    ) -> list[pa.RecordBatch]:
        nulls = pa.nulls(len(table), pa.list_(value_type))
        return table.add_column(index, name, nulls).to_batches()

    for batch in batches:
        for row_slice in iter_slices(batch["text"], BLOCK_BYTES):
            tokens = _TokenBatch(batch["text"][row_slice])
            keys, counts = _count_unique(tokens.hashes.view(np.int64))
            bucket_counts = pack_by_target(
                "bucket",
                assign_buckets(keys, layout.buckets),
                tokens=keys,
                counts=counts,
            )
            yield from with_null_column(bucket_counts, 2, "grams", pa.int32())
            for ngrams, is_valid in tokens.grams(layout.order):
                keys, counts = _count_unique(layout.keys(ngrams[is_valid]))
                bucket_counts = pack_by_target(
                    "bucket", keys >> 32, grams=keys.astype(np.int32), counts=counts
                )
                yield from with_null_column(bucket_counts, 1, "tokens", pa.int64())


def _count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(values, return_counts=True)
    return keys, counts.astype(np.int32)


def _build_segment(partial_counts: pa.Table, layout: _FilterLayout) -> pa.Table:
    def sum_counts(key_col: str) -> tuple[np.ndarray, np.ndarray]:
        rows = partial_counts.filter(partial_counts[key_col].is_valid())
        groups = KeyGroups(get_list_values(rows[key_col]))
        return groups.keys, groups.fold(
            np.add, get_list_values(rows["counts"]).astype(np.int64)
        )

    (tokens, counts), (ngrams, ngram_counts) = sum_counts("tokens"), sum_counts("grams")
    levels = np.append(
        bloom.quantise_counts(counts, 1),
        bloom.quantise_counts(ngram_counts, layout.min_count),
    )
    keys = np.append(tokens, ngrams)
    bucket = partial_counts["bucket"][:1]
    cells = bloom.build_segment(keys, levels)
    is_frequent = np.append(counts, ngram_counts) >= max(
        2, layout.buckets / BLOCKS_PER_OCCURRENCE
    )
    frequent_keys = distinct(keys[is_frequent] % (1 << 32))
    arrays = {
        "tokens": tokens,
        "counts": counts,
        "cells": cells,
        "frequent": bucket[0].as_py() << 32 | frequent_keys,
        "levels": bloom.read_levels(cells, np.array([0, len(cells)]), frequent_keys),
    }
    list_columns = {
        name: to_list_array(values, [len(values)]) for name, values in arrays.items()
    }
    return pa.table({"bucket": bucket, **list_columns})


def _extract_vocabulary(segments: DataFrame) -> DataFrame:
    counts = segments.selectExpr("inline(arrays_zip(tokens, counts)) AS (token, count)")
    return counts.filter(col("token") != int(np.uint64(START).view(np.int64)))


def _lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up ``keys`` in ``sorted_keys`` and return the matching ``values``, or 0 if missing."""
    is_found, indices = lookup_sorted(sorted_keys, keys)
    result = np.zeros(len(keys), values.dtype)
    result[is_found] = values[indices]
    return result


def _join_rare_token_counts(
    partial_scores: DataFrame, rare_counts: DataFrame
) -> DataFrame:
    """Join in exact counts for rare tokens. Common tokens were broadcast and skip the join.

    A document's metrics are stored on its first exploded row, which is its only row if it has no
    rare tokens. Duplicate input rows are aggregated together, so the sums are divided by the
    number of copies and the output row is emitted once per copy.
    """
    metric_cols = ("n_tokens", "n_known", "log_counts", "score")
    exploded = partial_scores.selectExpr(
        "*", "posexplode_outer(rare) AS (place, token)"
    ).selectExpr(
        "doc_id",
        "digest",
        "coalesce(token, xxhash64(digest, doc_id)) AS token",
        f"if(place > 0, NULL, struct({', '.join(metric_cols)})) AS own",
    )
    totals = (
        skew_safe_join(exploded, rare_counts, ["token"], "left")
        .withColumn("log_count", expr("log10(coalesce(count, 0) + 1)"))
        .groupBy("doc_id", "digest")
        .agg(
            expr("max(own.n_tokens) AS n_tokens"),
            expr("max(own.n_known) + count(count) div count(own) AS n_known"),
            expr("max(own.log_counts) + sum(log_count) / count(own) AS log_counts"),
            expr("max(own.score) AS score"),
            expr("count(own) AS copies"),
        )
    )
    return totals.withColumn("copies", expr("explode(sequence(1, copies))"))
