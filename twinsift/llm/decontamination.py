"""Find documents that contain a benchmark item, whether verbatim, edited or loosely paraphrased.

Rare n-grams from the items are used as seeds to join passages to items. Each passage with a seed
hit is then scored against the item by word-level Smith-Waterman alignment. Word comparison ignores
ASCII case and punctuation.

An n-gram is rare if its *words* are unlikely to co-occur by chance, based on their frequencies in
the whole corpus. The n-gram's own frequency is not used, so an item that leaked into many documents
keeps its seeds. A template prefix or suffix shared by many items produces no seeds, because it
would join every document that quotes it to all of those items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from twinsift.functions.arrays import lookup_sorted
from twinsift.llm.arrays import (
    KeyGroups,
    distinct,
    concat_ranges,
    find_run_starts,
    dilate_mask,
)
from twinsift.llm.blocks import summed
from twinsift.llm.texts import (
    ROW_BYTES,
    NO_PUNCTUATION_TABLE,
    WordBatch,
    corpus,
    hash_ngrams,
    iter_slices,
)
from twinsift.operators.relational import union_all

ITEM_BYTES_PER_PASS = 8 << 20
SEARCH_BATCH_SIZE = 2 << 20
SEED_LENGTHS = (2, 3, 4)
MATCH, PENALTY = 2, 1
UNKNOWN_WORD_ID = -1


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds that decide whether a passage matches a benchmark item.

    An alignment scores +2 per matching word and -1 per substituted, inserted or deleted word. A
    passage matches if it reaches ``min_score`` times the item's perfect score, or the score of
    ``enough_words`` verbatim words. Scores below that of ``min_words`` verbatim words are treated
    as chance, so shorter items never match. A seed has at least ``seed_bits`` of surprisal, or is a
    maximum-length n-gram in the rarer half of its item's n-grams. Text shared by at least
    ``template_items`` distinct items has zero surprisal, unless it makes up half or more of the
    item.
    """

    min_score: float = 0.5
    enough_words: int = 13
    min_words: int = 6
    seed_bits: float = 26.0
    template_items: int = 20


def find_benchmark_matches(
    docs: DataFrame, benchmark_df: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Find passages in ``docs`` that match an item in ``benchmark_df`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``score`` (1 for a full verbatim match) and ``end_word``, the
    number of document words up to the end of the passage. Null and empty texts on either side never
    match; duplicate documents produce duplicate matches. The corpus is never shuffled: the items
    are broadcast, in as many passes as their measured size requires.
    """
    items_df = (
        benchmark_df.filter("text IS NOT NULL").select("item_id", "text").distinct()
    )
    total_bytes = items_df.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    num_passes = max(1, math.ceil(total_bytes / ITEM_BYTES_PER_PASS))
    shard_id = pmod(xxhash64("item_id", "text"), num_passes)
    shards = (items_df.filter(shard_id == i) for i in range(num_passes))
    return union_all(
        _find_matches(corpus(docs), shard_df, items_df, criteria) for shard_df in shards
    )


def build_contamination_report(
    docs: DataFrame, benchmark_df: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_passages`` and the best match's ``item_id`` and
    ``score`` (null and 0 if none) for each row. Rows with the same ``doc_id`` get the same result.
    """
    matches_df = find_benchmark_matches(docs, benchmark_df, criteria).withColumn(
        "rows", lit(0)
    )
    doc_rows_df = corpus(docs).select("doc_id", lit(1).alias("rows"))
    report_df = (
        matches_df.unionByName(doc_rows_df, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            expr("count(score) > 0 AS contaminated"),
            expr("count(score) AS n_passages"),
            expr(
                "min(struct(-score, item_id)) FILTER (WHERE rows = 0).item_id AS item_id"
            ),
            expr("coalesce(max(score), 0) AS score"),
            expr("sum(rows) AS rows"),
        )
    )
    return report_df.withColumn("rows", expr("explode(sequence(1, rows))")).drop("rows")


def decontaminate(
    docs: DataFrame, benchmark_df: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a benchmark match, preserving all columns. Rows with a null
    ``doc_id`` are indistinguishable, so all of them are dropped if any one matches."""
    contaminated_df = find_benchmark_matches(docs, benchmark_df, criteria).select(
        "doc_id"
    )
    return docs.join(
        contaminated_df,
        docs["doc_id"].eqNullSafe(contaminated_df["doc_id"]),
        "left_anti",
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best Smith-Waterman score of two word sequences and its end in ``passage``."""
    gap_penalties = PENALTY * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best_scores = np.zeros_like(gap_penalties)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, -PENALTY)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - PENALTY), 0)
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def _find_matches(
    docs: DataFrame, shard_df: DataFrame, items_df: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Search the corpus for the items in ``shard_df``, one shard of the full ``items_df``."""
    sc = docs.sparkSession.sparkContext
    shard_table = shard_df.toArrow()
    words = WordBatch(shard_table["text"], NO_PUNCTUATION_TABLE)
    encoded = words.spelled().dictionary_encode()
    codes = np.asarray(encoded.indices, np.int64)
    surprisal = _compute_word_surprisal(docs, encoded.dictionary)[codes]
    surprisal[_find_template_words(words, items_df, criteria.template_items)] = 0
    seeds = _select_seeds(words, codes, surprisal, criteria.seed_bits)
    index_bc = sc.broadcast(
        (shard_table["item_id"], encoded.dictionary, codes, words.offsets, *seeds)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _SeedIndex(*index_bc.value, criteria)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], SEARCH_BATCH_SIZE):
                yield from index.matches(batch[row_slice]).to_batches()

    schema = StructType([docs.schema["doc_id"], items_df.schema["item_id"]])
    return docs.mapInArrow(
        search_partition, schema.add("score", "double").add("end_word", "long")
    )


def _encode_words(words: WordBatch, vocabulary: pa.Array) -> np.ndarray:
    return np.asarray(
        pc.index_in(words.spelled(), vocabulary).fill_null(UNKNOWN_WORD_ID), np.int64
    )


def _compute_word_surprisal(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each vocabulary word's surprisal in bits from its frequency in the corpus."""
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    size = len(vocabulary) + 1

    def count_words(batch: pa.RecordBatch) -> np.ndarray:
        texts = batch["text"]
        chunks = (
            WordBatch(texts[rows], NO_PUNCTUATION_TABLE)
            for rows in iter_slices(texts, SEARCH_BATCH_SIZE)
        )
        return sum(
            np.bincount(_encode_words(chunk, vocabulary_bc.value) + 1, minlength=size)
            for chunk in chunks
        )

    counts = summed(docs.select("text"), count_words, size) + 1
    return np.log2(counts.sum() / counts[1:])


def _find_template_words(
    shard_words: WordBatch, items_df: DataFrame, min_items: int
) -> np.ndarray:
    """Flag the ``shard_words`` that belong to a template, using n-gram counts over all items."""
    ngram_starts, ngram_hashes = _hash_longest_ngrams(shard_words)
    ngram_groups = KeyGroups(ngram_hashes)
    ngrams_bc = items_df.sparkSession.sparkContext.broadcast(ngram_groups.keys)
    size = len(ngram_groups.keys)

    def count_items_per_ngram(item_words: WordBatch) -> np.ndarray:
        starts, hashes = _hash_longest_ngrams(item_words)
        is_known, ngram_indices = lookup_sorted(ngrams_bc.value, hashes)
        ngram_item_pairs = distinct(
            ngram_indices << 32 | item_words.text_numbers()[starts[is_known]]
        )
        return np.bincount(ngram_item_pairs >> 32, minlength=size)

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        texts = batch["text"]
        return sum(
            count_items_per_ngram(WordBatch(texts[rows], NO_PUNCTUATION_TABLE))
            for rows in iter_slices(texts)
        )

    is_template_start = np.zeros(len(shard_words), bool)
    item_counts = summed(items_df.select("text").distinct(), count_batch, size)
    is_template_start[ngram_starts] = ngram_groups.spread(item_counts >= min_items)
    is_template = dilate_mask(is_template_start, SEED_LENGTHS[-1])
    item_indices = shard_words.text_numbers()
    return (
        is_template
        & (
            2 * np.bincount(item_indices, is_template, len(shard_words.counts))
            < shard_words.counts
        )[item_indices]
    )


def _hash_longest_ngrams(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    ngram_starts = np.flatnonzero(words.remaining() >= SEED_LENGTHS[-1])
    return ngram_starts, hash_ngrams(
        words.hashes(), ngram_starts, SEED_LENGTHS[-1]
    ).view(np.int64)


def _select_seeds(
    item_words: WordBatch, codes: np.ndarray, surprisal: np.ndarray, seed_bits: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the rare n-grams in ascending order, and their start positions."""
    prefix_sums = np.append(0, np.cumsum(surprisal))
    remaining = item_words.remaining()
    hashes, starts = [], []
    for length in SEED_LENGTHS:
        ngram_starts = np.flatnonzero(remaining >= length)
        ngram_surprisal = prefix_sums[ngram_starts + length] - prefix_sums[ngram_starts]
        is_rare = ngram_surprisal >= seed_bits
        if length == SEED_LENGTHS[-1]:
            rarity_order = np.lexsort(
                (-ngram_surprisal.round(3), item_words.text_numbers()[ngram_starts])
            )
            is_rare[rarity_order] |= (
                item_words.places()[ngram_starts] <= remaining[ngram_starts] - length
            )
        hashes.append(hash_ngrams(codes.view(np.uint64), ngram_starts[is_rare], length))
        starts.append(ngram_starts[is_rare])
    hashes = np.concatenate(hashes)
    starts = np.concatenate(starts)
    order = np.argsort(hashes)
    return hashes[order], starts[order]


@dataclass
class _SeedIndex:
    """Seed n-gram index over one shard of dictionary-encoded benchmark items."""

    item_ids: pa.ChunkedArray
    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    seeds: np.ndarray
    seed_starts: np.ndarray
    criteria: MatchCriteria

    def __post_init__(self):
        prefix_bits = len(self.seeds).bit_length() + 4
        self._shift = 64 - prefix_bits
        self._may_be_seed = np.zeros(1 << prefix_bits, bool)
        self._may_be_seed[self.seeds >> self._shift] = True

    def matches(self, docs: pa.RecordBatch) -> pa.Table:
        words = WordBatch(docs["text"], NO_PUNCTUATION_TABLE)
        codes = _encode_words(words, self.vocabulary)
        results = []
        for row, item, start, end in self._passages(words, *self._hits(words, codes)):
            item_codes = self.codes[self.offsets[item] : self.offsets[item + 1]]
            score, match_end = align(item_codes, codes[start:end])
            required_words = min(
                self.criteria.min_score * len(item_codes), self.criteria.enough_words
            )
            if score >= MATCH * max(required_words, self.criteria.min_words):
                results.append(
                    (row, item, score, start + match_end - words.offsets[row])
                )
        rows, items, scores, ends = np.array(results, np.int64).reshape(-1, 4).T
        return pa.table(
            {
                "doc_id": docs["doc_id"].take(rows),
                "item_id": self.item_ids.take(items),
                "score": scores
                / (MATCH * (self.offsets[items + 1] - self.offsets[items])),
                "end_word": ends,
            }
        )

    def _hits(
        self, words: WordBatch, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of document and item word positions at which the same seed starts."""
        starts = np.flatnonzero(codes != UNKNOWN_WORD_ID)
        remaining = words.remaining()
        doc_positions, item_positions = [], []
        for length in SEED_LENGTHS:
            starts = starts[remaining[starts] >= length]
            starts = starts[codes[starts + length - 1] != UNKNOWN_WORD_ID]
            hashes = hash_ngrams(codes.view(np.uint64), starts, length)
            is_candidate = self._may_be_seed[hashes >> self._shift]
            low, high = (
                self.seeds.searchsorted(hashes[is_candidate], side)
                for side in ("left", "right")
            )
            doc_positions.append(np.repeat(starts[is_candidate], high - low))
            item_positions.append(self.seed_starts[concat_ranges(low, high - low)])
        return np.concatenate(doc_positions), np.concatenate(item_positions)

    def _passages(
        self, words: WordBatch, doc_positions: np.ndarray, item_positions: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return the candidate span around each seed hit, padded to allow for inserted words.
        Overlapping spans for the same item are merged."""
        rows = np.searchsorted(words.offsets, doc_positions, "right") - 1
        items = np.searchsorted(self.offsets, item_positions, "right") - 1
        words_before = item_positions - self.offsets[items]
        words_after = self.offsets[items + 1] - item_positions
        padding = words_before + words_after
        starts = np.maximum(doc_positions - words_before - padding, words.offsets[rows])
        ends = np.minimum(
            doc_positions + words_after + padding, words.offsets[rows + 1]
        )
        order = np.lexsort((ends, starts, items))
        rows = rows[order]
        items = items[order]
        starts = starts[order]
        ends = ends[order]
        run_starts = find_run_starts(items, rows, np.cumsum(starts > np.roll(ends, 1)))
        return zip(
            rows[run_starts],
            items[run_starts],
            starts[run_starts],
            np.maximum.reduceat(ends, run_starts),
        )
