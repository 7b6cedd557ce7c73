"""Remove word sequences that occur in an earlier document, using difference-cover sampling.

A set of residues is a difference cover of a period if every residue is the difference of two of
its members. For any two copies of a passage, some shift smaller than the period therefore moves
both start positions into the cover. It is enough to hash the *anchors*, the n-grams that start at
cover positions, because every duplicate window shares an anchor with its copy at the same offset.
Only anchors that occur in at least two documents are extended to their surrounding windows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from twinsift.llm.arrays import (
    KeyGroups,
    get_list_values,
    sizes_to_offsets,
    dilate_mask,
)
from twinsift.llm.blocks import (
    Blocks,
    assign_buckets,
    build_bucket_requests,
    restore_keys,
    truncate_keys,
)
from twinsift.llm.texts import WordBatch, hash_ngrams, precedence, iter_slices

# Perfect difference sets: the smallest possible covers of these periods.
PERFECT_DIFFERENCE_COVERS = {
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover modulo ``period`` with at most about ``2 * sqrt(period)`` residues."""
    step = math.isqrt(period - 1) + 1
    residues = {
        *range(step),
        *(multiple % period for multiple in range(step, period + step, step)),
    }
    return PERFECT_DIFFERENCE_COVERS.get(period, tuple(sorted(residues)))


def remove_repeated_words(
    docs: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the
    original input and never span documents. Repeats within a single ``doc_id`` do not count as
    duplicates. A larger ``period`` hashes fewer, shorter anchors without changing the result.
    Windows match if both their 64-bit hash and an independently hashed bucket are equal, so the
    false positive rate stays near 1e-13 per window at any corpus size.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by single
    spaces) for each row. A null or blank text has no words, and a null ``doc_id`` sorts last.
    """
    if not 1 <= period <= window:
        raise ValueError("The period must lie between 1 and the window length.")
    blocks = Blocks(docs)
    search = _RepeatedWordSearch(window, period, blocks.count)
    shared_anchors_df = blocks.answers(
        blocks.apply(search.ask_anchors, "bucket int, keys array<int>, block int")
    )
    window_requests_df = blocks.apply_with(
        shared_anchors_df,
        search.ask_windows,
        "bucket int, keys array<bigint>, first_docs array<bigint>, block int",
    )
    shared_windows_df = blocks.answers(window_requests_df, first_docs=np.minimum)
    return blocks.apply_with(
        shared_windows_df.unionByName(
            shared_anchors_df.withColumn("first_docs", lit(None))
        ),
        search.cut,
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )


@dataclass(frozen=True)
class _BlockWords:
    """Per-word arrays for a block: hash, document, and whether an anchor or window starts there."""

    hashes: np.ndarray
    docs: np.ndarray
    begins_anchor: np.ndarray
    begins_window: np.ndarray


@dataclass(frozen=True)
class _RepeatedWordSearch:
    """The three passes over a block: look up anchors, look up windows, and remove duplicates."""

    window: int
    period: int
    buckets: int

    @property
    def anchor_length(self) -> int:
        return self.window - self.period + 1

    def ask_anchors(self, block: pa.Table) -> pa.Table:
        keys = self._anchors(self._read(block)).keys
        return build_bucket_requests(block, keys >> 32, keys=keys.astype(np.int32))

    def ask_windows(self, block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        words = self._read(block)
        starts, windows = self._extended(words, shared_anchors)
        bucket_hashes = windows.fold(
            np.minimum, hash_ngrams(words.hashes, starts, self.window, seed=2)
        )
        first_docs = windows.fold(np.minimum, words.docs[starts])
        buckets = assign_buckets(bucket_hashes, self.buckets)
        return build_bucket_requests(
            block, buckets, keys=windows.keys, first_docs=first_docs
        )

    def cut(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        is_removed = dilate_mask(self._repeats(block, responses), self.window)
        words = WordBatch(block["text"])
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(sizes_to_offsets(is_removed)[words.offsets]),
                "text": words.joined(~is_removed),
            }
        )

    def _repeats(self, block: pa.Table, responses: pa.Table) -> np.ndarray:
        """Return a mask of the words that start a window also found in an earlier document."""
        words = self._read(block)
        starts, windows = self._extended(
            words, responses.filter(pc.field("first_docs").is_null())
        )
        shared_windows = responses.filter(pc.field("first_docs").is_valid())
        first_docs = windows.fold(np.minimum, words.docs[starts])
        matched_indices = np.searchsorted(
            windows.keys, get_list_values(shared_windows["keys"])
        )
        first_docs[matched_indices] = get_list_values(shared_windows["first_docs"])
        is_duplicate = np.zeros(len(words.docs), bool)
        is_duplicate[starts] = windows.spread(first_docs) < words.docs[starts]
        return is_duplicate

    def _read(self, block: pa.Table) -> _BlockWords:
        in_cover = np.isin(np.arange(self.period), difference_cover(self.period))
        chunks = []
        for row_slice in iter_slices(block["text"]):
            words = WordBatch(block["text"][row_slice])
            docs = np.repeat(precedence(block["doc_id"][row_slice]), words.counts)
            remaining = words.remaining()
            begins_anchor = in_cover[words.places() % self.period] & (
                remaining >= self.anchor_length
            )
            chunks.append(
                (words.hashes(), docs, begins_anchor, remaining >= self.window)
            )
        return _BlockWords(*map(np.concatenate, zip(*chunks)))

    def _anchors(self, words: _BlockWords) -> KeyGroups:
        starts = np.flatnonzero(words.begins_anchor)
        hashes = hash_ngrams(words.hashes, starts, self.anchor_length)
        return KeyGroups(truncate_keys(hashes, self.buckets))

    def _extended(
        self, words: _BlockWords, shared_anchors: pa.Table
    ) -> tuple[np.ndarray, KeyGroups]:
        """Return the starts and grouped hashes of windows with an anchor shared between documents."""
        anchors = self._anchors(words)
        docs = words.docs[words.begins_anchor]
        is_shared = anchors.fold(np.minimum, docs) < anchors.fold(np.maximum, docs)
        is_shared[np.searchsorted(anchors.keys, restore_keys(shared_anchors))] = True
        begins_shared_anchor = np.zeros(len(words.docs), bool)
        begins_shared_anchor[words.begins_anchor] = anchors.spread(is_shared)
        contains_shared_anchor = dilate_mask(begins_shared_anchor[::-1], self.period)[
            ::-1
        ]
        starts = np.flatnonzero(contains_shared_anchor & words.begins_window)
        return starts, KeyGroups(
            hash_ngrams(words.hashes, starts, self.window).view(np.int64)
        )
