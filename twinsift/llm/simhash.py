"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from twinsift.llm.arrays import sizes_to_offsets, concat_ranges, xxh64
from twinsift.llm.components import find_component_roots
from twinsift.llm.hamming import find_spanning_edges
from twinsift.llm.texts import (
    LOWERCASE_TABLE,
    WordBatch,
    corpus,
    map_texts,
    unique_column_name,
)
from twinsift.operators.relational import top_n_per_group, skew_safe_join
from twinsift.runtime import materialize


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash fingerprint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are word
    n-grams, split on ASCII whitespace with A-Z lowercased, and repeated shingles count each time.
    A text with fewer than ``shingle_words`` words is a single shingle. A null or blank text has
    fingerprint 0.
    """
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint", text
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if
    every id in the component is null.

    The search is exact and processes each distinct fingerprint once, however many documents share
    it. Texts without words are grouped like any other.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all columns.

    Ties between rows with the same ``doc_id`` and ``text`` are broken arbitrarily.
    """
    groups_df = _assign_groups(docs, shingle_words, max_distance)
    identity_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "rank")
    canonical_df = groups_df.filter("identity = first").select(
        col("identity").alias(identity_col)
    )
    matched_df = docs.withColumn(identity_col, _row_identity()).join(
        canonical_df, identity_col, "left_semi"
    )
    return top_n_per_group(matched_df, [identity_col], ["doc_id"], rank=rank_col).drop(
        identity_col, rank_col
    )


def _row_identity() -> Column:
    """Build a sortable row key from ``doc_id`` (nulls last) and a hash of the text."""
    return expr(
        "struct(doc_id IS NULL AS is_last, bigint(doc_id) AS doc_id,"
        " xxhash64(coalesce(string(text), '')) AS digest)"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's id, fingerprint, ``identity`` and its group's minimum identity (``first``)."""
    hashed_df = materialize(
        corpus(docs).select(
            _row_identity().alias("identity"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    roots_df = find_component_roots(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    )
    components_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components_df = components_df.withColumn("root", coalesce("root", "fingerprint"))
    canonical_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    groups_df = skew_safe_join(components_df.drop("first"), canonical_df, ["root"])
    return skew_safe_join(hashed_df, groups_df, ["fingerprint"]).select(
        "identity.doc_id", "*"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = WordBatch(texts, LOWERCASE_TABLE)
    has_words = words.counts > 0
    shingle_lengths = np.minimum(words.counts[has_words], shingle_words)
    shingle_counts = words.counts[has_words] - shingle_lengths + 1
    first_words = concat_ranges(words.offsets[:-1][has_words], shingle_counts)
    starts = words.starts[first_words]
    ends = words.starts[first_words + np.repeat(shingle_lengths, shingle_counts)] - 1
    hashes = xxh64(words.data, starts, ends - starts)
    offsets = sizes_to_offsets(shingle_counts)[:-1]
    majority_bits = np.zeros(len(shingle_counts), np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, offsets)
        majority_bits |= (2 * bit_counts > shingle_counts).astype(np.uint64) << bit
    fingerprints = np.zeros(len(texts), np.int64)
    fingerprints[has_words] = majority_bits.view(np.int64)
    return fingerprints
