"""Prefilter wide rows with a Bloom filter on their keys, to shuffle only those that may match."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from twinsift.runtime import materialize

# Maximum number of 64-bit words in a filter, regardless of how many keys it holds.
FILTER_WORDS = 2**19
# Minimum row count at which the extra pass over the keys is worth its cost.
FILTERED_FROM = 50_000


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter with a single hash function.

    It has no false negatives, and its false positive rate grows as it fills up.
    """

    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        """Build a filter from the values in a single-column DataFrame."""
        word_index, bit_mask = _bit_position(col(*keys.columns))
        words = keys.groupBy(word_index.alias("filter_word")).agg(
            bit_or(bit_mask).alias("filter_bits")
        )
        return cls(broadcast(materialize(words)))

    def passing(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter."""
        return rows.join(self.words, _is_bit_set(key), "left_semi")

    def failing(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the filter."""
        return rows.join(self.words, _is_bit_set(key), "left_anti")


def should_use_key_filter(row_count: int) -> bool:
    """Return whether a table is large enough to justify an extra pass over its keys."""
    return row_count >= FILTERED_FROM


def split_by_group_size(
    rows: DataFrame, group_columns: Sequence[str], size: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into small groups (at most ``size`` rows) and the rest, keeping groups intact.

    Bloom filter false positives may put some small groups in the second DataFrame. Only a hash of
    each group key is shuffled.
    """
    group_hash = xxhash64(*group_columns)
    counts = rows.groupBy(group_hash.alias("group")).count()
    large_group_filter = KeyFilter.of(counts.filter(f"count > {size}").select("group"))
    return large_group_filter.failing(rows, group_hash), large_group_filter.passing(
        rows, group_hash
    )


def exclude_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` with the single-column DataFrame ``keys``, casting ``key`` to its type.

    For large tables, only the rows that pass a Bloom filter of ``keys`` are shuffled.
    """
    key = key.cast(keys.schema[0].dataType)
    excluded_keys = keys.toDF("unwanted_key")
    is_excluded = key == col("unwanted_key")
    if not should_use_key_filter(rows.count()):
        return rows.join(excluded_keys, is_excluded, "left_anti")
    key_filter = KeyFilter.of(excluded_keys)
    false_positives = key_filter.passing(rows, key).join(
        excluded_keys, is_excluded, "left_anti"
    )
    return key_filter.failing(rows, key).union(false_positives)


def _bit_position(key: Column | str) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftright(key_hash, 6).bitwiseAND(FILTER_WORDS - 1), bit_mask


def _is_bit_set(key: Column | str) -> Column:
    word_index, bit_mask = _bit_position(key)
    return (word_index == col("filter_word")) & (
        bit_mask.bitwiseAND(col("filter_bits")) != 0
    )
