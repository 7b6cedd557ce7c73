"""Corpus-wide aggregation over hashes that are too numerous to shuffle as one row each.

The corpus is partitioned into blocks of a few megabytes. Each block pre-aggregates its hashes and
sends them, packed into arrays, to their hash buckets. The buckets compute the final aggregates and
return them to the blocks. This limits skew: even a hash that makes up a third of the corpus reaches
its bucket only once per block. The texts are shuffled once regardless of how many passes read them,
because Spark reuses that shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from twinsift.functions.arrays import to_list_array, flatten_lists
from twinsift.llm.arrays import (
    LOW_32_BITS_MASK,
    KeyGroups,
    get_list_values,
    find_run_starts,
)
from twinsift.llm.texts import ROW_BYTES, corpus
from twinsift.runtime import get_total_cores

BLOCK_BYTES = 6 << 20


def estimate_block_count(docs: DataFrame) -> int:
    """Return the number of blocks needed for the measured corpus size, at least one per core."""
    total_bytes = (
        corpus(docs).agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    )
    return max(get_total_cores(docs.sparkSession), math.ceil(total_bytes / BLOCK_BYTES))


def summed(
    rows: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count`` to each batch and sum the resulting arrays, each of length ``size``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(count, batches), np.zeros(size, np.int64))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_sums_df = rows.mapInArrow(sum_partition, "cell bigint, count bigint")
    indices, sums = map(
        np.asarray, partial_sums_df.groupBy("cell").sum("count").toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[indices] = sums
    return totals


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each uniformly distributed 64-bit hash to a bucket using its upper 32 bits."""
    return ((hashes.view(np.uint64) >> 32) * num_buckets >> 32).view(np.int64)


def truncate_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace each hash's upper 32 bits with its bucket ID, so only the lower 32 need shuffling.

    The bucket count grows with the corpus, so about one key in 5,000 collides at any corpus size.
    """
    return (
        assign_buckets(hashes, num_buckets) << 32
        | hashes.view(np.int64) & LOW_32_BITS_MASK
    )


def restore_keys(rows: pa.Table) -> np.ndarray:
    """Rebuild truncated keys from each row's ``bucket`` (upper bits) and ``keys`` (lower bits)."""
    low_bits, row_indices, _ = flatten_lists(rows["keys"])
    return np.asarray(rows["bucket"], np.int64)[row_indices] << 32 | low_bits.astype(
        np.uint32
    )


def pack_by_target(name: str, targets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per target, keyed by column ``name``, with its values collected into arrays."""
    sort_keys = np.sort(targets.astype(np.int64) << 32 | np.arange(len(targets)))
    targets = sort_keys >> 32
    order = sort_keys & LOW_32_BITS_MASK
    group_starts = find_run_starts(targets)
    sizes = np.diff(group_starts, append=len(order))
    list_columns = {
        column: to_list_array(values[order], sizes)
        for column, values in columns.items()
    }
    return pa.table({name: targets[group_starts].astype(np.int32), **list_columns})


def build_bucket_requests(
    block: pa.Table, bucket_ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build a block's request rows: ``bucket``, one array per column, and the source ``block``."""
    rows = pack_by_target("bucket", bucket_ids, **columns)
    return rows.append_column("block", pa.repeat(block["block"][0], len(rows)))


def get_requesting_blocks(requests: pa.Table) -> np.ndarray:
    """Return the source block ID for each of the flattened ``keys`` in a bucket's requests."""
    return np.repeat(
        np.asarray(requests["block"]),
        np.asarray(pc.list_value_length(requests["keys"])),
    )


class Blocks:
    """A corpus partitioned into ``count`` blocks, each with the same row order on every pass."""

    def __init__(self, docs: DataFrame):
        self.count = estimate_block_count(docs)
        block_id = pmod(xxhash64("doc_id", "text"), self.count).cast("int")
        self._blocks = self._by_block(corpus(docs).withColumn("block", block_id))

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block, a table of ``doc_id``, ``text`` and ``block``."""
        return self._blocks.applyInArrow(lambda block: func(_sort_block(block)), schema)

    def apply_with(
        self,
        side_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``apply``, but ``func`` also receives the rows of ``side_df`` for that block."""
        cogrouped = self._blocks.cogroup(self._by_block(side_df))
        return cogrouped.applyInArrow(
            lambda block, side_rows: func(_sort_block(block), side_rows), schema
        )

    def answers(
        self,
        requests_df: DataFrame,
        decode_exprs: Mapping[str, Column] | None = None,
        **reducers: np.ufunc,
    ) -> DataFrame:
        """Return each block's ``keys`` that other blocks also sent, with the ``reducers`` columns
        aggregated across all blocks. For all other keys, the block's local values are final.

        ``decode_exprs`` is applied after the shuffle to decode columns sent in a compact form.
        """

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            keys = get_list_values(bucket["keys"])
            groups = KeyGroups(keys)
            is_shared = groups.spread(groups.sizes > 1)
            aggregates = {
                name: groups.spread(
                    groups.fold(reducer, get_list_values(bucket[name]))
                )[is_shared]
                for name, reducer in reducers.items()
            }
            rows = pack_by_target(
                "block",
                get_requesting_blocks(bucket)[is_shared],
                keys=keys[is_shared],
                **aggregates,
            )
            return rows.append_column(
                "bucket", pa.repeat(bucket["bucket"][0], len(rows))
            )

        shuffled_df = requests_df.repartitionById(self.count, "bucket").withColumns(
            dict(decode_exprs or {})
        )
        schema = shuffled_df.select("block", "keys", *reducers, "bucket").schema
        return shuffled_df.groupBy("bucket").applyInArrow(aggregate_bucket, schema)

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self.count, "block").groupBy("block")


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
