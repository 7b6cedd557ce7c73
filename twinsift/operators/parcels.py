"""Store and shuffle rows in bulk as *parcels*: batches serialized as one Arrow IPC stream each.

A parcel's ``address`` is the ID of its destination partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from twinsift.runtime import materialize

PARCEL_BYTES = 16 * 2**20


def store_parcels(rows: DataFrame) -> DataFrame:
    """Materialize each partition to shared storage as parcels, preserving row order."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            yield pa.record_batch({"parcel": [_serialize_table(table)]})

    return materialize(rows.mapInArrow(serialize_partition, "parcel binary"))


def paired(
    left: DataFrame,
    right: DataFrame,
    work: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Cross join the stored parcels of ``left`` and ``right`` and apply ``work`` to each pair.

    Each task reads one partition of each side directly from storage, so nothing is shuffled.
    """

    def process_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_parcel, right_parcel in zip(*batch.columns):
                yield from work(
                    _deserialize_table(left_parcel), _deserialize_table(right_parcel)
                )

    pairs = left.crossJoin(right.toDF("other_parcel").hint("shuffle_replicate_nl"))
    return pairs.mapInArrow(process_pairs, schema)


def store_parcels_by_address(rows: DataFrame, address: Column) -> DataFrame:
    """Materialize rows to shared storage as compressed parcels, each for a single ``address``."""
    return materialize(pack_parcels_by_address(rows, address))


def pack_parcels_by_address(rows: DataFrame, address: Column) -> DataFrame:
    """Serialize rows into compressed parcels, each for a single ``address``."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            groups = list(iter_runs(table.sort_by("address"), ["address"]))
            partition_ids = pa.array(
                [group["address"][0].as_py() for group in groups], pa.int32()
            )
            payloads = [
                _serialize_table(group.drop_columns("address"), "zstd")
                for group in groups
            ]
            yield pa.record_batch({"address": partition_ids, "parcel": payloads})

    return rows.withColumn("address", address).mapInArrow(
        serialize_partition, "address int, parcel binary"
    )


def apply_by_address(
    parcels_df: DataFrame,
    num_partitions: int,
    work: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Repartition parcels by ``address`` and apply ``work`` to all the rows of each partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if tables := [
            _deserialize_table(parcel)
            for batch in batches
            for parcel in batch["parcel"]
        ]:
            yield from work(pa.concat_tables(tables).combine_chunks()).to_batches()

    return parcels_df.repartitionById(num_partitions, "address").mapInArrow(
        process_partition, schema
    )


def keep_top_links(links: pa.Table, count: int) -> pa.Table:
    """Deduplicate links and keep each record's top ``count`` by score, with ties to the lower key."""
    group_keys = ["record_id", "entity_name"]
    best_first = [("search_score", "descending"), ("other_id", "ascending")]
    links = links.sort_by([(name, "ascending") for name in group_keys] + best_first)
    links = links.filter(run_start_mask(links, links.column_names))
    row_indices = np.arange(links.num_rows)
    group_starts = np.maximum.accumulate(
        row_indices * run_start_mask(links, group_keys)
    )
    return links.filter(row_indices - group_starts < count)


def iter_runs(rows: pa.Table, keys: Sequence[str]) -> Iterator[pa.Table]:
    """Split a non-empty table into runs of consecutive rows with equal ``keys``."""
    offsets = [*np.flatnonzero(run_start_mask(rows, keys)), rows.num_rows]
    return (rows[start:end] for start, end in zip(offsets, offsets[1:]))


def run_start_mask(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows in a non-empty table whose ``keys`` differ from the previous row."""
    key_changed = [
        np.asarray(pc.not_equal(rows[name][1:], rows[name][:-1])) for name in keys
    ]
    return np.append(True, np.any(key_changed, axis=0))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= PARCEL_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _serialize_table(rows: pa.Table, compression: str | None = None) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_table(parcel: pa.Scalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(parcel.as_buffer(), options=options).read_all()
