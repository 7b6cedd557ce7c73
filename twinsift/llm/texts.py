"""Utilities for reading corpus text and representing text batches as flat byte or word arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from twinsift.llm.arrays import (
    combine_hashes,
    mixed,
    sizes_to_offsets,
    find_run_starts,
    find_true_runs,
    xxh64,
)

TextArray = pa.Array | pa.ChunkedArray

SLICE_BYTES = 1 << 19
ROW_BYTES = 64
MAX_DOC_ID = np.iinfo(np.int64).max
SPACE = ord(" ")


def _make_translation_table(separators: str, lower_case: bool) -> bytes:
    upper, lower = (ascii_uppercase, ascii_lowercase) if lower_case else ("", "")
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


CASE_SENSITIVE_TABLE = _make_translation_table(whitespace, lower_case=False)
LOWERCASE_TABLE = _make_translation_table(whitespace, lower_case=True)
NO_PUNCTUATION_TABLE = _make_translation_table(
    whitespace + punctuation, lower_case=True
)


def corpus(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def precedence(doc_ids: TextArray) -> np.ndarray:
    """Return document IDs as sort keys, with nulls ordered last."""
    return np.asarray(doc_ids.fill_null(MAX_DOC_ID))


def iter_slices(texts: TextArray, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``slice_bytes`` bytes to limit intermediate array sizes."""
    row_sizes = np.asarray(pc.binary_length(texts).fill_null(0)) + ROW_BYTES
    slice_starts = find_run_starts(
        sizes_to_offsets(row_sizes)[:-1] // slice_bytes
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def map_texts(
    func: Callable[[pa.Array], np.ndarray],
    return_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` slice by slice to compute one number per text. Only the text leaves the JVM."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [func(texts[rows]) for rows in iter_slices(texts, slice_bytes)]
            )
        )

    column = col(text) if isinstance(text, str) else text
    return arrow_udf(apply_to_slices, return_type)(column.cast("string"))


def as_bytes(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    binary = _to_binary_array(texts)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``as_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class WordBatch:
    """A batch of texts tokenized into words, indexed consecutively across the batch.

    ``data`` holds every word followed by one space, and word ``i`` begins at ``starts[i]``.
    Text ``t`` has ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(
        self, texts: TextArray, translation_table: bytes = CASE_SENSITIVE_TABLE
    ):
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        raw, text_offsets = as_bytes(
            pc.binary_join_element_wise(_to_binary_array(texts), empty, space)
        )
        data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        keep_mask = data != SPACE
        starts, ends = find_true_runs(keep_mask)
        keep_mask[ends] = True
        self.data = data[keep_mask]
        self.starts = sizes_to_offsets(ends - starts + 1)
        self.offsets = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.offsets[:-1], self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each word."""
        return xxh64(self.data, self.starts[:-1], np.diff(self.starts) - 1)

    def spelled(self) -> pa.Array:
        """Return the words as a binary array, each with its trailing space."""
        return as_binary(self.data, self.starts)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text by joining the words selected by ``keep_mask`` with single spaces."""
        sizes = np.diff(self.starts)
        texts = as_binary(
            self.data[np.repeat(keep_mask, sizes)],
            sizes_to_offsets(sizes * keep_mask)[self.offsets],
        )
        return pc.ascii_rtrim(texts.view(pa.string()), " ")


def hash_ngrams(
    token_hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 1
) -> np.ndarray:
    """Hash the n-grams of ``length`` tokens that begin at the indices in ``starts``."""
    hashes = np.full(len(starts), seed, np.uint64)
    for offset in range(length):
        hashes = combine_hashes(hashes, token_hashes[offset:][starts])
    return mixed(hashes)


def _to_binary_array(texts: TextArray) -> pa.Array:
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    return binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary
