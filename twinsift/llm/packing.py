"""Tokenize documents and pack them into sequences whose lengths are powers of two.

Each document is split according to the binary representation of its length, and chunks of equal
length form a bucket (dataset decomposition; Pouransari et al., 2024). Each chunk is a complete
training sequence, so there is no padding and attention never crosses document boundaries.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from twinsift.llm.texts import (
    SPACE,
    WordBatch,
    as_binary,
    as_bytes,
    corpus,
    iter_slices,
)
from twinsift.operators.keys import with_row_number
from twinsift.runtime import materialize

TOKEN = np.dtype("<u4")
TOKENIZE_BATCH_BYTES = 4 << 20
WORDS_PER_CALL = 2_000
MAX_CACHED_WORDS = 1_000_000
CLAUSE_PUNCTUATION = ".,;:!?"

# Synthetic text used to check that word-by-word and full-text encoding produce the same token IDs.
TOKENIZER_PROBE_TEXT = "The Cat's  hat, isn't it?\tYES.\nNo!? a.b,c 12.5; x:y Éa, ﬁn (so), 汉字. \r\n\n end."


def tokenize(
    docs: DataFrame, tokenizer_file: str | Path, eos_token_id: int
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row: the token IDs followed by ``eos_token_id``,
    encoded as little-endian uint32. Null or empty text yields only ``eos_token_id``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    # Workers reuse broadcast values across tasks, so this dict acts as a per-worker cache.
    word_cache = sc.broadcast({})
    eos_bytes = np.array(eos_token_id, TOKEN).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _CachingEncoder(tokenizer_json.value, word_cache.value)
            for row_slice in iter_slices(batch["text"], TOKENIZE_BATCH_BYTES):
                ids = pc.binary_join_element_wise(
                    encoder.encode(batch["text"][row_slice]), eos_bytes, b""
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": ids}
                )

    return corpus(docs).mapInArrow(tokenize_batches, "doc_id bigint, ids binary")


def decompose(tokenized: DataFrame, max_length: int = 4096) -> DataFrame:
    """Split each row's ``ids`` into chunks of ``max_length``, then decreasing powers of two.

    Returns one row per chunk with ``doc_id``, ``doc_tokens``, ``start`` (token offset), ``length``
    and ``ids``. Each token belongs to exactly one chunk, and duplicate rows yield duplicate chunks.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two.")
    token_bytes = TOKEN.itemsize
    shorter_lengths = ", ".join(
        f"{max_length >> shift}L" for shift in range(1, max_length.bit_length())
    )
    chunks_expr = f"""concat(
        transform(
            array_repeat({max_length}L, int(doc_tokens div {max_length})),
            (size, number) -> struct(number * size AS start, size AS length)),
        transform(
            filter(array({shorter_lengths or "0L"}), size -> (doc_tokens & size) > 0),
            size -> struct(doc_tokens - doc_tokens % (2 * size) AS start, size AS length)))"""
    return (
        tokenized.selectExpr(
            "doc_id", "ids", f"length(ids) div {token_bytes} AS doc_tokens"
        )
        .selectExpr("*", f"inline({chunks_expr})")
        .selectExpr(
            "doc_id",
            "doc_tokens",
            "start",
            "length",
            f"substring(ids, int(start * {token_bytes} + 1), int(length * {token_bytes})) AS ids",
        )
    )


def assign_sequence_ids(chunks: DataFrame) -> DataFrame:
    """Add a zero-based ``sequence_id``, ordered by descending ``length``, then by ``doc_id`` and
    ``start``. All input columns are preserved."""
    with_sort_keys = materialize(chunks).selectExpr(
        "*", "0 AS _all", "-length AS _bucket"
    )
    numbered = with_row_number(
        with_sort_keys, "_all", ["_bucket", "doc_id", "start"], "_number"
    )
    return numbered.select(*chunks.columns, (col("_number") - 1).alias("sequence_id"))


def write_buckets(chunks: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``length``, without a shuffle. ``path`` must not exist."""
    chunks.write.partitionBy("length").parquet(path)


class _CachingEncoder:
    """Tokenizer wrapper that caches token IDs per word when doing so preserves the output.

    This holds for tokenizers that ignore case, drop whitespace and split punctuation from letters.
    Other tokenizers fall back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str, word_cache: dict[bytes, bytes]):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = word_cache
        probe = pa.array([TOKENIZER_PROBE_TEXT])
        self._splits_at_words = self._by_word(probe) == self._whole(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._by_word(texts) if self._splits_at_words else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._ids(texts.to_pylist()), pa.binary())

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words = WordBatch(_separate_punctuation(texts))
        dict_encoded = words.spelled().dictionary_encode()
        trimmed = pc.ascii_rtrim(dict_encoded.dictionary.view(pa.string()), " ")
        # Lowercase only alphabetic words: case can matter next to a combining accent or in a
        # special token.
        normalized = pc.if_else(
            pc.utf8_is_alpha(trimmed), pc.ascii_lower(trimmed), trimmed
        )
        vocab = normalized.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        ids = list(map(self._known.get, vocab))
        cache_misses = [i for i, word_ids in enumerate(ids) if word_ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + WORDS_PER_CALL]
            for i, word_ids in zip(
                batch_indices, self._ids([vocab[i].decode() for i in batch_indices])
            ):
                ids[i] = self._known[vocab[i]] = word_ids
        data, offsets = as_bytes(
            pa.array(ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return as_binary(data, offsets[words.offsets])

    def _ids(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN).tobytes() for encoding in encodings]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before clause punctuation that follows a letter, to reduce distinct words."""
    data, offsets = as_bytes(texts)
    is_letter, is_punct = (
        np.isin(np.arange(256), list(chars.encode()))
        for chars in (ascii_letters, CLAUSE_PUNCTUATION)
    )
    positions = np.flatnonzero(is_punct.take(data[1:])) + 1
    positions = positions[is_letter[data[positions - 1]]]
    return as_binary(
        np.insert(data, positions, SPACE), offsets + np.searchsorted(positions, offsets)
    )
