"""Pluggable embeddings that encode record text as features and run similarity search on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from twinsift.functions.arrays import to_unit_vector_array
from twinsift.functions.text import (
    character_grams,
    to_hashed_set,
    normalize_tokens,
    tokens,
)
from twinsift.functions.vectors import hashed_counts
from twinsift.operators import set_search, vector_search
from twinsift.operators.metrics import COSINE, Metric
from twinsift.operators.relational import union_all
from twinsift.runtime import estimate_scan_bytes, materialize_result

# Vector indexes are searched sequentially when their combined size exceeds this limit.
SHARED_SEARCH_BYTES = 256 << 20

TextModel = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class SetEmbedding:
    """Embedding that compares token sets by cosine similarity, using ``pieces`` as the tokenizer.

    ``name`` identifies the embedding in a persisted index; changing it re-embeds all records.
    """

    name: str
    pieces: Callable[[Column], Column]
    is_costly: bool = False
    probes: ClassVar[None] = None

    def encode(self, text: Column) -> Column:
        """Encode ``text`` as a set of hashed tokens."""
        return to_hashed_set(self.pieces(text))

    def fill_lists(
        self, indexes: list[DataFrame], k: int, exact_threshold: Column
    ) -> DataFrame:
        """Return the top ``k`` per record at any score; exact at or above ``exact_threshold``."""
        return set_search.find_top_k_candidates(union_all(indexes), k, exact_threshold)

    def search(
        self,
        indexes: list[DataFrame],
        k: int,
        min_score: float,
        focus: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``k`` per record scoring at least ``min_score``, among pairs involving ``focus``."""
        return set_search.find_nearest_sets(
            union_all(indexes), k, min_score, focus=focus
        )


@dataclass(frozen=True)
class DenseEmbedding:
    """Embedding that compares the dense vectors returned by ``encode``; null vectors never match.

    Search is exact unless ``probes`` is set, in which case it probes that many index cells per
    record and may miss duplicates. If ``is_costly`` is set, each distinct text is encoded once.
    """

    name: str
    encode: Callable[[Column], Column]
    metric: Metric = COSINE
    probes: int | None = None
    is_costly: bool = False

    def __post_init__(self) -> None:
        if self.probes and self.metric is not COSINE:
            raise ValueError("The approximate search scores by cosine only.")

    def search(
        self,
        indexes: list[DataFrame],
        k: int,
        min_score: float,
        focus: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``k`` per record scoring at least ``min_score``, among pairs involving ``focus``."""
        if (
            len(indexes) > 1
            and estimate_scan_bytes(union_all(indexes)) > SHARED_SEARCH_BYTES
        ):
            searches = (
                partial(self.search, [index], k, min_score, focus) for index in indexes
            )
            return union_all(map(materialize_result, searches))
        if not self.probes:
            return vector_search.find_nearest_neighbors(
                union_all(indexes), k, self.metric, min_score, focus
            )
        candidates = vector_search.find_approximate_neighbors(
            union_all(indexes), k, focus=focus
        )
        return candidates.filter(col("search_score") >= min_score)


Embedding = SetEmbedding | DenseEmbedding

WORD_TOKENS = SetEmbedding("word_tokens", tokens)
CHARACTER_TRIGRAMS = SetEmbedding("character_trigrams", character_grams)
HASHED_COUNTS = DenseEmbedding("hashed_counts", hashed_counts)
BUILT_IN_EMBEDDINGS = {
    embedding.name: embedding
    for embedding in (WORD_TOKENS, CHARACTER_TRIGRAMS, HASHED_COUNTS)
}


def create_model_embedding(
    name: str,
    load_model: Callable[[], TextModel],
    batch_size: int = 256,
    probes: int | None = None,
) -> DenseEmbedding:
    """Create an embedding from a model that maps a list of texts to a matrix, one row per text.

    ``load_model`` runs once per task on the executors. Vectors are L2-normalized, and text without
    tokens is encoded as null. Set ``probes`` to use a much cheaper approximate search.
    """

    def encode(text: Column) -> Column:
        @arrow_udf("array<float>")
        def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load_model()
            for texts in batches:
                batch_vectors = [
                    model(texts[start : start + batch_size].to_pylist())
                    for start in range(0, len(texts), batch_size)
                ]
                yield to_unit_vector_array(
                    np.concatenate(batch_vectors).astype(np.float32)
                )

        return when(normalize_tokens(text) != "", embed_batches(text))

    return DenseEmbedding(name, encode, probes=probes, is_costly=True)
