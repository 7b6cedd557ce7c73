"""An unsupervised dense embedding fitted on a table's own texts, with no external model.

Each token maps to a random sign vector derived from its hash, and a text's embedding is the
weighted sum over its distinct tokens (random indexing; Kanerva et al., 2000). The weights are
learned from inverse document frequency (IDF), so common tokens contribute less. Vectors of
different tokens are nearly orthogonal, so texts that share no tokens score near zero regardless
of their length.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, explode

from twinsift.embeddings import DenseEmbedding
from twinsift.functions.arrays import to_unit_vector_array, flatten_lists, lookup_sorted
from twinsift.functions.text import to_hashed_set, tokens
from twinsift.functions.vectors import DIMENSIONS
from twinsift.sources.lakehouse import Table

# Tokens at or below this document frequency all get the same weight and are not stored. This caps
# the vocabulary at 512 times the average number of tokens per text, regardless of table size.
RARE_TOKEN_FREQUENCY = 1 / 512


@dataclass(frozen=True)
class TextEmbeddingModel:
    """Sorted hashes of the common ``tokens`` and their document frequencies (``shares``)."""

    tokens: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, texts_df: DataFrame) -> TextEmbeddingModel:
        """Fit document frequencies on the ``combined_data`` column."""
        tokens_df = texts_df.select(
            explode(to_hashed_set(tokens("combined_data"))).alias("token")
        )
        doc_freqs_df = tokens_df.groupBy("token").agg(
            (count("*") / max(1, texts_df.count())).alias("share")
        )
        return cls._of(doc_freqs_df.filter(col("share") > RARE_TOKEN_FREQUENCY))

    def save(self, table: Table) -> None:
        """Save the model as a table with one row per token."""
        vocabulary = pa.table({"token": self.tokens, "share": self.shares})
        table.overwrite(table.spark.createDataFrame(vocabulary).coalesce(1))

    @classmethod
    def load(cls, table: Table) -> TextEmbeddingModel:
        """Load a model written by ``save``."""
        return cls._of(table.read())

    def encode(self, text: Column) -> Column:
        """Encode a text as a unit vector, or null if it has no tokens."""

        @arrow_udf("array<double>")
        def embed_token_sets(token_sets: pa.Array) -> pa.Array:
            hashes, row_indices, sizes = flatten_lists(token_sets)
            is_common, vocab_indices = lookup_sorted(self.tokens, hashes)
            doc_freqs = np.full(len(hashes), RARE_TOKEN_FREQUENCY)
            doc_freqs[is_common] = self.shares[vocab_indices]
            weights = np.sqrt(np.log1p(1 / doc_freqs))
            signed_weights = (
                weights * ((hashes >> bit & 1) * 2 - 1) for bit in range(DIMENSIONS)
            )
            sums = [
                np.bincount(row_indices, terms, len(sizes)) for terms in signed_weights
            ]
            return to_unit_vector_array(np.column_stack(sums))

        return embed_token_sets(to_hashed_set(tokens(text)))

    def as_embedding(self, probes: int | None = None) -> DenseEmbedding:
        """Wrap the model as a ``DenseEmbedding`` for detection, named by a hash of its weights."""
        digest = hashlib.sha256(
            self.tokens.tobytes() + self.shares.tobytes()
        ).hexdigest()[:12]
        return DenseEmbedding(f"learned_{digest}", self.encode, probes=probes)

    @classmethod
    def _of(cls, vocabulary_df: DataFrame) -> TextEmbeddingModel:
        return cls(
            *map(
                np.asarray,
                vocabulary_df.select("token", "share").toArrow().sort_by("token"),
            )
        )
