"""Shared utilities for supervised classifiers: bounded sampling and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, xxhash64

from twinsift.llm.arrays import xxh64
from twinsift.llm.texts import WordBatch, corpus, hash_ngrams, map_texts
from twinsift.operators.relational import top_n_per_group
from twinsift.runtime import materialize

CALIBRATION_STRIDE = 4
SHINGLE_WORDS = 8
NEWTON_STEPS = 30
RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes of the sample used to fit a classifier."""

    rows: int = 20_000
    size: int = 48 << 20


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample labelled documents for training, without truncating their texts.

    Returns ``text``, ``label``, ``draw`` (a deterministic pseudorandom sort key) and ``calibrates``,
    which flags the quarter of the sample held out for calibration.

    ``labels`` has ``doc_id`` and a 0/1 ``label``. Null ids and labels are ignored, and conflicting
    labels for an id resolve to 1. Near-duplicates are mostly reduced to one row, so a large group of
    them neither dominates training nor leaks into the calibration split.
    """
    docs = corpus(docs)
    labelled_df = labels.filter("label IS NOT NULL").join(docs, "doc_id", "left_semi")
    labelled_df = materialize(
        labelled_df.groupBy("doc_id").agg(expr("max(int(boolean(label))) AS label"))
    )
    # Pre-filter to about twice the row limit, because the sort ends in a single task.
    fraction = (2 * limits.rows + 100) / max(1, labelled_df.count())
    sampled_df = (
        labelled_df.withColumn("draw", xxhash64(col("doc_id").cast("bigint")))
        .filter(col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(limits.rows)
    )
    texts_df = docs.join(broadcast(sampled_df), "doc_id").filter(
        octet_length("text") <= limits.size
    )
    texts_df = texts_df.withColumn(
        "family", map_texts(_compute_minhashes, "bigint", "text")
    )
    deduped_df = materialize(
        top_n_per_group(texts_df, ["family", "label"], ["draw", "text"])
    )
    key_cols = ["draw", "family"]
    sizes_df = (
        deduped_df.select(*key_cols, octet_length("text").alias("size"))
        .orderBy(key_cols)
        .limit(limits.rows)
    )
    cumulative_df = sizes_df.withColumn(
        "size", F.sum("size").over(Window.orderBy(key_cols))
    )
    return deduped_df.join(
        broadcast(cumulative_df.filter(col("size") <= limits.size)), key_cols
    ).selectExpr(
        "text", "label", "draw", f"pmod(draw, {CALIBRATION_STRIDE}) = 0 AS calibrates"
    )


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression over a few features. The last entry of ``weights`` is the intercept."""

    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> LogisticModel:
        """Fit by Newton's method with Platt's label smoothing. With no rows, the model predicts 0.5."""
        inputs = np.column_stack([features, np.ones(len(labels))])
        num_positive = labels.sum()
        targets = np.where(
            labels > 0,
            (num_positive + 1) / (num_positive + 2),
            1 / (len(labels) - num_positive + 2),
        )
        weights = np.zeros(inputs.shape[1])
        for _ in range(NEWTON_STEPS):
            probs = _sigmoid(inputs @ weights)
            hessian = inputs.T * (
                probs * (1 - probs)
            ) @ inputs + RIDGE_PENALTY * np.eye(len(weights))
            weights -= np.linalg.solve(
                hessian, inputs.T @ (probs - targets) + RIDGE_PENALTY * weights
            )
        return cls(weights)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return _sigmoid(features @ self.weights[:-1] + self.weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _compute_minhashes(texts: pa.Array) -> np.ndarray:
    """Compute one MinHash value per text. Near-duplicates are likely to get the same value."""
    words = WordBatch(texts)
    text_offsets = words.starts[words.offsets]
    min_hashes = xxh64(words.data, text_offsets[:-1], np.diff(text_offsets))
    shingle_starts = np.flatnonzero(words.remaining() >= SHINGLE_WORDS)
    shingle_hashes = hash_ngrams(words.hashes(), shingle_starts, SHINGLE_WORDS)
    np.minimum.at(min_hashes, words.text_numbers()[shingle_starts], shingle_hashes)
    return min_hashes.view(np.int64)
