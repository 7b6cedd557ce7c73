"""Score document quality with a support vector machine over naive Bayes features (NBSVM).

Each text is represented as a set of hashed n-grams. The binary features are scaled by their
log-count ratios between good and bad texts, and a linear hinge-loss model is fitted to the scaled
vectors (Wang and Manning, 2012) by dual coordinate descent (Hsieh et al., 2008). Vectors are
L2-normalized so that scores are comparable between short and long texts.

N-grams are built from both words and word *shapes*. A shape encodes the character classes of a
word's first and last bytes, and whether it repeats the previous word. Shape features generalize to
words and languages that are absent from the training data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from twinsift.functions.arrays import to_list_array
from twinsift.llm.arrays import combine_hashes, distinct, mixed
from twinsift.llm.supervised import LogisticModel, SampleLimits, sample_labelled_docs
from twinsift.llm.texts import WordBatch, corpus, map_texts, iter_slices

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
LONGEST_WORD_GRAM, LONGEST_SHAPE_GRAM = 2, 3
# Weight of a shape n-gram relative to a word n-gram, since a text has far more word n-grams.
SHAPE_WEIGHT = 4.0
SHAPE_FEATURE_BITS = 16
TOLERANCE = 0.01
MAX_EPOCHS = 200
# Character classes for word shapes. Any other byte, such as a comma, maps to itself.
SHAPE_CLASSES = (
    ascii_uppercase.encode(),
    ascii_lowercase.encode() + bytes(range(128, 256)),
    digits.encode(),
    rb"#$%&*+/<=>@[\]^_`{|}~",
)
SHAPE_TABLE = np.array(
    [
        next(
            (char_class[0] for char_class in SHAPE_CLASSES if byte in char_class), byte
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted, fixed-size model with one log-count ratio and one weight per hashed feature."""

    ratios: np.ndarray
    weights: np.ndarray
    calibration: LogisticModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        cost: float = 1,
    ) -> QualityClassifier:
        """Fit on a sample of the documents that ``labels`` marks as good (1) or bad (0).

        ``limits`` caps the sample size and ``cost`` is the hinge loss penalty (the SVM's C).
        With no labels, every text scores 0.5.
        """
        schema = "label int, draw bigint, calibrates boolean, features array<int>"
        sample = (
            sample_labelled_docs(docs, labels, limits)
            .mapInArrow(_featurize_batches, schema)
            .toArrow()
        )
        rows, train_labels = _get_features_and_labels(sample, calibrates=False)
        ratios = log_count_ratios(rows, train_labels)
        weights, _ = fit_linear_svm(rows, ratios, 2 * train_labels - 1, cost)
        rows, calibration_labels = _get_features_and_labels(sample, calibrates=True)
        margins = np.array([weights[row] @ _l2_normalize(ratios[row]) for row in rows])
        calibration = LogisticModel.fit(margins[:, None], calibration_labels)
        return cls(ratios.astype(np.float32), weights.astype(np.float32), calibration)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good. Null and blank texts get the same score."""
        return map_texts(self._probabilities, "double", text)

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row, without a shuffle."""
        return corpus(docs).select("doc_id", self.score().alias("score"))

    def accepted(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``min_score``, keeping all columns."""
        return docs.filter(self.score() >= min_score)

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        text_indices, features = _extract_features(texts)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(text_indices, values * values, len(texts)))
        margins = np.bincount(text_indices, values * self.weights[features], len(texts))
        return self.calibration((margins / np.where(norms > 0, norms, 1))[:, None])


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's document frequency in good versus bad texts.

    Both classes use the same additive smoothing, so an unseen feature gets 0.
    """
    counts = np.zeros((2, NUM_FEATURES))
    for row, label in zip(rows, labels):
        counts[label, row] += 1
    class_counts = np.bincount(labels, minlength=2).clip(1)
    bad_freqs, good_freqs = counts / class_counts[:, None] + 1 / class_counts.min()
    ratios = np.log(good_freqs / bad_freqs)
    ratios[: 1 << SHAPE_FEATURE_BITS] *= SHAPE_WEIGHT
    return ratios


def fit_linear_svm(
    rows: list[np.ndarray], scales: np.ndarray, signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias.

    Minimizes half the squared L2 norm of the weights and bias plus ``cost`` times the hinge loss.
    Each row lists feature indices, whose values are taken from ``scales`` and L2-normalized.

    Each step maximizes the dual over one row's multiplier. As a shrinking heuristic, rows whose
    multiplier stays at a bound are skipped until the rest converge, then all rows are rechecked.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    alphas = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    active = range(len(rows))
    for _ in range(MAX_EPOCHS):
        max_violation, updated = 0.0, []
        for i in rng.permutation(active):
            row = rows[i]
            sign = signs[i]
            old_alpha = alphas[i]
            values = _l2_normalize(scales[row])
            gradient = sign * (weights[row] @ values + bias) - 1
            alphas[i] = min(max(old_alpha - gradient / (values @ values + 1), 0), cost)
            if step := sign * (alphas[i] - old_alpha):
                weights[row] += step * values
                bias += step
                max_violation = max(max_violation, abs(gradient))
                updated.append(i)
        if max_violation < TOLERANCE and len(active) == len(rows):
            break
        active = range(len(rows)) if max_violation < TOLERANCE else updated
    return weights, bias


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / (np.sqrt(values @ values) or 1)


def _get_features_and_labels(
    examples: pa.Table, calibrates: bool
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return zero-copy features and labels of the training or calibration split, in ``draw`` order."""
    order = np.argsort(np.asarray(examples["draw"]), kind="stable")
    order = order[np.asarray(examples["calibrates"])[order] == calibrates]
    features = [np.asarray(row.values) for row in examples["features"]]
    return [features[i] for i in order], np.asarray(examples["label"])[order]


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            chunk = batch[row_slice]
            text_indices, features = _extract_features(chunk["text"])
            feature_lists = to_list_array(
                features.astype(np.int32),
                np.bincount(text_indices, minlength=len(chunk)),
            )
            yield chunk.drop_columns("text").append_column("features", feature_lists)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature index) pairs as two arrays, sorted by text index.

    Shape n-grams hash into the lowest feature indices and word n-grams into the rest.
    """
    words = WordBatch(texts)
    hashes, positions = words.hashes(), words.places()
    text_bits = words.text_numbers().astype(np.uint64) << FEATURE_BITS
    first_class, last_class = (
        SHAPE_TABLE[words.data[idx]]
        for idx in (words.starts[:-1], words.starts[1:] - 2)
    )
    is_repeat = (hashes == np.roll(hashes, 1)) & (positions > 0)
    shapes = mixed((first_class.astype(np.uint64) << 8 | last_class) << 1 | is_repeat)
    num_shape_features = 1 << SHAPE_FEATURE_BITS
    pairs = []
    for tokens, max_n, offset, num_buckets in (
        (shapes, LONGEST_SHAPE_GRAM, 0, num_shape_features),
        (
            hashes,
            LONGEST_WORD_GRAM,
            num_shape_features,
            NUM_FEATURES - num_shape_features,
        ),
    ):
        ngrams = tokens
        for lookback in range(max_n):
            features = offset + ((ngrams >> 32) * num_buckets >> 32)
            pairs.append((text_bits | features)[positions >= lookback])
            ngrams = combine_hashes(np.roll(ngrams, 1), tokens)
    pairs = distinct(np.concatenate(pairs)).view(np.int64)
    return pairs >> FEATURE_BITS, pairs & NUM_FEATURES - 1
