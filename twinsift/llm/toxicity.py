"""Score document toxicity by how well two Zstandard dictionaries compress windows of the text.

One dictionary is trained on toxic text and one on non-toxic text. A window is flagged if the toxic
dictionary compresses it to near the minimum length *and* clearly better than the non-toxic one
does. Both thresholds, and the logistic model that maps a document's flagged windows to its score,
are calibrated on held-out labelled texts.

Most of the text in a toxic document is non-toxic, and would dominate a dictionary trained on whole
documents. The toxic dictionary is therefore trained on windows that occur mainly in toxic
documents, and the non-toxic one on the rest. By default a window is one word, ignoring ASCII case
and punctuation: in longer windows, incidental savings on non-toxic words outweigh the few bytes
saved on a toxic one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, desc, expr

from twinsift.functions.arrays import as_matrix, to_vector_array
from twinsift.llm.arrays import LOW_32_BITS_MASK, distinct
from twinsift.llm.supervised import LogisticModel, SampleLimits, sample_labelled_docs
from twinsift.llm.texts import (
    NO_PUNCTUATION_TABLE,
    WordBatch,
    as_binary,
    corpus,
    map_texts,
    iter_slices,
)
from twinsift.runtime import materialize

DICTIONARY_BYTES = 64 << 10
WINDOWS_PER_DICTIONARY = 5000
TRAINING_SAMPLES = 8
COMPRESSION_BATCH_BYTES = 6 << 20
# A window counts as toxic if its documents' toxic rate is more than TYPICAL_LEAD of the way from the
# base rate to 1. The rate is smoothed towards the base rate with a pseudocount of IMAGINED_DOCUMENTS.
TYPICAL_LEAD, IMAGINED_DOCUMENTS = 0.45, 3
# Zstandard does not try to compress very short inputs.
PADDING = bytes(32)
LEFTOVER_CHOICES = range(4)
SAVING_CHOICES = range(1, 7)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for flagging a window: it must compress to at most ``leftover`` bytes more than a full
    match in the toxic dictionary, and at least ``saving`` bytes less than with the non-toxic one.
    """

    leftover: int
    saving: int


THRESHOLD_GRID = tuple(
    Thresholds(*pair) for pair in product(LEFTOVER_CHOICES, SAVING_CHOICES)
)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Both dictionaries, plus the median compressed length of the toxic one's training windows."""

    toxic: bytes
    ordinary: bytes
    shortest: int
    window_words: int

    @classmethod
    def train(cls, sample: DataFrame, window_words: int) -> CompressionDictionaries:
        """Train each dictionary on the most frequent windows of its class in a labelled sample."""
        base_rate = sample.agg(avg("label")).first()[0] or 0.0
        partial_counts = sample.select("text", "label").mapInArrow(
            lambda batches: _count_window_frequencies(batches, window_words),
            "window binary, docs long, toxic long",
        )
        counts = materialize(
            partial_counts.groupBy("window").sum().toDF(*partial_counts.columns)
        )
        smoothed_rate = (col("toxic") + IMAGINED_DOCUMENTS * base_rate) / (
            col("docs") + IMAGINED_DOCUMENTS
        )
        is_toxic = smoothed_rate > base_rate + TYPICAL_LEAD * (1 - base_rate)

        def get_top_windows(condition: Column) -> list[bytes]:
            ordered = counts.filter(condition).orderBy(desc("docs"), "window")
            return [b" " + row.window for row in ordered.take(WINDOWS_PER_DICTIONARY)]

        toxic = get_top_windows(is_toxic)
        non_toxic = get_top_windows(~is_toxic & expr("docs > toxic"))
        toxic_dictionary = _train_dictionary(toxic)
        baseline_length = (
            int(np.median(_compressed_lengths(toxic_dictionary, toxic))) if toxic else 0
        )
        return cls(
            toxic_dictionary,
            _train_dictionary(non_toxic),
            baseline_length,
            window_words,
        )

    def measure(
        self, texts: pa.Array, threshold_grid: tuple[Thresholds, ...]
    ) -> np.ndarray:
        """Return each text's window count, then its distinct flagged window count per threshold pair."""
        text_indices, codes, windows = _split_into_windows(texts, self.window_words)
        windows = [b" " + window for window in windows.to_numpy(zero_copy_only=False)]
        toxic_lengths = _compressed_lengths(self.toxic, windows)
        savings = np.zeros(len(windows), np.int64)
        excess_bytes = toxic_lengths - self.shortest
        matches = np.flatnonzero(
            excess_bytes <= max(thresholds.leftover for thresholds in threshold_grid)
        )
        savings[matches] = (
            _compressed_lengths(self.ordinary, [windows[i] for i in matches])
            - toxic_lengths[matches]
        )
        has_savings = savings[codes] > 0
        candidate_text_indices, codes = _deduplicate_text_windows(
            text_indices[has_savings], codes[has_savings]
        )
        flagged = (
            candidate_text_indices[
                (excess_bytes[codes] <= thresholds.leftover)
                & (savings[codes] >= thresholds.saving)
            ]
            for thresholds in threshold_grid
        )
        counts = [
            np.bincount(indices, minlength=len(texts))
            for indices in (text_indices, *flagged)
        ]
        return np.column_stack(counts)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted toxicity model of fixed size: two dictionaries and five numeric parameters."""

    dictionaries: CompressionDictionaries
    thresholds: Thresholds
    calibration: LogisticModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        window_words: int = 1,
    ) -> ToxicityClassifier:
        """Fit on a sample, capped by ``limits``, of the documents that ``labels`` marks as toxic (1)
        or non-toxic (0). If there are no labels, every text scores 0.5."""
        sample = sample_labelled_docs(docs, labels, limits)
        initial_dictionaries = CompressionDictionaries.train(
            sample.filter("NOT calibrates"), window_words
        )
        thresholds, calibration = _calibrate(
            initial_dictionaries, sample.filter("calibrates")
        )
        return cls(
            CompressionDictionaries.train(sample, window_words), thresholds, calibration
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null and blank texts get the same score."""

        def predict_proba(texts: pa.Array) -> np.ndarray:
            window_counts, flagged_counts = self.dictionaries.measure(
                texts, (self.thresholds,)
            ).T
            return self.calibration(
                _compute_flag_features(window_counts, flagged_counts)
            )

        return map_texts(predict_proba, "double", text, COMPRESSION_BATCH_BYTES)

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row, without a shuffle."""
        return corpus(docs).select("doc_id", self.score().alias("score"))


def _calibrate(
    dictionaries: CompressionDictionaries, sample: DataFrame
) -> tuple[Thresholds, LogisticModel]:
    """Grid search for the thresholds and logistic model with the lowest squared error on the sample."""

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], COMPRESSION_BATCH_BYTES):
                counts = to_vector_array(
                    dictionaries.measure(batch["text"][rows], THRESHOLD_GRID)
                )
                yield batch[rows].select(["draw", "label"]).append_column(
                    "counts", counts
                )

    table = sample.mapInArrow(
        count_windows, "draw bigint, label int, counts array<bigint>"
    ).toArrow()
    table = table.sort_by("draw")
    labels = np.asarray(table["label"])
    window_counts, *flagged_counts = (
        as_matrix(table["counts"]).reshape(len(labels), 1 + len(THRESHOLD_GRID)).T
    )
    feature_sets = [
        _compute_flag_features(window_counts, counts) for counts in flagged_counts
    ]
    models = [LogisticModel.fit(features, labels) for features in feature_sets]
    best = np.argmin(
        [
            np.square(model(features) - labels).sum()
            for model, features in zip(models, feature_sets)
        ]
    )
    return THRESHOLD_GRID[best], models[best]


def _compute_flag_features(
    window_counts: np.ndarray, flagged_counts: np.ndarray
) -> np.ndarray:
    """Return the log-scaled count and density of flagged windows. Both are zero if none are flagged."""
    return np.column_stack(
        [
            np.log1p(flagged_counts),
            np.log1p(100 * flagged_counts / (window_counts + 100)),
        ]
    )


def _split_into_windows(
    texts: pa.Array, window_words: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into dictionary-encoded windows, returning (text indices, codes, distinct windows)."""
    words = WordBatch(texts, NO_PUNCTUATION_TABLE)
    window_starts = np.flatnonzero(words.places() % window_words == 0)
    encoded = as_binary(
        words.data, words.starts[np.append(window_starts, len(words))]
    ).dictionary_encode()
    return (
        words.text_numbers()[window_starts],
        np.asarray(encoded.indices),
        encoded.dictionary,
    )


def _deduplicate_text_windows(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct(text_indices.astype(np.int64) << 32 | codes)
    return pairs >> 32, pairs & LOW_32_BITS_MASK


def _count_window_frequencies(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each window's document frequency per slice, both overall and among toxic texts."""
    for batch in batches:
        for rows in iter_slices(batch["text"], COMPRESSION_BATCH_BYTES):
            text_indices, codes, windows = _split_into_windows(
                batch["text"][rows], window_words
            )
            text_indices, codes = _deduplicate_text_windows(text_indices, codes)
            toxic_codes = codes[np.asarray(batch["label"][rows])[text_indices] > 0]
            counts = [
                np.bincount(values, minlength=len(windows))
                for values in (codes, toxic_codes)
            ]
            yield pa.record_batch([windows, *counts], ["window", "docs", "toxic"])


def _train_dictionary(windows: list[bytes]) -> bytes:
    """Train a Zstandard dictionary on the windows. Unused capacity is filled with the most frequent
    windows that the trainer truncated or omitted (all of them, if there were too few to train on).
    """
    samples = [
        b"".join(windows[offset::TRAINING_SAMPLES])
        for offset in range(TRAINING_SAMPLES)
    ]
    try:
        trained = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6, split_point=1.0
        )
        content = trained.as_bytes()
    except zstandard.ZstdError:
        content = b""
    return b"".join(
        [content, *(window for window in windows if window not in content)]
    )[:DICTIONARY_BYTES]


def _compressed_lengths(dictionary: bytes, windows: list[bytes]) -> np.ndarray:
    """Return the compressed length of each window. Only the dictionary's raw content is used, since
    its entropy tables would be biased towards the characters of the training data's language.
    """
    raw_dictionary = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=2 * len(PADDING),
        dict_size=len(dictionary),
        min_match=6,
        search_log=6,
    )
    compress = zstandard.ZstdCompressor(
        dict_data=raw_dictionary, compression_params=params
    ).compress
    return np.array([len(compress(window + PADDING)) for window in windows], np.int64)
