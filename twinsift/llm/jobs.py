"""Predefined jobs over a directory with ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, expr, inline, lit

from twinsift.llm import (
    decontamination,
    packing,
    pii,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from twinsift.llm.language_model import BloomLanguageModel
from twinsift.llm.quality import QualityClassifier
from twinsift.llm.toxicity import ToxicityClassifier
from twinsift.sources.folder import TableFolder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SECRET_CONFIG_KEY = "spark.twinsift.pseudonym.secret"
DEMO_SECRET_KEY = "demonstration only"


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and return per-document stats."""
    docs = TableFolder(spark, data_dir).read("documents")
    return suffix_dedup.remove_repeated_bytes(docs).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        TableFolder(spark, data_dir).read("documents")
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, plus the number of replacements."""
    docs = TableFolder(spark, data_dir).read("documents")
    result = pii.pseudonymize_column(col("text"), get_pseudonym_key(spark))
    return docs.select("doc_id", inline(array(result)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    docs = TableFolder(spark, data_dir).read("documents")
    return _build_predictions(
        train_quality_classifier(spark, data_dir).scores(docs), QUALITY_THRESHOLD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of seven document folds."""
    docs = TableFolder(spark, data_dir).read("documents")
    held_out = _is_in_fold(2, of=7)
    model = BloomLanguageModel.fit(docs.filter(~held_out))
    return model.scores(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 80% of the labels."""
    tables = TableFolder(spark, data_dir)
    docs = tables.read("documents")
    classifier = ToxicityClassifier.fit(docs, _get_training_labels(tables, "toxic"))
    return _build_predictions(classifier.scores(docs), TOXICITY_THRESHOLD)


def repeated_word_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams found in an earlier document and return per-document stats."""
    docs = TableFolder(spark, data_dir).read("documents")
    return substring_dedup.remove_repeated_words(docs).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into power-of-two sequences of up to 4096 tokens and return the manifest."""
    return build_sequence_manifest(TableFolder(spark, data_dir).read("documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark item it best matches."""
    tables = TableFolder(spark, data_dir)
    return decontamination.build_contamination_report(
        tables.read("documents"), tables.read("benchmark")
    )


def build_sequence_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per sequence, with a checksum in place of its token IDs.

    Each sequence is a single chunk, so ``offset`` is always 0. ``tokenizer_dir`` defaults to the
    ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = packing.decompose(packing.tokenize(docs, tokenizer_path, EOS_TOKEN_ID))
    checksum = crc32("ids").alias("ids_crc32")
    manifest = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.assign_sequence_ids(manifest).withColumn(
        "offset", lit(0).cast("bigint")
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the documents in ``data_dir`` and 80% of the labels."""
    tables = TableFolder(spark, data_dir)
    return QualityClassifier.fit(
        tables.read("documents"), _get_training_labels(tables, "quality")
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return ``spark.twinsift.pseudonym.secret``, or warn and use the public demo key if unset."""
    if key := spark.conf.get(SECRET_CONFIG_KEY, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is unset: anyone can undo the pseudonyms.", SECRET_CONFIG_KEY
    )
    return DEMO_SECRET_KEY


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of the ``doc_id`` string modulo ``of`` is ``fold``; false if null."""
    return expr(f"crc32(binary(string(doc_id))) % {of} <=> {fold}")


def _get_training_labels(tables: TableFolder, label_col: str) -> DataFrame:
    labels = tables.read("labels").filter(~_is_in_fold(0, of=5))
    return labels.select("doc_id", col(label_col).alias("label"))


def _build_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_in_fold(0, of=5).alias("held_out"), "score", predicted
    )
