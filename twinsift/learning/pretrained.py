"""Pretrained sentence encoders that run on the executors with ONNX Runtime."""

from __future__ import annotations

import hashlib
import os
import posixpath
import re

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from twinsift.embeddings import DenseEmbedding, TextModel, create_model_embedding
from twinsift.functions.text import TOKEN_SEPARATORS

MODEL_DIR_CONFIG_KEY = "spark.twinsift.model.dir"
WINDOW_TOKENS = 256
WINDOW_BATCH_SIZE = 64
DIGEST_BITS = 128


def create_onnx_embedding(
    spark: SparkSession,
    model_dir: str,
    window_tokens: int = WINDOW_TOKENS,
    probes: int | None = None,
) -> DenseEmbedding:
    """The encoder in ``model_dir``, which holds ``model.onnx`` and ``tokenizer.json``.

    Spark copies the folder to each executor once. The folder's name identifies the model.
    """
    spark.sparkContext.addFile(model_dir, recursive=True)
    model_name = posixpath.basename(model_dir.rstrip("/"))
    return create_model_embedding(
        model_name,
        lambda: load_onnx_model(SparkFiles.get(model_name), window_tokens),
        probes=probes,
    )


def get_configured_embedding(spark: SparkSession) -> DenseEmbedding:
    """The encoder that ``spark.twinsift.model.dir`` names. No weights ship with this package."""
    if not (model_dir := spark.conf.get(MODEL_DIR_CONFIG_KEY, None)):
        raise LookupError(
            f"Set {MODEL_DIR_CONFIG_KEY} to a folder with model.onnx and tokenizer.json."
        )
    return create_onnx_embedding(spark, model_dir)


def create_stub_embedding(probes: int | None = None) -> DenseEmbedding:
    """Create an untrained drop-in embedding for testing the pipeline without model weights."""
    return create_model_embedding(
        "untrained_token_signs", lambda: token_sign_vectors, probes=probes
    )


def load_onnx_model(model_dir: str, window_tokens: int = WINDOW_TOKENS) -> TextModel:
    """Load an ONNX model that pools the hidden states of all tokens in a text.

    States are summed, which equals mean pooling after normalization. Texts longer than the
    model's context window are split into multiple windows rather than truncated.
    """
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(model_dir, "tokenizer.json"))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    max_content_tokens = window_tokens - tokenizer.num_special_tokens_to_add(False)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        os.path.join(model_dir, "model.onnx"), options
    )

    def split_into_windows(text: str) -> list[list[int]]:
        encoding = tokenizer.encode(text)
        ids = encoding.ids
        special_mask = encoding.special_tokens_mask
        content_indices = [
            i for i, is_special in enumerate(special_mask) if not is_special
        ]
        if not content_indices:
            return [ids]
        start = content_indices[0]
        end = content_indices[-1] + 1
        offsets = range(start, end, max_content_tokens)
        return [
            ids[:start] + ids[i : min(i + max_content_tokens, end)] + ids[end:]
            for i in offsets
        ]

    def sum_hidden_states(windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(max(1, lengths.max())) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = [token for window in windows for token in window]
        known_inputs = {"input_ids": ids, "attention_mask": mask.astype(np.int64)}
        inputs = {
            spec.name: known_inputs.get(spec.name, ids * 0)
            for spec in session.get_inputs()
        }
        return (session.run(None, inputs)[0] * mask[:, :, None]).sum(axis=1)

    def encode_texts(texts: list[str]) -> np.ndarray:
        windows_per_text = [split_into_windows(text) for text in texts]
        windows = [
            window for text_windows in windows_per_text for window in text_windows
        ]
        batch_starts = range(0, len(windows), WINDOW_BATCH_SIZE)
        sums = np.concatenate(
            [
                sum_hidden_states(windows[i : i + WINDOW_BATCH_SIZE])
                for i in batch_starts
            ]
        )
        return np.add.reduceat(sums, np.cumsum([0, *map(len, windows_per_text)])[:-1])

    return encode_texts


def token_sign_vectors(texts: list[str]) -> np.ndarray:
    """Sum a random sign vector per distinct token, roughly preserving set cosine similarity."""

    def encode_text(text: str) -> np.ndarray:
        tokens = set(re.split(TOKEN_SEPARATORS, text.lower(), flags=re.ASCII)) - {""}
        digests = b"".join(hashlib.md5(token.encode()).digest() for token in tokens)
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, DIGEST_BITS)
        return 2.0 * bits.sum(axis=0) - len(tokens)

    return np.array([encode_text(text) for text in texts])
