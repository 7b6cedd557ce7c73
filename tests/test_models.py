"""Tests for external and learned text embedding models."""

import numpy as np
import pytest

from twinsift.embeddings import create_model_embedding
from twinsift.jobs.texts import embed_with_external_model
from twinsift.learning.pretrained import create_onnx_embedding
from twinsift.learning.text_embedding import TextEmbeddingModel
from twinsift.operators.records import build_record_texts
from twinsift.operators.relational import create_literal_df
from twinsift.plans.silver import sync_index
from twinsift.registry import PROVIDER
from twinsift.sources.folder import TableFolder

VOCABULARY = ["[UNK]", "[CLS]", "[SEP]", "north", "south"]


def embed_texts(house, embedding, texts):
    rows = [("note", key, text) for key, text in enumerate(texts)]
    schema = "entity_name string, record_id bigint, combined_data string"
    index_df = sync_index(
        house.index("note"), create_literal_df(house.spark, rows, schema), embedding
    ).rows
    return [row.features for row in index_df.orderBy("record_id").collect()]


def encode_protobuf(*fields):
    """Encode (field number, integer or bytes) pairs as a protobuf message."""

    def encode_varint(number):
        high_bits, low_bits = divmod(number, 128)
        return (
            bytes([low_bits + 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([low_bits])
        )

    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def write_toy_encoder(model_dir):
    """Write a tokenizer and a minimal ONNX model that one-hot encodes each vocabulary token."""
    tokenizers = pytest.importorskip("tokenizers")
    pytest.importorskip("onnxruntime")
    token_ids = {token: token_id for token_id, token in enumerate(VOCABULARY)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(token_ids, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("[SEP]", 2), ("[CLS]", 1)
    )
    tokenizer.enable_truncation(4)
    tokenizer.save(str(model_dir / "tokenizer.json"))

    def encode_value_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    weights = encode_protobuf(
        (1, 5), (1, 5), (2, 1), (8, b"axes"), (9, np.eye(5, dtype="<f4").tobytes())
    )
    gather_node = encode_protobuf(
        (1, b"axes"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    io_fields = (11, encode_value_info(b"input_ids", 7)), (
        12,
        encode_value_info(b"states", 1),
    )
    graph = encode_protobuf((1, gather_node), (2, b"toy"), (5, weights), *io_fields)
    (model_dir / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )


def test_onnx_embedding_does_not_truncate_long_texts(spark, house, tmp_path):
    write_toy_encoder(tmp_path)
    embedding = create_onnx_embedding(spark, str(tmp_path), window_tokens=6)
    short, long, empty = embed_texts(
        house, embedding, ["north", "north " * 399 + "south", " , "]
    )
    for vector, token_counts in (
        (short, [0, 1, 1, 1, 0]),
        (long, [0, 100, 100, 399, 1]),
    ):
        assert vector == pytest.approx(token_counts / np.linalg.norm(token_counts))
    assert empty is None


def test_model_embeds_each_distinct_text_once(spark, house):
    embedded_count = spark.sparkContext.accumulator(0)

    def model(texts):
        embedded_count.add(len(texts))
        return np.array([[len(text), 0] for text in texts])

    vectors = embed_texts(
        house, create_model_embedding("lengths", lambda: model), ["a", "b", "a"] * 20
    )
    assert vectors == [[1, 0]] * 60 and embedded_count.value == 2


def test_long_texts_without_shared_tokens_have_low_similarity(spark, house, sample_dir):
    model = TextEmbeddingModel.fit(
        build_record_texts(TableFolder(spark, sample_dir).tables([PROVIDER]))
    )
    texts = [" ".join(f"{prefix}{i}" for i in range(4000)) for prefix in "ab"]
    base, disjoint, extended = embed_texts(
        house, model.as_embedding(), [*texts, f"{texts[0]} more"]
    )
    assert abs(np.dot(base, disjoint)) < 0.4 and np.dot(base, extended) > 0.99


def test_missing_model_raises_lookup_error(spark, sample_dir):
    with pytest.raises(LookupError, match="spark.twinsift.model.dir"):
        embed_with_external_model(spark, str(sample_dir))
