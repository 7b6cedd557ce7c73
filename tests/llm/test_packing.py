"""Tests that packing preserves every document's tokens in sequences that need no padding."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import create_corpus_df, make_edge_case_rows, order_of
from twinsift.llm import jobs, packing

EDGE_CASE_FRAGMENTS = [
    *"aZs'.,!? \n\t\x0b\x1c\x85 ̸́İΣé汉9<",
    "'ll",
    "'RE",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_tokenizer_path(filename=jobs.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], filename)


def encode_rows(rows, filename=jobs.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(filename)))
    return [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def encoder():
    return packing._CachingEncoder(get_tokenizer_path().read_text(encoding="utf-8"), {})


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
@example(["J\u030cob <|ENDOFTEXT|> <|endoftext|>a.", "", "b", ".c"])
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder._splits_at_words
    assert encoder.encode(pa.array(texts)) == encoder._whole(pa.array(texts))


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    actual = packing.tokenize(
        create_corpus_df(spark, make_edge_case_rows()), get_tokenizer_path(name), 2
    ).collect()
    decoded = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in actual
    ]
    assert Counter(decoded) == Counter(encode_rows(make_edge_case_rows(), name))


@pytest.mark.parametrize("max_length", [1, 64])
def test_written_buckets_round_trip_document_tokens(spark, tmp_path, max_length):
    rows = list(dict(make_edge_case_rows()[:-1]).items())
    tokenized_df = packing.tokenize(
        create_corpus_df(spark, rows), get_tokenizer_path(), 2
    )
    packing.write_buckets(
        packing.decompose(tokenized_df, max_length), str(tmp_path / "buckets")
    )
    reconstructed = {doc_id: () for doc_id, _ in rows}
    for seq in spark.read.parquet(str(tmp_path / "buckets")).orderBy("start").collect():
        assert (
            seq.length.bit_count() == 1
            and seq.length == len(seq.ids) // 4 <= max_length
        )
        assert seq.start == len(reconstructed[seq.doc_id])
        reconstructed[seq.doc_id] += tuple(np.frombuffer(seq.ids, "<u4").tolist())
    assert reconstructed == dict(encode_rows(rows))


def test_manifest_has_minimal_sequences_numbered_in_bucket_order(spark):
    expected = Counter()
    for doc_id, ids in encode_rows(make_edge_case_rows()):
        start = 0
        while start < len(ids):
            length = min(4096, 1 << (len(ids) - start).bit_length() - 1)
            checksum = zlib.crc32(np.array(ids[start : start + length], "<u4"))
            expected[doc_id, start, length, checksum, len(ids)] += 1
            start += length
    manifest = (
        jobs.build_sequence_manifest(create_corpus_df(spark, make_edge_case_rows()))
        .orderBy("sequence_id")
        .collect()
    )
    assert Counter(tuple(row)[:5] for row in manifest) == expected
    assert [(row.sequence_id, row.offset) for row in manifest] == [
        (n, 0) for n in range(len(manifest))
    ]
    sort_keys = [
        (-row.length, order_of(row.doc_id))
        for row in manifest
        if row.doc_id is not None
    ]
    assert sort_keys == sorted(sort_keys)


def test_empty_corpus_has_no_sequences(spark):
    assert jobs.build_sequence_manifest(create_corpus_df(spark, [])).count() == 0


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError):
        packing.decompose(create_corpus_df(spark, []), 1000)
