"""Test suffix array construction and substring deduplication against brute-force references."""

from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_corpus_df,
    make_skewed_rows,
    make_edge_case_rows,
    generate_text,
    find_duplicate_positions,
)
from twinsift.llm import blocks, jobs, suffix_dedup
from twinsift.llm.suffix_array import build_permuted_lcp, build_suffix_array
from twinsift.llm.suffix_dedup import remove_repeated_bytes


@settings(deadline=None, database=None, max_examples=150)
@given(st.binary(max_size=200) | st.text("ab", max_size=600).map(str.encode))
@example(b"\x00" * 700 + b"\xff" * 700 + b"\x00" * 700)
@example(b"abc" * 900)
@example((generate_text(1, 900) * 2).encode())
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    sorted_suffixes = [b"", *(text[start:] for start in suffix_array)]
    expected_lcp = [
        len(commonprefix(pair)) for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert build_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp


def brute_force_dedup(rows, window):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for (doc_id, data), removed in zip(rows, find_duplicate_positions(rows, window)):
        starts = sorted(offset for offset in removed if offset - 1 not in removed)
        ends = sorted(offset + 1 for offset in removed if offset + 1 not in removed)
        kept_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )
        yield doc_id, len(data), tuple(zip(starts, ends)), kept_bytes


def assert_matches_brute_force(spark, rows, window):
    actual = remove_repeated_bytes(create_corpus_df(spark, rows), window).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ) == Counter(brute_force_dedup(rows, window))


@pytest.mark.parametrize("window", [9, 50])
def test_removes_only_repeated_bytes_from_edge_case_rows(spark, window):
    assert_matches_brute_force(spark, make_edge_case_rows(), window)


def test_skewed_anchors_and_small_shards_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 60_000)
    monkeypatch.setattr(suffix_dedup, "CROWD", 4)
    monkeypatch.setattr(suffix_dedup, "STRETCH_BYTES", 300)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 9_000)
    assert_matches_brute_force(spark, make_edge_case_rows() + make_skewed_rows(), 50)


def test_match_requires_full_window_within_one_document(spark):
    text = generate_text(5, 60).encode("ascii", "ignore").decode()
    split_rows = [(1, text[:30]), (2, text[30:60]), (3, text[:60])]
    boundary_rows = [
        (4, text[100:]),
        (5, f"<{text[110:159]}>"),
        (6, f"<{text[170:220]}>"),
    ]
    assert_matches_brute_force(spark, split_rows + boundary_rows, 50)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_shuffles_texts_once_and_prunes_candidates_before_shuffle(spark):
    result_df = remove_repeated_bytes(create_corpus_df(spark, make_skewed_rows(30)))
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("Scan ExistingRDD") == 1
    assert "1, Partial" in plan


def test_job_matches_brute_force_for_all_sample_documents(spark, sample_dir):
    rows = spark.read.parquet(str(sample_dir / "documents.parquet"))[
        "doc_id", "text"
    ].collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_dedup(rows, 50)
    ]
    assert sorted(jobs.suffix_array_dedup(spark, str(sample_dir)).collect()) == sorted(
        expected
    )
