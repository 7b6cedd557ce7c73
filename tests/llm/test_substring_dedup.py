"""Tests for difference covers and substring deduplication, compared with brute force."""

from collections import Counter

import duckdb
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    make_skewed_rows,
    make_edge_case_rows,
    find_duplicate_positions,
    split_words,
)
from twinsift.llm import blocks, jobs, plain_sql
from twinsift.llm.substring_dedup import difference_cover, remove_repeated_words


def assert_matches_brute_force(spark, rows, window=13, period=7):
    actual = remove_repeated_words(
        create_corpus_df(spark, rows), window, period
    ).collect()
    rows = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            len(removed),
            " ".join(w for i, w in enumerate(words) if i not in removed),
        )
        for (doc_id, words), removed in zip(
            rows, find_duplicate_positions(rows, window)
        )
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    return actual


def test_difference_cover_generates_all_residues():
    for period in range(1, 200):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 2 * period**0.5 + 1


@pytest.mark.parametrize(("window", "period"), [(13, 7), (10, 10)])
def test_removes_repeated_words_from_edge_case_and_skewed_rows(
    spark, monkeypatch, window, period
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 80_000)
    assert_matches_brute_force(
        spark, make_edge_case_rows() + make_skewed_rows(), window, period
    )


def test_finds_minimum_length_match_at_every_offset_pair(spark):
    rows = []
    for pair in range(49):
        for length in (12, 13):
            passage = [f"p{pair}l{length}w{pos}" for pos in range(length)]
            for offset in divmod(pair, 7):
                rows.append(
                    (len(rows), " ".join([f"own{len(rows)}"] * offset + passage))
                )
    assert (
        sum(row.n_removed for row in assert_matches_brute_force(spark, rows)) == 49 * 13
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(str(sample_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = conn.sql(plain_sql.REPEATED_WORD_RUNS_SQL).fetchall()
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert sorted(jobs.repeated_word_dedup(spark, str(sample_dir)).collect()) == sorted(
        expected
    )
