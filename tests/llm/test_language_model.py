"""Tests for the Bloom filter language model, compared with an exact-count reference."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    make_skewed_rows,
    make_edge_case_rows,
    order_of,
    generate_text,
    split_words,
)
from twinsift.llm import blocks, bloom, language_model
from twinsift.llm.language_model import (
    SUCCESSOR_FACTOR,
    SUCCESSOR_POWER,
    BloomLanguageModel,
)

TRAINING_ROWS = make_edge_case_rows() + make_skewed_rows()
FLUENT_TEXT = generate_text(21, 90)
SCORING_ROWS = [
    *TRAINING_ROWS,
    (5000, FLUENT_TEXT),
    (5001, " ".join(sorted(FLUENT_TEXT.split()))),
    (5002, "un seen"),
]


def tokenize_with_boundaries(text):
    return ("start of text", *split_words(text, lower_case=True), "end of text")


def compute_exact_scores(training_rows, scoring_rows):
    ngram_counts = Counter(
        tokens[start : start + length]
        for tokens in (tokenize_with_boundaries(text) for _, text in training_rows)
        for length in (1, 2, 3)
        for start in range(len(tokens) - length + 1)
    )
    token_counts = Counter(
        token
        for _, text in training_rows
        for token in tokenize_with_boundaries(text)[1:]
    )
    total = token_counts.total() + len(token_counts) + 1

    def quantised_count(ngram):
        level = ngram_counts[ngram].bit_length()
        return 0.75 * 2**level - 0.5 if level else 0

    def probability(ngram):
        if len(ngram) == 1:
            return min(1, (quantised_count(ngram) + 1) / total)
        successors = (
            SUCCESSOR_FACTOR * max(quantised_count(ngram[:-1]), 1) ** SUCCESSOR_POWER
        )
        return (quantised_count(ngram) + successors * probability(ngram[1:])) / (
            quantised_count(ngram[:-1]) + successors
        )

    for doc_id, text in scoring_rows:
        tokens = tokenize_with_boundaries(text)
        base_score = sum(
            math.log10((token_counts[token] + 1) / total) for token in tokens[1:]
        )
        ngrams = (tokens[max(0, end - 3) : end] for end in range(2, len(tokens) + 1))
        num_known = sum(token in token_counts for token in tokens[1:])
        yield doc_id, len(tokens) - 1, num_known, base_score, sum(
            math.log10(probability(ngram)) for ngram in ngrams
        )


def sort_score_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: (order_of(row[0]), round(row[3], 3))
    )


@pytest.fixture(scope="module")
def model(spark):
    return BloomLanguageModel.fit(create_corpus_df(spark, TRAINING_ROWS))


@pytest.fixture(scope="module")
def scores(spark, model):
    return sort_score_rows(
        model.scores(create_corpus_df(spark, SCORING_ROWS)).collect()
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.choice(2**32, 60_000, replace=False)
    counts = rng.zipf(1.5, 60_000) - 1
    levels = bloom.quantise_counts(counts, 1)
    cells = bloom.build_segment(keys, levels)
    estimates = bloom.read_levels(cells, np.array([0, len(cells)]), keys)
    assert (estimates >= levels).all() and (estimates > levels).mean() < 0.01
    assert bloom.dequantise_levels(levels, 1) == pytest.approx(counts, rel=0.5)


def test_baseline_is_exact_and_model_approximates_reference(scores):
    expected = sort_score_rows(compute_exact_scores(TRAINING_ROWS, SCORING_ROWS))
    assert scores == [
        (
            *exact_fields,
            pytest.approx(base_score, rel=1e-9),
            pytest.approx(score, rel=0.02, abs=3),
        )
        for *exact_fields, base_score, score in expected
    ]


def test_word_order_affects_model_score_but_not_baseline(scores):
    fluent, reordered = (
        next(row for row in scores if row[0] == doc_id) for doc_id in (5000, 5001)
    )
    assert fluent[3] == pytest.approx(reordered[3])
    assert fluent[4] > reordered[4] / 2


def test_singleton_bigrams_and_trigrams_increase_score(spark):
    singleton_model = BloomLanguageModel.fit(
        create_corpus_df(spark, [(1, "a b c"), (2, "d b e")])
    )
    rows = [(1, "a b c"), (2, "a b e"), (3, "c b a")]
    actual = sort_score_rows(
        singleton_model.scores(create_corpus_df(spark, rows)).collect()
    )
    trigrams_seen, bigrams_seen, unigrams_seen = (row[4] for row in actual)
    assert trigrams_seen > bigrams_seen + 0.01 > unigrams_seen + 0.02


def test_scores_are_unchanged_when_model_exceeds_broadcast_limit(
    spark, model, scores, monkeypatch
):
    monkeypatch.setattr(language_model, "MAX_BROADCAST_FILTER_BYTES", 0)
    monkeypatch.setattr(language_model, "MAX_BROADCAST_TOKENS", 40)
    large_model = BloomLanguageModel.fit(create_corpus_df(spark, TRAINING_ROWS))
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100_000)
    actual = sort_score_rows(
        large_model.scores(create_corpus_df(spark, SCORING_ROWS)).collect()
    )
    assert large_model.common_from > model.common_from
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=1e-9), row[4]) for row in scores
    ]


def test_handles_empty_inputs(spark, model):
    empty_model = BloomLanguageModel.fit(create_corpus_df(spark, []))
    assert empty_model.scores(
        create_corpus_df(spark, [(1, "two words")])
    ).collect() == [(1, 3, 0, 0.0, 0.0)]
    assert model.scores(create_corpus_df(spark, [])).count() == 0


def test_documents_probe_filter_in_batches(spark, model, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_BROADCAST_FILTER_BYTES", 0)
    batch_sizes = []

    def blocks_spy(docs):
        batch_sizes.append(docs.count())
        return blocks.Blocks(docs)

    monkeypatch.setattr(language_model, "Blocks", blocks_spy)
    actual = model.scores(
        create_corpus_df(spark, [(doc_id, f"word {doc_id}") for doc_id in range(200)])
    ).collect()
    assert sorted(row.doc_id for row in actual) == list(range(200))
    assert max(batch_sizes) < 100


def test_filter_is_not_broadcast_from_driver(spark, monkeypatch):
    word_ids = np.random.default_rng(1).integers(500, size=(20, 2000))
    docs = create_corpus_df(
        spark,
        [(doc_id, " ".join(map(str, ids))) for doc_id, ids in enumerate(word_ids)],
    )
    fitted_model = BloomLanguageModel.fit(docs)
    original_broadcast = spark.sparkContext.broadcast
    broadcast_sizes = []

    def broadcast_spy(value):
        broadcast_sizes.append(sum(array.nbytes for array in value))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    assert fitted_model.scores(docs).count() == 20
    assert (
        max(broadcast_sizes)
        < fitted_model.segments.selectExpr("8 * sum(size(cells))").first()[0] / 4
    )
