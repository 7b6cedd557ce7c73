"""Tests for the quality and toxicity classifiers, evaluated on held-out documents.

The low-quality and toxic texts in these documents are synthetic test data.
"""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    replace_random_words,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from twinsift.llm.quality import QualityClassifier, fit_linear_svm, log_count_ratios
from twinsift.llm.supervised import LogisticModel, SampleLimits, sample_labelled_docs
from twinsift.llm.toxicity import ToxicityClassifier

INSULTS = "nitwit dunderhead buffoon numskull cretin lout blockhead ninny".split()
JUNK_GENERATORS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join([words[0] + words[1]] * len(words)),
)


def graded(doc_id):
    text = generate_text(doc_id, 30 + doc_id % 170)
    return (text, 1) if doc_id % 5 else (JUNK_GENERATORS[doc_id % 3](text.split()), 0)


def moderated(doc_id):
    words = generate_text(doc_id, 30 + doc_id % 170).split()
    rng = random.Random(doc_id)
    for insult in [] if doc_id % 7 else rng.sample(INSULTS, 3):
        words.insert(
            rng.randrange(len(words)), rng.choice([insult, f"{insult.title()},"])
        )
    return " ".join(words), int(doc_id % 7 == 0)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def fit_test_classifier(spark, classifier_cls, make_example):
    docs = create_corpus_df(
        spark,
        [(n, make_example(n)[0]) for n in range(100, 700)] + make_edge_case_rows(),
    )
    labels = [(n, make_example(n)[1]) for n in (*range(100, 700), 100)]
    return classifier_cls.fit(
        docs, create_labels_df(spark, [*labels, (None, 1), (4, None), (999, 0)])
    )


@pytest.fixture(
    scope="module",
    params=[(QualityClassifier, graded), (ToxicityClassifier, moderated)],
)
def trained(request, spark):
    return fit_test_classifier(spark, *request.param), request.param[1]


def test_classifies_held_out_documents_accurately(spark, trained):
    classifier, make_example = trained
    scores_df = classifier.scores(
        create_corpus_df(spark, [(n, make_example(n)[0]) for n in range(1000, 1400)])
    )
    is_correct = [
        (row.score >= 0.5) == make_example(row.doc_id)[1] for row in scores_df.collect()
    ]
    assert np.mean(is_correct) >= 0.98


def test_edge_case_rows_are_scored_by_text_only(spark, trained):
    rows = trained[0].scores(create_corpus_df(spark, make_edge_case_rows())).collect()
    scores = dict(rows)
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert scores[1] == scores[2] == scores[3]
    assert scores[2**62] == pytest.approx(scores[8], abs=1e-9)
    assert trained[0].scores(create_corpus_df(spark, [])).count() == 0


@pytest.mark.parametrize("kind", [QualityClassifier, ToxicityClassifier])
def test_scores_default_to_one_half_without_labels(spark, kind):
    docs = create_corpus_df(spark, make_edge_case_rows())
    scores = kind.fit(docs, create_labels_df(spark, [])).scores(docs).collect()
    assert {row.score for row in scores} == {0.5}


def test_detects_toxicity_at_end_of_long_text(spark):
    clean_text = generate_text(1, 5000)
    docs = create_corpus_df(
        spark, [(1, clean_text), (2, f"{clean_text} {' '.join(INSULTS)}")]
    )
    scores = dict(
        fit_test_classifier(spark, ToxicityClassifier, moderated).scores(docs).collect()
    )
    assert scores[1] < 0.5 < scores[2]


def test_sample_respects_limits_and_downsamples_near_duplicates(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 300)
                if n % 2
                else replace_random_words(generate_text(0, 300), n, 1)
            ),
        )
        for n in range(200)
    ]
    docs = create_corpus_df(spark, rows)
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(200)])
    default_sample = sample_labelled_docs(docs, labels_df, SampleLimits()).collect()
    assert sum(row.label for row in default_sample) == 100 and len(default_sample) < 115
    assert (
        0 < sample_labelled_docs(docs, labels_df, SampleLimits(rows=20)).count() <= 20
    )
    size_limited_sample = sample_labelled_docs(
        docs, labels_df, SampleLimits(size=30_000)
    ).collect()
    assert 25_000 < sum(len(row.text.encode()) for row in size_limited_sample) <= 30_000


def test_log_count_ratio_sign_matches_feature_class():
    rows = [
        np.array(features) + 100_000 for features in ([0, 2], [0, 2], [0, 2], [1, 2])
    ]
    positive, negative, both, neither = log_count_ratios(rows, np.array([1, 1, 1, 0]))[
        100_000:100_004
    ]
    assert positive > 0 > negative and both == neither == 0


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((120, 12)) < 0.5
    scales = rng.normal(size=12)
    vectors = (
        feature_mask
        * scales
        / np.linalg.norm(feature_mask * scales, axis=1, keepdims=True)
    )
    vectors = np.column_stack([vectors, np.ones(120)])
    signs = np.sign(vectors[:, :6].sum(axis=1) + rng.normal(size=120) / 3)

    def loss(weights):
        return (
            weights @ weights / 2 + np.maximum(0, 1 - signs * (vectors @ weights)).sum()
        )

    ref_weights = np.zeros(13)
    for step in range(1, 50_000):
        ref_weights -= (
            ref_weights - signs * (signs * (vectors @ ref_weights) < 1) @ vectors
        ) / step
    fitted_weights = np.append(
        *fit_linear_svm(list(map(np.flatnonzero, feature_mask)), scales, signs, cost=1)
    )
    assert loss(fitted_weights) == pytest.approx(loss(ref_weights), rel=2e-3)


def test_calibration_recovers_known_logistic_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=(20_000, 1))
    labels = rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * margins[:, 0]))
    assert LogisticModel.fit(margins, labels).weights == pytest.approx([2, -1], abs=0.1)
