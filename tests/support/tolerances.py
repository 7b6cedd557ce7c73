"""Tolerance checks that compare approximate and learned jobs with brute-force results."""

import math
from collections import Counter
from hashlib import md5

import numpy as np
import xxhash
from pytest import approx

from tests.support.directory import (
    ENTITIES,
    SWEEP_THRESHOLDS,
    THRESHOLDS,
    Ranking,
    cosine,
    grouped,
    apply_original_rule,
    words,
)
from tests.support.expected import (
    blocked_address_candidates,
    share,
    silver_combined_text,
)

TOLERANCE_CHECKS = {}


def tolerates(function):
    TOLERANCE_CHECKS[function.__name__] = function
    return function


def assert_candidate_lists_close(
    actual, exact, score_fn, exact_from, recall, mean_loss
):
    """Assert that lists are complete, correctly scored and within tolerance of the exact search."""
    scores = {(key, rank): score for key, rank, _, score in actual}
    exact_scores = {(key, rank): score for key, rank, _, score in exact}
    assert len(actual) == len(exact) and scores.keys() == exact_scores.keys()
    assert len({(key, other) for key, _, other, _ in actual if key != other}) == len(
        actual
    )
    for key, rank, other, score in actual:
        assert abs(score - score_fn(key, other)) < 1.5e-6
        assert score <= scores.get((key, rank - 1), 1)
    hits = [
        (score, abs(scores[key_rank] - score) < 1.5e-6)
        for key_rank, score in exact_scores.items()
    ]
    assert all(is_hit for score, is_hit in hits if score >= exact_from)
    assert np.mean([is_hit for score, is_hit in hits if score >= 0.75] or [1]) >= recall
    assert sum(exact_scores.values()) - sum(scores.values()) <= mean_loss * len(
        exact_scores
    )


def assert_candidates(data, name, rows):
    texts = data.texts(name)
    token_sets = data.sets(name)
    for row in rows:
        assert row.original_combined_data == texts[row.original_id]
        assert (
            row.potential_duplicate_combined_data == texts[row.potential_duplicate_id]
        )
    assert_candidate_lists_close(
        [
            (r.original_id, r.candidate_rank, r.potential_duplicate_id, r.search_score)
            for r in rows
        ],
        data.ranking(name).lists(),
        lambda key, other: cosine(token_sets[key], token_sets[other]),
        exact_from=THRESHOLDS[name],
        recall=0.9,
        mean_loss=0.1,
    )


@tolerates
def detect_provider_duplicates(data, rows):
    assert_candidates(data, "provider", rows)


@tolerates
def detect_duplicates_all_entities(data, rows):
    for name in ENTITIES:
        assert_candidates(data, name, [row for row in rows if row.entity_name == name])


def assert_report(rows, candidates, total, min_recall_fn, tolerance):
    scores = [score for *_, score in candidates]
    assert sorted(row.threshold for row in rows) == SWEEP_THRESHOLDS
    counts = [
        row.duplicate_count for row in sorted(rows, key=lambda row: -row.threshold)
    ]
    assert counts == sorted(counts)
    exact_stats = [None] * 3
    if scores:
        exact_stats = [
            np.mean(scores),
            *np.percentile(scores, [50, 75], method="inverted_cdf"),
        ]
    for row in rows:
        exact_count = sum(
            rank == 1 and score >= row.threshold for _, rank, _, score in candidates
        )
        assert (
            exact_count * min_recall_fn(row.threshold)
            <= row.duplicate_count
            <= exact_count
        )
        assert row.total_record_count == total
        assert row.percent_duplicates == approx(share(row.duplicate_count, total, 100))
        actual_stats = [
            row.avg_search_score,
            row.median_search_score,
            row.top_quartile_score,
        ]
        assert actual_stats == approx(exact_stats, abs=tolerance)


@tolerates
def analyze_duplicate_candidates(data, rows):
    for name in ENTITIES:
        entity_rows, candidates = [
            row for row in rows if row.entity_name == name
        ], data.ranking(name).lists()
        assert_report(
            entity_rows,
            candidates,
            len(data.rows(name)),
            lambda t: 1 if t >= 0.95 else 0.9,
            0.1,
        )
        above_99_count = (
            sum(score > 0.99 for *_, score in candidates) if candidates else None
        )
        max_score_count = sum(
            rank == 1 and score == 1 for _, rank, _, score in candidates
        )
        assert {
            (r.potential_duplicate_pairs_above_99, r.records_with_max_score)
            for r in entity_rows
        } == {(above_99_count, max_score_count)}


@tolerates
def analyze_model_vector_candidates(data, rows):
    candidates = Ranking.of_vectors(data.existing_vectors).lists()
    assert_report(rows, candidates, len(data.rows("provider")), lambda _: 0.95, 0.05)
    assert {row.searched_records for row in rows} == {len(data.existing_vectors)}


def get_unit_vectors(data):
    return {
        key: np.array(vector) / np.linalg.norm(vector)
        for key, vector in data.vectors().items()
    }


@tolerates
def vector_topk_approximate(data, rows):
    unit_vectors = get_unit_vectors(data)
    exact = Ranking.of_vectors(data.vectors()).lists()
    assert_candidate_lists_close(
        rows,
        exact,
        lambda a, b: unit_vectors[a] @ unit_vectors[b],
        math.inf,
        0.95,
        0.05,
    )


@tolerates
def redetect_model_vectors(data, rows):
    change_vectors = data.vectors("provider_change_vectors")
    vectors = dict(data.existing_vectors)
    for key, change in data.latest_changes.items():
        vectors.pop(key, None)
        if change["change_type"] != "delete" and change["change_id"] in change_vectors:
            vectors[key] = change_vectors[change["change_id"]]
    unit_vectors = {
        key: np.array(vector) / np.linalg.norm(vector)
        for key, vector in vectors.items()
    }
    exact = Ranking.of_vectors(vectors).lists()
    assert_candidate_lists_close(
        rows,
        exact,
        lambda a, b: unit_vectors[a] @ unit_vectors[b],
        math.inf,
        0.95,
        0.05,
    )
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))

    def get_high_scores(candidates):
        return {
            (key, rank, round(score, 5))
            for key, rank, _, score in candidates
            if score >= 0.75
        }

    changed = get_high_scores(exact) - get_high_scores(
        Ranking.of_vectors(data.existing_vectors).lists()
    )
    assert len(changed & get_high_scores(rows)) >= 0.9 * len(changed)


def assert_dense_detection(data, name, rows):
    token_sets = data.sets(name)
    threshold = THRESHOLDS[name]
    assert sorted(row.record_id for row in rows) == list(token_sets)
    unit_vectors = {
        row.record_id: np.array(row.embedding)
        for row in rows
        if row.embedding is not None
    }
    assert unit_vectors.keys() == {key for key, tokens in token_sets.items() if tokens}
    assert all(
        abs(np.linalg.norm(vector) - 1) < 1e-6 for vector in unit_vectors.values()
    )
    actual = [
        (row.record_id, rank, *candidate)
        for row in rows
        for rank, candidate in enumerate(
            zip(row.candidate_ids, row.search_scores), start=1
        )
    ]
    exact = Ranking.of_vectors(
        {key: vector.tolist() for key, vector in unit_vectors.items()}
    )
    assert_candidate_lists_close(
        actual,
        exact.lists(),
        lambda a, b: unit_vectors[a] @ unit_vectors[b],
        math.inf,
        0,
        0.05,
    )
    scores = {(key, rank): score for key, rank, _, score in actual}
    hits = [
        scores[key, rank] > s - 1.5e-6
        for key, rank, _, s in exact.lists()
        if s >= threshold
    ]
    assert sum(hits) >= 0.95 * len(hits)
    duplicate_keys = {key for key, *_ in data.ranking(name).lists(1, 0.9)}
    detected_keys = {
        key
        for key, _, other, _ in actual
        if cosine(token_sets[key], token_sets[other]) >= 0.9
    }
    assert len(detected_keys) >= 0.9 * len(duplicate_keys)
    assert all(
        cosine(token_sets[a], token_sets[b]) >= 0.5
        for a, _, b, score in actual
        if score >= threshold
    )
    assert {row.record_id: row.gold_rows for row in rows} == apply_original_rule(
        token_sets, actual, threshold
    )


@tolerates
def plugged_model_to_gold(data, rows):
    for name in ENTITIES:
        assert_dense_detection(
            data, name, [row for row in rows if row.entity_name == name]
        )


@tolerates
def approximate_search_recall(data, rows):
    sample = sorted(data.vectors(), key=lambda key: md5(str(key).encode()).hexdigest())[
        :1000
    ]
    ranking = Ranking.of_vectors(data.vectors())
    scores = [score for key in sample for _, score in ranking.best(key, 3)]
    assert sorted(row.threshold for row in rows) == SWEEP_THRESHOLDS
    for row in rows:
        exact_count = sum(score >= row.threshold for score in scores)
        assert (row.sample_size, row.exact_candidates) == (len(sample), exact_count)
        assert 0.9 * exact_count <= row.found_candidates <= exact_count
        assert row.search_recall == approx(share(row.found_candidates, exact_count))


@tolerates
def learned_vector_partitions(data, rows):
    def compute_centroid_distances(cell_ids):
        centroids = np.array(
            [points[cell_ids == cell].mean(axis=0) for cell in np.unique(cell_ids)]
        )
        squared_distances = 1 - 2 * points @ centroids.T + (centroids**2).sum(axis=1)
        return (
            squared_distances[
                range(len(cell_ids)), np.searchsorted(np.unique(cell_ids), cell_ids)
            ],
            squared_distances,
        )

    rows, unit_vectors = sorted(rows), get_unit_vectors(data)
    assert [row.provider_id for row in rows] == list(unit_vectors)
    if not rows:
        return
    points = np.array(list(unit_vectors.values()))
    cell_count = math.ceil(math.sqrt(len(unit_vectors)))
    assert all(0 <= row.cell_id < cell_count for row in rows)
    assigned_distances, all_distances = compute_centroid_distances(
        np.array([row.cell_id for row in rows])
    )
    assert [row.squared_distance for row in rows] == approx(
        assigned_distances, abs=1e-7
    )
    assert np.mean(assigned_distances <= all_distances.min(axis=1) + 1e-9) >= 0.9
    baseline, _ = compute_centroid_distances(
        (points @ points[:cell_count].T).argmax(axis=1)
    )
    assert assigned_distances.sum() <= 1.05 * baseline.sum() + 1e-9


@tolerates
def score_quantiles_approximate(data, rows):
    scores = sorted(score for *_, score in blocked_address_candidates(data))
    assert sorted(row.percent_point for row in rows) == list(range(5, 100, 5))
    for row in rows:
        assert row.candidate_count == len(scores)
        assert row.avg_search_score == approx(share(sum(scores), len(scores)))
        target_rank = len(scores) * row.percent_point / 100
        tolerance = 1 + len(scores) / 10_000
        allowed = scores[
            max(0, math.ceil(target_rank - tolerance) - 1) : math.floor(
                target_rank + tolerance
            )
        ]
        assert row.quantile_score in (allowed or [None])


@tolerates
def distinct_text_estimate(data, rows):
    assert sorted(row.entity_name for row in rows) == sorted(ENTITIES)
    for name, total, estimate, redundant_pct in rows:
        assert estimate <= total == len(data.rows(name))
        assert estimate == approx(len(set(data.texts(name).values())), rel=0.03, abs=2)
        assert redundant_pct == approx(share(total - estimate, total, 100))


@tolerates
def frequent_record_texts(data, rows):
    frequent = [
        (name, text, count, len(data.rows(name)))
        for name in ENTITIES
        for text, count in Counter(data.texts(name).values()).items()
        if count >= max(10, len(data.rows(name)) / 1000)
    ]
    assert sorted(map(tuple, rows)) == sorted(frequent)


@tolerates
def duplicate_rate_estimate(data, rows):
    assert sorted(row.entity_name for row in rows) == sorted(ENTITIES)
    for name, total, sample_size, estimate in rows:
        assert sample_size <= min(10_000, total) and total == len(data.rows(name))
        flagged = sum(map(bool, data.duplicates(name).values()))
        assert estimate == approx(share(flagged, total, 100), abs=3)


@tolerates
def embed_with_external_model(data, rows):
    texts = {(name, key): text for name, key, text in silver_combined_text(data)}
    assert sorted(row[:2] for row in rows) == sorted(texts)
    embeddings_by_text = {}
    for row in rows:
        text = texts[row[:2]]
        assert embeddings_by_text.setdefault(text, row.embedding) == row.embedding
        norm = row.embedding and np.linalg.norm(row.embedding)
        assert norm == (approx(1, abs=1e-5) if words(text) else None)
    distinct_token_sets = {frozenset(words(text)) for text in embeddings_by_text} - {
        frozenset()
    }
    assert len(
        {tuple(vector) for vector in embeddings_by_text.values() if vector}
    ) >= len(distinct_token_sets)


@tolerates
def embed_with_stand_in_model(data, rows):
    embed_with_external_model(data, rows)
    assert all(row.model_name.startswith("untrained") for row in rows)


@tolerates
def stream_load_bronze(data, rows):
    expected = [
        (row["arrival_id"], n, row["text"])
        for n in ENTITIES
        for row in data.accepted(n)
    ]
    assert sorted(
        (r.arrival_id, r.entity_name, r.combined_data) for r in rows
    ) == sorted(expected)
    for keys in grouped((row.entity_name, row.record_id) for row in rows).values():
        assert sorted(keys) == list(range(1, len(keys) + 1))


@tolerates
def learned_record_embedding(data, rows):
    texts = data.texts("provider")
    vectors_by_tokens = {}
    assert sorted(row.provider_id for row in rows) == list(texts)
    for key, token_count, vector in rows:
        tokens = tuple(words(texts[key]))
        assert (
            token_count == len(tokens)
            and vectors_by_tokens.setdefault(tokens, vector) == vector
        )
        size_and_norm = vector and (len(vector), np.linalg.norm(vector))
        assert size_and_norm == (approx((64, 1)) if tokens else None)
    vectors = {row.provider_id: row.embedding for row in rows if row.embedding}
    if len(vectors) >= 100:
        vector_pairs = {pair[:2] for pair in Ranking.of_vectors(vectors).pairs(0.75)}
        token_pairs = {
            pair[:2] for pair in data.ranking("provider").pairs(0.9) if pair[2] < 1
        }
        assert len(token_pairs & vector_pairs) >= 0.9 * len(token_pairs)
        assert len(vector_pairs) <= 0.05 * math.comb(len(vectors), 2)


@tolerates
def learned_embedding_candidates(data, rows):
    token_candidates = data.ranking("provider").lists()
    assert sorted(row[:2] for row in rows) == [
        candidate[:2] for candidate in token_candidates
    ]
    token_sets = data.sets("provider")
    duplicate_keys = {key for key, _, _, score in token_candidates if score >= 0.9}
    detected_keys = {
        key
        for key, _, other, _ in rows
        if cosine(token_sets[key], token_sets[other]) >= 0.85
    }
    assert len(duplicate_keys & detected_keys) >= 0.95 * len(duplicate_keys)
    doc_freq = Counter(token for tokens in token_sets.values() for token in tokens)

    def embed_token(token):
        digest = xxhash.xxh64_intdigest(token.encode(), 42)
        weight = math.sqrt(math.log1p(min(512, len(token_sets) / doc_freq[token])))
        return weight * np.array([(digest >> bit & 1) * 2 - 1 for bit in range(64)])

    vectors = {
        key: sum(map(embed_token, tokens))
        for key, tokens in token_sets.items()
        if tokens
    }
    unit_vectors = {
        key: vector / np.linalg.norm(vector) for key, vector in vectors.items()
    }
    exact = Ranking.of_vectors(
        {key: vector.tolist() for key, vector in unit_vectors.items()}
    ).lists()
    assert_candidate_lists_close(
        rows,
        exact,
        lambda a, b: unit_vectors[a] @ unit_vectors[b],
        math.inf,
        0.95,
        0.05,
    )


@tolerates
def learned_pair_classifier(data, rows):
    held_out = {
        pair: label for pair, label in data.verdicts.items() if pair[0] % 5 == 0
    }
    similar_pairs = dict.fromkeys(
        pair[:2] for pair in data.ranking("provider").pairs(0.85)
    )
    assert len(rows) == len(similar_pairs | held_out)
    assert {row[:2]: row.held_out_label for row in rows} == similar_pairs | held_out
    assert all(0 <= row.match_probability <= 1 for row in rows)
    if len(held_out) >= 50:
        base_rate = np.mean(
            [label for pair, label in data.verdicts.items() if pair not in held_out]
        )
        predictions = [row[2:] for row in rows if row[:2] in held_out]
        brier_score = np.mean(
            [(probability - label) ** 2 for label, probability in predictions]
        )
        assert (
            brier_score
            <= np.mean([(base_rate - label) ** 2 for label, _ in predictions]) / 2
        )
