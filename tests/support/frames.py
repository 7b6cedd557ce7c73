"""Helpers for building small test indexes from plain Python values."""

import random

import numpy as np

from twinsift.operators.candidate_lists import CANDIDATE_COLUMNS
from twinsift.operators.relational import create_literal_df


def create_set_index(spark, token_sets, **columns):
    """Build an index from integer sets by key; each of ``columns`` maps the keys to integers."""
    rows = [
        ("thing", key, sorted(tokens), *(values[key] for values in columns.values()))
        for key, tokens in token_sets.items()
    ]
    ddl = "entity_name string, record_id bigint, tokens array<bigint>"
    df = create_literal_df(
        spark, rows, ddl + "".join(f", {name} bigint" for name in columns)
    )
    features_expr = (
        "sort_array(transform(tokens, token -> xxhash64(token))) AS features"
    )
    return df.selectExpr("entity_name", "record_id", features_expr, *columns)


def create_dense_index(spark, vectors):
    rows = [("thing", key, vector) for key, vector in vectors.items()]
    return create_literal_df(
        spark, rows, "entity_name string, record_id bigint, features array<double>"
    )


def collect_candidate_rows(candidates_df):
    return candidates_df.select(*CANDIDATE_COLUMNS).collect()


def generate_overlapping_sets(seed, count=400):
    """Generate small-vocabulary sets with duplicates, near-duplicates, subsets and empty sets."""
    rng = random.Random(seed)
    token_sets = [set(), set(), {0}, {0}, {0, 1}]
    while len(token_sets) < count:
        draw = rng.random()
        if draw < 0.4:
            token_sets.append(set(rng.sample(range(14), rng.randint(1, 12))))
        elif draw < 0.6:
            token_sets.append(set(rng.choice(token_sets)))
        elif draw < 0.8:
            token_sets.append(rng.choice(token_sets) ^ {rng.randrange(20)})
        else:
            token_sets.append({*range(30, 42), 1000 + rng.randrange(60)})
    return dict(zip(rng.sample(range(-count, 9 * count), count), token_sets))


def generate_clustered_vectors(seed, count=600, dimensions=24):
    """Generate vectors of varying norm around a few centroids, with exact and scaled duplicates."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, dimensions))
    noise = rng.normal(size=(count, dimensions)) * rng.choice(
        [0.05, 0.3, 2], (count, 1)
    )
    matrix = centroids[rng.integers(len(centroids), size=count)] + noise
    matrix[:40] = matrix[0]
    matrix[40:50] = matrix[0] * np.arange(2, 12)[:, None]
    return dict(zip(rng.permutation(count).tolist(), matrix.tolist()))
